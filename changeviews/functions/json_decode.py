"""Decode JSON record values into typed rows with built-in column expressions.

A value is parsed once into a ``VARIANT``.  From it, one expression --
generated from the target ``StructType`` -- checks the value against the
schema, and one cast turns it into the typed struct.  Everything runs in
the JVM; no Python touches a row.  The expressions are generated as SQL
text, so even a large schema costs a single call into the JVM.

A record value is classified as

* ``tombstone`` -- null, empty or white-space-only text, or the text ``null``;
* ``rejected`` -- not exactly one JSON object, a field the schema lacks at
  any depth (names are case-sensitive), a field of the wrong kind, or a
  required field that is missing or null;
* ``ok`` -- otherwise.

Kinds are checked as follows: an object field must hold an object, a list
field a list, a number field a number or integer text (``"7"`` reads as 7),
and a text field any scalar (numbers read as their text).  JSON ``null`` is
allowed everywhere and reads as a missing value.  Of a field given twice in one
object, the last value counts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructType,
)

OK = "ok"
TOMBSTONE = "tombstone"
REJECTED = "rejected"

# Kinds reported by schema_of_variant for JSON numbers.
_NUMBER_KIND = r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"
# Text that reads as an integer.
_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_NUMERIC = (IntegerType, LongType, ShortType, FloatType, DoubleType)


def is_tombstone_text(value: Column) -> Column:
    """True for null values, blank text and the text ``null``."""
    return value.isNull() | value.rlike(r"^\s*(null)?\s*$")


def _sql_text(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _absent(v: str) -> str:
    return f"({v} IS NULL OR is_variant_null({v}))"


def _field(v: str, name: str) -> str:
    return f"try_variant_get({v}, {_sql_text('$.' + name)}, 'variant')"


def _bind(value: str, var: str, body: str) -> str:
    """SQL: ``body`` evaluated with ``var`` bound to ``value``, which is computed once."""
    return f"transform(array({value}), {var} -> {body})[0]"


def _as_map(v: str) -> str:
    return f"try_variant_get({v}, '$', 'map<string,variant>')"


def _as_list(v: str) -> str:
    return f"try_variant_get({v}, '$', 'array<variant>')"


def _names(dtype: StructType) -> str:
    return "array(" + ", ".join(_sql_text(f.name) for f in dtype.fields) + ")"


def unknown_fields_sql(v: str, dtype: DataType, depth: int = 0) -> str:
    """SQL expression: names of the fields of the variant ``v`` that ``dtype`` lacks, at any depth, or NULL.

    A field that is named counts with all it holds: names inside it are not listed.
    """
    none = "CAST(array() AS ARRAY<STRING>)"
    if isinstance(dtype, StructType):
        m = f"um{depth}"
        parts = [f"array_except(map_keys({m}), {_names(dtype)})"]
        for i, f in enumerate(dtype.fields):
            if isinstance(f.dataType, (StructType, ArrayType)):
                x = f"ux{depth}_{i}"
                parts.append(_bind(f"try_element_at({m}, {_sql_text(f.name)})", x, unknown_fields_sql(x, f.dataType, depth + 1)))
        return _bind(_as_map(v), m, f"CASE WHEN {m} IS NULL THEN {none} ELSE concat({', '.join(parts)}) END")
    if isinstance(dtype, ArrayType):
        e = f"ue{depth}"
        return f"coalesce(flatten(transform({_as_list(v)}, {e} -> {unknown_fields_sql(e, dtype.elementType, depth + 1)})), {none})"
    return none


def json_problem_sql(v: str, dtype: DataType, path: str, depth: int = 0, ignore_unknown: bool = False) -> str:
    """SQL expression: why the variant ``v`` does not fit ``dtype``, or NULL when it fits.

    ``v`` should be cheap to repeat (a column or lambda variable): every
    intermediate value -- an object's field map, a field's value, a kind --
    is bound once to a lambda variable instead of being recomputed.  Fields that
    ``dtype`` lacks are a problem unless ``ignore_unknown``.
    """
    absent = _absent(v)
    if isinstance(dtype, StructType):
        m, u = f"m{depth}", f"u{depth}"
        children = ", ".join(
            _bind(
                f"try_element_at({m}, {_sql_text(f.name)})",
                f"x{depth}_{i}",
                json_problem_sql(f"x{depth}_{i}", f.dataType, f"{path}.{f.name}", depth + 1, ignore_unknown),
            )
            for i, f in enumerate(dtype.fields)
        )
        problem = f"coalesce({children}, CAST(NULL AS STRING))"
        checked = problem if ignore_unknown else _bind(
            f"array_except(map_keys({m}), {_names(dtype)})",
            u,
            f"CASE WHEN size({u}) > 0 THEN concat({_sql_text(path + ': unknown field ')}, array_join({u}, ','))"
            f" ELSE {problem} END",
        )
        body = f"CASE WHEN {m} IS NULL THEN {_sql_text(path + ': expected an object')} ELSE {checked} END"
        return f"CASE WHEN {absent} THEN NULL ELSE {_bind(_as_map(v), m, body)} END"
    if isinstance(dtype, ArrayType):
        a, e, p = f"a{depth}", f"e{depth}", f"p{depth}"
        check = json_problem_sql(e, dtype.elementType, path + "[]", depth + 1, ignore_unknown)
        body = (
            f"CASE WHEN {a} IS NULL THEN {_sql_text(path + ': expected a list')}"
            f" ELSE get(filter(transform({a}, {e} -> {check}), {p} -> {p} IS NOT NULL), 0) END"
        )
        return f"CASE WHEN {absent} THEN NULL ELSE {_bind(_as_list(v), a, body)} END"
    k = f"k{depth}"
    if isinstance(dtype, _NUMERIC):
        fits = f"try_variant_get({v}, '$', '{dtype.simpleString()}') IS NOT NULL"
        text = f"try_variant_get({v}, '$', 'string')"
        body = (
            f"CASE WHEN {k} = 'STRING' THEN"
            f" CASE WHEN {text} RLIKE {_sql_text(_INTEGER_TEXT)} AND {fits} THEN NULL"
            f" ELSE {_sql_text(path + ': text is not an integer')} END"
            f" WHEN {k} RLIKE {_sql_text(_NUMBER_KIND)} AND {fits} THEN NULL"
            f" ELSE {_sql_text(path + ': expected a number')} END"
        )
        return f"CASE WHEN {absent} THEN NULL ELSE {_bind(f'schema_of_variant({v})', k, body)} END"
    if isinstance(dtype, StringType):
        return (
            f"CASE WHEN {absent} THEN NULL"
            f" WHEN schema_of_variant({v}) RLIKE '^(OBJECT|ARRAY)' THEN {_sql_text(path + ': expected text')}"
            f" ELSE NULL END"
        )
    raise TypeError(f"unsupported type in a record schema: {dtype}")


def _mentions(dtype: DataType, names: set[str]) -> bool:
    if isinstance(dtype, StructType):
        return any(f.name in names or _mentions(f.dataType, names) for f in dtype.fields)
    if isinstance(dtype, ArrayType):
        return _mentions(dtype.elementType, names)
    return False


def zero_fill_sql(r: str, dtype: DataType, zero_fields: set[str], depth: int = 0) -> str:
    """SQL expression: ``r`` with nulls of the named numeric fields, at any depth, read as 0."""
    if isinstance(dtype, StructType):
        if not _mentions(dtype, zero_fields):
            return r
        parts = []
        for f in dtype.fields:
            child = f"{r}.{f.name}"
            if f.name in zero_fields and isinstance(f.dataType, _NUMERIC):
                expr = f"coalesce({child}, CAST(0 AS {f.dataType.simpleString()}))"
            else:
                expr = zero_fill_sql(child, f.dataType, zero_fields, depth)
            parts.append(f"{_sql_text(f.name)}, {expr}")
        return f"CASE WHEN {r} IS NULL THEN NULL ELSE named_struct({', '.join(parts)}) END"
    if isinstance(dtype, ArrayType):
        if not _mentions(dtype.elementType, zero_fields):
            return r
        e = f"z{depth}"
        return f"transform({r}, {e} -> {zero_fill_sql(e, dtype.elementType, zero_fields, depth + 1)})"
    return r


_TOMBSTONE_SQL = r"(value IS NULL OR value RLIKE '^\\s*(null)?\\s*$')"
_SINGLE_SQL = "coalesce(json_array_length(concat('[', value, ']')), 0) = 1"


def reason_sql(schema: DataType, required: Sequence[str] = (), root: str = "value", ignore_unknown: bool = False) -> str:
    """SQL expression over ``value`` and its parsed variant ``_v``: the rejection reason or NULL."""
    missing = "".join(
        f" WHEN {_absent(_field('_v', name))} THEN {_sql_text(f'{root}.{name}: required')}" for name in required
    )
    required_check = f"CASE{missing} ELSE NULL END" if required else "CAST(NULL AS STRING)"
    kind = "list" if isinstance(schema, ArrayType) else "object"
    return (
        f"CASE WHEN {_TOMBSTONE_SQL} THEN NULL"
        f" WHEN _v IS NULL OR NOT ({_SINGLE_SQL}) THEN {_sql_text(root + ': not valid JSON')}"
        f" WHEN is_variant_null(_v) THEN {_sql_text(root + ': not a JSON ' + kind)}"
        f" ELSE coalesce({json_problem_sql('_v', schema, root, ignore_unknown=ignore_unknown)}, {required_check}) END"
    )


def decoded_value_sql(schema: DataType, required: Sequence[str] = (), ignore_unknown: bool = False) -> str:
    """SQL expression: ``struct<reason, record>`` of the ``value`` column, and ``ignored`` if unknown fields are.

    The value is parsed once and bound to a lambda variable, so every check
    reads the same parsed value -- even where the optimizer copies the
    expression into a filter.
    """
    ignored = f", 'ignored', array_sort(array_distinct({unknown_fields_sql('_v', schema)}))" if ignore_unknown else ""
    reason = reason_sql(schema, required, ignore_unknown=ignore_unknown)
    inner = f"named_struct('reason', {reason}, 'record', try_variant_get(_v, '$', '{schema.simpleString()}'){ignored})"
    return f"transform(array(try_parse_json(value)), _v -> {inner})[0]"


def _decode(df: DataFrame, schema: DataType, required, zero_fields, keep, record_name: str, ignore_unknown: bool = False) -> DataFrame:
    keep = list(keep)
    # Otherwise the parser refuses objects with repeated field names.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    stage = df.select(*keep, is_tombstone_text(F.col("value")).alias("_tombstone"), F.expr(decoded_value_sql(schema, required, ignore_unknown)).alias("_d"))
    status = (
        F.when(F.col("_tombstone"), F.lit(TOMBSTONE))
        .when(F.col("_d.reason").isNotNull(), F.lit(REJECTED))
        .otherwise(F.lit(OK))
    )
    record = F.col("_d.record")
    if zero_fields:
        record = F.expr(zero_fill_sql("_d.record", schema, zero_fields))
    ignored = [F.when(status == OK, F.col("_d.ignored")).alias("ignored")] if ignore_unknown else []
    return stage.select(
        *keep, status.alias("status"), F.col("_d.reason").alias("reason"), *ignored, F.when(status == OK, record).alias(record_name)
    )


def decode_records(
    df: DataFrame,
    schema: StructType,
    *,
    required: Sequence[str] = (),
    zero_fields: set[str] | None = None,
    keep: Sequence[str] = ("partition", "offset", "key"),
    rename: Mapping[str, str] | None = None,
    ignore_unknown: bool = False,
) -> DataFrame:
    """Decode the ``value`` column of a keyed log.

    Returns the ``keep`` columns, ``status``, ``reason`` (null unless
    rejected) and the schema's fields as top-level columns (null unless ok).
    ``required`` names top-level fields that must be present and non-null;
    ``zero_fields`` names numeric fields, at any depth, that read as 0 when
    missing or null.  With ``ignore_unknown``, fields that the schema lacks don't
    reject a record; ``ignored`` lists their names, each once and sorted.
    """
    typed = _decode(df, schema, required, zero_fields, keep, "_record", ignore_unknown)
    fields = [F.col("_record").getField(f.name).alias((rename or {}).get(f.name, f.name)) for f in schema.fields]
    return typed.select(*list(keep), "status", "reason", *(["ignored"] if ignore_unknown else []), *fields)


def decode_list_records(
    df: DataFrame,
    element: StructType,
    *,
    zero_fields: set[str] | None = None,
    keep: Sequence[str] = ("key",),
) -> DataFrame:
    """Decode a ``value`` column whose JSON is a list of records.

    Returns the ``keep`` columns, ``status``, ``reason`` and ``records``
    (the typed list, null unless ok).  The value must be exactly one JSON
    list; each element is checked like a record of ``element``.
    """
    return _decode(df, ArrayType(element), (), zero_fields, keep, "records")
