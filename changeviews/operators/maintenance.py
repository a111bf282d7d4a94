"""Table upkeep as DataFrame operations: insert, audited update, delete, reload.

Parquet tables have no ``MERGE``; each statement is a join or a union that
produces the new table, which the caller writes to a new location (or over
the old one once nothing reads it).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import schemas


def now_micros() -> Column:
    """The current time as epoch microseconds, the catalog tables' timestamp format."""
    return F.unix_micros(F.current_timestamp())


def catalog_defaults(table: str, now: Column | None = None, new_id: Column | None = None) -> dict[str, Column]:
    """Column defaults of a catalog table: a new id, the current time, and the declared constants."""
    defaults = {
        schemas.PRIMARY_KEYS[table]: new_id if new_id is not None else F.expr("uuid()"),
        "created_at": now if now is not None else now_micros(),
    }
    if table == "products":
        defaults["attributes_values"] = F.lit("[]")
    if table == "options":
        defaults["type"] = F.lit("STRING")
    if table in ("product_option_values", "variants"):
        defaults["position"] = F.lit(0)
    if table == "package_variants":
        defaults["ratio"] = F.lit(1)
    return defaults


def insert_with_defaults(table: DataFrame, rows: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """``table`` with ``rows`` appended.

    Columns absent from ``rows`` get their default (null when none); a
    column present in ``rows`` keeps its values, an explicit null included.
    """
    types = {f.name: f.dataType for f in table.schema.fields}
    filled = rows.select(
        *[
            (F.col(c) if c in rows.columns else defaults.get(c, F.lit(None))).cast(types[c]).alias(c)
            for c in table.columns
        ]
    )
    return table.unionByName(filled)


def update_with_audit(
    table: DataFrame, updates: DataFrame, match: Sequence[str], now: Column | None = None, stamp: str = "updated_at"
) -> DataFrame:
    """``table`` with the ``updates`` applied to the rows they match on ``match``.

    Matched rows take every other column of ``updates`` and get ``stamp`` set
    to ``now``, even when no value changes.  ``updates`` must hold at most one
    row per match key; null keys match nothing.
    """
    match = list(match)
    assigned = [c for c in updates.columns if c not in match]
    incoming = updates.select(*match, *[F.col(c).alias(f"_new_{c}") for c in assigned], F.lit(True).alias("_matched"))
    joined = table.join(incoming, match, "left")
    matched = F.col("_matched").isNotNull()
    stamp_value = now if now is not None else now_micros()
    out = []
    for f in table.schema.fields:
        c = f.name
        if c in assigned:
            out.append(F.when(matched, F.col(f"_new_{c}")).otherwise(F.col(c)).cast(f.dataType).alias(c))
        elif c == stamp:
            out.append(F.when(matched, stamp_value).otherwise(F.col(c)).cast(f.dataType).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def delete_by_key(table: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``table`` without the rows whose ``key`` appears in ``keys``."""
    return table.join(keys.select(key), key, "left_anti")


def truncate_reload(spark: SparkSession, path: str, seed: DataFrame) -> DataFrame:
    """Replace the table at ``path`` with ``seed`` and return it as stored."""
    seed.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
