"""Change events of the normalized catalog database, as DataFrames.

The change log holds one event per row change of seven catalog tables, on
topics named ``<server>.<schema>.<table>``.  An event value is an envelope
``{before, after, source, op}`` or null (the tombstone after a delete).
These functions route, flatten and reduce the events:

* flatten: a delete becomes its old row flagged ``__deleted``; other
  operations give the new row;
* current state: per table, events apply in offset order; ``r``, ``c`` and
  ``u`` set the row, ``d`` removes it, tombstones change nothing.

Envelopes are machine-written, so they are parsed with ``from_json`` and
the table's row schema; epoch numbers stay numbers until asked for.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from changeviews import schemas
from changeviews.functions.timestamps import from_epoch_micros, from_epoch_millis
from changeviews.operators.changelog import distinct_records, latest_by_key

EVENT_IDENTITY = ("topic", "partition", "offset")
TIMESTAMP_COLUMNS = ("created_at", "updated_at", "deleted_at")


def table_name(topic: Column) -> Column:
    """The table of a topic: the text after its last dot."""
    return F.regexp_extract(topic, r"([^.]*)$", 1)


def route(changes: DataFrame) -> DataFrame:
    """Every distinct event tagged with its table; tombstones included."""
    events = distinct_records(changes, EVENT_IDENTITY)
    return events.select(table_name(F.col("topic")).alias("table"), "partition", "offset", "ts", "key", "value")


def write_routes(changes: DataFrame, path: str) -> None:
    """Write every distinct event into one folder per table (``table=<name>``), in offset order."""
    routed = route(changes)
    # Range partitioning keeps offset order and splits a large table over many tasks.
    ordered = routed.repartitionByRange("table", "offset").sortWithinPartitions("table", "offset")
    ordered.write.mode("append").partitionBy("table").parquet(path)


def table_events(changes: DataFrame, table: str, distinct: bool = True) -> DataFrame:
    """Events of one table's topic (tombstones included), repeated deliveries dropped if ``distinct``."""
    topic = F.col("topic")
    # Same as table_name(topic) == table, in a form the Parquet scan can filter on.
    events = changes.where((topic == table) | topic.endswith("." + table))
    return distinct_records(events, EVENT_IDENTITY) if distinct else events


def parse_envelopes(events: DataFrame, table: str) -> DataFrame:
    """Events with a non-null value, with the envelope parsed into ``_e``."""
    row = schemas.CATALOG_TABLES[table]
    return events.where(F.col("value").isNotNull()).withColumn(
        "_e", F.from_json("value", schemas.envelope(row))
    )


def flatten(
    changes: DataFrame, table: str, *, op: bool = False, source: bool = False, distinct: bool = True
) -> DataFrame:
    """Flattened change rows of a table: deletes as their old row with ``__deleted`` true.

    ``op`` adds the operation code as ``__op``; ``source`` adds ``__lsn``,
    ``__txId`` and ``__ts_ms`` from the envelope's source block.  Reductions
    to the latest row per key pass ``distinct=False``: a repeated event
    cannot change their result, so the deduplicating shuffle is skipped.
    """
    row = schemas.CATALOG_TABLES[table]
    parsed = parse_envelopes(table_events(changes, table, distinct), table)
    deleted = F.col("_e.op") == "d"
    image = F.when(deleted, F.col("_e.before")).otherwise(F.col("_e.after"))
    extra = []
    if op:
        extra.append(F.col("_e.op").alias("__op"))
    if source:
        extra += [
            F.col("_e.source.lsn").alias("__lsn"),
            F.col("_e.source.txId").alias("__txId"),
            F.col("_e.source.ts_ms").alias("__ts_ms"),
        ]
    flat = parsed.select("offset", "partition", image.alias("_row"), deleted.alias("__deleted"), *extra)
    return flat.select(
        "offset", "partition", *[F.col("_row").getField(f.name).alias(f.name) for f in row.fields], "__deleted", *[c for c in flat.columns if c.startswith("__") and c != "__deleted"]
    )


def unwrap(changes: DataFrame, table: str) -> DataFrame:
    """New row images of inserts, updates and snapshot reads; deletes and tombstones drop out."""
    row = schemas.CATALOG_TABLES[table]
    parsed = parse_envelopes(table_events(changes, table), table).where(F.col("_e.op").isin("r", "c", "u"))
    return parsed.select("offset", *[F.col("_e.after").getField(f.name).alias(f.name) for f in row.fields])


def with_tombstones(changes: DataFrame, table: str) -> DataFrame:
    """Flattened rows plus one row per tombstone, keyed from the event's JSON key."""
    row = schemas.CATALOG_TABLES[table]
    pk = schemas.PRIMARY_KEYS[table]
    flat = flatten(changes, table).drop("partition").withColumn("tombstone", F.lit(False))
    tombstones = (
        table_events(changes, table)
        .where(F.col("value").isNull())
        .select(
            "offset",
            F.lit(True).alias("tombstone"),
            F.get_json_object("key", f"$.{pk}").alias(pk),
        )
    )
    columns = ["offset", "tombstone", *[f.name for f in row.fields], "__deleted"]
    return flat.select(*columns).unionByName(tombstones, allowMissingColumns=True).select(*columns)


def epoch_columns_as_timestamps(df: DataFrame, millis: tuple[str, ...] = ()) -> DataFrame:
    """Audit columns (epoch microseconds) and ``millis`` columns as UTC wall-clock timestamps."""
    out = df
    for c in TIMESTAMP_COLUMNS:
        if c in df.columns:
            out = out.withColumn(c, from_epoch_micros(F.col(c)))
    for c in millis:
        out = out.withColumn(c, from_epoch_millis(F.col(c)))
    return out


def parse_attribute_maps(text: Column) -> Column:
    """The JSON attribute list as ``array<map<string,string>>``; null if it does not parse."""
    return F.try_variant_get(F.try_parse_json(text), "$", "array<map<string,string>>")


def typed_products(changes: DataFrame) -> DataFrame:
    """Flattened product changes with the attribute list typed."""
    flat = flatten(changes, "products")
    return flat.select(
        "offset",
        "product_id",
        "title",
        "description",
        "sku",
        parse_attribute_maps(F.col("attributes_values")).alias("attributes_values"),
        "company_id",
        "created_by",
        "created_at",
        "updated_at",
        "deleted_at",
        "__deleted",
    )


def current_rows(changes: DataFrame, table: str, *, op: bool = True, source: bool = True) -> DataFrame:
    """Current rows of one table: last flattened row per primary key, unless a delete."""
    pk = schemas.PRIMARY_KEYS[table]
    flat = flatten(changes, table, op=op, source=source, distinct=False).where(F.col(pk).isNotNull())
    return latest_by_key(flat, [pk]).where(~F.col("__deleted"))


def current_table(changes: DataFrame, table: str) -> DataFrame:
    """The current rows of ``table`` with its own columns only."""
    row = schemas.CATALOG_TABLES[table]
    return current_rows(changes, table, op=False, source=False).select(*[f.name for f in row.fields])


def current_tables_summary(changes: DataFrame) -> DataFrame:
    """One row per current row of the seven tables: table, primary key, lsn and op of its last change.

    All tables are read in one scan and reduced in one aggregation.
    """
    rows = _events_by_row(changes).select(
        "table", "pk", F.col("_e.source.lsn").alias("lsn"), F.col("_e.op").alias("op"), "partition", "offset"
    )
    return latest_by_key(rows, ["table", "pk"]).where(F.col("op") != "d").select("table", "pk", "lsn", "op")


def _events_by_row(changes: DataFrame) -> DataFrame:
    """Events of all tables with ``table``, the changed row's primary key ``pk`` and the envelope ``_e``.

    Of the row images only the primary keys are parsed.
    """
    keys = StructType([StructField(pk, StringType()) for pk in schemas.PRIMARY_KEYS.values()])
    events = changes.where(F.col("value").isNotNull()).select(
        "*", table_name(F.col("topic")).alias("table"), F.from_json("value", schemas.envelope(keys)).alias("_e")
    )
    deleted = F.col("_e.op") == "d"
    image = F.when(deleted, F.col("_e.before")).otherwise(F.col("_e.after"))
    pk = F.coalesce(*[F.when(F.col("table") == table, image.getField(pk)) for table, pk in schemas.PRIMARY_KEYS.items()])
    return events.withColumn("pk", pk).where(F.col("pk").isNotNull())


def last_events(changes: DataFrame) -> DataFrame:
    """The last event of every catalog row, as a shorter change log with the same current tables.

    Jobs that use several tables store it by topic, so that the whole log is read
    only once and each table then comes from its own folder.
    """
    rows = _events_by_row(changes).select("table", "pk", "topic", "partition", "offset", "value")
    return latest_by_key(rows, ["table", "pk"]).select("topic", "partition", "offset", "value")


def bootstrap_products(changes: DataFrame) -> DataFrame:
    """Product mirror started from the snapshot: snapshot reads first, then changes in offset order.

    ``from_snapshot`` is true for rows never changed after the snapshot.
    """
    flat = flatten(changes, "products", op=True, distinct=False)
    typed = flat.select(
        (F.col("__op") != "r").alias("_after_snapshot"),
        "offset",
        "partition",
        "product_id",
        "title",
        "description",
        "sku",
        parse_attribute_maps(F.col("attributes_values")).alias("attributes_values"),
        "company_id",
        "created_by",
        "created_at",
        "updated_at",
        "deleted_at",
        "__deleted",
        "__op",
    ).where(F.col("product_id").isNotNull())
    last = latest_by_key(typed, ["product_id"], order=("_after_snapshot", "offset", "partition"))
    return last.where(~F.col("__deleted")).select(
        "product_id",
        "title",
        "description",
        "sku",
        "attributes_values",
        "company_id",
        "created_by",
        "created_at",
        "updated_at",
        "deleted_at",
        (F.col("__op") == "r").alias("from_snapshot"),
    )


def keyed_options(changes: DataFrame, with_op: bool = False) -> DataFrame:
    """The options table read as a table keyed by its ``option_id`` column."""
    flat = flatten(changes, "options", op=True, source=True, distinct=False).where(F.col("option_id").isNotNull())
    last = latest_by_key(flat, ["option_id"]).where(~F.col("__deleted"))
    columns = ["option_id", "name", "inturn_type", "type", *TIMESTAMP_COLUMNS, "__lsn"]
    if with_op:
        columns.append("__op")
    return epoch_columns_as_timestamps(last.select(*columns))


def rekey(flat: DataFrame, column: str) -> DataFrame:
    """Make a value column the record key.  A stream keyed by a non-unique column stays a stream."""
    return flat.withColumn("new_key", F.col(column))


def last_value_per_label(attribute_maps: Column) -> Column:
    """A list of ``{label, value}`` maps as one ``label -> value`` map; a repeated label keeps its last value."""
    entries = F.transform(
        F.filter(attribute_maps, lambda m: m.getItem("label").isNotNull()),
        lambda m: F.struct(m.getItem("label").alias("k"), m.getItem("value").alias("v")),
    )
    last = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.size(entries)), lambda x: x.getField("k") == e.getField("k")),
    )
    return F.map_from_entries(last)


def products_keyed_by_record_key(changes: DataFrame) -> DataFrame:
    """Product change rows with the record key as ``id`` beside a ``label -> value`` attribute map."""
    events = parse_envelopes(table_events(changes, "products"), "products")
    deleted = F.col("_e.op") == "d"
    image = F.when(deleted, F.col("_e.before")).otherwise(F.col("_e.after"))
    rows = events.select("offset", "key", image.alias("_row"), deleted.alias("__deleted"))
    return rows.select(
        "offset",
        F.get_json_object("key", "$.product_id").alias("id"),
        F.col("_row.title").alias("title"),
        F.col("_row.sku").alias("sku"),
        last_value_per_label(parse_attribute_maps(F.col("_row.attributes_values"))).alias("attributes"),
        "__deleted",
    )


def bootstrap_table(snapshot: DataFrame, changes: DataFrame, table: str) -> DataFrame:
    """Current rows of ``table`` started from a snapshot of it, then its change events in offset order.

    ``snapshot`` holds the table's rows as read at the snapshot position
    (for example with ``spark.read.jdbc``); it comes before every change
    event.  ``from_snapshot`` is true for rows no event changed since.
    """
    row = schemas.CATALOG_TABLES[table]
    pk = schemas.PRIMARY_KEYS[table]
    columns = [f.name for f in row.fields]
    seeded = snapshot.select(
        F.lit(False).alias("_after_snapshot"),
        F.lit(-1).cast("bigint").alias("offset"),
        F.lit(-1).alias("partition"),
        *[F.col(c).cast(row[c].dataType) for c in columns],
        F.lit(False).alias("__deleted"),
        F.lit("r").alias("__op"),
    )
    events = flatten(changes, table, op=True, distinct=False).select(
        F.lit(True).alias("_after_snapshot"), "offset", "partition", *columns, "__deleted", "__op"
    )
    rows = seeded.unionByName(events).where(F.col(pk).isNotNull())
    last = latest_by_key(rows, [pk], order=("_after_snapshot", "offset", "partition"))
    return last.where(~F.col("__deleted")).select(*columns, (~F.col("_after_snapshot")).alias("from_snapshot"))
