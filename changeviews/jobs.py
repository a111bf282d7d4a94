"""Ready-to-run jobs, one per output table.

Each job takes a ``SparkSession`` and the folder holding the input tables
(``variant_records``, ``package_records``, ``quantity_records``,
``db_changes``, ``load_lines``, ``sink_errors``) and returns a DataFrame.
Nothing is collected to the driver: callers write or inspect the result.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import schemas
from changeviews.functions.json_decode import OK, REJECTED, TOMBSTONE
from changeviews.functions.json_encode import encode_json
from changeviews.operators.changelog import distinct_records, latest_by_key, window_start
from changeviews.operators.changes import table_drift
from changeviews.plans import catalog, cdc, history, normalized
from changeviews.plans.document_changes import document_changes
from changeviews.session import stored
from changeviews.sources import errors, lines
from changeviews.sources.tables import read_table

# Default point in time for the jobs that compare two states of the documents.
DEFAULT_CUTOFF = "2026-04-01 00:00:00"

LOGS = {
    "variant_records": catalog.decode_variant_log,
    "package_records": catalog.decode_package_log,
    "quantity_records": catalog.decode_quantity_log,
}

# The bulk-load topic that feeds each log.
LOAD_TOPICS = {"variant_records": "variants", "package_records": "packages", "quantity_records": "quantities"}


def _log(spark: SparkSession, tables_dir: str, name: str, before: str | None = None) -> DataFrame:
    df = read_table(spark, tables_dir, name)
    if before is not None:
        df = df.where(F.col("ts") < F.to_timestamp(F.lit(before + "Z")))
    return df


def catalog_state(spark: SparkSession, tables_dir: str, before: str | None = None) -> catalog.CatalogState:
    """Reduced catalog state of a folder, optionally from records produced before a time (UTC)."""
    return catalog.CatalogState(*[_log(spark, tables_dir, name, before) for name in LOGS])


# ---------------------------------------------------------------- decoding


def _decoded(spark: SparkSession, tables_dir: str, name: str, fields: list[str]) -> DataFrame:
    # Repeated deliveries are dropped before decoding: the shuffle carries raw text, and each record is decoded once.
    decoded = LOGS[name](distinct_records(read_table(spark, tables_dir, name)))
    return decoded.select("partition", "offset", "key", "status", "reason", *fields)


def decode_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct variant record, typed, with its status and rejection reason."""
    return _decoded(spark, tables_dir, "variant_records", schemas.VARIANT_FIELDS)


def decode_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct package record, typed, with its status and rejection reason."""
    return _decoded(spark, tables_dir, "package_records", schemas.PACKAGE_FIELDS)


def decode_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct quantity record, typed, with its status and rejection reason."""
    return _decoded(spark, tables_dir, "quantity_records", schemas.QUANTITY_FIELDS)


def rejected_records(spark: SparkSession, tables_dir: str, fail: bool = False) -> DataFrame:
    """Quarantine of the records of the three entity logs that cannot be decoded.

    With ``fail=True`` the job stops at the first rejected record instead.
    """
    parts = []
    for name, decode in LOGS.items():
        raw = distinct_records(read_table(spark, tables_dir, name))
        decoded = catalog.decode_records_with_value(raw, decode)
        parts.append(
            decoded.where(F.col("status") == REJECTED).select(
                F.lit(name).alias("log"), "partition", "offset", "key", "value", "reason"
            )
        )
    out = reduce(DataFrame.unionByName, parts)
    if fail:  # in a filter, so that a count stops as well
        where = F.concat_ws(" ", F.lit("rejected record in"), "log", F.lit("at offset"), "offset", F.lit(":"), "reason")
        out = out.where(F.raise_error(where).cast("boolean"))
    return out


def readmit_rejected_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records that are fine once fields new to the schemas are ignored, and whether they are current.

    ``writers.readmit_rejected`` takes them into the stored documents and out of the quarantine.
    """
    parts = []
    for name, decode in LOGS.items():
        decoded = decode(distinct_records(read_table(spark, tables_dir, name)), ignore_unknown=True)
        if name == "quantity_records":  # a tombstone replaces no quantity
            found = catalog.readmitted(decoded, ["key", "groupId"], F.col("status") == OK)
        else:
            found = catalog.readmitted(decoded, ["key"], F.col("status") != REJECTED)
        parts.append(found.select(F.lit(name).alias("log"), *found.columns))
    return reduce(DataFrame.unionByName, parts)


def drop_null_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that tables and aggregations use: null keys dropped, null quantity values dropped."""
    parts = []
    for name in LOGS:
        df = read_table(spark, tables_dir, name).where(F.col("key").isNotNull())
        if name == "quantity_records":
            df = df.where(F.col("value").isNotNull())
        parts.append(df.select(F.lit(name).alias("log"), "partition", "offset", "ts", "key", "value"))
    return distinct_records(reduce(DataFrame.unionByName, parts), ("log", "partition", "offset"))


# ---------------------------------------------------------- reduced tables


def latest_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current variant of every key: its last accepted record, deleted keys removed."""
    return catalog_state(spark, tables_dir).variants


def latest_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current package of every key: its last accepted record, deleted keys removed."""
    return catalog_state(spark, tables_dir).packages


def quantities_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest stock quantity of every (package key, group)."""
    return catalog_state(spark, tables_dir).quantities


def packages_with_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current package with its quantities sorted by group."""
    return catalog_state(spark, tables_dir).packages_with_quantities()


def fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One copy of each current package per member-list entry."""
    return catalog.fan_out(catalog_state(spark, tables_dir).packages_with_quantities())


def packages_by_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One package copy per (variant id, package id)."""
    return catalog.packages_by_variant(catalog_state(spark, tables_dir).packages_with_quantities())


def variants_with_packages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(variant, package id, package key) for every current variant a current package lists."""
    state = catalog_state(spark, tables_dir)
    return catalog.variants_with_packages(catalog.membership_edges(state.packages), state.variants)


def unknown_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Members of current packages that name no current variant."""
    state = catalog_state(spark, tables_dir)
    listed = (
        state.packages.select(F.col("key").alias("package_key"), F.explode("variants.variantId").alias("variant_id"))
        .where(F.col("variant_id").isNotNull())
        .groupBy("package_key", "variant_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_listed"))
    )
    live = state.variants.select(F.col("key").alias("variant_id"))
    last = catalog.last_accepted(state.decoded_variants).select(
        F.col("key").alias("variant_id"), F.col("status").alias("_last")
    )
    missing = listed.join(live, "variant_id", "left_anti").join(last, "variant_id", "left")
    return missing.select(
        "package_key",
        "variant_id",
        "n_listed",
        F.when(F.col("_last") == TOMBSTONE, "deleted").otherwise("unknown").alias("state"),
    )


def pending_quantities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package keys holding quantities but no current package."""
    state = catalog_state(spark, tables_dir)
    held = state.quantities.groupBy("package_key").agg(
        F.count(F.lit(1)).cast("int").alias("n_groups"), F.sum("quantity").cast("bigint").alias("total")
    )
    live = state.packages.select(F.col("key").alias("package_key"))
    last = catalog.last_accepted(state.decoded_packages).select(
        F.col("key").alias("package_key"), F.col("status").alias("_last")
    )
    waiting = held.join(live, "package_key", "left_anti").join(last, "package_key", "left")
    return waiting.select(
        "package_key",
        "n_groups",
        "total",
        F.when(F.col("_last") == TOMBSTONE, "deleted").otherwise("never").alias("state"),
    )


def variants_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current variants of each product, ordered by position, then key."""
    variants = catalog_state(spark, tables_dir).variants.where(F.col("productId").isNotNull())
    ordered = variants.groupBy(F.col("productId").alias("product_id")).agg(
        F.sort_array(F.collect_list(F.struct("position", "key"))).alias("_v")
    )
    return ordered.select(
        "product_id",
        F.transform("_v", lambda x: x.getField("key")).alias("variant_ids"),
        F.size("_v").alias("n_variants"),
    )


# --------------------------------------------------------------- documents


def variant_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nested document per packaged current variant."""
    return catalog_state(spark, tables_dir).documents()


def documents_with_unpackaged(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents for every current variant; unpackaged ones get empty lists."""
    return catalog_state(spark, tables_dir).documents(include_unpackaged=True)


def documents_as_of(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Documents as they stood at ``cutoff`` (UTC): built from records produced before it."""
    return catalog_state(spark, tables_dir, before=cutoff).documents()


def document_package_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents flattened to one row per variant, package and stock group."""
    state = catalog_state(spark, tables_dir)
    return catalog.document_rows(state.document_edges(), state.quantities)


def document_checksum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of packages and total listed stock of every document."""
    state = catalog_state(spark, tables_dir)
    return catalog.document_checksums(state.document_edges(), state.quantities)


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as keyed JSON text, null fields written out."""
    docs = variant_documents(spark, tables_dir)
    body = F.struct(*[c for c in schemas.DOCUMENT_FIELDS if c != "key"])
    return docs.select("key", encode_json(body).alias("json"))


def table_changes(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Upserts and deletes that lead from the documents at ``cutoff`` to the current ones."""
    logs = [read_table(spark, tables_dir, name) for name in LOGS]
    return document_changes(*logs, earlier=F.col("ts") < F.to_timestamp(F.lit(cutoff + "Z")))


def load_files_into_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that change when the bulk lines are placed after the end of their logs.

    ``writers.load_files`` does the same for logs and sinks of any format, and appends the lines.
    """
    records = lines.keyed_records(read_table(spark, tables_dir, "load_lines"))
    return changes_of_load({name: read_table(spark, tables_dir, name) for name in LOGS}, records)


def changes_of_load(logs: Mapping[str, DataFrame], records: DataFrame) -> DataFrame:
    """Upserts and deletes that follow from appending bulk ``records`` to the three logs."""
    extended = [
        log.select(*schemas.KEYED_LOG.fieldNames(), F.lit(True).alias("_stored")).unionByName(
            lines.after_log(records, LOAD_TOPICS[name], log).withColumn("_stored", F.lit(False))
        )
        for name, log in logs.items()
    ]
    return document_changes(*extended, earlier=F.col("_stored"))


def resend_failed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that the index refused, as they are now; a delete where there is none any more."""
    failed = errors.failed_documents(read_table(spark, tables_dir, "sink_errors"))
    state = catalog_state(spark, tables_dir)
    wanted = state.variants.join(failed.select("key"), "key", "left_semi")
    found = catalog.build_documents(wanted, state.packages, state.quantities).withColumn("op", F.lit("upsert"))
    return failed.join(found, "key", "left").select(
        "key", "failures", "statuses", F.coalesce("op", F.lit("delete")).alias("op"), *schemas.DOCUMENT_FIELDS[1:]
    )


# ------------------------------------------------------------------ history


def catalog_row_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every catalog row with the time it was valid and its unchanged long values restored."""
    return history.row_history(_changes(spark, tables_dir))


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.quantity_facts(catalog.decode_quantity_log(read_table(spark, tables_dir, "quantity_records")))


def _presence(spark: SparkSession, tables_dir: str) -> history.Presence:
    variants, packages = (LOGS[name](read_table(spark, tables_dir, name)) for name in ("variant_records", "package_records"))
    return history.Presence(variants, packages)


def stock_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each group's number of packages and total stock at the end of every day."""
    return history.stock_by_day(_facts(spark, tables_dir))


def stock_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each variant was in stock for each group."""
    return history.stock_periods(_presence(spark, tables_dir), _facts(spark, tables_dir))


def document_change_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and log, accepted records and the documents they emit again: the load on triggers and index writers."""
    return history.document_change_rates(_presence(spark, tables_dir), _facts(spark, tables_dir))


def price_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every price of every variant with the time it held."""
    return history.price_history(catalog.decode_variant_log(read_table(spark, tables_dir, "variant_records")))


def topic_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variants and packages that differ between the logs and the database tables."""
    state, tables = catalog_state(spark, tables_dir), _stored_tables(spark, tables_dir)
    only = ("only_log", "only_database")
    fields = [f for f in schemas.VARIANT_FIELDS if f != "pricing"]  # the database has no prices
    by_id = [df.withColumn("key", F.col("id")) for df in (tables.variant_records(), tables.package_records())]
    variants = table_drift(state.variants, by_id[0], "key", fields, only)
    packages = table_drift(state.packages, by_id[1], "key", schemas.PACKAGE_FIELDS, only)
    return variants.select(F.lit("variant").alias("entity"), "*").unionByName(packages.select(F.lit("package").alias("entity"), "*"))


# ------------------------------------------------------------- log upkeep


def compact_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each entity log compacted to its last record per key (per group for quantities)."""
    parts = []
    for name, decode in LOGS.items():
        raw = read_table(spark, tables_dir, name)
        decoded = catalog.decode_records_with_value(raw, decode)
        if name == "quantity_records":
            kept = decoded.where(F.col("status") == OK).withColumn("group_id", F.col("groupId"))
        else:
            kept = decoded.where(F.col("status") != REJECTED).withColumn("group_id", F.lit(None).cast("string"))
        slim = kept.select("key", "group_id", "partition", "offset", "ts", "value")
        parts.append(latest_by_key(slim, ["key", "group_id"]).select(F.lit(name).alias("log"), *slim.columns))
    return reduce(DataFrame.unionByName, parts)


def coalesce_updates(spark: SparkSession, tables_dir: str, interval_ms: int = 500) -> DataFrame:
    """Last record per key within each commit interval, tombstones kept."""
    parts = []
    for name, decode in LOGS.items():
        raw = read_table(spark, tables_dir, name)
        if name == "quantity_records":
            raw = raw.where(F.col("value").isNotNull())
        decoded = catalog.decode_records_with_value(raw, decode).where(F.col("status") != REJECTED)
        slim = decoded.select(
            F.lit(name).alias("log"),
            "key",
            window_start(F.col("ts"), interval_ms).alias("window_start"),
            "partition",
            "offset",
            "value",
        )
        parts.append(latest_by_key(slim, ["log", "key", "window_start"]))
    return reduce(DataFrame.unionByName, parts)


# ------------------------------------------------------- database changes


def _changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "db_changes")


def cdc_route(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every change event tagged with the table it belongs to."""
    return cdc.route(_changes(spark, tables_dir))


def cdc_unwrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant change envelopes replaced by their new row images."""
    return cdc.unwrap(_changes(spark, tables_dir), "variants")


def cdc_delete_rewrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened variant changes; a delete becomes its old row flagged as deleted."""
    return cdc.flatten(_changes(spark, tables_dir), "variants").drop("partition")


def cdc_operation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened variant changes with their operation code."""
    return cdc.flatten(_changes(spark, tables_dir), "variants", op=True).drop("partition")


def cdc_source_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened variant changes with log position, transaction id and commit time."""
    return cdc.flatten(_changes(spark, tables_dir), "variants", source=True).drop("partition")


def cdc_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch numbers of flattened variant changes as UTC timestamps."""
    flat = cdc.flatten(_changes(spark, tables_dir), "variants", source=True)
    return cdc.epoch_columns_as_timestamps(flat, millis=("__ts_ms",)).select(
        "offset", "variant_id", "created_at", "updated_at", "deleted_at", "__ts_ms"
    )


def cdc_tombstones(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened variant changes plus the tombstone that follows each delete."""
    return cdc.with_tombstones(_changes(spark, tables_dir), "variants")


def typed_cdc_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flattened product changes with the attribute list typed."""
    return cdc.typed_products(_changes(spark, tables_dir))


def column_keyed_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The options table keyed by its option_id column."""
    return cdc.keyed_options(_changes(spark, tables_dir))


def cdc_table_mirror(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Options change events streamed into a store keyed by option id; returns the store content.

    Each change replaces the whole document of its key; a delete removes it.
    """
    from changeviews.session import fresh_dir
    from changeviews.sources.tables import stream_path
    from changeviews.streaming.store import start_table_mirror

    query, store = start_table_mirror(spark, stream_path(tables_dir, "db_changes"), "options", fresh_dir(spark, "cdc_table_mirror"))
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    columns = ["option_id", "name", "inturn_type", "type", "created_at", "updated_at", "deleted_at", "__lsn", "__op"]
    content = store.content()
    if content is None:
        return cdc.keyed_options(_changes(spark, tables_dir).limit(0), with_op=True).select(*columns)
    return content.select(*columns)


def cdc_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product mirror started from the snapshot, then later changes in order."""
    return cdc.bootstrap_products(_changes(spark, tables_dir))


def cdc_current_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current rows of all seven catalog tables: table, key, lsn and op of the last change."""
    return cdc.current_tables_summary(_changes(spark, tables_dir))


def rekey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option value changes rekeyed by their product id."""
    flat = cdc.flatten(_changes(spark, tables_dir), "product_option_values")
    return cdc.rekey(flat, "product_id").select(
        "offset", "new_key", "product_option_value_id", "option_id", "value", "__deleted"
    )


def product_attributes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each current product's attribute list as (list place, name, value) rows."""
    products = cdc.bootstrap_products(_changes(spark, tables_dir))
    entries = products.select("product_id", F.posexplode("attributes_values").alias("attr_index", "_m"))
    return entries.select("product_id", "attr_index", F.explode("_m").alias("name", "value"))


def _tables(spark: SparkSession, tables_dir: str) -> normalized.CatalogTables:
    return normalized.CatalogTables(_changes(spark, tables_dir))


def _stored_tables(spark: SparkSession, tables_dir: str) -> normalized.CatalogTables:
    """The current tables for jobs that use many of them: one scan of the change log serves all."""
    return normalized.CatalogTables(stored(cdc.last_events(_changes(spark, tables_dir)), "last-events", "topic"))


def key_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Primary and unique keys held by more than one current catalog row."""
    return _stored_tables(spark, tables_dir).key_violations()


def row_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current catalog rows missing required values or with an unknown option type."""
    return _stored_tables(spark, tables_dir).row_violations()


def product_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each option value with its option definition."""
    return _tables(spark, tables_dir).product_options()


def products_with_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each product with its option values."""
    return _tables(spark, tables_dir).products_with_options()


def variant_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each variant link resolved to its option value and option."""
    return _tables(spark, tables_dir).variant_options()


def variants_with_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each variant with its resolved options."""
    return _tables(spark, tables_dir).variants_with_options()


def variants_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant records, in the variant log shape, built from the normalized tables."""
    return _stored_tables(spark, tables_dir).variant_records()


def packages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Package records, in the package log shape, built from the normalized tables."""
    return _stored_tables(spark, tables_dir).package_records()


def units_per_package(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package's unit count as the sum of its member ratios."""
    return _tables(spark, tables_dir).units_per_package()


def package_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each package classified as loose, single or multi."""
    return _tables(spark, tables_dir).package_type()


def documents_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Variant documents built from the normalized tables and the quantity log."""
    tables = _stored_tables(spark, tables_dir)
    variants = tables.variant_records().withColumn("key", F.col("id"))
    packages = tables.package_records().withColumn("key", F.col("id"))
    quantities = catalog_state(spark, tables_dir).quantities
    return catalog.build_documents(variants, packages, quantities)


# ------------------------------------------------------------ text inputs


def bulk_line_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk ``key:json`` lines as keyed records of the variant, package or quantity topic."""
    return lines.keyed_records(read_table(spark, tables_dir, "load_lines"))


def bulk_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk lines set aside because no colon separates key and value."""
    return lines.quarantined_lines(read_table(spark, tables_dir, "load_lines"))


def sink_error_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index error messages that fit one delimited column."""
    return errors.messages(read_table(spark, tables_dir, "sink_errors"))


def sink_error_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index error messages that hold several fields or are badly quoted."""
    return errors.rejected_messages(read_table(spark, tables_dir, "sink_errors"))


# -------------------------------------------------- incremental and stream


def _log_sources(tables_dir: str) -> dict[str, str]:
    from changeviews.sources.tables import stream_path

    return {name: stream_path(tables_dir, name) for name in LOGS}


def replay_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild every document from the first record of each log into a fresh location, then stop."""
    from changeviews.session import fresh_dir
    from changeviews.streaming.runner import run_document_stream

    pipeline = run_document_stream(spark, _log_sources(tables_dir), fresh_dir(spark, "replay_backfill"))
    return pipeline.documents()


def variant_documents_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the three logs into the document store and return the store once caught up."""
    from changeviews.session import fresh_dir
    from changeviews.streaming.runner import run_document_stream

    pipeline = run_document_stream(spark, _log_sources(tables_dir), fresh_dir(spark, "variant_documents_stream"))
    return pipeline.documents()


def document_upsert_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed document store after every streamed change is applied."""
    from changeviews.session import fresh_dir
    from changeviews.streaming.runner import run_document_stream

    pipeline = run_document_stream(spark, _log_sources(tables_dir), fresh_dir(spark, "document_upsert_sink"))
    return pipeline.documents()


def changelog_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published change log reduced to its last record per key (null value = tombstone)."""
    from changeviews.session import fresh_dir
    from changeviews.streaming.runner import run_document_stream

    pipeline = run_document_stream(spark, _log_sources(tables_dir), fresh_dir(spark, "changelog_sink"))
    return latest_by_key(pipeline.changelog(), ["key"], order=["batch_id"]).select("key", "value")


def incremental_refresh(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Documents stored as of ``cutoff``, refreshed with the records produced from then on.

    Returns the upserts and deletes of the refresh; only affected variants
    are rebuilt.
    """
    from changeviews.session import fresh_dir
    from changeviews.streaming.documents import DocumentPipeline, as_records

    def records(before: bool) -> DataFrame:
        parts = []
        for name in LOGS:
            df = read_table(spark, tables_dir, name)
            edge = F.to_timestamp(F.lit(cutoff + "Z"))
            df = df.where(F.col("ts") < edge) if before else df.where(F.col("ts") >= edge)
            parts.append(as_records(df, name))
        return reduce(DataFrame.unionByName, parts)

    pipeline = DocumentPipeline(spark, fresh_dir(spark, "incremental_refresh"))
    pipeline.process(records(before=True), 0)
    pipeline.snapshot(0)
    pipeline.process(records(before=False), 1)
    return pipeline.changes(1)


def quantity_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every accepted quantity record as its own typed fact, read as a stream."""
    from changeviews.session import fresh_dir
    from changeviews.sources.tables import stream_path
    from changeviews.streaming import facts

    raw = spark.readStream.schema(schemas.KEYED_LOG).parquet(stream_path(tables_dir, "quantity_records"))
    return facts.run_quantity_facts(raw, fresh_dir(spark, "quantity_stream")).facts().select("partition", "offset", "ts", "key", "packageId", "groupId", "quantity")


# ------------------------------------------------------------ original output


def accumulated_membership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every package any version ever listed per variant, with the copy the variant last got."""
    from changeviews.plans import legacy

    state = catalog_state(spark, tables_dir)
    return legacy.accumulated_membership(state.decoded_packages, catalog.quantity_facts(state.decoded_quantities))


def legacy_variant_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents as the original job leaves them: frozen stale package copies, inturnVariantId = id."""
    from changeviews.plans import legacy

    return legacy.legacy_documents(catalog_state(spark, tables_dir))


# ------------------------------------------------------------- list records


def encode_record_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each variant's package list exported as one keyed JSON array (nulls written out)."""
    docs = variant_documents(spark, tables_dir)
    return docs.select("key", encode_json(F.col("packages")).alias("value"))


def decode_record_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keyed JSON arrays of package records decoded into typed lists (round trip of the export)."""
    from changeviews.functions.json_decode import decode_list_records

    exported = encode_record_lists(spark, tables_dir)
    return decode_list_records(exported, schemas.PACKAGE, zero_fields={"unitsPerPackage", "ratio"})


def key_column_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product change rows with the record key as ``id`` and attributes as a map."""
    return cdc.products_keyed_by_record_key(_changes(spark, tables_dir))


# ------------------------------------------------------------ table upkeep


def _feed_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Option kinds named by the current variants: (inturn_type, name), the name of the newest variant."""
    variants = catalog_state(spark, tables_dir).variants
    named = variants.select("offset", "partition", F.explode("options").alias("o")).where(
        F.col("o.inturnType").isNotNull()
    )
    return named.groupBy(F.col("o.inturnType").alias("inturn_type")).agg(
        F.max_by(F.col("o.name"), F.struct("offset", "partition")).alias("name")
    )


def insert_with_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The options table with the kinds of options and attributes that variants have but the table lacks.

    Only names and kinds are given; ids, type and creation time take their defaults.
    """
    from changeviews.operators import maintenance

    options = cdc.current_table(_changes(spark, tables_dir), "options")
    attributes = catalog_state(spark, tables_dir).variants.select(F.explode("attributes").alias("a")).select("a.*")
    labels = attributes.where("inturnType is not null").groupBy(F.col("inturnType").alias("inturn_type")).agg(F.min("label").alias("name"))
    feed = _feed_options(spark, tables_dir)
    feed = feed.unionByName(labels.join(feed, "inturn_type", "left_anti"))
    missing = feed.join(options.select("inturn_type"), "inturn_type", "left_anti")
    return maintenance.insert_with_defaults(options, missing, maintenance.catalog_defaults("options"))


def update_with_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The options table renamed after the variant feed, every matched row stamped with the current time."""
    from changeviews.operators import maintenance

    options = cdc.current_table(_changes(spark, tables_dir), "options")
    return maintenance.update_with_audit(options, _feed_options(spark, tables_dir), ["inturn_type"])


def delete_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The variants table without the variants whose last accepted record in the variant log deletes them."""
    from changeviews.operators import maintenance

    variants = cdc.current_table(_changes(spark, tables_dir), "variants")
    deleted = catalog.last_accepted(catalog_state(spark, tables_dir).decoded_variants).where(
        F.col("status") == TOMBSTONE
    )
    return maintenance.delete_by_key(variants, deleted.select(F.col("key").alias("variant_id")), "variant_id")


def truncate_reload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the seven current catalog tables, then empty and reload them from their snapshot rows.

    Returns each table's row count after the reload.
    """
    from changeviews.operators import maintenance
    from changeviews.session import fresh_dir

    root = fresh_dir(spark, "truncate_reload")
    changes = stored(_changes(spark, tables_dir), "changes-by-topic", "topic")
    counts = []
    for table, row in schemas.CATALOG_TABLES.items():
        snapshot = cdc.parse_envelopes(cdc.table_events(changes, table), table).where(F.col("_e.op") == "r")
        seed = snapshot.select(*[F.col("_e.after").getField(f.name).alias(f.name) for f in row.fields])
        cdc.current_table(changes, table).write.parquet(f"{root}/{table}")
        reloaded = maintenance.truncate_reload(spark, f"{root}/{table}", seed)
        counts.append(reloaded.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table"), "rows"))
    return reduce(DataFrame.unionByName, counts)
