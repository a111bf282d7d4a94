"""Writers that persist the job outputs: tables, quarantines and keyed logs.

Each writer takes the session, the folder of input tables and an output
folder, and writes Parquet under it (replacing what a previous run wrote
there).  The jobs in ``changeviews.jobs`` return the same rows as DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeviews import jobs, schemas
from changeviews.functions.json_decode import REJECTED
from changeviews.functions.json_encode import encode_json
from changeviews.operators.changes import UPSERT, table_changes
from changeviews.plans import catalog, cdc
from changeviews.session import stored
from changeviews.sources import errors, lines
from changeviews.sources.endpoints import Endpoint
from changeviews.sources.tables import read_table


def keyed_log(df: DataFrame, key: str) -> DataFrame:
    """Rows as keyed log records: ``key`` and the row's other columns as JSON text (nulls written out)."""
    body = F.struct(*[c for c in df.columns if c != key])
    return df.select(F.col(key).alias("key"), encode_json(body).alias("value"))


def write_variant_documents(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write the documents keyed by variant, and the quarantine of rejected records beside them."""
    jobs.variant_documents(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/documents")
    jobs.rejected_records(spark, tables_dir).write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def write_current_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write one typed current-state table per catalog table, from the change log."""
    changes = stored(cdc.last_events(read_table(spark, tables_dir, "db_changes")), "last-events", "topic")
    for table in schemas.CATALOG_TABLES:
        cdc.current_table(changes, table).write.mode("overwrite").parquet(f"{out_dir}/{table}")


def write_records_from_tables(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write variant and package records built from the normalized tables as keyed JSON logs."""
    keyed_log(jobs.variants_from_tables(spark, tables_dir), "id").write.mode("overwrite").parquet(
        f"{out_dir}/variant_records"
    )
    keyed_log(jobs.packages_from_tables(spark, tables_dir), "id").write.mode("overwrite").parquet(
        f"{out_dir}/package_records"
    )


def load_bulk_lines(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Append bulk ``key:json`` lines to one log folder per topic; set lines without a colon aside."""
    rows = read_table(spark, tables_dir, "load_lines")
    lines.append_to_topic_logs(lines.keyed_records(rows), f"{out_dir}/topics")
    lines.quarantined_lines(rows).write.mode("append").parquet(f"{out_dir}/quarantine")


def publish_changes(changes: DataFrame, sink: Endpoint) -> None:
    """Append document changes to a keyed sink: whole documents as JSON, deletes as null values."""
    body = F.struct(*schemas.DOCUMENT_FIELDS[1:])
    sink.append(changes.select("key", F.when(F.col("op") == UPSERT, encode_json(body)).alias("value")))


def load_files(
    spark: SparkSession, rows: DataFrame, logs: Mapping[str, Endpoint], changelog: Endpoint, quarantine: Endpoint
) -> None:
    """Load bulk ``key:json`` lines into the logs and publish the documents that change.

    ``rows`` are lines as ``lines.read_line_files`` gives them; ``logs`` has an endpoint for
    each of the three logs.  Lines without a colon and records that don't decode are set
    aside as (log, key, value, reason).  The logs grow last, so a load that failed half-way can
    be run again and publishes the same changes.
    """
    records = lines.keyed_records(rows)
    stored = {name: logs[name].read(spark) for name in jobs.LOGS}
    publish_changes(jobs.changes_of_load(stored, records), changelog)
    place = F.concat_ws(":", "file", "line_no")
    bad = lines.quarantined_lines(rows).select(F.lit("lines").alias("log"), place.alias("key"), F.col("line").alias("value"), "reason")
    placed = {name: lines.after_log(records, jobs.LOAD_TOPICS[name], stored[name]) for name in jobs.LOGS}
    for name, decode in jobs.LOGS.items():
        rejected = catalog.decode_records_with_value(placed[name], decode).where(F.col("status") == REJECTED)
        bad = bad.unionByName(rejected.select(F.lit(name).alias("log"), "key", "value", "reason"))
    quarantine.append(bad)
    for name, log in logs.items():
        log.append(placed[name])


def resend_failed(spark: SparkSession, tables_dir: str, sink: Endpoint, unnamed: Endpoint) -> None:
    """Send refused documents to the index again as they are now; set messages aside that name none."""
    publish_changes(jobs.resend_failed_documents(spark, tables_dir), sink)
    errors.unnamed_messages(read_table(spark, tables_dir, "sink_errors")).write.format(unnamed.format).options(
        **unnamed.options
    ).mode("append").save()


def readmit_rejected(spark: SparkSession, tables_dir: str, out_dir: str, changelog: Endpoint) -> None:
    """Accept records with fields new to the schemas in what ``write_variant_documents`` wrote to ``out_dir``.

    Publishes the documents that change, replaces the documents, and takes the readmitted records out of the
    quarantine, in this order: a run that failed can be repeated, and one after it changes nothing.
    """
    logs = [read_table(spark, tables_dir, name) for name in jobs.LOGS]
    documents = stored(catalog.CatalogState(*logs, ignore_unknown=True).documents(), "readmitted-documents")
    publish_changes(table_changes(spark.read.parquet(f"{out_dir}/documents"), documents, "key"), changelog)
    documents.write.mode("overwrite").parquet(f"{out_dir}/documents")
    readmitted = jobs.readmit_rejected_records(spark, tables_dir)
    left = spark.read.parquet(f"{out_dir}/quarantine").join(readmitted, ["log", "partition", "offset"], "left_anti")
    # Written elsewhere first: a table can't be replaced by rows still being read from it.
    stored(left, "quarantine").write.mode("overwrite").parquet(f"{out_dir}/quarantine")


def write_change_routes(spark: SparkSession, tables_dir: str, out_dir: str) -> None:
    """Write every change event into one folder per table."""
    cdc.write_routes(read_table(spark, tables_dir, "db_changes"), f"{out_dir}/routes")
