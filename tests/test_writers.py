"""The writers produce the same rows as the jobs, in the promised layout."""

from __future__ import annotations

import json
import os

from changeviews import jobs, schemas, writers


def test_writers_round_trip(spark, data_dir, tmp_path):
    tables = os.path.join(data_dir, "sf0.001")
    out = str(tmp_path)
    writers.write_variant_documents(spark, tables, out)
    assert spark.read.parquet(f"{out}/documents").count() == jobs.variant_documents(spark, tables).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == jobs.rejected_records(spark, tables).count()
    writers.write_current_tables(spark, tables, out)
    assert set(schemas.CATALOG_TABLES) <= set(os.listdir(out))
    writers.write_records_from_tables(spark, tables, out)
    record = spark.read.parquet(f"{out}/package_records").first()
    assert set(json.loads(record["value"])) == set(schemas.PACKAGE_FIELDS) - {"id"}
    writers.load_bulk_lines(spark, tables, out)
    loaded = spark.read.parquet(f"{out}/topics").count()
    assert loaded == jobs.bulk_line_load(spark, tables).count()
    writers.write_change_routes(spark, tables, out)
    assert spark.read.parquet(f"{out}/routes").count() == jobs.cdc_route(spark, tables).count()
