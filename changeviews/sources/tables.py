"""Read the input tables of a catalog folder.

Every table is Parquet, either one file ``<name>.parquet`` or a folder of
that name.  Reads are lazy, so filters and column choices made later reach
the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ENTITY_LOGS = ("variant_records", "package_records", "quantity_records")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(tables_dir: str, name: str) -> str:
    """Path for streaming the table ``name``.

    A file stream source needs a folder or a glob; the one-item glob
    ``{name.parquet}`` matches the single file or the folder of that name.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"
