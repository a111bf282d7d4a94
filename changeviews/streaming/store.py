"""A keyed document store on Parquet, and the streaming table mirror built on it.

The store replaces whole documents by key and removes a document when a
delete arrives.  Each applied batch is written as its own partition
(``batch_id=N``, replaced on a rerun), and the content is the newest
change per key in log order -- so re-delivering a batch, or the same change
in a later batch, has no further effect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from changeviews.operators.changelog import latest_by_key
from changeviews.plans import cdc


class KeyedStore:
    """Whole-document upserts and deletes by ``key`` columns, ordered by ``order`` columns."""

    def __init__(self, spark: SparkSession, root: str, key: list[str], order: list[str]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.order = list(order)

    def apply(self, changes: DataFrame, batch_id: int, deleted: str = "__deleted") -> None:
        """Apply one batch of change rows; ``deleted`` marks the rows that remove their key."""
        reduced = latest_by_key(changes, self.key, order=self.order)
        (
            reduced.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            .withColumnRenamed(deleted, "_deleted")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(self.root)
        )

    def content(self) -> DataFrame | None:
        """The stored documents: the newest change per key, unless it removes the key."""
        try:
            stored = self.spark.read.parquet(self.root)
        except AnalysisException:
            return None
        latest = latest_by_key(stored.drop("batch_id"), self.key, order=self.order)
        return latest.where(~F.col("_deleted")).drop("_deleted")


def mirror_changes(batch: DataFrame, table: str) -> DataFrame:
    """A batch of change events as mirror rows: flattened, tagged with op and source, keyed by primary key."""
    pk = cdc.schemas.PRIMARY_KEYS[table]
    flat = cdc.flatten(batch, table, op=True, source=True, distinct=False).where(F.col(pk).isNotNull())
    return cdc.epoch_columns_as_timestamps(flat.drop("__txId", "__ts_ms", "partition"))


def start_table_mirror(
    spark: SparkSession, changes_path: str, table: str, root: str, available_now: bool = True
):
    """Stream one table's change events into a keyed store under ``root``.

    Returns the query and the store.  Restarting with the same ``root``
    resumes from the committed offsets.
    """
    pk = cdc.schemas.PRIMARY_KEYS[table]
    store = KeyedStore(spark, f"{root}/store", [pk], ["offset"])
    stream = spark.readStream.schema(cdc.schemas.CHANGE_LOG).parquet(changes_path)
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: store.apply(mirror_changes(df, table), batch_id)
    ).option("checkpointLocation", f"{root}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start(), store
