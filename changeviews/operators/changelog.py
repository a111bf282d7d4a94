"""Operators on keyed logs: reduce a log to a table, compact it, coalesce it.

A keyed log is a DataFrame with at least ``key``, ``partition`` and
``offset``.  Offsets order the records of a key (a key always lands in one
partition); producer timestamps never decide anything.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOG_ORDER = ("offset", "partition")


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str] = LOG_ORDER, accept: Column | None = None
) -> DataFrame:
    """Keep, for every combination of ``keys``, the row that is last in ``order``.

    One aggregation: partial ``max_by`` runs before the shuffle, so a hot key
    sends at most one row per input partition across the network.  Rows
    failing ``accept`` take no part; keys with no accepted row drop out.
    The condition sits inside the aggregate rather than in a filter, so
    an expensive condition is evaluated once per row.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[F.col(c) for c in order])
    if accept is not None:
        ordering = F.when(accept, ordering)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*rest), ordering).alias("_latest"))
    if accept is not None:
        latest = latest.where(F.col("_latest").isNotNull())
    return latest.select(*keys, *[F.col("_latest").getField(c).alias(c) for c in rest])


def distinct_records(df: DataFrame, identity: Sequence[str] = ("partition", "offset")) -> DataFrame:
    """One row per record identity; repeated deliveries of a record collapse."""
    return df.dropDuplicates(list(identity))


def window_start(ts: Column, interval_ms: int, origin: str = "2026-01-01 00:00:00") -> Column:
    """Start of the fixed window of ``interval_ms`` that holds ``ts``.

    Windows are counted from ``origin`` (UTC) in whole microseconds, so the
    result does not depend on the session time zone.
    """
    width = F.lit(int(interval_ms) * 1000)
    base = F.unix_micros(F.to_timestamp(F.lit(origin + "Z")))
    index = F.floor((F.unix_micros(ts) - base) / width)
    return F.timestamp_micros(base + index * width)
