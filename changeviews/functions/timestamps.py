"""Epoch numbers as timestamps without time zone, holding UTC wall-clock time.

The arithmetic is done on ``TIMESTAMP_NTZ`` values, so the result does not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def from_epoch_micros(c: Column) -> Column:
    """Epoch microseconds as a UTC ``timestamp_ntz``; null stays null."""
    return F.timestamp_add("MICROSECOND", c, F.expr(_EPOCH))


def from_epoch_millis(c: Column) -> Column:
    """Epoch milliseconds as a UTC ``timestamp_ntz``; null stays null."""
    return F.timestamp_add("MILLISECOND", c, F.expr(_EPOCH))
