"""Nest child rows under parent keys, and fan parents out to their members.

Children stay flat ``(parent, child)`` rows as long as possible and are
nested only at the end, so shuffles move narrow rows and skewed parents are
reduced before the exchange.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nest_sorted(
    children: DataFrame,
    parent: str | Sequence[str],
    sort_by: Sequence[str],
    element: Column,
    alias: str,
) -> DataFrame:
    """One row per ``parent`` with its children as an array sorted by ``sort_by``.

    ``element`` is the struct to keep for each child.  Sorting happens on the
    small ``(sort keys, element)`` structs inside one aggregation.
    """
    parents = [parent] if isinstance(parent, str) else list(parent)
    ordered = F.struct(*[F.col(c).alias(f"_s{i}") for i, c in enumerate(sort_by)], element.alias("_e"))
    nested = children.groupBy(*parents).agg(F.sort_array(F.collect_list(ordered)).alias("_items"))
    return nested.select(*parents, F.transform("_items", lambda x: x.getField("_e")).alias(alias))


def empty_if_null(c: Column) -> Column:
    """A missing child list reads as an empty list, never null."""
    return F.coalesce(c, F.array())
