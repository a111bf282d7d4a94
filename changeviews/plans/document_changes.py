"""The documents that change between two states of the logs, decoding every record once.

Each log is reduced in one aggregation to the last accepted record of a key among the
earlier records and among all.  Keys for which the two differ lead to the variants that
may have changed, and only these variants' documents are built and compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews import schemas
from changeviews.functions.json_decode import OK, REJECTED
from changeviews.operators.changes import table_changes
from changeviews.plans import catalog
from changeviews.session import stored

_EARLIER = "_earlier"


def _two_states(decoded: DataFrame, keys: list[str], accept: Column) -> DataFrame:
    """``was`` and ``now`` of every key, written down so that later steps don't decode again."""
    rest = [c for c in decoded.columns if c not in (*keys, "ts", "reason", _EARLIER)]
    place, row = F.struct("offset", "partition"), F.struct(*rest)
    both = decoded.groupBy(*keys).agg(
        F.max_by(row, F.when(accept & F.col(_EARLIER), place)).alias("was"), F.max_by(row, F.when(accept, place)).alias("now")
    )
    return stored(both.where(F.col("now").isNotNull()), "two-states")


def _changed(states: DataFrame) -> DataFrame:
    return states.where(~(F.col("was.offset").eqNullSafe(F.col("now.offset")) & F.col("was.partition").eqNullSafe(F.col("now.partition"))))


def _side(states: DataFrame, side: str) -> DataFrame:
    return states.where(F.col(f"{side}.status") == OK).select(*[c for c in states.columns if c not in ("was", "now")], f"{side}.*")


def document_changes(variant_log: DataFrame, package_log: DataFrame, quantity_log: DataFrame, earlier: Column) -> DataFrame:
    """Upserts and deletes that lead from the documents of the ``earlier`` records to those of all records."""
    keep = (*catalog.RAW_COLUMNS, _EARLIER)
    flagged = [log.withColumn(_EARLIER, F.coalesce(earlier, F.lit(False))) for log in (variant_log, package_log, quantity_log)]
    variants = _two_states(catalog.decode_variant_log(flagged[0], keep), ["key"], F.col("status") != REJECTED)
    packages = _two_states(catalog.decode_package_log(flagged[1], keep), ["key"], F.col("status") != REJECTED)
    quantities = catalog.decode_quantity_log(flagged[2], keep).withColumnRenamed("key", "package_key")
    quantities = _two_states(quantities, ["package_key", "groupId"], F.col("status") == OK)

    touched = _changed(packages).select("key").union(_changed(quantities).select("package_key")).distinct()
    members = packages.join(touched, "key", "left_semi").select(F.explode(F.array("was.variants", "now.variants")).alias("_m"))
    affected = _changed(variants).select("key").union(members.select(F.explode("_m.variantId"))).distinct()
    variants = variants.join(affected, "key", "left_semi")

    def documents(side: str) -> DataFrame:
        return catalog.build_documents(_side(variants, side), _side(packages, side), _side(quantities, side))

    return table_changes(documents("was"), documents("now"), "key").select("op", *schemas.DOCUMENT_FIELDS)
