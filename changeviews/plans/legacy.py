"""The original documents, with its accumulated package membership.

The original job never retracts a package from a variant: a variant keeps
a copy of every package that ever listed it, frozen as it was last sent to
that variant, and its ``inturnVariantId`` is overwritten by the variant id.
These functions reproduce that result for migrations and comparisons.

A package version is sent to its members when it arrives and again on
every quantity change until its next version arrives.  So a copy that a
later version no longer lists is frozen with the quantities known just
before that next version.  The three logs share no offset order, so the
arrival order *across* logs is taken from the producer timestamps; within
a log, offsets decide as everywhere else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from changeviews import schemas
from changeviews.functions.json_decode import OK, REJECTED
from changeviews.operators.changelog import latest_by_key
from changeviews.operators.nesting import nest_sorted
from changeviews.operators.timelines import last_before
from changeviews.plans import catalog


def package_versions(decoded_packages: DataFrame) -> DataFrame:
    """Accepted package versions with ``end_ts``: arrival of the key's next accepted record.

    The window spans the versions of one package key only.
    """
    accepted = decoded_packages.where(F.col("status") != REJECTED)
    by_key = Window.partitionBy("key").orderBy("offset", "partition")
    versions = accepted.withColumn("end_ts", F.lead("ts").over(by_key))
    return versions.where(F.col("status") == OK)


def accumulated_membership(decoded_packages: DataFrame, facts: DataFrame) -> DataFrame:
    """Every (variant id, package id) any version ever listed, with its last copy.

    Columns: ``variant_id, package_id, package_key, package, quantities,
    current`` -- ``current`` is false for a frozen copy.  Quantities of a
    current copy are the latest per group; of a frozen copy, the latest per
    group among records produced before the copy was replaced.
    """
    versions = package_versions(decoded_packages)
    edges = versions.select(
        F.explode("variants.variantId").alias("variant_id"),
        F.col("id").alias("package_id"),
        F.col("key").alias("package_key"),
        "ts",
        "offset",
        "end_ts",
        F.struct(*schemas.PACKAGE_FIELDS).alias("package"),
    ).where(F.col("variant_id").isNotNull())
    # Offsets order the versions of one key; only different keys need the clock.
    by_key = latest_by_key(edges, ["variant_id", "package_id", "package_key"], order=["offset"])
    last = latest_by_key(by_key, ["variant_id", "package_id"], order=["ts", "package_key"])

    current_lists = catalog.quantity_lists(
        facts.select(F.col("key").alias("package_key"), "groupId", "packageId", "quantity", "partition", "offset")
        .transform(lambda q: latest_by_key(q, ["package_key", "groupId"]))
        .drop("partition", "offset")
    ).withColumnRenamed(
        "quantities", "_current"
    )
    ends = last.where(F.col("end_ts").isNotNull()).select("package_key", F.col("end_ts").alias("ts"))
    frozen = last_before(ends, facts.withColumnRenamed("key", "package_key"), ["package_key"], ["groupId"])
    frozen_lists = nest_sorted(
        frozen, ["package_key", "ts"], ["groupId"], F.struct("packageId", "groupId", "quantity"), "_frozen"
    ).withColumnRenamed("ts", "end_ts")
    joined = last.join(current_lists, "package_key", "left").join(frozen_lists, ["package_key", "end_ts"], "left")
    quantities = F.when(F.col("end_ts").isNull(), F.col("_current")).otherwise(F.col("_frozen"))
    return joined.select(
        "variant_id",
        "package_id",
        "package_key",
        "package",
        F.coalesce(quantities, catalog.empty_quantities()).alias("quantities"),
        F.col("end_ts").isNull().alias("current"),
    )


def legacy_documents(state: catalog.CatalogState) -> DataFrame:
    """Documents as the original job leaves them: accumulated packages, ``inturnVariantId`` = id."""
    membership = accumulated_membership(state.decoded_packages, catalog.quantity_facts(state.decoded_quantities))
    variants = state.variants.withColumn("inturnVariantId", F.col("id"))
    live = membership.join(variants.select(F.col("key").alias("variant_id")), "variant_id", "left_semi")
    nested = live.groupBy(F.col("variant_id").alias("key")).agg(
        F.sort_array(F.collect_list(F.struct("package_id", "package", "quantities"))).alias("_items")
    )
    packages = nested.select(
        "key",
        F.transform("_items", lambda x: x.getField("package")).alias("packages"),
        F.transform("_items", lambda x: x.getField("quantities")).alias("quantities"),
    )
    return catalog.assemble_documents(variants.select("key", *schemas.VARIANT_FIELDS), packages)
