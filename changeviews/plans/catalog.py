"""The catalog pipeline: three keyed logs in, one nested document per variant out.

::

    quantities -- latest per (package, group) -- list per package --+
    packages   -- latest per key ------------------------------ LEFT JOIN -- member edges --+
    variants   -- latest per key ------------------------------------------------------ JOIN -- documents

Every function maps DataFrames to DataFrames.  The plan keeps rows narrow
until the end: membership is reduced as ``(variant, package id, package
key)`` edges, and package payloads are attached only to edges that reach a
current variant.  Quantity records are reduced map-side before any
shuffle, so one hot package key cannot overload a task.

Rules, shared by the batch, incremental and streaming jobs:

* a record is a distinct ``(partition, offset)``; records with null keys are
  ignored; a key's records are ordered by offset, never by timestamp;
* rejected records are skipped; the current variant or package of a key is
  its last accepted record, and a tombstone means there is none;
* the quantity of ``(package key, groupId)`` is its last accepted record;
  quantity tombstones are skipped, so quantities are never deleted;
* joins use the record key; package copies are told apart by their ``id``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeviews import schemas
from changeviews.functions.json_decode import OK, REJECTED, decode_records
from changeviews.operators.changelog import latest_by_key
from changeviews.operators.nesting import nest_sorted
from changeviews.session import stored

RAW_COLUMNS = ("partition", "offset", "ts", "key")


def _keyed(raw: DataFrame) -> DataFrame:
    return raw.where(F.col("key").isNotNull())


def decode_variant_log(raw: DataFrame, keep=RAW_COLUMNS, ignore_unknown: bool = False) -> DataFrame:
    """Classify and type every record of the variant log (null keys dropped)."""
    return decode_records(
        _keyed(raw), schemas.VARIANT, zero_fields={"position", "amount"}, keep=keep, ignore_unknown=ignore_unknown
    )


def decode_package_log(raw: DataFrame, keep=RAW_COLUMNS, ignore_unknown: bool = False) -> DataFrame:
    """Classify and type every record of the package log; a package needs an id."""
    return decode_records(
        _keyed(raw), schemas.PACKAGE, required=("id",), zero_fields={"unitsPerPackage", "ratio"}, keep=keep,
        ignore_unknown=ignore_unknown,
    )


def decode_quantity_log(raw: DataFrame, keep=RAW_COLUMNS, ignore_unknown: bool = False) -> DataFrame:
    """Classify and type every record of the quantity log; a quantity needs a group."""
    return decode_records(
        _keyed(raw), schemas.QUANTITY, required=("groupId",), zero_fields={"quantity"}, keep=keep,
        ignore_unknown=ignore_unknown,
    )


def decode_records_with_value(raw: DataFrame, decode) -> DataFrame:
    """Run one of the log decoders, keeping the raw value text beside the typed fields."""
    return decode(raw, keep=(*RAW_COLUMNS, "value"))


def fail_on_rejected(decoded: DataFrame, log: str) -> DataFrame:
    """Stop the job at the first rejected record instead of skipping it."""
    message = F.concat(
        F.lit(f"rejected {log} record at partition "), F.col("partition").cast("string"),
        F.lit(", offset "), F.col("offset").cast("string"), F.lit(": "), F.col("reason"),
    )
    return decoded.withColumn("status", F.when(F.col("status") == REJECTED, F.raise_error(message)).otherwise(F.col("status")))


def readmitted(decoded: DataFrame, keys: list[str], accept: Column) -> DataFrame:
    """Records accepted only because unknown fields were ignored, and whether they are their key's ``current`` one.

    ``decoded`` has distinct records, decoded with ``ignore_unknown``.  The narrow rows are written
    down first, so that nothing is decoded twice.
    """
    rows = stored(decoded.select(*keys, "partition", "offset", "ignored", accept.alias("_accepted")), "readmitted").where("_accepted")
    new = rows.where(F.size("ignored") > 0)
    place = F.struct("offset", "partition")
    last = rows.join(new.select(*keys), keys, "left_semi").groupBy(*keys).agg(F.max(place).alias("_last"))
    state = F.when(place == F.col("_last"), "current").otherwise("superseded")
    return new.join(last, keys).select("partition", "offset", "key", F.col("ignored").alias("fields"), state.alias("state"))


def last_accepted(decoded: DataFrame) -> DataFrame:
    """Last accepted record of every key, tombstones included."""
    return latest_by_key(decoded.drop("reason"), ["key"], accept=F.col("status") != REJECTED)


def current_entities(decoded: DataFrame, fields: list[str]) -> DataFrame:
    """Current value of every key: its last accepted record, unless a tombstone."""
    latest = last_accepted(decoded).where(F.col("status") == OK)
    return latest.select("key", "partition", "offset", *fields)


def current_variants(decoded_variants: DataFrame) -> DataFrame:
    return current_entities(decoded_variants, schemas.VARIANT_FIELDS)


def current_packages(decoded_packages: DataFrame) -> DataFrame:
    return current_entities(decoded_packages, schemas.PACKAGE_FIELDS)


def quantity_facts(decoded_quantities: DataFrame) -> DataFrame:
    """Every accepted quantity record as its own typed fact."""
    return decoded_quantities.where(F.col("status") == OK).select(
        "partition", "offset", "ts", "key", "packageId", "groupId", "quantity"
    )


def latest_quantity_records(decoded_quantities: DataFrame) -> DataFrame:
    """Last accepted record of each (package key, group), with its partition and offset."""
    reduced = decoded_quantities.select(
        F.col("key").alias("package_key"), "groupId", "packageId", "quantity", "partition", "offset", "status"
    )
    latest = latest_by_key(reduced, ["package_key", "groupId"], accept=F.col("status") == OK)
    return latest.drop("status")


def latest_quantities(decoded_quantities: DataFrame) -> DataFrame:
    """Latest quantity of each (package key, group); a new record replaces the old."""
    return latest_quantity_records(decoded_quantities).select("package_key", "groupId", "packageId", "quantity")


def quantity_lists(latest: DataFrame) -> DataFrame:
    """One row per package key with its quantities sorted by group."""
    element = F.struct("packageId", "groupId", "quantity")
    return nest_sorted(latest, "package_key", ["groupId"], element, "quantities")


def _package_struct(prefix: str = "") -> Column:
    return F.struct(*[F.col(prefix + f).alias(f) for f in schemas.PACKAGE_FIELDS])


def empty_quantities() -> Column:
    return F.array().cast(schemas.QUANTITY_LIST)


def packages_with_quantities(packages: DataFrame, lists: DataFrame) -> DataFrame:
    """Each current package with its quantity list; ``[]`` when it has none."""
    joined = packages.join(lists.withColumnRenamed("package_key", "key"), "key", "left")
    return joined.select(
        "key", *schemas.PACKAGE_FIELDS, F.coalesce("quantities", empty_quantities()).alias("quantities")
    )


def fan_out(with_quantities: DataFrame) -> DataFrame:
    """One copy of each package per entry of its member list, keyed by member."""
    exploded = with_quantities.select(
        F.col("key").alias("package_key"),
        F.posexplode("variants").alias("member_index", "member"),
        _package_struct().alias("package"),
        "quantities",
    )
    return exploded.where(F.col("member.variantId").isNotNull()).select(
        "package_key",
        "member_index",
        F.col("member.variantId").alias("variant_id"),
        "package",
        "quantities",
    )


def attach_packages(edges: DataFrame, with_quantities: DataFrame) -> DataFrame:
    """``edges`` with the package and the quantity list of their ``package_key``."""
    payload = with_quantities.select(
        F.col("key").alias("package_key"), _package_struct().alias("package"), "quantities"
    )
    return edges.join(payload, "package_key")


def packages_by_variant(with_quantities: DataFrame) -> DataFrame:
    """One package copy per (variant, package id); repeated listings collapse.

    When two package keys carry the same id, the smallest key's copy is kept.
    """
    return attach_packages(membership_edges(with_quantities), with_quantities).select(
        "variant_id", "package_id", "package", "quantities"
    )


def membership_edges(packages: DataFrame) -> DataFrame:
    """Distinct ``(variant_id, package_id)`` edges of the current packages.

    Only ids travel through the shuffle.  When several package keys carry
    the same package id, the smallest key is kept.
    """
    edges = packages.select(
        F.col("key").alias("package_key"),
        F.col("id").alias("package_id"),
        F.explode("variants.variantId").alias("variant_id"),
    ).where(F.col("variant_id").isNotNull())
    return edges.groupBy("variant_id", "package_id").agg(F.min("package_key").alias("package_key"))


def variants_with_packages(edges: DataFrame, variants: DataFrame) -> DataFrame:
    """Edges whose variant is current; unknown members and unpackaged variants drop out."""
    live = variants.select(F.col("key").alias("variant_id"))
    return edges.join(live, "variant_id", "left_semi").select(
        F.col("variant_id").alias("variant_key"), "package_id", "package_key"
    )


def document_packages(edges: DataFrame, with_quantities: DataFrame) -> DataFrame:
    """Per variant key: its packages sorted by id and, in that order, their quantities."""
    items = attach_packages(edges, with_quantities).groupBy("variant_key").agg(
        F.sort_array(F.collect_list(F.struct("package_id", "package", "quantities"))).alias("_items")
    )
    return items.select(
        F.col("variant_key").alias("key"),
        F.transform("_items", lambda x: x.getField("package")).alias("packages"),
        F.transform("_items", lambda x: x.getField("quantities")).alias("quantities"),
    )


def assemble_documents(variants: DataFrame, packages: DataFrame, how: str = "inner") -> DataFrame:
    """Join variant fields and their package lists into documents."""
    joined = variants.join(packages, "key", how)
    if how != "inner":
        joined = joined.select(
            *[c for c in joined.columns if c not in ("packages", "quantities")],
            F.coalesce("packages", F.array().cast(schemas.DOCUMENT["packages"].dataType)).alias("packages"),
            F.coalesce("quantities", F.array().cast(schemas.DOCUMENT["quantities"].dataType)).alias("quantities"),
        )
    return joined.select(*schemas.DOCUMENT_FIELDS)


class CatalogState:
    """The reduced state of the three logs, from which documents are built.

    Built lazily from raw log DataFrames; each attribute is a DataFrame.
    """

    def __init__(
        self,
        variant_log: DataFrame,
        package_log: DataFrame,
        quantity_log: DataFrame,
        on_error: str = "skip",
        ignore_unknown: bool = False,
    ):
        """``on_error`` is ``skip`` (rejected records take no part) or ``fail`` (the job stops at one).

        With ``ignore_unknown``, fields that the schemas lack don't reject a record.
        """
        if on_error not in ("skip", "fail"):
            raise ValueError("on_error must be 'skip' or 'fail'")
        logs = {decode_variant_log: variant_log, decode_package_log: package_log, decode_quantity_log: quantity_log}
        decoded = [decode(log, ignore_unknown=ignore_unknown) for decode, log in logs.items()]
        if on_error == "fail":
            decoded = [fail_on_rejected(d, name) for d, name in zip(decoded, ("variant", "package", "quantity"))]
        self.decoded_variants, self.decoded_packages, self.decoded_quantities = decoded

    @cached_property
    def variants(self) -> DataFrame:
        return current_variants(self.decoded_variants)

    @cached_property
    def packages(self) -> DataFrame:
        return current_packages(self.decoded_packages)

    @cached_property
    def quantities(self) -> DataFrame:
        return latest_quantities(self.decoded_quantities)

    def packages_with_quantities(self) -> DataFrame:
        return packages_with_quantities(self.packages, quantity_lists(self.quantities))

    def document_edges(self) -> DataFrame:
        """The packages listed in each document: ``variant_key, package_id, package_key``."""
        return variants_with_packages(membership_edges(self.packages), self.variants)

    def documents(self, include_unpackaged: bool = False) -> DataFrame:
        return build_documents(self.variants, self.packages, self.quantities, include_unpackaged)


def build_documents(
    variants: DataFrame, packages: DataFrame, quantities: DataFrame, include_unpackaged: bool = False
) -> DataFrame:
    """Documents from current variants and packages (``key`` plus their fields) and the
    latest quantities (``package_key, groupId, packageId, quantity``)."""
    with_quantities = packages_with_quantities(packages.select("key", *schemas.PACKAGE_FIELDS), quantity_lists(quantities))
    edges = variants_with_packages(membership_edges(packages), variants)
    nested = document_packages(edges, with_quantities)
    fields = variants.select("key", *schemas.VARIANT_FIELDS)
    return assemble_documents(fields, nested, "left" if include_unpackaged else "inner")


def document_rows(edges: DataFrame, quantities: DataFrame) -> DataFrame:
    """One row per (document, package, quantity); a package with no quantities gives one row.

    Built from the documents' edges, so no document is nested and flattened again.
    """
    return edges.join(quantities.select("package_key", "groupId", "quantity"), "package_key", "left").select(
        "variant_key", "package_id", F.col("groupId").alias("group_id"), "quantity"
    )


def document_checksums(edges: DataFrame, quantities: DataFrame) -> DataFrame:
    """Number of packages and the sum of all listed quantities of every document.

    Stock is summed per package before it meets the documents' edges.
    """
    stock = quantities.groupBy("package_key").agg(F.sum("quantity").alias("stock"))
    return edges.join(stock, "package_key", "left").groupBy(F.col("variant_key").alias("key")).agg(
        F.count("*").cast("int").alias("n_packages"),
        F.coalesce(F.sum("stock"), F.lit(0)).cast("bigint").alias("quantity_sum"),
    )
