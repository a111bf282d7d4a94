"""Typed shapes of the catalog records, documents and change events.

JSON values of the three entity logs are decoded into these shapes; every
output document is built from them.  Field names are case-sensitive and
match the JSON payloads exactly.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
I = IntegerType()
L = LongType()

ATTRIBUTE = _struct(("label", S), ("inturnType", S), ("value", S))
OPTION = _struct(
    ("productOptionId", S),
    ("productOptionValueId", S),
    ("inturnType", S),
    ("name", S),
    ("type", S),
    ("value", S),
)
PRICE = _struct(("priceTypeId", S), ("priceDescription", S), ("amount", FloatType()))
MARKET_PRICING = _struct(
    ("marketId", S), ("marketName", S), ("currencyCode", S), ("prices", ArrayType(PRICE))
)

# Value of a record of the variant log.
VARIANT = _struct(
    ("id", S),
    ("sku", S),
    ("productId", S),
    ("productTitle", S),
    ("companyId", S),
    ("attributes", ArrayType(ATTRIBUTE)),
    ("upc", S),
    ("inturnVariantId", S),
    ("position", I),
    ("description", S),
    ("options", ArrayType(OPTION)),
    ("pricing", ArrayType(MARKET_PRICING)),
)

MEMBER = _struct(("variantId", S), ("ratio", I))

# Value of a record of the package log.
PACKAGE = _struct(
    ("id", S),
    ("title", S),
    ("inturnPackageId", S),
    ("type", S),
    ("unitsPerPackage", I),
    ("variants", ArrayType(MEMBER)),
)

# Value of a record of the stock quantity log.
QUANTITY = _struct(("packageId", S), ("groupId", S), ("quantity", L))

QUANTITY_LIST = ArrayType(QUANTITY)

VARIANT_FIELDS = [f.name for f in VARIANT.fields]
PACKAGE_FIELDS = [f.name for f in PACKAGE.fields]
QUANTITY_FIELDS = [f.name for f in QUANTITY.fields]

# One search document per variant: the variant's fields, the packages that
# list it (sorted by id) and, in the same order, each package's quantities.
DOCUMENT = StructType(
    [StructField("key", S, True)]
    + list(VARIANT.fields)
    + [
        StructField("packages", ArrayType(PACKAGE), True),
        StructField("quantities", ArrayType(QUANTITY_LIST), True),
    ]
)
DOCUMENT_FIELDS = [f.name for f in DOCUMENT.fields]

# Raw keyed log as exported from a topic.
KEYED_LOG = _struct(
    ("offset", L), ("partition", I), ("ts", TimestampType()), ("key", S), ("value", S)
)

# Raw database change log: the keyed log plus the topic each event came from.
CHANGE_LOG = _struct(
    ("offset", L),
    ("partition", I),
    ("ts", TimestampType()),
    ("topic", S),
    ("key", S),
    ("value", S),
)

# Row images of the seven normalized catalog tables, as carried by change
# events.  Timestamps are epoch microseconds.
AUDIT = [("created_at", L), ("updated_at", L), ("deleted_at", L)]

CATALOG_TABLES: dict[str, StructType] = {
    "products": _struct(
        ("product_id", S),
        ("title", S),
        ("description", S),
        ("sku", S),
        ("attributes_values", S),
        ("company_id", S),
        ("created_by", S),
        *AUDIT,
    ),
    "options": _struct(("option_id", S), ("name", S), ("inturn_type", S), ("type", S), *AUDIT),
    "product_option_values": _struct(
        ("product_option_value_id", S),
        ("product_id", S),
        ("option_id", S),
        ("value", S),
        ("position", I),
        *AUDIT,
    ),
    "variants": _struct(
        ("variant_id", S),
        ("product_id", S),
        ("upc", S),
        ("inturn_variant_id", S),
        ("description", S),
        ("position", I),
        ("created_by", S),
        *AUDIT,
    ),
    "variant_product_option_values": _struct(
        ("variant_product_option_value_id", S),
        ("variant_id", S),
        ("product_option_value_id", S),
        ("created_by", S),
        *AUDIT,
    ),
    "package_variants": _struct(
        ("package_variant_id", S),
        ("package_id", S),
        ("variant_id", S),
        ("ratio", I),
        ("created_by", S),
        *AUDIT,
    ),
    "packages": _struct(
        ("package_id", S), ("inturn_package_id", S), ("title", S), ("created_by", S), *AUDIT
    ),
}

# Primary key column of each catalog table.
PRIMARY_KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in CATALOG_TABLES.items()}

# Unique keys declared on the catalog tables besides their primary keys.
UNIQUE_KEYS: dict[str, list[str]] = {
    "products": ["company_id", "sku"],
    "options": ["inturn_type"],
    "product_option_values": ["product_id", "option_id", "value"],
    "variant_product_option_values": ["variant_id", "product_option_value_id"],
    "package_variants": ["package_id", "variant_id"],
}

# Columns that may hold null; every other column of a catalog table is required.
NULLABLE_COLUMNS: dict[str, set[str]] = {
    name: {"updated_at", "deleted_at"} for name in CATALOG_TABLES
}
NULLABLE_COLUMNS["products"].add("description")
NULLABLE_COLUMNS["variants"].add("upc")

# Allowed values of options.type.
OPTION_TYPES = ["INT", "FLOAT", "DECIMAL", "STRING", "DATETIME", "BOOLEAN", "JSON"]

# Parsed product attribute list: a JSON list of string maps.
ATTRIBUTE_MAPS = ArrayType(MapType(S, S))

SOURCE_FIELDS = _struct(("lsn", L), ("txId", L), ("ts_ms", L))

BOOLEAN = BooleanType()


def envelope(row: StructType) -> StructType:
    """Change-event envelope carrying row images of the given shape."""
    return _struct(("before", row), ("after", row), ("source", SOURCE_FIELDS), ("op", S))
