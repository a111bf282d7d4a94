"""Build small keyed logs for tests.

All ids, titles and values below are made up for the tests.
"""

from __future__ import annotations

import datetime
import json

from changeviews import schemas

BASE = datetime.datetime(2026, 1, 1, tzinfo=datetime.timezone.utc)


class Log:
    """An append-only keyed log: each ``add`` gets the next offset of partition 0."""

    def __init__(self):
        self.rows = []

    def add(self, key, value, minutes=None, partition=0):
        offset = len(self.rows)
        ts = BASE + datetime.timedelta(minutes=offset if minutes is None else minutes)
        text = value if (value is None or isinstance(value, str)) else json.dumps(value)
        self.rows.append((offset, partition, ts, key, text))
        return self

    def frame(self, spark, rows=None):
        return spark.createDataFrame(self.rows if rows is None else rows, schemas.KEYED_LOG)


def variant(n, product=1, position=0, size="S", price=10.0, attributes=None):
    return {
        "id": f"v{n}",
        "sku": f"SKU-{product}",
        "productId": f"product-{product}",
        "productTitle": f"Product {product}",
        "companyId": "company-1",
        "attributes": attributes
        if attributes is not None
        else [{"label": "Material", "inturnType": "material", "value": "linen"}],
        "upc": None,
        "inturnVariantId": f"legacy-{n}",
        "position": position,
        "description": f"Variant {n}",
        "options": [
            {
                "productOptionId": "opt-size",
                "productOptionValueId": f"val-{n}",
                "inturnType": "size",
                "name": "Size",
                "type": "STRING",
                "value": size,
            }
        ],
        "pricing": [
            {
                "marketId": "m-north",
                "marketName": "North",
                "currencyCode": "EUR",
                "prices": [{"priceTypeId": "list", "priceDescription": "List price", "amount": price}],
            }
        ],
    }


def package(n, members, kind="loose", units=None, title=None):
    return {
        "id": f"p{n}",
        "title": title or f"Package {n}",
        "inturnPackageId": f"PK{n}",
        "type": kind,
        "unitsPerPackage": units if units is not None else len(members),
        "variants": [{"variantId": m, "ratio": 1} for m in members],
    }


def quantity(pkg, group, qty):
    return {"packageId": pkg, "groupId": group, "quantity": qty}


def shop():
    """Five variants of three products in five packages, with stock in an east and a west warehouse."""
    variants, packages, quantities = Log(), Log(), Log()
    for n, product, position, size, price in [
        (1, 1, 0, "38", 24.5), (2, 1, 1, "40", 24.5), (3, 2, 0, "one size", 7.25), (4, 2, 1, "tall", 8.0), (5, 3, 0, "60 cm", 130.0),
    ]:
        variants.add(f"v{n}", variant(n, product, position, size, price))
    packages.add("p1", package(1, ["v3", "v5"], "multi"))
    packages.add("p2", package(2, ["v2"], title="Small box"))
    packages.add("p3", package(3, ["v1", "v2"], "single"))
    packages.add("p4", package(4, ["v4"], title="Small box"))
    packages.add("p5", package(5, ["v2", "v3", "v4"], "multi"))
    for pkg, group, count in [
        ("p1", "east", 37), ("p2", "east", 5), ("p3", "west", 12), ("p4", "east", 80), ("p5", "west", 9), ("p5", "east", 4),
    ]:
        quantities.add(pkg, quantity(pkg, group, count))
    return variants, packages, quantities


def stock(doc):
    """A document's stock as {package id: {group: quantity}}."""
    return {
        p["id"]: {q["groupId"]: q["quantity"] for q in qs} for p, qs in zip(doc["packages"], doc["quantities"])
    }
