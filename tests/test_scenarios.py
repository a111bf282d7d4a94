"""A small shop and its edge cases, on the batch and incremental paths."""

from __future__ import annotations

import uuid

import brute
import pytest
from logs import Log, package, quantity, stock, variant, shop

from changeviews.plans import catalog, legacy


def documents(spark, variants, packages, quantities, **kw):
    state = catalog.CatalogState(variants.frame(spark), packages.frame(spark), quantities.frame(spark))
    return {r["key"]: brute.to_plain(r) for r in state.documents(**kw).collect()}


def check_against_brute(spark, variants, packages, quantities):
    got = documents(spark, variants, packages, quantities)
    assert got == brute.documents(variants.rows_dicts(), packages.rows_dicts(), quantities.rows_dicts())
    return got


def _dicts(self):
    return [dict(zip(["offset", "partition", "ts", "key", "value"], r)) for r in self.rows]


Log.rows_dicts = _dicts


P5 = {"east": 4, "west": 9}


def test_documents_list_every_package_with_its_stock(spark):
    docs = check_against_brute(spark, *shop())
    assert {k: stock(d) for k, d in docs.items()} == {
        "v1": {"p3": {"west": 12}},
        "v2": {"p2": {"east": 5}, "p3": {"west": 12}, "p5": P5},
        "v3": {"p1": {"east": 37}, "p5": P5},
        "v4": {"p4": {"east": 80}, "p5": P5},
        "v5": {"p1": {"east": 37}},
    }
    # Each nested package keeps its full member list.
    p3 = next(p for p in docs["v1"]["packages"] if p["id"] == "p3")
    assert [m["variantId"] for m in p3["variants"]] == ["v1", "v2"]
    # inturnVariantId is kept as sent.
    assert docs["v5"]["inturnVariantId"] == "legacy-5"


def test_new_versions_and_quantities_replace(spark):
    variants, packages, quantities = shop()
    quantities.add("p5", quantity("p5", "east", 0)).add("p1", quantity("p1", "west", 3))
    colors = [{"label": "Color", "inturnType": "color", "value": c} for c in ("sand", "moss")]
    variants.add("v3", variant(3, 2, 0, "one size", 6.5, attributes=colors))
    docs = check_against_brute(spark, variants, packages, quantities)
    assert stock(docs["v3"]) == {"p1": {"east": 37, "west": 3}, "p5": {"east": 0, "west": 9}}
    assert docs["v3"]["attributes"] == colors


def test_package_without_quantities_and_early_quantities(spark):
    variants, packages, quantities = shop()
    packages.add("p6", package(6, ["v1"]))
    quantities.add("p7", quantity("p7", "east", 21))
    docs = check_against_brute(spark, variants, packages, quantities)
    assert stock(docs["v1"]) == {"p3": {"west": 12}, "p6": {}}
    packages.add("p7", package(7, ["v1"]))
    docs = check_against_brute(spark, variants, packages, quantities)
    assert stock(docs["v1"])["p7"] == {"east": 21}


def test_repeated_member_and_unknown_members(spark):
    variants, packages, quantities = shop()
    packages.add("p2", package(2, ["v2", "v9", "v2"]))
    variants.add("v6", variant(6))
    docs = check_against_brute(spark, variants, packages, quantities)
    assert [p["id"] for p in docs["v2"]["packages"]].count("p2") == 1
    p2 = next(p for p in docs["v2"]["packages"] if p["id"] == "p2")
    assert [m["variantId"] for m in p2["variants"]] == ["v2", "v9", "v2"]
    assert "v6" not in docs and "v9" not in docs
    with_unpackaged = documents(spark, variants, packages, quantities, include_unpackaged=True)
    assert with_unpackaged["v6"]["packages"] == [] and with_unpackaged["v6"]["quantities"] == []


def _original(spark, logs):
    state = catalog.CatalogState(*[log.frame(spark) for log in logs])
    return {r["key"]: brute.to_plain(r) for r in legacy.legacy_documents(state).collect()}


def test_dropped_member_is_retracted_by_default(spark):
    variants, packages, quantities = shop()
    packages.add("p1", package(1, ["v5"], "loose"), minutes=60)
    quantities.add("p1", quantity("p1", "east", 30), minutes=61)
    docs = check_against_brute(spark, variants, packages, quantities)
    assert stock(docs["v3"]) == {"p5": P5}
    assert stock(docs["v5"]) == {"p1": {"east": 30}}
    # The original output keeps a frozen copy of p1 in v3, with its old stock.
    old = _original(spark, (variants, packages, quantities))
    assert stock(old["v3"]) == {"p1": {"east": 37}, "p5": P5}
    assert stock(old["v5"]) == {"p1": {"east": 30}}
    assert old["v5"]["inturnVariantId"] == "v5"


def test_offsets_order_versions_in_the_original_output(spark):
    variants, packages, quantities = shop()
    packages.add("p4", package(4, ["v4"], title="Large box"), minutes=-500)  # a late clock, not an older version
    (copy,) = [p for p in _original(spark, (variants, packages, quantities))["v4"]["packages"] if p["id"] == "p4"]
    assert copy["title"] == "Large box"


def test_package_tombstones(spark):
    variants, packages, quantities = shop()
    packages.add("p1", None).add("p5", "null")
    docs = check_against_brute(spark, variants, packages, quantities)
    assert set(docs) == {"v1", "v2", "v4"}
    assert set(stock(docs["v4"])) == {"p4"}


@pytest.mark.parametrize("tombstone", [None, "", "   ", "null"])
def test_variant_tombstones(spark, tombstone):
    variants, packages, quantities = shop()
    variants.add("v1", tombstone)
    docs = check_against_brute(spark, variants, packages, quantities)
    assert "v1" not in docs
    p3 = next(p for p in docs["v2"]["packages"] if p["id"] == "p3")
    assert "v1" in [m["variantId"] for m in p3["variants"]]


def test_rejected_records_never_act(spark):
    variants, packages, quantities = shop()
    # Made-up malformed records.
    variants.add("v1", '{"id": "v1", "sku": ')
    variants.add("v1", {**variant(1), "unexpected": 1})
    variants.add("v1", {**variant(1), "options": {"name": "not a list"}})
    quantities.add("p3", {"packageId": "p3", "quantity": 1})
    quantities.add("p3", None)
    quantities.add(None, quantity("p3", "west", 999))
    docs = check_against_brute(spark, variants, packages, quantities)
    assert docs["v1"]["description"] == "Variant 1"
    assert stock(docs["v1"]) == {"p3": {"west": 12}}


def test_number_text_and_missing_numbers(spark):
    variants, packages, quantities = shop()
    quantities.add("p3", {"packageId": "p3", "groupId": "north"})
    quantities.add("p3", {"packageId": "p3", "groupId": "south", "quantity": "41"})
    quantities.add("p3", {"packageId": "p2", "groupId": "web", "quantity": -6})
    docs = check_against_brute(spark, variants, packages, quantities)
    assert stock(docs["v1"])["p3"] == {"north": 0, "south": 41, "web": -6, "west": 12}
    assert [q["packageId"] for q in docs["v1"]["quantities"][0]] == ["p3", "p3", "p2", "p3"]


def _sizes(*logs):
    return tuple(len(log.rows) for log in logs)
