"""Jobs over the normalized catalog tables against plain Python, on whole tables."""

from __future__ import annotations

import json

import brute
import pytest
from brute import rows_of

from changeviews import jobs, schemas
from changeviews.plans import cdc


class Tables:
    """Current rows of the catalog tables, by replaying the change log one event at a time."""

    def __init__(self, events):
        self.rows = {name: {} for name in schemas.CATALOG_TABLES}
        self.snapshot = set()
        for e in sorted(events, key=lambda e: (e["offset"], e["partition"])):
            if e["value"] is None:
                continue
            table, change = e["topic"].rsplit(".", 1)[-1], json.loads(e["value"])
            pk = schemas.PRIMARY_KEYS[table]
            if change["op"] == "d":
                self.rows[table].pop(change["before"][pk], None)
                continue
            row = change["after"]
            self.rows[table][row[pk]] = {f.name: row.get(f.name) for f in schemas.CATALOG_TABLES[table].fields}
            (self.snapshot.add if change["op"] == "r" else self.snapshot.discard)(row[pk])

    def values(self):
        """Option values with the option they belong to, if there is one."""
        for value in self.rows["product_option_values"].values():
            option = self.rows["options"].get(value["option_id"], {})
            yield {**value, **{c: option.get(c) for c in ("name", "inturn_type", "type")}}

    def options_of_variants(self):
        """variant id -> its resolved options in order."""
        values, out = {v["product_option_value_id"]: v for v in self.values()}, {}
        for link in self.rows["variant_product_option_values"].values():
            if link["product_option_value_id"] in values:
                out.setdefault(link["variant_id"], []).append(values[link["product_option_value_id"]])
        for options in out.values():
            options.sort(key=lambda o: (o["inturn_type"] is not None, o["inturn_type"] or "", o["product_option_value_id"]))
        return out

    def variant_records(self):
        options = self.options_of_variants()
        for v in self.rows["variants"].values():
            product = self.rows["products"].get(v["product_id"])
            if product is None:
                continue
            labelled = [a for a in json.loads(product["attributes_values"] or "[]") if a.get("label") is not None]
            yield {
                "id": v["variant_id"], "sku": product["sku"], "productId": v["product_id"], "productTitle": product["title"],
                "companyId": product["company_id"],
                "attributes": [{"label": a["label"], "inturnType": a["label"].strip().lower(), "value": a.get("value")} for a in labelled],
                "upc": v["upc"], "inturnVariantId": v["inturn_variant_id"], "position": v["position"], "description": v["description"],
                "options": [
                    {
                        "productOptionId": o["option_id"], "productOptionValueId": o["product_option_value_id"],
                        "inturnType": o["inturn_type"], "name": o["name"], "type": o["type"], "value": o["value"],
                    }
                    for o in options.get(v["variant_id"], [])
                ],
                "pricing": None,
            }

    def package_records(self):
        for p in self.rows["packages"].values():
            members = [m for m in self.rows["package_variants"].values() if m["package_id"] == p["package_id"]]
            members.sort(key=lambda m: (m["variant_id"], m["package_variant_id"]))
            units = sum(m["ratio"] or 0 for m in members)
            variants = self.rows["variants"]
            products = {variants[m["variant_id"]]["product_id"] for m in members if m["variant_id"] in variants}
            kind = None if units <= 0 else "loose" if units == 1 else "multi" if len(products) > 1 else "single"
            yield {
                "id": p["package_id"], "title": p["title"], "inturnPackageId": p["inturn_package_id"], "type": kind,
                "unitsPerPackage": units, "variants": [{"variantId": m["variant_id"], "ratio": m["ratio"]} for m in members],
            }


@pytest.fixture
def plain(spark, tables):
    return Tables(rows_of(spark, tables, "db_changes"))


def _by(rows, key):
    return {r[key]: brute.to_plain(r) for r in rows.collect()}


def test_last_events_give_the_same_current_tables(spark, tables, plain):
    last = cdc.last_events(spark.read.parquet(f"{tables}/db_changes.parquet"))
    assert last.count() >= sum(map(len, plain.rows.values()))
    for name, rows in plain.rows.items():
        assert _by(cdc.current_table(last, name), schemas.PRIMARY_KEYS[name]) == rows, name


def test_records_from_tables(spark, tables, plain):
    assert _by(jobs.variants_from_tables(spark, tables), "id") == {r["id"]: r for r in plain.variant_records()}
    assert _by(jobs.packages_from_tables(spark, tables), "id") == {r["id"]: r for r in plain.package_records()}


def test_documents_from_tables(spark, tables, plain):
    def log(records):
        return [{"partition": 0, "offset": k, "key": r["id"], "value": json.dumps(r)} for k, r in enumerate(records)]

    expected = brute.documents(log(plain.variant_records()), log(plain.package_records()), rows_of(spark, tables, "quantity_records"))
    assert _by(jobs.documents_from_tables(spark, tables), "key") == expected


def test_nested_options(spark, tables, plain):
    fields, lists = ("product_option_value_id", "option_id", "name", "inturn_type", "type", "value"), plain.options_of_variants()
    assert _by(jobs.variants_with_options(spark, tables), "variant_id") == {
        key: {"variant_id": key, "product_id": v["product_id"], "options": [{f: o[f] for f in fields} for o in lists.get(key, [])]}
        for key, v in plain.rows["variants"].items()
    }
    of_product = {}
    for value in sorted(plain.values(), key=lambda v: (v["position"] is not None, v["position"] or 0, v["product_option_value_id"])):
        of_product.setdefault(value["product_id"], []).append({f: value[f] for f in (*fields, "position")})
    assert _by(jobs.products_with_options(spark, tables), "product_id") == {
        key: {**{c: p[c] for c in ("product_id", "title", "sku", "company_id")}, "options": of_product.get(key, [])}
        for key, p in plain.rows["products"].items()
    }


def test_bootstrapped_products_and_their_attributes(spark, tables, plain):
    got, products = _by(jobs.cdc_bootstrap(spark, tables), "product_id"), plain.rows["products"]
    assert {k: r["from_snapshot"] for k, r in got.items()} == {k: k in plain.snapshot for k in products}
    assert {k: r["title"] for k, r in got.items()} == {k: p["title"] for k, p in products.items()}
    listed = sorted(
        (key, place, name, value)
        for key, p in products.items()
        for place, entry in enumerate(json.loads(p["attributes_values"] or "[]"))
        for name, value in entry.items()
    )
    assert sorted(map(tuple, jobs.product_attributes(spark, tables).collect())) == listed
