"""The document jobs against a plain-Python statement of their rules, on whole tables."""

from __future__ import annotations

import datetime

import brute
from brute import rows_of

from changeviews import jobs


def _logs(spark, path):
    return [rows_of(spark, path, n) for n in ("variant_records", "package_records", "quantity_records")]


def test_variant_documents_match_brute_force(spark, tables):
    expected = brute.documents(*_logs(spark, tables))
    got = {r["key"]: brute.to_plain(r) for r in jobs.variant_documents(spark, tables).collect()}
    assert set(got) == set(expected)
    for key, doc in expected.items():
        assert got[key] == doc, key


def test_documents_with_unpackaged_match_brute_force(spark, tables):
    expected = brute.documents(*_logs(spark, tables), include_unpackaged=True)
    got = {r["key"]: brute.to_plain(r) for r in jobs.documents_with_unpackaged(spark, tables).collect()}
    assert got == expected


def test_decode_statuses_match_brute_force(spark, tables):
    for name, kind, job in [
        ("variant_records", "variant", jobs.decode_variants),
        ("package_records", "package", jobs.decode_packages),
        ("quantity_records", "quantity", jobs.decode_quantities),
    ]:
        expected = {(r["partition"], r["offset"]): (r["status"], r["typed"]) for r in brute.decoded(rows_of(spark, tables, name), kind)}
        got = {}
        for r in job(spark, tables).collect():
            d = r.asDict(recursive=False)
            fields = {k: brute.to_plain(v) for k, v in d.items() if k not in ("partition", "offset", "key", "status", "reason")}
            got[(d["partition"], d["offset"])] = (d["status"], fields if d["status"] == "ok" else None)
            assert (d["reason"] is not None) == (d["status"] == "rejected")
        assert got == expected, name


def test_documents_as_of_and_changes_match_brute_force(spark, tables):
    logs = _logs(spark, tables)
    # Collected times are in the machine's own time zone.
    cutoff = datetime.datetime.fromisoformat(jobs.DEFAULT_CUTOFF + "+00:00").astimezone().replace(tzinfo=None)
    before = brute.documents(*[[r for r in log if r["ts"] is not None and r["ts"] < cutoff] for log in logs])
    after = brute.documents(*logs)

    got = {r["key"]: brute.to_plain(r) for r in jobs.documents_as_of(spark, tables).collect()}
    assert got == before

    expected = {key: ("upsert", doc) for key, doc in after.items() if before.get(key) != doc}
    expected |= {key: ("delete", None) for key in before.keys() - after.keys()}
    changes = jobs.table_changes(spark, tables).collect()
    assert len(changes) == len(expected)
    for r in changes:
        op, doc = expected[r["key"]]
        assert r["op"] == op
        row = {k: v for k, v in brute.to_plain(r).items() if k != "op"}
        assert row == (doc or {**dict.fromkeys(row), "key": r["key"]})


def test_packages_by_variant_match_brute_force(spark, tables):
    _, package_rows, quantity_rows = _logs(spark, tables)
    packages = brute.current(brute.decoded(package_rows, "package"))
    stock = {}
    for (package_key, _), quantity in brute.latest_quantities(brute.decoded(quantity_rows, "quantity")).items():
        stock.setdefault(package_key, []).append(quantity)
    expected = {}
    for package_key in sorted(packages):
        package = packages[package_key]
        quantities = sorted(stock.get(package_key, []), key=lambda q: q["groupId"])
        for member in package["variants"] or []:
            if member and member["variantId"] is not None:
                expected.setdefault((member["variantId"], package["id"]), (package, quantities))
    rows = jobs.packages_by_variant(spark, tables).collect()
    got = {(r["variant_id"], r["package_id"]): (brute.to_plain(r["package"]), brute.to_plain(r["quantities"])) for r in rows}
    assert len(rows) == len(got)
    assert got == expected
