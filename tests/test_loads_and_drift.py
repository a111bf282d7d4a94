"""Bulk loads that reach documents, refused documents, set-aside records and drift, against plain Python."""

from __future__ import annotations

import json
import re
from collections import Counter

import brute
import logs
from brute import rows_of

from changeviews import jobs, schemas
from changeviews.plans import catalog
from changeviews.sources import lines


def _changes(before, after):
    found = {k: ("upsert", doc) for k, doc in after.items() if before.get(k) != doc}
    return found | {k: ("delete", None) for k in before.keys() - after.keys()}


def _loaded(rows, log, topic):
    """The log's rows followed by the topic's lines, as dicts."""
    out, offset = list(log), max(r["offset"] for r in log)
    for r in sorted(rows, key=lambda r: (r["file"], r["line_no"])):
        text = r["line"].removesuffix("\r")
        if ":" in text and r["file"].split("/")[-1].split("-")[0] == topic:
            key, value = text.split(":", 1)
            out.append({"offset": (offset := offset + 1), "partition": 0, "ts": None, "key": key, "value": value})
    return out


def test_refused_documents_are_sent_again_as_they_are_now(spark, tables):
    documents = brute.documents(*[rows_of(spark, tables, name) for name in jobs.LOGS])
    seen, failures, statuses = set(), Counter(), {}
    for r in rows_of(spark, tables, "sink_errors"):
        named = re.match(r'([^,"]+),([0-9]{3}),', r["value"] or "")
        if named and (r["partition"], r["offset"]) not in seen:
            seen.add((r["partition"], r["offset"]))
            failures[named[1]] += 1
            statuses.setdefault(named[1], set()).add(int(named[2]))
    assert failures
    for r in jobs.resend_failed_documents(spark, tables).collect():
        row = brute.to_plain(r)
        doc = documents.get(row["key"])
        assert (row.pop("failures"), row.pop("statuses")) == (failures.pop(row["key"]), sorted(statuses[row["key"]]))
        assert row.pop("op") == ("upsert" if doc else "delete")
        assert row == (doc or {**dict.fromkeys(row), "key": row["key"]})
    assert not failures


def test_drift_between_logs_and_tables(spark, tables):
    def plain(value):
        return sorted(map(str, value)) if isinstance(value, list) else value

    def side(df, key, fields, lists):
        rows = [brute.to_plain(r) for r in df.collect()]
        return {r[key]: {f: plain(r[f] or [] if f in lists else r[f]) for f in fields} for r in rows}

    expected = set()
    for entity, log, table, lists in [
        ("variant", jobs.latest_variants, jobs.variants_from_tables, ("attributes", "options")),
        ("package", jobs.latest_packages, jobs.packages_from_tables, ("variants",)),
    ]:
        fields = [f for f in (schemas.VARIANT_FIELDS if entity == "variant" else schemas.PACKAGE_FIELDS) if f != "pricing"]
        left, right = side(log(spark, tables), "key", fields, lists), side(table(spark, tables), "id", fields, lists)
        expected |= {(entity, k, "only_log", ()) for k in left.keys() - right.keys()}
        expected |= {(entity, k, "only_database", ()) for k in right.keys() - left.keys()}
        for k in left.keys() & right.keys():
            if differs := tuple(sorted(f for f in fields if left[k][f] != right[k][f])):
                expected.add((entity, k, "differs", differs))
    rows = jobs.topic_drift(spark, tables).collect()
    assert len(rows) == len(expected)
    assert {(r["entity"], r["key"], r["state"], tuple(r["fields"])) for r in rows} == expected


def test_last_value_of_a_repeated_field_counts(spark):
    texts = ['{"groupId":"g","quantity":1,"quantity":2}', '{"groupId":"g","quantity":1,"quantity":"x"}', '{"groupId":"g","groupId":null}']
    log = logs.Log()
    for text in texts:
        log.add("k", text)
    rows = catalog.decode_quantity_log(log.frame(spark)).orderBy("offset").select("status", "quantity").collect()
    assert [tuple(r) for r in rows] == [("ok", 2), ("rejected", None), ("rejected", None)]
