"""Jobs over time against plain Python: on random small logs record by record, and on whole tables.

The random logs are made up for the tests: times tie and run backwards, packages share ids.
"""

from __future__ import annotations

import datetime
import json
import random
from collections import Counter

import brute
import logs
import pytest
from brute import rows_of
from pyspark.sql import functions as F

from changeviews import jobs, schemas

NAMES = ("variant_records", "package_records", "quantity_records")


def _random_logs(seed, minutes):
    rng = random.Random(seed)
    variants, packages, quantities = logs.Log(), logs.Log(), logs.Log()
    for _ in range(14):
        n = rng.randrange(4)
        value = rng.choice([None, "{", logs.variant(n), logs.variant(n), logs.variant(n)])
        variants.add(f"v{n}", value, rng.randrange(minutes))
    for _ in range(16):
        n = rng.randrange(4)
        value = logs.package(n % 3, rng.choices(["v0", "v1", "v2", "v3", "v9", None], k=rng.randrange(4)))
        packages.add(f"k{n}", rng.choice([None, value, value, value]), rng.randrange(minutes))
    for _ in range(30):
        key = f"k{rng.randrange(5)}"
        value = logs.quantity(key, rng.choice(["east", "west", None]), rng.randrange(-1, 3))
        quantities.add(key, rng.choice([None, value, value, value]), rng.randrange(minutes))
    for log in (variants, packages, quantities):
        log.rows += log.rows[:2]  # delivered again
    return [log.rows for log in (variants, packages, quantities)]


def _write(spark, path, rows):
    for name, log in zip(NAMES, rows, strict=True):
        spark.createDataFrame(log, schemas.KEYED_LOG).write.parquet(f"{path}/{name}.parquet")


def _dicts(rows):
    return [dict(zip(("offset", "partition", "ts", "key", "value"), r, strict=True)) for r in rows]


def _micros(df):
    """The rows as tuples, with times as microseconds since 1970."""
    times = {c: F.unix_micros(c) for c, kind in df.dtypes if kind == "timestamp"}
    return [tuple(r) for r in df.withColumns(times).collect()]


def _us(ts):
    return None if ts is None else round(ts.timestamp() * 1_000_000)


@pytest.mark.parametrize("seed", range(3))
def test_rates_and_periods_equal_documents_built_at_every_time(spark, tmp_path, seed):
    rows = _random_logs(seed, 90)
    _write(spark, tmp_path, rows)
    rows = [_dicts(log) for log in rows]
    times = sorted({r["ts"] for log in rows for r in log})
    documents = {t: brute.documents(*[[r for r in log if r["ts"] <= t] for log in rows]) for t in times}

    def listed(key, keep):
        package = brute.current(brute.decoded([r for r in rows[1] if keep(r["ts"])], "package")).get(key)
        return {m["variantId"] for m in (package or {}).get("variants") or []}

    expected = {}
    for name, kind, log in zip(NAMES, ("variant", "package", "quantity"), rows, strict=True):
        for r in brute.decoded(log, kind):
            if r["status"] == "rejected" or (kind == "quantity" and r["status"] != "ok"):
                continue
            t, reached = r["ts"], {r["key"]}
            if kind != "variant":
                reached = listed(r["key"], lambda ts: ts <= t)
            if kind == "package":
                reached |= listed(r["key"], lambda ts: ts < t)
            at = (_us(t.replace(minute=0)), name)
            records, emitted = expected.get(at, (0, 0))
            expected[at] = (records + 1, emitted + len(reached & documents[t].keys()))
    got = _micros(jobs.document_change_rates(spark, str(tmp_path)))
    assert sorted(got) == sorted((*at, *counts) for at, counts in expected.items())

    in_stock = {
        t: {(key, q["groupId"]) for key, doc in docs.items() for qs in doc["quantities"] for q in qs if q["quantity"] > 0}
        for t, docs in documents.items()
    }
    periods, since = [], {}
    for t in times:
        periods += [(*k, _us(since.pop(k)), _us(t)) for k in list(since) if k not in in_stock[t]]
        since = {k: since.get(k, t) for k in in_stock[t]}
    periods += [(*k, _us(t), None) for k, t in since.items()]
    assert sorted(_micros(jobs.stock_periods(spark, str(tmp_path))), key=str) == sorted(periods, key=str)


def test_price_history_equals_plain_replay(spark, tables):
    by_key = {}
    for r in sorted(brute.decoded(rows_of(spark, tables, "variant_records"), "variant"), key=lambda r: (r["offset"], r["partition"])):
        if r["status"] != "rejected":
            by_key.setdefault(r["key"], []).append(r)
    expected = []
    for key, records in by_key.items():
        open_runs, version = {}, Counter()
        for r in records:
            prices = {}
            for market in (r["typed"] or {}).get("pricing") or []:
                for price in (market or {}).get("prices") or []:
                    if price is not None:
                        prices[market["marketId"], price["priceTypeId"]] = (market["currencyCode"], price["amount"])
            for ids, (number, price, start) in list(open_runs.items()):
                if prices.get(ids) != price:
                    expected.append((key, *ids, number, *price, _us(start), _us(r["ts"])))
                    del open_runs[ids]
            for ids, price in prices.items():
                if ids not in open_runs:
                    version[ids] += 1
                    open_runs[ids] = (version[ids], price, r["ts"])
        expected += [(key, *ids, number, *price, _us(start), None) for ids, (number, price, start) in open_runs.items()]
    assert sorted(_micros(jobs.price_history(spark, tables)), key=str) == sorted(expected, key=str)
