"""Operators on small rows the tests build, including odd rows."""

from __future__ import annotations

import datetime
import json

import pytest
from pyspark.sql import functions as F

from changeviews import schemas
from changeviews.functions.json_decode import decode_records
from changeviews.operators import maintenance
from changeviews.plans import cdc
from changeviews.sources import lines

QTY = schemas.QUANTITY


def _decode(spark, values, schema=QTY, **kw):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset bigint, value string")
    out = decode_records(df.withColumn("partition", F.lit(0)).withColumn("key", F.lit("k")), schema, **kw)
    return [(r["status"], r["reason"], r.asDict()) for r in out.orderBy("offset").collect()]


def test_decoder_statuses(spark):
    # Made-up record values, most of them malformed on purpose.
    values = [
        '{"packageId": "p", "groupId": "g", "quantity": 3}',
        '{"packageId": "p", "groupId": "g", "quantity": "7"}',
        '{"packageId": "p", "groupId": "g", "quantity": "7.5"}',
        '{"packageId": "p", "groupId": "g", "quantity": [1]}',
        '{"packageId": "p", "groupId": "g", "Quantity": 1}',
        '{"packageId": "p", "groupId": "g", "quantity": 1} trailing',
        '{"packageId": "p", "groupId": "g", "quantity": 1, "quantity": 2}',
        '{"packageId": "p", "groupId": "g"',
        '[{"packageId": "p"}]',
        '"text"',
        None,
        "",
        " \t",
        "null",
        '{"packageId": "p", "groupId": null, "quantity": 1}',
        '{"packageId": "p", "groupId": "g", "quantity": null}',
        '{"packageId": 12, "groupId": "g", "quantity": 1}',
        '{"packageId": {"x": 1}, "groupId": "g", "quantity": 1}',
    ]
    got = _decode(spark, values, required=("groupId",), zero_fields={"quantity"})
    statuses = [s for s, _, _ in got]
    assert statuses == [
        "ok", "ok", "rejected", "rejected", "rejected", "rejected", "ok", "rejected", "rejected",
        "rejected", "tombstone", "tombstone", "tombstone", "tombstone", "rejected", "ok", "ok", "rejected",
    ]
    assert got[1][2]["quantity"] == 7
    assert got[6][2]["quantity"] == 2  # given twice
    assert got[15][2]["quantity"] == 0
    assert got[16][2]["packageId"] == "12"
    for status, reason, _ in got:
        assert (reason is not None) == (status == "rejected")


def test_decoder_nested_checks_and_defaults(spark):
    base = {
        "id": "p1", "title": "T", "inturnPackageId": "PK", "type": "loose", "unitsPerPackage": None,
        "variants": [{"variantId": "v1", "ratio": "2"}, {"variantId": "v2"}],
    }
    nested_unknown = {**base, "variants": [{"variantId": "v1", "ratio": 1, "extra": True}]}
    object_for_list = {**base, "variants": {"variantId": "v1"}}
    no_id = {k: v for k, v in base.items() if k != "id"}
    got = _decode(
        spark,
        [json.dumps(base), json.dumps(nested_unknown), json.dumps(object_for_list), json.dumps(no_id)],
        schemas.PACKAGE,
        required=("id",),
        zero_fields={"unitsPerPackage", "ratio"},
    )
    assert [s for s, _, _ in got] == ["ok", "rejected", "rejected", "rejected"]
    ok = got[0][2]
    assert ok["unitsPerPackage"] == 0
    assert [(m["variantId"], m["ratio"]) for m in ok["variants"]] == [("v1", 2), ("v2", 0)]
    assert "extra" in got[1][1]


def test_bulk_lines(spark):
    # Made-up bulk-load lines with the usual dirt.
    rows = [
        ("loads/x/variants-001.txt", 1, 'v1:{"id":"v1"}\r'),
        ("loads/x/variants-001.txt", 2, ""),
        ("loads/x/variants-001.txt", 3, "   "),
        ("loads/x/variants-001.txt", 4, "no colon here"),
        ("loads/x/variants-001.txt", 5, "v2:"),
        ("loads/x/variants-001.txt", 6, 'v3:{"a":"b:c"}'),
        ("loads/x/quantities-9.txt", 1, "\r"),
        ("loads/x/quantities-9.txt", 2, "// note: comment"),
    ]
    df = spark.createDataFrame(rows, "file string, line_no int, line string")
    got = sorted(tuple(r) for r in lines.keyed_records(df).collect())
    assert got == [
        ("quantities", "loads/x/quantities-9.txt", 2, "// note", " comment"),
        ("variants", "loads/x/variants-001.txt", 1, "v1", '{"id":"v1"}'),
        ("variants", "loads/x/variants-001.txt", 5, "v2", ""),
        ("variants", "loads/x/variants-001.txt", 6, "v3", '{"a":"b:c"}'),
    ]
    quarantined = sorted(r["line_no"] for r in lines.quarantined_lines(df).collect())
    assert quarantined == [3, 4]


def test_read_line_files_numbers_lines(spark, tmp_path):
    path = tmp_path / "packages-1.txt"
    path.write_text('p1:{"id":"p1"}\n\np2:{"id":"p2"}\n')
    got = [(r["line_no"], r["line"]) for r in lines.read_line_files(spark, str(path)).orderBy("line_no").collect()]
    assert got == [(1, 'p1:{"id":"p1"}'), (2, ""), (3, 'p2:{"id":"p2"}')]


def _event(offset, table, op, before=None, after=None, lsn=None):
    value = None
    if op is not None:
        value = json.dumps({"before": before, "after": after, "source": {"lsn": lsn or offset, "txId": 1, "ts_ms": 1767225600000 + offset}, "op": op})
    pk = schemas.PRIMARY_KEYS[table]
    row = after or before or {}
    key = json.dumps({pk: row.get(pk, "o1")})
    return (offset, 0, datetime.datetime(2026, 1, 1), f"catalogdb.public.{table}", key, value)


def _changes(spark, events):
    return spark.createDataFrame(events, schemas.CHANGE_LOG)


def test_mirror_follows_create_update_delete_tombstone_create(spark):
    opt = {"option_id": "o1", "name": "Size", "inturn_type": "size", "type": "STRING", "created_at": 1767225600000000, "updated_at": None, "deleted_at": None}
    events = [
        _event(0, "options", "c", after=opt),
        _event(1, "options", "u", after={**opt, "name": "size"}),
        _event(2, "options", "d", before={"option_id": "o1"}),
        _event(3, "options", None, before={"option_id": "o1"}),
        _event(4, "options", "c", after={**opt, "name": "SIZE"}),
        _event(4, "options", "c", after={**opt, "name": "SIZE"}),
    ]
    rows = cdc.keyed_options(_changes(spark, events), with_op=True).collect()
    assert [(r["option_id"], r["name"], r["__op"], r["__lsn"]) for r in rows] == [("o1", "SIZE", "c", 4)]
    assert rows[0]["created_at"] == datetime.datetime(2026, 1, 1)
    tomb = cdc.with_tombstones(_changes(spark, [_event(0, "variants", "d", before={"variant_id": "v1"}), _event(1, "variants", None, before={"variant_id": "v1"})]), "variants")
    assert sorted((r["offset"], r["tombstone"], r["variant_id"], r["__deleted"]) for r in tomb.collect()) == [
        (0, False, "v1", True),
        (1, True, "v1", None),
    ]


def test_timestamps_do_not_depend_on_session_time_zone(spark):
    events = [_event(0, "variants", "c", after={"variant_id": "v1", "created_at": 1767225600123456, "updated_at": None})]
    original = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            flat = cdc.flatten(_changes(spark, events), "variants", source=True)
            row = cdc.epoch_columns_as_timestamps(flat, millis=("__ts_ms",)).collect()[0]
            results.append((row["created_at"], row["__ts_ms"]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
    assert results[0] == (datetime.datetime(2026, 1, 1, 0, 0, 0, 123456), datetime.datetime(2026, 1, 1, 0, 0, 0))
    assert len(set(results)) == 1


def test_table_upkeep(spark, tmp_path):
    table = spark.createDataFrame(
        [("o1", "Size", "size", "STRING", 1, None, None)],
        schemas.CATALOG_TABLES["options"],
    )
    rows = spark.createDataFrame([("Color", "color"), ("Fit", None)], "name string, inturn_type string")
    defaults = maintenance.catalog_defaults("options", now=F.lit(99), new_id=F.concat(F.lit("new-"), F.col("name")))
    inserted = {r["option_id"]: r.asDict() for r in maintenance.insert_with_defaults(table, rows, defaults).collect()}
    assert inserted["new-Color"]["type"] == "STRING" and inserted["new-Color"]["created_at"] == 99
    assert inserted["new-Fit"]["inturn_type"] is None
    updates = spark.createDataFrame([("size", "Size")], "inturn_type string, name string")
    updated = maintenance.update_with_audit(table, updates, ["inturn_type"], now=F.lit(123)).collect()[0]
    assert (updated["name"], updated["updated_at"]) == ("Size", 123)
    keys = spark.createDataFrame([("o1",)], "option_id string")
    assert maintenance.delete_by_key(table, keys, "option_id").count() == 0
    path = str(tmp_path / "options")
    maintenance.truncate_reload(spark, path, table)
    assert maintenance.truncate_reload(spark, path, table.limit(0)).count() == 0


@pytest.mark.parametrize(
    "name",
    ["variant_documents", "documents_with_unpackaged", "table_changes", "key_violations", "documents_from_tables", "legacy_variant_documents"],
)
def test_batch_plans_stay_in_the_jvm(spark, data_dir, name):
    from changeviews import jobs

    plan = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_bootstrap_from_a_table_snapshot(spark):
    snapshot = spark.createDataFrame(
        [("o1", "Size", "size", "STRING", 1, None, None), ("o2", "Color", "color", "STRING", 1, None, None)],
        schemas.CATALOG_TABLES["options"],
    )
    opt = {"option_id": "o2", "name": "colour", "inturn_type": "color", "type": "STRING", "created_at": 1, "updated_at": 2, "deleted_at": None}
    events = [_event(0, "options", "u", after=opt), _event(1, "options", "d", before={"option_id": "o1"})]
    rows = cdc.bootstrap_table(snapshot, _changes(spark, events), "options").collect()
    assert [(r["option_id"], r["name"], r["from_snapshot"]) for r in rows] == [("o2", "colour", False)]


def test_fail_on_rejected_records(spark):
    from logs import shop

    from changeviews.plans import catalog

    variants, packages, quantities = shop()
    variants.add("v1", '{"id": ')  # made-up malformed record
    state = catalog.CatalogState(variants.frame(spark), packages.frame(spark), quantities.frame(spark), on_error="fail")
    with pytest.raises(Exception, match="rejected variant record"):
        state.documents().collect()


def test_streamed_mirror_equals_the_batch_mirror(spark, tmp_path):
    from changeviews.streaming.store import start_table_mirror

    opt = {"option_id": "o1", "name": "Size", "inturn_type": "size", "type": "STRING", "created_at": 1767225600000000, "updated_at": None, "deleted_at": None}
    waves = [
        [_event(0, "options", "c", after=opt), _event(1, "options", "c", after={**opt, "option_id": "o2", "inturn_type": "color"})],
        [_event(2, "options", "u", after={**opt, "name": "size"}), _event(3, "options", "d", before={"option_id": "o2"})],
        [_event(4, "options", None, before={"option_id": "o2"}), _event(4, "options", None, before={"option_id": "o2"})],
    ]
    source = tmp_path / "changes"
    for i, wave in enumerate(waves):
        _changes(spark, wave).coalesce(1).write.parquet(str(source / f"part-{i}"))
    query, store = start_table_mirror(spark, str(source / "*" / "*.parquet"), "options", str(tmp_path / "mirror"))
    query.awaitTermination()
    everything = _changes(spark, [e for wave in waves for e in wave])
    expected = cdc.keyed_options(everything, with_op=True)
    got = store.content().select(*expected.columns)
    assert sorted(got.collect()) == sorted(expected.collect())
    assert [r["name"] for r in got.collect()] == ["size"]


def test_routes_are_written_per_table(spark, tmp_path):
    opt = {"option_id": "o1", "name": "Size", "inturn_type": "size", "type": "STRING", "created_at": 1, "updated_at": None, "deleted_at": None}
    events = [_event(0, "options", "c", after=opt), _event(1, "variants", "c", after={"variant_id": "v1"}), _event(1, "variants", "c", after={"variant_id": "v1"})]
    cdc.write_routes(_changes(spark, events), str(tmp_path / "routes"))
    assert sorted(p.name for p in (tmp_path / "routes").iterdir() if p.name.startswith("table=")) == ["table=options", "table=variants"]
    assert spark.read.parquet(str(tmp_path / "routes" / "table=variants")).count() == 1
