"""Bulk lines and index errors with awkward texts, all made up for the tests."""

from changeviews.sources import lines


def test_one_carriage_return_is_removed(spark):
    rows = [("variants-1", 1, "k:v\r\r"), ("variants-1", 2, "k:v\r"), ("variants-1", 3, "\r"), ("variants-1", 4, "k:")]
    found = lines.keyed_records(spark.createDataFrame(rows, "file string, line_no int, line string")).collect()
    assert {r["line_no"]: r["value"] for r in found} == {1: "v\r", 2: "v", 4: ""}
