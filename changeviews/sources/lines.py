"""Bulk loads of ``key:json`` text lines into keyed topic records.

A bulk file holds one record per line, the key before the first colon and
the value after it.  The topic is named by the file: the last path element
up to its first hyphen (``variants-0001.txt`` loads into ``variants``).

Lines arrive as rows ``(file, line_no, line)``, so the work is a projection
over them and scales with the number of lines, not the size of a file.
To read raw text files into that shape, use :func:`read_line_files`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUARANTINE_REASON = "no colon separates key and value"


def read_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``(file, line_no, line)`` rows, line numbers from 1.

    Each file is read whole by one task (exact line numbers need that), so
    this suits many moderate files; very large inputs should be split into
    several files.
    """
    files = spark.read.text(path, wholetext=True).select(F.input_file_name().alias("file"), "value")
    parts = F.split("value", "\n")
    # A trailing newline ends the last line; it does not start an empty one.
    parts = F.when(F.col("value").endswith("\n"), F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)
    lines = files.select("file", F.posexplode(parts).alias("_i", "line"))
    return lines.select("file", (F.col("_i") + 1).cast("int").alias("line_no"), "line")


def _cleaned(lines: DataFrame) -> DataFrame:
    text = F.when(F.col("line").endswith("\r"), F.substring("line", F.lit(1), F.length("line") - 1)).otherwise(F.col("line"))
    return lines.select(
        F.regexp_extract("file", r"([^/]*)$", 1).alias("_name"), "file", "line_no", text.alias("_text")
    ).where(F.col("_text") != "")


def keyed_records(lines: DataFrame) -> DataFrame:
    """Records ``(topic, file, line_no, key, value)`` of the lines that hold a colon.

    One trailing carriage return is removed; empty lines give no row.  Key
    and value are kept exactly, so a value may be empty or hold colons.
    """
    cleaned = _cleaned(lines).where(F.instr("_text", ":") > 0)
    return cleaned.select(
        F.substring_index("_name", "-", 1).alias("topic"),
        "file",
        "line_no",
        F.expr("substring(_text, 1, instr(_text, ':') - 1)").alias("key"),
        F.expr("substring(_text, instr(_text, ':') + 1)").alias("value"),
    )


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Non-empty lines without a colon, with the reason they were set aside."""
    cleaned = _cleaned(lines).where(F.instr("_text", ":") == 0)
    return cleaned.select("file", "line_no", F.col("_text").alias("line"), F.lit(QUARANTINE_REASON).alias("reason"))


def append_to_topic_logs(records: DataFrame, path: str) -> None:
    """Append records to one folder per topic, in file and line order.

    Range partitioning on ``(topic, file, line_no)`` keeps the global order
    across output files without funnelling the load through one task.
    """
    ordered = records.repartitionByRange("topic", "file", "line_no").sortWithinPartitions("topic", "file", "line_no")
    ordered.write.mode("append").partitionBy("topic").parquet(path)


def after_log(records: DataFrame, topic: str, log: DataFrame) -> DataFrame:
    """The records of one topic as log rows that follow everything in ``log``, in file and line order.

    A file's lines start where the files before it end, so no task has to order them all.
    """
    end = log.agg(F.coalesce(F.max("offset"), F.lit(-1))).first()[0]
    own = records.where(F.col("topic") == topic)
    files = own.groupBy("topic", "file").agg(F.max("line_no").cast("bigint").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("topic").orderBy("file")) - F.col("_lines")
    placed = own.join(files.select("file", before.alias("_before")), "file")
    return placed.select(
        (F.lit(end) + F.col("_before") + F.col("line_no")).alias("offset"), F.lit(0).alias("partition"),
        F.current_timestamp().alias("ts"), "key", "value",
    )
