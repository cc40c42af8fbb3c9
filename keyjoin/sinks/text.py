"""Text export: one line per row into a folder of text files, optionally one folder per value.

Writes use a ``REBALANCE`` hint so adaptive execution sizes the files: small
groups are coalesced and a hot value (one shipper with a tenth of all lines)
is split over several tasks instead of landing in one. A folder-per-value
export keeps at least ``spark.sql.shuffle.partitions`` writer tasks, because
its cost is dominated by the number of files each task creates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark writes an empty folder value as if it were null, so empty text is stored as one
# control character, and a text of only such characters as one more of them.
_FILLER = "\x01"


def folder_value(value: Column) -> Column:
    """The text under which ``value`` gets a folder of its own; null stays null."""
    return F.when(F.btrim(value, F.lit(_FILLER)) == "", F.concat(value, F.lit(_FILLER))).otherwise(value)


def value_of_folder(stored: Column) -> Column:
    """The value that ``folder_value`` stored."""
    return F.when(F.btrim(stored, F.lit(_FILLER)) == "", F.substr(stored, F.lit(2))).otherwise(stored)


def export_lines(df: DataFrame, line: Column | str, path: str) -> None:
    """Write one text line per row of ``df`` under ``path`` (which must not exist)."""
    df.select(line).hint("rebalance").write.mode("errorifexists").text(path)


def export_lines_by(df: DataFrame, line: Column | str, by: str, path: str) -> None:
    """Write one text line per row under ``path/<by>=<value>/``, one folder per value.

    A null value goes to Spark's default partition folder, which reads back as
    null; empty text and the text ``'null'`` get their own folders. Values are path-escaped.
    """
    spark = df.sparkSession
    writers = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = df.select(folder_value(df[by]).alias(by), line).hint("rebalance", writers, by)
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        rows.write.mode("errorifexists").partitionBy(by).text(path)
    finally:
        spark.conf.set(key, previous)
