"""CSV files that read back exactly what was written, with a declared schema.

Spark's CSV defaults trim cells and read both null and empty text as null. The
options here keep padding, tabs, quotes, commas and multi-line values intact
and keep null (an empty unquoted cell) apart from empty text (``""``).
Timestamps are written as ISO-8601 with microseconds and a UTC offset.

``read_csv`` gives each file to one task, which is best for many files of moderate
size. ``read_large_csv`` returns the same rows and cuts large files into many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

CSV_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": CSV_TIMESTAMP,
    "encoding": "UTF-8",
}
# What the reader returns for a quoted empty cell, mapped back to '' after the read.
_EMPTY_MARK = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV files with a header under ``path`` (which must not exist)."""
    df.write.mode("errorifexists").options(**_COMMON).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read CSV files written by ``write_csv`` with a declared schema (no inference).

    Records may span lines inside quotes; an empty unquoted cell is null and a
    quoted empty cell is empty text.
    """
    # Without a header the first line break may stand inside a text, so it must not be guessed from the file.
    line_end = {} if header else {"lineSep": "\n"}
    df = (
        spark.read.schema(schema)
        .options(**line_end)
        .options(**_COMMON)
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return _with_empty_texts(df)


def _with_empty_texts(df: DataFrame) -> DataFrame:
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, StringType):
            c = F.when(c == _EMPTY_MARK, F.lit("")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def read_large_csv(spark: SparkSession, path: str, schema: StructType | str, header: bool = True) -> DataFrame:
    """Read the same files as ``read_csv``, with each file cut into blocks for many tasks.

    A line with an odd number of quotes opens or closes a text with line breaks. Such lines
    are counted per block and summed over each file's blocks, which tells for every line
    whether it is a record or belongs to one of several lines, also across blocks. Records
    end with LF or CR LF. A quote may only stand in a quoted cell, doubled; one that is
    never closed makes the rest of its file one record, as in any CSV reader.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        "value",
        (F.regexp_count("value", F.lit('"')) % 2).alias("odd"),
    )
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = lines.groupBy("file", "block").agg(F.sum("odd").alias("odd"))
    starts = blocks.select("file", "block", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("start"))
    inside = Window.partitionBy("file", "block").orderBy("line")
    placed = lines.join(starts, ["file", "block"]).select(
        "*",
        (F.col("start") + F.sum("odd").over(inside) - F.col("odd")).alias("before"),
        F.row_number().over(inside).alias("row"),
    )
    if header:
        placed = placed.where((F.col("block") > 0) | (F.col("row") > 1))
    alone = (F.col("before") % 2 == 0) & (F.col("odd") == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "line", "value")))
    # The lines of one record have one half of this count in common.
    joined = placed.where(~alone).groupBy("file", F.expr("before div 2")).agg(F.array_join(parts["value"], "\n").alias("value"))
    records = placed.where(alone).select("value").unionByName(joined.select("value"))
    fields = spark.createDataFrame([], schema).schema.fields
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    options = {k: v for k, v in _COMMON.items() if k != "header"} | {"multiLine": "true", "emptyValue": _EMPTY_MARK}
    whole = F.regexp_replace("value", "\\r\\z", "")
    parsed = records.select(whole.alias("value")).where("value <> ''").select(F.from_csv("value", ddl, options).alias("record"))
    return _with_empty_texts(parsed.select("record.*"))
