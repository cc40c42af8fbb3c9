"""Sales CSV files, parsed line by line with a declared schema, entirely in Spark SQL.

The input is the text of the files as rows ``(file_name, line_no, line)``, the
shape a line-numbered text read of the files produces. Each line is parsed as
CSV: comma separator, double-quote quoting with doubled quotes inside, a
trailing CR removed and a leading byte-order mark ignored. Header and blank
lines are skipped. Every other line is either a valid row, typed by
``SALES_SCHEMA``, or quarantined with one reason:

* ``cell_count``: not exactly 11 cells;
* ``bad_date``: ``order_date`` or ``ship_date`` is not a real date written
  ``YYYY-MM-DD`` or ``M/D/YYYY``;
* ``bad_number``: ``order_id`` or ``units_sold`` is not an integer, or
  ``unit_price`` or ``unit_cost`` is not a decimal with at most two places.

Cells are trimmed of spaces and an empty text cell becomes null. Every step is
a column expression, so parsing runs inside whole-stage code generation and
scales with the number of lines, not with the size of any one file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, IntegerType, LongType, StringType, StructField, StructType

# The header line of every sales file.
SALES_HEADER = (
    "region,country_code,item_type,sales_channel,order_priority,order_date,order_id,ship_date,units_sold,unit_price,unit_cost"
)
SALES_FIELDS = SALES_HEADER.split(",")

# Declared types of the loaded sales rows, in file column order.
SALES_SCHEMA = StructType(
    [
        StructField("region", StringType()),
        StructField("country_code", StringType()),
        StructField("item_type", StringType()),
        StructField("sales_channel", StringType()),
        StructField("order_priority", StringType()),
        StructField("order_date", DateType()),
        StructField("order_id", LongType()),
        StructField("ship_date", DateType()),
        StructField("units_sold", IntegerType()),
        StructField("unit_price", DecimalType(12, 2)),
        StructField("unit_cost", DecimalType(12, 2)),
    ]
)

# One CSV cell: a quoted cell (doubled quotes inside) or an unquoted run without commas,
# starting at the line start or right after a comma.
# The quantifiers give nothing back, so the match of a long cell needs no deep stack.
_CELL = r'(?<=^|,)("[^"]*+(?:""[^"]*+)*+"|[^,]*)'
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_INTEGER = r"^[+-]?[0-9]+$"
_MONEY = r"^[+-]?[0-9]+(\.[0-9]{1,2})?$"


def _clean_line(line: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


def _date(c: Column) -> Column:
    return (
        F.when(c.rlike(_ISO_DATE), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))
        .when(c.rlike(_US_DATE), F.try_to_timestamp(c, F.lit("M/d/yyyy")))
        .cast("date")
    )


def _number(c: Column, pattern: str, dtype: str) -> Column:
    return F.when(c.rlike(pattern), c.try_cast(dtype))


_TYPED = {
    "order_date": lambda c: _date(c),
    "order_id": lambda c: _number(c, _INTEGER, "bigint"),
    "ship_date": lambda c: _date(c),
    "units_sold": lambda c: _number(c, _INTEGER, "int"),
    "unit_price": lambda c: _number(c, _MONEY, "decimal(12,2)"),
    "unit_cost": lambda c: _number(c, _MONEY, "decimal(12,2)"),
}


def classify_sales_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``kind`` (row, header, blank, rejected), ``reason`` and typed cells.

    Parsing is split into successive projections (tokenise, trim, unquote, type,
    validate) so that each intermediate value is computed once per line.
    """
    keep = ["file_name", "line_no", "line", "_clean", "_n"]
    names = SALES_FIELDS
    df = lines.select("file_name", "line_no", "line", _clean_line(F.col("line")).alias("_clean"))
    df = df.select("file_name", "line_no", "line", "_clean", F.regexp_extract_all("_clean", F.lit(_CELL), 1).alias("_cells"))
    df = df.select(*keep[:4], F.size("_cells").alias("_n"), *[F.btrim(F.get("_cells", i), F.lit(" ")).alias(n) for i, n in enumerate(names)])
    # Enclosing quotes removed and inner doubled quotes undoubled.
    df = df.select(
        *keep,
        *[
            F.when(F.col(n).rlike('(?s)^".*"$'), F.replace(F.substring(n, F.lit(2), F.length(n) - 2), F.lit('""'), F.lit('"')))
            .otherwise(F.col(n))
            .alias(n)
            for n in names
        ],
    )
    df = df.select(*keep, *[F.nullif(F.btrim(F.col(n), F.lit(" ")), F.lit("")).alias(n) for n in names])
    df = df.select(*keep, *[(_TYPED[n](F.col(n)) if n in _TYPED else F.col(n)).alias(n) for n in names])
    reason = (
        F.when(F.col("_n") != len(names), "cell_count")
        .when(F.col("order_date").isNull() | F.col("ship_date").isNull(), "bad_date")
        .when(
            F.col("order_id").isNull()
            | F.col("units_sold").isNull()
            | F.col("unit_price").isNull()
            | F.col("unit_cost").isNull(),
            "bad_number",
        )
    )
    kind = (
        F.when(F.col("_clean").rlike(r"^\s*$"), "blank")
        .when(F.col("_clean") == SALES_HEADER, "header")
        .when(reason.isNull(), "row")
        .otherwise("rejected")
    )
    df = df.select(*keep, *names, kind.alias("kind"), reason.alias("_reason"))
    record = F.struct(
        "file_name", "line_no", "line", "kind", F.when(F.col("kind") == "rejected", F.col("_reason")).alias("reason"), *names
    )
    # Emitting the record through a one-element generator keeps later filters on
    # ``kind`` above the parse, so the parse is computed once per line.
    return df.select(F.inline(F.array(record)))


def valid_sales_rows(classified: DataFrame) -> DataFrame:
    """Loaded rows: ``file_name``, ``line_no`` and the eleven typed sales columns."""
    return classified.where(F.col("kind") == "row").select(
        "file_name",
        "line_no",
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in SALES_SCHEMA.fields],
    )


def rejected_sales_lines(classified: DataFrame) -> DataFrame:
    """Quarantined lines with file, line number, the line as stored and one reason."""
    return classified.where(F.col("kind") == "rejected").select("file_name", "line_no", "line", "reason")
