"""Sales jobs: load the sales CSV lines, quarantine bad lines, de-duplicate orders, report totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.operators.survivor import one_per_key
from keyjoin.session import shared_dir
from keyjoin.sources.sales import SALES_SCHEMA, classify_sales_lines, rejected_sales_lines, valid_sales_rows
from keyjoin.sources.tables import read_table

SALES_DATA_COLUMNS = [f.name for f in SALES_SCHEMA.fields]


def classified_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every sales CSV line of ``base_dir`` with its kind, reason and typed cells."""
    return classify_sales_lines(read_table(spark, base_dir, "sales_csv_lines"))


def load_sales(lines: DataFrame, out_dir: str) -> None:
    """Parse the lines once and write them as one table partitioned by ``kind``.

    ``<out_dir>/kind=row`` holds the loaded rows and ``<out_dir>/kind=rejected``
    the quarantine; header and blank lines get their own small partitions.
    One pass over the input, with no cache of the parsed lines.
    """
    classify_sales_lines(lines).write.mode("errorifexists").partitionBy("kind").parquet(out_dir)


def loaded_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The valid rows written by ``load_sales``."""
    return valid_sales_rows(spark.read.parquet(out_dir).where(F.col("kind") == "row"))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantined lines written by ``load_sales``."""
    return rejected_sales_lines(spark.read.parquet(out_dir).where(F.col("kind") == "rejected"))


def sales_csv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the sales files into a fresh table (with its quarantine) and return the loaded rows."""
    out = shared_dir(spark, "sales")
    load_sales(read_table(spark, base_dir, "sales_csv_lines"), out)
    return loaded_rows(spark, out)


def sales_csv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines that fail validation, each with its file, line number and reason."""
    return rejected_sales_lines(classified_lines(spark, base_dir))


def sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid, typed sales rows of ``base_dir``."""
    return valid_sales_rows(classified_lines(spark, base_dir))


def latest_orders(rows: DataFrame) -> DataFrame:
    """One row per order id: the one in the greatest file name, then the greatest line number."""
    cols = ["order_id", "file_name", "line_no", *[c for c in SALES_DATA_COLUMNS if c != "order_id"]]
    return one_per_key(rows, ["order_id"], cols, ("file_name", "line_no"), key_mode="raw")


def sales_order_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The last loaded row of every order."""
    return latest_orders(sales_rows(spark, base_dir))


def sales_duplicate_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders on two or more valid lines, with how many distinct contents they have."""
    rows = sales_rows(spark, base_dir)
    return (
        rows.groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct(F.struct(*SALES_DATA_COLUMNS)).alias("n_versions"))
        .where(F.col("n_lines") >= 2)
    )


def sales_totals_by_region_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders, units, revenue and cost per region and item type, each order counted once."""
    orders = latest_orders(sales_rows(spark, base_dir))
    money = "decimal(38,2)"
    return orders.groupBy("region", "item_type").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum(F.col("units_sold").cast("bigint")).alias("units_sold"),
        F.sum(F.col("units_sold").cast(money) * F.col("unit_price")).cast(money).alias("revenue"),
        F.sum(F.col("units_sold").cast(money) * F.col("unit_cost")).cast(money).alias("cost"),
    )
