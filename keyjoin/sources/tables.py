"""Table access: Parquet tables in a folder, registered as views, read through SQL.

A job side is read through a configured SQL query (``read_query``), so a user can
filter, project or join inside that query and Catalyst pushes it to the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def register_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> None:
    """Register each named Parquet table of ``base_dir`` as a temporary view."""
    for name in names:
        read_table(spark, base_dir, name).createOrReplaceTempView(name)


def read_query(spark: SparkSession, sql: str) -> DataFrame:
    """The rows of a Spark SQL query over catalog tables and views."""
    return spark.sql(sql)
