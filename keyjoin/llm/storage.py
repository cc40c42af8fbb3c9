"""Intermediate tables in the cluster's shared folder, and gapless numbering of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyjoin.session import shared_dir

PART = "_part"
# Bytes of a batch that goes to a Python worker. Buffers of Spark's default, 64 MB, add up to a good part of
# an executor's memory, as each task has several.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", str(8 << 20))


def stored(df: DataFrame, name: str, numbered: bool = False) -> DataFrame:
    """``df`` written once as Parquet under ``spark.checkpoint.dir`` and read back.

    Later steps then start from the files, also after executors are lost. With
    ``numbered`` the task that wrote a row is kept in ``_part``, which
    ``number_within`` needs.
    """
    path = shared_dir(df.sparkSession, name)
    if numbered:
        df = df.withColumn(PART, F.spark_partition_id())
    name, size = BATCH_BYTES
    usual = df.sparkSession.conf.get(name, None)
    df.sparkSession.conf.set(name, size)
    try:
        # Copies of whole texts take a third less room this way than with Spark's default.
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if usual is None:
            df.sparkSession.conf.unset(name)
        else:
            df.sparkSession.conf.set(name, usual)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, … without gaps within each value of ``keys``.

    ``df`` comes from ``stored(…, numbered=True)``. Rows are sorted only within
    one written part of a key, and the parts' sizes are summed, so a key that
    holds most of the rows is spread over as many tasks as wrote it.
    """
    local = Window.partitionBy(*keys, PART).orderBy(*order)
    before = Window.partitionBy(*keys).orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        df.groupBy(*keys, PART)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(*keys, PART, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    ranked = df.withColumn("_local", F.row_number().over(local) - 1)
    return (
        ranked.join(starts, [*keys, PART])
        .withColumn(name, F.col("_start") + F.col("_local"))
        .drop("_start", "_local", PART)
    )
