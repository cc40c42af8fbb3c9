"""Consecutive pairs of ordered rows per key, without sorting any key in one task.

A window partitioned by key sorts each key's rows in one task, so a key holding
a third of the data becomes one task's work. Here the rows are range-
partitioned on (key, order), which spreads a hot key over consecutive
partitions; each (partition, key) piece is numbered and paired locally, and the
pieces are stitched together with a small per-piece table (row count and first
row), windowed per key. A key has at most one piece per partition, so that
window is bounded by the partition count, not by the key's size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyjoin.session import shared_root


def consecutive_pairs(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    order_names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Every row of ``df`` but the last of its key, with ``seq`` and the next row, as ``with_next`` returns them."""
    return with_next(df, key, order, order_names, partitions).where(F.col("nxt").isNotNull())


def with_next(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    order_names: Sequence[str],
    partitions: int | None = None,
) -> DataFrame:
    """Every row of ``df`` with ``seq`` and the next row of its key.

    ``order`` are the sort expressions (for example ``F.col("t").asc()``) over
    the columns ``order_names``; rows must be distinct in ``(key, *order_names)``.
    Output: ``key``, ``seq`` (1 for a key's first row), ``cur`` and ``nxt``,
    structs of ``order_names`` for the row and its successor, null for the last.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    row = F.struct(*[F.col(c) for c in order_names])
    # The pieces are read twice below, so they are fixed first: range bounds come from a sample and could differ.
    shared_root(spark)
    ranged = df.repartitionByRange(n, F.col(key).asc(), *order).withColumn("_pid", F.spark_partition_id()).checkpoint()
    piece = Window.partitionBy("_pid", key).orderBy(*order)
    local = ranged.select(
        "_pid",
        key,
        row.alias("cur"),
        F.row_number().over(piece).alias("_idx"),
        F.lead(row).over(piece).alias("_next"),
    )
    pieces = local.groupBy("_pid", key).agg(
        F.count(F.lit(1)).alias("_n"), F.min(F.when(F.col("_idx") == 1, F.col("cur"))).alias("_first")
    )
    along = Window.partitionBy(key).orderBy("_pid")
    stitched = pieces.select(
        "_pid",
        key,
        F.coalesce(F.sum("_n").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.lead("_first").over(along).alias("_next_first"),
    )
    joined = local.join(stitched, ["_pid", key])
    return joined.select(
        key,
        (F.col("_offset") + F.col("_idx")).cast("int").alias("seq"),
        "cur",
        F.coalesce("_next", "_next_first").alias("nxt"),
    )
