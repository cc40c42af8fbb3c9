"""Helpers for columns of embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Whether ``vector`` has components, and all are finite numbers; false for null."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def common_size(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have (the smaller one of equals); 0 for an empty table."""
    sizes = vectors.groupBy(F.size(column).alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    return most["size"] if most else 0


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def column_of(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.reshape(-1)))


def summed(parts: DataFrame, column: str, size: int) -> np.ndarray:
    """The sum of equally long arrays, entry by entry; ``size`` numbers reach the driver."""
    entries = parts.select(F.posexplode(column).alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    rows = entries.collect()
    out = np.zeros(size, np.int64 if rows and isinstance(rows[0]["value"], int) else np.float64)
    for row in rows:
        out[row["at"]] = row["value"]
    return out
