"""Survivors kept for repeated matches, stored so that a match moves no data.

``save_survivors`` reduces an input to one row per key and writes it bucketed by
that key. Any two tables saved with the same number of buckets are then matched
bucket by bucket, without a shuffle, as often as they are needed. One row per key
is left, so a key that holds much of the input does not make its bucket larger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from keyjoin.functions.keys import KEY, key_fingerprint
from keyjoin.operators.survivor import one_per_key

_JOINS = {"matched": "left_semi", "left_only": "left_anti"}


def save_survivors(
    df: DataFrame, table: str, keys: Sequence[str], columns: Sequence[str], order_by: Sequence[str] = (), buckets: int = 200
) -> None:
    """Write the survivor of each key of ``df`` to the new catalog table ``table``.

    The table has the keys, ``columns`` and ``join_key``, a text that is equal for
    equal keys only; null parts are equal to each other. Choose ``buckets`` so that
    one bucket of the largest table fits a task, and use it for all tables.
    """
    fields = list(dict.fromkeys([*keys, *columns]))
    best = one_per_key(df, keys, fields, order_by).withColumn(KEY, key_fingerprint(*keys))
    best.repartition(buckets, KEY).write.format("parquet").bucketBy(buckets, KEY).sortBy(KEY).saveAsTable(table)


def match_saved(spark: SparkSession, left: str, right: str, columns: Sequence[str], how: str = "matched") -> DataFrame:
    """``columns`` of the ``left`` table's rows whose key is in ``right`` (``matched``) or is not (``left_only``)."""
    if how not in _JOINS:
        raise ValueError(f"how must be one of {sorted(_JOINS)}, not {how!r}")
    return spark.table(left).join(spark.table(right).select(KEY), KEY, _JOINS[how]).select(*columns)
