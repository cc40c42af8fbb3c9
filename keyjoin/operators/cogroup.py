"""Co-grouping: one record per key holding what every input has for that key.

* ``cogroup`` gives, per key present in any input, one sorted array per input of
  that input's rows (an empty array when it has none). All inputs are tagged and
  unioned first, so any number of inputs costs one shuffle.
* ``cogroup_counts`` gives the row count of every input per key; it is a partial
  aggregate, so hot keys are combined map-side before the shuffle.
* ``cogroup_apply`` runs a pandas merge function over both sides of each key.
  Each side is first pre-aggregated to distinct payload rows with a weight, so
  a key's group grows with its number of distinct payloads, not with its rows.

An array of ``cogroup`` holds every row of its key in one record; a key must
fit in an executor's memory. Use ``cogroup_counts`` or ``cogroup_apply`` where
keys can be arbitrarily hot.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyjoin.functions.keys import KEY, key_fingerprint
from keyjoin.operators.survivor import with_key

_SIDE = "_side"


def _tagged_union(
    inputs: Mapping[str, DataFrame], keys: Sequence[str], payloads: Mapping[str, Sequence[str]], key_mode: str
) -> DataFrame:
    parts = []
    for i, (name, df) in enumerate(inputs.items()):
        cols = payloads.get(name, ())
        sel = [F.col(KEY), F.lit(i).alias(_SIDE)]
        if cols:
            sel.append(F.struct(*[F.col(c) for c in cols]).alias(f"_e{i}"))
        parts.append(with_key(df, keys, key_mode).select(*sel))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _key_parts(keys: Sequence[str], key_mode: str) -> list:
    if key_mode in ("tuple", "raw"):
        return [F.col(f"{KEY}.{k}").alias(k) for k in keys]
    return [F.col(KEY)]


def cogroup(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    columns: Sequence[str] | Mapping[str, Sequence[str]],
    key_mode: str = "tuple",
    suffix: str = "_rows",
) -> DataFrame:
    """One row per key of any input, with one sorted array of row structs per input.

    ``columns`` names the element fields, either one list for all inputs or a
    mapping from input name to its list. Output columns are the key parts, then
    ``<name><suffix>`` per input. Arrays sort ascending by their fields, null first.
    """
    payloads = columns if isinstance(columns, Mapping) else {n: list(columns) for n in inputs}
    union = _tagged_union(inputs, keys, payloads, key_mode)
    aggs = [
        F.array_sort(F.collect_list(F.when(F.col(_SIDE) == i, F.col(f"_e{i}")))).alias(f"{name}{suffix}")
        for i, name in enumerate(inputs)
    ]
    return union.groupBy(KEY).agg(*aggs).select(*_key_parts(keys, key_mode), *[f"{n}{suffix}" for n in inputs])


def cogroup_counts(
    inputs: Mapping[str, DataFrame],
    keys: Sequence[str],
    key_mode: str = "tuple",
    prefix: str = "n_",
) -> DataFrame:
    """One row per key of any input with ``<prefix><name>``: that input's row count (0 if absent)."""
    union = _tagged_union(inputs, keys, {}, key_mode)
    aggs = [F.count(F.when(F.col(_SIDE) == i, F.lit(1))).alias(f"{prefix}{name}") for i, name in enumerate(inputs)]
    return union.groupBy(KEY).agg(*aggs).select(*_key_parts(keys, key_mode), *[f"{prefix}{n}" for n in inputs])


def cogroup_apply(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    keys_per_bucket: int = 20_000,
) -> DataFrame:
    """Run ``fn`` over the rows of both sides of every key, in pandas.

    Each side is pre-aggregated to ``keys + payload + [weight]``: one row per
    distinct payload of a key, ``weight`` holding its row count. Keys are then
    hashed into groups of about ``keys_per_bucket`` keys and both sides of a bucket are co-grouped, so
    ``fn`` is called once per bucket with many keys at a time (vectorised), not
    once per key. ``fn(left_pdf, right_pdf)`` receives both bucket frames, with
    the key columns, payload columns and ``weight``, and returns rows of ``schema``.
    Key parts are compared null-safely: ``fn`` should merge on the key columns
    with pandas, which matches missing values to each other. The number of
    groups follows from an estimate of the distinct keys, so what ``fn`` gets at
    once does not grow with the tables. ``per_key`` turns a function for one
    key's rows into an ``fn``.
    """
    spark = left.sparkSession
    both = left.select(key_fingerprint(*keys).alias("k")).unionByName(right.select(key_fingerprint(*keys).alias("k")))
    distinct = both.agg(F.approx_count_distinct("k")).first()[0]
    n = max(int(spark.conf.get("spark.sql.shuffle.partitions")), math.ceil(distinct / keys_per_bucket))
    bucket = F.pmod(F.xxhash64(key_fingerprint(*keys)), F.lit(n)).alias("_bucket")

    def weighted(df: DataFrame) -> DataFrame:
        cols = [F.col(k).cast("string").alias(k) for k in keys] + [F.col(c) for c in payload]
        return df.select(*cols).groupBy(*keys, *payload).agg(F.count(F.lit(1)).alias("weight")).select(
            bucket, *keys, *payload, "weight"
        )

    def run(lpdf: pd.DataFrame, rpdf: pd.DataFrame) -> pd.DataFrame:
        return fn(lpdf.drop(columns=["_bucket"]), rpdf.drop(columns=["_bucket"]))

    return weighted(left).groupBy("_bucket").cogroup(weighted(right).groupBy("_bucket")).applyInPandas(run, schema)


def per_key(
    fn: Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame], keys: Sequence[str]
) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """An ``fn`` for ``cogroup_apply`` that calls ``fn`` once for each key, with that key's rows of both sides.

    A side without the key gives an empty frame. Repeated rows still come as one
    row with their ``weight``. One call per key is slower than one per group.
    """
    keys = list(keys)

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        number = pd.concat([left[keys], right[keys]]).groupby(keys, dropna=False, sort=False).ngroup().to_numpy()
        sides = [
            dict(list(side.groupby(n, sort=False)))
            for side, n in ((left, number[: len(left)]), (right, number[len(left) :]))
        ]
        found = [fn(sides[0].get(i, left.iloc[:0]), sides[1].get(i, right.iloc[:0])) for i in dict.fromkeys(number)]
        return pd.concat(found, ignore_index=True)

    return run
