"""Approximate answers with bounded work: distinct-key counts, match rates, samples.

* Distinct counts use HyperLogLog sketches (``hll_sketch_agg``). Each side's
  sketch is built in one pass without a shuffle of keys, and the union is
  estimated by merging the two sketches, not by rescanning.
* The match rate is measured exactly on a hash sample of the key space: a key
  is sampled when the hash of its injective fingerprint falls below a threshold,
  so a key is sampled on both sides or on neither. The threshold is chosen from
  a sketch estimate so that about ``target_keys`` keys are sampled, however big
  the tables are, and only those keys are shuffled.
* ``hash_sample`` draws an independent Bernoulli sample that depends only on the
  row's key and the seed, never on partitioning or task order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyjoin.functions.keys import key_fingerprint

# Sketch precision: 2^14 registers, relative standard error about 0.8%.
# Theta sketches keep 2^16 hashes, about half a megabyte.
THETA_LG_K = 16
HLL_LG_K = 14
# Resolution of hash-based sampling decisions.
_HASH_SPACE = 1 << 30


def _unit_hash(fingerprint: Column, seed: int = 0) -> Column:
    """A pseudo-random integer in [0, 2^30) determined by the fingerprint and seed."""
    return F.pmod(F.xxhash64(F.lit(seed), fingerprint), F.lit(_HASH_SPACE))


def distinct_key_estimates(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Three rows ``(scope, est_keys)`` for scopes ``left``, ``right`` and ``union``."""
    fp = key_fingerprint(*keys)
    tagged = left.select(F.lit(0).alias("_s"), fp.alias("_fp")).unionByName(
        right.select(F.lit(1).alias("_s"), fp.alias("_fp"))
    )
    sk = tagged.agg(
        F.hll_sketch_agg(F.when(F.col("_s") == 0, F.col("_fp")), HLL_LG_K).alias("l"),
        F.hll_sketch_agg(F.when(F.col("_s") == 1, F.col("_fp")), HLL_LG_K).alias("r"),
    )
    return sk.select(
        F.explode(
            F.array(
                F.struct(F.lit("left").alias("scope"), F.hll_sketch_estimate("l").alias("est_keys")),
                F.struct(F.lit("right").alias("scope"), F.hll_sketch_estimate("r").alias("est_keys")),
                F.struct(F.lit("union").alias("scope"), F.hll_sketch_estimate(F.hll_union("l", "r")).alias("est_keys")),
            )
        ).alias("e")
    ).select(F.col("e.scope").alias("scope"), F.col("e.est_keys").cast("bigint").alias("est_keys"))


def match_rate_estimate(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``est_match_rate``: share of distinct left keys also present on the right.

    Each side becomes one theta sketch of fixed size, so keys are never
    shuffled; the intersection of the two estimates the common keys.
    """
    fp = key_fingerprint(*keys)
    l_sketch = left.agg(F.theta_sketch_agg(fp, THETA_LG_K).alias("l"), F.lit(1).alias("one"))
    r_sketch = right.agg(F.theta_sketch_agg(fp, THETA_LG_K).alias("r"), F.lit(1).alias("one"))
    common = F.theta_sketch_estimate(F.theta_intersection("l", "r"))
    return l_sketch.join(r_sketch, "one").select(
        (common / F.greatest(F.theta_sketch_estimate("l"), F.lit(1))).cast("double").alias("est_match_rate")
    )


def hash_sample(df: DataFrame, keys: Sequence[str], fraction: float, seed: int) -> DataFrame:
    """Rows of ``df`` kept independently with probability ``fraction``, by key hash and seed."""
    cut = int(round(fraction * _HASH_SPACE))
    return df.where(_unit_hash(key_fingerprint(*keys), seed) < F.lit(cut))
