"""Connected components against a brute-force union-find; sketches and samples against exact values."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from keyjoin.operators.components import component_roots
from keyjoin.operators.sketches import distinct_key_estimates, hash_sample, match_rate_estimate


def brute_roots(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a != b:
            ra, rb = find(a), find(b)
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e if e[0] != e[1]}
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(7)
    # A long chain, a cycle, a star with a hot centre and random small groups.
    edges = [(i, i + 1) for i in range(100, 160)]
    edges += [(200, 201), (201, 202), (202, 200), (203, 203)]
    edges += [(300, 300 + k) for k in range(1, 80)]
    edges += [(rng.randint(400, 600), rng.randint(400, 600)) for _ in range(150)]
    edges += [(b, a) for a, b in edges[:20]]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r["node"]: r["root"] for r in component_roots(df).collect()}
    assert got == brute_roots(edges)


def test_distinct_estimates_within_bounds(spark):
    left_keys = [(f"t{i}", None if i % 7 == 0 else f"s{i % 13}") for i in range(6000)]
    right_keys = [(f"t{i}", None if i % 7 == 0 else f"s{i % 13}") for i in range(3000, 9000)]
    schema = "trip_id string, shipper_id string"
    left = spark.createDataFrame(left_keys * 2, schema)
    right = spark.createDataFrame(right_keys, schema)
    est = {r["scope"]: r["est_keys"] for r in distinct_key_estimates(left, right, ["trip_id", "shipper_id"]).collect()}
    exact = {"left": 6000, "right": 6000, "union": 9000}
    for scope, n in exact.items():
        assert abs(est[scope] - n) <= 0.05 * n
    rate = match_rate_estimate(left, right, ["trip_id", "shipper_id"]).first()[0]
    assert abs(rate - 0.5) <= 0.01
    swapped = match_rate_estimate(left, right, ["shipper_id", "trip_id"]).first()[0]
    assert abs(swapped - 0.5) <= 0.01


def test_hash_sample_is_reproducible_and_sized(spark):
    n = 20000
    df = spark.createDataFrame([(f"t{i}", "s") for i in range(n)], "trip_id string, shipper_id string")
    a = hash_sample(df, ["trip_id", "shipper_id"], 0.01, seed=3)
    b = hash_sample(df.repartition(7), ["trip_id", "shipper_id"], 0.01, seed=3)
    got = sorted(r["trip_id"] for r in a.collect())
    assert got == sorted(r["trip_id"] for r in b.collect())
    assert abs(len(got) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n)
    assert len(set(got)) == len(got)
    other = {r["trip_id"] for r in hash_sample(df, ["trip_id", "shipper_id"], 0.01, seed=4).collect()}
    assert other != set(got)


def test_heavy_hitter_threshold(spark, sf001):
    from keyjoin.plans.trips import shipper_heavy_hitters_approx, trips

    t = trips(spark, sf001)
    n = t.count()
    exact = {r["shipper_id"]: r["c"] for r in t.groupBy("shipper_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r["shipper_id"]: r["est_rows"] for r in shipper_heavy_hitters_approx(spark, sf001).collect()}
    assert {s for s, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[s] >= 0.009 * n and abs(got[s] - exact[s]) <= 0.001 * n for s in got)
