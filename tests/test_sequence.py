"""Consecutive pairs per key against a brute-force sort, with a hot key spread over partitions."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from keyjoin.operators.sequence import consecutive_pairs


def brute(rows):
    by_key = {}
    for k, t, s in rows:
        by_key.setdefault(k, []).append((t, s))
    out = set()
    for k, items in by_key.items():
        items.sort(key=lambda x: (x[0], x[1] is not None, x[1] or ""))
        for i in range(len(items) - 1):
            out.add((k, i + 1, items[i], items[i + 1]))
    return out


def test_pairs_match_a_full_sort(spark):
    rng = random.Random(5)
    statuses = [None, "Open", "open", "Closed", " Closed", "Reopened"]
    rows = set()
    # A hot key with a third of the rows, many small keys, ties in time broken by status.
    while len(rows) < 1500:
        rows.add((0, rng.randint(0, 400), rng.choice(statuses)))
    while len(rows) < 4500:
        rows.add((rng.randint(1, 600), rng.randint(0, 30), rng.choice(statuses)))
    rows = sorted(rows, key=repr)
    df = spark.createDataFrame(rows, "k long, t long, s string")
    pairs = consecutive_pairs(df, "k", [F.col("t").asc(), F.col("s").asc_nulls_first()], ["t", "s"], partitions=8)
    got = {(r["k"], r["seq"], tuple(r["cur"]), tuple(r["nxt"])) for r in pairs.collect()}
    assert got == brute(rows)
    # The hot key really was spread over several partitions.
    spread = df.repartitionByRange(8, "k", "t", "s").where("k = 0").select(F.spark_partition_id()).distinct().count()
    assert spread > 1
