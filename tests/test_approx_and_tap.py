"""Approximate trip jobs against exact answers, the metrics tap, and a hot key in the pair merge."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyjoin.operators.project import tap
from keyjoin.plans import trips
from tests import compare


def test_key_count_estimates_within_five_percent(spark, sf001):
    con = compare.duck(sf001)
    exact = dict(
        con.sql(
            """
            SELECT 'left', count(*) FROM (SELECT DISTINCT trip_id, shipper_id FROM shipping_trips)
            UNION ALL SELECT 'right', count(*) FROM (SELECT DISTINCT trip_id, shipper_id FROM trip_manifests)
            UNION ALL SELECT 'union', count(*) FROM (SELECT trip_id, shipper_id FROM shipping_trips
                                                     UNION SELECT trip_id, shipper_id FROM trip_manifests)
            """
        ).fetchall()
    )
    got = {r["scope"]: r["est_keys"] for r in trips.trip_key_count_approx(spark, sf001).collect()}
    assert set(got) == {"left", "right", "union"}
    for scope, n in exact.items():
        assert abs(got[scope] - n) <= 0.05 * n


def test_match_rate_within_a_point(spark, sf001):
    con = compare.duck(sf001)
    exact = con.sql(
        """
        WITH l AS (SELECT DISTINCT trip_id, shipper_id FROM shipping_trips)
        SELECT avg(CASE WHEN EXISTS (SELECT 1 FROM trip_manifests m WHERE m.trip_id IS NOT DISTINCT FROM l.trip_id
                   AND m.shipper_id IS NOT DISTINCT FROM l.shipper_id) THEN 1.0 ELSE 0.0 END) FROM l
        """
    ).fetchall()[0][0]
    got = trips.trip_match_rate_approx(spark, sf001).first()["est_match_rate"]
    assert abs(got - float(exact)) <= 0.01


def test_tap_counts_equal_a_separate_count(spark, sf001):
    cols = ["trip_id", "shipper_id", "start_station_id", "start_station_name"]
    source = trips.trips(spark, sf001).select(*cols)
    rows, obs = tap(source, cols, "tap_check")
    assert rows.count() == source.count()
    metrics = obs.get
    expected = source.agg(F.count(F.lit(1)).alias("rows"), *[F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in cols]).first()
    assert metrics == expected.asDict()


def test_pair_merge_handles_a_hot_key(spark):
    # Made-up rows: one key holds a third of each side; pairs are counted, never listed.
    hot = [("H", "s", str(i % 3)) for i in range(3000)]
    cold = [(f"k{i}", None if i % 5 == 0 else "s", str(i % 4)) for i in range(6000)]
    left = spark.createDataFrame(hot + cold, "trip_id string, shipper_id string, start_station_id string")
    right = spark.createDataFrame(hot[:1500] + [(None, None, "1")] + cold[::2], "trip_id string, shipper_id string, start_station_id string")
    from keyjoin.operators.cogroup import cogroup_apply

    out = cogroup_apply(
        left, right, ["trip_id", "shipper_id"], ["start_station_id"], trips.count_station_pairs,
        "trip_id string, shipper_id string, n_left long, n_right long, n_pairs long, n_same_station long",
    )
    got = {(r["trip_id"], r["shipper_id"]): tuple(r)[2:] for r in out.collect()}
    assert got[("H", "s")] == (3000, 1500, 4_500_000, 1500_000)
    assert got[("k0", None)] == (1, 1, 1, 1)
    assert (None, None) not in got
    assert len(got) == 3001


def test_merge_groups_stay_small_as_keys_grow_and_can_be_split_by_key(spark):
    import pandas as pd

    from keyjoin.operators.cogroup import cogroup_apply, per_key

    def largest_group(left, right):
        return pd.DataFrame({"n": [len(left)]})

    for n in (2_000, 20_000):
        side = spark.range(n).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
        sizes = [r.n for r in cogroup_apply(side, side, ["k"], ["v"], largest_group, "n long", keys_per_bucket=250).collect()]
        assert sum(sizes) == n and max(sizes) < 500

    def both(left, right):
        known = [k for k in (*left["k"], *right["k"]) if isinstance(k, str)]
        return pd.DataFrame({"k": [known[0] if known else None], "l": [left["weight"].sum()], "r": [right["weight"].sum()]})

    left = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1)], "k string, v int")
    right = spark.createDataFrame([("a", 1), ("b", 1), (None, 5), (None, 6)], "k string, v int")
    out = cogroup_apply(left, right, ["k"], ["v"], per_key(both, ["k"]), "k string, l long, r long")
    assert {tuple(r) for r in out.collect()} == {("a", 3, 1), ("b", 0, 1), (None, 1, 2)}
