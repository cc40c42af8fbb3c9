"""Column profiles count exactly, and master records take each field from its most recent value."""

from __future__ import annotations

from datetime import datetime

from keyjoin.plans.audits import column_profile, trip_manifest_at_departure
from keyjoin.plans.loads import trip_master


def test_column_profile(spark):
    rows = [("a", 1), (" a", 1), ("a\n", None), ("", 2), (None, 2), ("a", 1)]
    df = spark.createDataFrame(rows, "name string, `n.o` int")
    got = {r["column_name"]: tuple(r)[2:] for r in column_profile(df, "t").collect()}
    assert got == {"name": (6, 1, 4, 2), "n.o": (6, 1, 2, None)}
    empty = column_profile(df.limit(0), "t").collect()
    assert sorted(tuple(r)[1:] for r in empty) == [("n.o", 0, 0, 0, None), ("name", 0, 0, 0, 0)]


def test_column_profile_counts_values_of_each_type_in_short_rows(spark):
    rows = [(0.0, datetime(2026, 1, 1), None, "1"), (-0.0, datetime(2026, 1, 1), None, "1 "), (float("nan"), None, None, None)]
    df = spark.createDataFrame([*rows, *rows], "d double, at timestamp, nothing int, s string")
    profile = column_profile(df, "t")
    got = {r["column_name"]: tuple(r)[2:] for r in profile.collect()}
    assert got == {"d": (6, 0, 2, None), "at": (6, 2, 1, None), "nothing": (6, 6, 0, None), "s": (6, 2, 2, 2)}
    # Expanded rows would carry every column, and the counts of all of them, for each single value.
    assert "Expand" not in profile._jdf.queryExecution().executedPlan().toString()


def test_trip_master(spark):
    day = lambda n: datetime(2026, 1, n)
    trips = spark.createDataFrame(
        [("T", None, "A", 5.0, day(1)), ("T", None, None, None, day(9)), ("T", "null", "B", None, day(3))],
        "trip_id string, shipper_id string, start_station_id string, cargo_kg double, loaded_at timestamp",
    )
    manifests = spark.createDataFrame(
        [("T", None, "Z", 7.0, day(1)), ("T", None, None, 8.0, day(2)), ("M", "S", None, None, day(2))],
        "trip_id string, shipper_id string, start_station_id string, declared_kg double, reported_at timestamp",
    )
    stations = spark.createDataFrame([("A", "Alpha", "Town")], "station_id string, station_name string, city string")
    got = {tuple(r) for r in trip_master(trips, manifests, stations).collect()}
    assert got == {
        ("T", None, "A", "trip", "Alpha", "Town", 8.0, "manifest"),
        ("T", "null", "B", "trip", None, None, None, None),
        ("M", "S", None, None, None, None, None, None),
    }


def test_manifest_in_force_comes_from_earlier_days(spark, tmp_path):
    at = lambda d, h=0: datetime(2026, 1, d, h)
    trips = [("T", "S", at(1)), ("T", "S", at(5, 8)), ("T", "S", at(5, 8)), ("T", "S", at(9))]
    lines = [("T", "S", "M1", 1, at(2), 1.0), ("T", "S", "M2", 1, at(5, 8), None), ("T", "S", "M3", 1, at(5, 9), 3.0)]
    spark.createDataFrame(trips, "trip_id string, shipper_id string, start_time timestamp").write.parquet(
        str(tmp_path / "shipping_trips.parquet")
    )
    spark.createDataFrame(
        lines, "trip_id string, shipper_id string, manifest_id string, line_no int, reported_at timestamp, declared_kg double"
    ).write.parquet(str(tmp_path / "trip_manifests.parquet"))
    got = {(r["start_time"], r["manifest_id"], r["declared_kg"]) for r in trip_manifest_at_departure(spark, str(tmp_path)).collect()}
    assert got == {(at(1), None, None), (at(5, 8), "M2", None), (at(9), "M3", 3.0)}
