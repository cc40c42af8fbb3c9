"""Held-out accuracy of the arrival forecast and the complaint types."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from keyjoin.plans.complaints import predict_types
from keyjoin.plans.forecasts import current_trips, expected_arrivals
from tests.conftest import data_root


@pytest.fixture(autouse=True)
def observed(spark):
    """A session that has observed metrics can no longer be sent to executors; models must not hold it."""
    spark.range(3).observe(Observation("counted"), F.count(F.lit(1)).alias("n")).collect()


def test_hidden_arrivals_are_forecast(spark):
    trips = spark.read.parquet(f"{data_root()}/sf0.1/shipping_trips.parquet")
    hidden = F.pmod(F.xxhash64("trip_id", "shipper_id"), F.lit(10)) == 0
    known = current_trips(trips).where("end_time is not null")
    found = expected_arrivals(trips.withColumn("end_time", F.when(~hidden, F.col("end_time"))))
    assert found.where("expected_end is null or expected_end < start_time").count() == 0
    seconds = {c: F.unix_micros(c) / 1e6 for c in ("start_time", "end_time", "expected_end")}
    mean = known.where(~hidden).agg(F.avg(seconds["end_time"] - seconds["start_time"])).first()[0]
    both = known.where(hidden).select("trip_id", "shipper_id", "end_time").alias("k").join(
        found.alias("f"), F.expr("k.trip_id <=> f.trip_id and k.shipper_id <=> f.shipper_id")
    )
    error = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(seconds["expected_end"] - seconds["end_time"])).alias("forecast"),
        F.avg(F.abs(seconds["start_time"] + mean - seconds["end_time"])).alias("guess"),
    ).first()
    assert error.n == known.where(hidden).count() > 5000
    assert error.forecast <= 0.6 * error.guess


def test_trips_without_distance_or_finished_ones(spark):
    schema = (
        "trip_id string, shipper_id string, loaded_at timestamp, start_time timestamp, end_time timestamp, "
        "start_station_id string, distance_km double, cargo_kg double"
    )
    t = dt.datetime(2026, 3, 1)
    # A key is under way when none of its latest rows has an end, whatever older ones say.
    rows = [("a", None, t, t, t, None, None, None), ("a", None, t + dt.timedelta(1), t, None, None, None, None)]
    rows += [("b", "x", t, t, None, "S", 5.0, 1.0)] * 2
    found = expected_arrivals(spark.createDataFrame(rows, schema)).collect()
    assert {tuple(r) for r in found} == {("a", None, t, t), ("b", "x", t, t)} and len(found) == 2
    done = [("c", "x", t, t, t + dt.timedelta(hours=2), None, None, None)]
    found = expected_arrivals(spark.createDataFrame(rows + done, schema)).collect()
    assert len(found) == 2 and all(r.expected_end >= r.start_time for r in found)


def test_hidden_types_are_predicted(spark):
    base = f"{data_root()}/sf0.1"
    complaints, summaries = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("complaints", "complaint_summaries"))
    hidden = F.pmod(F.xxhash64("unique_key"), F.lit(10)) == 0
    wanted = complaints.where(hidden).select(
        "unique_key", F.lower(F.regexp_replace("complaint_type", r"(?U)^\s+|\s+$", "")).alias("type")
    )
    found = predict_types(complaints.withColumn("complaint_type", F.when(~hidden, F.col("complaint_type"))), summaries)
    assert found.columns == ["unique_key", "predicted_type"]
    right = found.join(wanted.where("type != ''"), "unique_key").agg(F.avg((F.col("type") == F.col("predicted_type")).cast("int")))
    assert right.first()[0] >= 0.8


def test_blank_types_and_missing_texts(spark):
    rows = [(1, " Lost ", "gone"), (2, "LOST", None), (3, " \t", None), (4, None, "gone"), (5, "", "")]
    summaries = spark.createDataFrame([(4, "gone"), (9, "no such complaint"), (3, None)], "unique_key long, summary string")
    complaints = spark.createDataFrame(rows, "unique_key long, complaint_type string, complaint_description string")
    found = predict_types(complaints, summaries)
    assert {tuple(r) for r in found.collect()} == {(3, "lost"), (4, "lost"), (5, "lost")}
    more = spark.createDataFrame([(6, "Late", "waiting")], complaints.schema)
    assert {r[0] for r in predict_types(complaints.union(more), summaries).collect()} == {3, 4, 5}
    assert predict_types(complaints.where("unique_key > 2"), summaries).collect() == []
