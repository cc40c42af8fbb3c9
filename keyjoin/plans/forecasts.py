"""Forecasts learnt from the trip table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY
from keyjoin.operators.regression import fit_regression, predict_number
from keyjoin.operators.survivor import with_key
from keyjoin.plans.common import TRIP_KEY, trips

NUMBERS = ("distance_km", "cargo_kg")
CATEGORIES = ("start_station_id", "start_hour")


def current_trips(rows: DataFrame) -> DataFrame:
    """One row per trip key: the greatest value of each field among its latest loaded rows."""
    fields = ["start_time", "end_time", "distance_km", "cargo_kg", "start_station_id"]
    # Rows of one key and loading time are folded first, then the latest loading time wins whole.
    loads = with_key(rows, TRIP_KEY).groupBy(KEY, "loaded_at").agg(*[F.max(c).alias(c) for c in fields])
    latest = loads.groupBy(KEY).agg(F.max(F.struct("loaded_at", *fields)).alias("row"))
    return latest.select(f"{KEY}.*", *[f"row.{c}" for c in fields])


def expected_arrivals(rows: DataFrame) -> DataFrame:
    """``trip_id, shipper_id, start_time, expected_end`` for every trip still under way.

    Durations are learnt from the finished trips. A trip is under way when none of its
    latest rows has an end. No forecast lies before the start; where no trip has
    finished yet, it is the start itself.
    """
    # A few distances have the wrong sign.
    current = current_trips(rows).withColumns(
        {"distance_km": F.abs("distance_km"), "start_hour": F.hour("start_time").cast("string")}
    )
    seconds = (F.unix_micros("end_time") - F.unix_micros("start_time")) / 1e6
    finished = current.where(F.col("end_time").isNotNull() & F.col("start_time").isNotNull())
    under_way = current.where(F.col("end_time").isNull())
    if finished.isEmpty():
        forecast = under_way.withColumn("predicted", F.lit(0.0))
    else:
        model = fit_regression(finished.withColumn("seconds", seconds), "seconds", NUMBERS, CATEGORIES)
        forecast = predict_number(model, under_way, NUMBERS, CATEGORIES)
    micros = (F.greatest(F.col("predicted"), F.lit(0.0)) * 1e6).cast("long")
    return forecast.select(
        *TRIP_KEY, "start_time", F.timestamp_micros(F.unix_micros("start_time") + micros).alias("expected_end")
    )


def trip_arrival_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each trip still under way is expected to arrive."""
    return expected_arrivals(trips(spark, base_dir))
