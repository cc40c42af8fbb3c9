"""A daily table of what happens at each station, kept right under late and corrected rows.

Besides the table itself there is a table of facts: each trip's and complaint's
latest version, under every day that it counts on. A run compares new rows with it:

1. Of each trip or complaint only the greatest version counts, whatever run brings it.
2. Where a version is new, the days of the old one and those of the new one change.
3. The facts of these days are replaced, and then their rows in the daily table.

The days to be redone are recorded on the daily table before the facts change, and each
step can be repeated. So a run that stops anywhere is made good by the next one, and any
split of the rows into runs gives the same table as one run over everything.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.session import shared_dir
from keyjoin.sinks.table import finish_pending_load, replace_partitions, saved, table_property

VERSION = (
    "struct<at: timestamp, start_time: timestamp, end_time: timestamp, start_station_id: string, "
    "end_station_id: string, cargo_kg: double>"
)
FACTS_DDL = f"source STRING, id STRUCT<id: STRING, owner: STRING>, version {VERSION.upper()}, kind STRING, day STRING"
STATION_DAYS_DDL = (
    "station_id STRING, n_departures BIGINT, departed_kg DOUBLE, n_arrivals BIGINT, n_complaints BIGINT, day DATE"
)
PENDING_DAYS = "keyjoin.pending_days"
# Stands for the day of a trip or complaint that counts nowhere; its version must still be known.
NO_DAY = "none"
_KEY = ("source", "id")


def _versions(trips: DataFrame, complaints: DataFrame) -> DataFrame:
    """``source, id, version``: the greatest version of each trip and complaint."""
    fields = ["loaded_at", "start_time", "end_time", "start_station_id", "end_station_id", "cargo_kg"]
    of_trips = trips.select(
        F.lit("trip").alias("source"),
        F.struct(F.col("trip_id").alias("id"), F.col("shipper_id").alias("owner")).alias("id"),
        F.struct(*fields).cast(VERSION).alias("version"),
    )
    none = F.lit(None)
    of_complaints = complaints.select(
        F.lit("complaint").alias("source"),
        F.struct(F.col("unique_key").cast("string").alias("id"), none.cast("string").alias("owner")).alias("id"),
        F.struct("created_date", none, none, "station_id", none, none).cast(VERSION).alias("version"),
    )
    return of_trips.unionByName(of_complaints).groupBy(*_KEY).agg(F.max("version").alias("version"))


def _counts() -> Column:
    """The kinds and days under which a row's ``version`` counts, or ``NO_DAY`` alone: an array of structs."""

    def counted(kind: str, station: str, time: str):
        # Days are cut in UTC, whatever the session's time zone.
        day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(f"version.{time}") / 86_400_000_000).cast("int"))
        is_there = F.col(f"version.{station}").isNotNull() & F.col(f"version.{time}").isNotNull()
        return F.when(is_there, F.struct(F.lit(kind).alias("kind"), day.cast("string").alias("day")))

    of_trip = F.array(counted("departure", "start_station_id", "start_time"), counted("arrival", "end_station_id", "end_time"))
    of_complaint = F.array(counted("complaint", "start_station_id", "at"))
    found = F.array_compact(F.when(F.col("source") == "trip", of_trip).otherwise(of_complaint))
    nowhere = F.array(F.struct(F.lit("none").alias("kind"), F.lit(NO_DAY).alias("day")))
    return F.when(F.size(found) > 0, found).otherwise(nowhere)


def _facts(versions: DataFrame) -> DataFrame:
    """One row for every day and way in which a version counts, or one under ``NO_DAY``."""
    return versions.select(*_KEY, "version", F.explode(_counts()).alias("fact")).select(*_KEY, "version", "fact.*")


def station_days(facts: DataFrame) -> DataFrame:
    """``station_id, day`` with departures, their cargo, arrivals and complaints."""
    is_departure = F.col("kind") == "departure"
    station = F.when(F.col("kind") == "arrival", F.col("version.end_station_id")).otherwise(F.col("version.start_station_id"))
    return (
        facts.where(F.col("day") != NO_DAY)
        .groupBy(station.alias("station_id"), F.col("day").cast("date").alias("day"))
        .agg(
            F.count_if(is_departure).alias("n_departures"),
            F.coalesce(F.sum(F.when(is_departure, F.col("version.cargo_kg"))), F.lit(0.0)).alias("departed_kg"),
            F.count_if(F.col("kind") == "arrival").alias("n_arrivals"),
            F.count_if(F.col("kind") == "complaint").alias("n_complaints"),
        )
    )


def _redo_days(spark: SparkSession, facts: str, target: str) -> None:
    """Compute the days recorded on ``target`` from the facts, if there are any."""
    record = table_property(spark, target, PENDING_DAYS)
    if record:
        days = [r["day"] for r in spark.read.parquet(record).collect()]
        if days:
            replace_partitions(station_days(spark.table(facts).where(F.col("day").isin(days))), target, days)
        spark.sql(f"ALTER TABLE {target} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_DAYS}')")


def load_station_days(trips: DataFrame, complaints: DataFrame, facts: str, target: str) -> None:
    """Take new rows of ``trips`` and ``complaints`` into the daily table ``target``.

    Rows may come late, corrected, repeated and in any order. ``facts`` and ``target``
    exist, made with ``FACTS_DDL`` and ``STATION_DAYS_DDL`` and partitioned by ``day``.
    """
    spark = trips.sparkSession
    for table in (facts, target):
        finish_pending_load(spark, table)
    _redo_days(spark, facts, target)

    new = saved(_versions(trips, complaints), "versions")
    known = spark.table(facts)
    # The days of the old version come along, so that the facts aren't searched for them again.
    old = (
        known.join(new, list(_KEY), "left_semi")
        .groupBy(*_KEY)
        .agg(F.max("version").alias("old"), F.collect_set("day").alias("left_days"))
    )
    is_newer = F.col("old").isNull() | (F.col("version") > F.col("old"))
    changed = saved(new.join(old, list(_KEY), "left").where(is_newer).drop("old"), "changed-versions")
    touched = F.concat(_counts()["day"], F.coalesce("left_days", F.array().cast("array<string>")))
    # At most one value for each day that the table covers.
    days = sorted(r["day"] for r in changed.select(F.explode(touched).alias("day")).distinct().collect())
    if not days:
        return
    kept = known.where(F.col("day").isin(days)).join(changed.select(*_KEY), list(_KEY), "left_anti")
    record = shared_dir(spark, "pending-days")
    spark.createDataFrame([(d,) for d in days if d != NO_DAY], "day string").write.parquet(record)
    spark.sql(f"ALTER TABLE {target} SET TBLPROPERTIES ('{PENDING_DAYS}' = '{record}')")
    replace_partitions(kept.unionByName(_facts(changed)), facts, days)
    _redo_days(spark, facts, target)
