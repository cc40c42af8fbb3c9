"""Load jobs: the keyed match job and the table loads built on it.

Each function writes into an existing catalog table given by name; none creates
its target. The trip match job reads each side through a SQL query, so a
deployment configures it with two queries, the key and output columns, and a
target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY
from keyjoin.operators.joins import keyed_join
from keyjoin.operators.sequence import with_next
from keyjoin.operators.survivor import with_key
from keyjoin.plans.common import MANIFEST_ORDER, TRIP_COLUMNS, TRIP_KEY, TRIP_ORDER, manifests
from keyjoin.plans.complaints import latest_status_join
from keyjoin.sinks.table import incremental_load, truncate_load, upsert
from keyjoin.sources.tables import read_query, read_table


def run_join_job(
    spark: SparkSession,
    left_sql: str,
    right_sql: str,
    keys: Sequence[str],
    columns: Sequence[str],
    target: str,
    order_by: Sequence[str] = (),
    how: str = "matched",
    key_mode: str = "tuple",
) -> None:
    """Match two query results on ``keys`` and replace ``target`` with the result.

    With the default ``how='matched'`` this keeps one left survivor (by
    ``order_by``, then the output columns) per key present on both sides and
    writes its ``columns``; see ``keyed_join`` for the other modes.
    """
    left = read_query(spark, left_sql)
    right = read_query(spark, right_sql)
    result = keyed_join(left, right, keys, how, columns, order_by=order_by, key_mode=key_mode)
    truncate_load(result, target)


def load_matched_trips(spark: SparkSession, left_sql: str, right_sql: str, target: str) -> None:
    """The trip match load: one latest trip row per key found by both queries."""
    run_join_job(spark, left_sql, right_sql, TRIP_KEY, TRIP_COLUMNS, target, order_by=TRIP_ORDER)


def load_complaint_status(spark: SparkSession, base_dir: str, target: str) -> None:
    """Replace ``target`` with each complaint joined to its current status."""
    truncate_load(latest_status_join(spark, base_dir), target)


def upsert_manifests(spark: SparkSession, base_dir: str, target: str) -> None:
    """Upsert the latest manifest row of every trip key into the trip table ``target``."""
    upsert(manifests(spark, base_dir), target, TRIP_KEY, TRIP_COLUMNS, MANIFEST_ORDER)


def load_trip_increment(source: DataFrame, target: str) -> None:
    """Merge trips loaded after the target's high-water mark into the keyed latest-row table."""
    incremental_load(source, target, TRIP_KEY, [*TRIP_COLUMNS, "loaded_at"], TRIP_ORDER, "loaded_at")


def trip_master(trips: DataFrame, manifests: DataFrame, stations: DataFrame) -> DataFrame:
    """One master record per trip key of either feed, each field from its most recent known value.

    Start station and weight are chosen separately: the non-null value with the
    latest date (``loaded_at`` or ``reported_at``), ties going to the trip feed and
    then to the greatest value. ``station_source`` and ``weight_source`` name the
    feed it came from. Both are partial aggregates, so repeated rows stay in their task.
    """

    def feed(df: DataFrame, source: str, date: str, weight: str) -> DataFrame:
        return with_key(df, TRIP_KEY).select(
            KEY, F.col(date).alias("at"), F.lit(source).alias("source"), "start_station_id", F.col(weight).alias("weight_kg")
        )

    def newest(value: str):
        # 'trip' sorts after 'manifest', which settles ties of the date.
        return F.max(F.when(F.col(value).isNotNull(), F.struct("at", "source", value)))

    both = feed(trips, "trip", "loaded_at", "cargo_kg").unionByName(feed(manifests, "manifest", "reported_at", "declared_kg"))
    best = both.groupBy(KEY).agg(newest("start_station_id").alias("s"), newest("weight_kg").alias("w"))
    known = stations.select(F.col("station_id").alias("start_station_id"), "station_name", "city")
    return (
        best.select(
            f"{KEY}.*", "s.start_station_id", F.col("s.source").alias("station_source"), "w.weight_kg", F.col("w.source").alias("weight_source")
        )
        .join(known, "start_station_id", "left")
        .select(
            *TRIP_KEY, "start_station_id", "station_source", "station_name", "city", "weight_kg", "weight_source"
        )
    )


def load_trip_master(spark: SparkSession, base_dir: str, target: str) -> None:
    """Replace ``target`` with the master records of both trip feeds."""
    feeds = (read_table(spark, base_dir, name) for name in ("shipping_trips", "trip_manifests", "stations"))
    truncate_load(trip_master(*feeds), target)


def trip_history(trips: DataFrame) -> DataFrame:
    """Each trip key's start stations over time, one row per period of validity.

    A key's state at a ``loaded_at`` is its greatest station then. A period opens
    where the state differs from the one before it, and ends where the next opens.
    States are compared over range partitions, so a key with most of the rows is
    spread over many tasks.
    """
    state = F.struct("start_station_id", "start_station_name")
    states = with_key(trips, TRIP_KEY).groupBy(KEY, "loaded_at").agg(F.max(state).alias("state"))
    names = ["loaded_at", "state"]
    # Backwards in time, the next row is the state before.
    changes = with_next(states, KEY, [F.col("loaded_at").desc()], names).where(
        F.col("nxt").isNull() | ~F.col("cur.state").eqNullSafe(F.col("nxt.state"))
    )
    periods = with_next(changes.select(KEY, "cur.*"), KEY, [F.col("loaded_at").asc()], names)
    return periods.select(
        f"{KEY}.*",
        "cur.state.*",
        F.col("cur.loaded_at").alias("valid_from"),
        F.col("nxt.loaded_at").alias("valid_to"),
        F.col("nxt").isNull().alias("is_current"),
    )


def load_trip_history(spark: SparkSession, base_dir: str, target: str) -> str | None:
    """Replace ``target`` with the history of every trip's start station; returns the old rows' folder."""
    return truncate_load(trip_history(read_table(spark, base_dir, "shipping_trips")), target)
