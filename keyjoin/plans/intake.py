"""Keeping the trip tables sound: checked loads, trips rebuilt from topic events, and erasure of shippers.

Each job writes into existing catalog tables given by name.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY, blank_part
from keyjoin.operators.survivor import distinct_keys, with_key
from keyjoin.plans.common import TRIP_KEY
from keyjoin.sinks.table import align_to_table, replace_tables, saved
from keyjoin.sources.messages import parse_messages, valid_events

REASONS = "reasons"


def checked_trips(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """``trips`` with ``reasons``: the names of all rules that a row breaks, sorted; empty for a sound row.

    A missing end time, distance or weight breaks no rule. Station ids are compared exactly.
    """
    known = stations.select(F.col("station_id").alias("_station")).where("_station is not null").distinct()
    rules = {
        "ends_before_start": F.col("end_time") < F.col("start_time"),
        # Such keys would match each other.
        "missing_key": blank_part("trip_id") | blank_part("shipper_id"),
        "negative_value": F.coalesce(F.col("distance_km") < 0, F.lit(False)) | F.coalesce(F.col("cargo_kg") < 0, F.lit(False)),
        "unknown_station": F.col("_station").isNull(),
    }
    broken = F.array_compact(F.array(*[F.when(rule, name) for name, rule in sorted(rules.items())]))
    looked_up = trips.join(known, F.col("start_station_id") == F.col("_station"), "left")
    return looked_up.withColumn(REASONS, broken).drop("_station")


def load_checked_trips(trips: DataFrame, stations: DataFrame, target: str, quarantine: str) -> dict[str, str]:
    """Replace ``target`` by the sound trips and ``quarantine`` by all others with their reasons.

    Neither table changes before both are written. Returns the folders of the old rows.
    """
    checked = checked_trips(trips, stations)
    sound = F.size(REASONS) == 0
    return replace_tables({target: checked.where(sound).drop(REASONS), quarantine: checked.where(~sound)})


def trips_from_events(events: DataFrame) -> DataFrame:
    """One trip per key that has a dated event, as far as its events tell.

    The trip starts with its earliest event and ends with its latest ``trip_ended``. Station
    and weight come from the latest event that has one; ties go to the greatest message id.
    Repeated events change nothing.
    """

    def latest(known: str, *columns: str) -> Column:
        return F.max(F.when(F.col(known).isNotNull(), F.struct("event_time", "message_id", *columns)))

    dated = events.where(F.col("trip_id").isNotNull() & F.col("event_time").isNotNull())
    trips = with_key(dated, TRIP_KEY).groupBy(KEY).agg(
        F.min("event_time").alias("start_time"),
        F.max(F.when(F.col("event_type") == "trip_ended", F.col("event_time"))).alias("end_time"),
        latest("start_station_id", "start_station_id", "start_station_name").alias("station"),
        latest("cargo_kg", "cargo_kg").alias("cargo"),
    )
    return trips.select(
        f"{KEY}.*", "station.start_station_id", "station.start_station_name", "start_time", "end_time", "cargo.cargo_kg"
    )


def backfill_trips(messages: DataFrame, target: str) -> DataFrame:
    """Append to ``target`` the trips that only the topic's ``messages`` know; returns the added rows.

    Earlier rows stay as they are. What is missing is decided by the keys in ``target``
    itself and each trip is one row, so a run that failed halfway is completed by the next.
    """
    present = distinct_keys(messages.sparkSession.table(target), TRIP_KEY)
    rebuilt = with_key(trips_from_events(valid_events(parse_messages(messages))), TRIP_KEY)
    added = saved(rebuilt.join(present, KEY, "left_anti").drop(KEY), "backfill")
    align_to_table(added, target).write.insertInto(target)
    return added


def names_shipper(column: str, shippers: Sequence[str]) -> Column:
    """Whether a text holds one of the ids, in any case, with no ASCII letter or digit beside it; false for null."""
    if not shippers or not all(shippers):
        raise ValueError("give at least one shipper id, and no empty one")
    ids = "|".join(re.escape(s) for s in shippers)
    return F.coalesce(F.col(column).rlike(f"(?i)(?<![a-z0-9])(?:{ids})(?![a-z0-9])"), F.lit(False))


# Tables searched for shippers, with the columns that may name one.
NAMING = {
    "shipping_trips": ["shipper_id"],
    "trip_manifests": ["shipper_id"],
    "trip_join_target": ["shipper_id"],
    "trip_messages": ["ordering_key", "data"],
}
# Tables whose rows go with their complaint.
OF_COMPLAINTS = ["complaint_summaries", "complaint_status"]


def erase_shippers(spark: SparkSession, tables: Mapping[str, str], shippers: Sequence[str]) -> DataFrame:
    """Erase everything that names or belongs to ``shippers``; returns the rows before and erased per table.

    ``tables`` maps the names of the seven tables to catalog tables. No table is replaced
    before all are written. Complaints are replaced last: after an interrupted run their
    rows still tell the next run which summaries and status changes must go. The folders
    of the old rows, in ``old_folder``, still hold the erased data until they are removed.
    """
    stored = {name: spark.table(table) for name, table in tables.items()}

    def named(columns: Sequence[str]) -> Column:
        return reduce(or_, [names_shipper(c, shippers) for c in columns])

    complaints, of_shipper = stored["complaints"], named(["shipper_id"])
    erased = complaints.where(of_shipper).select("unique_key").distinct()
    kept = {name: stored[name].where(~named(columns)) for name, columns in NAMING.items()}
    kept |= {name: stored[name].join(erased, "unique_key", "left_anti") for name in OF_COMPLAINTS}
    kept["complaints"] = complaints.where(~of_shipper)

    before = {name: df.count() for name, df in stored.items()}
    old = replace_tables({tables[name]: df for name, df in kept.items()})
    counts = [(name, n, n - spark.table(tables[name]).count(), old[tables[name]]) for name, n in before.items()]
    return spark.createDataFrame(counts, "table_name string, n_rows bigint, n_erased bigint, old_folder string")
