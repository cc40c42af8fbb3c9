"""Loads that repair single partitions: the daily station table and keyed tables in buckets."""

from __future__ import annotations

import datetime as dt
import glob
import random
import uuid

import pytest
from pyspark.sql import functions as F

from keyjoin.plans import marts
from keyjoin.session import shared_dir
from keyjoin.sinks import table as tables

TRIPS = (
    "trip_id string, shipper_id string, loaded_at timestamp, start_time timestamp, end_time timestamp, "
    "start_station_id string, end_station_id string, cargo_kg double"
)
COMPLAINTS = "unique_key long, created_date timestamp, station_id string"


def make(spark, name, ddl):
    table = f"{name}_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet PARTITIONED BY (day) LOCATION '{shared_dir(spark, table)}'")
    return table


def made_up_rows():
    """Trips in several versions, with nulls, ties and repeated rows, and complaints."""
    rng = random.Random(8)
    start = dt.datetime(2026, 3, 1)

    def time(hours):
        return start + dt.timedelta(minutes=rng.randint(0, hours * 60)) if rng.random() > 0.1 else None

    def station():
        return rng.choice(["A", "B", "C", None, "null"])

    trips = [
        (rng.choice(["T1", "T2", "T3", "T4", "T5", None]), rng.choice(["S", None, "null"]), start + dt.timedelta(hours=rng.randint(0, 9)))
        + (time(96), time(96), station(), station(), rng.choice([None, 1.5, 2.25]))
        for _ in range(120)
    ]
    complaints = [(i, start + dt.timedelta(hours=rng.randint(0, 96)), station()) for i in range(40)]
    return trips + trips[:15], complaints


def expected(trips, complaints):
    low = (False, 0)
    latest = {}
    for t in trips:
        order = tuple(low if v is None else (True, v) for v in t[2:])
        if t[:2] not in latest or order > latest[t[:2]][0]:
            latest[t[:2]] = (order, t)
    days = {}
    for _, (_, _, _, start, end, origin, goal, kg) in latest.values():
        for station, time, add in ((origin, start, (1, kg or 0.0, 0, 0)), (goal, end, (0, 0.0, 1, 0))):
            if station is not None and time is not None:
                days.setdefault((station, time.date()), []).append(add)
    for _, time, station in complaints:
        if station is not None:
            days.setdefault((station, time.date()), []).append((0, 0.0, 0, 1))
    return {(*k, *map(sum, zip(*v))) for k, v in days.items()}


def content(spark, table):
    return {tuple(r) for r in spark.table(table).select("station_id", "day", "n_departures", "departed_kg", "n_arrivals", "n_complaints").collect()}


def test_any_split_into_runs_gives_the_same_days(spark, monkeypatch):
    trips, complaints = made_up_rows()
    facts, target = make(spark, "facts", marts.FACTS_DDL), make(spark, "station_days", marts.STATION_DAYS_DDL)

    def run(some_trips, some_complaints):
        marts.load_station_days(spark.createDataFrame(some_trips, TRIPS), spark.createDataFrame(some_complaints, COMPLAINTS), facts, target)

    run(trips[:70], complaints[:20])
    assert content(spark, target) == expected(trips[:70], complaints[:20])
    # A run that stops after the facts have changed, and before the days have.
    monkeypatch.setattr(marts, "station_days", lambda facts: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        run(trips[70:100], complaints[10:])
    monkeypatch.undo()
    run(trips[70:100], complaints[10:])
    run(trips[90:], [])
    run(trips[:30], complaints[:5])
    assert content(spark, target) == expected(trips, complaints)


def test_corrected_trip_leaves_its_old_days_without_another_search_of_the_facts(spark, monkeypatch):
    facts, target = make(spark, "facts", marts.FACTS_DDL), make(spark, "station_days", marts.STATION_DAYS_DDL)
    day = lambda n: dt.datetime(2026, 3, n)
    none = spark.createDataFrame([], COMPLAINTS)

    def run(*trips):
        marts.load_station_days(spark.createDataFrame(trips, TRIPS), none, facts, target)

    run(("T", None, day(1), day(1), day(2), "A", "B", 1.5), ("U", "S", day(1), day(2), None, "A", None, None))
    plans = []
    frame = type(none)
    collect = frame.collect
    monkeypatch.setattr(frame, "collect", lambda df: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or collect(df))
    run(("T", None, day(3), day(5), None, "A", "B", 2.0))
    monkeypatch.undo()
    assert content(spark, target) == {("A", day(2).date(), 1, 0.0, 0, 0), ("A", day(5).date(), 1, 2.0, 0, 0)}
    assert plans and not any(f"Relation spark_catalog.default.{facts}" in plan for plan in plans)


def test_interrupted_copy_of_partitions_is_finished(spark, monkeypatch):
    target = make(spark, "station_days", marts.STATION_DAYS_DDL)
    day = F.lit("2026-03-01").cast("date").alias("day")
    rows = spark.range(3).select(F.concat(F.lit("S"), "id").alias("station_id"), day)
    tables.replace_partitions(rows, target, ["2026-03-01"])
    monkeypatch.setattr(tables, "_copy_partitions", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        tables.replace_partitions(rows.limit(0), target, ["2026-03-01"])
    monkeypatch.undo()
    assert spark.table(target).count() == 3
    assert tables.finish_pending_load(spark, target) and spark.table(target).count() == 0


def test_small_increments_leave_other_buckets_alone(spark):
    name = f"keyed_{uuid.uuid4().hex[:8]}"
    place = shared_dir(spark, name)
    tables.create_bucketed(spark, name, "a STRING, b STRING, v BIGINT", 16, place)
    rows = spark.range(400).select(F.col("id").cast("string").alias("a"), F.lit(None).cast("string").alias("b"), F.col("id").alias("v"))
    tables.upsert(rows, name, ["a", "b"], ["a", "b", "v"])
    before = set(glob.glob(f"{place.removeprefix('file:')}/*/*.parquet"))
    change = spark.createDataFrame([("7", None, -1), ("new", None, -2), ("7", None, -5)], "a string, b string, v long")
    tables.upsert(change, name, ["a", "b"], ["a", "b", "v"], ["v"])
    after = set(glob.glob(f"{place.removeprefix('file:')}/*/*.parquet"))
    assert len({f.split("/")[-2] for f in before - after}) <= 2 and len(before & after) >= 14
    found = {r.a: r.v for r in spark.table(name).collect()}
    assert found == {str(i): i for i in range(400)} | {"7": -1, "new": -2}
    later = spark.createDataFrame([("3", None, 1000), ("4", None, 1)], "a string, b string, v long")
    tables.incremental_load(later, name, ["a", "b"], ["a", "b", "v"], ["v"], "v")
    found = {r.a: r.v for r in spark.table(name).collect()}
    assert (found["3"], found["4"], len(found)) == (1000, 4, 401)
