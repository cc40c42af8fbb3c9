"""Checked loads, trips rebuilt from events, and erasure, on small made-up tables."""

from __future__ import annotations

import json
import uuid

import pytest

from keyjoin.plans import intake

TRIPS = (
    "trip_id string, shipper_id string, start_station_id string, start_time timestamp, end_time timestamp, "
    "distance_km double, cargo_kg double"
)


def table(spark, scratch, ddl, rows=()):
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{scratch}/{name}'")
    if rows:
        spark.createDataFrame(rows, ddl).write.insertInto(name)
    return name


def test_each_trip_is_loaded_or_refused_with_all_reasons(spark, scratch):
    rows = [
        ("t1", "s", "A", None, None, float("nan"), None),
        ("null", "s", "A", None, None, 0.0, 1.0),
        (" \t", "s", "a", None, None, -1.0, -1.0),
        ("t2", None, None, None, None, None, None),
        ("t2", None, None, None, None, None, None),
    ]
    trips = spark.createDataFrame(rows, TRIPS)
    stations = spark.createDataFrame([("A",), ("A",), (None,)], "station_id string")
    target, refused = table(spark, scratch, TRIPS, rows[:1]), table(spark, scratch, TRIPS + ", reasons array<string>")
    intake.load_checked_trips(trips, stations, target, refused)
    assert sorted(r.trip_id for r in spark.table(target).collect()) == ["null", "t1"]
    reasons = sorted(r.reasons for r in spark.table(refused).collect())
    assert reasons == [["missing_key", "negative_value", "unknown_station"]] + [["missing_key", "unknown_station"]] * 2


def event(i, **fields):
    return (str(i), None, 1, None, None, json.dumps(fields))


def erasable(spark, scratch):
    by_shipper = [(" shp-1",), ("L2#SHP-1",), ("SHP-12",), ("XSHP-1",), (None,)]
    tables = {n: table(spark, scratch, "shipper_id string", by_shipper) for n in ("shipping_trips", "trip_manifests", "trip_join_target")}
    tables["trip_messages"] = table(spark, scratch, "ordering_key string, data string", [("SHP-1", None), (None, '{"a":"shp-1'), (None, None)])
    tables["complaints"] = table(spark, scratch, "unique_key long, shipper_id string", [(1, "SHP-1"), (2, "SHP-2"), (3, None)])
    for name in intake.OF_COMPLAINTS:
        tables[name] = table(spark, scratch, "unique_key long, note string", [(1, "a"), (1, "a"), (2, "b"), (9, "c"), (None, "d")])
    return tables


def test_erasure_takes_all_that_hangs_on_a_shipper(spark, scratch):
    tables = erasable(spark, scratch)
    erased = {r.table_name: (r.n_rows, r.n_erased) for r in intake.erase_shippers(spark, tables, ["SHP-1", "none.*"]).collect()}
    assert erased == {
        **dict.fromkeys(["shipping_trips", "trip_manifests", "trip_join_target"], (5, 2)),
        "trip_messages": (3, 2),
        "complaints": (3, 1),
        **dict.fromkeys(intake.OF_COMPLAINTS, (5, 2)),
    }
    assert {r.n_erased for r in intake.erase_shippers(spark, tables, ["SHP-1"]).collect()} == {0}


def test_no_table_changes_when_one_cannot_be_written(spark, scratch, monkeypatch):
    tables = erasable(spark, scratch)
    before = {name: spark.table(t).count() for name, t in tables.items()}
    monkeypatch.setitem(intake.NAMING, "trip_messages", ["no_such_column"])
    with pytest.raises(Exception):
        intake.erase_shippers(spark, tables, ["SHP-1"])
    assert {name: spark.table(t).count() for name, t in tables.items()} == before
