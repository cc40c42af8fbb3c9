"""The command-line match job loads the matched survivors into an existing table."""

from __future__ import annotations

import uuid

import pytest

from keyjoin.__main__ import main
from keyjoin.plans.trips import trip_matched


def test_match_load_from_the_command_line(spark, sf0001, scratch):
    name = f"cli_target_{uuid.uuid4().hex[:8]}"
    spark.sql(
        f"CREATE TABLE {name} (trip_id STRING, shipper_id STRING, start_station_id STRING, start_station_name STRING) "
        f"USING parquet LOCATION '{scratch}/{name}'"
    )
    args = [
        "match-load",
        "--tables", sf0001,
        "--left-sql", "SELECT * FROM shipping_trips",
        "--right-sql", "SELECT * FROM trip_manifests",
        "--keys", "trip_id,shipper_id",
        "--columns", "trip_id,shipper_id,start_station_id,start_station_name",
        "--order-by", "loaded_at,start_station_id,start_station_name",
        "--target", name,
    ]
    assert main(args) == 0
    got = sorted((tuple(r) for r in spark.table(name).collect()), key=repr)
    assert got == sorted((tuple(r) for r in trip_matched(spark, sf0001).collect()), key=repr)


def test_unknown_job_is_rejected():
    with pytest.raises(SystemExit):
        main(["run", "no_such_job", "--tables", "x", "--out", "y"])
