"""Truncate-and-load, upsert and incremental load into existing catalog tables."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from keyjoin.sinks import table
from keyjoin.sinks.table import TableNotFound, incremental_load, truncate_load, upsert

DDL = "trip_id STRING, shipper_id STRING, start_station_id STRING, start_station_name STRING"
COLS = ["trip_id", "shipper_id", "start_station_id", "start_station_name"]


def make_table(spark, scratch, ddl=DDL, rows=None, partitioned_by=None):
    name = f"t_{uuid.uuid4().hex[:8]}"
    part = f" PARTITIONED BY ({partitioned_by})" if partitioned_by else ""
    spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet{part} LOCATION '{scratch}/{name}'")
    if rows:
        spark.createDataFrame(rows, spark.table(name).schema).write.insertInto(name)
    return name


def rows_of(spark, name):
    return sorted((tuple(r) for r in spark.table(name).collect()), key=repr)


def frame(spark, rows, schema="trip_id string, shipper_id string, start_station_id string, start_station_name string"):
    return spark.createDataFrame(rows, schema)


def test_missing_target_is_an_error_and_nothing_is_created(spark):
    with pytest.raises(TableNotFound):
        truncate_load(frame(spark, [("t", "s", "1", "n")]), "no_such_table_here")
    assert not spark.catalog.tableExists("no_such_table_here")


def test_old_rows_are_replaced(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "s", "9", "x"), ("old2", None, "8", None)])
    truncate_load(frame(spark, [("t1", "s1", "1", "A"), ("t2", None, "2", None)]), t)
    assert rows_of(spark, t) == sorted([("t1", "s1", "1", "A"), ("t2", None, "2", None)], key=repr)


def test_old_partitions_are_removed(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "p1", "9", "x"), ("old", "p2", "9", "x")], partitioned_by="shipper_id")
    truncate_load(frame(spark, [("new", "p3", "1", "A")]), t)
    assert [r["trip_id"] for r in spark.table(t).collect()] == ["new"]


def test_empty_result_empties_the_target(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "s", "9", "x")])
    truncate_load(frame(spark, []), t)
    assert spark.table(t).count() == 0


def test_columns_land_by_name_and_missing_ones_are_null(spark, scratch):
    t = make_table(spark, scratch, ddl="start_station_name STRING, trip_id STRING, start_station_id STRING, shipper_id STRING")
    truncate_load(frame(spark, [("t1", "s1", "1")], "trip_id string, shipper_id string, start_station_id string"), t)
    row = spark.table(t).first()
    assert (row["trip_id"], row["shipper_id"], row["start_station_id"], row["start_station_name"]) == ("t1", "s1", "1", None)


def test_unknown_column_is_an_error_and_target_unchanged(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "s", "9", "x")])
    bad = frame(spark, [("t", "s", "1", "n")]).withColumn("extra", F.lit(1))
    with pytest.raises(ValueError, match="extra"):
        truncate_load(bad, t)
    assert rows_of(spark, t) == [("old", "s", "9", "x")]


def test_failing_query_leaves_target_unchanged(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "s", "9", "x")])
    # A cast that fails only while the query runs, after planning succeeded.
    failing = frame(spark, [("t", "s", "not a number", "n")]).withColumn(
        "start_station_id", F.col("start_station_id").cast("int").cast("string")
    )
    with pytest.raises(Exception):
        truncate_load(failing, t)
    assert rows_of(spark, t) == [("old", "s", "9", "x")]


def test_a_job_can_replace_the_table_it_reads(spark, scratch):
    t = make_table(spark, scratch, rows=[("a", "s", "1", "x"), ("b", "s", "2", "y")])
    truncate_load(spark.table(t).where(F.col("trip_id") == "a"), t)
    assert rows_of(spark, t) == [("a", "s", "1", "x")]


def test_upsert_replaces_inserts_keeps_and_is_idempotent(spark, scratch):
    t = make_table(spark, scratch, rows=[("k1", None, "old", "x"), ("k1", None, "old2", "x"), ("k2", "s", "keep", "y"), ("k2", "s", "keep", "y")])
    src = spark.createDataFrame(
        [("k1", None, "a", "n1", 1), ("k1", None, "b", "n2", 2), ("k3", "s", "new", None, 1)],
        "trip_id string, shipper_id string, start_station_id string, start_station_name string, ts int",
    )
    for _ in range(2):
        upsert(src, t, ["trip_id", "shipper_id"], COLS, ["ts"])
        assert rows_of(spark, t) == sorted(
            [("k1", None, "b", "n2"), ("k2", "s", "keep", "y"), ("k2", "s", "keep", "y"), ("k3", "s", "new", None)], key=repr
        )


def test_incremental_load_over_several_runs_equals_latest(spark, scratch):
    t = make_table(spark, scratch, ddl=DDL + ", loaded_at TIMESTAMP")
    schema = "trip_id string, shipper_id string, start_station_id string, start_station_name string, loaded_at timestamp"
    data = [
        ("k1", "s", "1", "a", "2026-01-01 00:00:00"),
        ("k1", "s", "2", "b", "2026-02-01 00:00:00"),
        ("k2", None, "3", None, "2026-01-15 00:00:00"),
        ("k2", None, "4", None, "2026-03-01 00:00:00"),
        ("k3", "null", "5", "c", "2026-03-02 00:00:00"),
    ]
    src = spark.createDataFrame(data, schema.replace("timestamp", "string")).withColumn("loaded_at", F.to_timestamp("loaded_at"))
    cols = [*COLS, "loaded_at"]
    order = ["loaded_at", "start_station_id", "start_station_name"]
    incremental_load(src.where(F.col("loaded_at") < "2026-01-20"), t, ["trip_id", "shipper_id"], cols, order, "loaded_at")
    assert spark.table(t).count() == 2
    for _ in range(2):
        incremental_load(src, t, ["trip_id", "shipper_id"], cols, order, "loaded_at")
    got = sorted((r["trip_id"], r["start_station_id"]) for r in spark.table(t).collect())
    assert got == [("k1", "2"), ("k2", "4"), ("k3", "5")]


def test_an_interrupted_copy_is_finished_by_the_next_load(spark, scratch):
    from keyjoin.sinks.table import PENDING_LOAD

    t = make_table(spark, scratch, rows=[("k1", "s", "old", "x"), ("k2", "s", "keep", "y")], partitioned_by="start_station_name")
    # Simulate a load that staged its result and was lost during the final copy.
    staged = f"{scratch}/staged-{t}"
    frame(spark, [("k1", "s", "new", "x"), ("k2", "s", "keep", "y")]).write.parquet(staged)
    spark.sql(f"ALTER TABLE {t} SET TBLPROPERTIES ('{PENDING_LOAD}' = '{staged}')")
    spark.sql(f"INSERT OVERWRITE TABLE {t} SELECT * FROM VALUES ('k1', 's', 'new', 'x') AS v(a, b, c, d)")
    src = spark.createDataFrame([("k3", None, "n", None, 1)], "trip_id string, shipper_id string, start_station_id string, start_station_name string, ts int")
    upsert(src, t, ["trip_id", "shipper_id"], COLS, ["ts"])
    assert rows_of(spark, t) == sorted([("k1", "s", "new", "x"), ("k2", "s", "keep", "y"), ("k3", None, "n", None)], key=repr)
    assert spark.sql(f"SHOW TBLPROPERTIES {t}").where(f"key = '{PENDING_LOAD}'").count() == 0


@pytest.mark.parametrize("load", ["replace", "upsert"])
def test_a_load_that_fails_in_its_last_step_leaves_the_old_rows(spark, scratch, monkeypatch, load):
    old = [("k1", "s", "old", "x"), ("k2", "s", "keep", "y")]
    t = make_table(spark, scratch, rows=old)

    def lost(*_):
        raise ConnectionError("catalog lost, made up for the test")

    new = frame(spark, [("k1", "s", "new", "x")])
    run = (lambda: truncate_load(new, t)) if load == "replace" else (lambda: upsert(new, t, ["trip_id", "shipper_id"], COLS))
    with monkeypatch.context() as m:
        m.setattr(table, "_point_at", lost)
        with pytest.raises(ConnectionError):
            run()
    assert rows_of(spark, t) == old
    run()
    assert ("k1", "s", "new", "x") in rows_of(spark, t)


def test_a_load_keeps_the_old_folder_for_running_queries(spark, scratch):
    t = make_table(spark, scratch, rows=[("old", "s", "9", "x")])
    replaced = truncate_load(frame(spark, [("new", "s", "1", "n")]), t)
    assert [r.trip_id for r in spark.read.parquet(replaced).collect()] == ["old"]
    truncate_load(frame(spark, [("newer", "s", "1", "n")]), t)
    assert [r.trip_id for r in spark.table(t).collect()] == ["newer"]


def test_incremental_load_keeps_other_columns_of_untouched_rows(spark, scratch):
    t = make_table(spark, scratch, ddl="k STRING, v INT, note STRING", rows=[("a", 1, "mine"), ("b", 2, "gone")])
    incremental_load(spark.createDataFrame([("b", 3)], "k string, v int"), t, ["k"], ["k", "v"], ["v"], "v")
    assert rows_of(spark, t) == [("a", 1, "mine"), ("b", 3, None)]
