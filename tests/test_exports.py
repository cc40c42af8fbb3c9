"""Exports read back exactly: random text through CSV, and folder-per-shipper values."""

from __future__ import annotations

import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyjoin.functions.render import bracketed
from keyjoin.plans.exports import read_lines_by
from keyjoin.sinks.text import export_lines_by
from keyjoin.sources.csv import read_csv, write_csv

# Text with the characters that break naive CSV: separators, quotes, line breaks, blanks.
cell = st.one_of(
    st.none(),
    st.text(alphabet=st.sampled_from(list('ab ,"\n\r\t;é€\\')), max_size=8),
)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(cell, cell), min_size=1, max_size=12))
def test_csv_round_trip_of_random_text(spark, scratch, rows):
    df = spark.createDataFrame(rows, "a string, b string")
    path = f"{scratch}/csv-{uuid.uuid4().hex[:8]}"
    write_csv(df, path)
    back = read_csv(spark, path, "a string, b string")
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_folder_per_shipper_keeps_null_empty_and_text_null_apart(spark, scratch):
    # Made-up trips: a null shipper, empty text, the text 'null', control and escaped characters and a hot shipper.
    rows = [("t1", None, "1", "a"), ("t2", "null", "2", "b"), ("t3", "A#1/x y", "3", None), ("t4", " pad ", "4", "d")]
    rows += [("t5", "", "5", "e"), ("t6", "\x01", "6", "f")]
    rows += [(f"h{i}", "HOT", "5", "e") for i in range(200)]
    df = spark.createDataFrame(rows, "trip_id string, shipper_id string, start_station_id string, start_station_name string")
    cols = ["trip_id", "shipper_id", "start_station_id", "start_station_name"]
    path = f"{scratch}/by-shipper"
    export_lines_by(df, bracketed(cols).alias("line"), "shipper_id", path)
    back = read_lines_by(spark, path, "shipper_id")
    expected = df.select("shipper_id", bracketed(cols).alias("line"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
    assert back.where(F.col("shipper_id").isNull()).count() == 1
    assert back.where(F.col("shipper_id") == "null").count() == 1


def test_hot_shipper_folder_is_split_over_writers(spark, scratch):
    import os

    key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    previous = spark.conf.get(key)
    spark.conf.set(key, "2kb")
    try:
        # Made-up trips: one shipper holds most lines.
        rows = [(f"h{i}", "HOT", str(i), "x" * 20) for i in range(3000)] + [(f"c{i}", f"S{i}", "1", "y") for i in range(50)]
        df = spark.createDataFrame(rows, "trip_id string, shipper_id string, start_station_id string, start_station_name string")
        cols = ["trip_id", "shipper_id", "start_station_id", "start_station_name"]
        path = f"{scratch}/split"
        export_lines_by(df, bracketed(cols).alias("line"), "shipper_id", path)
    finally:
        spark.conf.set(key, previous)
    folder = f"{path}/shipper_id=HOT".removeprefix("file:")
    parts = [f for f in os.listdir(folder) if f.startswith("part-")]
    assert len(parts) > 1
    assert read_lines_by(spark, path, "shipper_id").where(F.col("shipper_id") == "HOT").count() == 3000
