"""Inputs that once lost or changed data: late messages, folders, long cells, odd payloads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyjoin.operators.sequence import consecutive_pairs
from keyjoin.plans import trips
from keyjoin.sinks.table import upsert
from keyjoin.sources import sales
from keyjoin.sources.csv import read_csv, write_csv


def message(i: str, day: int, data: str) -> tuple:
    return (i, dt.datetime(2026, 1, 1) + dt.timedelta(days=day), 1, None, ("s", "1", "json"), data)


def test_a_long_quoted_cell_is_one_cell(spark):
    line = '"' + 'a""b,' * 40_000 + '",x'
    cells = spark.createDataFrame([(line,)], "line string").select(F.regexp_extract_all("line", F.lit(sales._CELL), F.lit(1)))
    assert [len(c) for c in cells.first()[0]] == [len(line) - 2, 1]


def test_line_breaks_in_the_first_record_survive_without_a_header(spark, scratch):
    rows = [("a\rb",), ("c\r\nd",), ("e\nf",)]
    df = spark.createDataFrame(rows, "t string").coalesce(1)
    df.write.option("quoteAll", "true").option("escape", '"').csv(scratch)
    assert sorted(r.t for r in read_csv(spark, scratch, "t string", header=False).collect()) == [r[0] for r in rows]
    write_csv(df, f"{scratch}-h")
    assert read_csv(spark, f"{scratch}-h", "t string").count() == 3


def test_consecutive_pairs_do_not_need_a_reused_shuffle(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(20_000).select((F.col("id") % 3).alias("k"), F.xxhash64("id").alias("t"))
        pairs = consecutive_pairs(rows, "k", [F.col("t").asc()], ["t"], partitions=7)
        assert pairs.count() == pairs.select("k", "seq").distinct().count() == 20_000 - 3
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_upsert_keeps_other_columns(spark):
    spark.sql("DROP TABLE IF EXISTS with_more")
    old = spark.createDataFrame([("k1", "old", "x"), ("k2", "old", "keep")], "k string, v string, more string")
    old.write.saveAsTable("with_more")
    upsert(spark.createDataFrame([("k1", "new")], "k string, v string"), "with_more", ["k"], ["k", "v"])
    got = {tuple(r) for r in spark.table("with_more").collect()}
    assert got == {("k1", "new", None), ("k2", "old", "keep")}


def test_tap_counts_can_be_read(spark, sf0001):
    rows, seen = trips.tapped_trips(spark, sf0001)
    n = len(rows.collect())
    assert seen.get["rows"] == n > 0
