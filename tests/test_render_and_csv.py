"""Row renderers, CSV round trips and sales-line validation on small made-up rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from keyjoin.functions.render import bracketed, csv_record, quoted_join, utc_text
from keyjoin.sources.csv import read_csv, write_csv
from keyjoin.sources.sales import classify_sales_lines


def test_bracketed_prints_or_skips_nulls(spark):
    df = spark.createDataFrame([("t1", None, "10", " A "), (None, None, None, None)], "a string, b string, c string, d string")
    got = df.select(bracketed("abcd"), bracketed("abcd", skip_nulls=True)).collect()
    assert [tuple(r) for r in got] == [("[t1, null, 10,  A ]", "[t1, 10,  A ]"), ("[null, null, null, null]", "[]")]


def test_quoted_join_trims_controls_and_encloses(spark):
    df = spark.createDataFrame([(" t1 ", "\ts1\n", None, 'a"b', "\x01x\x1f")], "a string, b string, c string, d string, e string")
    r = df.select(quoted_join("abcd").alias("l"), quoted_join("abcd", enclose=True).alias("e"), quoted_join("e").alias("x")).first()
    assert r["l"] == 't1","s1","","a"b'
    assert r["e"] == '"t1","s1","","a""b"'
    assert r["x"] == "x"


def test_csv_round_trip_keeps_every_value(spark, scratch):
    # Made-up values: padding, tabs, quotes, commas, line breaks, empty text and nulls.
    rows = [
        ("", None, " a\t", 'q"x,y\nz\r\nw', dt.datetime(2026, 1, 1, 3, 4, 5, 123456)),
        (None, "", "  ", "", None),
        ("x", "null", "\t", " lead", dt.datetime(2026, 12, 31, 23, 59, 59, 1)),
    ]
    schema = "a string, b string, c string, d string, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, f"{scratch}/csv")
    back = read_csv(spark, f"{scratch}/csv", schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_csv_record_reads_back(spark, scratch):
    rows = [(1, 'say "hi", then\nleave', None, "", dt.datetime(2026, 5, 6, 7, 8, 9, 10))]
    schema = "k long, a string, b string, c string, ts timestamp"
    df = spark.createDataFrame(rows, schema)
    line = csv_record([F.col("k"), "a", "b", "c", utc_text("ts")])
    assert df.select(line).first()[0] == '"1","say ""hi"", then\nleave",,"","2026-05-06T07:08:09.000010Z"'
    df.select(line.alias("v")).write.text(f"{scratch}/rec")
    back = read_csv(spark, f"{scratch}/rec", schema, header=False)
    assert [tuple(r) for r in back.collect()] == rows


def test_sales_line_reasons(spark):
    header = "region,country_code,item_type,sales_channel,order_priority,order_date,order_id,ship_date,units_sold,unit_price,unit_cost"
    # Made-up sales lines covering each outcome.
    lines = [
        ("f", 1, "﻿" + header),
        ("f", 2, 'R," X ","A ""b"", c",On,H,2026-01-05,7,1/31/2026,-3,1.50,2\r'),
        ("f", 3, "   "),
        ("f", 4, header),
        ("f", 5, "R,X,A,On,H,2026-01-05,7,2026-02-30,3,1.5,2"),
        ("f", 6, "R,X,A,On,H,2026-01-05,7,2026-02-01,n/a,1.5,2"),
        ("f", 7, "R,X,A,On,H,2026-01-05,7,2026-02-01,3,1.555,2"),
        ("f", 8, "R,X,A,On,H,2026-01-05,7,2026-02-01,3,1.5"),
        ("f", 9, "R,X,A,On,H,2026-01-05,7,2026-02-01,3,1.5,2,extra"),
        ("f", 10, ",,,,,13/1/2026,7,2026-02-01,3,1.5,2"),
        ("f", 11, ""),
    ]
    df = classify_sales_lines(spark.createDataFrame(lines, "file_name string, line_no long, line string"))
    got = {r["line_no"]: (r["kind"], r["reason"]) for r in df.collect()}
    assert got == {
        1: ("header", None),
        2: ("row", None),
        3: ("blank", None),
        4: ("header", None),
        5: ("rejected", "bad_date"),
        6: ("rejected", "bad_number"),
        7: ("rejected", "bad_number"),
        8: ("rejected", "cell_count"),
        9: ("rejected", "cell_count"),
        10: ("rejected", "bad_date"),
        11: ("blank", None),
    }
    row = df.where("line_no = 2").first()
    assert (row["country_code"], row["item_type"], row["units_sold"], str(row["unit_price"])) == ("X", 'A "b", c', -3, "1.50")
    assert row["ship_date"] == dt.date(2026, 1, 31)
