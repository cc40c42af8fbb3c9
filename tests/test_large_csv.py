"""Large CSV files give the same rows however they are cut."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from keyjoin.functions.render import csv_record
from keyjoin.sources.csv import read_csv, read_large_csv, write_csv

SCHEMA = "id long, a string, b string, at timestamp"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    # Made-up cells with every sign that has a meaning in CSV.
    pieces = ["x", '"', "\n", "\r\n", ",", " ", "\t", "é", '""', "\n\n"]
    text = lambda: rng.choice([None, "", "".join(rng.choice(pieces) for _ in range(rng.randrange(12)))])
    # One text is longer than several blocks.
    return [(i, text(), text(), None) for i in range(800)] + [(800, 'long "\n' * 2_000, "end", None)]


@pytest.mark.parametrize("block", [700, 5_000, 10_000_000])
def test_any_cut_gives_all_rows(spark, scratch, rows, block):
    df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    write_csv(df, f"{scratch}/csv")
    df.select(csv_record(df.columns).alias("value")).write.text(f"{scratch}/plain")
    usual = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for key in usual:
            spark.conf.set(key, str(block))
        large = read_large_csv(spark, f"{scratch}/csv", SCHEMA)
        assert Counter(map(tuple, large.collect())) == Counter(rows)
        assert large.schema == read_csv(spark, f"{scratch}/csv", SCHEMA).schema
        assert Counter(map(tuple, read_large_csv(spark, f"{scratch}/plain", SCHEMA, header=False).collect())) == Counter(rows)
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
