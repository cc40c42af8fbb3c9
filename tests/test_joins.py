"""Keyed joins on a nine-row edge fixture, in both key modes, plus algebraic properties."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyjoin.operators.cogroup import cogroup, cogroup_counts
from keyjoin.operators.joins import keyed_join
from keyjoin.operators.survivor import one_per_key, with_key

KEYS = ["trip_id", "shipper_id"]
COLS = ["trip_id", "shipper_id", "start_station_id", "start_station_name"]
SCHEMA = "seq int, trip_id string, shipper_id string, start_station_id string, start_station_name string"

# Left side: duplicates, null parts, the text 'null', a '#' collision, an all-null row, case.
LEFT = [
    (1, "t1", "s1", "10", "Alpha"),
    (2, "t2", "s1", "21", "Beta"),
    (3, "t2", "s1", "20", None),
    (4, "t3", "s1", "30", "Gamma"),
    (5, None, "s1", "40", "NullKey"),
    (6, "null", "s2", "50", "TextNull"),
    (7, "a#b", "c", "60", "Collide"),
    (8, None, None, None, None),
    (9, "T5", "s1", "70", "Case"),
]
RIGHT = [
    (1, "t1", "s1", "11", "R-Alpha"),
    (2, "t2", "s1", "22", "R-Beta1"),
    (3, "t2", "s1", "23", "R-Beta2"),
    (4, "t3", "s2", "31", "R-Gamma"),
    (5, None, "s1", "41", "R-NullKey"),
    (6, None, "s2", "51", "R-RealNull"),
    (7, "a", "b#c", "61", "R-Collide"),
    (8, None, None, None, None),
    (9, "t5", "s1", "71", "R-case"),
]


@pytest.fixture(scope="module")
def sides(spark):
    return spark.createDataFrame(LEFT, SCHEMA), spark.createDataFrame(RIGHT, SCHEMA)


def seqs(df):
    return sorted(r["seq"] for r in df.collect())


@pytest.mark.parametrize(
    "mode,matched,left_only,right_only,outer_rows",
    [
        ("concat", [1, 3, 5, 6, 7, 8], [4, 9], [4, 9], 10),
        ("tuple", [1, 3, 5, 8], [4, 6, 7, 9], [4, 6, 7, 9], 12),
    ],
)
def test_edge_fixture(sides, mode, matched, left_only, right_only, outer_rows):
    left, right = sides
    cols = ["seq", *COLS]
    kw = dict(order_by=["seq"], key_mode=mode)
    assert seqs(keyed_join(left, right, KEYS, "matched", cols, **kw)) == matched
    assert seqs(keyed_join(left, right, KEYS, "left_only", cols, **kw)) == left_only
    assert seqs(keyed_join(left, right, KEYS, "right_only", cols, **kw)) == right_only
    assert keyed_join(left, right, KEYS, "left", cols, **kw).count() == 8
    assert keyed_join(left, right, KEYS, "right", cols, **kw).count() == 8
    assert keyed_join(left, right, KEYS, "full", cols, **kw).count() == outer_rows
    assert cogroup({"l": left, "r": right}, KEYS, ["seq"], key_mode=mode).count() == outer_rows
    assert seqs(keyed_join(left, left, KEYS, "matched", cols, **kw)) == [1, 3, 4, 5, 6, 7, 8, 9]


def test_survivor_without_order_prefers_greatest_row(sides):
    left, _ = sides
    kept = one_per_key(left, KEYS, ["seq", *COLS[2:]][::-1] + ["seq"], ())
    # Without order_by, ties fall to the greatest output columns: '21' > '20' keeps seq 2.
    best = one_per_key(left, KEYS, ["start_station_id", "seq"]).where(F.col("start_station_id").isin("20", "21"))
    assert [r["seq"] for r in best.collect()] == [2]
    assert kept.count() == 8


def test_survivor_row_is_never_mixed(sides):
    left, _ = sides
    row = one_per_key(left, KEYS, COLS, ["seq"]).where(F.col("trip_id") == "t2").first()
    assert (row["start_station_id"], row["start_station_name"]) == ("20", None)


def test_either_side_empty_gives_no_rows(spark, sides):
    left, _ = sides
    empty = spark.createDataFrame([], SCHEMA)
    assert keyed_join(left, empty, KEYS, "matched", COLS).count() == 0
    out = keyed_join(empty, left, KEYS, "matched", COLS)
    assert out.count() == 0 and out.columns == COLS


def test_key_parts_compare_as_text(spark):
    left = spark.createDataFrame([(1, "x")], "trip_id long, shipper_id string")
    right = spark.createDataFrame([("1", "x"), ("01", "x"), ("x", "x")], "trip_id string, shipper_id string")
    out = keyed_join(left, right, KEYS, "right_only", ["trip_id", "shipper_id"])
    assert sorted(r["trip_id"] for r in out.collect()) == ["01", "x"]


def test_unknown_key_column_is_an_error(sides):
    left, _ = sides
    with pytest.raises(ValueError, match="no_such"):
        with_key(left, ["trip_id", "no_such"])


def test_cogroup_counts_three_inputs(sides):
    left, right = sides
    out = cogroup_counts({"a": left, "b": right, "c": left}, KEYS)
    total = out.agg(F.sum("n_a"), F.sum("n_b"), F.sum("n_c")).first()
    assert tuple(total) == (9, 9, 9)


# ---------------------------------------------------------------- properties

part = st.sampled_from(["a", "b", "A", "a ", "null", "x#y", None])
rows = st.lists(st.tuples(part, part, st.sampled_from(["1", "2", None]), st.integers(0, 3)), max_size=25)


def frame(spark, data):
    return spark.createDataFrame(
        [(i, t, s, st_, None if o == 0 else o) for i, (t, s, st_, o) in enumerate(data)],
        "seq int, trip_id string, shipper_id string, start_station_id string, ord int",
    )


def as_set(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows, rows)
def test_join_properties(spark, left_rows, right_rows):
    left, right = frame(spark, left_rows), frame(spark, right_rows)
    cols = ["trip_id", "shipper_id", "start_station_id"]
    kw = dict(order_by=["ord"])
    latest = as_set(one_per_key(left, KEYS, cols, ["ord"]))
    matched = as_set(keyed_join(left, right, KEYS, "matched", cols, **kw))
    left_only = as_set(keyed_join(left, right, KEYS, "left_only", cols, **kw))
    right_only = keyed_join(left, right, KEYS, "right_only", cols, **kw).count()
    # Matched and left-only partition the left survivors.
    assert sorted(matched + left_only, key=repr) == latest
    # Full outer has one row per key of either side.
    assert keyed_join(left, right, KEYS, "full", cols, **kw).count() == len(matched) + len(left_only) + right_only
    # Every matched row is a projected left row.
    left_rows = set(as_set(left.select(*cols)))
    assert set(matched) <= left_rows
    # A self-match is the survivor set; repeating input rows changes nothing.
    assert as_set(keyed_join(left, left, KEYS, "matched", cols, **kw)) == latest
    doubled = left.unionByName(left).repartition(3)
    assert as_set(keyed_join(doubled, right.unionByName(right), KEYS, "matched", cols, **kw)) == matched


def test_project_fills_missing_and_drops_extra(spark):
    from keyjoin.operators.project import project

    df = spark.createDataFrame([(1, "t", "s", "9")], "seq int, trip_id string, shipper_id string, start_station_id string")
    out = project(df, COLS, {"start_station_id": "int"})
    assert out.columns == COLS
    row = out.first()
    assert (row["trip_id"], row["start_station_id"], row["start_station_name"]) == ("t", 9, None)
    assert dict(out.dtypes)["start_station_name"] == "string"
