"""Days that do not depend on the session's time zone, and matches of stored survivors that move no data."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from keyjoin.functions.days import utc_day, utc_midnight, utc_week
from keyjoin.operators.joins import keyed_join
from keyjoin.operators.survivor import with_key
from keyjoin.plans import complaints, trips
from keyjoin.sinks.survivors import match_saved, save_survivors
from tests.test_plans import plan_text


@pytest.fixture()
def far_zone(spark):
    """A function that runs a query in a session whose days begin 11 hours after those of UTC."""

    def run(query):
        old = spark.conf.get("spark.sql.session.timeZone")
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Pago_Pago")
        try:
            return sorted(map(tuple, query().collect()), key=repr)
        finally:
            spark.conf.set("spark.sql.session.timeZone", old)

    return run


def test_days_and_weeks_are_those_of_utc(spark, far_zone):
    moments = ["2026-01-05T00:00:00Z", "2026-01-04T23:59:59.999999Z", "1969-12-31T23:59:59.5Z", None]
    rows = spark.createDataFrame([(i, m) for i, m in enumerate(moments)], "n int, at string")
    at = F.col("at").cast("timestamp")
    texts = [c.cast("string") for c in (utc_day(at), utc_week(at))]
    found = far_zone(lambda: rows.select("n", *texts, F.unix_seconds(utc_midnight(utc_day(at)))))
    assert found == [
        (0, "2026-01-05", "2026-01-05", 1767571200),
        (1, "2026-01-04", "2025-12-29", 1767484800),
        (2, "1969-12-31", "1969-12-29", -86400),
        (3, None, None, None),
    ]


@pytest.mark.parametrize(
    "report",
    [
        complaints.complaint_station_hotspots,
        complaints.complaint_channel_mix,
        complaints.complaint_backlog_by_day,
        trips.trip_late_load_share,
    ],
)
def test_reports_are_equal_in_every_zone(spark, sf0001, far_zone, report):
    here = sorted(map(tuple, report(spark, sf0001).collect()), key=repr)
    assert here and far_zone(lambda: report(spark, sf0001)) == here


def test_saved_survivors_match_without_a_shuffle(spark, no_broadcast):
    left = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 3), (None, "a", 2), (None, None, 5), (2, "b", 1), (3, "null", 1)], "id int, part string, n int"
    )
    right = spark.createDataFrame([(1, "a"), (1, "a"), (None, None), (3, None)], "id int, part string")
    keys, columns = ["id", "part"], ["id", "part", "n"]
    names = [f"{side}_{uuid.uuid4().hex[:8]}" for side in ("left", "right")]
    save_survivors(left, names[0], keys, columns, ["n"], buckets=4)
    save_survivors(right, names[1], keys, [], buckets=4)
    for how in ("matched", "left_only"):
        saved = match_saved(spark, *names, columns, how)
        assert "Exchange" not in plan_text(saved)
        plain = keyed_join(left, right, keys, how, columns, right_columns=keys, order_by=["n"], right_order_by=[])
        assert sorted(map(tuple, saved.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    with pytest.raises(ValueError):
        match_saved(spark, *names, columns, "full")


def test_a_column_named_like_the_key_is_refused(spark):
    rows = spark.createDataFrame([(1, "x")], "id int, join_key string")
    with pytest.raises(ValueError, match="join_key"):
        with_key(rows, ["id"])
