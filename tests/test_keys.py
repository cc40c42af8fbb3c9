"""Key functions: struct keys never collide, text keys collide exactly as their text does."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from keyjoin.functions.keys import key_fingerprint, normalized_part, text_key, tuple_key

part = st.one_of(st.none(), st.sampled_from(["", "null", "a", "a#b", "b", "#", " a", "A"]))


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(part, part), min_size=2, max_size=30))
def test_key_equalities(spark, pairs):
    df = spark.createDataFrame(pairs, "trip_id string, shipper_id string")
    rows = df.select(
        "trip_id",
        "shipper_id",
        tuple_key("trip_id", "shipper_id").alias("t"),
        text_key("trip_id", "shipper_id").alias("c"),
        key_fingerprint("trip_id", "shipper_id").alias("f"),
    ).collect()

    def text(r):
        return ("null" if r["trip_id"] is None else r["trip_id"]) + "#" + ("null" if r["shipper_id"] is None else r["shipper_id"])

    for a in rows:
        for b in rows:
            same_pair = (a["trip_id"], a["shipper_id"]) == (b["trip_id"], b["shipper_id"])
            assert (a["t"] == b["t"]) == same_pair
            assert (a["f"] == b["f"]) == same_pair
            assert (a["c"] == b["c"]) == (text(a) == text(b))


def test_normalized_part(spark):
    df = spark.createDataFrame([(" a\t",), ("\r\nNull ",), (None,), ("  ",)], "v string")
    got = [r[0] for r in df.select(normalized_part("v")).collect()]
    assert got == ["A", "NULL", None, ""]
