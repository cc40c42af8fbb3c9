"""Station histories against a plain loop, with a key that holds most rows."""

from __future__ import annotations

import datetime as dt
import random

from keyjoin.plans.loads import trip_history

SCHEMA = "trip_id string, shipper_id string, start_station_id string, start_station_name string, loaded_at timestamp"


def test_the_latest_state_is_found_at_any_moment(spark):
    rng = random.Random(2)
    start = dt.datetime(2026, 3, 1)
    rows = []
    for i in range(1500):
        key = ("hot", None) if i % 3 else (f"T{rng.randint(0, 40)}", rng.choice(["S", None, "null"]))
        at = start + dt.timedelta(minutes=rng.randint(0, 400))
        rows.append((*key, rng.choice(["A", "B", None]), rng.choice(["x", None]), at))
    periods = trip_history(spark.createDataFrame(rows + rows[:99], SCHEMA)).collect()
    assert len({(p.trip_id, p.shipper_id, p.valid_from) for p in periods}) == len(periods)

    def order(r):
        return (r[4], r[2] is not None, r[2] or "", r[3] is not None, r[3] or "")

    for key in {r[:2] for r in rows}:
        own = sorted((p for p in periods if (p.trip_id, p.shipper_id) == key), key=lambda p: p.valid_from)
        loaded = sorted((r for r in rows if r[:2] == key), key=order)
        assert [p.is_current for p in own] == [False] * (len(own) - 1) + [True]
        # Neighbouring periods differ, so none is split.
        stations = [(p.start_station_id, p.start_station_name) for p in own]
        assert all(a != b for a, b in zip(stations, stations[1:]))
        for minute in range(0, 401, 7):
            moment = start + dt.timedelta(minutes=minute)
            now = [r for r in loaded if r[4] <= moment]
            valid = [p for p in own if p.valid_from <= moment and (p.valid_to is None or p.valid_to > moment)]
            assert [(p.start_station_id, p.start_station_name) for p in valid] == ([now[-1][2:4]] if now else [])
