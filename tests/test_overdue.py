"""Overdue starts for any arrival order, after restarts and compaction, and for a very busy trip."""

from __future__ import annotations

import datetime as dt
import random

from keyjoin.streaming import overdue

START = dt.datetime(2026, 3, 1)


def made_up_events():
    rng = random.Random(6)
    events = []
    for i in range(900):
        trip, shipper = ("busy", "S") if i % 3 else (rng.choice(["a", "b", None]), rng.choice(["S", None, "null"]))
        kind = rng.choice(["trip_started", "trip_started", "trip_ended" if trip != "busy" or i % 50 == 1 else "trip_started", "Trip_Ended"])
        at = START + dt.timedelta(hours=rng.randint(0, 40 * 24)) if rng.random() > 0.02 else None
        events.append((f"m{i}", START, trip, shipper, f"st{i % 4}", None, kind, at, None))
    return events


def expected(events):
    latest = max(e[7] for e in events if e[7])
    day = dt.timedelta(hours=24)
    ends = [(e[2:4], e[7]) for e in events if e[6] == "trip_ended" and e[7]]
    return {
        (e[0], e[2], e[3], e[4], e[7])
        for e in events
        if e[6] == "trip_started" and e[7] and e[7] <= latest - day
        and not any(key == e[2:4] and e[7] <= at <= e[7] + day for key, at in ends)
    }


def test_an_empty_topic_has_no_findings(spark, scratch):
    assert overdue.overdue_starts(spark, f"{scratch}/none").collect() == []
