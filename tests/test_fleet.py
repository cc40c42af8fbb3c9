"""Overlapping intervals and fastest routes against plain loops."""

from __future__ import annotations

import datetime as dt
import random

from keyjoin.plans.fleet import fastest_routes, peak_overlap

START = dt.datetime(2026, 1, 1)


def minute(n: int) -> dt.datetime:
    return START + dt.timedelta(minutes=n)


def test_peaks_equal_a_plain_count(spark):
    rng = random.Random(5)
    # One owner has most intervals, and many end just when another begins.
    rows = [(rng.choice(["hot"] * 8 + ["a", None]), b, b + rng.choice([1, 5, 5, 60])) for b in (rng.randrange(300) for _ in range(600))]
    df = spark.createDataFrame([(o, minute(b), minute(e)) for o, b, e in rows], "owner string, begins timestamp, ends timestamp")
    expected = set()
    for owner in {o for o, *_ in rows}:
        own = [(b, e) for o, b, e in rows if o == owner]
        under_way = [sum(b <= m < e for b, e in own) for m in range(400)]
        first = under_way.index(max(under_way))
        last = next(m for m in range(first, 400) if under_way[m] < max(under_way))
        expected.add((owner, len(own), max(under_way), minute(first), minute(last)))
    assert {tuple(r) for r in peak_overlap(df, 7).collect()} == expected
    assert peak_overlap(df.limit(0)).count() == 0


def test_routes_equal_a_plain_search(spark):
    rng = random.Random(3)
    direct = {(a, b): rng.randrange(0, 40) for a in range(12) for b in range(12) if a != b and rng.random() < 0.2}
    # A chain that only many legs can cross.
    direct |= {(i, i + 1): 1 for i in range(100, 109)}
    best = {pair: (s, 1) for pair, s in direct.items()}
    places = {p for pair in direct for p in pair}
    for via in places:
        for a in places:
            for b in places:
                if a != b and (a, via) in best and (via, b) in best:
                    both = tuple(x + y for x, y in zip(best[a, via], best[via, b]))
                    best[a, b] = min(best.get((a, b), both), both)
    df = spark.createDataFrame([(str(a), str(b), s) for (a, b), s in direct.items()], "source string, target string, seconds long")
    found = {(int(r.source), int(r.target)): (r.seconds, r.legs) for r in fastest_routes(df).collect()}
    assert found == best
    assert fastest_routes(df.limit(0)).count() == 0
