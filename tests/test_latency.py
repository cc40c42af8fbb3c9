"""Load-latency percentiles lie within the allowed rank error of the exact order statistics."""

from __future__ import annotations

import bisect
import math

from keyjoin.plans.trips import trip_load_latency
from tests import compare


def test_latency_percentiles_within_rank_error(spark, sf001):
    con = compare.duck(sf001)
    rows = con.sql(
        "SELECT shipper_id, (epoch_us(loaded_at) - epoch_us(start_time)) / 3600000000.0 AS h FROM shipping_trips"
    ).fetchall()
    exact = {}
    for shipper, h in rows:
        exact.setdefault(shipper, []).append(h)
    got = {r["shipper_id"]: r for r in trip_load_latency(spark, sf001).collect()}
    assert set(got) == set(exact)
    for shipper, values in exact.items():
        values.sort()
        n = len(values)
        r = got[shipper]
        assert r["n_rows"] == n
        assert math.isclose(r["max_hours"], values[-1], abs_tol=1e-9)
        for p, col in ((0.5, "p50_hours"), (0.9, "p90_hours"), (0.99, "p99_hours")):
            v = r[col]
            below, upto = bisect.bisect_left(values, v - 1e-9), bisect.bisect_right(values, v + 1e-9)
            slack = max(1, math.ceil(n / 10_000))
            assert below - slack <= p * n <= upto + slack, (shipper, p, v)
