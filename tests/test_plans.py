"""Physical plans of the flagship match: shuffles, pruning and no Python or nested loops."""

from __future__ import annotations

import contextlib
import io

from keyjoin.plans import trips


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_matched_join_plan(spark, sf001, no_broadcast):
    plan = plan_text(trips.trip_matched(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2
    for banned in ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in plan
    # The manifest side reads only its key columns.
    assert "ReadSchema: struct<trip_id:string,shipper_id:string>" in plan


def test_outer_join_reuses_the_survivor_partitioning(spark, sf001, no_broadcast):
    plan = plan_text(trips.trip_full_outer(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 2


def test_survivor_is_a_partial_aggregate(spark, sf001):
    plan = plan_text(trips.trip_latest_per_key(spark, sf001))
    assert "partial_max" in plan
    assert "Window" not in plan
