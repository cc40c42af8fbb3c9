"""Command-line entry: ``spark-submit --py-files keyjoin.zip keyjoin/__main__.py <job> [options]``
(or ``python -m keyjoin <job>`` where Spark runs locally).

Jobs
----
match-load   Match two SQL query results on key columns and replace an existing table
             with one survivor row per matched key (the trip match job).
run          Run one of the ready-made jobs over a folder of Parquet tables and write its
             result as Parquet to ``--out``.
compact      Fold a stream batch log (deliveries, latest, hourly or overdue) into a snapshot, so
             readers of the keyed table skip the folded batches.
"""

from __future__ import annotations

import argparse
import sys

from keyjoin.session import build_session


def _csv(text: str) -> list[str]:
    return [p.strip() for p in text.split(",") if p.strip()]


def _ready_made():
    from keyjoin.plans import audits, complaints, exports, forecasts, messages, sales, trips

    jobs = {}
    for module in (trips, audits, forecasts, complaints, sales, exports, messages):
        for name in dir(module):
            if name.startswith(("trip_", "complaint_", "sales_", "station_", "status_", "shipper_", "matched_")):
                fn = getattr(module, name)
                returns = getattr(fn, "__annotations__", {}).get("return", "")
                if getattr(fn, "__module__", "") == module.__name__ and "DataFrame" in str(returns):
                    jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the chosen job and return its exit code."""
    parser = argparse.ArgumentParser(prog="keyjoin")
    sub = parser.add_subparsers(dest="job", required=True)

    m = sub.add_parser("match-load", help="match two queries and replace a table with the result")
    m.add_argument("--left-sql", required=True)
    m.add_argument("--right-sql", required=True)
    m.add_argument("--keys", required=True, type=_csv, help="key columns, comma-separated")
    m.add_argument("--columns", required=True, type=_csv, help="output columns, comma-separated")
    m.add_argument("--order-by", default=[], type=_csv, help="survivor ordering, greatest first")
    m.add_argument("--how", default="matched", help="matched, left_only, right_only, left, right, full, inner")
    m.add_argument("--key-mode", default="tuple", choices=["tuple", "concat"])
    m.add_argument("--target", required=True, help="existing table to replace")
    m.add_argument("--tables", default=None, help="folder of Parquet tables to register as views first")

    r = sub.add_parser("run", help="run a ready-made job and write its result")
    r.add_argument("name")
    r.add_argument("--tables", required=True, help="folder holding the Parquet tables")
    r.add_argument("--out", required=True, help="folder to write the result to (must not exist)")

    c = sub.add_parser("compact", help="fold a stream batch log into a snapshot")
    c.add_argument("kind", choices=["deliveries", "latest", "hourly", "overdue"])
    c.add_argument("--log", required=True, help="folder of the batch log")

    args = parser.parse_args(argv)
    spark = build_session()
    if args.job == "match-load":
        from keyjoin.plans.loads import run_join_job
        from keyjoin.sources.tables import register_tables

        if args.tables:
            import os

            names = [f[: -len(".parquet")] for f in os.listdir(args.tables) if f.endswith(".parquet")]
            register_tables(spark, args.tables, names)
        run_join_job(
            spark, args.left_sql, args.right_sql, args.keys, args.columns, args.target,
            order_by=args.order_by, how=args.how, key_mode=args.key_mode,
        )
        return 0
    if args.job == "compact":
        from keyjoin.streaming import overdue, topic

        compact = {
            "deliveries": topic.compact_delivery_counts,
            "latest": topic.compact_latest_per_trip,
            "hourly": topic.compact_hourly_station_counts,
            "overdue": overdue.compact_overdue,
        }[args.kind]
        upto = compact(spark, args.log)
        print("nothing new to compact" if upto is None else f"compacted up to batch {upto}")
        return 0
    jobs = _ready_made()
    if args.name not in jobs:
        parser.error(f"unknown job {args.name!r}; known: {', '.join(sorted(jobs))}")
    jobs[args.name](spark, args.tables).write.mode("errorifexists").parquet(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
