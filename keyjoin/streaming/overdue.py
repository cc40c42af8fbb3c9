"""Watch the event stream for trips that started but did not end in time.

A start is overdue when its trip key has no end from the start's own time to
``HOURS`` later. Events come in any order, so a late end can take back an earlier
finding: findings are computed from a log, never stored as final.

Time is cut into spans of ``HOURS``. For a start, any end later in its own span is
in time, and of the next span only the first end matters. So the log needs just the
first and last end of each key and span, besides the starts themselves. Both fold by
minimum and maximum: no key is sorted, and a key with very many events costs one row
a span and batch for its ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY, tuple_key
from keyjoin.streaming.batch_log import compact_batch_log, read_batch_log, start_batch_log

HOURS = 24
SPAN = HOURS * 3_600_000_000
OVERDUE_LOG_SCHEMA = (
    "join_key struct<trip_id: string, shipper_id: string>, span bigint, "
    "start struct<message_id: string, start_station_id: string, started_at: timestamp>, "
    "first_end timestamp, last_end timestamp, latest timestamp"
)
_GROUP = (KEY, "span", "start")


def _partials(batch: DataFrame) -> DataFrame:
    """One row a start, and one for all other events of a key and span; ``latest`` is their greatest time."""
    ended = F.when(F.col("event_type") == "trip_ended", F.col("event_time"))
    start = F.struct("message_id", "start_station_id", F.col("event_time").alias("started_at"))
    return (
        batch.where(F.col("event_time").isNotNull())
        .withColumn(KEY, tuple_key("trip_id", "shipper_id"))
        .withColumn("span", F.floor(F.unix_micros("event_time") / SPAN))
        .withColumn("start", F.when(F.col("event_type") == "trip_started", start))
        .groupBy(*_GROUP)
        .agg(F.min(ended).alias("first_end"), F.max(ended).alias("last_end"), F.max("event_time").alias("latest"))
    )


def _fold(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_GROUP).agg(
        F.min("first_end").alias("first_end"), F.max("last_end").alias("last_end"), F.max("latest").alias("latest")
    )


def _open_starts(rows: DataFrame) -> DataFrame:
    """The folded rows of starts without an end in time."""
    ends = rows.where(F.col("last_end").isNotNull())
    # An end counts for the starts of its own span and for those of the span before.
    reach = (
        ends.select(KEY, "span", "last_end", F.lit(None).cast("timestamp").alias("next_end"))
        .unionByName(
            ends.select(KEY, (F.col("span") - 1).alias("span"), F.lit(None).cast("timestamp").alias("last_end"), F.col("first_end").alias("next_end"))
        )
        .groupBy(F.struct(KEY, "span").alias("_at"))
        .agg(F.max("last_end").alias("_last_end"), F.min("next_end").alias("_next_end"))
        .select(F.col(f"_at.{KEY}").alias(KEY), F.col("_at.span").alias("span"), "_last_end", "_next_end")
    )
    started = F.col("start.started_at")
    in_time = (F.col("_last_end") >= started) | (F.unix_micros("_next_end") - F.unix_micros(started) <= SPAN)
    starts = _fold(rows.where(F.col("start").isNotNull()))
    return starts.join(reach, [KEY, "span"], "left").where(~F.coalesce(in_time, F.lit(False))).select(rows.columns)


def run_overdue(events: DataFrame, log_path: str, checkpoint: str) -> None:
    """Log each batch's starts, and the first and last end of every key and span."""
    start_batch_log(events, _partials, log_path, checkpoint).awaitTermination()


def compact_overdue(spark: SparkSession, log_path: str) -> int | None:
    """Fold the log into a snapshot; starts that ended in time leave it, since no later event can change that."""

    def fold(rows: DataFrame) -> DataFrame:
        others = rows.where(F.col("start").isNull())
        return _fold(others).unionByName(_open_starts(rows))

    return compact_batch_log(spark, log_path, OVERDUE_LOG_SCHEMA, fold)


def overdue_starts(spark: SparkSession, log_path: str) -> DataFrame:
    """Every start known to be overdue by the latest event time in the log."""
    rows = read_batch_log(spark, log_path, OVERDUE_LOG_SCHEMA)
    latest = rows.agg(F.max(F.unix_micros("latest"))).first()[0]
    due = F.unix_micros("start.started_at") <= (latest or 0) - SPAN
    return _open_starts(rows).where(due).select(
        "start.message_id", f"{KEY}.trip_id", f"{KEY}.shipper_id", "start.start_station_id", "start.started_at"
    )
