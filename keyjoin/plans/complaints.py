"""Complaint jobs over ``complaints`` (one row per complaint) and ``complaint_status``.

A complaint's current status is its status row with the greatest
``status_change_date`` (null lowest); ties go to the greatest status, then
changed_by, then note, in binary text order, nulls lowest. Status text is used
as stored unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyjoin.functions.days import utc_day, utc_midnight, utc_week
from keyjoin.operators.cogroup import cogroup
from keyjoin.operators.components import component_roots
from keyjoin.operators.sequence import consecutive_pairs
from keyjoin.operators.survivor import one_per_key
from keyjoin.plans.common import TRIP_KEY
from keyjoin.sources.tables import read_table

STATUS_COLUMNS = ("unique_key", "status", "status_change_date", "changed_by", "note")
STATUS_ORDER = ("status_change_date", "status", "changed_by", "note")


def complaints(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``complaints`` table: one row per complaint."""
    return read_table(spark, base_dir, "complaints")


def status_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``complaint_status`` table: status changes of complaints."""
    return read_table(spark, base_dir, "complaint_status")


def current_status(status: DataFrame) -> DataFrame:
    """The latest whole status row of every complaint key in ``status``."""
    return one_per_key(status, ["unique_key"], STATUS_COLUMNS, STATUS_ORDER, key_mode="raw")


def complaint_current_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current status of every complaint key that has status changes."""
    return current_status(status_rows(spark, base_dir))


def complaint_without_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints with no status row at all."""
    c = complaints(spark, base_dir).select("unique_key", "created_date", "complaint_type")
    return c.join(status_rows(spark, base_dir).select("unique_key").distinct(), "unique_key", "left_anti")


def status_orphans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Status keys with no complaint: row count and latest change per missing key."""
    per_key = status_rows(spark, base_dir).groupBy("unique_key").agg(
        F.count(F.lit(1)).alias("n_rows"), F.max("status_change_date").alias("last_change")
    )
    return per_key.join(complaints(spark, base_dir).select("unique_key"), "unique_key", "left_anti")


def complaint_status_full_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complaint key of either table, with its type and current status where present."""
    c = complaints(spark, base_dir).select("unique_key", F.struct("complaint_type").alias("_c"))
    s = current_status(status_rows(spark, base_dir)).select("unique_key", F.struct("status", "status_change_date").alias("_s"))
    return c.join(s, "unique_key", "full").select(
        "unique_key",
        F.col("_c").isNotNull().alias("has_complaint"),
        F.col("_s").isNotNull().alias("has_status"),
        F.col("_c.complaint_type").alias("complaint_type"),
        F.col("_s.status").alias("status"),
        F.col("_s.status_change_date").alias("status_change_date"),
    )


def complaint_status_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complaint key with its type and its whole status history, sorted by time."""
    g = cogroup(
        {"c": complaints(spark, base_dir), "s": status_rows(spark, base_dir)},
        ["unique_key"],
        {"c": ["complaint_type"], "s": ["status_change_date", "status"]},
        key_mode="raw",
    )
    return g.select(
        "unique_key",
        F.get("c_rows", 0).getField("complaint_type").alias("complaint_type"),
        F.col("s_rows").alias("history"),
    )


def complaint_status_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consecutive pairs of distinct dated status changes of each complaint, in time order.

    Pairs come from ``consecutive_pairs``, which never sorts one complaint's
    whole history in a single task.
    """
    steps = (
        status_rows(spark, base_dir)
        .where(F.col("status_change_date").isNotNull())
        .select("unique_key", "status_change_date", "status")
        .distinct()
    )
    pairs = consecutive_pairs(
        steps,
        "unique_key",
        [F.col("status_change_date").asc(), F.col("status").asc_nulls_first()],
        ["status_change_date", "status"],
    )
    return pairs.select(
        "unique_key",
        "seq",
        F.col("cur.status").alias("from_status"),
        F.col("cur.status_change_date").alias("from_time"),
        F.col("nxt.status").alias("to_status"),
        F.col("nxt.status_change_date").alias("to_time"),
    )


def _hours_between(start: str, end: str):
    return (F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))) / F.lit(3_600_000_000.0)


def complaint_time_to_close(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours from each complaint's creation to its first closing status change."""
    closed = F.lower(F.btrim(F.col("status"), F.lit(" "))) == F.lit("closed")
    first = (
        status_rows(spark, base_dir)
        .where(closed & F.col("status_change_date").isNotNull())
        .groupBy("unique_key")
        .agg(F.min("status_change_date").alias("first_closed_at"))
    )
    return (
        complaints(spark, base_dir)
        .select("unique_key", "created_date")
        .join(first, "unique_key")
        .select("unique_key", "created_date", "first_closed_at", _hours_between("created_date", "first_closed_at").alias("hours_to_close"))
    )


def complaint_status_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The status history without verbatim repeated rows."""
    return status_rows(spark, base_dir).select(*STATUS_COLUMNS).distinct()


def complaint_duplicate_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every complaint mapped to the smallest id of its duplicate group, with the group size.

    Duplicate markers are undirected edges between existing complaints; chains
    and cycles are resolved by connected components.
    """
    c = complaints(spark, base_dir).select("unique_key", "duplicate_of")
    ids = c.select(F.col("unique_key").alias("dst"))
    edges = c.where(F.col("duplicate_of").isNotNull()).select(F.col("unique_key").alias("src"), F.col("duplicate_of").alias("dst"))
    edges = edges.join(ids, "dst", "left_semi")
    roots = component_roots(edges)
    mapped = c.select("unique_key").join(roots.withColumnRenamed("node", "unique_key"), "unique_key", "left").select(
        "unique_key", F.coalesce("root", "unique_key").alias("root_key")
    )
    sizes = mapped.groupBy("root_key").agg(F.count(F.lit(1)).alias("group_size"))
    return mapped.join(sizes, "root_key").select("unique_key", "root_key", "group_size")


def latest_status_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each complaint with a status row, joined to its current status."""
    s = current_status(status_rows(spark, base_dir)).select("unique_key", "status", "status_change_date")
    c = complaints(spark, base_dir).select("unique_key", "complaint_type", "complaint_description")
    return c.join(s, "unique_key").select("unique_key", "complaint_type", "complaint_description", "status", "status_change_date")


def _trimmed(c: str):
    """Text without surrounding white space of any kind."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def predict_types(complaints: DataFrame, summaries: DataFrame) -> DataFrame:
    """``unique_key, predicted_type`` for every complaint whose type is null or blank.

    Types are learnt from descriptions and summaries of all other complaints, and
    compared in lower case without surrounding white space. Either text can be
    missing. Without any known type there is nothing to predict, and no row.
    """
    from keyjoin.operators.text_model import fit_text_classifier, predict_text_class

    one_each = summaries.groupBy("unique_key").agg(F.max("summary").alias("summary"))
    texts = complaints.join(one_each, "unique_key", "left").select(
        "unique_key",
        F.coalesce(F.lower(_trimmed("complaint_type")), F.lit("")).alias("_type"),
        F.concat_ws(" ", "complaint_description", "summary").alias("_text"),
    )
    known, missing = texts.where(F.col("_type") != ""), texts.where(F.col("_type") == "")
    types = [r[0] for r in known.select("_type").distinct().limit(2).collect()]
    if len(types) < 2:
        only = F.lit(types[0] if types else None).cast("string").alias("predicted_type")
        return missing.where(F.lit(bool(types))).select("unique_key", only)
    predicted = predict_text_class(fit_text_classifier(known, "_text", "_type"), missing, ["unique_key"])
    return predicted.select("unique_key", F.col("predicted").alias("predicted_type"))


def complaint_type_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """The type that each untyped complaint most likely has, learnt from the texts of typed ones."""
    return predict_types(complaints(spark, base_dir), read_table(spark, base_dir, "complaint_summaries"))


def _status_is(name: str):
    return F.lower(F.btrim(F.col("status"), F.lit(" "))) == F.lit(name)


def complaint_reopen_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per complaint type and channel: closed complaints and how many were reopened afterwards.

    Types and channels are compared without case or surrounding blanks. A
    complaint counts as closed when it has a dated closing status, and as
    reopened when a dated 'Reopened' status follows its first closing.
    """
    from keyjoin.operators.text_model import canonical_label

    s = status_rows(spark, base_dir).where(F.col("status_change_date").isNotNull())
    per_key = s.groupBy("unique_key").agg(
        F.min(F.when(_status_is("closed"), F.col("status_change_date"))).alias("first_closed"),
        F.max(F.when(_status_is("reopened"), F.col("status_change_date"))).alias("last_reopened"),
    ).where(F.col("first_closed").isNotNull())
    c = complaints(spark, base_dir).select(
        "unique_key",
        canonical_label("complaint_type").alias("complaint_type"),
        F.lower(F.btrim(F.col("channel"))).alias("channel"),
    )
    reopened = F.col("last_reopened") > F.col("first_closed")
    return (
        c.join(per_key, "unique_key")
        .groupBy("complaint_type", "channel")
        .agg(F.count(F.lit(1)).alias("n_closed"), F.count_if(reopened).alias("n_reopened"))
        .withColumn("reopen_rate", (F.col("n_reopened") / F.col("n_closed")).cast("double"))
    )


def complaint_station_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints per station and week, with the station's name and city and whether trips start there.

    Weeks start on Monday (UTC). ``known_station`` tells whether the station is
    in the station list; ``has_trips`` whether any trip row starts at it, so
    complaints about stations the trip system never uses stand out.
    """
    c = complaints(spark, base_dir).where(F.col("station_id").isNotNull())
    counts = c.groupBy(
        F.col("station_id"), utc_midnight(utc_week("created_date")).alias("week_start")
    ).agg(F.count(F.lit(1)).alias("n_complaints"))
    stations = read_table(spark, base_dir, "stations").select(
        "station_id", "station_name", "city", F.lit(True).alias("_known")
    )
    starts = (
        read_table(spark, base_dir, "shipping_trips")
        .select(F.col("start_station_id").alias("station_id"))
        .where(F.col("station_id").isNotNull())
        .distinct()
        .withColumn("_trips", F.lit(True))
    )
    return (
        counts.join(stations, "station_id", "left")
        .join(starts, "station_id", "left")
        .select(
            "station_id",
            "week_start",
            "n_complaints",
            "station_name",
            "city",
            F.coalesce("_known", F.lit(False)).alias("known_station"),
            F.coalesce("_trips", F.lit(False)).alias("has_trips"),
        )
    )


def complaint_channel_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per Monday-based UTC week: complaints by channel and each channel's share of the week.

    Channels compare without case or surrounding blanks; a missing channel is
    its own group. The share window runs over the already-aggregated rows, a
    handful of channels per week.
    """
    counts = (
        complaints(spark, base_dir)
        .groupBy(
            utc_midnight(utc_week("created_date")).alias("week_start"),
            F.lower(F.btrim(F.col("channel"))).alias("channel"),
        )
        .agg(F.count(F.lit(1)).alias("n_complaints"))
    )
    week = Window.partitionBy("week_start")
    return counts.withColumn("share", (F.col("n_complaints") / F.sum("n_complaints").over(week)).cast("double"))


def complaint_repeat_callers(spark: SparkSession, base_dir: str, days: int = 30) -> DataFrame:
    """Trips that keep generating complaints: those named by complaints at most ``days`` days apart.

    A complaint counts when another one of its trip key was created within
    ``days`` times 24 hours of it. The nearest other complaint is always a
    neighbour in time order, so only consecutive complaints are compared. Null
    shipper ids equal each other; complaints without a trip id name no trip.
    """
    named = complaints(spark, base_dir).where(F.col("trip_id").isNotNull())
    pairs = consecutive_pairs(
        named.select(F.struct(*TRIP_KEY).alias("trip"), "created_date", "unique_key"),
        "trip",
        [F.col("created_date").asc(), F.col("unique_key").asc()],
        ["created_date", "unique_key"],
    )
    apart = F.unix_micros("nxt.created_date") - F.unix_micros("cur.created_date")
    near = pairs.where(apart <= days * 86_400_000_000)
    return (
        near.select("trip", F.explode(F.array("cur", "nxt")).alias("one"))
        .distinct()
        .groupBy("trip")
        .agg(
            F.count(F.lit(1)).alias("n_complaints"),
            F.min("one.created_date").alias("first_created"),
            F.max("one.created_date").alias("last_created"),
        )
        .select("trip.*", "n_complaints", "first_created", "last_created")
    )


def complaint_backlog_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Complaints created on, and open at the end of, every UTC day the tables cover.

    A complaint's last status by the end of a day tells whether it is open: any
    status but 'closed' (case and white space ignored), or none yet. Each
    complaint is reduced to its last status of each day before its days are
    compared, and the running total goes over one row per day.
    """
    created = complaints(spark, base_dir).select("unique_key", utc_day("created_date").alias("created_day"))
    # White space of any kind, which a plain trim would leave.
    is_closed = F.lower(F.regexp_replace("status", r"(?U)^\s+|\s+$", "")) == "closed"
    changes = (
        status_rows(spark, base_dir)
        .where(F.col("status_change_date").isNotNull())
        .groupBy("unique_key", utc_day("status_change_date").alias("day"))
        .agg(F.max(F.struct("status_change_date", "status", is_closed.alias("closed"))).alias("last"))
        .join(created, "unique_key")
    )
    # What happened before a complaint was created takes effect on its first day.
    no_status = F.lit(None).cast(changes.schema["last"].dataType)
    states = (
        changes.select("unique_key", F.greatest("day", "created_day").alias("day"), "last")
        .unionByName(created.select("unique_key", F.col("created_day").alias("day"), no_status.alias("last")))
        .groupBy("unique_key", "day")
        .agg(F.max("last").alias("last"))
        .select("unique_key", "day", F.when(F.col("last.closed"), 0).otherwise(1).alias("open"))
    )
    before = F.lag("open", 1, 0).over(Window.partitionBy("unique_key").orderBy("day"))
    moved = states.select("day", (F.col("open") - before).alias("change")).groupBy("day").agg(F.sum("change").alias("change"))
    new = created.groupBy(F.col("created_day").alias("day")).agg(F.count(F.lit(1)).alias("n_created"))
    first = new.agg(F.min("day").alias("first"))
    last = moved.agg(F.max("day").alias("last"))
    days = first.join(last).select(F.explode(F.sequence("first", "last")).alias("day"))
    return (
        days.join(new, "day", "left")
        .join(moved, "day", "left")
        .select(
            "day",
            F.coalesce("n_created", F.lit(0).cast("long")).alias("n_created"),
            F.coalesce(F.sum("change").over(Window.orderBy("day")), F.lit(0).cast("long")).alias("n_open"),
        )
    )
