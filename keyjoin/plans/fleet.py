"""Planning reports on trips: how many run at once, and the fastest ways between stations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyjoin.operators.survivor import one_per_key
from keyjoin.plans.common import TRIP_KEY, trips
from keyjoin.sinks.table import saved


def peak_overlap(intervals: DataFrame, partitions: int | None = None) -> DataFrame:
    """The most intervals of each ``owner`` under way at once, and when that was first so.

    ``intervals`` has ``owner``, ``begins`` and ``ends``, each ending after it begins; the
    end itself is outside. Returns ``owner, n, peak, peak_from, peak_to``; a null owner is
    an owner of its own.

    Beginnings and ends are summed per moment and cut into ranges of (owner, moment), so an
    owner with most of the intervals is counted by many tasks. Each range gives one row
    an owner, and these are added up in order.
    """
    spark = intervals.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    moments = intervals.selectExpr("owner", "stack(2, begins, 1, ends, -1) AS (at, step)")
    steps = moments.groupBy("owner", "at").agg(
        F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("begun")
    )
    pieces = steps.repartitionByRange(n, "owner", "at").withColumn("piece", F.spark_partition_id())
    # A moment at which as many end as begin changes nothing, so it ends no peak.
    changed = "CASE WHEN step <> 0 THEN at END"
    counted = pieces.selectExpr(
        "*",
        "sum(step) OVER (PARTITION BY piece, owner ORDER BY at ROWS UNBOUNDED PRECEDING) AS running",
        f"lead({changed}) IGNORE NULLS OVER (PARTITION BY piece, owner ORDER BY at) AS until",
    )
    highest = F.struct("running", (-F.unix_micros("at")).alias("early"), "at", "until")
    summed = counted.groupBy("owner", "piece").agg(
        F.sum("step").alias("step"), F.sum("begun").alias("begun"), F.max(highest).alias("top"), F.expr(f"min({changed})").alias("first")
    )
    placed = summed.selectExpr(
        "owner",
        "begun",
        "top",
        "coalesce(sum(step) OVER (PARTITION BY owner ORDER BY piece ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before",
        "lead(first) IGNORE NULLS OVER (PARTITION BY owner ORDER BY piece) AS next",
    )
    peak = F.struct(
        (F.col("before") + F.col("top.running")).alias("running"), "top.early", "top.at", F.coalesce("top.until", "next").alias("until")
    )
    return (
        placed.groupBy("owner")
        .agg(F.sum("begun").alias("n"), F.max(peak).alias("peak"))
        .select("owner", "n", F.col("peak.running").alias("peak"), F.col("peak.at").alias("peak_from"), F.col("peak.until").alias("peak_to"))
    )


def shipper_peak_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shipper, the most trips under way at the same time and the first period with that many."""
    times = ["start_time", "end_time"]
    latest = one_per_key(trips(spark, base_dir), TRIP_KEY, ["shipper_id", *times], ["loaded_at", *times])
    under_way = latest.where(F.col("end_time") > F.col("start_time"))
    peaks = peak_overlap(under_way.toDF("owner", "begins", "ends"))
    return peaks.toDF("shipper_id", "n_trips", "peak_trips", "peak_from", "peak_to")


# One leg's share of a cost that is compared as a whole: seconds first, then the number of legs.
LEG, SECOND = 1, 1 << 20


def fastest_routes(connections: DataFrame) -> DataFrame:
    """The fastest route between all ordered pairs of places, over any number of legs.

    ``connections`` has ``source``, ``target`` and ``seconds`` (at least 0), one row per
    direct connection. Returns ``source, target, seconds, legs``; among equally fast
    routes the one with the fewest legs counts.

    Each pass lengthens only the routes that the pass before has found or improved, and
    passes end when none improves. Routes are written out after each pass.
    """
    legs = saved(connections.select("source", "target", (F.col("seconds") * SECOND + LEG).alias("cost")), "connections")
    onward = legs.select(F.col("source").alias("change"), F.col("target").alias("end"), F.col("cost").alias("more"))
    routes = legs.withColumn("is_new", F.lit(True))
    while True:
        longer = (
            routes.where("is_new")
            .join(onward, F.col("target") == F.col("change"))
            .where("source <> end")
            .groupBy("source", F.col("end").alias("target"))
            .agg(F.min(F.col("cost") + F.col("more")).alias("found"))
        )
        better = F.coalesce(F.col("found") < F.col("cost"), F.col("cost").isNull())
        routes = saved(
            routes.drop("is_new").join(longer, ["source", "target"], "full").select(
                "source", "target", F.least("cost", "found").alias("cost"), better.alias("is_new")
            ),
            "routes",
        )
        if routes.where("is_new").isEmpty():
            return routes.select(
                "source", "target", F.expr(f"cost div {SECOND}").alias("seconds"), (F.col("cost") % SECOND).cast("int").alias("legs")
            )


def station_fastest_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fastest way between any two stations, by the median duration of the trips of each direct connection."""
    places, times = ["start_station_id", "end_station_id"], ["start_time", "end_time"]
    latest = one_per_key(trips(spark, base_dir), TRIP_KEY, [*places, *times], ["loaded_at", *times, *places])
    usable = latest.where((F.col("end_time") > F.col("start_time")) & (F.col("start_station_id") != F.col("end_station_id")))
    seconds = F.expr("(unix_micros(end_time) - unix_micros(start_time)) div 1000000")
    direct = saved(
        usable.select(F.col(places[0]).alias("source"), F.col(places[1]).alias("target"), seconds.alias("s"))
        .groupBy("source", "target")
        # The lower middle one of an even number.
        .agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY s)").cast("bigint").alias("seconds")),
        "direct",
    )
    known = direct.withColumnRenamed("seconds", "direct_seconds")
    return (
        fastest_routes(direct)
        .join(known, ["source", "target"], "left")
        .selectExpr(
            "source AS start_station_id", "target AS end_station_id", "seconds AS travel_seconds", "legs AS n_legs", "direct_seconds"
        )
    )
