"""Deal rows to shards on a consistent-hash ring with bounded loads.

Every shard stands at many points of a ring, and a row belongs to the first
point clockwise of its key's hash. A shard takes no more than its share of the
rows; what overflows continues clockwise to the next shard with room. The shares
differ by one row at most and add up to all rows, so balance is exact, and rows
leave their own shard only where it is full.

Which rows overflow is settled on counts per arc of the ring, a table whose size
depends on the number of shards alone. Each row then finds its place from its
number within its arc, so neither a large shard nor a much repeated key meets in
one task.

Defined cases: a null key hashes like any other. Rows with equal keys start at
the same arc and may overflow to different shards. A null text has no bytes. An
empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyjoin.llm.storage import number_within, stored
from keyjoin.sources.tables import read_table

POSITIONS = 1 << 16
POINTS = 100


def _ring(spark: SparkSession, shards: int) -> DataFrame:
    """``position, arc, home``: for each position the next point clockwise and its shard; 65,536 rows."""
    point = F.struct(F.pmod(F.xxhash64(F.lit("point"), "id"), F.lit(POSITIONS)).alias("position"))
    points = (
        spark.range(shards * POINTS)
        .select(point["position"].alias("position"), F.pmod("id", F.lit(shards)).cast("int").alias("home"))
        .groupBy("position")
        .agg(F.min(F.struct(F.col("position").alias("arc"), "home")).alias("point"))
    )
    # Walking backwards, the next point clockwise is the last one seen.
    backwards = Window.orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, 0)
    around = Window.orderBy(F.desc("position")).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    following = F.coalesce(F.last("point", True).over(backwards), F.last("point", True).over(around))
    every = spark.range(0, POSITIONS, 1, 1).withColumnRenamed("id", "position")
    return every.join(points, "position", "left").select("position", following.alias("point")).select("position", "point.*")


def _places(arcs: DataFrame, shards: int) -> DataFrame:
    """Where the rows of each arc go: ``arc, low, high, shard, slot`` for the rows numbered ``low`` to ``high - 1``.

    ``arcs`` has ``arc, home, n``. The rows that stay are settled first. The
    overflow is then passed around the ring twice, in order, each shard taking
    what it still has room for.
    """
    total = arcs.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()["n"]
    share = F.lit(total // shards) + (F.col("home") < total % shards).cast("long")
    earlier = Window.partitionBy("home").orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    before = F.least(F.coalesce(F.sum("n").over(earlier), F.lit(0)), share)
    settled = arcs.withColumn("slot", before).withColumn("stay", F.least("n", share - F.col("slot")))
    over_before = Window.orderBy("arc").rowsBetween(Window.unboundedPreceding, -1)
    settled = settled.withColumn("over", F.col("n") - F.col("stay")).withColumn(
        "over_from", F.coalesce(F.sum("over").over(over_before), F.lit(0))
    )

    # One row holds the ring: the arcs with their overflow, and each shard's room.
    shares = arcs.sparkSession.range(shards).select(F.col("id").cast("int").alias("home"))
    room = (
        shares.join(settled.groupBy("home").agg(F.sum("stay").alias("held")), "home", "left")
        .withColumn("held", F.coalesce("held", F.lit(0)))
        .agg(
            F.sort_array(F.collect_list(F.struct("home", "held", (share - F.col("held")).alias("room")))).alias("all_shards")
        )
        .withColumn("ring", F.lit(0))
    )
    lap = settled.agg(F.sort_array(F.collect_list(F.struct("arc", "home", "over"))).alias("lap")).withColumn("ring", F.lit(0))
    # Shards whose points were all passed over by keys still take overflow, so every shard follows the two laps.
    stops = F.concat(
        "lap",
        F.transform("lap", lambda x: x.withField("over", F.lit(0).cast("long"))),
        F.transform("all_shards", lambda x: F.struct(F.lit(0).cast("long").alias("arc"), x["home"].alias("home"), F.lit(0).cast("long").alias("over"))),
    )
    start = F.struct(
        F.lit(0).cast("long").alias("seen"),
        F.lit(0).cast("long").alias("placed"),
        F.transform("all_shards", lambda x: x["room"]).alias("room"),
        F.expr("cast(array() as array<struct<low: bigint, n: bigint, shard: int>>)").alias("runs"),
    )

    def stop(s, x):
        seen = s["seen"] + x["over"]
        takes = F.least(seen - s["placed"], F.get(s["room"], x["home"]))
        run = F.struct(s["placed"].alias("low"), takes.alias("n"), x["home"].alias("shard"))
        return F.when(takes <= 0, F.struct(seen.alias("seen"), s["placed"].alias("placed"), s["room"].alias("room"), s["runs"].alias("runs"))).otherwise(
            F.struct(
                seen.alias("seen"),
                (s["placed"] + takes).alias("placed"),
                F.transform(s["room"], lambda r, i: F.when(i == x["home"], r - takes).otherwise(r)).alias("room"),
                F.concat(s["runs"], F.array(run)).alias("runs"),
            )
        )

    runs = (
        lap.join(room, "ring")
        .select("all_shards", F.explode(F.aggregate(stops, start, stop, lambda s: s["runs"])).alias("run"))
        .select("run.*", F.get("all_shards", F.col("run.shard"))["held"].alias("held"))
    )
    of_shard = Window.partitionBy("shard").orderBy("low").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("slot", F.col("held") + F.coalesce(F.sum("n").over(of_shard), F.lit(0)))

    # Both the arcs and the runs cut the overflow into intervals; their common refinement says where each arc's part goes.
    cuts = (
        settled.where("over > 0")
        .select(F.col("over_from").alias("at"), F.struct("arc", "over_from", "stay").alias("source"), F.lit(None).alias("target"))
        .unionByName(
            runs.select(F.col("low").alias("at"), F.lit(None).alias("source"), F.struct("shard", "low", "slot").alias("target"))
        )
        .groupBy("at")
        .agg(F.max("source").alias("source"), F.max("target").alias("target"))
    )
    upto = Window.orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    overflow = cuts.select(
        "at",
        F.lead("at").over(Window.orderBy("at")).alias("end"),
        F.last("source", True).over(upto).alias("source"),
        F.last("target", True).over(upto).alias("target"),
    )
    low = F.col("source.stay") + F.col("at") - F.col("source.over_from")
    return (
        settled.where("stay > 0")
        .select("arc", F.lit(0).cast("long").alias("low"), F.col("stay").alias("high"), F.col("home").alias("shard"), "slot")
        .unionByName(
            overflow.select(
                F.col("source.arc").alias("arc"),
                low.alias("low"),
                F.coalesce(low + F.col("end") - F.col("at"), F.lit(1 << 62)).alias("high"),
                F.col("target.shard").alias("shard"),
                (F.col("target.slot") + F.col("at") - F.col("target.low")).alias("slot"),
            )
        )
    )


def shard_rows(df: DataFrame, key: str, shards: int) -> DataFrame:
    """``df`` with ``shard`` (0 to ``shards - 1``) and ``slot``, gapless from 0 within its shard.

    ``df`` is written once to the shared folder; keep large columns out and join
    them back where they are needed. Its own columns ``shard`` and ``slot``, if it
    has any, give way to the new ones.
    """
    if shards < 1:
        raise ValueError("shards must be 1 or more")
    position = F.pmod(F.xxhash64(key), F.lit(POSITIONS))
    # 65,536 rows of the ring, whatever the data.
    placed = df.withColumn("_position", position).join(
        F.broadcast(_ring(df.sparkSession, shards).toDF("_position", "_arc", "_home")), "_position"
    )
    table = stored(placed.drop("_position"), "ring", numbered=True)
    arcs = stored(
        table.groupBy(F.col("_arc").alias("arc"), F.col("_home").alias("home")).agg(F.count(F.lit(1)).alias("n")), "arcs"
    )
    places = _places(arcs, shards).select(F.struct("*").alias("_place"))
    numbered = number_within(table, ["_arc"], [key], "_number")
    here = (F.col("_arc") == F.col("_place.arc")) & F.col("_number").between(F.col("_place.low"), F.col("_place.high") - 1)
    # At most three rows for each of the ring's points.
    return (
        numbered.join(F.broadcast(places), here)
        .select(
            *[c for c in df.columns if c.lower() not in ("shard", "slot")],
            "_place.shard",
            (F.col("_place.slot") + F.col("_number") - F.col("_place.low")).alias("slot"),
        )
    )


def document_shards(spark, base_dir: str, shards: int = 40) -> DataFrame:
    """Every document's shard and slot; the shards' row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read_table(spark, base_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shard_rows(rows, "doc_id", shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
