"""Trip matching jobs over ``shipping_trips``, ``trip_manifests`` and ``trip_join_target``.

Trip keys are ``(trip_id, shipper_id)`` compared exactly as text, null equal to
null and the text ``'null'`` distinct from null, unless a job says otherwise.
A side's survivor for a key is its latest row (``loaded_at`` for trips,
``reported_at`` for manifests), ties going to the greatest station id, then
station name, nulls lowest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keyjoin.functions.days import utc_week
from keyjoin.functions.keys import KEY, normalized_part, text_key, tuple_key
from keyjoin.functions.render import bracketed, quoted_join
from keyjoin.operators.cogroup import cogroup, cogroup_apply, cogroup_counts
from keyjoin.operators.joins import keyed_join
from keyjoin.operators.project import tap
from keyjoin.operators.sketches import distinct_key_estimates, hash_sample, match_rate_estimate
from keyjoin.operators.survivor import distinct_keys, one_per_key, with_key
from keyjoin.plans.common import (
    MANIFEST_ORDER,
    STATION_COLUMNS,
    TRIP_COLUMNS,
    TRIP_KEY,
    TRIP_ORDER,
    manifests,
    target_rows,
    trips,
)
from keyjoin.sources.tables import read_table

# ---------------------------------------------------------------- keys and survivors


def trip_key_tuple(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row with its collision-free struct key."""
    t = trips(spark, base_dir)
    return t.select(tuple_key(*TRIP_KEY).alias(KEY), "trip_id", "shipper_id", "loaded_at")


def trip_key_concat(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row with the unescaped text key ``'<trip_id>#<shipper_id>'``."""
    t = trips(spark, base_dir)
    return t.select(text_key(*TRIP_KEY).alias(KEY), "trip_id", "shipper_id", "loaded_at")


def latest_trips(t: DataFrame) -> DataFrame:
    """One whole survivor row per trip key, with its ``loaded_at``."""
    return one_per_key(t, TRIP_KEY, [*TRIP_COLUMNS, "loaded_at"], TRIP_ORDER)


def trip_latest_per_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """De-duplicated trips: the latest loaded version of every trip key."""
    return latest_trips(trips(spark, base_dir))


def tapped_trips(spark: SparkSession, base_dir: str) -> tuple[DataFrame, Observation]:
    """All trip rows, projected to the four output columns, and their row and null counts.

    The counts are gathered in the same pass; ``.get`` returns them after the
    first action on the rows.
    """
    return tap(trips(spark, base_dir).select(*TRIP_COLUMNS), TRIP_COLUMNS, "trip_tap")


def trip_tap_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """The rows of ``tapped_trips``; query listeners receive the counts as the metrics ``trip_tap``."""
    return tapped_trips(spark, base_dir)[0]


# ---------------------------------------------------------------- keyed joins


def matched_trips(t: DataFrame, m: DataFrame) -> DataFrame:
    """One left survivor per key present on both sides; right payload is never read."""
    return keyed_join(t, m, TRIP_KEY, "matched", TRIP_COLUMNS, order_by=TRIP_ORDER)


def trip_matched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trips whose key also has a manifest: the rows a matched load writes."""
    return matched_trips(trips(spark, base_dir), manifests(spark, base_dir))


def trip_left_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip survivors whose key has no manifest."""
    return keyed_join(trips(spark, base_dir), manifests(spark, base_dir), TRIP_KEY, "left_only", TRIP_COLUMNS, order_by=TRIP_ORDER)


def trip_right_only(spark: SparkSession, base_dir: str) -> DataFrame:
    """Manifest survivors whose key has no trip."""
    return keyed_join(
        trips(spark, base_dir),
        manifests(spark, base_dir),
        TRIP_KEY,
        "right_only",
        TRIP_COLUMNS,
        right_order_by=MANIFEST_ORDER,
        order_by=TRIP_ORDER,
    )


def _station_join(spark: SparkSession, base_dir: str, how: str) -> DataFrame:
    joined = keyed_join(
        trips(spark, base_dir),
        manifests(spark, base_dir),
        TRIP_KEY,
        how,
        STATION_COLUMNS,
        order_by=TRIP_ORDER,
        right_order_by=MANIFEST_ORDER,
    )
    renames = {
        "left_start_station_id": "left_station_id",
        "left_start_station_name": "left_station_name",
        "right_start_station_id": "right_station_id",
        "right_start_station_name": "right_station_name",
    }
    return joined.withColumnsRenamed(renames)


def trip_left_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip key with its survivor station, plus the manifest survivor's where present."""
    return _station_join(spark, base_dir, "left")


def trip_right_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every manifest key with its survivor station, plus the trip survivor's where present."""
    return _station_join(spark, base_dir, "right")


def trip_full_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key of either side, with each side's survivor station where present."""
    return _station_join(spark, base_dir, "full")


def trip_two_sided(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys on both sides with the station columns of both survivors."""
    return _station_join(spark, base_dir, "inner")


def trip_match_text_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matching on the unescaped text key, collisions included.

    One trip row per text key present on both sides: the latest by ``loaded_at``,
    then the greatest trip id, shipper id, station id and station name.
    """
    order = ("loaded_at", *TRIP_COLUMNS)
    left = one_per_key(trips(spark, base_dir), TRIP_KEY, TRIP_COLUMNS, order, key_mode="concat", keep_key=True)
    right = distinct_keys(manifests(spark, base_dir), TRIP_KEY, "concat")
    return left.join(right, KEY, "left_semi").select(KEY, *TRIP_COLUMNS)


# ---------------------------------------------------------------- co-groups


def trip_cogroup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every key of either side with all station values of each side, sorted."""
    return cogroup(
        {"left": trips(spark, base_dir), "right": manifests(spark, base_dir)}, TRIP_KEY, STATION_COLUMNS
    )


def trip_cogroup_three(spark: SparkSession, base_dir: str) -> DataFrame:
    """Row counts per key in trips, manifests and the load target; one shuffle for all three."""
    return cogroup_counts(
        {
            "trips": trips(spark, base_dir),
            "manifests": manifests(spark, base_dir),
            "target": target_rows(spark, base_dir),
        },
        TRIP_KEY,
    )


def count_station_pairs(left, right):
    """Per key: row counts, pair count and pairs agreeing on a non-null start station.

    Receives weighted rows (key, station, weight) of many keys at once and
    merges them in pandas; pairs are counted by multiplying weights, never listed.
    """
    import pandas as pd

    keys = list(TRIP_KEY)
    out_cols = [*keys, "n_left", "n_right", "n_pairs", "n_same_station"]
    if left.empty or right.empty:
        return pd.DataFrame(columns=out_cols)
    lw = left.groupby(keys, dropna=False, sort=False)["weight"].sum().rename("n_left").reset_index()
    rw = right.groupby(keys, dropna=False, sort=False)["weight"].sum().rename("n_right").reset_index()
    both = lw.merge(rw, on=keys, how="inner")
    same = left.dropna(subset=["start_station_id"]).merge(
        right.dropna(subset=["start_station_id"]), on=[*keys, "start_station_id"], suffixes=("_l", "_r")
    )
    same["p"] = same["weight_l"] * same["weight_r"]
    same = same.groupby(keys, dropna=False, sort=False)["p"].sum().rename("n_same_station").reset_index()
    out = both.merge(same, on=keys, how="left")
    out["n_same_station"] = out["n_same_station"].fillna(0).astype("int64")
    out["n_pairs"] = out["n_left"].astype("int64") * out["n_right"].astype("int64")
    return out[out_cols]


def trip_cogroup_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """A custom per-key merge over both sides: pair counts and station agreement.

    Runs ``count_station_pairs`` through ``cogroup_apply``; both sides are first
    reduced to distinct (key, station) rows with weights, so the hot key is
    handled without listing its pairs.
    """
    return cogroup_apply(
        trips(spark, base_dir),
        manifests(spark, base_dir),
        TRIP_KEY,
        ["start_station_id"],
        count_station_pairs,
        "trip_id string, shipper_id string, n_left long, n_right long, n_pairs long, n_same_station long",
    )


# ---------------------------------------------------------------- reconciliation reports


def trip_match_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matched, left-only and right-only key and row counts; always three rows."""
    counts = cogroup_counts({"left": trips(spark, base_dir), "right": manifests(spark, base_dir)}, TRIP_KEY)
    category = (
        F.when((F.col("n_left") > 0) & (F.col("n_right") > 0), "matched")
        .when(F.col("n_left") > 0, "left_only")
        .otherwise("right_only")
    )
    agg = counts.groupBy(category.alias("category")).agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum("n_left").alias("n_left_rows"),
        F.sum("n_right").alias("n_right_rows"),
    )
    cats = spark.createDataFrame([("matched",), ("left_only",), ("right_only",)], "category string")
    return cats.join(F.broadcast(agg), "category", "left").select(
        "category",
        F.coalesce("n_keys", F.lit(0)).cast("bigint").alias("n_keys"),
        F.coalesce("n_left_rows", F.lit(0)).cast("bigint").alias("n_left_rows"),
        F.coalesce("n_right_rows", F.lit(0)).cast("bigint").alias("n_right_rows"),
    )


def trip_payload_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station fields on which the trip and manifest survivors of a matched key disagree."""
    both = trip_two_sided(spark, base_dir)
    fields = F.array(
        *[
            F.struct(F.lit(f).alias("field"), F.col(f"left_{s}").alias("left_value"), F.col(f"right_{s}").alias("right_value"))
            for f, s in (("start_station_id", "station_id"), ("start_station_name", "station_name"))
        ]
    )
    return (
        both.select(*TRIP_KEY, F.explode(fields).alias("d"))
        .select(*TRIP_KEY, "d.*")
        .where(~F.equal_null(F.col("left_value"), F.col("right_value")))
    )


def trip_target_load_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dry run of a matched load: rows it would add to or remove from the target.

    Both contents are compared as multisets of the four trip columns.
    """
    new = trip_matched(spark, base_dir).groupBy(F.struct(*TRIP_COLUMNS).alias("r")).agg(F.count(F.lit(1)).alias("n_new"))
    old = (
        target_rows(spark, base_dir)
        .groupBy(F.struct(*[F.col(c) for c in TRIP_COLUMNS]).alias("r"))
        .agg(F.count(F.lit(1)).alias("n_old"))
    )
    d = new.join(old, "r", "full").select(
        "r", (F.coalesce("n_new", F.lit(0)) - F.coalesce("n_old", F.lit(0))).alias("delta")
    )
    return d.where(F.col("delta") != 0).select(
        F.when(F.col("delta") > 0, "added").otherwise("removed").alias("change"),
        *[F.col(f"r.{c}").alias(c) for c in TRIP_COLUMNS],
        F.abs("delta").cast("bigint").alias("n"),
    )


def trip_duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys loaded more than once, with row count, distinct versions and load span."""
    t = trips(spark, base_dir)
    whole = F.struct(*[F.col(c) for c in t.columns])
    return (
        with_key(t, TRIP_KEY)
        .groupBy(KEY)
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(whole).alias("n_versions"),
            F.min("loaded_at").alias("first_loaded_at"),
            F.max("loaded_at").alias("last_loaded_at"),
        )
        .where(F.col("n_rows") >= 2)
        .select(f"{KEY}.*", "n_rows", "n_versions", "first_loaded_at", "last_loaded_at")
    )


def trip_hot_keys(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` trip keys with the most rows, ranked (a top-k report)."""
    counts = trips(spark, base_dir).groupBy(*TRIP_KEY).agg(F.count(F.lit(1)).alias("n_rows"))
    order = [F.col("n_rows").desc(), F.col("trip_id").asc_nulls_first(), F.col("shipper_id").asc_nulls_first()]
    best = counts.orderBy(*order).limit(top)
    return best.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *TRIP_KEY, "n_rows"
    )


def trip_key_collisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text keys ``'<trip_id>#<shipper_id>'`` that stand for two or more distinct key pairs."""
    pairs = (
        trips(spark, base_dir)
        .select(*TRIP_KEY)
        .unionByName(manifests(spark, base_dir).select(*TRIP_KEY))
        .select(text_key(*TRIP_KEY).alias(KEY), tuple_key(*TRIP_KEY).alias("pair"))
        .distinct()
    )
    return (
        pairs.groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.array_sort(F.collect_list("pair")).alias("pairs"))
        .where(F.col("n_pairs") >= 2)
    )


def trip_normalized_match(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keys matched ignoring case and surrounding blanks; flags keys that also match exactly.

    Rows are counted per raw key on each side (partial aggregates), the two
    counts meet in one join on the raw key, and the result is folded by the
    normalised key, which the raw key determines: three shuffles in all.
    """
    t, m = trips(spark, base_dir), manifests(spark, base_dir)
    left = with_key(t, TRIP_KEY).groupBy(KEY).agg(F.count(F.lit(1)).alias("nl"))
    right = with_key(m, TRIP_KEY).groupBy(KEY).agg(F.count(F.lit(1)).alias("nr"))
    raw = left.join(right, KEY, "full").select(
        normalized_part(f"{KEY}.trip_id").alias("norm_trip_id"),
        normalized_part(f"{KEY}.shipper_id").alias("norm_shipper_id"),
        F.coalesce("nl", F.lit(0)).alias("nl"),
        F.coalesce("nr", F.lit(0)).alias("nr"),
    )
    folded = raw.groupBy("norm_trip_id", "norm_shipper_id").agg(
        F.sum("nl").alias("n_left_rows"),
        F.sum("nr").alias("n_right_rows"),
        F.bool_or((F.col("nl") > 0) & (F.col("nr") > 0)).alias("exact_match"),
    )
    return folded.where((F.col("n_left_rows") > 0) & (F.col("n_right_rows") > 0)).select(
        "norm_trip_id",
        "norm_shipper_id",
        F.col("n_left_rows").cast("bigint"),
        F.col("n_right_rows").cast("bigint"),
        "exact_match",
    )


def trip_exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trip rows that occur more than once verbatim, with their number of copies."""
    t = trips(spark, base_dir)
    return t.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)


def station_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Station ids seen under more than one start station name, with the reference name."""
    t = trips(spark, base_dir).where(F.col("start_station_id").isNotNull() & F.col("start_station_name").isNotNull())
    names = (
        t.groupBy("start_station_id", "start_station_name")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("start_station_name")).alias("names"),
            F.sum("n").alias("n_rows"),
        )
        .where(F.col("n_names") >= 2)
    )
    ref = read_table(spark, base_dir, "stations").select(
        F.col("station_id").alias("start_station_id"), F.col("station_name").alias("reference_name")
    )
    return names.join(ref, "start_station_id", "left").select(
        "start_station_id", "n_names", "names", F.col("n_rows").cast("bigint").alias("n_rows"), "reference_name"
    )


# ---------------------------------------------------------------- rendering


def trip_render_bracketed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row as a bracketed line, nulls printed (``line``) or skipped (``line_skip``)."""
    t = trips(spark, base_dir)
    return t.select(bracketed(TRIP_COLUMNS).alias("line"), bracketed(TRIP_COLUMNS, skip_nulls=True).alias("line_skip"))


def trip_render_quoted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every trip row as trimmed cells joined by ``","``, and as enclosed quoted CSV."""
    t = trips(spark, base_dir)
    return t.select(quoted_join(TRIP_COLUMNS).alias("line"), quoted_join(TRIP_COLUMNS, enclose=True).alias("line_enclosed"))


# ---------------------------------------------------------------- approximate and sampled


def trip_key_count_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch estimates of distinct trip keys: left, right and union."""
    return distinct_key_estimates(trips(spark, base_dir), manifests(spark, base_dir), TRIP_KEY)


def trip_match_rate_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated share of trip keys that also have a manifest."""
    return match_rate_estimate(trips(spark, base_dir), manifests(spark, base_dir), TRIP_KEY)


def shipper_heavy_hitters_approx(spark: SparkSession, base_dir: str, share: float = 0.01) -> DataFrame:
    """Shippers holding at least ``share`` of all trip rows, with their row counts.

    Counting per shipper is a partial aggregate, so the counts are exact at the
    cost of one small shuffle; the total comes from a scalar subquery.
    """
    t = trips(spark, base_dir)
    total = t.agg(F.count(F.lit(1))).scalar()
    counts = t.groupBy("shipper_id").agg(F.count(F.lit(1)).alias("est_rows"))
    return counts.where(F.col("est_rows") >= F.lit(share) * total)


def trip_review_sample(spark: SparkSession, base_dir: str, fraction: float = 0.01, seed: int = 20260101) -> DataFrame:
    """About ``fraction`` of de-duplicated trips, reproducible for a given seed.

    Whether a trip is drawn depends only on its key and the seed, so the draw
    is applied to the raw rows before de-duplication: the same sample, with
    only ``fraction`` of the rows reaching the shuffle.
    """
    return latest_trips(hash_sample(trips(spark, base_dir), TRIP_KEY, fraction, seed))


# ---------------------------------------------------------------- lookups


def complaint_trip_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """For complaints naming a trip: whether the trip exists and its current start station."""
    c = read_table(spark, base_dir, "complaints").where(F.col("trip_id").isNotNull())
    best = one_per_key(trips(spark, base_dir), TRIP_KEY, ["start_station_id"], TRIP_ORDER, keep_key=True)
    # Wrapped once more, the key gets a shuffle of its own, which lets the join split a trip with very many complaints.
    best = best.select(F.struct(KEY).alias("_k"), F.struct("start_station_id").alias("_t"))
    named = with_key(c.select("unique_key", *TRIP_KEY), TRIP_KEY).withColumn("_k", F.struct(KEY))
    return named.join(best, "_k", "left").select(
        "unique_key", *TRIP_KEY, F.col("_t").isNotNull().alias("trip_found"), F.col("_t.start_station_id").alias("start_station_id")
    )


def shipper_station_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per shipper: matched trip keys, and how many disagree with the manifest on the start station.

    Keys and survivors as in the matched jobs; station ids compare exactly,
    null equal to null. A high rate points at a shipper whose manifests are
    unreliable. Null shipper ids form their own group.
    """
    both = trip_two_sided(spark, base_dir)
    differs = ~F.equal_null(F.col("left_station_id"), F.col("right_station_id"))
    return both.groupBy("shipper_id").agg(
        F.count(F.lit(1)).alias("n_matched_keys"),
        F.count_if(differs).alias("n_station_mismatch"),
        (F.count_if(differs) / F.count(F.lit(1))).cast("double").alias("mismatch_rate"),
    )


def trip_manifest_weight_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per matched trip key: the trip's cargo weight against the weight declared on its manifests.

    ``cargo_kg`` comes from the trip survivor; ``declared_kg`` sums
    ``declared_kg`` over the key's distinct manifest lines (a line resent
    verbatim counts once; null when no line declares a weight); ``diff_kg`` is
    declared minus carried. Both sides are reduced per key before they meet.
    """
    lines = (
        manifests(spark, base_dir)
        .select(*TRIP_KEY, "manifest_id", "line_no", "declared_kg")
        .distinct()
        .transform(lambda df: with_key(df, TRIP_KEY))
        .groupBy(KEY)
        .agg(F.count(F.lit(1)).alias("n_lines"), F.sum("declared_kg").alias("declared_kg"))
    )
    carried = one_per_key(trips(spark, base_dir), TRIP_KEY, ["cargo_kg"], TRIP_ORDER, keep_key=True)
    return carried.join(lines, KEY).select(
        f"{KEY}.trip_id",
        f"{KEY}.shipper_id",
        "cargo_kg",
        "declared_kg",
        "n_lines",
        (F.col("declared_kg") - F.col("cargo_kg")).alias("diff_kg"),
    )


def trip_load_latency(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per shipper: how long after a trip's start its rows were loaded, in hours.

    ``p50_hours``, ``p90_hours`` and ``p99_hours`` are approximate percentiles
    (rank error about 1/``accuracy`` of the shipper's rows) and ``max_hours`` is
    exact; negative values are rows loaded before the trip started. The
    percentile sketches merge map-side, so the hot shipper costs one sketch per
    task in the shuffle. Used to size the look-back of incremental loads.
    """
    t = trips(spark, base_dir).where(F.col("start_time").isNotNull() & F.col("loaded_at").isNotNull())
    hours = (F.unix_micros("loaded_at") - F.unix_micros("start_time")) / F.lit(3_600_000_000.0)
    q = F.percentile_approx(hours, [0.5, 0.9, 0.99], accuracy)
    return (
        t.groupBy("shipper_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q"), F.max(hours).alias("max_hours"))
        .select(
            "shipper_id",
            "n_rows",
            F.col("_q")[0].alias("p50_hours"),
            F.col("_q")[1].alias("p90_hours"),
            F.col("_q")[2].alias("p99_hours"),
            "max_hours",
        )
    )


def trip_late_load_share(spark: SparkSession, base_dir: str, days: int = 7) -> DataFrame:
    """Per shipper and week of the trip's start: the share of trip rows loaded over ``days`` days after it.

    A row is late when ``loaded_at`` lies more than ``days`` times 24 hours after
    ``start_time``. Weeks start on Monday (UTC). Every row counts, repeated and
    corrected ones included; null shipper ids form their own group.
    """
    late = F.unix_micros("loaded_at") - F.unix_micros("start_time") > days * 86_400_000_000
    return (
        trips(spark, base_dir)
        .groupBy("shipper_id", utc_week("start_time").alias("week_start"))
        .agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(late).alias("n_late"))
        .withColumn("late_share", (F.col("n_late") / F.col("n_rows")).cast("double"))
    )
