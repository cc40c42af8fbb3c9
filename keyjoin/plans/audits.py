"""Audits of the trip feeds: what had been declared when a trip left, and what the join's inputs hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyjoin.functions.keys import KEY
from keyjoin.operators.survivor import with_key
from keyjoin.plans.common import TRIP_KEY, manifests, target_rows, trips


def trip_manifest_at_departure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every departure with the manifest line in force when the trip started.

    A departure is a distinct key and ``start_time``. The line in force is the one
    reported last up to then, ties going to the greatest ``manifest_id`` and
    ``line_no``; its columns are null when nothing had been reported.

    Departures and lines meet per key and day, so a trip with very many of both is
    spread over as many tasks as it has days. What earlier days left in force comes
    from one row per key and day.
    """
    line = F.struct("reported_at", "manifest_id", "line_no", "declared_kg")
    lines = with_key(manifests(spark, base_dir).where(F.col("reported_at").isNotNull()), TRIP_KEY).select(
        KEY, F.col("reported_at").alias("at"), line.alias("line")
    )
    departures = with_key(trips(spark, base_dir), TRIP_KEY).select(KEY, F.col("start_time").alias("at")).distinct()
    both = lines.unionByName(departures, allowMissingColumns=True).withColumn("day", F.struct(KEY, F.to_date("at").alias("date")))

    same_day = Window.partitionBy("day").orderBy("at")  # up to the current time, lines of that very moment included
    days_before = Window.partitionBy(f"day.{KEY}").orderBy("day.date").rowsBetween(Window.unboundedPreceding, -1)
    earlier = both.groupBy("day").agg(F.max("line").alias("line")).select("day", F.max("line").over(days_before).alias("earlier"))
    in_force = both.select("*", F.max("line").over(same_day).alias("latest")).where(F.col("line").isNull())
    return in_force.join(earlier, "day").select(
        f"{KEY}.*", F.col("at").alias("start_time"), F.coalesce("latest", "earlier").alias("found")
    ).select(*TRIP_KEY, "start_time", "found.manifest_id", "found.line_no", "found.reported_at", "found.declared_kg")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column of ``df``: its rows, nulls, distinct values and padded texts.

    A text is padded when it starts or ends with a space, tab, CR or LF; the count
    is null for columns of other types. An empty table gives counts of 0.

    Every value becomes a short row of its own, and equal ones are counted together,
    so a task never holds whole rows with the counts of all columns.
    """
    # One field for each type, so that values are compared as what they are.
    fields = {type_name: f"v{i}" for i, type_name in enumerate(dict.fromkeys(t for _, t in df.dtypes))}

    def cell(position: int, name: str, type_name: str) -> Column:
        typed = [(F.col(f"`{name}`") if t == type_name else F.lit(None).cast(t)).alias(f) for t, f in fields.items()]
        return F.struct(F.lit(position).alias("position"), *typed)

    cells = df.select(F.inline(F.array(*[cell(i, *column) for i, column in enumerate(df.dtypes)])))
    values = cells.groupBy("position", *fields.values()).agg(F.count(F.lit(1)).alias("n"))
    is_null = reduce(Column.__and__, [F.col(f).isNull() for f in fields.values()])
    text = F.col(fields["string"]) if "string" in fields else F.lit(None).cast("string")
    counted = values.groupBy("position").agg(
        F.sum("n").alias("n_rows"),
        F.sum(F.when(is_null, F.col("n"))).alias("n_nulls"),
        F.count_if(~is_null).alias("n_distinct"),
        F.sum(F.when(F.btrim(text, F.lit(" \t\r\n")) != text, F.col("n"))).alias("n_padded"),
    )

    def counts(position: int, name: str, type_name: str) -> Column:
        def found(count: str) -> Column:
            return F.coalesce(F.max(F.when(F.col("position") == position, F.col(count))), F.lit(0)).alias(count)

        return F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            found("n_rows"),
            found("n_nulls"),
            found("n_distinct"),
            found("n_padded") if type_name == "string" else F.lit(None).cast("long").alias("n_padded"),
        )

    columns = [counts(i, *column) for i, column in enumerate(df.dtypes)]
    return counted.agg(F.array(*columns).alias("columns")).select(F.inline("columns"))


def join_input_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the trip match job's two inputs and its target hold, column by column."""
    tables = {
        "shipping_trips": trips(spark, base_dir),
        "trip_manifests": manifests(spark, base_dir),
        "trip_join_target": target_rows(spark, base_dir),
    }
    return reduce(DataFrame.unionByName, [column_profile(df, name) for name, df in tables.items()])
