"""Loads into an existing catalog table.

``truncate_load`` replaces every row of a table that must already exist:

1. The target must exist; it is never created (``TableNotFound`` otherwise).
2. The result is aligned to the target by column name: target order, target
   types, null for target columns the result lacks; a result column the target
   lacks is an error.
3. The result is computed and written to a new folder. Any failure of the query
   or of the write happens here, while the target is untouched; it also lets a
   job read the very table it replaces.
4. The table is pointed at the new folder, one change in the catalog: readers
   and a failed run see either all old rows or all new ones. An empty result
   empties the table.

The new folder stands beside the old one. The old one stays: running queries may
still read it. ``truncate_load`` returns its path, so that whoever runs the
warehouse can remove it later.

A partitioned, bucketed or non-Parquet table can't be switched like this. Its rows
go to a staging folder under the session's shared checkpoint folder and are copied
from there by a static ``INSERT OVERWRITE``. The staging folder is recorded in the table property ``keyjoin.pending_load`` until the copy is done;
if the copy is interrupted (a lost driver), the next load of the table finishes
it first, so it ends up with either the old or the new rows, never a part.

``upsert`` and ``incremental_load`` compute the new table contents from the old
contents plus new rows and then replace the table through ``truncate_load``, so
reruns are idempotent and a failed run leaves the old contents in place.

``replace_partitions`` rewrites only some partitions. The new rows are staged and
recorded on the table before the first partition changes, so an interrupted copy is
finished by the next load, as above. A table made by ``create_bucketed`` is partitioned
by a hash of its key; ``upsert`` and ``incremental_load`` then read and rewrite only the
buckets that hold a key of the increment.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from keyjoin.functions.keys import KEY
from keyjoin.operators.project import project
from keyjoin.operators.survivor import one_per_key, with_key
from keyjoin.session import shared_dir


class TableNotFound(LookupError):
    """The load target does not exist; loads never create tables."""


def _remove_dir(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def align_to_table(df: DataFrame, table: str) -> DataFrame:
    """``df`` in the target's column order and types; missing columns null, unknown ones an error."""
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise TableNotFound(f"target table {table!r} does not exist")
    fields = spark.table(table).schema.fields
    known = {f.name.lower() for f in fields}
    unknown = [c for c in df.columns if c.lower() not in known]
    if unknown:
        raise ValueError(f"columns {unknown} are not in target {table!r}")
    return project(df, [f.name for f in fields], {f.name: f.dataType.simpleString() for f in fields})


PENDING_LOAD = "keyjoin.pending_load"
PENDING_PARTITIONS = "keyjoin.pending_partitions"
BUCKETS = "keyjoin.key_buckets"
BUCKET = "key_bucket"
# Stands between a table's first folder name and the id of the load that wrote a later one.
LOADED = "-load-"


def table_property(spark: SparkSession, table: str, key: str) -> str | None:
    """The value of a table property, or None."""
    for row in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if row[0] == key:
            return row[1]
    return None


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, so that all later steps see the same rows."""
    path = shared_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _copy_into(spark: SparkSession, staged: str, table: str, mode: str = "static") -> None:
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
    try:
        spark.read.parquet(staged).write.insertInto(table, overwrite=True)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    spark.catalog.refreshTable(table)


def partition_column(spark: SparkSession, table: str) -> str:
    """The one column that ``table`` is partitioned by."""
    found = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if len(found) != 1:
        raise ValueError(f"table {table!r} must have one partition column, not {found}")
    return found[0]


def _copy_partitions(spark: SparkSession, staged: str, table: str) -> None:
    column = partition_column(spark, table)
    _copy_into(spark, f"{staged}/rows", table, "dynamic")
    filled = spark.read.parquet(f"{staged}/rows").select(F.col(column).cast("string").alias("value"))
    # An overwrite leaves a partition without new rows as it is, so such partitions are dropped.
    emptied = spark.read.parquet(f"{staged}/values").join(filled.distinct(), "value", "left_anti").collect()
    if emptied:
        specs = ", ".join(f"PARTITION ({column} = '{r['value']}')" for r in emptied)
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {specs}")
    spark.catalog.refreshTable(table)


def replace_partitions(df: DataFrame, table: str, values: Sequence[str]) -> None:
    """Replace the partitions ``values`` (as text) of ``table`` by the rows of ``df``; all others stay as they are.

    ``df`` holds rows of these partitions only, and may be computed from ``table``.
    """
    spark = df.sparkSession
    finish_pending_load(spark, table)
    column = partition_column(spark, table)
    aligned = align_to_table(df, table)
    staging = shared_dir(spark, "staging")
    # One partition's rows go to few files, and a large partition is still written by several tasks.
    aligned.hint("rebalance", column).write.parquet(f"{staging}/rows")
    spark.createDataFrame([(v,) for v in values], "value string").write.parquet(f"{staging}/values")
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PENDING_PARTITIONS}' = '{staging}')")
    _copy_partitions(spark, staging, table)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_PARTITIONS}')")
    _remove_dir(spark, staging)


def create_bucketed(spark: SparkSession, table: str, ddl: str, buckets: int, location: str | None = None) -> None:
    """Create a keyed table whose increments rewrite only the hash buckets that they touch."""
    place = f"LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE {table} ({ddl}, {BUCKET} INT) USING parquet PARTITIONED BY ({BUCKET}) {place} "
        f"TBLPROPERTIES ('{BUCKETS}' = '{int(buckets)}')"
    )


def _replace_touched_buckets(fresh: DataFrame, table: str, buckets: int, keys: Sequence[str], merge) -> None:
    """Replace each bucket with a key of ``fresh`` by ``merge(its present rows, fresh)``."""
    spark = fresh.sparkSession
    fresh = saved(fresh, "increment")
    bucket = F.pmod(F.xxhash64(KEY), F.lit(buckets)).cast("int")
    touched = [r[0] for r in with_key(fresh, keys).select(bucket).distinct().collect()]
    if touched:
        present = spark.table(table).where(F.col(BUCKET).isin(touched)).drop(BUCKET)
        merged = with_key(merge(present, fresh), keys).withColumn(BUCKET, bucket).drop(KEY)
        replace_partitions(merged, table, [str(b) for b in touched])


def finish_pending_load(spark: SparkSession, table: str) -> bool:
    """Complete a load of ``table`` that was interrupted during its final copy.

    Returns True when a pending load was found and completed.
    """
    staged = table_property(spark, table, PENDING_PARTITIONS)
    if staged:
        _copy_partitions(spark, staged, table)
        spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_PARTITIONS}')")
        return True
    staged = table_property(spark, table, PENDING_LOAD)
    if not staged:
        return False
    _copy_into(spark, staged, table)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_LOAD}')")
    return True


def _switchable_location(spark: SparkSession, table: str) -> str | None:
    """The folder of a plain Parquet table; None if its rows can't be replaced by pointing it elsewhere."""
    if any(c.isPartition or c.isBucket for c in spark.catalog.listColumns(table)):
        return None
    about = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    return about.get("Location") if about.get("Provider", "").lower() == "parquet" else None


def _point_at(spark: SparkSession, table: str, folder: str) -> None:
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def _replace_by_copy(aligned: DataFrame, table: str) -> None:
    spark = aligned.sparkSession
    staging = shared_dir(spark, "staging")
    aligned.write.mode("errorifexists").parquet(staging)
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{PENDING_LOAD}' = '{staging}')")
    _copy_into(spark, staging, table)
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES IF EXISTS ('{PENDING_LOAD}')")
    _remove_dir(spark, staging)


def truncate_load(df: DataFrame, table: str) -> str | None:
    """Replace all rows of the existing table ``table`` with the rows of ``df``.

    Returns the folder that held the old rows when the table moved to a new one.
    """
    spark = df.sparkSession
    aligned = align_to_table(df, table)
    finish_pending_load(spark, table)
    old = _switchable_location(spark, table)
    if old is None:
        _replace_by_copy(aligned, table)
        return None
    _point_at(spark, table, _write_beside(aligned, old))
    return old


def _write_beside(rows: DataFrame, old: str) -> str:
    new = f"{old.rstrip('/').split(LOADED)[0]}{LOADED}{uuid.uuid4().hex[:12]}"
    rows.write.mode("errorifexists").parquet(new)
    return new


def replace_tables(contents: Mapping[str, DataFrame]) -> dict[str, str]:
    """Replace the rows of several plain Parquet tables; none changes before the new rows of all are written.

    The tables are then switched one after another, in the order given. Returns the
    folder of each table's old rows.
    """
    aligned = {table: align_to_table(df, table) for table, df in contents.items()}
    old = {table: _switchable_location(df.sparkSession, table) for table, df in contents.items()}
    fixed = [table for table, folder in old.items() if folder is None]
    if fixed:
        raise ValueError(f"tables {fixed} are partitioned, bucketed or not Parquet, so they can't be switched")
    new = {table: _write_beside(df, old[table]) for table, df in aligned.items()}
    for table, folder in new.items():
        _point_at(contents[table].sparkSession, table, folder)
    return old


def upsert(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str] = (),
) -> None:
    """Merge the survivors of ``source`` into ``table`` by key.

    Target rows whose key the source carries are all replaced by that key's
    single source survivor; other target rows stay, with their repeats and all
    their columns; new keys are inserted. Running it again with the same source changes nothing.
    """
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        raise TableNotFound(f"target table {table!r} does not exist")
    finish_pending_load(spark, table)

    def merge(present: DataFrame, best: DataFrame) -> DataFrame:
        kept = with_key(present, keys).join(with_key(best, keys).select(KEY), KEY, "left_anti")
        return kept.drop(KEY).unionByName(best, allowMissingColumns=True)

    best = one_per_key(source, keys, columns, order_by)
    buckets = table_property(spark, table, BUCKETS)
    if buckets:
        _replace_touched_buckets(best, table, int(buckets), keys, merge)
    else:
        truncate_load(merge(spark.table(table), best), table)


def _after_mark(current: DataFrame, mark_column: str):
    """Condition selecting rows after the table's high-water mark, as a literal comparison.

    The mark is fetched first (one value), so the comparison is against a
    constant that reaches the source scan: Parquet skips row groups and files
    whose ``mark_column`` statistics lie below it, and a source partitioned by
    load time is pruned. Timestamps travel as microseconds to stay exact.
    """
    if isinstance(current.schema[mark_column].dataType, TimestampType):
        micros = current.agg(F.max(F.unix_micros(mark_column))).first()[0]
        mark = None if micros is None else F.timestamp_micros(F.lit(micros))
    else:
        value = current.agg(F.max(mark_column)).first()[0]
        mark = None if value is None else F.lit(value)
    return F.lit(True) if mark is None else F.col(mark_column) > mark


def incremental_load(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
    mark_column: str,
) -> None:
    """Merge the rows of ``source`` newer than the table's high-water mark into the keyed table.

    The table holds one survivor per key, including ``mark_column``; its
    greatest ``mark_column`` is the high-water mark, so the mark is stored with
    the data and moves exactly when the data does. A run takes the source rows
    after the mark (all rows when the table is empty), merges them with the
    current survivors and replaces the table; other columns of the table keep
    their values in rows that no newer one replaces. A repeated run takes nothing new;
    a failed run leaves the old table and mark in place.
    """
    spark = source.sparkSession
    if not spark.catalog.tableExists(table):
        raise TableNotFound(f"target table {table!r} does not exist")
    finish_pending_load(spark, table)
    current = spark.table(table)
    fresh = source.select(*columns).where(_after_mark(current, mark_column))
    kept = [*columns, *(c for c in current.columns if c not in (*columns, BUCKET))]

    def merge(present: DataFrame, fresh: DataFrame) -> DataFrame:
        return one_per_key(present.unionByName(fresh, allowMissingColumns=True), keys, kept, order_by)

    buckets = table_property(spark, table, BUCKETS)
    if buckets:
        _replace_touched_buckets(fresh, table, int(buckets), keys, merge)
    else:
        truncate_load(merge(current, fresh), table)
