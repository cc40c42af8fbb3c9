"""An exactly-once batch log for ``foreachBatch`` outputs, on plain Parquet files.

Every micro-batch writes its rows once, to ``<path>/batch_id=<id>``. Spark
replays a batch after a failure with the same input; the replay finds the
batch's ``_SUCCESS`` marker and writes nothing, so the log neither loses nor
doubles rows. Readers fold the log by key (sum, max, distinct) to get the
current table; partial results of different batches merge associatively, so
the table does not depend on how the stream was cut into batches.

``compact_batch_log`` folds everything up to the newest committed batch into a
snapshot at ``<path>/_compacted/upto=<id>``; readers then read that snapshot
plus only the batches after it (partition pruning on ``batch_id``), so reading
cost stays proportional to the keys, not to the length of the log. Folders
starting with ``_`` are invisible to Spark's listing of the log itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _fs_path(spark: SparkSession, path: str):
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return fs.exists(p)


def _committed_ids(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Ids of the ``<prefix><id>`` folders under ``path`` that hold a ``_SUCCESS`` marker."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    ids = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix) and _exists(spark, f"{path}/{name}/_SUCCESS"):
            ids.append(int(name[len(prefix):]))
    return ids


def start_batch_log(
    stream: DataFrame,
    per_batch: Callable[[DataFrame], DataFrame],
    path: str,
    checkpoint: str,
    name: str | None = None,
) -> StreamingQuery:
    """Start a query that appends ``per_batch(batch)`` of every micro-batch to the log at ``path``.

    Runs until the input available at start is consumed (``availableNow``);
    the checkpoint lets a later start continue where this one stopped.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = f"{path}/batch_id={batch_id}"
        if _exists(batch.sparkSession, f"{out}/_SUCCESS"):
            return
        # A folder without the mark is what a run that was stopped while writing has left.
        per_batch(batch).write.mode("overwrite").parquet(out)

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        writer = writer.queryName(name)
    return writer.start()


def _log_rows(spark: SparkSession, path: str, schema: str, upto: int | None) -> DataFrame:
    """Snapshot plus committed batches, all with ids up to ``upto`` (no bound when None)."""
    batches = [i for i in _committed_ids(spark, path, "batch_id=") if upto is None or i <= upto]
    snapshots = [i for i in _committed_ids(spark, f"{path}/_compacted", "upto=") if upto is None or i <= upto]
    base_id = max(snapshots) if snapshots else -1
    parts = []
    if snapshots:
        parts.append(spark.read.schema(schema).parquet(f"{path}/_compacted/upto={base_id}"))
    wanted = [i for i in batches if i > base_id]
    if wanted:
        lo, hi = min(wanted), max(wanted)
        log = spark.read.schema(f"{schema}, batch_id long").parquet(path)
        parts.append(log.where(F.col("batch_id").between(lo, hi)).drop("batch_id"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for extra in parts[1:]:
        out = out.unionByName(extra)
    return out


def read_batch_log(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The log at ``path`` (``schema`` without ``batch_id``): newest snapshot plus later batches."""
    if not _exists(spark, path):
        return spark.createDataFrame([], schema)
    return _log_rows(spark, path, schema, None)


def compact_batch_log(
    spark: SparkSession, path: str, schema: str, fold: Callable[[DataFrame], DataFrame]
) -> int | None:
    """Fold the log up to its newest committed batch into a snapshot; returns that batch id.

    ``fold`` must merge log rows into log rows of the same schema (one per key),
    associatively, like the fold readers apply. Returns None when there is
    nothing new to compact. Older snapshots and batches are left in place;
    batches committed while compacting stay outside the snapshot.
    """
    committed = _committed_ids(spark, path, "batch_id=")
    if not committed:
        return None
    upto = max(committed)
    if upto in _committed_ids(spark, f"{path}/_compacted", "upto="):
        return None
    fold(_log_rows(spark, path, schema, upto)).write.mode("errorifexists").parquet(f"{path}/_compacted/upto={upto}")
    return upto
