"""Near-duplicate embeddings: an epsilon grid order join on cosine similarity.

Vectors of length one whose cosine is at least ``c`` lie within
``sqrt(2 - 2c)`` of each other, and stay so when turned. The join uses this:

1. Equal vectors are one node. Nodes are turned to their principal directions,
   put into grid cells as wide as that distance along the leading ones, and
   sorted by cell. The sorted sequence is cut into blocks.
2. The sequence is joined with itself by intervals: from pairs of wide intervals
   to pairs of narrower ones, down to blocks. A pair whose bounding boxes lie too
   far apart is skipped, with all that is in it.
3. Each remaining pair of blocks is a piece of work. It goes on halving intervals
   in the same way, and compares what is left exactly, in double precision.

A piece returns the number of links of each node and one link that joins it to
its group, never the pairs. The order within a cell is by a digest, so a cell with
most vectors is spread over as many blocks as it fills.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite
components link with nothing, and neither do those of another length than most.
Each row is a vector of its own, also when rows are repeated. Among null ids and
others the least id that is not null names a component. An empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.near_duplicates import join_labels
from keyjoin.llm.storage import stored
from keyjoin.llm.vectors import column_of, common_size, is_finite, matrix, summed
from keyjoin.operators.components import component_roots
from keyjoin.sources.tables import read_table

LEAST_COSINE = 0.95
LEADING = 8
# A block has 2 ** BLOCK_BITS vectors; an interval of the sequence is split into FANOUT narrower ones.
BLOCK_BITS = 12
FANOUT = 16
LEAF = 512
# Boxes are of single-precision numbers; this much is granted for rounding.
SLACK = 1e-5


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row scaled to length one."""
    # The largest component goes first, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Piece:
    """Links within a block, or between two; ``rank`` orders the nodes for their labels."""

    def __init__(self, points: np.ndarray, lead: np.ndarray, copies: np.ndarray, rank: np.ndarray, least_cosine: float):
        self.points, self.lead, self.copies, self.rank = points, lead, copies, rank
        self.least, self.reach = least_cosine, 2 - 2 * least_cosine + SLACK
        self.links = np.zeros(len(points), np.int64)
        self.label = np.arange(len(points))

    def join(self, a: slice, b: slice) -> None:
        """Join two intervals of the sequence, or one with itself."""
        if a.start == a.stop or b.start == b.stop:
            return
        x, y = self.lead[a], self.lead[b]
        gap = np.maximum(np.maximum(x.min(axis=0) - y.max(axis=0), y.min(axis=0) - x.max(axis=0)), 0)
        if (gap**2).sum() > self.reach:
            return
        if max(a.stop - a.start, b.stop - b.start) <= LEAF:
            self._compare(a, b)
            return
        (a1, a2), (b1, b2) = (
            (slice(s.start, (s.start + s.stop) // 2), slice((s.start + s.stop) // 2, s.stop)) for s in (a, b)
        )
        for first, second in ((a1, b1), (a1, b2), (a2, b2)) if a == b else ((a1, b1), (a1, b2), (a2, b1), (a2, b2)):
            self.join(first, second)

    def _compare(self, a: slice, b: slice) -> None:
        linked = self.points[a] @ self.points[b].T >= self.least
        if a == b:
            np.fill_diagonal(linked, False)
        if not linked.any():
            return
        self.links[a] += linked @ self.copies[b]
        if a != b:
            self.links[b] += self.copies[a] @ linked
        x, y = np.nonzero(linked)
        join_labels(self.label, self.rank[x + a.start], self.rank[y + b.start])


def _principal(rows: DataFrame, size: int, leading: int) -> np.ndarray:
    """The directions along which vectors of length one extend most, as columns."""

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                points = unit(matrix(batch["embedding"]))
                total += points.T @ points
        yield pa.RecordBatch.from_pydict({"sums": [total.reshape(-1)]})

    sums = summed(rows.select("embedding").mapInArrow(multiply, "sums array<double>"), "sums", size * size)
    return np.linalg.eigh(sums.reshape(size, size))[1][:, ::-1][:, :leading]


def _sequence(nodes: DataFrame, directions: np.ndarray, least_cosine: float) -> DataFrame:
    """Nodes in grid order: ``node, embedding, copies, lead, block``."""
    width = math.sqrt(2 - 2 * least_cosine)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                lead = (unit(matrix(batch["embedding"])) @ directions).astype(np.float32)
                cell = np.floor(lead / width).astype(np.int32)
                columns = [*batch.columns, column_of(lead), column_of(cell)]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lead", "cell"])

    kind = nodes.schema["embedding"].dataType.simpleString()
    placed = nodes.select("node", "embedding", "copies").mapInArrow(
        place, f"node binary, embedding {kind}, copies long, lead array<float>, cell array<int>"
    )
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # The id holds the partition above its lowest 33 bits, and the place in it below.
    ordered = placed.repartitionByRange(parts, "cell", "node").sortWithinPartitions("cell", "node").drop("cell")
    ordered = stored(ordered.withColumn("row", F.monotonically_increasing_id()), "vector-sequence")
    part, place_in_part = F.shiftright("row", 33), F.col("row") % (1 << 33)
    sizes = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n")).orderBy("part").collect()
    before = np.cumsum([0, *[r["n"] for r in sizes]]).tolist()
    starts = nodes.sparkSession.createDataFrame([(r["part"], n) for r, n in zip(sizes, before)], "part long, start long")
    # One row for each partition, so it is small whatever the table's size.
    return (
        ordered.join(F.broadcast(starts), part == F.col("part"))
        .withColumn("block", F.shiftright(F.col("start") + place_in_part, BLOCK_BITS))
        .drop("row", "part", "start")
    )


def _near_blocks(sequence: DataFrame, leading: int, least_cosine: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks whose bounding boxes are within reach of each other."""
    sides = [F.min(F.get("lead", F.lit(i))).alias(f"low{i}") for i in range(leading)]
    sides += [F.max(F.get("lead", F.lit(i))).alias(f"high{i}") for i in range(leading)]
    boxes = stored(sequence.groupBy("block").agg(*sides), "blocks")
    last = boxes.agg(F.max("block")).first()[0] or 0
    levels = 1
    while FANOUT**levels <= last:
        levels += 1

    def wider(level: int) -> DataFrame:
        sides = [F.min(f"low{i}").alias(f"low{i}") for i in range(leading)]
        sides += [F.max(f"high{i}").alias(f"high{i}") for i in range(leading)]
        grouped = boxes.groupBy(F.floor(F.col("block") / FANOUT**level).alias("at")).agg(*sides)
        return grouped.withColumn("up", F.floor(F.col("at") / FANOUT))

    gaps = [
        F.greatest(F.col(f"x.low{i}") - F.col(f"y.high{i}"), F.col(f"y.low{i}") - F.col(f"x.high{i}"), F.lit(0.0))
        for i in range(leading)
    ]
    distance = sum((g * g for g in gaps), F.lit(0.0))
    pairs = boxes.sparkSession.createDataFrame([(0, 0)], "a long, b long")
    for level in reversed(range(levels)):
        some = wider(level)
        pairs = (
            pairs.join(some.alias("x"), F.col("a") == F.col("x.up"))
            .join(some.alias("y"), F.col("b") == F.col("y.up"))
            .where((F.col("x.at") <= F.col("y.at")) & (distance <= 2 - 2 * least_cosine + SLACK))
            .select(F.col("x.at").alias("a"), F.col("y.at").alias("b"))
        )
    return pairs


def _links(sequence: DataFrame, pairs: DataFrame, least_cosine: float) -> DataFrame:
    """``node, links, least``: the links found in each piece of work, and the least node that they lead to."""

    def compare(piece: pa.Table) -> pa.Table:
        ids = piece["node"].combine_chunks()
        lead, second = matrix(piece["lead"], np.float32), piece["second"].to_numpy().astype(bool)
        cells = np.floor(lead / math.sqrt(2 - 2 * least_cosine))
        order = np.lexsort((*cells.T[::-1], second))
        by_node = np.array(pa.compute.sort_indices(ids))
        rank = np.empty(len(ids), np.int64)
        rank[by_node] = np.arange(len(ids))
        found = Piece(
            unit(matrix(piece["embedding"]))[order], lead[order], piece["copies"].to_numpy()[order], rank[order], least_cosine
        )
        middle = int((~second).sum())
        if middle == len(ids):
            found.join(slice(0, middle), slice(0, middle))
        else:
            found.join(slice(0, middle), slice(middle, len(ids)))
        some = np.flatnonzero(found.links)
        least = by_node[found.label[rank[order[some]]]]
        return pa.table({"node": ids.take(order[some]), "links": found.links[some], "least": ids.take(least)})

    one = F.struct(F.col("a").alias("block"), F.lit(False).alias("second"))
    other = F.struct(F.col("b").alias("block"), F.lit(True).alias("second"))
    ends = pairs.select("a", "b", F.explode(F.when(F.col("a") == F.col("b"), F.array(one)).otherwise(F.array(one, other))).alias("end"))
    return (
        sequence.join(ends.select("a", "b", "end.*"), "block")
        .groupBy("a", "b")
        .applyInArrow(compare, "node binary, links long, least binary")
    )


def near_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE, leading: int = LEADING) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of ``vectors`` (``vec_id``, ``embedding``).

    ``n_links`` counts the other rows within reach, ``component_id`` is the least
    id that links lead to, and ``kept`` tells whether that is the row's own.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), "embedding")
    usable = is_finite(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    size = common_size(rows.where(usable), "embedding")
    usable = usable & (F.size("embedding") == size)
    leading = min(leading, size)

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = [hashlib.blake2b(v, digest_size=16).digest() for v in matrix(batch["embedding"])] if batch.num_rows else []
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(digests, pa.binary())], ["vec_id", "embedding", "node"])

    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept")
    )
    if not size:
        return alone
    kind = rows.schema["embedding"].dataType.simpleString()
    named = stored(rows.where(usable).mapInArrow(name, f"vec_id long, embedding {kind}, node binary"), "named-vectors")
    nodes = named.groupBy("node", "embedding").agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stored(nodes, "vector-nodes")
    sequence = _sequence(nodes, _principal(nodes, size, leading), least_cosine)
    pairs = stored(_near_blocks(sequence, leading, least_cosine), "near-blocks")
    links = stored(_links(sequence, pairs, least_cosine), "vector-links")

    roots = component_roots(links.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    classes = (
        nodes.select("node", "copies", "first_id")
        .join(roots, "node", "left")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = classes.groupBy(F.struct("root").alias("r")).agg(F.min("first_id").alias("component_id"))
    table = classes.join(least.select("r.root", "component_id"), "root").select(
        "node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    found = named.select("vec_id", "node").join(stored(table, "vector-classes"), "node")
    kept = F.col("vec_id").eqNullSafe(F.col("component_id"))
    return found.select("vec_id", "n_links", "component_id", kept.alias("kept")).unionByName(alone)


def embedding_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Every embedding with its number of near duplicates and its component."""
    return near_vectors(read_table(spark, base_dir, "embeddings"))
