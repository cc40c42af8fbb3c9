"""Near-duplicate texts: a similarity join on five-word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets is at
least 0.8. The join works in four steps:

1. Texts with the same words are one node, so copies are compared once.
2. Each node gets 80 MinHash values of its shingles. Nodes that agree on one of
   20 bands of four values are candidates: at similarity 0.8 a pair is missed
   with probability 0.00003, and less above it.
3. Candidates are compared 16 values at a time. After each step the posterior
   probability that their similarity reaches the threshold follows from the
   matches so far; a pair is dropped once it falls below the tolerance. What
   stays is joined into candidate groups.
4. Within each candidate group the shingle sets of all pairs are compared
   exactly. Each node gets its number of links, and linked nodes share a class.

Pairs never leave the task that compares them: a task returns links that span
what it found, and counts. A band or group with many members is cut into
blocks, and every pair of blocks is its own piece of work. A piece's rows come
in the order of their nodes, so what it links, it links to the least node; most
groups then need no further search for their components.

Defined cases: white space and nothing else separates words; case counts. A text
of fewer than five words is one shingle. A text without words, or a null one, is
linked to nothing. Rows may repeat and ids may be null. An empty table gives an
empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.llm.words import words
from keyjoin.operators.components import component_roots
from keyjoin.sources.tables import read_table

SHINGLE = 5
THRESHOLD = 0.8
BANDS, BAND = 20, 4
HASHES = BANDS * BAND
STEP = 16
TOLERANCE = 1e-4
# Members of a block, and shingles of a block: they bound what one task holds.
BLOCK, BLOCK_SHINGLES = 1024, 1 << 20


def shingles(hashed_words: np.ndarray) -> np.ndarray:
    """The distinct hashed shingles of a text given as hashed words."""
    w = hashed_words.astype(np.uint64, copy=False)
    if not len(w):
        return w
    size = min(SHINGLE, len(w))
    n = len(w) - size + 1
    h = np.zeros(n, np.uint64)
    for i in range(size):
        h = h * np.uint64(0x9E3779B97F4A7C15) + w[i : i + n]
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(h ^ (h >> np.uint64(29)))


def signature(found: np.ndarray) -> np.ndarray:
    """``HASHES`` MinHash values, 16 bits of each."""
    rng = np.random.default_rng(1)
    a = rng.integers(1, 1 << 32, HASHES, dtype=np.uint32)[:, None] | np.uint32(1)
    b = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]
    low = (found >> np.uint64(32)).astype(np.uint32)
    least = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 8192):
        np.minimum(least, (low[None, i : i + 8192] * a + b).min(axis=1), out=least)
    return (least ^ (least >> np.uint32(16))).astype(np.uint16)


def needed_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> list[int]:
    """Fewest matches after each step at which the threshold is still likely enough.

    With a uniform prior, ``m`` matches in ``n`` values leave a Beta(m+1, n-m+1)
    posterior; its mass above the threshold is a binomial tail.
    """
    out = []
    for n in range(STEP, HASHES + 1, STEP):
        mass, m = 0.0, -1
        while mass < tolerance:
            m += 1
            mass += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return out


def join_labels(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the groups of every pair ``a[i], b[i]``; ``label`` maps each node to the least of its group."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while (label[label] != label).any():
            label[:] = label[label]


def likely_groups(group: np.ndarray, side: np.ndarray, values: np.ndarray, need: list[int]) -> np.ndarray:
    """Label rows that are likely near duplicates, directly or through others; ``group`` is sorted.

    Pairs at distance 1, 2, … are compared for all groups at once. Pairs that are
    already together are skipped, and rows of different sides only meet each other.
    """
    label = np.arange(len(group))
    at, distance = label, 0
    while True:
        distance += 1
        at = at[at + distance < len(group)]
        at = at[group[at] == group[at + distance]]
        if not len(at):
            return label
        a, b = at, at + distance
        open_ = (label[a] != label[b]) & ((side[a] < 0) | (side[a] != side[b]))
        a, b = a[open_], b[open_]
        matches = np.zeros(len(a), np.int64)
        for step, least in enumerate(need):
            if not len(a):
                break
            part = slice(step * STEP, (step + 1) * STEP)
            matches += (values[a, part] == values[b, part]).sum(axis=1)
            stay = matches >= least
            a, b, matches = a[stay], b[stay], matches[stay]
        if len(a):
            join_labels(label, a, b)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no group is cut between two of them."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch[key].to_numpy(zero_copy_only=False)
        cut = int(np.argmax(ids == ids[-1]))  # where the last group of the batch begins
        if cut or (kept and kept[-1][key][-1].as_py() != ids[-1]):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _in_blocks(members: DataFrame, key: Column, blocks: Column) -> DataFrame:
    """Give each member its pieces of work: one a group, or for ``blocks`` over 1 one for each pair of blocks.

    ``group`` names the piece. ``side`` is the member's block where two blocks
    meet, and -1 where all members of the piece meet each other.
    """
    own = F.pmod(F.xxhash64("node", F.lit("block")), F.col("_blocks"))
    return (
        members.withColumn("_blocks", blocks.cast("long"))
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .withColumn("group", F.xxhash64(key, F.least("_own", "_other"), F.greatest("_own", "_other")))
        .withColumn("side", F.when(F.col("_own") == F.col("_other"), -1).otherwise(F.col("_own")).cast("int"))
        .drop("_blocks", "_own", "_other")
    )


def _signed(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id`` and ``node``, with the shingle count and MinHash values of its text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashed = batch["words"]
            ends, flat = hashed.offsets.to_numpy(), hashed.values.to_numpy()
            found = [shingles(flat[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": batch["doc_id"],
                    "node": batch["node"],
                    "size": pa.array([len(x) for x in found], pa.int64()),
                    "values": pa.array([signature(x).tobytes() for x in found], pa.binary()),
                }
            )

    rows = docs.select("doc_id", "node", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    return rows.mapInArrow(sign, "doc_id long, node binary, size long, values binary")


def _nodes(signed: DataFrame) -> DataFrame:
    """One row per distinct text: ``node``, its copies, a document that has it, shingle count and MinHash values."""
    return signed.where(F.col("node").isNotNull()).groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("doc_id").alias("first_id"),
        F.max("size").alias("size"),
        F.max("values").alias("values"),
    )


def _candidate_links(nodes: DataFrame) -> DataFrame:
    """Links between nodes that agree on a band and survive the incremental comparison."""
    need = needed_matches()
    band = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.substring(F.col("values"), i * 8 + 1, F.lit(8)))
    rows = nodes.select("node", F.posexplode(band).alias("band", "part"))
    shared = (
        rows.groupBy(F.struct("band", "part").alias("bucket")).agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    )
    members = rows.join(
        shared.select("bucket.band", "bucket.part", "members"), ["band", "part"]
    )
    pieces = _in_blocks(members, F.struct("band", "part"), F.ceil(F.col("members") / BLOCK)).select("node", "group", "side")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            values = np.frombuffer(b"".join(table["values"].to_pylist()), np.uint16).reshape(-1, HASHES)
            label = likely_groups(table["group"].to_numpy(), table["side"].to_numpy(), values, need)
            moved = np.flatnonzero(label != np.arange(len(label)))
            ids = table["node"].combine_chunks()
            yield pa.RecordBatch.from_pydict({"src": ids.take(pa.array(moved)), "dst": ids.take(pa.array(label[moved]))})

    return (
        pieces.join(nodes.select("node", "values"), "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(compare, "src binary, dst binary")
    )


def exact_links(sets: list[np.ndarray], side: np.ndarray, threshold: float = THRESHOLD) -> np.ndarray:
    """Which pairs of shingle sets reach the threshold, as a symmetric matrix.

    Sets meet in a 0/1 matrix of sets by shared shingles, whose product with
    itself counts the common ones; a shingle that one set has alone is left out.
    """
    size = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), size)
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.cumsum(times > 1) - 1
    owner, column = owner[times[column] > 1], rank[column[times[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [start, start + width])
        has = np.zeros((len(sets), width), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    union = size[:, None] + size[None, :] - common
    linked = common >= threshold * union - 1e-6
    np.fill_diagonal(linked, False)
    return linked & ((side[:, None] < 0) | (side[:, None] != side[None, :]))


def _verified(docs: DataFrame, nodes: DataFrame, groups: DataFrame) -> DataFrame:
    """``node, links, least``: links found in a piece of work, and the least node linked there."""
    members = groups.join(nodes.select("node", "first_id", "copies", "size"), "node")
    weight = members.groupBy(F.struct("root").alias("r")).agg(
        F.greatest(F.ceil(F.count(F.lit(1)) / BLOCK), F.ceil(F.sum("size") / BLOCK_SHINGLES)).alias("blocks")
    )
    pieces = _in_blocks(members.join(weight.select("r.root", "blocks"), "root"), F.col("root"), F.col("blocks"))
    wanted = members.select("node", F.col("first_id").alias("_first"))
    texts = (
        docs.join(wanted, (docs["node"] == wanted["node"]) & docs["doc_id"].eqNullSafe(wanted["_first"]), "left_semi")
        .select("node", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
        .dropDuplicates(["node"])
    )

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "group"):
            group, side, copies = (table[c].to_numpy() for c in ("group", "side", "copies"))
            hashed, ids = table["words"].combine_chunks(), table["node"].combine_chunks()
            ends, flat = hashed.offsets.to_numpy(), hashed.values.to_numpy()
            links, label = np.zeros(len(group), np.int64), np.arange(len(group))
            starts = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
            for a, b in zip(starts, [*starts[1:], len(group)]):
                linked = exact_links([shingles(flat[ends[i] : ends[i + 1]]) for i in range(a, b)], side[a:b])
                links[a:b] = linked @ copies[a:b]
                x, y = np.nonzero(np.triu(linked))
                join_labels(label, x + a, y + a)
            some = pa.array(np.flatnonzero(links))
            yield pa.RecordBatch.from_pydict(
                {"node": ids.take(some), "links": pa.array(links).take(some), "least": ids.take(pa.array(label).take(some))}
            )

    return (
        pieces.select("node", "group", "side", "copies")
        .join(texts, "node")
        .repartition("group")
        .sortWithinPartitions("group", "node")
        .mapInArrow(verify, "node binary, links long, least binary")
    )


def _with_node(docs: DataFrame) -> DataFrame:
    """``docs`` with ``node``, a digest of the text's words; null where there are none."""
    found = words(F.col("text"))
    return docs.withColumn("node", F.when(F.size(found) > 0, F.unhex(F.md5(F.array_join(found, " ")))))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``doc_id, node, root, class_id, n_links``.

    ``class_id`` is the smallest ``doc_id`` among the documents connected by
    links; ``n_links`` counts the other documents that a document is linked to,
    copies included. Documents with equal ``node`` have the same words, and those
    with equal ``root`` are of one class, also where ids are null or repeated.
    """
    docs = _with_node(docs.select("doc_id", "text"))
    signed = stored(_signed(docs), "near-signatures")
    nodes = stored(_nodes(signed), "near-nodes")
    # The component search reads its edges many times, so the comparisons are done once and stored.
    groups = stored(component_roots(stored(_candidate_links(nodes), "near-candidates")), "near-groups")
    verified = stored(_verified(docs, nodes, groups), "near-links")
    roots = component_roots(verified.select(F.col("node").alias("src"), F.col("least").alias("dst")))
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    classes = (
        nodes.select("node", "copies", "first_id")
        .join(roots, "node", "left")
        .join(links, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    least = classes.groupBy(F.struct("root").alias("r")).agg(F.min("first_id").alias("class_id"))
    table = classes.join(least.select("r.root", "class_id"), "root").select(
        "node", "root", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return signed.select("doc_id", "node").join(stored(table, "near-classes"), "node", "left").select(
        "doc_id",
        "node",
        "root",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
    )


def document_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return near_duplicate_classes(read_table(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each class: the one with the smallest id, nulls last; texts without words all stay."""
    rows = docs.select(F.monotonically_increasing_id().alias("_id"), F.struct(*docs.columns).alias("_row"))
    rows = stored(rows, "near-rows")
    # The choice is made on numbers alone, and each document is read once more to drop those not chosen.
    numbers = rows.select("_id", F.col("_row.doc_id").alias("doc_id"))
    classes = near_duplicate_classes(rows.select(F.col("_id").alias("doc_id"), "_row.text"))
    members = classes.where(F.col("node").isNotNull()).select(F.col("doc_id").alias("_id"), "root").join(numbers, "_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_id")
    chosen = members.groupBy("root").agg(F.min(order).alias("first")).select(F.col("first._id").alias("_id"))
    dropped = stored(members.select("_id").join(chosen, "_id", "left_anti"), "near-dropped")
    return rows.join(dropped, "_id", "left_anti").select("_row.*")
