"""Nearest neighbours by inner product, searched on one-bit codes of randomly rotated vectors.

Every vector is centred, padded, rotated at random and reduced to the signs of
its components. With one correction number a vector, the code gives an unbiased
estimate of its inner product with any query, and a bound on the error that
holds with high probability. Only vectors whose upper bound reaches the k-th
best lower bound are compared exactly, in double precision.

Queries and candidates are cut into blocks of fixed size, and each pair of
blocks is a piece of work that returns its k best for each query.

Defined cases: vectors that are null, empty, zero, or hold null or non-finite
components take no part, and neither do those of another length than most.
Equal scores are ordered by id. A query never finds rows with its own id. Rows
repeated in id and vector count once, as queries and as neighbours. Different
vectors under one id are ranked together when they are queries, and each takes
a place of its own when found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.sources.tables import read_table

BITS = 256
CANDIDATES, QUERIES = 16_384, 4_096
# Bounds of so many standard deviations: one in some ten thousand estimates lies outside.
DEVIATIONS = 4.0


def rotation(size: int, bits: int, seed: int = 7) -> np.ndarray:
    """The first ``size`` columns of a random ``bits`` by ``bits`` rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, bits)))
    return (q * np.sign(np.diag(r)))[:, :size].astype(np.float32)


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed sign bits, distance from the centre, and how well the signs match the rotated direction."""
    away = vectors - centre
    length = np.linalg.norm(away, axis=1)
    turned = (away / np.maximum(length, 1e-30)[:, None]).astype(np.float32) @ turn.T
    match = np.abs(turned).sum(axis=1) / np.sqrt(turn.shape[0])
    return np.packbits(turned > 0, axis=1), length, np.where(length > 0, match, 1.0)


def best(
    ids: np.ndarray, vectors: np.ndarray, codes: tuple, query_ids: np.ndarray, queries: np.ndarray, turn: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its id, and the ids and scores of its ``k`` best candidates."""
    packed, length, match = codes
    bits = turn.shape[0]
    signs = (np.unpackbits(packed, axis=1).astype(np.float32) * 2 - 1) / np.sqrt(bits)
    scale = length / match
    doubt = DEVIATIONS * length * np.sqrt(np.maximum(1 - match**2, 0)) / match / np.sqrt(bits - 1)
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        estimates = (some.astype(np.float32) @ turn.T) @ signs.T * scale
        for query_id, query, estimate in zip(query_ids[start : start + 256], some, estimates):
            error = doubt * np.linalg.norm(query)
            own = ids == query_id
            low = np.where(own, -np.inf, estimate - error)
            least = np.partition(low, -k)[-k] if len(low) > k else -np.inf
            near = np.flatnonzero((estimate + error >= least) & ~own)
            # Summed row by row, so equal vectors get equal scores.
            score = (vectors[near] * query).sum(axis=1)
            order = np.lexsort((ids[near], -score))[:k]
            yield query_id, ids[near[order]], score[order]


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _each(blocks: int) -> Column:
    """One row for each number of a block."""
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def nearest(vectors: DataFrame, is_query: Column, k: int = 20, bits: int = BITS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` best of all rows for each row where ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.
    """
    usable = vectors.where(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))).withColumn("_query", is_query)
    sizes = usable.groupBy(F.size("embedding").alias("size")).agg(F.count(F.lit(1)).alias("n"))
    most = sizes.orderBy(F.desc("n"), "size").first()
    if most is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size = most["size"]
    same = usable.where(F.size("embedding") == size)
    centre_row = same.agg(*[F.avg(F.get("embedding", F.lit(i))).alias(f"c{i}") for i in range(size)]).first()
    centre, turn = np.array(centre_row, float), rotation(size, max(bits, -(-size // 8) * 8))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                code, length, match = encode(_matrix(batch["embedding"]), centre, turn)
                extra = [pa.array([c.tobytes() for c in code], pa.binary()), pa.array(length), pa.array(match)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *extra], [*batch.schema.names, "code", "length", "match"])

    kind = same.schema["embedding"].dataType.simpleString()
    fields = f"vec_id long, embedding {kind}, is_query boolean, code binary, length double, match double"
    rows = same.select(F.col("vec_id").cast("long"), "embedding", F.coalesce("_query", F.lit(False)).alias("is_query"))
    distinct = rows.groupBy("vec_id", "embedding").agg(F.bool_or("is_query").alias("is_query"))
    table = stored(distinct.mapInArrow(index, fields), "codes")
    n = table.agg(F.count(F.lit(1)).alias("all"), F.count_if("is_query").alias("queries")).first()
    columns, lines = -(-n["all"] // CANDIDATES) or 1, -(-n["queries"] // QUERIES) or 1

    spread = F.xxhash64("vec_id", "embedding")
    candidates = table.withColumn("is_query", F.lit(False)).withColumn("column", F.pmod(spread, F.lit(columns)).cast("int"))
    queries = table.where("is_query").withColumn("line", F.pmod(spread, F.lit(lines)).cast("int"))
    pieces = candidates.withColumn("line", _each(lines)).unionByName(queries.withColumn("column", _each(columns)))

    def search(piece: pa.Table) -> pa.Table:
        asks = piece["is_query"].to_numpy()
        ids, points = piece["vec_id"].to_numpy(), _matrix(piece["embedding"])
        has = ~asks
        code = np.frombuffer(b"".join(piece["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
        codes = (code[has], piece["length"].to_numpy()[has], piece["match"].to_numpy()[has])
        found = list(best(ids[has], points[has], codes, ids[asks], points[asks], turn, k)) if has.any() else []
        return pa.table(
            {
                "query_id": pa.array(np.concatenate([np.full(len(f), q) for q, f, _ in found] or [[]]), pa.int64()),
                "vec_id": pa.array(np.concatenate([f for _, f, _ in found] or [[]]), pa.int64()),
                "score": pa.array(np.concatenate([s for *_, s in found] or [[]]), pa.float64()),
            }
        )

    hits = pieces.groupBy("line", "column").applyInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all vectors."""
    return nearest(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)
