"""Pack tokenised documents into training sequences of a fixed size, cutting only those that are longer.

The sequences are filled by best-two-fit. A sequence takes the longest document
left, then again and again the longest that still fits. When nothing fits any
more, its smallest document makes room: if two documents left over fill the gap
more tightly together, they take its place.

What the method chooses depends only on the lengths at hand, so it runs on the
number of documents of each length (at most as many numbers as a sequence has
tokens), and a filling found once is used as often as the lengths last. The
documents themselves are never gathered: each is numbered among those of its
length and looks up its place.

Defined cases: a null or empty text is a document of its end token alone.
Repeated rows are packed each. An empty table gives no sequences.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.byte_bpe import encode
from keyjoin.llm.storage import number_within, stored
from keyjoin.sources.tables import read_table

SEQUENCE = 2048
END = 0


def token_pieces(docs: DataFrame, size: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, piece, start, length, ids``: each document's tokens and its end token, in pieces of at most ``size``.

    ``ids`` holds little-endian unsigned 32-bit numbers. Only the first piece of
    a document is shorter than ``size``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            waiting = 0
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or "", tokenizer_dir), END], "<u4")
                first = (len(ids) - 1) % size + 1
                for piece, end in enumerate(range(first, len(ids) + 1, size)):
                    start = max(0, end - size) if piece else 0
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                waiting += len(ids)
                if waiting > 4_000_000:
                    yield _batch(rows)
                    rows, waiting = [], 0
            yield _batch(rows)

    return docs.select("doc_id", "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], names=list(kinds))


def _filling(left: np.ndarray, size: int) -> Counter:
    """Lengths of one sequence, by best-two-fit; ``left[n]`` documents of ``n`` tokens are unpacked."""
    lengths = np.arange(size + 1)
    taken: Counter = Counter()
    gap = size
    while gap:
        fits = np.flatnonzero(left[: gap + 1])
        if not len(fits):
            break
        length = int(fits[-1])
        times = min(int(left[length]), gap // length)
        taken[length] += times
        left[length] -= times
        gap -= times * length
    if not gap or sum(taken.values()) < 2:
        return taken
    smallest = min(taken)
    room = gap + smallest
    # For each first length: the longest second one that fits beside it and is there too.
    there = np.maximum.accumulate(np.where(left > 0, lengths, 0))
    first = np.flatnonzero(left[: room + 1])
    second = there[room - first]
    twins = (second == first) & (left[first] < 2)
    second[twins] = there[first[twins] - 1]
    both = np.where(second > 0, first + second, 0)
    if len(both) and both.max() > smallest:
        best = int(both.argmax())
        taken[smallest] -= 1
        left[smallest] += 1
        for length in (int(first[best]), int(second[best])):
            taken[length] += 1
            left[length] -= 1
    return +taken


def fillings(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, Counter]]:
    """How to pack ``counts[n]`` documents of ``n`` tokens: pairs of a number of sequences and what each holds."""
    left = np.zeros(size + 1, np.int64)
    for length, n in counts.items():
        left[length] = n
    out = []
    while left.any():
        taken = _filling(left, size)
        more = min(int(left[length]) // n for length, n in taken.items())
        for length, n in taken.items():
            left[length] -= more * n
        out.append((1 + more, taken))
    return out


def pack(pieces: DataFrame, size: int = SEQUENCE) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    ``pieces`` has ``length`` (1 to ``size``) and any other columns; it is written
    once to the shared folder, since its lengths are counted before it is placed.
    """
    table = stored(pieces, "pieces", numbered=True)
    counts = {r["length"]: r["n"] for r in table.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}

    # Documents of a length are used up in the order of their numbers; a row of the plan is a run of them.
    used: Counter = Counter()
    plan, base = [], 0
    for times, taken in fillings(counts, size):
        offset = 0
        for length, n in taken.items():
            plan.append((length, used[length], n, base, offset))
            used[length] += times * n
            offset += n * length
        base += times
    plan_rows = np.array(sorted(plan), np.int64).reshape(-1, 5)
    begins = plan_rows[:, 0] * (1 << 48) + plan_rows[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        length, number = length.to_numpy(np.int64), number.to_numpy(np.int64)
        run = plan_rows[np.searchsorted(begins, length * (1 << 48) + number, side="right") - 1]
        turn, within = np.divmod(number - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + turn, "offset": run[:, 4] + within * length})

    numbered = number_within(table, ["length"], [c for c in ("doc_id", "piece") if c in pieces.columns] or ["length"], "_number")
    return numbered.withColumn("_place", place("length", "_number")).select(*pieces.columns, "_place.*")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the token ids of each sequence, from packed pieces that carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, x: F.concat(all_, x["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = token_pieces(docs).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces)


def document_packing(spark, base_dir: str) -> DataFrame:
    """Pack every document of the table."""
    return pack_documents(read_table(spark, base_dir, "documents"))
