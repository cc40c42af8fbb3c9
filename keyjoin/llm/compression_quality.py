"""Text quality from compression: does a text shrink more with good or with bad text as dictionary?

Two zstandard dictionaries are built, one from labelled good text and one from
labelled bad text. A text is cut into blocks, each block is compressed with
both, and the normalised difference ``(bad - good) / (bad + good)`` of the
summed sizes is its evidence. Text that repeats itself shrinks to little with
either, so the logarithm of compressed over plain size stands beside it. A
logistic curve fitted on other labelled rows turns the two into the probability
that the text is good.

Cutting into blocks keeps the dictionaries relevant through the whole of a long
text; compressed in one piece, it would soon be described by its own beginning.

Defined cases: a null, empty or unusually short text is scored like any other,
with evidence 0 where there is nothing to compress. Rows labelled null, or with
other labels than 0 and 1, are not learned from. Repeated rows get equal scores.
Without labelled rows of both kinds every score is 0.5.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.sources.tables import read_table

BLOCK = 1024
LEVEL = 3
CUTOFF = 0.3


@dataclass
class QualityModel:
    """The two dictionaries and the calibration curve; a few hundred KB whatever the corpus."""

    good: bytes = b""
    bad: bytes = b""
    curve: tuple[float, float, float] = (0.0, 0.0, 0.0)
    _made: list = field(default_factory=list, repr=False)

    def __getstate__(self):
        return {**self.__dict__, "_made": []}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if not self._made:
            for content in (self.good, self.bad):
                d = zstandard.ZstdCompressionDict(content)
                d.precompute_compress(level=LEVEL)
                self._made.append(
                    zstandard.ZstdCompressor(
                        level=LEVEL, dict_data=d, write_checksum=False, write_dict_id=False, write_content_size=False
                    )
                )
        return self._made

    def evidence(self, text: str | None) -> tuple[float, float]:
        """The normalised size difference, and the log of compressed over plain size."""
        if not text or not self.good:
            return 0.0, 0.0
        good, bad = self._compressors()
        blocks = list(_blocks(text))
        g = sum(len(good.compress(b)) for b in blocks)
        b = sum(len(bad.compress(x)) for x in blocks)
        return (b - g) / (b + g), math.log((b + g) / 2 / sum(map(len, blocks)))

    def score(self, text: str | None) -> float:
        difference, density = self.evidence(text)
        z = self.curve[0] * difference + self.curve[1] * density + self.curve[2]
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))


def _blocks(text: str) -> Iterator[bytes]:
    raw = text.encode("utf-8", "replace")
    return (raw[i : i + BLOCK] for i in range(0, len(raw), BLOCK))


def _dictionary(blocks: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the raw blocks where there are too few to train on."""
    try:
        return zstandard.train_dictionary(size, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-size:]


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Weights and offset by Newton's method, with a weak pull towards 0 so separable rows stay finite."""
    scale = np.append(np.maximum(x.std(axis=0), 1e-9), 1.0)
    rows, w = np.column_stack([x, np.ones(len(x))]) / scale, np.zeros(len(scale))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        bend = (rows * (p * (1 - p))[:, None]).T @ rows + 0.01 * np.eye(len(w))
        step = np.linalg.solve(bend, rows.T @ (y - p) - 0.01 * w)
        w += step
        if np.abs(step).max() < 1e-9:
            break
    return tuple(float(v) for v in w / scale)


def train_quality(
    docs: DataFrame, labels: DataFrame, sample_docs: int = 2000, sample_blocks: int = 8000, dictionary_bytes: int = 112_640
) -> QualityModel:
    """Fit a ``QualityModel`` on a bounded sample of labelled rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad). At most
    ``sample_docs`` documents of each label give at most ``sample_blocks`` blocks
    of 1 KB for its dictionary, and at most ``4 * sample_docs`` others set the
    curve; all are picked by a hash of their id. That bounds what reaches the
    driver and what is broadcast, whatever the size of the tables.
    """
    known = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max("quality").alias("_label"))
        .withColumn("_pick", F.xxhash64("doc_id"))
    )
    texts = docs.select("doc_id", "text").where(F.col("text") != "")

    def sample(rows: DataFrame, n: int) -> DataFrame:
        return texts.join(F.broadcast(rows.orderBy("_pick").limit(n)), "doc_id")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(p, i, b) for p, t in zip(pdf["_pick"], pdf["text"]) for i, b in enumerate(_blocks(t))]
            yield pd.DataFrame(rows, columns=["pick", "at", "block"])

    model = QualityModel()
    for_words = known.where(F.pmod("_pick", F.lit(2)) == 0)
    found = []
    for label in (1, 0):
        blocks = sample(for_words.where(F.col("_label") == label), sample_docs).mapInPandas(
            cut, "pick long, at int, block binary"
        )
        found.append([bytes(r.block) for r in blocks.orderBy("pick", "at").limit(sample_blocks).collect()])
    if not all(found):
        return model
    model.good, model.bad = (_dictionary(blocks, dictionary_bytes) for blocks in found)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = [(*model.evidence(t), float(y)) for t, y in zip(pdf["text"], pdf["_label"])]
            yield pd.DataFrame(rows, columns=["difference", "density", "label"])

    for_curve = sample(known.where(F.pmod("_pick", F.lit(2)) == 1), 4 * sample_docs)
    weighed = for_curve.mapInPandas(weigh, "difference double, density double, label double").collect()
    if weighed:
        rows = np.array(weighed, dtype=float)
        model.curve = _logistic(rows[:, :2], rows[:, 2])
    return model


def score_quality(docs: DataFrame, model: QualityModel, column: str = "quality_score") -> DataFrame:
    """``docs`` with ``column``: the probability that ``text`` is good (a like-named column is replaced)."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return docs.withColumn(column, score("text"))


def held_out_rows() -> F.Column:
    """True for the fifth of the documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(5)) == 0


def _learned(docs: DataFrame, base_dir: str) -> QualityModel:
    labels = read_table(docs.sparkSession, base_dir, "labels").where(~held_out_rows())
    return train_quality(docs, labels)


def document_quality(spark, base_dir: str) -> DataFrame:
    """Score every document; the labels of every fifth stay out of training so accuracy can be measured."""
    docs = read_table(spark, base_dir, "documents")
    scored = score_quality(docs.select("doc_id", "text"), _learned(docs, base_dir), "score")
    return scored.select(
        "doc_id", held_out_rows().alias("held_out"), "score", (F.col("score") >= CUTOFF).cast("int").alias("predicted")
    )


def keep_good(docs: DataFrame, base_dir: str) -> DataFrame:
    """The documents that the classifier takes for good, with the columns they came with."""
    column = "_".join(["quality_score", *docs.columns])
    good = score_quality(docs, _learned(docs, base_dir), column).where(F.col(f"`{column}`") >= CUTOFF).drop(column)
    # Stored here, as that sends the texts to the Python workers in small batches.
    return stored(good, "good-texts")
