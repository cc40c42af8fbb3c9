"""Score texts with a hidden Markov language model trained on the corpus.

Every word belongs to a class: each of the most frequent words is a class of its
own, the others share classes by their last three bytes. Latent states emit
classes, and a class emits its words:

    P(text) = P(classes under the hidden Markov model) * product of P(word | class)

The states are trained by Baum-Welch. Each pass sends the model to all training
texts, sums the expected counts of every partition, and re-estimates. Texts are
cut into windows for this, so long ones do not hold up a task; scoring runs the
scaled forward recursion over each whole text and is exact.

Word counts cover all training texts and have no upper bound, so they are joined
to the texts' rarer words; only the counts of a fixed number of frequent words
travel with the tasks.

Defined cases: a null or empty text is its end token alone. Words that no
training text has are one unknown word in each class. Rows may repeat and ids may
be null. Without training texts all classes are equally likely.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.storage import stored
from keyjoin.sources.tables import read_table

STATES = 8
PASSES = 6
OWN_CLASS, ENDINGS = 8_192, 4_096
SENT_WORDS = 65_536
# Class numbers: frequent words first, then endings, then the end of a text; PAD fills up windows.
END_CLASS = OWN_CLASS + ENDINGS
CLASSES = END_CLASS + 1
PAD = CLASSES
WINDOW = 128
DISCOUNT = 0.5
# No word holds a line break, so it can stand for the end of a text.
END = b"\n"


def tokens(text: str | None) -> list[bytes]:
    """The words of a text with ASCII letters lowered, and its end."""
    return [*(text or "").encode("utf-8", "replace").lower().split(), END]


@dataclass
class StateModel:
    """Start, window start, transition and class probabilities of the latent states."""

    start: np.ndarray
    inside: np.ndarray
    move: np.ndarray
    emit: np.ndarray  # classes by states, with a last row of ones for PAD

    @classmethod
    def initial(cls, share: np.ndarray, states: int = STATES) -> StateModel:
        noise = np.exp(np.random.default_rng(3).normal(0, 0.5, (CLASSES, states)))
        even = np.full(states, 1 / states)
        move = np.full((states, states), 0.05 / max(states - 1, 1))
        np.fill_diagonal(move, 0.95)
        return cls(even, even, move / move.sum(axis=1, keepdims=True), cls._emission(share[:, None] * noise))

    @staticmethod
    def _emission(weight: np.ndarray) -> np.ndarray:
        return np.vstack([weight / weight.sum(axis=0), np.ones(weight.shape[1])]).astype(np.float32)

    def improved(self, counts: np.ndarray, share: np.ndarray) -> StateModel:
        """The model re-estimated from summed expected counts; ``share`` smooths rare classes."""
        k = len(self.start)
        start, inside, move, emit = np.split(counts, np.cumsum([k, k, k * k]))
        norm = lambda x: (x + 0.01) / (x + 0.01).sum(axis=-1, keepdims=True)
        return StateModel(
            norm(start), norm(inside), norm(move.reshape(k, k)), self._emission(emit.reshape(CLASSES, k) + 10 * share[:, None])
        )

    def expected(self, texts: list[np.ndarray]) -> np.ndarray:
        """Expected counts of starts, window starts, transitions and emissions, as one flat array."""
        k = len(self.start)
        windows = [(i == 0, t[i : i + WINDOW]) for t in texts for i in range(0, len(t), WINDOW)]
        seen = np.full((WINDOW, len(windows)), PAD)
        for lane, (_, window) in enumerate(windows):
            seen[: len(window), lane] = window
        first = np.array([f for f, _ in windows])
        emit, move = self.emit[seen], self.move.astype(np.float32)
        ahead, scale = np.empty_like(emit), np.empty(seen.shape, np.float32)
        at = np.where(first[:, None], self.start, self.inside).astype(np.float32)
        for t in range(WINDOW):
            at = (at if t == 0 else at @ move) * emit[t]
            scale[t] = at.sum(axis=1)
            at /= scale[t][:, None]
            ahead[t] = at
        back, moves = np.ones_like(at), np.zeros((k, k))
        emitted = np.zeros((CLASSES + 1, k))
        for t in range(WINDOW - 1, -1, -1):
            ahead_back = ahead[t] * back
            if t:
                onwards = emit[t] * back / scale[t][:, None]
                moves += ahead[t - 1].T @ (onwards * (seen[t] != PAD)[:, None])
                back = onwards @ move.T
            ahead[t] = ahead_back
        flat = seen.ravel()
        for state in range(k):
            emitted[:, state] = np.bincount(flat, ahead[:, :, state].ravel(), CLASSES + 1)
        return np.concatenate(
            [ahead[0][first].sum(axis=0), ahead[0][~first].sum(axis=0), (moves * self.move).ravel(), emitted[:-1].ravel()]
        )

    def log10(self, texts: list[np.ndarray]) -> np.ndarray:
        """The exact log10 likelihood of each class sequence, by the scaled forward recursion."""
        size = np.array([len(t) for t in texts])
        order = np.argsort(-size, kind="stable")
        flat = np.concatenate([texts[i] for i in order])
        start = np.cumsum(size[order]) - size[order]
        going = np.searchsorted(-size[order], -np.arange(size.max()), side="left")
        total = np.zeros(len(texts))
        at = np.tile(self.start, (len(texts), 1))
        for t, n in enumerate(going):
            at = (at if t == 0 else at[:n] @ self.move) * self.emit[flat[start[:n] + t]]
            scale = at.sum(axis=1)
            at /= scale[:, None]
            total[:n] += np.log10(scale)
        out = np.empty(len(texts))
        out[order] = total
        return out


def _sequences(batches: Iterator[pa.RecordBatch], size: int = 500_000) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Row numbers and class sequences, some hundred thousand classes at a time."""
    for batch in batches:
        texts, begin, n = [], 0, 0
        for i, raw in enumerate(batch["classes"]):
            texts.append(np.frombuffer(raw.as_py(), np.uint16))
            n += len(texts[-1])
            if n > size or i + 1 == batch.num_rows:
                yield batch["row"].slice(begin, len(texts)), texts
                texts, begin, n = [], i + 1, 0


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all rows of ``docs``, with one end token for each."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(tokens(text.as_py()))
                if len(found) > 500_000:
                    yield pa.RecordBatch.from_pydict({"word": pa.array(found, pa.binary()), "n": pa.array(found.values())})
                    found = Counter()
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(found), pa.binary()), "n": pa.array(list(found.values()), pa.int64())}
        )

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _ending(word: Column) -> Column:
    return F.pmod(F.crc32(F.substring(word, -3, 3)), F.lit(ENDINGS)).cast("int")


def _train(sequences: DataFrame, share: np.ndarray) -> StateModel:
    """Baum-Welch passes over the class sequences of the training texts."""
    model = StateModel.initial(share)
    for _ in range(PASSES):

        def expect(batches: Iterator[pa.RecordBatch], model: StateModel = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros(2 * STATES + STATES**2 + CLASSES * STATES)
            for _, texts in _sequences(batches):
                total += model.expected(texts)
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"at": pa.array(at.astype(np.int32)), "n": pa.array(total[at])})

        counts = np.zeros(2 * STATES + STATES**2 + CLASSES * STATES)
        summed = sequences.mapInArrow(expect, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).toArrow()
        counts[summed["at"].to_numpy()] = summed["n"].to_numpy()
        model = model.improved(counts, share)
    return model


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Train on the rows of ``docs`` (``doc_id``, ``text``) where ``held_out`` is false, and score all rows.

    Returns ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score``. ``base_score`` is the add-one unigram score of the same tokens.
    """
    rows = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(count_words(rows.where(~F.col("held_out"))), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count(F.lit(1)).alias("words")).first()
    ends = counts.where(F.col("word") == F.lit(END)).select("n").first()
    n_ends = ends["n"] if ends else 0
    sent = counts.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(SENT_WORDS).toArrow()
    sent_words, sent_n = sent["word"].to_pylist(), sent["n"].to_numpy().astype(float)

    # Of the shared classes: how many tokens and words each has. They are the counts of all words but the most frequent.
    by_ending = np.zeros((ENDINGS, 2))
    for r in (
        counts.where(F.col("word") != F.lit(END))
        .groupBy(_ending(F.col("word")).alias("ending"))
        .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words"))
        .collect()
    ):
        by_ending[r["ending"]] = r["n"], r["words"]
    for word, n in zip(sent_words[:OWN_CLASS], sent_n):
        by_ending[zlib.crc32(word[-3:]) % ENDINGS] -= n, 1
    share = np.concatenate([np.zeros(OWN_CLASS), by_ending[:, 0], [n_ends]])
    share[: len(sent_n[:OWN_CLASS])] = sent_n[:OWN_CLASS]
    share = (share + 1) / (share + 1).sum()
    class_total, unknown = np.log10(by_ending[:, 0] + 1), np.log10(DISCOUNT * by_ending[:, 1] + 1)

    # Tables by position among the words sent along; the end of a text comes last.
    place = {w: i for i, w in enumerate(sent_words)} | {END: len(sent_words)}
    all_n = np.append(sent_n, n_ends)
    its_class = np.array([i if i < OWN_CLASS else OWN_CLASS + zlib.crc32(w[-3:]) % ENDINGS for w, i in place.items()])
    its_class[-1] = END_CLASS
    shared = (its_class >= OWN_CLASS) & (its_class < END_CLASS)
    in_class = np.where(shared, np.log10(np.maximum(all_n - DISCOUNT, DISCOUNT)), 0.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for text in batch["text"]:
                words = tokens(text.as_py())
                at = np.array([place.get(w, -1) for w in words])
                known = at[at >= 0]
                other = [words[i] for i in np.flatnonzero(at < 0)]
                classes = its_class[at]
                classes[at < 0] = [OWN_CLASS + zlib.crc32(w[-3:]) % ENDINGS for w in other]
                endings = classes[(classes >= OWN_CLASS) & (classes < END_CLASS)] - OWN_CLASS
                out.append(
                    (
                        len(words),
                        int((all_n[known] > 0).sum()),
                        float(np.log10(all_n[known] + 1).sum()),
                        float(in_class[known].sum() - class_total[endings].sum()),
                        classes.astype(np.uint16).tobytes(),
                        other,
                    )
                )
            kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
            names = ("n_tokens", "n_known", "base", "in_class", "classes", "other")
            columns = [pa.array(c, kind) for c, kind in zip(zip(*out) if out else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], batch["held_out"], *columns], ["row", "doc_id", "held_out", *names]
            )

    texts = stored(
        rows.withColumn("row", F.monotonically_increasing_id())
        .select("row", "doc_id", "held_out", "text")
        .mapInArrow(
            read,
            "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, in_class double,"
            " classes binary, other array<binary>",
        ),
        "classes",
    )
    model = _train(texts.where(~F.col("held_out")).select("row", "classes"), share)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, sequences in _sequences(batches, 2_000_000):
            yield pa.RecordBatch.from_pydict({"row": row, "states": pa.array(model.log10(sequences))})

    # The rarer words meet their counts by hash; what has none there is unknown.
    rare = texts.select("row", F.explode("other").alias("word")).select(
        "row", F.xxhash64("word").alias("key"), _ending(F.col("word")).cast("short").alias("ending")
    )
    rare_counts = counts.select(F.xxhash64("word").alias("key"), "n")
    if_unknown = F.get(F.lit([float(x) for x in unknown]), F.col("ending").cast("int"))
    joined = (
        rare.join(rare_counts, "key", "left")
        .groupBy("row")
        .agg(
            F.count("n").alias("rare_known"),
            F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_base"),
            F.sum(F.coalesce(F.log10(F.col("n") - DISCOUNT), if_unknown)).alias("rare_in_class"),
        )
    )
    every = float(np.log10(total["n"] + total["words"] + 1))
    none = F.lit(0.0)
    return (
        texts.drop("classes", "other")
        .join(texts.select("row", "classes").mapInArrow(likelihood, "row long, states double"), "row")
        .join(joined, "row", "left")
        .select(
            "doc_id",
            "held_out",
            "n_tokens",
            (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
            F.lit(total["n"]).cast("long").alias("train_tokens"),
            (F.col("base") + F.coalesce("rare_base", none) - F.col("n_tokens") * every).alias("base_score"),
            (F.col("states") + F.col("in_class") + F.coalesce("rare_in_class", none)).alias("score"),
        )
    )


def document_likelihoods(spark, base_dir: str) -> DataFrame:
    """Score every document; a seventh of them, picked by a checksum of the id, is held out of training."""
    docs = read_table(spark, base_dir, "documents")
    sum_of_id = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary"))
    return score_texts(docs, F.pmod(sum_of_id, F.lit(7)) == 2)
