"""Align the tokens of two tokenizers: a byte-level BPE vocabulary and a SentencePiece model.

Both encode the text with a blank before it. Where a token of each ends at the same
byte, the text is cut into groups; two tokens are linked when they share bytes. The
decoded bytes of its tokens tell where they end.

No token of either vocabulary reaches across a single blank between two other
characters that are not white space. Texts are cut there. The distinct parts of some
million characters of text are aligned together, as flat arrays, and kept for the next
texts; what a text holds is put together from its parts.

The second step counts, for each pair of ids, the documents that link them. The
counted pairs are few beside the texts: at most one for each pair of ids in use. Up to
a set number they are sent to every executor, beyond it both sides are shuffled.

Defined cases: null and empty texts have no tokens, and neither have texts that a
tokenizer changes (its tokens spell other bytes). Rows repeated in the table count as
documents of their own, also where ids are null or repeated.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyjoin.llm.batches import text_runs
from keyjoin.llm.byte_bpe import encode, patient_encoding
from keyjoin.llm.storage import stored
from keyjoin.llm.worker_state import kept
from keyjoin.sources.tables import read_table

BYTE_VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"
# White space beside a blank: such a text can't be cut at every blank.
SPACED = re.compile(r"\s(?= )| (?=\s)")
CUT = re.compile(r"(?<=\S) (?=\S)")
# With more bytes of aligned parts than this in a worker's memory, only those of the latest texts are kept.
REMEMBERED = 32 << 20
# Characters of text that are aligned at once; a longer text is aligned whole.
RUN = 2_000_000
# Counted pairs that are sent to every executor; some 30 bytes each.
BROADCAST_PAIRS = 2_000_000
ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, pairs array<long>, times array<int>"
)


def byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level token stands for.

    Printable Latin-1 characters stand for themselves; the other bytes, in order, are the
    characters from U+0100 on.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


def joined(words: pa.Array, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
    """The words of all ``ids`` in a row, as one string for every ``counts`` of them."""
    taken = words.take(pa.array(ids))
    ends = np.append(0, np.cumsum(pc.binary_length(taken).to_numpy()))[np.append(0, np.cumsum(counts))]
    return pa.Array.from_buffers(
        words.type, len(counts), [None, pa.py_buffer(ends.astype(np.int32)), taken.buffers()[2] or pa.py_buffer(b"")]
    )


class Aligner:
    """Both tokenizers, with the parts aligned lately."""

    def __init__(self, folder: str):
        self.folder = folder
        bytewise, byte = patient_encoding(folder, BYTE_VOCABULARY), byte_alphabet()
        tokens = [bytewise.id_to_token(i) for i in range(bytewise.get_vocab_size())]
        # Special tokens need not be spelled in the alphabet; they never come out of a text.
        self.a_sizes = np.array([len(bytes(byte.get(c, 0) for c in t)) for t in tokens])
        self.pieces = model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_MODEL))
        b_bytes = [
            bytes([int(model.id_to_piece(i)[3:5], 16)])
            if model.is_byte(i)
            else model.id_to_piece(i).replace("▁", " ").encode()
            for i in range(model.get_piece_size())
        ]
        self.b_bytes, self.b_sizes = pa.array(b_bytes, pa.binary()), np.array([len(b) for b in b_bytes])
        # Every id with each sign that can follow it in the written groups.
        self.ids = max(len(tokens), len(b_bytes))
        self.written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(self.ids)])
        self.known = self._align(pa.array([], pa.string()))

    def _align(self, parts: pa.Array) -> pa.Table:
        """For each part its token counts, number of groups, linked pairs and groups; ``same`` if it has tokens."""
        names = parts.to_numpy(zero_copy_only=False).tolist()
        found = self.pieces.encode(names, num_threads=1) if names else []
        n_b = np.fromiter(map(len, found), np.int64, len(found))
        b = np.fromiter(chain.from_iterable(found), np.int64, n_b.sum())
        texts = pc.binary_join_element_wise("", parts, " ")
        same = pc.equal(joined(self.b_bytes, b, n_b), texts.cast(pa.binary()))
        b = b[np.repeat(same.to_numpy(zero_copy_only=False), n_b)]
        texts = pc.if_else(same, texts, "")
        part_ends = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)

        # White space at the end of a part must not meet the next part's blank.
        spaced = [i for i, p in enumerate(names) if p[0].isspace() or p[-1].isspace()]
        cuts = np.append(0, part_ends)[sorted({0, len(names), *spaced, *(i + 1 for i in spaced)})].tolist()
        text = (texts.buffers()[2] or b"")[:]
        runs = (encode(str(text[i:j], "utf-8"), self.folder) for i, j in pairwise(cuts))
        a = np.fromiter(chain.from_iterable(runs), np.int64)

        # Between two neighbouring ends, whichever side they are of, lies one link.
        ends_a, ends_b = np.zeros((2, 1 + part_ends[-1:].sum()), bool)
        ends_a[np.cumsum(self.a_sizes[a])] = ends_b[np.cumsum(self.b_sizes[b])] = True
        ends = np.flatnonzero(ends_a | ends_b)
        in_a, in_b = ends_a[ends], ends_b[ends]
        both = in_a & in_b
        upto_a, upto_b, upto = (np.append(0, np.cumsum(x)) for x in (in_a, in_b, both))
        pairs = a[upto_a[:-1]] << 32 | b[upto_b[:-1]]

        # In each group the tokens of the first side stand before those of the second.
        closed_a, closed_b = (np.append(0, x[1:][both]) for x in (upto_a, upto_b))
        words = np.empty(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + closed_b[upto[:-1][in_a]]] = a + self.ids * both[in_a]
        words[np.arange(len(b)) + closed_a[upto[:-1][in_b] + 1]] = b + 2 * self.ids * both[in_b]

        links = np.append(0, np.searchsorted(ends, part_ends, side="right"))
        n_a, n_b, n_groups = (np.diff(x[links]) for x in (upto_a, upto_b, upto))
        return pa.table(
            {
                "part": parts,
                "same": same,
                "n_a": n_a,
                "n_b": n_b,
                "n_groups": n_groups,
                "pairs": pa.ListArray.from_arrays(links.astype(np.int32), pairs),
                "groups": joined(self.written, words, n_a + n_b),
            }
        )

    def _places(self, parts: pa.Array) -> np.ndarray:
        """Where the distinct ``parts`` stand in ``known``, once the new ones are aligned."""
        at = pc.index_in(parts, self.known["part"])
        new = self._align(parts.filter(at.is_null()))
        places = at.fill_null(0).to_numpy().astype(np.int64)
        places[at.is_null().to_numpy(zero_copy_only=False)] = len(self.known) + np.arange(len(new))
        self.known = pa.concat_tables([self.known, new]).combine_chunks()
        if self.known.nbytes > REMEMBERED:
            self.known, places = self.known.take(places).combine_chunks(), np.arange(len(parts))
        return places

    def align(self, texts: list[str | None]) -> list[pa.Array]:
        """The columns of ``ALIGNED`` after the first, for whole texts."""
        cut = [
            [] if not t else CUT.split(t) if SPACED.search(t) or t[0].isspace() or t[-1] == " " else t.split(" ")
            for t in texts
        ]
        parts = pa.array(chain.from_iterable(cut), pa.string()).dictionary_encode()
        part = self._places(parts.dictionary)[parts.indices.to_numpy()]
        known = {name: self.known[name].combine_chunks() for name in self.known.column_names}

        counts = np.array([len(c) for c in cut])
        row = np.repeat(np.arange(len(texts)), counts)
        whole = np.ones(len(texts), bool)
        whole[row[~known["same"].to_numpy(zero_copy_only=False)[part]]] = False
        part, row, counts = part[whole[row]], row[whole[row]], counts * whole
        ends = np.append(0, np.cumsum(counts))

        def total(values: np.ndarray) -> np.ndarray:
            return np.diff(np.append(0, np.cumsum(values[part]))[ends])

        lists = known["pairs"].take(pa.array(part))
        sizes = lists.value_lengths().to_numpy()
        links = np.diff(np.append(0, np.cumsum(sizes))[ends])
        # Row and both ids in one number, so that equal links of a row come together.
        bits, pairs = self.ids.bit_length(), lists.flatten().to_numpy()
        keys = np.sort(np.repeat(row, sizes) << 2 * bits | pairs >> 32 << bits | pairs & 0xFFFFFFFF)
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        times = np.diff(first, append=len(keys)).astype(np.int32)
        keys = keys[first]
        starts = np.searchsorted(keys, np.arange(len(texts) + 1) << 2 * bits).astype(np.int32)
        pairs = (keys >> bits & (1 << bits) - 1) << 32 | keys & (1 << bits) - 1
        return [
            *(pa.array(total(known[name].to_numpy())) for name in ("n_a", "n_b", "n_groups")),
            pa.array(links),
            pc.utf8_rtrim(joined(known["groups"], part, counts), ";"),
            pa.ListArray.from_arrays(starts, pairs),
            pa.ListArray.from_arrays(starts, times),
        ]


def aligner(folder: str | None = None) -> Aligner:
    """The aligner of the vocabularies in ``folder``, or in the one that ``TOKENIZER_DIR`` names here."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return kept(f"aligner:{folder}", lambda: Aligner(folder))


def align_texts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Tokens of both tokenizers side by side, for each row of ``docs`` (``doc_id``, ``text``).

    ``groups`` holds the ids of tokens between common ends, ``a1,a2|b1;a3|b2,b3``.
    ``pairs`` are the distinct linked pairs of ids, ``a << 32 | b``, and ``times`` how
    often each is linked; ``n_links`` is the sum of these.
    """

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = aligner(folder)
        for batch in batches:
            for start, texts in text_runs(batch["text"], RUN):
                columns = [batch["doc_id"].slice(start, len(texts)), *both.align(texts)]
                yield pa.RecordBatch.from_arrays(
                    columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"]
                )

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """``pair, documents, is_best``: how many rows link each pair, and whether its first id has no better one."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("documents"))
    counts = stored(counts, "pair-counts")
    first = F.shiftright("pair", 32)
    best = counts.groupBy(first.alias("first")).agg(F.max("documents").alias("most"))
    joined = counts.withColumn("first", first).join(best, "first")
    return joined.select("pair", "documents", (F.col("documents") == F.col("most")).alias("is_best"))


def score_links(aligned: DataFrame, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """``aligned``, which has a unique ``row``, with ``n_best`` and ``count_sum``.

    ``n_best`` counts the links whose pair is linked in as many documents as any pair of
    its first id; ``count_sum`` adds up the documents of all links' pairs.
    """
    counts = stored(count_pairs(aligned), "scored-pairs")
    if counts.count() <= broadcast_pairs:
        counts = F.broadcast(counts)
    links = aligned.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").cast("long").alias("times")
    )
    scores = (
        links.join(counts, "pair")
        .groupBy("row")
        .agg(
            F.sum(F.when(F.col("is_best"), F.col("times")).otherwise(0)).alias("n_best"),
            F.sum(F.col("times") * F.col("documents")).alias("count_sum"),
        )
    )
    none = F.lit(0).cast("long")
    return (
        aligned.drop("pairs", "times")
        .join(scores, "row", "left")
        .withColumns({"n_best": F.coalesce("n_best", none), "count_sum": F.coalesce("count_sum", none)})
    )


def document_alignment(spark, base_dir: str, folder: str | None = None) -> DataFrame:
    """Both tokenizers' alignment of every document; a digest stands for the groups."""
    aligned = align_texts(read_table(spark, base_dir, "documents"), folder)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    rows = aligned.withColumns({"row": F.monotonically_increasing_id(), "groups_sha256": digest}).drop("groups")
    return score_links(stored(rows, "aligned")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
