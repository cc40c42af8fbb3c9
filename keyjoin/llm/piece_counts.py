"""Greedy word-piece lengths of texts, counted by an automaton without building the pieces.

A word is cut greedily: the longest vocabulary piece at its start, then again and
again the longest continuation. The trie of all pieces gets failure links, as in
string search: a node that cannot go on knows how many pieces its characters
have used up and from which node the rest continues. So each character is read
once, and only numbers are kept.

Pieces that begin with the vocabulary's blank sign start words, the others
continue them. Where the sign is a piece of its own, a word that no longer piece
starts is cut into the sign and continuing pieces. A word that cannot be cut
counts as one unknown piece.

Defined cases: ASCII white space separates words; null and empty texts have no
words and no tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from keyjoin.llm.worker_state import kept
from keyjoin.sources.tables import read_table

CACHED_WORDS = 1_000_000
START, INNER, NOWHERE = 0, 1, -1
CHARS = 1 << 21


class PieceCounter:
    """The automaton of a vocabulary: pieces that start words, and pieces that continue them.

    ``starts`` come without their blank sign, so the sign as a piece of its own is the empty string.
    """

    def __init__(self, starts: list[str], inner: list[str]):
        child: dict[int, int] = {}
        parent, ends = [(NOWHERE, 0), (NOWHERE, 0)], [False, False]
        for root, pieces in ((START, starts), (INNER, inner)):
            for piece in pieces:
                node = root
                for char in map(ord, piece):
                    key = node * CHARS + char
                    if key not in child:
                        child[key] = len(parent)
                        parent.append((node, char))
                        ends.append(False)
                    node = child[key]
                ends[node] = ends[node] or node not in (START, INNER)
        depth = [0, 0]
        for node, _ in parent[2:]:
            depth.append(depth[node] + 1)
        fail, used = [NOWHERE] * len(parent), [0] * len(parent)
        if "" in starts:
            fail[START], used[START] = INNER, 1
        for node in sorted(range(2, len(parent)), key=depth.__getitem__):
            if ends[node]:
                fail[node], used[node] = INNER, 1
                continue
            above, char = parent[node]
            back, n = fail[above], used[above]
            while back != NOWHERE and back * CHARS + char not in child:
                n += used[back]
                back = fail[back]
            if back != NOWHERE:
                fail[node], used[node] = child[back * CHARS + char], n
        self.keys = np.array(sorted(child), np.int64)
        self.child = np.array([child[k] for k in self.keys.tolist()], np.int64)
        self.fail, self.used = np.array(fail, np.int64), np.array(used, np.int64)
        self.done: dict[str, int] = {}

    def _count(self, words: list[str]) -> list[int]:
        """Pieces of each word, 0 for a word that cannot be cut; all words advance together."""
        code = np.frombuffer("".join(words).encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
        size = np.array([len(w) for w in words])
        start = np.cumsum(size) - size
        node, count = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        going = np.arange(len(words))
        for at in range(int(size.max())):
            going = going[(size[going] > at) & (node[going] != NOWHERE)]
            left = going
            while len(left):
                key = node[left] * CHARS + code[start[left] + at]
                place = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
                found = self.keys[place] == key
                node[left[found]] = self.child[place[found]]
                left = left[~found]
                count[left] += self.used[node[left]]
                node[left] = self.fail[node[left]]
                left = left[node[left] != NOWHERE]
        left = np.flatnonzero((node != INNER) & (node != NOWHERE))
        while len(left):
            count[left] += self.used[node[left]]
            node[left] = self.fail[node[left]]
            left = left[(node[left] != INNER) & (node[left] != NOWHERE)]
        return np.where(node == INNER, count, 0).tolist()

    def count(self, texts: list[str | None]) -> list[tuple[int, int, int]]:
        """Words, tokens and unknown words of each text."""
        cut = [(t or "").encode("utf-8", "replace").split() for t in texts]
        if len(self.done) > CACHED_WORDS:
            self.done.clear()
        new = list({w for words in cut for w in words if w not in self.done})
        for i in range(0, len(new), 100_000):
            some = new[i : i + 100_000]
            self.done.update(zip(some, self._count([w.decode() for w in some])))
        out = []
        for words in cut:
            found = list(map(self.done.__getitem__, words))
            unknown = found.count(0)
            out.append((len(words), sum(found) + unknown, unknown))
        return out


def counter(model_file: str | None = None) -> PieceCounter:
    """The counter for the pieces of a SentencePiece model, by default the one in the ``TOKENIZER_DIR`` folder."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")

    def make() -> PieceCounter:
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [
            model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        ]
        return PieceCounter([p[1:] for p in pieces if p[0] == "▁"], [p for p in pieces if p[0] != "▁"])

    return kept(f"counts:{path}", make)


def count_pieces(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, n_words, n_tokens, n_unknown`` for each row of ``docs`` (``doc_id``, ``text``)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = counter(model_file)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                columns = zip(*pieces.count(some["text"].to_pylist()))
                counts = [pa.array(c, pa.int64()) for c in columns]
                yield pa.RecordBatch.from_arrays([some["doc_id"], *counts], ["doc_id", "n_words", "n_tokens", "n_unknown"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long, n_unknown long")


def document_piece_counts(spark, base_dir: str) -> DataFrame:
    """Words and greedy word-piece tokens of every document."""
    return count_pieces(read_table(spark, base_dir, "documents"))
