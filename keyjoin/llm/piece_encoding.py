"""SentencePiece BPE encoding and decoding of whole columns of text.

A text is cut where no vocabulary piece can reach across, and all distinct parts
of a batch are merged together as one flat array of symbols. In each round every
part finds its best pair (the least rank, the leftmost of equals) and merges it;
the array is compacted, and parts without a pair are done. One merge a round in
each part keeps the order of merges that the library uses, so ids are the same.

A long part without white space merges many pairs a round: all those that no
merge still to come before them can reach, since no piece is long enough. Its
rounds depend on what stands close together, not on its length.

Characters outside the vocabulary become their UTF-8 bytes. Defined cases: null
and empty texts have the end id alone.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from keyjoin.llm.worker_state import kept
from keyjoin.sources.tables import read_table

MODEL = "piece_bpe_32k.model"
BLANK = "▁"
# A run of blanks belongs to the word after it.
PART = re.compile(f"{BLANK}*[^{BLANK}]+|{BLANK}+")
CACHED_PARTS = 1_000_000
NO_PAIR = np.iinfo(np.int32).max


def _least_within(values: np.ndarray, reach: int) -> np.ndarray:
    """The least of the values at most ``reach`` places away from each."""
    least, width = np.pad(values, reach, constant_values=np.iinfo(values.dtype).max), 1
    while width <= 2 * reach:
        step = min(width, 2 * reach + 1 - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


class PieceCodec:
    """Vocabulary tables of one model, with the parts encoded so far."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        pieces = {
            model.id_to_piece(i): i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))
        }
        self.end = model.eos_id()
        self.bytes = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
        # Symbols are piece ids, and above them characters that are no piece on their own.
        self.chars_from = len(ids)
        self.symbols = self.chars_from + 0x110000
        self.of_char = np.arange(0x110000, dtype=np.int64) + self.chars_from
        for piece, i in pieces.items():
            if len(piece) == 1:
                self.of_char[ord(piece)] = i
        scores = np.array([model.get_score(i) for i in ids])
        rank = np.searchsorted(np.unique(-scores), -scores).astype(np.int32)
        merges = {}
        for piece, i in pieces.items():
            for cut in range(1, len(piece)):
                left, right = (
                    int(self.of_char[ord(x)]) if len(x) == 1 else pieces.get(x) for x in (piece[:cut], piece[cut:])
                )
                if left is not None and right is not None:
                    merges[left * self.symbols + right] = i
        self.reach = 2 * max(map(len, pieces))
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int64)
        self.rank = rank[self.merged]
        self.surface = [
            b"" if model.is_control(i) else model.id_to_piece(i).replace(BLANK, " ").encode() for i in ids
        ]
        for value, i in enumerate(self.bytes.tolist()):
            self.surface[i] = bytes([value])
        self.done: dict[str, bytes] = {}

    def _ranked(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each pair of symbols, ``NO_PAIR`` if they make no piece, and the piece."""
        key = left * self.symbols + right
        at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
        return np.where(self.pairs[at] == key, self.rank[at], NO_PAIR), self.merged[at]

    def _pairs_at(self, at: np.ndarray, symbol: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the pairs that begin at the places ``at``; pairs do not cross parts."""
        after = np.minimum(at + 1, len(symbol) - 1)
        rank, piece = self._ranked(symbol[at], symbol[after])
        return np.where((part[at] == part[after]) & (at < after), rank, NO_PAIR), piece

    def _out_of_reach(self, symbol: np.ndarray, rank: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Places of pairs that merge as they are, whatever merges before them.

        A merge can only touch what lies within one piece's length of the pair it
        began with. A pair with the least rank within two such lengths is therefore
        settled, and so are its equals there, unless the new piece at once makes a
        pair of no higher rank with a neighbour. Then only the leftmost is settled.
        """
        place = np.arange(len(rank))
        order = rank.astype(np.int64) << 32 | place
        first = _least_within(order, self.reach)
        free = (rank != NO_PAIR) & (first >> 32 == rank)
        at = np.flatnonzero(free)
        new, beside = piece[at], (symbol[np.maximum(at - 1, 0)], symbol[np.minimum(at + 2, len(symbol) - 1)])
        nexts = (self._ranked(beside[0], new)[0], self._ranked(new, beside[1])[0], self._ranked(new, new)[0])
        free[at] = np.minimum.reduce(nexts) > rank[at]
        doubtful = np.where(free, np.iinfo(np.int64).max, order)
        free &= order < _least_within(doubtful, self.reach)
        # Of overlapping equals every second one merges, counted from the first, which must be settled too.
        run = np.maximum.accumulate(np.where(np.append(True, rank[1:] != rank[:-1]), place, 0))
        unsettled = np.append(0, np.cumsum(~free))
        free &= ((place - run) % 2 == 0) & (unsettled[place] == unsettled[run])
        return np.flatnonzero(free | ((first == order) & (rank != NO_PAIR)))

    def _merge(self, parts: list[str], long: bool = False) -> list[bytes]:
        """Ids of each part, as 32-bit numbers."""
        code = np.frombuffer("".join(parts).encode("utf-32-le", "replace"), np.uint32)
        symbol = self.of_char[code]
        part = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
        rank, piece = self._pairs_at(np.arange(len(symbol)), symbol, part)
        finished = []
        while len(symbol):
            starts = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
            sizes = np.diff(np.append(starts, len(part)))
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            open_ = best != NO_PAIR
            if not open_.all():
                finished.append((part[~open_], symbol[~open_]))
            if long:
                hits = self._out_of_reach(symbol, rank, piece)
            else:
                hits = np.flatnonzero(open_ & (rank == best))
                hits = hits[np.append(True, part[hits[1:]] != part[hits[:-1]])] if len(hits) else hits
            symbol[hits] = piece[hits]
            open_[hits + 1] = False
            symbol, part, rank, piece = symbol[open_], part[open_], rank[open_], piece[open_]
            # Only pairs with a new piece have changed.
            hits = np.cumsum(open_)[hits] - 1
            changed = np.concatenate([hits, hits[hits > 0] - 1])
            if len(changed):
                rank[changed], piece[changed] = self._pairs_at(changed, symbol, part)
        part, symbol = (np.concatenate(x) for x in zip(*finished))
        order = np.argsort(part, kind="stable")
        part, symbol = part[order], symbol[order]
        ends = np.searchsorted(part, np.arange(len(parts) + 1))
        ids = symbol.astype(np.int32)
        spelled = np.flatnonzero(symbol >= self.chars_from)
        with_bytes = set(part[spelled].tolist())
        return [
            (self._spell(ids[a:b]) if i in with_bytes else ids[a:b]).tobytes() for i, (a, b) in enumerate(zip(ends, ends[1:]))
        ]

    def _spell(self, ids: np.ndarray) -> np.ndarray:
        """Replace characters without a piece by the ids of their bytes."""
        out = []
        for i in ids.tolist():
            char = chr(i - self.chars_from).encode() if i >= self.chars_from else b""
            out += self.bytes[list(char)].tolist() if char else [i]
        return np.array(out, np.int32)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, with the end id."""
        cut = [PART.findall(BLANK + t.replace(" ", BLANK)) if t else [] for t in texts]
        if len(self.done) > CACHED_PARTS:
            self.done.clear()
        new = {p for parts in cut for p in parts if p not in self.done}
        long = [p for p in new if len(p) > 2 * self.reach]
        self.done.update(zip(long, self._merge(long, long=True)) if long else ())
        short = list(new.difference(long))
        for i in range(0, len(short), 100_000):
            some = short[i : i + 100_000]
            self.done.update(zip(some, self._merge(some)))
        end = np.array([self.end], np.int32).tobytes()
        for parts in cut:
            yield np.frombuffer(b"".join([*map(self.done.__getitem__, parts), end]), np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: control ids vanish, and so does the blank put before the first word."""
        raw = b"".join([self.surface[i] for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def codec(model_file: str | None = None) -> PieceCodec:
    """The codec of ``model_file``, or of the default model in the folder that ``TOKENIZER_DIR`` names here."""
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return kept(f"pieces:{path}", lambda: PieceCodec(path))


def _few(texts: pa.Array, size: int = 4_000_000) -> Iterator[tuple[int, list[str | None]]]:
    """Cut a batch into runs of some million characters: the first row of each, and its texts."""
    start, run, chars = 0, [], 0
    for i, text in enumerate(texts):
        run.append(text.as_py())
        chars += len(run[-1] or "")
        if chars > size:
            yield start, run
            start, run, chars = i + 1, [], 0
    if run:
        yield start, run


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, ids``: the piece ids of each text with the end id."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            for start, texts in _few(batch["text"]):
                ids = pa.array(list(pieces.encode(texts)), pa.list_(pa.int32()))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(start, len(texts)), "ids": ids})

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """``doc_id, text`` from ``doc_id, ids``."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        for batch in batches:
            texts = [pieces.decode(ids.as_py() or []) for ids in batch["ids"]]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")


def document_pieces(spark, base_dir: str, model_file: str | None = None) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the decoded text stand for them."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = codec(model_file)
        numbers = [str(i) for i in range(pieces.chars_from)]
        for batch in batches:
            for start, texts in _few(batch["text"]):
                rows = []
                for found in pieces.encode(texts):
                    ids = found.tolist()
                    decimal = " ".join([numbers[i] for i in ids]).encode()
                    text = pieces.decode(ids).encode()
                    rows.append((len(ids), hashlib.sha256(decimal).hexdigest(), hashlib.sha256(text).hexdigest()))
                n, of_ids, of_text = zip(*rows)
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"].slice(start, len(texts)),
                        "n_tokens": pa.array(n, pa.int64()),
                        "ids_sha256": pa.array(of_ids),
                        "decoded_sha256": pa.array(of_text),
                    }
                )

    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return docs.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
