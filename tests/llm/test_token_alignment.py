"""Token alignment against an alignment byte by byte."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyjoin.llm import token_alignment as alignment
from keyjoin.llm.storage import stored

TEXTS = [
    "A plain sentence, with a comma.", "日本 語𓀀 wörld", "a  b", "x ▁y", "\x00a\tb", " lead", "trail ", "  ", "\n", "a \n b",
    "don't 's <|endoftext|> </s> <0x41>", "é" * 50, "ideographic　 x", "a\x1c b \x1cc", "ﬁ ① 👍🏽 x", "", None, "a b", "a b", "x" * 3000,
]


def bytewise(texts):
    """``(n_a, n_b, n_groups, n_links, groups, n_best, count_sum)`` from the tokens that each byte belongs to."""
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(f"{folder}/{alignment.BYTE_VOCABULARY}")
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_MODEL}")
    byte = alignment.byte_alphabet()
    rows = []
    for text in texts:
        raw = f" {text}".encode()
        a = first.encode(f" {text}", add_special_tokens=False) if text else None
        a_bytes = [bytes(byte[c] for c in t) for t in a.tokens] if text else []
        b = second.encode(text) if text else []
        b_bytes = [
            bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or b"".join(a_bytes) != raw or b"".join(b_bytes) != raw:
            rows.append((0, 0, 0, [], ""))
            continue
        owner_a, owner_b = ([i for i, t in enumerate(tokens) for _ in t] for tokens in (a_bytes, b_bytes))
        ends = [
            at + 1
            for at in range(len(raw))
            if at + 1 == len(raw) or (owner_a[at] != owner_a[at + 1] and owner_b[at] != owner_b[at + 1])
        ]
        groups = [
            "|".join(",".join(str(ids[i]) for i in sorted(set(owner[s:e]))) for ids, owner in ((a.ids, owner_a), (b, owner_b)))
            for s, e in zip([0, *ends], ends)
        ]
        links = [(a.ids[i], b[j]) for i, j in set(zip(owner_a, owner_b))]
        rows.append((len(a.ids), len(b), len(groups), links, ";".join(groups)))
    held, most = Counter(pair for r in rows for pair in set(r[3])), defaultdict(int)
    for (i, _), n in held.items():
        most[i] = max(most[i], n)
    return [
        (*r[:3], len(r[3]), r[4], sum(held[p] == most[p[0]] for p in r[3]), sum(held[p] for p in r[3])) for r in rows
    ]


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_alignment_matches_bytes(spark, broadcast_pairs):
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    aligned = stored(alignment.align_texts(docs).withColumn("row", F.monotonically_increasing_id()), "aligned")
    found = alignment.score_links(aligned, broadcast_pairs).orderBy("doc_id").collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found]
    assert got == bytewise(TEXTS)


def test_forgotten_parts_are_aligned_again(monkeypatch):
    monkeypatch.setattr(alignment, "REMEMBERED", 2)
    both = alignment.Aligner(os.environ["TOKENIZER_DIR"])
    first = list(both.align(["one two three", "four two"]))
    assert list(both.align(["five six seven"])) and list(both.align(["one two three", "four two"])) == first


def test_new_parts_are_encoded_together(monkeypatch):
    both, encode, encoded = alignment.Aligner(os.environ["TOKENIZER_DIR"]), alignment.encode, []
    monkeypatch.setattr(alignment, "encode", lambda text, folder: encoded.append(text) or encode(text, folder))
    words = " ".join(f"word{i}" for i in range(1000))
    both.align([words, words])
    both.align([words])
    assert [text for text in encoded if text] == [f" {words}"]


def test_empty_table_and_null_ids(spark):
    schema = "doc_id long, text string"
    for rows, expected in (([], 0), ([(None, "a"), (None, "a")], 2)):
        aligned = alignment.align_texts(spark.createDataFrame(rows, schema)).withColumn("row", F.monotonically_increasing_id())
        assert alignment.score_links(stored(aligned, "aligned")).count() == expected
