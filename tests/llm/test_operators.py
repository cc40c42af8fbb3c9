"""Each operator against a brute-force version, a library or held-out rows, on small and odd tables."""

from __future__ import annotations

import math
import os
import random
import re
import string
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import Observation
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyjoin.llm import (
    compression_quality,
    hidden_markov,
    host_rules,
    near_duplicates,
    packing,
    piece_counts,
    piece_encoding,
    sharding,
    url_filter,
    vector_search,
)

SCHEMA = "doc_id long, text string, source string, n long, size int, shard string"
# Made-up rows: null and empty values, ties, a repeated row, a long unbroken text and clashing column names.
SENTENCE = " ".join(f"word{i}" for i in range(80))
ODD = [
    (1, None, "a", 1, 1, "x"),
    (2, "", None, 1, 1, "x"),
    (3, SENTENCE, "a", None, 1, None),
    (4, SENTENCE + " end", "a", 1, 1, "x"),
    (4, SENTENCE + " end", "a", 1, 1, "x"),
    (None, "one two", "b", 1, None, "x"),
    (6, "ab" * 3000, "b", 1, 1, "x"),
    (7, "漢字 \x00 ▁ \t é🙂", "b", 1, 1, "x"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_pieces_equal_the_library(spark, odd, empty):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL))
    encoded = piece_encoding.encode_texts(odd)
    texts = [r[1] or "" for r in ODD]
    assert [list(r.ids) for r in encoded.collect()] == model.encode(texts, add_eos=True)
    decoded = [r.text for r in piece_encoding.decode_ids(encoded).collect()]
    assert decoded == [t.replace("▁", " ") for t in texts]
    assert piece_encoding.encode_texts(empty).count() == 0


def test_long_unbroken_texts_equal_the_library():
    # Made-up strings without white space: encoded data, separators, repeated and random syllables.
    pick = random.Random(3).choices
    alphabets = ["ab", "-=", "aeinrst", "0123456789abcdef", string.ascii_letters + string.digits + "+/", "漢字数据获取的"]
    texts = ["".join(pick(a, k=n)) for a in alphabets for n in (65, 300, 3000)]
    texts += ["".join(pick(["ing", "the", "er", "==", "стал", "()"], k=n)) * 3 + "x" for n in (5, 50, 900) for _ in range(20)]
    texts += ["=" * 5000, "ab" * 5000 + "a", "".join(pick(alphabets[4], k=400_000))]
    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_encoding.MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    assert [ids.tolist() for ids in piece_encoding.codec(path).encode(texts)] == model.encode(texts, add_eos=True)


def test_piece_counts_equal_greedy_cutting(odd, empty):
    starts, inner = ["wo", "w", "on", "one", "a"], ["r", "rd", "d", "e", "b", "ba", "1", "t"]

    def cut(word: str) -> int:
        n, pieces = 0, starts
        while word:
            fit = max((p for p in pieces if word.startswith(p)), key=len, default=None)
            if fit is None:
                return 0
            n, word, pieces = n + 1, word[len(fit) :], inner
        return n

    some = ["word", "word1", "one", "onet", "onr", "abab", "abba", "wood", "x", "w", "ababe" * 40]
    counter = piece_counts.PieceCounter(starts, inner)
    assert counter._count(some) == [cut(w) for w in some]
    rows = piece_counts.count_pieces(odd).collect()
    assert [r.n_words for r in rows] == [len(words(r[1])) for r in ODD]
    assert piece_counts.count_pieces(empty).count() == 0


def test_the_blank_sign_alone_starts_words():
    counter = piece_counts.PieceCounter(["", "wo", "work"], ["漢", "漢字", "w", "o", "r", "x"])
    # Sign + 漢字 + 漢; sign + x; wo + r + x; not even the sign helps where a character is missing.
    assert counter._count(["漢字漢", "x", "worx", "漢?", "?"]) == [3, 2, 3, 0, 0]
    assert piece_counts.counter().count(["数据获取"]) == [(1, 3, 0)]


@pytest.mark.parametrize("shards", [1, 3, 40])
def test_shards_are_even_and_gapless(spark, odd, shards):
    hot = spark.range(500).select(F.when(F.col("id") % 3 == 0, 7).otherwise(F.col("id")).alias("doc_id"), "id")
    for rows, key in ((hot, "doc_id"), (odd, "doc_id")):
        placed = sharding.shard_rows(rows, key, shards).collect()
        slots: dict[int, list[int]] = {}
        for r in placed:
            slots.setdefault(r.shard, []).append(r.slot)
        assert len(placed) == rows.count()
        sizes = [len(slots.get(s, [])) for s in range(shards)]
        assert max(sizes) - min(sizes) <= 1
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_rows_need_no_shards(empty):
    assert sharding.shard_rows(empty.select("doc_id"), "doc_id", 3).count() == 0


def test_language_model_beats_unigrams_on_held_out_rows(spark):
    # Made-up texts in two vocabularies that never mix.
    rows = [(i, " ".join(f"{'xy'[i % 2]}{(i * 7 + j * j) % 40}" for j in range(60))) for i in range(200)] + [(None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = hidden_markov.score_texts(docs, F.col("doc_id") % 5 == 0).collect()
    seen: Counter = Counter()
    for i, text in rows:
        if i is None or i % 5:
            seen.update(hidden_markov.tokens(text))
    n, v = sum(seen.values()), len(seen)
    by_id = {r.doc_id: r for r in scored}
    for i, text in rows:
        base = sum(math.log10((seen[w] + 1) / (n + v + 1)) for w in hidden_markov.tokens(text))
        assert by_id[i].base_score == pytest.approx(base)
        assert by_id[i].train_tokens == n
    held = [r for r in scored if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_forward_recursion_sums_over_all_paths():
    share = np.full(hidden_markov.CLASSES, 1 / hidden_markov.CLASSES)
    model = hidden_markov.StateModel.initial(share, states=2)
    seen = np.array([5, 9, 5], np.uint16)
    total = 0.0
    for path in np.ndindex(2, 2, 2):
        p = model.start[path[0]] * model.emit[seen[0], path[0]]
        for t in (1, 2):
            p *= model.move[path[t - 1], path[t]] * model.emit[seen[t], path[t]]
        total += p
    assert model.log10([seen, seen[:1]])[0] == pytest.approx(math.log10(total), rel=1e-6)


def test_rules_equal_plain_counts(spark, sf0001, odd):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text", "source").unionByName(
        odd.select("doc_id", "text", "source")
    )
    for r in host_rules.measure(docs).collect():
        found = words(r.text)
        windows = list(zip(found, found[1:], found[2:]))
        times = Counter(windows)
        covered = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
        lines = [x for x in (r.text or "").split("\n") if words(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(found), sum(map(len, found)), len(covered))
        assert r.n_symbols == sum((r.text or "").count(c) for c in "#*$%&|<>")
        assert r.n_dup_lines == len(lines) - len(set(lines))


def test_a_host_of_failing_documents_goes_whole(spark, empty):
    good, bad = SENTENCE, "too short"
    rows = [(i, good if i % 20 == 0 else bad, "farm") for i in range(400)]
    rows += [(1000 + i, good, f"site{i % 9}") for i in range(400)] + [(5000, good, None), (5001, bad, "tiny")]
    kept = host_rules.keep_clean_hosts(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in kept.collect()} == {1000 + i for i in range(400)} | {5000}
    assert host_rules.keep_clean_hosts(empty).columns == empty.columns


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(0)
    points = rng.standard_normal((600, 16)).astype(np.float32)
    points[100:140] = points[20]
    rows = [(i, [float(x) for x in p]) for i, p in enumerate(points)]
    odd_rows = [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16), (1060, [None] * 16), (1080, [1.0])]
    table = spark.createDataFrame(rows + odd_rows, "vec_id long, embedding array<float>")
    found: dict[int, list] = {}
    for r in vector_search.nearest(table, F.col("vec_id") % 20 == 0, k=5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    exact = points.astype(float)
    hits = 0
    for q in range(0, 600, 20):
        score = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(600), -score)) if i != q][:5]
        hits += len(set(best) & set(found[q]))
    assert set(found) == set(range(0, 600, 20))
    assert hits >= 0.98 * 30 * 5
    assert vector_search.nearest(table.limit(0), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    points = np.random.default_rng(1).standard_normal((60, 8))
    table = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    once, twice = (
        [(r.query_id, r.rank, r.vec_id) for r in vector_search.nearest(t, F.col("vec_id") < 3).orderBy("query_id", "rank").collect()]
        for t in (table, table.unionAll(table))
    )
    assert len(once) == 60 and twice == once


def test_packing_keeps_every_token_once(odd, empty):
    pieces = packing.token_pieces(odd, size=100)
    packed = packing.pack(pieces, size=100).collect()
    by_sequence: dict[int, list] = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for parts in by_sequence.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end and len(r.ids) == 4 * r.length
            end += r.length
        assert end <= 100
    assert sum(r.length for r in packed) == sum(r.length for r in pieces.collect())
    assert packing.pack_documents(empty).count() == 0


def test_ids_equal_the_vocabulary_library_on_hard_texts(spark):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    library.encode_special_tokens = True
    # Made-up texts: very long white space, and the name of a special token, which is ordinary text in a document.
    texts = ["a" + " " * 1_200_000 + "b", "\n\t" * 600_000, "a <|endoftext|> b"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found: dict[int, bytes] = {}
    for r in packing.token_pieces(docs).orderBy("doc_id", "piece").collect():
        found[r.doc_id] = found.get(r.doc_id, b"") + r.ids
    for i, text in enumerate(texts):
        ids = [*library.encode(text, add_special_tokens=False).ids, packing.END]
        assert np.frombuffer(found[i], "<u4").tolist() == ids


def test_two_fit_replaces_the_smallest():
    # 6 leaves a gap of 4; 3 fits, and then 2 + 2 fill the gap that 3 leaves open.
    assert packing.fillings({6: 1, 3: 1, 2: 2}, size=10) == [(1, Counter({6: 1, 2: 2})), (1, Counter({3: 1}))]


def test_near_duplicates_equal_brute_force(spark, sf0001, odd, empty):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    rows = [(r.doc_id, words(r.text)) for r in docs.collect()]
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, w in rows}
    links = Counter()
    for a, x in sets.items():
        for b, y in sets.items():
            if a < b and x and len(x & y) >= 0.8 * len(x | y):
                links[a] += 1
                links[b] += 1
    found = {r.doc_id: r.n_links for r in near_duplicates.near_duplicate_classes(docs).collect()}
    assert found == {i: links[i] for i in sets}
    kept = near_duplicates.keep_one_of_each(odd)
    assert kept.columns == odd.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 6, 7]
    assert near_duplicates.keep_one_of_each(empty).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    texts = [" ".join(f"{name}{i}" for i in range(20)) for name in "abcd"]
    rows = [(None, texts[0]), (None, texts[1]), (5, texts[2]), (5, texts[3]), (None, texts[0]), (6, texts[3])]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == texts


def test_blocks_of_a_large_group_lose_no_link():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(6)]
    one = near_duplicates.exact_links(sets, np.full(6, -1))
    assert one.sum() == 30 and not one.diagonal().any()
    assert near_duplicates.exact_links(sets, np.array([0, 0, 0, 1, 1, 1])).sum() == 18


def test_url_parts_rules_and_model(spark):
    # A session that has observed metrics can no longer be sent to executors, so the model must not hold it.
    spark.range(3).observe(Observation("counted"), F.count(F.lit(1)).alias("n")).collect()
    urls = [None, "no scheme", "https://WWW.Example.ORG/es/1?x", "http://a.com/de/", "http://a.com?q", "x://bad-casino.net/en"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    known = [(f"http://casino{i}.net/en/{i}", 1) for i in range(20)] + [(f"http://garden{i}.net/en/{i}", 0) for i in range(40)]
    labelled = spark.createDataFrame([*known, (None, 1), ("http://x.y/", None)], "url string, blocked int")
    rows = [tuple(r)[1:] for r in url_filter.judge_urls(pages, labelled).orderBy("page_id").collect()]
    assert [r[:3] for r in rows] == [
        ("", "", None),
        ("", "", None),
        ("www.example.org", "/es/1", "example.org/es/"),
        ("a.com", "/de/", "com/de/"),
        ("a.com", "", None),
        ("bad-casino.net", "/en", None),
    ]
    assert [r[3] for r in rows[2:4]] == ["block", "block"] and rows[5][3] == "block"
    assert {r.verdict for r in url_filter.judge_urls(pages.limit(1), labelled.limit(0)).collect()} == {"allow"}


def test_quality_on_held_out_rows(spark, sf001, odd, empty):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    scored = compression_quality.document_quality(spark, sf001).join(labels, "doc_id").where("held_out").collect()
    right = [r.predicted == r.quality for r in scored]
    assert sum(right) >= 0.93 * len(right)
    some = compression_quality.train_quality(odd, labels)
    assert compression_quality.score_quality(odd, some).where("quality_score between 0 and 1").count() == len(ODD)
    assert compression_quality.score_quality(empty, compression_quality.QualityModel()).count() == 0
