"""Operators on text: against brute force, round trips and held-out accuracy,
on small rows made up for the tests, odd ones included."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from invoicelake.llm import decontaminate, lm_score, near_dedup, packing, quality, queries
from invoicelake.llm.text import WordHashes, words

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


@pytest.fixture(scope="module")
def odd_documents(spark):
    """Null and empty texts, repeated rows and keys, a long text, and columns named like results."""
    rng = random.Random(4)
    draw = lambda n: " ".join(f"w{rng.randrange(400)}" for _ in range(n))
    base = draw(300)
    rows = [(1, base), (2, base + " more"), (3, None), (4, ""), (5, ""), (6, base), (6, base), (None, draw(40)),
            (None, None), (7, draw(60_000)), (8, "!!!"), (9, draw(3)), (10, draw(200))]
    frame = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], SCHEMA)
    return frame.withColumns({"keep": F.lit(1), "benchmark_hits": F.lit("x"), "score": F.lit("y")})


def test_fm_index_finds_what_a_scan_finds():
    rng = random.Random(3)
    for _ in range(60):
        draw = lambda n: [rng.choice([b"a", b"b", b"c", b"dd"]) for _ in range(n)]
        items = [(str(i % 3), draw(rng.choice([1, 3, 12, 13, 14, 20]))) for i in range(rng.randint(1, 4))]
        texts = [b" ".join(draw(rng.choice([0, 5, 40])) + rng.choice(items)[1][:rng.randint(1, 20)]) for _ in range(4)]
        for text, (count, spans, names) in zip(texts, decontaminate.shard_hits(texts, decontaminate.Windows.of(items))):
            found, hit, hit_items = words(text), set(), set()
            for name, item in items:
                for window in (item[i:i + 13] for i in range(max(1, len(item) - 12))):
                    for at in range(len(found) - len(window) + 1):
                        if found[at:at + len(window)] == window:
                            hit |= set(range(at, at + len(window)))
                            hit_items.add(name)
            assert (count, {w for a, b in spans for w in range(a, b)}, set(names)) == (len(found), hit, hit_items)


def test_benchmark_in_several_blocks_gives_the_same_hits(spark, odd_documents):
    item = odd_documents.where("doc_id = 1").select(F.lit(5).alias("item_id"), "text")
    item = item.unionByName(odd_documents.where("doc_id = 9").select(F.lit(6).alias("item_id"), "text"))
    results = [decontaminate.find_windows(odd_documents, item, block_words=size).select("doc_id", "benchmark_hits").collect()
               for size in (1_000_000, 20)]
    assert results[0] == results[1]
    by_id = {r[0]: r[1] for r in results[0]}
    assert [tuple(s) for s in by_id[2]["spans"]] == [(0, 300)] and by_id[2]["n_words"] == 301
    assert by_id[3]["n_words"] == 0 and by_id[9]["items"] == ["6"]
    empty = decontaminate.find_windows(odd_documents, item.limit(0)).select("benchmark_hits.*").collect()
    assert len(empty) == odd_documents.count() and not any(r["spans"] for r in empty)


def test_signature_agreement_is_the_weighted_similarity():
    rng = np.random.default_rng(1)
    keys, counts = rng.integers(0, 2 ** 62, 300).astype(np.uint64), rng.integers(1, 9, 300)
    fewer = np.maximum(0, counts - (np.arange(300) < 80) * rng.integers(0, 9, 300))
    exact = np.minimum(counts, fewer).sum() / counts.sum()
    a, b = near_dedup.signature(keys, counts, 4096), near_dedup.signature(keys[fewer > 0], fewer[fewer > 0], 4096)
    assert abs((a == b).mean() - exact) < 0.03
    assert near_dedup.similarity(near_dedup.bag(keys, counts), near_dedup.bag(keys[fewer > 0], fewer[fewer > 0])) == pytest.approx(exact)


def test_near_duplicate_classes_equal_brute_force(spark, small_tables):
    rows = queries.read(spark, small_tables, "documents").select("doc_id", "text").collect()
    hashes, bags = WordHashes(), {}
    for r in rows:
        keys, counts = near_dedup.shingles(hashes.of(words((r["text"] or "").encode())))
        bags[r["doc_id"]] = Counter(dict(zip(keys.tolist(), counts.tolist())))
    root = {i: i for i in bags}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a in bags:
        for b in bags:
            shared = sum((bags[a] & bags[b]).values()) if a < b else 0
            if shared and shared >= 0.8 * (sum(bags[a].values()) + sum(bags[b].values()) - shared):
                first, second = sorted((find(a), find(b)))
                root[second] = first
    found = {r["doc_id"]: r["class_id"] for r in queries.document_near_duplicates(spark, small_tables).collect()}
    assert found == {i: find(i) for i in bags}


def test_similar_texts_are_found_among_many_nearly_similar_ones(spark):
    """A third of the texts or more share a band, and all but a few pairs are just not similar enough."""
    rng = random.Random(5)
    draw = lambda n: [f"w{rng.randrange(10 ** 6)}" for _ in range(n)]
    boilerplate, texts, pairs = draw(400), 2000, 8
    both = [draw(9) for _ in range(texts)]
    rows = [(i, " ".join(boilerplate + both[i % texts] + draw(44)), "en", "s", 0) for i in range(texts + pairs)]
    found = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicates(spark, spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: i % texts for i in range(texts + pairs)}


def test_texts_without_a_partner_in_the_first_look_are_still_compared(spark, odd_documents, monkeypatch):
    first_look, looks = near_dedup.neighbour_pairs, []

    def finds_nothing_at_first(places):
        looks.append(places)
        return first_look(places).limit(0) if len(looks) == 1 else first_look(places)

    monkeypatch.setattr(near_dedup, "neighbour_pairs", finds_nothing_at_first)
    found = near_dedup.near_duplicates(spark, odd_documents.where("doc_id in (1, 2, 10)"))
    assert {r["doc_id"]: r["class_id"] for r in found.collect()} == {1: 1, 2: 1, 10: 10}


def test_one_row_of_each_class_stays(spark, odd_documents):
    classes = near_dedup.near_duplicates(spark, odd_documents)
    assert classes.count() == odd_documents.count()
    kept = near_dedup.keep_one(odd_documents, classes)
    assert kept.columns == odd_documents.columns
    assert sorted(str(r[0]) for r in kept.select("doc_id").collect()) == sorted(map(str, [1, 3, 4, None, None, 7, 8, 9, 10]))


def test_pieces_hold_the_ids_of_the_tokenizer(spark, odd_documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    odd = odd_documents.where("doc_id in (1, 3, 4, 7)").unionByName(odd_documents.limit(1).withColumns(
        {"doc_id": F.lit(99).cast("bigint"), "text": F.lit("  a\n\n b's <|endoftext|> é　x 12!  ")}))
    texts = {r["doc_id"]: r["text"] for r in odd.collect()}
    rows = packing.pack(odd, queries.vocabulary_file(), with_ids=True).collect()
    places = {}
    for key, text in texts.items():
        own = sorted((r for r in rows if r["doc_id"] == key), key=lambda r: r["piece"])
        ids = np.frombuffer(b"".join(bytes(r["ids"]) for r in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert all(r["length"] == 2048 for r in own[1:])
    for r in rows:
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 2048


def test_a_million_blanks_are_encoded():
    text = "a" + " " * 2_000_000 + "b"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert packing.Encoder(queries.vocabulary_file()).ids(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    documents = queries.read(spark, tables, "documents").select("doc_id", "lang")
    told = queries.document_languages(spark, tables).where("held_out").join(documents.where("lang is not null"), "doc_id")
    assert told.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    judged = queries.document_quality(spark, tables).where("held_out").join(queries.read(spark, tables, "labels"), "doc_id")
    assert judged.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.9


def test_empty_and_unlabelled_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    assert near_dedup.near_duplicates(spark, none).count() == 0
    assert quality.fit(odd_documents, spark.createDataFrame([], "doc_id BIGINT, quality INT"), "doc_id", "quality") is None
    assert lm_score.fit(none).score(np.array([1, 2])) < 0
    scored = odd_documents.select("doc_id", lm_score.score(F.col("text"), lm_score.fit(odd_documents)).alias("s"))
    assert scored.where("doc_id = 3").first()["s"] == (0, 0.0)


def test_likelihood_looks_at_the_text_around_a_word(spark):
    # texts made up for this test: the first word tells the last, whatever stands between
    rng = random.Random(6)
    between = lambda n: " ".join(rng.choice("so it is that by now we can say".split()) for _ in range(n))
    texts = [(f"{a} {between(n)} {b}",) for a, b in [("red", "apple"), ("blue", "berry")] for n in (1, 2, 9) for _ in range(10_000)]
    model = lm_score.fit(spark.createDataFrame(texts, "text STRING"))
    score = lambda text: model.score(lm_score.buckets(WordHashes(), text.encode()))
    for n in (1, 2, 9):
        for first, last, other in ("red", "apple", "berry"), ("blue", "berry", "apple"):
            fillers = [between(n) for _ in range(20)]
            assert np.mean([score(f"{first} {f} {last}") - score(f"{first} {f} {other}") for f in fillers]) > 0.2


def test_likelihood_of_every_word_adds_up_to_one():
    counts = np.random.default_rng(1).integers(0, 50, lm_score.BUCKETS)
    model = lm_score.PseudoLikelihood(counts)
    network = model.network
    network.use(np.random.default_rng(2).normal(0, 0.3, len(network.parameters)).astype(np.float32))
    alone = [network.log_likelihood(np.array([unit])) for unit in range(lm_score.UNITS)]  # nothing but edges around
    assert abs(np.exp(np.array(alone)[model.units] + model.of_unit).sum() - 1) < 1e-3


def test_likelihood_of_long_texts_is_that_of_one_slice(monkeypatch):
    network = lm_score.WordNetwork(np.ones(lm_score.UNITS))
    network.use(np.random.default_rng(2).normal(0, 0.3, len(network.parameters)).astype(np.float32))
    units = np.random.default_rng(3).integers(0, lm_score.UNITS, 1000)
    whole = network.log_likelihood(units)
    monkeypatch.setattr(lm_score, "SLICE", 64)
    assert abs(network.log_likelihood(units) - whole) < 1e-4 * abs(whole)
