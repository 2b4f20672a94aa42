"""Token counts, token alignment and spelling variants against brute force, on texts made up for the tests."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from invoicelake.llm import spelling, token_alignment, token_counts

PARTS = ["a", "e", "th", " ", " ", "  ", "\n", "in", "ing", ".", "é", "漢", "1", "\r", ";", "\t", "'s", "　", "\xa0", "\x1c", "😀", "ß", "<s>"]


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def odd_texts():
    rng = random.Random(1)
    drawn = ["".join(rng.choice(PARTS) for _ in range(rng.randint(1, 40))) for _ in range(200)]
    return [None, "", " ", "x", "x ", "a▁b ▁ c", "<|endoftext|> </s> <0x41>", "\x00 a", " " * 50 + "x" + " " * 40, "a" * 300, "same", "same",
            "word " * 3000, *drawn]


@pytest.fixture(scope="module")
def odd_rows(spark, odd_texts):
    """Repeated rows, a null key, and columns named like results."""
    rows = [(i if i else None, text, "x") for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id BIGINT, text STRING, n_tokens STRING").withColumns({"key": F.lit(1), "pair": F.lit(2)})


def test_counts_of_every_prefix_equal_encoding_it(spark, odd_rows):
    model = vocabulary("piece_bpe_32k.model")
    encode = SentencePieceProcessor(model_file=model).encode
    counts = F.col("counts")
    found = (odd_rows.where("doc_id is null or length(text) < 400")
             .withColumn("counts", token_counts.prefix_token_counts(F.col("text"), model))
             .select("text", "counts", token_counts.longest_prefix(counts, 7).alias("fit"), token_counts.tokens_of_prefix(counts, 3).alias("three"),
                     token_counts.token_budget(F.col("text"), model, 7).alias("budget")).collect())
    for row in found:
        text = row["text"] or ""
        expected = [len(encode(text[:n])) for n in range(len(text) + 1)]
        assert row["counts"] == expected
        assert row["three"] == (expected[3] if len(text) >= 3 else None)
        fitting = max(n for n, tokens in enumerate(expected) if tokens <= 7)
        assert row["fit"] == fitting and row["budget"] == (expected[-1], fitting)


def test_a_model_with_normalisation_is_refused(tmp_path):
    from sentencepiece import sentencepiece_model_pb2
    with open(vocabulary("piece_bpe_32k.model"), "rb") as file:
        described = sentencepiece_model_pb2.ModelProto.FromString(file.read())
    described.normalizer_spec.remove_extra_whitespaces = True
    (tmp_path / "other.model").write_bytes(described.SerializeToString())
    with pytest.raises(ValueError):
        token_counts.PrefixTables(str(tmp_path / "other.model"))


def aligned_by_brute_force(text, left, right, left_bytes, right_bytes):
    """Groups of a text as lists of ids, by the joined bytes of both sides; None if they differ from the text."""
    if not text:
        return None
    a, b = left.encode(" " + text, add_special_tokens=False).ids, right.encode(text)
    ends = []
    for ids, own in ((a, left_bytes), (b, right_bytes)):
        joined = [own[i] for i in ids]
        if b"".join(joined) != (" " + text).encode():
            return None
        ends.append(np.cumsum(list(map(len, joined))))
    groups, before = [], 0
    for cut in sorted(set(ends[0].tolist()) & set(ends[1].tolist())):
        groups.append([[i for i, end in zip(ids, own) if before < end <= cut] for ids, own in zip((a, b), ends)])
        before = cut
    return groups


@pytest.mark.parametrize("frequent_pairs", [300_000, 20])
def test_alignment_equals_brute_force(spark, odd_rows, odd_texts, frequent_pairs):
    paths = vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")
    left, right = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    left.encode_special_tokens = True
    known = token_alignment.Aligner(*paths)
    all_groups = [aligned_by_brute_force(t, left, right, known.left_bytes, known.right_bytes) for t in odd_texts]
    links = [[(x, y) for a, b in groups or [] for x in a for y in b] for groups in all_groups]
    spread = Counter(pair for own in links for pair in set(own))
    highest = {}
    for (x, _), n in spread.items():
        highest[x] = max(n, highest.get(x, 0))
    found = {r["doc_id"]: r for r in token_alignment.align_tokens(spark, odd_rows, *paths, frequent_pairs=frequent_pairs).collect()}
    assert len(found) == len(odd_texts)
    for i, (groups, own) in enumerate(zip(all_groups, links)):
        spelled = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups or [])
        expected = (sum(len(a) for a, _ in groups or []), sum(len(b) for _, b in groups or []), len(groups or []), len(own),
                    sum(spread[p] == highest[p[0]] for p in own), sum(spread[p] for p in own),
                    hashlib.sha256(spelled.encode()).hexdigest() if groups else "")
        assert tuple(found[i or None])[1:] == expected, repr(odd_texts[i])


def test_no_texts_to_align(spark, odd_rows):
    assert token_alignment.align_tokens(spark, odd_rows.limit(0), vocabulary("byte_bpe_50k.json"), vocabulary("piece_bpe_32k.model")).count() == 0


def one_character_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


@pytest.mark.parametrize("most_in_half", [50_000, 5])
def test_spelling_variants_equal_brute_force(spark, most_in_half):
    rng = random.Random(2)
    draw = lambda: "".join(rng.choice("abé") for _ in range(rng.randint(4, 8)))
    counts = {draw(): rng.choice([1, 2, 3, 3, 4, 7, 20, 60]) for _ in range(700)}
    rows = spark.createDataFrame([(w, n) for w, n in counts.items()] + [(None, 5)], "word STRING, n INT")
    rows = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if one_character_apart(w, v)] for w in words}
    forms = {}
    for w, own in near.items():
        best = min(own, key=lambda v: (-words[v], v), default=None)
        forms[w] = best if best and words[best] >= 2 * words[w] else None
    found = {r["word"]: r for r in spelling.spelling_variants(spark, rows, most_in_half=most_in_half).collect()}
    assert set(found) == set(words) and any(forms.values())
    for w, row in found.items():
        root = w
        while forms[root]:
            root = forms[root]
        assert tuple(row) == (w, forms[w], root, words[w], len(near[w]), words.get(forms[w])), w


def test_no_words(spark):
    assert spelling.spelling_variants(spark, spark.createDataFrame([(None,), ("",), ("short",)], "word STRING")).count() == 0
    runs = spark.createDataFrame([("Éa-B×c 1d",), (None,), ("",)], "text STRING").select(spelling.word_runs(F.col("text")))
    assert [r[0] for r in runs.collect()] == [["Éa", "b×c", "d"], [], []]
