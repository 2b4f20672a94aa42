"""Which tokens of two tokenizers cover the same part of a text.

A byte-level vocabulary and a sentencepiece vocabulary cut a text at different
places.  Where both cut, a group of tokens on either side covers the same
bytes, and every token of one side is linked to every token of the other.

The tokenizers report which characters a token covers.  These spans cut the
text at once, but several tokens can share a character, and a byte that stands
for itself has no span of its own; there the decoded bytes of the tokens say
where each ends.  Both sides always cut where a word ends and a space follows,
so each different word is aligned once in a task and texts are put together
from their words.

How often an id pair is linked is counted over all texts.  The most frequent
pairs, a fixed number, are sent to all tasks; the texts' other pairs are rare
and meet their counts through a shuffle without hot keys.
"""

from __future__ import annotations

import hashlib
import json
import re
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from invoicelake.session import run_folder

WORD_END = re.compile(r"(?<=\S)(?= )")
NO_PAIRS = np.zeros((2, 0), dtype=np.int64)
Alignment = tuple[int, int, int, int, str, bytes, bytes]


def byte_alphabet() -> dict[str, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones
    stand for themselves, the others follow from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(others)}


def token_ends(begins: list[int], ends: list[int], sizes: list[int], byte_at: list[int] | None) -> list[int]:
    """Where each token ends, in bytes.

    ``begins`` and ``ends`` are the spans that a tokenizer reports, ``byte_at`` the byte of each place in them
    (None if they count bytes).  A span's end counts if the next token begins there or later and the span isn't
    empty; else the tokens share a character, and their decoded ``sizes`` lead on from the one before.
    """
    found, at = [], 0
    for begin, end, size, following in zip(begins, ends, sizes, [*begins[1:], ends[-1]]):
        if begin < end <= following:
            at = byte_at[end] if byte_at else end
        else:
            at += size
        found.append(at)
    return found


class Aligner:
    """Aligns words by a byte-level vocabulary (``tokenizers``, JSON) and a ``sentencepiece`` model that puts a
    space before a text.  About twice ``remembered`` words are kept."""

    def __init__(self, byte_level: str, pieces: str, remembered: int = 120_000):
        self.left = Tokenizer.from_file(byte_level)
        self.left.encode_special_tokens = True
        described = sentencepiece_model_pb2.ModelProto()
        with open(pieces, "rb") as model:
            described.ParseFromString(model.read())
        described.normalizer_spec.add_dummy_prefix = False  # words come with the space before them
        self.right = SentencePieceProcessor(model_proto=described.SerializeToString())
        alphabet = byte_alphabet()
        with open(byte_level, encoding="utf-8") as described:
            added = {token["id"]: token["content"].encode() for token in json.load(described)["added_tokens"]}
        self.left_bytes = {i: added[i] if i in added else bytes(map(alphabet.__getitem__, name))
                           for name, i in self.left.get_vocab().items()}
        pieces_by_id = map(self.right.id_to_piece, range(self.right.get_piece_size()))
        self.right_bytes = [bytes([int(name[1:-1], 16)]) if self.right.is_byte(i) else name.replace("▁", " ").encode()
                            for i, name in enumerate(pieces_by_id)]
        self.names = list(map(str, range(max(max(self.left_bytes) + 1, len(self.right_bytes)))))
        self.remembered, self.words, self.older = remembered, {}, {}

    def align(self, word: str, encoding, found) -> Alignment | None:
        """Tokens on both sides, groups, links, the groups as text, and the linked id pairs (``left << 32 | right``)
        with how often each is linked, both as 64-bit integers, from the two encodings of a word; None if one of them
        doesn't give back its bytes."""
        a, spans, found = encoding.ids, encoding.offsets, found.pieces
        b, a_ends, b_ends = [p.id for p in found], [end for _, end in spans], [p.end for p in found]
        a_bytes, b_bytes = [self.left_bytes[i] for i in a], [self.right_bytes[i] for i in b]
        if not b"".join(a_bytes) == b"".join(b_bytes) == word.encode():
            return None
        if not word.isascii():
            byte_at = list(accumulate([1 if c < "\x80" else len(c.encode()) for c in word], initial=0))
            a_ends = token_ends([begin for begin, _ in spans], a_ends, list(map(len, a_bytes)), byte_at)
            b_ends = token_ends([p.begin for p in found], b_ends, list(map(len, b_bytes)), None)
        names, groups, pairs, counts = self.names, [], [], []
        i = j = first_i = first_j = 0
        while i < len(a) and j < len(b):
            behind = a_ends[i] - b_ends[j]
            i, j = i + (behind <= 0), j + (behind >= 0)
            if behind:
                continue
            if i - first_i == j - first_j == 1:  # most groups
                x, y = a[first_i], b[first_j]
                groups.append(f"{names[x]}|{names[y]}")
                pairs.append(x << 32 | y)
                counts.append(1)
            else:
                own_a, own_b = a[first_i:i], b[first_j:j]
                groups.append(f"{','.join([names[x] for x in own_a])}|{','.join([names[y] for y in own_b])}")
                if len(own_a) * len(own_b) <= 100:
                    own = [x << 32 | y for x in own_a for y in own_b]
                    pairs += own
                    counts += [1] * len(own)
                else:
                    own_b = Counter(own_b)
                    for x, n in Counter(own_a).items():
                        pairs += [x << 32 | y for y in own_b]
                        counts += [n * m for m in own_b.values()]
            first_i, first_j = i, j
        return len(a), len(b), len(groups), sum(counts), ";".join(groups), array("q", pairs).tobytes(), array("q", counts).tobytes()

    def learn(self, words: set[str]) -> None:
        """Have the alignments of ``words`` at hand; those not used for long are forgotten."""
        if len(self.words) > self.remembered:
            self.older, self.words = self.words, {}
        new = []
        for word in words.difference(self.words):
            if word in self.older:
                self.words[word] = self.older[word]
            else:
                new.append(word)
        for word, *both in zip(new, self.left.encode_batch(new, add_special_tokens=False),
                               self.right.encode(new, return_type="proto", num_threads=1)):
            self.words[word] = self.align(word, *both)

    def of_texts(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, int, str, np.ndarray]]:
        """The alignment of each text, its groups hashed and its different pairs in a table with their links."""
        cut = [WORD_END.split(" " + text) if text else [] for text in texts]
        self.learn({word for words in cut for word in words})
        for words in cut:
            found = list(map(self.words.__getitem__, words))
            if not found or None in found:
                yield 0, 0, 0, 0, "", NO_PAIRS
                continue
            n_a, n_b, groups, links, spelled, pairs, counts = zip(*found)
            codes, counts = np.frombuffer(b"".join(pairs), np.int64), np.frombuffer(b"".join(counts), np.int64)
            order = np.argsort(codes, kind="stable")
            codes = codes[order]
            first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]]))
            yield (sum(n_a), sum(n_b), sum(groups), sum(links), hashlib.sha256(";".join(spelled).encode()).hexdigest(),
                   np.stack([codes[first], np.add.reduceat(counts[order], first)]))


@lru_cache(maxsize=1)
def load_aligner(byte_level: str, pieces: str) -> Aligner:
    """The aligner of two vocabularies, kept for the next tasks of the same worker."""
    return Aligner(byte_level, pieces)


def aligned_texts(texts: DataFrame, byte_level: str, pieces: str, key: str = "doc_id", text: str = "text",
                  at_once: int = 500) -> DataFrame:
    """One row a text: ``key``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``groups_sha256`` and the linked id
    pairs as arrays ``pair`` (the left id in the upper 32 bits) and ``links``, how often each is linked.

    A null or empty text, or one that a tokenizer doesn't give back, has no tokens: zeros and empty values.
    """
    kind = texts.schema[key].dataType.simpleString()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = load_aligner(byte_level, pieces)
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                own = batch.slice(start, at_once)
                *counts, spelled, tables = zip(*aligner.of_texts(own.column(1).to_pylist()))
                offsets = pa.array(np.cumsum([0, *(t.shape[1] for t in tables)]), pa.int32())
                codes, links = np.concatenate(tables, axis=1)
                yield pa.RecordBatch.from_arrays(
                    [own.column(0), *(pa.array(c, pa.int64()) for c in counts), pa.array(spelled),
                     pa.ListArray.from_arrays(offsets, codes), pa.ListArray.from_arrays(offsets, links)],
                    ["key", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pair", "links"])

    return texts.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        align, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, "
               "pair array<bigint>, links array<bigint>").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """``pair``, ``n_texts`` that link it, and ``best``: 1 if no pair of the same left id is in more texts."""
    counted = aligned.select(F.explode("pair").alias("pair")).groupBy("pair").agg(F.count("*").alias("n_texts"))
    left = F.shiftright("pair", 32)
    highest = counted.groupBy(left.alias("left")).agg(F.max("n_texts").alias("highest"))
    return counted.join(highest, left == F.col("left")).select(
        "pair", "n_texts", (F.col("n_texts") == F.col("highest")).cast("int").alias("best"))


def align_tokens(spark: SparkSession, texts: DataFrame, byte_level: str, pieces: str, key: str = "doc_id",
                 text: str = "text", frequent_pairs: int = 300_000) -> DataFrame:
    """One row a text: its tokens by both vocabularies, groups and links, and over its links ``n_best`` (those
    whose pair is the most widespread of its left id) and ``count_sum`` (the texts that hold each pair, added up).

    Repeated rows count as texts of their own; other columns are dropped; an empty table gives an empty result.
    The ``frequent_pairs`` most widespread pairs are broadcast, whatever the size of the corpus; any other pair
    is in few texts and is joined by its own value.
    """
    folder = run_folder(spark, "token-alignment")
    aligned_texts(texts, byte_level, pieces, key, text).withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    aligned = spark.read.parquet(f"{folder}/texts")
    pair_counts(aligned).write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")
    frequent = pairs.orderBy(F.desc("n_texts"), "pair").limit(frequent_pairs)
    frequent.write.parquet(f"{folder}/frequent")
    frequent = spark.read.parquet(f"{folder}/frequent")
    rare = pairs.join(F.broadcast(frequent), "pair", "left_anti")
    linked = aligned.select("row", F.inline(F.arrays_zip("pair", "links")))

    def totals(found: DataFrame) -> DataFrame:
        return found.groupBy("row").agg(F.sum(F.col("links") * F.col("best")).alias("n_best"),
                                        F.sum(F.col("links") * F.col("n_texts")).alias("count_sum"))

    common = totals(linked.join(F.broadcast(frequent), "pair"))
    others = totals(linked.join(F.broadcast(frequent), "pair", "left_anti").join(rare.hint("shuffle_hash"), "pair"))
    sums = common.unionByName(others).groupBy("row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    none = F.lit(0).cast("bigint")
    return aligned.drop("pair", "links").join(sums, "row", "left").select(
        key, "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
        F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256")
