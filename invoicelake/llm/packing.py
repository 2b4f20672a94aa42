"""Packing tokenized documents into training sequences of a fixed length.

Documents are packed as they come, by bounded-space best-fit: a fixed
number of sequences is open at a time, kept in a bit set by their free space.
A piece goes to the open sequence that it fills best.  If it fits none, a new
sequence opens, and if too many are open, the fullest closes first.  Of the
pieces that arrive in one batch, the longest are placed first.

Each task packs its own rows, so no row moves between tasks.
"""

from __future__ import annotations

import base64
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_vocabulary(path: str) -> tiktoken.Encoding:
    """A byte-level BPE vocabulary from a file of ranks: a token in base64 and its id in each line.
    The tokenizer's JSON file of the same name, beside it, has the special tokens."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, lines)}
    with open(f"{os.path.splitext(path)[0]}.json", encoding="utf-8") as described:
        special = {token["content"]: token["id"] for token in json.load(described)["added_tokens"]}
    return tiktoken.Encoding("vocabulary", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


class Encoder:
    """Ids of texts by a vocabulary file (see :func:`load_vocabulary`)."""

    def __init__(self, path: str):
        self.fast, self.described, self.patient = load_vocabulary(path), f"{os.path.splitext(path)[0]}.json", None

    def ids(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # its pattern search gives up on about a million blanks in a row; this one doesn't
            self.patient = self.patient or Tokenizer.from_file(self.described)
            return np.array(self.patient.encode(text, add_special_tokens=False).ids)


class OpenSequences:
    """At most ``most`` unfinished sequences, found by their free space."""

    def __init__(self, length: int, most: int):
        self.length, self.most, self.count, self.opened = length, most, 0, 0
        self.free = 0  # bit f is set if a sequence with f free places is open
        self.by_free: dict[int, list[int]] = {}

    def _take(self, free: int) -> int:
        own = self.by_free[free]
        sequence = own.pop()
        if not own:
            self.free &= ~(1 << free)
        self.count -= 1
        return sequence

    def _keep(self, sequence: int, free: int) -> None:
        if free:
            self.by_free.setdefault(free, []).append(sequence)
            self.free |= 1 << free
            self.count += 1
            if self.count > self.most:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes

    def place(self, size: int) -> tuple[int, int]:
        """The sequence for a piece and the offset in it."""
        fitting = self.free >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            free, sequence = self.length, self.opened
            self.opened += 1
        self._keep(sequence, free - size)
        return sequence, self.length - free


def pieces(size: int, length: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document.  Only a document longer than a sequence is cut: the
    first piece takes what is left over, the others fill a sequence each."""
    first = size % length or length
    return [(0, first), *((start, length) for start in range(first, size, length))]


def pack(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", length: int = 2048,
         open_sequences: int = 2048, end: int = 0, with_ids: bool = False) -> DataFrame:
    """One row a piece of a document: ``key``, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id``, ``offset`` and, if asked for, the ``ids`` (little-endian, 32 bits each).

    A document is the ids of its text by the ``vocabulary`` file and the id ``end``; the name of a special
    token in a text is that token.  A null text counts as empty.
    Repeated rows are packed each.  A sequence holds its pieces without gaps and belongs to one task.  A task leaves at most ``open_sequences`` sequences
    with room, however much it packs.
    """
    kind = documents.schema[key].dataType.simpleString()
    closing = np.array([end], dtype="<u4").tobytes()

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, space = Encoder(vocabulary), OpenSequences(length, open_sequences)
        for batch in batches:
            found, ids = [], []
            for row, content in enumerate(batch.column(1).to_pylist()):
                coded = encoder.ids(content or "").astype("<u4").tobytes() + closing
                for piece, (start, size) in enumerate(pieces(len(coded) // 4, length)):
                    own = coded[4 * start:4 * (start + size)]
                    found.append((row, piece, start, size, zlib.crc32(own)))
                    ids.append(own if with_ids else None)
            table = np.array(found, dtype=np.int64).reshape(-1, 5)
            places = np.zeros((len(table), 2), dtype=np.int64)
            for i in np.argsort(-table[:, 3], kind="stable"):
                places[i] = space.place(int(table[i, 3]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(table[:, 0])), pa.array(table[:, 1].astype(np.int32)),
                 *map(pa.array, (*table[:, 2:].T.copy(), *places.T.copy())), pa.array(ids, pa.binary())],
                ["key", "piece", "start", "length", "ids_crc32", "sequence", "offset", "ids"])

    packed = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        fill, f"key {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence bigint, offset bigint, ids binary")
    task = F.shiftleft(F.spark_partition_id().cast("bigint"), 36)
    columns = [F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
               (task + F.col("sequence")).alias("sequence_id"), "offset"]
    return packed.select(*columns, *["ids"] * with_ids)
