"""Benchmark decontamination with an FM-index per shard of the corpus.

A window is 13 consecutive words of a benchmark item; an item of fewer words
is one window.  A document is contaminated where it repeats a window.

Documents are grouped into shards.  The words of a shard, as numbers, are
sorted into a Burrows-Wheeler transform that is kept in a wavelet tree, which
together with the sampled positions of suffixes makes an FM-index.  Each
window is found by backward search, all windows side by side, and located
through the samples.  The places found are merged into removal spans.

Words that no benchmark item has cannot lie in a window.  They are left out of
the index, and so is every stretch between them that is shorter than the
shortest window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text import words

WINDOW = 13

HITS = "struct<n_words:bigint,spans:array<struct<start:bigint,end:bigint>>,items:array<string>>"


class WaveletTree:
    """How often a symbol stands before a position, for many symbols at once."""

    def __init__(self, symbols: np.ndarray, bits: int):
        self.bits, self.counts, self.zeros = bits, [], []
        for level in reversed(range(bits)):
            ones = (symbols >> level) & 1
            self.counts.append(np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]))
            self.zeros.append(len(ones) - int(self.counts[-1][-1]))
            symbols = np.concatenate([symbols[ones == 0], symbols[ones == 1]])

    def rank(self, symbol: np.ndarray, position: np.ndarray) -> np.ndarray:
        start, end = np.zeros_like(position), position
        for level, counts, zeros in zip(reversed(range(self.bits)), self.counts, self.zeros):
            one = (symbol >> level) & 1 == 1
            start = np.where(one, zeros + counts[start], start - counts[start])
            end = np.where(one, zeros + counts[end], end - counts[end])
        return end - start

    def symbol(self, position: np.ndarray) -> np.ndarray:
        found = np.zeros_like(position)
        for level, counts, zeros in zip(reversed(range(self.bits)), self.counts, self.zeros):
            one = counts[position + 1] - counts[position] == 1
            found |= one.astype(found.dtype) << level
            position = np.where(one, zeros + counts[position], position - counts[position])
        return found


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of the suffixes in sorted order, by doubling the sorted length."""
    rank = np.unique(symbols, return_inverse=True)[1].astype(np.int64)
    length = 1
    while True:
        after = np.concatenate([rank[length:] + 1, np.zeros(min(length, len(rank)), dtype=np.int64)])[:len(rank)]
        key = rank * (len(rank) + 2) + after
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.concatenate([[0], np.cumsum(key[1:] != key[:-1])])
        if rank[order[-1]] == len(rank) - 1:
            return order
        length *= 2


class FMIndex:
    """Finds sequences of symbols (1 or more) in a text of symbols (0 or more)."""

    def __init__(self, text: np.ndarray, every: int = 8):
        text = np.append(text.astype(np.int64) + 1, 0)  # the end sorts before all else
        order = suffix_order(text)
        last = text[order - 1]
        self.tree = WaveletTree(last, int(text.max()).bit_length())
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        kept = order % every == 0
        self.sampled = np.concatenate([[0], np.cumsum(kept)])
        self.samples = order[kept]
        self.size = len(text)

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of sorted suffixes that begin with each row of ``phrases``."""
        low, high = np.zeros(len(phrases), dtype=np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            live = np.flatnonzero((step < lengths) & (low < high))
            symbol = phrases[live, lengths[live] - 1 - step] + 1
            known = symbol < len(self.before) - 1
            high[live[~known]] = low[live[~known]]
            live, symbol = live[known], symbol[known]
            first = self.before[symbol]
            low[live], high[live] = (first + self.tree.rank(symbol, end[live]) for end in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the sorted suffixes ``rows`` start: step back to a sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), dtype=np.int64)
        while True:
            away = np.flatnonzero(self.sampled[rows + 1] == self.sampled[rows])
            if not len(away):
                return self.samples[self.sampled[rows]] + steps
            symbol = self.tree.symbol(rows[away])
            rows[away] = self.before[symbol] + self.tree.rank(symbol, rows[away])
            steps[away] += 1


@dataclass
class Windows:
    """The windows of one block of benchmark items, by word numbers from 1."""

    numbers: dict[bytes, int]
    phrases: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    names: list[str]

    @classmethod
    def of(cls, items: list[tuple[str, list[bytes]]]) -> Windows:
        numbers: dict[bytes, int] = {}
        rows, names = {}, sorted({name for name, _ in items})
        place = {name: i for i, name in enumerate(names)}
        for name, found in items:
            ids = [numbers.setdefault(w, len(numbers) + 1) for w in found]
            for i in range(max(1, len(ids) - WINDOW + 1)):
                rows[place[name], tuple(ids[i:i + WINDOW])] = None
        phrases = np.zeros((len(rows), WINDOW), dtype=np.int64)
        for i, (_, phrase) in enumerate(rows):
            phrases[i, :len(phrase)] = phrase
        return cls(numbers, phrases, np.count_nonzero(phrases, axis=1), np.array([i for i, _ in rows]), names)


def shard_hits(texts: list[bytes], windows: Windows) -> list[tuple[int, np.ndarray, list[str]]]:
    """For each text of a shard: its words, the spans of words that lie in an
    occurrence of a window, and the items with such a window."""
    counts, parts, origin, documents = [], [], [], []
    shortest = int(windows.lengths.min()) if len(windows.lengths) else 0
    for n, raw in enumerate(texts):
        found = words(raw)
        counts.append(len(found))
        if not shortest or not found:
            continue
        ids = np.fromiter(map(windows.numbers.get, found, repeat(0)), np.int64, len(found))
        edges = np.flatnonzero(np.diff(np.concatenate([[0], ids != 0, [0]])))
        for start, end in zip(edges[::2], edges[1::2]):
            if end - start >= shortest:
                parts += [ids[start:end], [0]]  # a 0 keeps stretches apart
                origin += [np.arange(start, end), [-1]]
                documents += [np.full(end - start, n), [n]]
    spans: list[np.ndarray] = [np.zeros((0, 2), dtype=np.int64)] * len(texts)
    names: list[list[str]] = [[]] * len(texts)
    if parts:
        index = FMIndex(np.concatenate(parts))
        origin, documents = np.concatenate(origin), np.concatenate(documents)
        low, high = index.search(windows.phrases, windows.lengths)
        size = high - low
        phrase = np.repeat(np.arange(len(size)), size)
        at = index.locate(np.arange(len(phrase)) - np.repeat(np.cumsum(size) - size, size) + low[phrase])
        owner, start = documents[at], origin[at]
        order = np.lexsort((start, owner))
        cuts = np.flatnonzero(np.diff(owner[order])) + 1
        for group in np.split(order, cuts) if len(order) else []:
            begin, end = start[group], start[group] + windows.lengths[phrase[group]]
            reach = np.maximum.accumulate(end)
            first = np.concatenate([[True], begin[1:] > reach[:-1]])
            last = np.concatenate([first[1:], [True]])
            spans[owner[group[0]]] = np.stack([begin[first], reach[last]], axis=1)
            names[owner[group[0]]] = [windows.names[i] for i in np.unique(windows.item[phrase[group]])]
    return list(zip(counts, spans, names))


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching spans of one document joined."""
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(a, b) for a, b in merged]


def benchmark_blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of bounded size.  A longer item is cut where both
    parts together still hold each of its windows."""
    block, size = [], 0
    rows = benchmark.where(F.col(text).isNotNull()).select(F.coalesce(F.col(item).cast("string"), F.lit("")),
                                                           F.col(text).cast("binary"))
    for name, raw in rows.toLocalIterator():
        found = words(bytes(raw))
        for i in range(0, max(1, len(found) - WINDOW + 1) if found else 0, block_words):
            part = found[i:i + block_words + WINDOW - 1]
            if block and size + len(part) > block_words:
                yield block
                block, size = [], 0
            block.append((name, part))
            size += len(part)
    if block:
        yield block


def find_windows(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                 item_text: str = "text", into: str = "benchmark_hits", block_words: int = 1_000_000,
                 shard_bytes: int = 16 << 20) -> DataFrame:
    """``documents`` with a struct column ``into``: ``n_words``, the merged
    ``spans`` of words that repeat a window (end exclusive), and the ``items`` whose windows occur.

    A null or empty text has no words and no hits.  Repeated rows are judged
    each by itself, items that share an id count as one, and an item without
    an id goes by the empty name.  All columns of ``documents`` stay; one named as
    ``into`` is replaced.  The benchmark travels to the tasks in blocks of
    ``block_words`` words, so that its size does not matter to their memory.
    """
    searched = documents.withColumn(into, F.lit(None).cast(HITS))
    blocks = benchmark_blocks(benchmark, item, item_text, block_words)
    for block in chain([next(blocks, [])], blocks):  # an empty benchmark still gives every text its word count
        searched = searched.withColumn(into, _search(F.col(text), F.col(into), Windows.of(block), shard_bytes))
    return searched


def _search(text: Column, known: Column, windows: Windows, shard_bytes: int) -> Column:
    def judged(shard: list[bytes], before: list[dict | None]) -> list[dict]:
        rows = []
        for (count, spans, items), old in zip(shard_hits(shard, windows), before):
            spans = [(int(a), int(b)) for a, b in spans]
            if old:
                spans = merge_spans(spans + [(s["start"], s["end"]) for s in old["spans"]])
                items = sorted({*items, *old["items"]})
            rows.append({"n_words": count, "spans": [{"start": a, "end": b} for a, b in spans], "items": items})
        return rows

    @F.arrow_udf(HITS)
    def search(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, hits in batches:
            rows, shard, before, size = [], [], [], 0
            for raw, old in zip(texts.to_pylist(), hits.to_pylist()):
                shard.append(raw or b"")
                before.append(old)
                size += len(shard[-1])
                if size >= shard_bytes:
                    rows += judged(shard, before)
                    shard, before, size = [], [], 0
            rows += judged(shard, before)
            yield pa.array(rows, HITS_ARROW)

    return search(text.cast("binary"), known)


HITS_ARROW = pa.struct([
    ("n_words", pa.int64()),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def hit_words(hits: Column) -> Column:
    """How many words the spans of ``find_windows`` cover."""
    return F.aggregate(hits["spans"], F.lit(0).cast("bigint"), lambda total, s: total + s["end"] - s["start"])


def is_contaminated(hits: Column) -> Column:
    """At least one word in twenty repeats the benchmark."""
    return (hit_words(hits) > 0) & (20 * hit_words(hits) >= hits["n_words"])
