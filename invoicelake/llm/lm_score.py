"""Scoring documents by masked pseudo-likelihood.

A network predicts every word of a text while that word is masked: from the words before
and after it, each by its distance, and from all other words of the text.  A
document's score is the sum of the logarithms of these probabilities; text that
reads like the rest of the corpus scores high for its length.

Words are hashed into buckets.  The most frequent buckets are units of their own, the
others share units of about equal mass and get their share of the unit's probability.
Units are the leaves of a binary tree; at each node on the way to a leaf the network
decides between left and right, so the probabilities of all words add up to 1.

Frequencies are counted over the whole corpus, and the network learns from every word of it.
In each round the tasks train copies of it on their texts; Spark averages the copies, and
the next round goes on from there with other texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text import WordHashes, words

BUCKETS = 1 << 17
DEPTH = 13
UNITS = 1 << DEPTH
EDGE = UNITS  # stands before the first word of a text and after the last
REACH = 4  # words on either side that count by their distance
DISTANCES = [d for d in range(2 * REACH + 1) if d != REACH]
SLICE = 4096  # words computed at once
STEP = 2048  # words after which a copy of the network changes, at least
ROUNDS = 4
COPY_WORDS = 500_000  # about as many words, at least, train one copy of the network in a round
PART = 1 << 14  # parameters averaged together

# The tree's nodes are numbered from 1, those below node i are 2i and 2i + 1; the leaves follow the nodes.
# For each unit: the nodes from the root on, and 1 where the way goes on to the right, -1 where to the left.
PATHS = np.arange(UNITS, 2 * UNITS)[:, None] >> np.arange(DEPTH, 0, -1)
SIDES = ((np.arange(UNITS, 2 * UNITS)[:, None] >> np.arange(DEPTH - 1, -1, -1) & 1) * 2 - 1).astype(np.float32)


def runs(ordered: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))


class WordNetwork:
    """Probabilities of units, given all other words of their text."""

    def __init__(self, mass: np.ndarray, size: int = 16, seed: int = 5):
        """``mass``: how often each unit occurs.  Before training this alone decides."""
        tree = np.concatenate([np.zeros(UNITS), mass])
        for node in range(UNITS - 1, 0, -1):
            tree[node] = tree[2 * node] + tree[2 * node + 1]
        right, left = tree[1::2].copy(), tree[::2].copy()
        right[0] = left[0] = 1
        self.sizes = [(UNITS + 1, size), (len(DISTANCES), size), (1, size), (UNITS, size), (UNITS, 1)]
        words = np.random.default_rng(seed).normal(0, 0.1, self.sizes[0])
        self.use(np.concatenate([words.ravel(), np.full(len(DISTANCES) * size, 0.5), np.ones(size),
                                 np.zeros(UNITS * size), np.log(right / left)]).astype(np.float32))

    def use(self, parameters: np.ndarray) -> None:
        self.parameters = parameters
        self.words, self.near, self.far, self.nodes, self.bias = self.views(parameters)

    def views(self, flat: np.ndarray) -> list[np.ndarray]:
        ends = np.cumsum([a * b for a, b in self.sizes])[:-1]
        return [part.reshape(size) for part, size in zip(np.split(flat, ends), self.sizes)]

    def slices(self, units: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """For each slice of a text: the text's length, the slice's units, their vectors with those of ``REACH`` words
        on either side, the mean of all other words of the text, and what the network makes of both."""
        edge = np.full(REACH, EDGE)
        padded = np.concatenate([edge, units, edge])
        total = sum(self.words.take(units[at:at + SLICE], 0).sum(0) for at in range(0, len(units), SLICE))
        for at in range(0, len(units), SLICE):
            own = units[at:at + SLICE]
            vectors = self.words.take(padded[at:at + len(own) + 2 * REACH], 0)
            others = (total - vectors[REACH:REACH + len(own)]) / np.float32(max(1, len(units) - 1))
            context = self.far * others
            for weight, d in zip(self.near, DISTANCES):
                context += weight * vectors[d:d + len(own)]
            yield len(units), own, vectors, others, context

    def log_likelihood(self, units: np.ndarray) -> float:
        """The summed log-probability of a text's units, each predicted from the others."""
        total = 0.0
        for _, own, _, _, context in self.slices(units):
            path = PATHS.take(own, 0)
            votes = np.matmul(self.nodes.take(path, 0), context[:, :, None])[:, :, 0] + self.bias.take(path)
            total -= float(np.log1p(np.exp(-votes * SIDES.take(own, 0))).sum(dtype=np.float64))
        return total

    def gradient(self, slices: list[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """How the parameters change the loss, summed over all words of ``slices``."""
        change = np.zeros_like(self.parameters)
        words, near, far, nodes, bias = self.views(change)
        own, context = np.concatenate([s[1] for s in slices]), np.concatenate([s[4] for s in slices])
        order = np.argsort(own.astype(np.uint16), kind="stable")
        own, context = own.take(order), context.take(order, 0)
        path = PATHS.take(own, 0)
        at_nodes = self.nodes.take(path, 0)
        votes = np.matmul(at_nodes, context[:, :, None])[:, :, 0] + self.bias.take(path)
        error = (1 / (1 + np.exp(-votes)) - (SIDES.take(own, 0) > 0)).astype(np.float32)
        back = np.empty_like(context)
        back[order] = np.matmul(error[:, None], at_nodes)[:, 0]
        for level in range(DEPTH):
            first = runs(path[:, level])
            at = path[first, level]
            nodes[at] = np.add.reduceat(error[:, level, None] * context, first)
            bias[at, 0] = np.add.reduceat(error[:, level], first)
        to_words, start = [], 0
        for length, units, vectors, others, _ in slices:
            n = len(units)
            error, start = back[start:start + n], start + n
            far += (error * others).sum(0)
            share = error * (self.far / np.float32(max(1, length - 1)))
            to = np.zeros_like(vectors)
            to[REACH:REACH + n] = share.sum(0) - share
            for i, d in enumerate(DISTANCES):
                near[i] += np.einsum("nd,nd->d", error, vectors[d:d + n])
                to[d:d + n] += self.near[i] * error
            to_words.append(to[REACH:REACH + n])
        first = runs(own)
        words[own[first]] = np.add.reduceat(np.concatenate(to_words).take(order, 0), first)
        return change


def bucket_counts(documents: DataFrame, text: str) -> np.ndarray:
    """How often each bucket occurs in all texts; every task adds up its own before anything moves."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, total = WordHashes(), np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            found = [buckets(hashes, raw) for raw in batch.column(0).to_pylist() if raw]
            if found:
                total += np.bincount(np.concatenate(found), minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    rows = documents.select(F.col(text).cast("binary").alias("text")).mapInArrow(count, "bucket bigint, n bigint")
    table = rows.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most BUCKETS rows
    total = np.zeros(BUCKETS, dtype=np.int64)
    total[table["bucket"].to_numpy()] = table["n"].to_numpy()
    return total


def buckets(hashes: WordHashes, raw: bytes) -> np.ndarray:
    return (hashes.of(words(raw)) % np.uint64(BUCKETS)).astype(np.int64)


def frequency_units(counts: np.ndarray) -> np.ndarray:
    """The unit of each bucket.  The most frequent buckets take half of the units, one each;
    in the other half each unit holds about the same share of the remaining text."""
    order = np.argsort(-counts, kind="stable")
    own, others = order[:UNITS // 2], order[UNITS // 2:]
    units = np.empty(len(counts), dtype=np.int64)
    units[own] = np.arange(len(own))
    weights = counts[others] + 0.5
    units[others] = len(own) + ((np.cumsum(weights) - weights) * (UNITS - len(own)) / weights.sum()).astype(np.int64)
    return units


class PseudoLikelihood:
    def __init__(self, counts: np.ndarray):
        self.units = frequency_units(counts)
        self.copies = 1 + int(counts.sum()) // (ROUNDS * COPY_WORDS)
        mass = np.bincount(self.units, weights=counts + 0.5, minlength=UNITS)
        self.of_unit = np.log((counts + 0.5) / mass[self.units])
        self.network = WordNetwork(mass)

    def score(self, found: np.ndarray) -> float:
        """The summed log-probability of a text's word buckets."""
        return self.network.log_likelihood(self.units.take(found)) + float(self.of_unit.take(found).sum())


def trained(documents: DataFrame, text: str, model: PseudoLikelihood, rate: float = 0.1) -> np.ndarray | None:
    """The network's parameters after one pass over ``documents``, None if they have no words.

    Every task trains a copy on a mixture of all texts, however the table is ordered.  A parameter's average is weighted by how much each copy
    learned about it, so what few texts tell isn't lost among the others.
    """

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, network, waiting, n = WordHashes(), model.network, [], 0
        start = network.parameters
        network.use(start.copy())
        squares = np.full_like(start, 1e-6)

        def step() -> None:
            change = network.gradient(waiting)
            np.add(squares, change * change, out=squares)
            network.parameters -= np.float32(rate) * change / np.sqrt(squares)

        for batch in batches:
            for raw in batch.column(0).to_pylist():
                for found in network.slices(model.units.take(buckets(hashes, raw))):
                    waiting.append(found)
                    n += len(found[1])
                    if n >= STEP:
                        step()
                        waiting, n = [], 0
        if waiting:
            step()
        if squares.max() > 1e-5:
            for at in range(0, len(start), PART):
                own = slice(at, at + PART)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([at]), pa.array([network.parameters[own].tobytes()]), pa.array([squares[own].tobytes()])],
                    ["at", "learned", "weight"])

    def average(copies: pa.Table) -> pa.Table:
        total = weights = 0.0
        for learned, weight in zip(copies["learned"].to_pylist(), copies["weight"].to_pylist()):
            weight = np.frombuffer(weight, np.float32).astype(float)
            total, weights = total + weight * np.frombuffer(learned, np.float32), weights + weight
        return pa.table({"at": copies["at"][:1], "learned": [(total / weights).astype(np.float32).tobytes()]})

    mixed = documents.select(F.col(text).cast("binary").alias("text"), F.xxhash64(F.monotonically_increasing_id()).alias("place"))
    mixed = mixed.repartition("place").coalesce(model.copies).sortWithinPartitions("place").select("text")
    copies = mixed.mapInArrow(
        learn, "at bigint, learned binary, weight binary")
    parts = copies.groupBy("at").applyInArrow(average, "at bigint, learned binary").toArrow().sort_by("at")
    return np.frombuffer(b"".join(parts["learned"].to_pylist()), np.float32).copy() if parts.num_rows else None


def fit(documents: DataFrame, text: str = "text") -> PseudoLikelihood:
    """Count and train on every text of ``documents``."""
    model = PseudoLikelihood(bucket_counts(documents, text))
    texts = documents.where(F.col(text).isNotNull())
    for part in range(ROUNDS):
        learned = trained(texts.where(F.pmod(F.xxhash64(text), F.lit(ROUNDS)) == part), text, model)
        if learned is not None:
            model.network.use(learned)
    return model


def score(text: Column, model: PseudoLikelihood) -> Column:
    """A struct of ``n_words`` and ``log_likelihood`` of each whole text; both
    are 0 for a text without words, null included."""

    @F.arrow_udf("struct<n_words:bigint,log_likelihood:double>")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hashes = WordHashes()
        for texts in batches:
            found = [buckets(hashes, raw or b"") for raw in texts.to_pylist()]
            yield pa.StructArray.from_arrays(
                [pa.array([len(f) for f in found], pa.int64()), pa.array([model.score(f) for f in found], pa.float64())],
                ["n_words", "log_likelihood"])

    return rate(text.cast("binary"))
