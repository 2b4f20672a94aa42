"""Text quality by compression.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts.  A text is compressed with either; the difference between the two
sizes, over their sum, says which kind it resembles.  A logistic curve fitted
on labelled texts that the dictionaries have not seen turns the difference,
and how far the good dictionary shortens the text, into a probability.  The
second figure exposes text that repeats itself, which any dictionary shortens.

Texts are compressed in blocks, so that the dictionary keeps its weight
however long a text is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text import labelled_sample, text_slice

BLOCK = 512
LEVEL = 3


def blocks(raw: bytes) -> list[bytes]:
    return [raw[i:i + BLOCK] for i in range(0, len(raw), BLOCK)]


def build_dictionary(texts: list[bytes], size: int) -> bytes:
    """A dictionary of the strings that the texts share; the texts themselves
    if they are too few to train one."""
    samples = [block for text in texts for block in blocks(text) if len(block) >= 32]
    try:
        return zstandard.train_dictionary(size, samples, level=LEVEL).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b" ".join(texts)[:size] or b" " * 8


class CompressionClassifier:
    def __init__(self, good: bytes, bad: bytes):
        self.dictionaries = (good, bad)
        self.weights = np.zeros(4)
        self.centre, self.spread = np.zeros(3), np.ones(3)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "compressors"}

    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        if "compressors" not in self.__dict__:
            self.compressors = []
            for content in self.dictionaries:
                known = zstandard.ZstdCompressionDict(content)
                known.precompute_compress(level=LEVEL)
                self.compressors.append(zstandard.ZstdCompressor(
                    dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False))
        return self.compressors

    def measure(self, raw: bytes) -> list[float]:
        """The normalised difference in size (over 0 if the good dictionary
        shortens the text more), and the bytes left of each byte and their square."""
        parts = blocks(raw)
        good, bad = (sum(len(c.compress(part)) for part in parts) for c in self._compressors())
        left = good / max(1, len(raw))
        return [(bad - good) / max(1, bad + good), left, left * left]

    def _design(self, measured: list[list[float]]) -> np.ndarray:
        x = (np.array(measured, dtype=float).reshape(-1, 3) - self.centre) / self.spread
        return np.concatenate([x, np.ones((len(x), 1))], axis=1)

    def calibrate(self, measured: list[list[float]], labels: np.ndarray, ridge: float = 0.01) -> None:
        """Fit the logistic curve by Newton's method."""
        self.centre, self.spread = np.mean(measured, axis=0), np.std(measured, axis=0) + 1e-9
        x, w = self._design(measured), np.zeros(4)
        for _ in range(60):
            p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
            slope = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(4)
            step = np.linalg.solve(slope, x.T @ (p - labels) + ridge * w)
            w -= step / max(1.0, np.abs(step).max() / 5)
        self.weights = w

    def score(self, texts: list[bytes]) -> np.ndarray:
        x = self._design([self.measure(t) for t in texts]) @ self.weights
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def train(texts: list[bytes], labels: np.ndarray, dictionary_bytes: int = 100_000) -> CompressionClassifier:
    """Every second text of a label feeds its dictionary, the others calibrate."""
    turn = np.zeros(len(texts), dtype=int)
    for value in (0, 1):
        turn[labels == value] = np.arange((labels == value).sum())
    good, bad = ([t for t, own, n in zip(texts, labels, turn) if own == value and n % 2 == 0] for value in (1, 0))
    model = CompressionClassifier(build_dictionary(good, dictionary_bytes), build_dictionary(bad, dictionary_bytes))
    unseen = turn % 2 == 1
    if len(set(labels[unseen])) < 2:
        unseen[:] = True
    model.calibrate([model.measure(t) for t, u in zip(texts, unseen) if u], labels[unseen].astype(float))
    return model


def fit(rows: DataFrame, labels: DataFrame, key: str, label: str, text: str = "text",
        per_label: int = 1500, slice_chars: int = 4096) -> CompressionClassifier | None:
    """Train on at most twice ``per_label`` labelled rows a label (0 or 1), each
    giving ``slice_chars`` characters; None if no labelled row has a text.

    A key with several labels counts once, with the largest.
    """
    known = labels.where(F.col(label).isin(0, 1) & F.col(key).isNotNull()).groupBy(key).agg(F.max(label).alias(label))
    chosen = labelled_sample(known, label, F.col(key), per_label)
    found = (rows.where(F.length(text) > 0).join(F.broadcast(chosen), key)
             .select(F.col(key).cast("string").alias("key"), F.col(label).alias("label"),
                     text_slice(F.col(text), F.col(key), slice_chars).cast("binary").alias("slice"))
             .orderBy(F.xxhash64("key"), "slice").limit(4 * per_label).collect())
    if not found:
        return None
    found.sort(key=lambda r: (r["key"], bytes(r["slice"])))
    return train([bytes(r["slice"]) for r in found], np.array([r["label"] for r in found]))


def score(text: Column, model: CompressionClassifier | None) -> Column:
    """The probability that a whole text is good; null counts as empty.
    Without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)

    @F.arrow_udf("double")
    def rate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.score(texts.to_pylist()), pa.float64())

    return rate(F.coalesce(text, F.lit("")).cast("binary"))
