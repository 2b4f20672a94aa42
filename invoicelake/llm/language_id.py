"""Language identification with a byte convolutional network.

Text is read as UTF-8 bytes folded into 63 codes and cut into windows of a
fixed length.  Filters two, three and four bytes wide slide over a window,
the strongest response of each filter is kept (max pooling) and a softmax
layer turns the responses into language probabilities.  The network is
trained in numpy on a bounded labelled sample and small enough to travel with
the tasks, which apply it to batches of windows.

A filter's response is a sum over its bytes, so responses are read from two
tables indexed by byte pairs instead of being multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from invoicelake.llm.text import labelled_sample, text_slice

UNDETERMINED = "und"
WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 8  # of each width
CODES = 64


def _fold(byte: int) -> int:
    if 65 <= byte <= 90 or 97 <= byte <= 122:
        return (byte | 32) - 96
    if 48 <= byte <= 57:
        return 27
    if byte < 128:
        return 0
    if byte < 192:  # second and later bytes of a character; this folds the case of Latin letters
        return 28 + (byte & 31)
    return 60 if byte < 224 else 61 if byte < 240 else 62


FOLD = np.array([_fold(b) for b in range(256)], dtype=np.uint8)


def text_windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut texts lying in one byte array into windows: where each window
    starts, how many bytes it has, and the text it belongs to."""
    counts = -(-(ends - starts) // WINDOW)
    owner = np.repeat(np.arange(len(starts)), counts)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = starts[owner] + nth * WINDOW
    return at, np.minimum(ends[owner] - at, WINDOW), owner


def window_codes(data: np.ndarray, at: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Folded bytes of windows, one column per window, padded with 0."""
    row = np.arange(WINDOW)[:, None]
    codes = FOLD[data[np.minimum(at + row, len(data) - 1)]]
    codes[row >= size] = 0
    return codes


class ByteConvNet:
    def __init__(self, labels: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.filters = [rng.normal(0, 0.3, (w, CODES, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (FILTERS * len(WIDTHS), len(labels))).astype(np.float32)
        self.bias = np.zeros(len(labels), dtype=np.float32)

    def _tables(self) -> tuple[np.ndarray, np.ndarray]:
        """Responses to the first byte pair of a position, and to the pair two bytes on."""
        two, three, four = self.filters
        pair = lambda a, b: (a[:, None] + b[None, :]).reshape(CODES * CODES, FILTERS)
        none = np.zeros_like(two[0])
        first = np.concatenate([pair(two[0], two[1]), pair(three[0], three[1]), pair(four[0], four[1])], axis=1)
        second = np.concatenate([pair(none, none), pair(three[2], none), pair(four[2], four[3])], axis=1)
        return first, second

    def pooled(self, codes: np.ndarray) -> np.ndarray:
        """The strongest response of every filter in each window."""
        first, second = self._tables()
        pairs = codes[:-1].astype(np.int64) * CODES + codes[1:]
        best = np.full((codes.shape[1], first.shape[1]), -np.inf, dtype=np.float32)
        for t in range(WINDOW - 3):
            response = first.take(pairs[t], axis=0)
            response += second.take(pairs[t + 2], axis=0)
            np.maximum(best, response, out=best)
        return best

    def probabilities(self, pooled: np.ndarray) -> np.ndarray:
        logits = pooled @ self.out + self.bias
        e = np.exp(logits - logits.max(axis=1, keepdims=True))
        return e / e.sum(axis=1, keepdims=True)

    def train(self, codes: np.ndarray, target: np.ndarray, epochs: int, seed: int = 11, batch: int = 128) -> None:
        rng = np.random.default_rng(seed)
        params = [*self.filters, self.out, self.bias]
        means, squares, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
        for _ in range(epochs):
            order = rng.permutation(len(target))
            for i in range(0, len(order), batch):
                chosen = order[i:i + batch]
                step += 1
                grads = self._gradients(codes[:, chosen], target[chosen])
                for p, g, m, s in zip(params, grads, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.001 * (g * g - s)
                    p -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-6)

    def _gradients(self, codes: np.ndarray, target: np.ndarray) -> list[np.ndarray]:
        first, second = self._tables()
        n = len(target)
        pairs = codes[:-1].astype(np.int64) * CODES + codes[1:]
        responses = first[pairs[:WINDOW - 3]] + second[pairs[2:WINDOW - 1]]
        where = responses.argmax(axis=0)
        pooled = np.take_along_axis(responses, where[None], axis=0)[0]
        error = self.probabilities(pooled)
        error[np.arange(n), target] -= 1
        error /= n
        back = error @ self.out.T
        grads, rows = [], np.arange(n)[:, None]
        for k, weights in enumerate(self.filters):
            grad = np.zeros_like(weights)
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(len(weights)):
                np.add.at(grad[j], (codes[where[:, own] + j, rows], np.arange(FILTERS)[None]), back[:, own])
            grads.append(grad)
        return [*grads, pooled.T @ error, error.sum(axis=0)]

    def classify(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                 block: int = 4096) -> tuple[np.ndarray, np.ndarray]:
        """Best label and its probability for each text: the mean over the
        text's windows, weighted by their length."""
        at, size, owner = text_windows(data, starts, ends)
        total = np.zeros((len(starts), len(self.labels)))
        for i in range(0, len(at), block):
            part = slice(i, i + block)
            p = self.probabilities(self.pooled(window_codes(data, at[part], size[part])))
            np.add.at(total, owner[part], p * size[part, None])
        total /= np.maximum(ends - starts, 1)[:, None]
        return total.argmax(axis=1), total.max(axis=1)


def fit(rows: DataFrame, key: Column, per_label: int = 600, slice_chars: int = 1024,
        epochs: int = 12, text: str = "text", label: str = "lang") -> ByteConvNet | None:
    """Train on at most twice ``per_label`` rows a label, each giving
    ``slice_chars`` characters; None if no row has a label and a text."""
    sample = labelled_sample(rows.where(F.length(text) > 0), label, key, per_label)
    found = sample.select(F.col(label).alias("label"),
                          text_slice(F.col(text), key, slice_chars).cast("binary").alias("slice")).collect()
    if not found:
        return None
    found.sort(key=lambda r: (r["label"], bytes(r["slice"])))
    labels = sorted({r["label"] for r in found})
    data = np.frombuffer(b"".join(bytes(r["slice"]) for r in found), dtype=np.uint8)
    ends = np.cumsum([len(r["slice"]) for r in found])
    at, size, owner = text_windows(data, np.concatenate([[0], ends[:-1]]), ends)
    target = np.array([labels.index(r["label"]) for r in found])[owner]
    net = ByteConvNet(labels)
    long = size >= min(64, size.max())  # the last bytes of a text say little
    net.train(window_codes(data, at[long], size[long]), target[long], epochs)
    return net


def predict(text: Column, net: ByteConvNet | None) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for each whole text.

    A null text and one without any letter is `und` with score 0; so is every
    text if there was nothing to learn from.
    """
    none = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if net is None:
        return none

    @F.arrow_udf("struct<lang:string,score:double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            texts = texts.cast(pa.large_binary()).fill_null(b"")
            _, offsets, data = texts.buffers()
            ends = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
            held = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(1, np.uint8)
            best, score = net.classify(held, ends[:-1], ends[1:])
            yield pa.StructArray.from_arrays(
                [pa.array(np.array(net.labels, dtype=object)[best], pa.string()), pa.array(score, pa.float64())],
                ["lang", "score"])

    return F.when(text.rlike(r"\p{L}"), identify(text.cast("binary"))).otherwise(none)
