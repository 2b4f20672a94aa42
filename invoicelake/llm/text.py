"""Words, hashes and bounded samples shared by the text operators."""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a run of digits, a-z (A-Z is lower-cased) and bytes above 0x7F;
# every other byte separates words.
WORD_BYTES = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32
    for c in range(256)
)

_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def words(raw: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return raw.translate(WORD_BYTES).split()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit looks random."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a bounded number of words."""

    def __init__(self, remembered: int = 100_000):
        super().__init__()
        self.remembered = remembered

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.remembered:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, found: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, found), np.uint64, len(found))


def labelled_sample(rows: DataFrame, label: str, key: Column, per_label: int,
                    max_labels: int = 10_000) -> DataFrame:
    """About ``per_label`` rows of each label, chosen by a hash of ``key``; at most twice that many in all.
    ``max_labels`` only guards the memory: there are fewer languages than that.

    Rows with a null label are left out.  The choice depends only on the rows,
    so a repeated run takes the same sample.
    """
    counts = (rows.where(F.col(label).isNotNull()).groupBy(label).count()
              .orderBy(F.desc("count"), label).limit(max_labels).collect())
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(v) for row in counts for v in (row[0], min(1.0, per_label / row[1]))])
    draw = F.pmod(F.xxhash64(key, F.lit(17)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rows.where(draw < F.element_at(share, F.col(label))).orderBy(draw, key).limit(2 * per_label * len(counts))


def text_slice(text: Column, key: Column, chars: int) -> Column:
    """``chars`` characters from a place in the text that ``key`` decides
    (the whole text if it is no longer)."""
    room = F.greatest(F.length(text) - F.lit(chars), F.lit(0)) + 1
    return F.substring(text, (F.pmod(F.xxhash64(key, F.lit(29)), room) + 1).cast("int"), F.lit(chars))
