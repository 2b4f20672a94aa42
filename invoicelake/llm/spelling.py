"""Spelling variants: words that differ from a more frequent one by one character.

All words that differ from a word by one inserted, deleted or replaced
character are found by an index of the words' suffixes (an FM-index).  Such a
pair shares at least half of the characters at the end or at the start.  So the
end of a word is matched exactly, and the rest from there to the start with one
error; then the same is done with all words turned around.  Each step narrows an
interval of suffix ranks, and where a word starts in the last one it is a match.

Words meet only those with the same half.  Each task indexes a part of them at a
time and looks up the others' halves in it, so the work grows with the number of
words and not with the pairs that share a half.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.session import run_folder

LETTERS = "[A-Za-zÀ-ÿ]+"


def word_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, A-Z lower-cased, as an array; a null text has none."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0)), F.array().cast("array<string>"))


def frequent_words(occurrences: DataFrame, word: str = "word", min_length: int = 5, min_count: int = 3) -> DataFrame:
    """``word`` and its number ``n`` of rows, for words of enough characters and rows."""
    return (occurrences.where(F.length(word) >= min_length).groupBy(F.col(word).alias("word"))
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


class SuffixIndex:
    """The suffixes of distinct words in order, and before which character each stands."""

    def __init__(self, words: list[str]):
        text = np.frombuffer("\0".join([*words, ""]).encode("utf-32-le"), "<u4")
        self.alphabet, text = np.unique(text, return_inverse=True)
        self.rows = len(text) + 1
        ends = np.flatnonzero(text == 0)
        left = np.repeat(ends, np.diff(ends, prepend=-1)) - np.arange(len(text))  # characters up to the end of the word
        rank, step = text.astype(np.int64) + 1, 1
        while step <= left.max(initial=0):
            following = np.where(left >= step, rank[np.minimum(np.arange(len(text)) + step, len(text) - 1)], 0)
            rank = np.unique(rank * (len(text) + 2) + following, return_inverse=True)[1] + 1
            step *= 2
        order = np.argsort(rank, kind="stable")
        self.before = text[order - 1]
        self.places = np.sort(self.before.astype(np.int64) * self.rows + np.arange(len(text)))
        self.starts = np.flatnonzero(self.before == 0)
        self.start_words = np.searchsorted(ends, order[self.starts])

    def codes(self, characters: np.ndarray) -> np.ndarray:
        """The place of each character in the alphabet, -1 if it isn't in it."""
        found = np.minimum(np.searchsorted(self.alphabet, characters), len(self.alphabet) - 1)
        return np.where(self.alphabet[found] == characters, found, -1)

    def extend(self, low: np.ndarray, high: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffixes that put a character before those ranked from ``low`` to ``high``."""
        low, high = (np.searchsorted(self.places, code * self.rows + at) for at in (low, high))
        return low, np.where(code > 0, high, low)

    def characters_before(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every character that stands before suffixes of each interval: the interval's place and the character."""
        size, letters = high - low, len(self.alphabet)
        wide = np.flatnonzero(size > letters)
        narrow = np.repeat(np.flatnonzero(size <= letters), size[size <= letters])
        first = np.concatenate([[True], narrow[1:] != narrow[:-1]]) if len(narrow) else np.zeros(0, bool)
        at = np.arange(len(narrow)) - np.flatnonzero(first)[np.cumsum(first) - 1] if len(narrow) else narrow
        pairs = np.unique(np.concatenate([narrow * letters + self.before[low[narrow] + at],
                                          np.repeat(wide * letters, letters) + np.tile(np.arange(letters), len(wide))]))
        return pairs // letters, pairs % letters


def one_error_matches(index: SuffixIndex, words: list[str], lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexed words of the given lengths that differ from ``words`` by one character before their last half.

    A length is that of the word, or one more or less.  Gives the places of both words of each pair.
    """
    own = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), own.max(initial=0) + 1), dtype=np.int64)
    ends = np.cumsum(own)
    flat = index.codes(np.frombuffer("".join(words).encode("utf-32-le"), "<u4"))
    letters[np.repeat(np.arange(len(words)), own), np.repeat(ends, own) - 1 - np.arange(len(flat))] = flat  # the last comes first
    exact, change = lengths // 2, lengths - own
    # Words under way: their place, the interval of suffixes, and whether the error lies behind them.
    word, wrong = np.arange(len(words)), np.zeros(len(words), dtype=bool)
    low, high = np.zeros(len(words), dtype=np.int64), np.full(len(words), len(index.starts))  # at the end of any word
    found = []
    for at in range(letters.shape[1]):
        free = np.flatnonzero(~wrong & (at >= exact[word]))
        longer = free[change[word[free]] == 1]
        i, code = index.characters_before(low[longer], high[longer])
        inserted = (word[longer[i]], *index.extend(low[longer[i]], high[longer[i]], code))
        done = own[word] == at
        for ended, first, last in ((word[done & wrong], low[done & wrong], high[done & wrong]),
                                   [part[own[inserted[0]] == at] for part in inserted]):
            begin, end = np.searchsorted(index.starts, first), np.searchsorted(index.starts, last)
            found.append((ended[end > begin], index.start_words[begin[end > begin]]))
        same = free[(change[word[free]] == 0) & ~done[free]]
        i, code = index.characters_before(low[same], high[same])
        other = code != letters[word[same[i]], at]
        i, code = same[i[other]], code[other]
        replaced = (word[i], *index.extend(low[i], high[i], code))
        shorter = free[(change[word[free]] == -1) & ~done[free]]
        deleted = (word[shorter], low[shorter], high[shorter])
        word, low, high = (np.concatenate([part[~done], new[own[inserted[0]] > at]]) for part, new in zip((word, low, high), inserted))
        wrong = np.concatenate([wrong[~done], np.ones(len(word) - (~done).sum(), dtype=bool)])
        low, high = index.extend(low, high, letters[word, at])
        word, low, high = (np.concatenate(parts) for parts in zip((word, low, high), replaced, deleted))
        wrong = np.concatenate([wrong, np.ones(len(word) - len(wrong), dtype=bool)])
        alive = high > low
        word, low, high, wrong = word[alive], low[alive], high[alive], wrong[alive]
    pairs = np.unique(np.concatenate([a * len(index.starts) + b for a, b in found]))
    return pairs // len(index.starts), pairs % len(index.starts)


def search_block(indexed: pd.DataFrame, asked: pd.DataFrame, turned: bool) -> pd.DataFrame:
    """For each asked word with near words among the indexed: their number, and the most frequent one."""
    targets, words = indexed["word"].tolist(), asked["word"].tolist()
    turn = (lambda w: w[::-1]) if turned else (lambda w: w)
    lengths = asked["target"].to_numpy(np.int64)
    a, b = one_error_matches(SuffixIndex(list(map(turn, targets))), list(map(turn, words)), lengths)
    own = asked["part"].to_numpy()[a] == indexed["part"].to_numpy()[b]  # a word asks each part of a crowded half by a row of its own
    a, b = a[own], b[own]
    if turned:  # pairs that share the last half too were found from the end
        half = lengths // 2
        new = np.array([words[i][-half[i]:] != targets[j][-half[i]:] for i, j in zip(a, b)], dtype=bool)
        a, b = a[new], b[new]
    n = indexed["n"].to_numpy(np.int64)
    by_name = np.empty(len(targets), dtype=np.int64)
    by_name[sorted(range(len(targets)), key=targets.__getitem__)] = np.arange(len(targets))
    order = np.lexsort((by_name[b], -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pd.DataFrame({"word": [words[i] for i in a[first]], "n_near": np.diff(np.append(first, len(a))),
                         "form": [targets[j] for j in b[first]], "form_n": n[b[first]]})


def near_words(words: DataFrame, turned: bool, block: int = 50_000, most_in_half: int = 50_000) -> DataFrame:
    """Partial counts of the near words that share the last half with a word (``turned``: only the first)."""
    own, half = F.length("word"), lambda length: (F.left if turned else F.right)("word", F.floor(length / 2).cast("int"))
    route = lambda length: F.xxhash64(length, half(length))
    indexed = words.select("word", "n", own.alias("target"), route(own).alias("route"))
    asked = words.select("word", F.explode(F.array(own - 1, own, own + 1)).alias("target")).withColumn("route", route(F.col("target")))
    # A half that very many words share is dealt over several parts; each is asked about all its words.
    crowded = indexed.groupBy("route").count().where(F.col("count") > most_in_half).select(
        "route", F.ceil(F.col("count") / most_in_half).cast("int").alias("parts"))
    parts = F.coalesce("parts", F.lit(1))
    indexed = indexed.join(crowded, "route", "left").select(
        "route", F.pmod(F.xxhash64("word"), parts).cast("int").alias("part"), F.lit(0).alias("role"), "word", "n", "target")
    asked = asked.join(crowded, "route", "left").select(
        "route", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(1).alias("role"), "word",
        F.lit(0).cast("bigint").alias("n"), "target")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows < block:
                continue
            table = pd.concat(held, ignore_index=True)
            last = ((table["route"] == table["route"].iat[-1]) & (table["part"] == table["part"].iat[-1])).to_numpy()
            index_rows = (table["role"] == 0).to_numpy()
            if index_rows[-1]:  # the last group isn't whole yet: it waits
                ready, kept = table[~last], table[last]
            else:
                ready, kept = table, table[last & index_rows]
            if (ready["role"] == 1).any():
                yield search_block(ready[ready["role"] == 0], ready[ready["role"] == 1], turned)
                held, rows = [kept], 0
        table = pd.concat(held, ignore_index=True) if held else None
        if table is not None and (table["role"] == 1).any():
            yield search_block(table[table["role"] == 0], table[table["role"] == 1], turned)

    return (indexed.unionByName(asked).repartition("route", "part").sortWithinPartitions("route", "part", "role")
            .mapInPandas(search, "word string, n_near bigint, form string, form_n bigint"))


def spelling_variants(spark: SparkSession, occurrences: DataFrame, word: str = "word", min_length: int = 5,
                      min_count: int = 3, times: int = 2, most_in_half: int = 50_000) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` for every frequent word of a table with
    one row an occurrence.

    ``n`` counts its rows and ``n_near`` the frequent words that differ by one character.  The most frequent of
    these is its ``form`` (on a tie the first in code point order), if it has at least ``times`` its rows; else
    ``form`` and ``form_n`` are null.  ``root`` follows the forms to the last one.  Null words are left out, other
    columns ignored; an empty table gives an empty result.
    """
    folder = run_folder(spark, "spelling-variants")
    frequent_words(occurrences, word, min_length, min_count).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    near = near_words(words, False, most_in_half=most_in_half).unionByName(near_words(words, True, most_in_half=most_in_half)).groupBy(
        "word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.n") >= times * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    # Each round doubles how many forms are followed, so few are needed.
    roots, turn = forms.where("form is not null").select("word", F.col("form").alias("root")), 0
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                 F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/roots-{turn}")
        followed = spark.read.parquet(f"{folder}/roots-{turn}")
        roots, turn = followed.drop("moved"), turn + 1
        if followed.where("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
