"""Token counts at every prefix of a text, for questions about budgets and truncation.

How many tokens the first n characters of a text have can't be read off the
tokens of the whole text: merges reach across the cut.  For byte-pair encoding
a dynamic programme gives all these counts in one pass.  The tokens of a prefix
are those of a shorter prefix and one last token, and that token is the only
one which the tokenizer leaves alone beside the last token of the shorter
prefix.  So each prefix needs the last token and the count of earlier prefixes,
and no prefix is encoded again.

No token reaches from a word into the space before the next, so the programme
runs over each different word once a task; the prefixes of a text are those of
its words, with the tokens before the word added.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

SPACE = "▁"
LONG = 64  # characters of a word from which on it is not remembered


class PrefixTables:
    """Counts at every prefix of a word, for a byte-pair ``model`` of sentencepiece that encodes
    unknown characters as bytes and takes texts as they are.  About ``remembered`` words are kept, at most twice as many."""

    def __init__(self, model: str, remembered: int = 200_000):
        described = sentencepiece_model_pb2.ModelProto()
        with open(model, "rb") as file:
            described.ParseFromString(file.read())
        normal = described.normalizer_spec
        if (described.trainer_spec.model_type != described.trainer_spec.BPE or not described.trainer_spec.byte_fallback
                or normal.precompiled_charsmap or normal.remove_extra_whitespaces or described.trainer_spec.treat_whitespace_as_suffix):
            raise ValueError(f"{model} is not a byte-pair model with byte fallback and without normalisation")
        self.start = SPACE if normal.add_dummy_prefix else ""
        normal.add_dummy_prefix = False
        self.encode = SentencePieceProcessor(model_proto=described.SerializeToString()).encode
        names = [p.piece for p in described.pieces if p.type == p.NORMAL]
        self.ids = {name: ids for name, ids in zip(names, self.encode(names, num_threads=1)) if len(ids) == 1}
        self.sizes = self._sizes_by_end()
        if any(re.search(f"[^{SPACE}]{SPACE}", name) for name in names):
            self.words = re.compile(r"(?s).+")
        elif any("\n" in name for name in names):
            self.words = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
        else:
            self.words = re.compile(f"\n|{SPACE}*[^{SPACE}\n]+|{SPACE}+")
        self.remembered, self.tables, self.neighbours = remembered, {}, {}
        self.previous = "", [0], [""]

    def _sizes_by_end(self) -> dict[str, tuple[int, ...]]:
        """The lengths of the tokens that end in the same three characters, longest first; two if there are no more."""
        sizes: dict[str, set[int]] = {}
        for token in self.ids:
            if len(token) > 1:
                sizes.setdefault(token[-3:], {1}).add(len(token))
        for end, own in sizes.items():
            if end[-2:] in self.ids:
                own.add(2)
        return {end: tuple(sorted(own, reverse=True)) for end, own in sizes.items()}

    def _ids(self, token: str) -> list[int]:
        """The id of a token, or for a character without its own those of its bytes."""
        return self.ids.get(token) or self.encode(token)

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether two tokens side by side are encoded as just these two."""
        pair = (left, right)
        known = self.neighbours.get(pair)
        if known is None:
            if len(self.neighbours) >= 5 * self.remembered:
                self.neighbours.clear()
            known = self.neighbours[pair] = self.encode(left + right) == self._ids(left) + self._ids(right)
        return known

    def table(self, word: str) -> list[int]:
        """The number of tokens of the first 0, 1, 2 ... characters."""
        known = self.tables.get(word)
        if known is not None:
            return known
        previous, counts, last = self.previous
        shared = 0  # the counts of a common start are those of the word before
        for own, other in zip(word, previous):
            if own != other:
                break
            shared += 1
        counts, last = counts[:shared + 1], last[:shared + 1]
        ids, neighbours, sizes = self.ids, self.neighbours, self.sizes
        for end in range(shared + 1, len(word) + 1):
            ending = word[end - 3 if end > 3 else 0:end]
            for size in sizes.get(ending) or sizes.get(ending[1:]) or (1,):
                begin = end - size
                if begin < 0:
                    continue
                token = word[begin:end]
                if size == 1 or token in ids:
                    before = last[begin]
                    apart = not before or neighbours.get((before, token))
                    if apart or apart is None and self._stay_apart(before, token):
                        counts.append(counts[begin] + len(ids.get(token) or self._ids(token)))
                        last.append(token)
                        break
        self.previous = word, counts, last
        if len(word) <= LONG and len(self.tables) < 2 * self.remembered:
            self.tables[word] = counts
        return counts

    def learn(self, texts: list[str]) -> None:
        """Have the tables of these texts' words at hand.  In alphabetical order each word goes on from the one before.

        If there are too many, those of words that these texts lack go, so frequent words stay."""
        own = {word for text in texts for word in self.words.findall(self.start + text.replace(" ", SPACE)) if len(word) <= LONG}
        new = own.difference(self.tables)
        if len(self.tables) + len(new) > self.remembered:
            self.tables = {word: self.tables[word] for word in own - new}
        for word in sorted(new):
            self.table(word)

    def of_texts(self, texts: list[str], ask: Callable, at_once: int = 1000) -> list:
        """What ``ask``, one of the two methods below, says of each text."""
        found = []
        for start in range(0, len(texts), at_once):
            own = texts[start:start + at_once]
            self.learn(own)
            found += map(ask, own)
        return found

    def of_words(self, text: str) -> list[list[int]]:
        """The tables of a text's words, the first with the space that the tokenizer puts before a text."""
        known = self.tables.get
        return [known(word) or self.table(word) for word in self.words.findall(self.start + text.replace(" ", SPACE))] if text else []

    def every_prefix(self, text: str) -> list[int]:
        """The number of tokens of the first 0, 1, 2 ... characters of a text."""
        counts, before = [0], 0
        for table in self.of_words(text):
            counts += [before + n for n in table[1:]]
            before += table[-1]
        return [0, *counts[len(self.start) + 1:]]

    def total_and_fitting(self, text: str, budget: int) -> tuple[int, int]:
        """The tokens of a text, and the characters of its longest prefix with at most ``budget`` tokens."""
        tables = self.of_words(text)
        total = sum(table[-1] for table in tables)
        if total <= budget:
            return total, len(text)
        before = at = fitting = 0
        for table in tables:
            if before >= budget:
                break
            if before + table[-1] <= budget:
                fitting = at + len(table) - 1
            else:
                fitting = max((at + n for n in range(1, len(table)) if before + table[n] <= budget), default=fitting)
            before, at = before + table[-1], at + len(table) - 1
        return total, max(0, fitting - len(self.start))


@lru_cache(maxsize=2)
def load_tables(model: str) -> PrefixTables:
    """The tables of a model, kept for the next tasks of the same worker."""
    return PrefixTables(model)


def prefix_token_counts(text: Column, model: str) -> Column:
    """How many tokens the first 0, 1, 2 ... characters of a text have, as an array; null counts as empty."""
    @F.arrow_udf("array<int>")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = load_tables(model)
        for texts in batches:
            yield pa.array(tables.of_texts(texts.to_pylist(), tables.every_prefix), pa.list_(pa.int32()))

    return count(F.coalesce(text, F.lit("")))


def tokens_of_prefix(counts: Column, characters: Column | int) -> Column:
    """The tokens of the first ``characters``, from the stored counts of a text; null past its end."""
    return F.get(counts, F.lit(characters) if isinstance(characters, int) else characters)


def longest_prefix(counts: Column, budget: Column | int) -> Column:
    """The most characters that stay within ``budget`` tokens, from the stored counts of a text."""
    return F.array_max(F.transform(counts, lambda n, at: F.when(n <= budget, at)))


def token_budget(text: Column, model: str, budget: int) -> Column:
    """Struct of ``n_tokens``, the tokens of the whole text, and ``n_fitting``, the characters of its
    longest prefix within ``budget`` tokens; both 0 for a null or empty text.  The prefix counts
    stay in the task."""
    kind = pa.struct([("n_tokens", pa.int64()), ("n_fitting", pa.int64())])

    @F.arrow_udf("n_tokens bigint, n_fitting bigint")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tables = load_tables(model)
        for texts in batches:
            found = tables.of_texts(texts.to_pylist(), lambda text: tables.total_and_fitting(text, budget))
            yield pa.array([{"n_tokens": n, "n_fitting": fitting} for n, fitting in found], kind)

    return count(F.coalesce(text, F.lit("")))
