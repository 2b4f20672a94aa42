"""Near-duplicate documents by BagMinHash.

A text is the bag of its runs of five words.  Its signature has one value for
each of ``SIZE`` slots; two bags agree in a slot with a probability equal to
their weighted Jaccard similarity (the overlap of the bags over their union,
repeats counted).  The values are the first arrivals of Poisson processes:
each run of words owns processes over the weights [0,1), [1,2), [2,4), [4,8)
and so on, of which it takes part in those that its count reaches, and an
arrival counts if its weight lies below the count.  Arrivals are drawn in
order of time and only until every slot has one, so that a signature costs
little more than one random number for each run of words.

Copies with the same words are folded first.  Signatures are cut into bands.
A first look compares each text with one other of each of its bands: pairs that the
signatures make plausible are verified by the exact overlap of their bags, and
verified links are joined into classes.  That settles most bands.  In every band that
still holds several classes, all texts are then compared with each other by their bags.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from invoicelake.llm.components import connected_components
from invoicelake.llm.text import WordHashes, mix, words
from invoicelake.session import run_folder

SHINGLE = 5
SIZE = 128
BANDS = [(5, 25), (12, 10), (24, 5)]  # slots in a band, and how many such bands; a wide band holds a whole narrow one
GOLDEN, ODD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


def shingles(word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct runs of five words, as hashes, and their counts.  A shorter
    text is one run; a text without words has none."""
    n = len(word_hashes)
    if not n:
        return word_hashes, np.zeros(0, dtype=np.int64)
    total = np.zeros(max(1, n - SHINGLE + 1), dtype=np.uint64)
    for j in range(min(n, SHINGLE)):
        total = total * ODD + word_hashes[j:j + len(total)]
    total.sort()
    first = np.flatnonzero(np.concatenate([[True], total[1:] != total[:-1]]))
    return total[first], np.diff(np.append(first, len(total)))


def signature(keys: np.ndarray, counts: np.ndarray, size: int = SIZE) -> np.ndarray:
    """One 64-bit value a slot for a bag of at least one key."""
    top = int(counts.max())
    seeds, low, width, count = mix(keys + GOLDEN), np.zeros(len(keys)), np.ones(len(keys)), counts
    if top > 1:
        parts = [(seeds, low, width, count)]
        for level in range((top - 1).bit_length()):  # the interval from 2**level to twice that
            own = counts > 1 << level
            edge = np.full(own.sum(), float(1 << level))
            parts.append((mix(seeds[own] + np.uint64(level + 1)), edge, edge, counts[own]))
        seeds, low, width, count = (np.concatenate(x) for x in zip(*parts))
    until = (np.log(size) + 3) / counts.sum()
    while True:
        slots, times, values = _arrivals(seeds, low, width, count, until, size)
        late_first = np.argsort(-times)
        found = np.full(size, -1)
        found[slots[late_first]] = late_first  # the earliest arrival is written last
        if found.min() >= 0:
            return values[found]
        until *= 2


def _arrivals(seeds, low, width, count, until, size):
    """All arrivals before ``until``: their slot, time and a value that names them."""
    slots, times, values = [], [], []
    clock, step = np.zeros(len(seeds)), 0
    ahead = max(1, int(np.ceil(1.2 * size * until * width.mean())))
    while len(seeds):
        draw = mix(seeds + (np.arange(step + 1, step + ahead + 1, dtype=np.uint64) * GOLDEN)[:, None])
        at = np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52))
        at /= -size * width
        at[0] += clock
        for i in range(1, ahead):
            at[i] += at[i - 1]
        early = np.flatnonzero(at.ravel() < until)
        value, time, owner = mix(draw.ravel()[early]), at.ravel()[early], early % len(seeds)
        if width.max() > 1 or low.max() > 0:  # an arrival has a weight of its own, inside its interval
            weight = low[owner] + (mix(value) >> np.uint64(11)).astype(np.float64) / (1 << 53) * width[owner]
            counted = weight < count[owner]
            value, time = value[counted], time[counted]
        slots.append((value % np.uint64(size)).astype(np.int64))
        times.append(time)
        values.append(value >> np.uint64(8))
        live = at[-1] < until
        seeds, low, width, count, clock = seeds[live], low[live], width[live], count[live], at[-1][live]
        step += ahead
    return np.concatenate(slots), np.concatenate(times), np.concatenate(values)


def bag(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The bag as sorted 32-bit numbers: a repeat gets a number of its own."""
    if len(keys) < counts.sum():
        nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        keys = mix(np.repeat(keys, counts) + nth.astype(np.uint64) * GOLDEN)
    else:
        keys = mix(keys)
    return np.sort((keys >> np.uint64(32)).astype(np.uint32))


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    both = np.sort(np.concatenate([a, b]))
    shared = int((both[1:] == both[:-1]).sum())
    return shared / (len(both) - shared)


def describe_texts(documents: DataFrame, key: str, text: str, remembered: int = 100_000) -> DataFrame:
    """Per row: ``key``, a ``row`` number, the ``content`` hash of the text as it stands, the ``copy``
    hash that texts with the same words share, the ``signature`` (one byte a slot) and the ``bag``.

    Copies that a task meets among the last ``remembered`` texts get no further
    signature and bag, so that a text repeated without end is not carried
    along with every row.  A text without words is compared as it stands; a
    null text has no hash and resembles nothing.
    """
    kind = documents.schema[key].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, met = WordHashes(), {}
        for batch in batches:
            copies, signatures, bags = [], [], []
            for raw in batch.column(1).to_pylist():
                if raw is None:
                    copies.append(None), signatures.append(None), bags.append(None)
                    continue
                found = words(raw)
                copy = xxhash.xxh3_128_digest(b" ".join(found) if found else b"\n" + raw)
                copies.append(copy)
                if copy in met or not found:
                    signatures.append(None), bags.append(None)
                    continue
                if len(met) >= remembered:
                    met.clear()
                met[copy] = None
                keys, counts = shingles(hashes.of(found))
                signatures.append(signature(keys, counts).astype(np.uint8).tobytes())
                bags.append(bag(keys, counts).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(copies, pa.binary()), pa.array(signatures, pa.binary()),
                 pa.array(bags, pa.binary())], ["of", "copy", "signature", "bag"])

    rows = documents.select(F.struct(F.col(key).alias("key"), F.xxhash64(text).alias("content")).alias("of"),
                            F.col(text).cast("binary").alias("text"))
    described = rows.mapInArrow(describe, f"of struct<key:{kind},content:bigint>, copy binary, signature binary, bag binary")
    return described.select("of.key", F.monotonically_increasing_id().alias("row"), "of.content", "copy", "signature", "bag")


def band_places(texts: DataFrame, bands: list[tuple[int, int]]) -> DataFrame:
    """Per numbered text and band: the ``band`` (a hash of its slots), a ``rank``
    that orders the texts of a band at random, and a ``probe`` of 16 other slots."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            number, root = (batch.column(i).to_numpy(zero_copy_only=False).astype(np.int64) for i in (0, 1))
            slots = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(number), -1).astype(np.uint64)
            rank = mix(number.astype(np.uint64) * ODD)
            for n, (width, first) in enumerate((w, i * w) for w, count in bands for i in range(count)):
                band = np.full(len(number), n, dtype=np.uint64)
                for i in range(first, first + width):
                    band = mix(band * ODD + slots[:, i] + GOLDEN)
                probe = np.zeros(len(number), dtype=np.uint64)
                for i in range(first + width, first + width + 16):
                    probe = (probe << np.uint64(4)) | (slots[:, i % SIZE] & np.uint64(15))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x.view(np.int64)) for x in (band, rank, number, root, probe)],
                    ["band", "rank", "number", "root", "probe"])

    return (texts.select("number", "root", "signature")
            .mapInArrow(place, "band bigint, rank bigint, number bigint, root bigint, probe bigint"))


def nearest_before(places: np.ndarray, seen: int, reach: int) -> np.ndarray:
    """Per place from ``seen`` on, the place among the ``reach`` before it in its band that is of
    another class and whose probe differs least, if in no more than half of its slots.

    ``places`` has the rows band, number, root and probe, sorted by band; the result has the rows
    number, the partner's class, slots that differ and the partner's number.
    """
    band, number, root, probe = places
    fewest, partner = np.full(len(band), 9), np.zeros(len(band), dtype=np.int64)
    alike = np.arange(seen, len(band))
    for away in range(1, reach + 1):
        alike = alike[alike >= away]
        alike = alike[band[alike] == band[alike - away]]
        if not len(alike):
            break
        other = alike[root[alike] != root[alike - away]]
        differ = (probe[other] ^ probe[other - away]).view(np.uint64)
        differ |= differ >> np.uint64(2)
        differ |= differ >> np.uint64(1)
        slots = np.bitwise_count(differ & np.uint64(0x1111111111111111))
        nearer = slots < fewest[other]
        fewest[other[nearer]], partner[other[nearer]] = slots[nearer], other[nearer] - away
    chosen = np.flatnonzero(fewest < 9)
    found = partner[chosen]
    return np.stack([number[chosen], root[found], fewest[chosen], number[found]])


def neighbour_pairs(places: DataFrame, reach: int = 32) -> DataFrame:
    """Pairs ``a``, ``b`` of texts of different classes that share a band.

    The places are sorted by band and rank across all tasks, and each text is paired with the
    nearest of the ``reach`` texts before it in its band.  So a band that a third of all texts
    share costs no more a text than a small one, and its texts are spread over many tasks.
    Of the partners that a text finds in one class, the nearest stands for the class.
    """

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = np.zeros((4, 0), dtype=np.int64)
        for batch in batches:
            rows = np.concatenate([tail, np.stack([batch.column(i).to_numpy() for i in range(4)])], axis=1)
            found = nearest_before(rows, tail.shape[1], reach)
            tail = rows[:, -reach:]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["text", "class", "differ", "partner"])

    found = (places.repartitionByRange("band", "rank").sortWithinPartitions("band", "rank")
             .select("band", "number", "root", "probe")
             .mapInArrow(pair, "text bigint, class bigint, differ bigint, partner bigint"))
    nearest = found.groupBy("text", "class").agg(F.min(F.struct("differ", "partner"))["partner"].alias("partner"))
    return nearest.select(F.least("text", "partner").alias("a"), F.greatest("text", "partner").alias("b")).distinct()


@F.arrow_udf(DoubleType())
def agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    """The similarity that two signatures suggest."""
    if not len(left):
        return pa.array([], pa.float64())
    a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint8).reshape(len(x), -1) for x in (left, right))
    same = (a == b).mean(axis=1)
    return pa.array((same - 1 / 256) / (1 - 1 / 256), pa.float64())


@F.arrow_udf(DoubleType())
def overlap(left: pa.Array, right: pa.Array) -> pa.Array:
    """The exact similarity of two bags."""
    return pa.array([similarity(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32))
                     for a, b in zip(left.to_pylist(), right.to_pylist())], pa.float64())


def near_duplicates(spark: SparkSession, documents: DataFrame, key: str = "doc_id", text: str = "text",
                    threshold: float = 0.8, broadcast_rows: int = 2_000_000) -> DataFrame:
    """One row per row of ``documents``: its ``key`` and ``content`` (the hash of its text),
    ``class_id`` (the smallest key of its class), ``n_texts`` (different
    texts in the class) and ``keep``.

    Texts whose similarity is at least ``threshold`` are in one class, and so
    are texts joined by a chain of such pairs.  Texts with the same words always
    share a class, and so do empty texts; a null text is a class of its own.
    ``keep`` marks one row of each class, one with the smallest key.
    """
    folder = run_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    described = stored(describe_texts(documents, key, text), "texts")
    texts = stored(described.where(F.col("signature").isNotNull()).groupBy("copy").agg(F.first("signature").alias("signature"))
                   .withColumn("number", F.monotonically_increasing_id()), "signatures")
    least = threshold - 4 * (threshold * (1 - threshold) / SIZE) ** 0.5  # a true link suggests less once in 30,000
    compared = stored(compare(neighbour_pairs(band_places(texts.withColumn("root", F.col("number")), BANDS)), texts), "pairs")
    pairs = compared.where(F.col("suggests") >= least)
    # Most texts join their class by their closest partner, so the first look verifies no others.
    pairs = stored(closest_pairs(pairs), "closest")

    def with_bags(rows: DataFrame, name: str) -> DataFrame:
        """The ``number`` and ``bag`` of the texts numbered in ``rows``."""
        wanted = stored(texts.select("copy", "number").join(rows.select("number").distinct(), "number"), f"{name}-wanted")
        copies = F.broadcast(wanted.select("copy")) if wanted.count() <= broadcast_rows else wanted.select("copy")
        return stored(described.where(F.col("bag").isNotNull()).select("copy", "bag").join(copies, "copy", "left_semi")
                      .dropDuplicates(["copy"]).join(wanted, "copy").drop("copy"), name)

    bags = with_bags(pairs.select(F.explode(F.array("a", "b")).alias("number")), "bags")
    side = lambda name: bags.select(F.col("number").alias(name), F.col("bag").alias(f"bag_{name}"))
    links = stored(pairs.join(side("a"), "a").join(side("b"), "b")
                   .where(overlap("bag_a", "bag_b") >= threshold).select("a", "b"), "links")
    roots = None if links.isEmpty() else connected_components(spark, links, f"{folder}/classes")

    known = texts.withColumn("root", F.col("number"))
    if roots is not None:
        known = (texts.join(roots.withColumnRenamed("node", "number"), "number", "left")
                 .withColumn("root", F.coalesce("root", "number")))
    places = band_places(known, BANDS[:1]).select("band", "rank", "number", "root")
    mixed = stored(mixed_bands(places), "mixed")
    places = stored(places.join(F.broadcast(mixed) if mixed.count() <= broadcast_rows else mixed, "band"), "places")
    more = stored(links_between_classes(places, with_bags(places, "mixed-bags"), threshold), "more-links")
    if not more.isEmpty():
        if roots is not None:
            more = more.unionByName(roots.select(F.col("node").alias("a"), F.col("root").alias("b")))
        roots = connected_components(spark, more, f"{folder}/all-classes")

    numbers = texts.select("copy", F.col("number").alias("root"))
    if roots is not None:
        numbers = (texts.select("copy", "number").join(roots.withColumnRenamed("node", "number"), "number", "left")
                   .select("copy", F.coalesce("root", "number").alias("root")))
    rows = (described.select("key", "row", "content", "copy").join(numbers, "copy", "left")
            .withColumn("root", F.coalesce(F.col("root").cast("string"), F.hex("copy"))))  # a text without words has no number
    first = F.min(F.struct(F.col("key").isNull().alias("unnamed"), F.col("key"), F.col("row"))).alias("first")
    classes = (rows.where(F.col("root").isNotNull()).groupBy("root", "copy").agg(first)
               .groupBy("root").agg(F.min("first").alias("first"), F.count("*").alias("n_texts")))
    alone = F.col("first").isNull()
    return rows.join(classes, "root", "left").select(
        F.col("key").alias(key), "content", F.when(alone, F.col("key")).otherwise(F.col("first.key")).alias("class_id"),
        F.coalesce("n_texts", F.lit(1)).alias("n_texts"), (alone | (F.col("first.row") == F.col("row"))).alias("keep"))


def compare(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` of numbered texts and the similarity that their signatures ``suggest``."""
    side = lambda name: texts.select(F.col("number").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (pairs.join(side("a"), "a").join(side("b"), "b")
            .select("a", "b", agreement("signature_a", "signature_b").alias("suggests")))


def closest_pairs(pairs: DataFrame) -> DataFrame:
    """The pairs that are the closest of either text.  No text is in more
    pairs than its bands and their neighbourhoods allow."""
    nth = lambda own, other: F.row_number().over(Window.partitionBy(own).orderBy(F.desc("suggests"), other))
    return (pairs.withColumn("of_a", nth("a", "b")).withColumn("of_b", nth("b", "a"))
            .where((F.col("of_a") == 1) | (F.col("of_b") == 1)).select("a", "b"))


def mixed_bands(places: DataFrame, part: int = 1000) -> DataFrame:
    """The ``band`` of texts of different classes, and in how many ``parts`` of about ``part`` texts
    it is dealt.  Of bands with the same texts, one."""
    return (places.groupBy("band").agg(F.count("*").alias("texts"), F.bit_xor(F.xxhash64("number")).alias("same"),
                                       F.min("root").alias("lowest"), F.max("root").alias("highest"))
            .where(F.col("lowest") < F.col("highest")).groupBy("texts", "same").agg(F.min("band").alias("band"))
            .select("band", F.ceil(F.col("texts") / part).cast("int").alias("parts")))


def shared_numbers(bags: list[np.ndarray]) -> np.ndarray:
    """How many numbers each two bags share."""
    n = len(bags)
    number, owner = np.concatenate(bags), np.repeat(np.arange(n), [len(b) for b in bags])
    order = np.argsort(number, kind="stable")
    number, owner = number[order], owner[order]
    new = np.concatenate([[True], number[1:] != number[:-1]])
    held = np.diff(np.append(np.flatnonzero(new), len(number)))  # by how many bags
    common = held > max(8, n // 16)
    own = np.repeat(common, held)
    # numbers in few bags: count the pairs of their bags
    column, row = np.cumsum(new)[~own], owner[~own]
    shared, at, away = np.zeros(n * n, dtype=np.float32), np.arange(len(row)), 1
    while len(at := at[at >= away]) and len(at := at[column[at] == column[at - away]]):
        np.add.at(shared, row[at] * n + row[at - away], np.float32(1))
        away += 1
    shared = shared.reshape(n, n)
    shared += shared.T.copy()
    # numbers in many bags: multiply the tables of which bag holds which number
    column, row = np.repeat(np.cumsum(common) - 1, held)[own], owner[own]
    for low in range(0, int(common.sum()), 1024):
        inside = slice(*np.searchsorted(column, [low, low + 1024]))
        table = np.zeros((n, 1024), dtype=np.float32)
        table[row[inside], column[inside] - low] = 1
        shared += table @ table.T
    return shared


def spanning_links(bags: list[np.ndarray], threshold: float) -> list[tuple[int, int]]:
    """Links between similar bags, as few as join all that a chain of similar bags joins."""
    sizes, shared = np.array([len(b) for b in bags]), shared_numbers(bags)
    alike = shared / (sizes[:, None] + sizes - shared.astype(np.float64)) >= threshold
    unseen, links = np.ones(len(bags), dtype=bool), []
    for start in range(len(bags)):
        waiting = [start] if unseen[start] else []
        unseen[start] = False
        while waiting:
            own = waiting.pop()
            found = np.flatnonzero(alike[own] & unseen)
            unseen[found] = False
            links += [(own, other) for other in found]
            waiting.extend(found)
    return links


def links_between_classes(places: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Links ``a``, ``b`` that join all similar texts of different classes that share a band.

    Every two parts of a band meet in one group, so each text is compared with all others of its
    bands, whatever their size, and no group is larger than two parts.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: pa.RecordBatch) -> list[tuple[int, int]]:
            number, root = rows.column(1).to_numpy(), rows.column(2).to_numpy()
            if (root == root[0]).all():
                return []
            own = [np.frombuffer(b, np.uint32) for b in rows.column(3).to_pylist()]
            return [(number[a], number[b]) for a, b in spanning_links(own, threshold) if root[a] != root[b]]

        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rest = batch if rest is None else pa.concat_batches([rest, batch])
            group = rest.column(0).to_numpy()
            edges = [0, *(np.flatnonzero(group[1:] != group[:-1]) + 1).tolist()]
            found = [pair for a, b in zip(edges, edges[1:]) for pair in linked(rest.slice(a, b - a))]
            rest = rest.slice(edges[-1])
            yield as_links(found)
        if rest is not None:
            yield as_links(linked(rest))

    def as_links(found: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(x) for x in np.array(found, dtype=np.int64).reshape(-1, 2).T.copy()], ["a", "b"])

    own, other = F.pmod("rank", "parts").cast("int"), F.col("other")
    meetings = (places.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
                .where((F.col("parts") == 1) | (other != own))
                .select(F.xxhash64("band", F.least(own, other), F.greatest(own, other)).alias("group"), "number", "root"))
    return (meetings.join(bags, "number").select("group", "number", "root", "bag")
            .repartition("group").sortWithinPartitions("group").mapInArrow(link, "a bigint, b bigint").distinct())


def keep_one(documents: DataFrame, classes: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``documents`` that ``near_duplicates`` marks to keep, with
    all their columns; of rows equal in key and text, one."""
    kept = classes.where("keep").select(F.coalesce(F.xxhash64(key), F.lit(0)).alias("_kept_key"),
                                        F.col("content").alias("_kept_content")).distinct()
    own = [F.col(c) for c in documents.columns]
    rows = (documents.withColumns({"_kept_key": F.coalesce(F.xxhash64(key), F.lit(0)), "_kept_content": F.xxhash64(text)})
            .join(kept, ["_kept_key", "_kept_content"], "left_semi"))
    same = Window.partitionBy("_kept_key", "_kept_content").orderBy("_kept_key", "_kept_content")
    return rows.withColumn("_kept_turn", F.row_number().over(same)).where(
        (F.col("_kept_turn") == 1) | F.col(text).isNull()).select(*own)
