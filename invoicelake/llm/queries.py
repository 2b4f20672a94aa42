"""The operators of this subpackage applied to the tables of a folder.

Every function takes the session and the folder that holds `documents`,
`labels`, `benchmark`, `pages` and `embeddings` as Parquet, and judges all
rows of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.llm import (decontaminate, html_text, language_id, lm_score, near_dedup, neighbours, packing, quality,
                             sharding, token_alignment, token_counts, url_filter)


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row, by its key alone; a row without a key is in none."""
    return F.crc32(F.col(key).cast("string")) % folds


def vocabulary_file(name: str = "byte_bpe_50k.tiktoken") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, learned from the labelled documents
    outside the fold that is held out to measure accuracy."""
    documents = read(spark, tables, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(fold("doc_id", 4) == 2, F.lit(False))
    net = language_id.fit(documents.where(~held_out), F.col("doc_id"))
    found = documents.select("doc_id", held_out.alias("held_out"), language_id.predict(F.col("text"), net).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """How likely each document is good text, learned from the quality labels
    outside the fold that is held out to measure accuracy."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    held_out = F.coalesce(fold("doc_id", 5) == 0, F.lit(False))
    model = quality.fit(documents, read(spark, tables, "labels").where(~held_out), "doc_id", "quality")
    scored = documents.select("doc_id", held_out.alias("held_out"), quality.score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and which items."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    hits = F.col("benchmark_hits")
    return decontaminate.find_windows(documents, read(spark, tables, "benchmark")).select("doc_id", hits).select(
        "doc_id", hits["n_words"].alias("n_words"), decontaminate.hit_words(hits).alias("n_hit"),
        F.size(hits["items"]).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(hits["items"]), ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(hits).alias("contaminated"))


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """The class of near-duplicates of each document and the one to keep."""
    return near_dedup.near_duplicates(spark, read(spark, tables, "documents")).drop("content")


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2,048 tokens."""
    return packing.pack(read(spark, tables, "documents"), vocabulary_file())


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page, without what surrounds the article."""
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    texts = html_text.main_text(spark, pages, url_filter.host_and_path(F.col("url"))[0])
    return texts.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


# Rules of the crawl: a host with all its subdomains, and how a path starts.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page may be crawled, by the rules or by its path template."""
    judged = url_filter.filter_urls(read(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "template")


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Forty shards of equal row counts, each a run of the Hilbert curve
    through source, language and size."""
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, tables, "documents").select(
        "doc_id", "source", "lang", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    name_order = lambda c: F.conv(F.substring(F.hex(F.encode(F.col(c), "UTF-8")), 1, 12), 16, 10)  # names by their first letters
    placed = sharding.numbered_along_curve(
        spark, rows, [name_order("source"), name_order("lang"), F.col("size")], ["text_crc32", "doc_id"])
    shard, slot = sharding.equal_runs(F.col("position"), rows.count(), 40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), shard.alias("shard"), slot.alias("slot"),
                         F.lit(None).cast("int").alias("grown_shard"), "source", "lang", "curve")


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """How well each document fits the language of all documents, in total and per word."""
    documents = read(spark, tables, "documents").select("doc_id", "text")
    scored = documents.select("doc_id", lm_score.score(F.col("text"), lm_score.fit(documents)).alias("s")).select("doc_id", "s.*")
    return scored.withColumn("per_word", F.try_divide("log_likelihood", "n_words"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read(spark, tables, "embeddings").select("vec_id", "embedding")
    found = neighbours.search(vectors, vectors.where(F.col("vec_id") % 50 == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """The tokens of every document, whether it exceeds a context of 4,096, and how many characters fit in it."""
    documents = read(spark, tables, "documents")
    counted = documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("n_bytes"),
                               token_counts.token_budget(F.col("text"), vocabulary_file("piece_bpe_32k.model"), 4096).alias("counts"))
    return counted.select("doc_id", "n_bytes", "counts.n_tokens", (F.col("counts.n_tokens") > 4096).alias("over_limit"), "counts.n_fitting")


def document_token_alignment(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document, weighed by how widespread each link is."""
    return token_alignment.align_tokens(spark, read(spark, tables, "documents"), vocabulary_file("byte_bpe_50k.json"),
                                        vocabulary_file("piece_bpe_32k.model"))
