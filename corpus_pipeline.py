"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, writes what it
keeps itself, and hands that on.  All but the last keep the columns of
`documents`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from invoicelake.functions.once import with_columns_once
from invoicelake.llm import decontaminate, language_id, near_dedup, packing, quality
from invoicelake.llm.queries import read, vocabulary_file
from invoicelake.session import run_folder


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that can be told; those without letters go."""
    net = language_id.fit(docs, F.col("doc_id"))
    found = with_columns_once(docs, {"_language": language_id.predict(F.col("text"), net)})
    return found.where((F.col("_language.lang") != language_id.UNDETERMINED) & (F.col("_language.score") >= 0.3)).drop("_language")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones suggest are good text."""
    model = quality.fit(docs, read(spark, sf_dir, "labels"), "doc_id", "quality")
    found = with_columns_once(docs, {"_quality": quality.score(F.col("text"), model)})
    return found.where(F.col("_quality") >= 0.3).drop("_quality")


def one_of_each_kind(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class of near-duplicates."""
    return near_dedup.keep_one(docs, near_dedup.near_duplicates(spark, docs))


def free_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't repeat the benchmark."""
    found = decontaminate.find_windows(docs, read(spark, sf_dir, "benchmark"), into="_hits")
    return found.where(~decontaminate.is_contaminated(F.col("_hits"))).drop("_hits")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of the documents, placed in sequences of 2,048."""
    return packing.pack(docs, vocabulary_file(), with_ids=True)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near-duplicates", one_of_each_kind),
    ("benchmark decontamination", free_of_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = read(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
