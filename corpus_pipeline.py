"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and returns the documents that go on; its result is
written before the next one starts, so a lost executor never repeats earlier stages.  An empty table
passes all stages and stays empty; further columns are carried along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.llm.lexicon import decode, encode
from edittally.llm.minhash import drop_near_duplicates
from edittally.llm.mixing import mix_sources
from edittally.llm.quality_rules import fit_quality_rules
from edittally.llm.queries import documents, held_out
from edittally.llm.recipes import exact_duplicates
from edittally.llm.text_statistics import text_statistics
from edittally.session import Scratch

#: How much each language should weigh in the corpus; its sources weigh the same.
LANGUAGE_WEIGHTS = {"en": 0.55, "de": 0.17, "fr": 0.16, "es": 0.12}


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules accept; the rules are learnt from two thirds of the labels.

    Null texts count as empty.  Without labels every document stays.
    """
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_rules(docs, labels.where(~held_out(3, 1)))
    rows = docs.select(F.struct("*").alias("row"), text_statistics("text").alias("statistics"))
    return rows.where(model.score(F.col("statistics")) >= 0.5).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text: the largest doc_id stays; null texts count as empty."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    kept = exact_duplicates(docs).where("kept").select("text_sha256", F.xxhash64("doc_id", "text_sha256").alias("key"))
    rows = docs.select(F.struct("*").alias("row"), digest.alias("text_sha256"), F.xxhash64("doc_id", digest).alias("key"))
    return rows.join(kept, ["key", "text_sha256"], "left_semi").dropDuplicates(["key", "text_sha256"]).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its runs of five words.

    Documents count by doc_id and text: of several texts under one doc_id each is judged by itself.
    """
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """As many documents as can be had in which the languages follow their weights."""
    return mix_sources(docs, {"lang": F.col("lang"), "source": F.col("source")}, LANGUAGE_WEIGHTS, seed=1).select(*docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The token ids of every document, and the text that they decode to."""
    return decode(encode(docs)).drop("text")


STAGES = [
    ("quality", drop_low_quality),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("mixing", mix),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages in turn, from the raw documents to token ids."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = documents(spark, tables_dir)
    for _, stage in STAGES:
        docs = scratch.save("documents", stage(spark, docs, tables_dir))
    return docs
