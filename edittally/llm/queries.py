"""The corpus operators as queries over a directory of tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame over the whole ``documents`` (or
``embeddings``) table.  Hash columns stand for long results, so they can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edittally.llm.bloom_lm import score_texts
from edittally.llm.embeddings import near_embeddings
from edittally.llm.languages import identify_languages
from edittally.llm.lexicon import decode, encode
from edittally.llm.licences import find_licences
from edittally.llm.minhash import near_duplicates
from edittally.llm.mixing import mix_sources
from edittally.llm.phrases import find_phrases
from edittally.llm.prefix_counts import token_budget
from edittally.llm.quality_rules import fit_quality_rules
from edittally.llm.recipes import exact_duplicates
from edittally.llm.secrets import find_secrets
from edittally.llm.text_statistics import text_statistics
from edittally.llm.whitening import whitened_components

#: Kinds of secrets that count towards the stable digest of each document.
BASE_SECRETS = ("assign", "access", "hex")
#: How much each part of the corpus should weigh among its siblings: length, then language.
MIX_WEIGHTS = {
    "long": 0.6, "short": 0.4,
    "long/en": 0.5, "long/de": 0.2, "long/fr": 0.2, "long/es": 0.1,
    "short/en": 0.5, "short/de": 0.2, "short/fr": 0.2, "short/es": 0.1,
}


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def held_out(parts: int, part: int) -> Column:
    """Whether a document is kept from training: its id falls into one of ``parts`` equal parts."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def mix_levels() -> dict[str, Column]:
    """The tree of the corpus: texts from 2,000 characters or shorter ones, language, source."""
    domain = F.when(F.length("text") >= 2000, "long").otherwise("short")
    return {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}


def near_embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.98 or more."""
    return near_embeddings(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents of a training mix of half of all tokens, each with the epoch it is read in."""
    mixed = mix_sources(documents(spark, tables_dir), mix_levels(), MIX_WEIGHTS, share=0.5, epochs=2, seed=1)
    return mixed.select("doc_id", "lang", "source", "n_chars", "epoch")


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Known licences in every document."""
    return find_licences(documents(spark, tables_dir))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is of good quality, learnt from two thirds of the labelled ones."""
    docs = documents(spark, tables_dir)
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = fit_quality_rules(docs, labels.where(~held_out(3, 1)))
    scored = docs.select("doc_id", held_out(3, 1).alias("held_out"), text_statistics("text").alias("s"))
    scored = scored.select("doc_id", "held_out", model.score(F.col("s")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts of the base kinds, a digest of their places, and all places."""
    found = find_secrets(documents(spark, tables_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def places(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("secrets", lambda s: s["kind"].isin(*BASE_SECRETS))
    return found.select(
        "doc_id", *map(count, BASE_SECRETS), F.sha2(places(base), 256).alias("base_sha256"), places(F.col("secrets")).alias("spans")
    )


def exact_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with identical texts."""
    return exact_duplicates(documents(spark, tables_dir))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, learnt from six sevenths of them."""
    docs = documents(spark, tables_dir)
    scores = score_texts(docs, training=~held_out(7, 2))
    return scores.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 512 tokens."""
    counted = token_budget(documents(spark, tables_dir), limit=512)
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return counted.select("doc_id", n_bytes.alias("n_bytes"), "n_tokens", (F.col("n_tokens") > 512).alias("over_limit"), "fit_chars")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(documents(spark, tables_dir), shingle_words=2, percent=80)


def encoded_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded again: the number of tokens, and digests of ids and text."""
    coded = decode(encode(documents(spark, tables_dir).select("doc_id", "text")))
    ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most, of those seen 100 times or more."""
    return find_phrases(documents(spark, tables_dir))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding along its 16 largest principal components, each with variance one."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def text_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from four fifths of them."""
    docs = documents(spark, tables_dir)
    found = identify_languages(docs, training=~held_out(5, 0))
    return found.select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score", "bits", "foreign")
