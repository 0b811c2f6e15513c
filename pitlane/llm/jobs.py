"""Jobs over a corpus folder: each operator of this package applied to its whole table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitlane.llm import decontaminate, hidden_markov, licenses, main_text, packing, repeats, sharding, simhash, source_divergence, weak_quality


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def shard_documents(spark: SparkSession, root: str, shards: int = 40) -> DataFrame:
    """Where each document goes among equal shards, and where it would go with one shard more."""
    data = F.col("text").cast("binary")
    records = table(spark, root, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32(F.coalesce(data, F.lit(b""))).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return sharding.assign_shards(records, "doc_id", [1.0] * shards, grown=[1.0] * (shards + 1))


def word_tokenizer() -> str:
    """The path of the word-level BPE tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def pack_documents(spark: SparkSession, root: str, capacity: int = 4096) -> DataFrame:
    """Every piece of every document with its place in a training sequence."""
    return packing.pack_documents(table(spark, root, "documents"), word_tokenizer(), capacity)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, root, "documents"), shingle=3, max_bits=2)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document without passages of 13 words that an earlier one has."""
    left = repeats.remove_repeats(table(spark, root, "documents"), width=13)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def find_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in benchmark passages, and in which items."""
    found = decontaminate.benchmark_matches(table(spark, root, "documents"), table(spark, root, "benchmark"), width=10)
    items = F.array_sort(F.array_distinct("matches.item_id"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "matches",
    )


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """How probable each document's text is under a model of six sevenths of the documents."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    documents = table(spark, root, "documents").select("doc_id", "text")
    scores = hidden_markov.score_documents(documents, documents.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are junk or abusive, and how clearly."""
    return weak_quality.score_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def extract_main_text(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.extract_main_text(table(spark, root, "pages"))


def audit_source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each language's sources differ in their words, and the terms that each source overuses."""
    return source_divergence.source_divergence(table(spark, root, "documents"), min_documents=3, top=200)


def scan_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that each document names, where their notices stand, and how much they restrict its use.

    ``score`` is the strictest notice's restriction, 0 where there is none.
    """
    found = licenses.find_licenses(table(spark, root, "documents"))
    base = F.filter("notices", lambda notice: notice["base"])
    names = lambda notices: F.array_join(F.array_sort(F.array_distinct(F.transform(notices, lambda notice: notice["label"]))), ",")
    starts = F.transform(base, lambda notice: notice["at"])
    strictest = F.array_max(F.transform("notices", lambda notice: notice["restriction"]))
    return found.select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        names(base).alias("base_labels"), names(F.col("notices")).alias("labels"), F.coalesce(strictest, F.lit(0.0)).alias("score"), "notices",
    )
