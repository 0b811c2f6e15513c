"""From raw documents to packed training sequences, in stages.

Every stage works on what the one before kept, and its result is written to the shared
folder and read again, so a lost executor or a failed stage never repeats earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitlane.llm import decontaminate, jobs, packing, repeats, simhash, weak_quality
from pitlane.session import new_run_dir


def _others(documents: DataFrame) -> tuple[str, ...]:
    return tuple(name for name in documents.columns if name != "doc_id")


def keep_good_documents(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out junk and abusive documents."""
    scores = weak_quality.score_quality(documents, jobs.table(spark, root, "labels"), carry=_others(documents))
    return scores.filter("keep").select(*documents.columns)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near-duplicates.

    Of rows that repeat a doc_id, one stays; rows without doc_id stay only where no document
    of their group has one.
    """
    groups = simhash.near_duplicates(documents, shingle=3, max_bits=2)
    kept = groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id")).distinct()
    rows = documents.join(kept, F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64("text"))
    return rows.withColumn("__row", F.row_number().over(first)).filter(F.col("__row") == 1).select(*documents.columns)


def remove_repeated_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Cut passages that an earlier document has; documents of which nothing is left go."""
    carry = tuple(name for name in _others(documents) if name not in ("text", "n_chars"))
    left = repeats.remove_repeats(documents, width=13, spacing=True, carry=carry).filter("n_words = 0 or n_removed < n_words")
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*documents.columns)


def remove_benchmark_passages(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold passages of the benchmark."""
    found = decontaminate.benchmark_matches(documents, jobs.table(spark, root, "benchmark"), width=10, carry=_others(documents))
    return found.filter("n_hit = 0").select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, root: str) -> DataFrame:
    """Pack what is left into training sequences of 4096 tokens."""
    return packing.pack_documents(documents, jobs.word_tokenizer(), capacity=4096)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_each_group),
    ("repeated passages", remove_repeated_passages),
    ("benchmark passages", remove_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """The packed sequences of the documents under ``root``."""
    folder = new_run_dir(spark, "corpus")
    documents = jobs.table(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, root).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
