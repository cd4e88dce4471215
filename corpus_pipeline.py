"""Prepare a corpus for training: drop toxic documents, exact copies, near copies and
documents that hold benchmark passages, then tokenise what is left.

Each stage takes the session, the documents that the stage before kept, and the folder of
tables; ``run`` writes each result as Parquet and hands it to the next stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import byte_bpe, decontaminate, exact_dedup, near_dedup, toxicity
from marquee.llm.queries import held_out, tokenizer_file
from marquee.session import stored
from marquee.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    labels = spark.read.parquet(table_path(folder, "labels")).filter(~held_out())
    index = toxicity.fit_toxicity(docs, labels)
    return toxicity.drop_toxic(docs, index)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each different text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontaminate.drop_contaminated(docs, spark.read.parquet(table_path(folder, "benchmark")))


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, and the text that they decode to."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode(docs, vocabulary, decoded=True)
    return decoded.select("doc_id", "n_tokens", "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = spark.read.parquet(table_path(folder, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
