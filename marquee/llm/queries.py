"""The corpus operators with production settings, over a folder of tables.

Each function takes a session and a folder that holds ``documents.parquet`` (doc_id, text,
...) and, where needed, ``benchmark.parquet`` (item_id, text) and ``labels.parquet``
(doc_id, toxic, ...).  All read every document and its whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (
    byte_bpe, decontaminate, exact_dedup, line_dedup, near_dedup, packing, pii, quality, repeated_text,
    token_files, toxicity,
)
from marquee.sources.tables import table_path

#: Documents linked as near duplicates share this percentage of their shingles.
NEAR_PERCENT = 85


def _read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, whose labels no model may learn from."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def run_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without runs of three lines that occur earlier in the corpus."""
    return line_dedup.drop_repeated_lines(_read(spark, folder, "documents"))


def run_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts; the newest document, with the largest id, stays."""
    return exact_dedup.exact_duplicates(_read(spark, folder, "documents"), keep="largest")


def run_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item."""
    return decontaminate.benchmark_passages(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"))


def run_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores learnt without labels."""
    return quality.quality(_read(spark, folder, "documents"))


def run_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and read them back: place, size and checksum of each
    document's ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return token_files.through_token_files(_read(spark, folder, "documents"), tokenizer).drop("tokens")


def run_byte_bpe(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode the ids, and give digests of both."""
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    decoded = byte_bpe.encode(_read(spark, folder, "documents"), vocabulary, decoded=True)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, from labels outside the held-out quarter."""
    docs, labels = _read(spark, folder, "documents"), _read(spark, folder, "labels")
    index = toxicity.fit_toxicity(docs, labels.filter(~held_out()))
    return toxicity.toxicity(docs, index).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted", "evidence")


def run_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, the spans, and a digest of those
    that patterns and checksums alone decide."""
    found = pii.personal_data(_read(spark, folder, "documents"))
    plain = ("email", "ip", "card", "phone")
    counts = [pii.count_of("found", kind).alias(f"n_{kind}") for kind in plain]
    return found.select("doc_id", *counts, F.sha2(pii.joined_spans("found", plain), 256).alias("base_sha256"),
                        pii.joined_spans("found").alias("spans"), F.col("found.score").alias("scores"))


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents connected by near-duplicate links."""
    return near_dedup.near_duplicates(_read(spark, folder, "documents"), percent=NEAR_PERCENT)


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document without 100-byte strings that start earlier."""
    found = repeated_text.drop_repeated_text(_read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences: where each piece lies, and its checksum."""
    pieces = packing.pack(_read(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
