"""Exact duplicates: group documents by a 128-bit hash of their text, compare the bytes
inside each group, and keep one document of each.

Only hashes, ids and counts are shuffled for documents whose text occurs once.  The texts
of possible copies meet in a minimum and a maximum per hash, both of which are reduced
before the shuffle, so a text that makes up a third of the corpus costs one row per task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import documents, keyed_rows, stored, with_possible


def md5_bytes(text: Column) -> Column:
    return F.unhex(F.md5(text))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest",
                     content_hash: Callable[[Column], Column] = md5_bytes) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id`` (the id of the row that stays),
    ``group_size`` (rows with the same text), ``kept`` and ``text_sha256``.

    ``keep`` is ``"smallest"`` or ``"largest"`` id.  Texts are equal when their bytes are.
    A NULL id is kept only if its group has no other.  Of rows that repeat both id and
    text, exactly one is kept.  Texts that share a hash but differ are separate groups."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    texts = documents(docs, id_col, text_col)
    rows = stored(texts.select("id", content_hash(F.col("text")).alias("hash"),
                               F.unhex(F.sha2("text", 256)).alias("sha"),
                               F.monotonically_increasing_id().alias("row")), "exact-dedup-rows")
    copies = stored(_groups(rows, keep, "hash"), "exact-dedup-groups")

    candidates = with_possible(texts.select(content_hash(F.col("text")).alias("hash"), "text"), copies, "hash")
    collided = stored(
        candidates.filter("possible")
        .join(copies.select("hash"), "hash")  # a semi-join would move below the filter
        .groupBy("hash").agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .filter("low <> high").select("hash"), "exact-dedup-collisions")
    if collided.isEmpty():
        labelled = rows.join(copies, "hash", "left")
    else:  # different texts under one hash: their SHA-256 tells them apart
        split = rows.join(collided.withColumn("clash", F.lit(True)), "hash", "left")
        split = split.withColumn("part", F.when(F.col("clash"), F.col("sha")).otherwise(F.lit(b"")))
        labelled = split.join(stored(_groups(split, keep, "hash", "part"), "exact-dedup-groups"),
                              ["hash", "part"], "left")
    single = F.col("n").isNull()
    return labelled.select(
        F.col("id").alias(id_col),
        F.when(single, F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("n", F.lit(1).cast("long")).alias("group_size"),
        (single | (F.col("row") == F.col("best.row"))).alias("kept"),
        F.lower(F.hex("sha")).alias("text_sha256"))


def _groups(rows: DataFrame, keep: str, *keys: str) -> DataFrame:
    """Groups of two rows or more, with the id and row number of the one that stays."""
    if keep == "largest":
        best = F.max(F.struct(F.col("id").isNotNull().alias("known"), "id", "row"))
    else:
        best = F.min(F.struct(F.col("id").isNull().alias("unknown"), "id", "row"))
    return rows.groupBy(*keys).agg(F.count("*").alias("n"), best.alias("best")).filter("n > 1")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """``docs`` with all its columns, one row for each different text."""
    texts = documents(docs, id_col, text_col)
    kept = exact_duplicates(texts, "id", "text", keep).filter("kept").select(
        F.struct(F.col("id").isNull().alias("unknown"), "id", F.unhex("text_sha256").alias("sha")).alias("key"))
    return keyed_rows(docs, id_col, text_col).join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
