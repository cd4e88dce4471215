"""Repeated lines: find runs of three lines that occur anywhere in the corpus before, and
remove them.

Each document's overlapping three-line windows are hashed.  A window hash that occurs
more than once has a first occurrence, by document id and then line number; every later
occurrence covers its three lines, and covered lines are removed.  Windows are judged on
the input, so the order of removal does not matter.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from marquee.llm.tables import documents, stored, with_possible


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, starts: pd.Series, width: pd.Series) -> pd.Series:
    """Each text without the lines that a window starting at ``starts`` covers."""
    cleaned = []
    for value, first, n in zip(text, starts, width):
        covered = {s + k for s in first for k in range(n)}
        cleaned.append("\n".join(line for i, line in enumerate(value.split("\n"))
                                 if i not in covered))
    return pd.Series(cleaned, dtype=object)


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        width: int = 3) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_lines``, ``n_removed`` and
    ``clean_text``, the text without repeated windows of ``width`` lines.

    Lines end at ``\\n`` and are compared exactly.  Texts with fewer lines than a window
    are left as they are.  Rows that repeat both id and text are one document and get the
    same result; a NULL id sorts before all others."""
    texts = documents(docs, id_col, text_col).withColumn("doc", F.xxhash64("id", "text"))
    lines = texts.select("id", "doc", F.explode(F.array(F.split("text", "\n"))).alias("lines"))
    parts = [F.get(F.col("lines"), F.col("start") + k) for k in range(width)]
    windows = (
        lines.filter(F.size("lines") >= width)
        .select("id", "doc", "lines",
                F.explode(F.sequence(F.lit(0), F.size("lines") - width)).alias("start"))
        .select("id", "doc", "start", F.xxhash64(F.lit(1), *parts).alias("h1"),
                F.xxhash64(F.lit(2), *parts).alias("h2")))
    windows = stored(windows, "line-dedup-windows")
    repeated = stored(
        windows.groupBy("h1", "h2")
        .agg(F.count("*").alias("n"), F.min(F.struct("id", "doc", "start")).alias("first"))
        .filter("n > 1").drop("n"), "line-dedup-repeated")
    here = F.struct("id", "doc", "start")
    later = (windows.join(repeated, ["h1", "h2"]).filter(~here.eqNullSafe(F.col("first")))
             .groupBy("doc").agg(F.collect_set("start").alias("starts")))
    later = stored(later, "line-dedup-covered")
    marked = with_possible(texts, later, "doc")
    n_lines = F.size(F.split("text", "\n")).cast("long").alias("n_lines")
    untouched = marked.filter("NOT possible").select(
        F.col("id").alias(id_col), n_lines, F.lit(0).cast("long").alias("n_removed"), F.col("text").alias("clean_text"))
    joined = marked.filter("possible").join(later, "doc", "left")
    starts = F.coalesce("starts", F.array().cast("array<int>"))
    covered = F.size(F.array_distinct(F.flatten(F.transform(starts, lambda s: F.sequence(s, s + width - 1)))))
    return untouched.unionAll(joined.select(
        F.col("id").alias(id_col), n_lines, covered.cast("long").alias("n_removed"),
        _without_lines("text", starts, F.lit(width)).alias("clean_text")))
