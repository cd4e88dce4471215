"""Parts of a table that stay small however large the table is."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

#: Rows that one task sorts or groups.
PART_ROWS = 1_000_000


def in_parts(df: DataFrame, rows: int, *keys: str | Column) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt out by ``keys`` into parts of about ``PART_ROWS`` rows.

    Left to itself the planner joins parts up to a number of compressed bytes.  Narrow rows shrink
    well, so that many millions of them would have to be sorted or grouped in one task's memory."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(cores, -(-rows // PART_ROWS)), *keys)
