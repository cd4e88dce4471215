"""Ordered per-key scans (previous row, running session start) that split hot keys.

A window ``partitionBy(key).orderBy(ts)`` puts every row of a key in one task;
a heavy user holding a third of all ratings would make that task as large as
the table.  These operators cut the timeline of every key that may hold over a
thousandth of all rows into fixed time buckets (one day by default).  The
ordered work runs per (key, bucket); a small per-bucket summary -- one row per
frequent key and active bucket -- carries the state across bucket borders with a
second window that is sized by days, not rows.  Any other key is one bucket, so
its rows are shuffled once and need no summary.  Rows without a key are dropped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from marquee.operators.parts import in_parts

DAY_SECONDS = 86_400

#: Keys with a larger share of the rows are cut into buckets.
FREQUENT_SHARE = 0.001


def frequent_keys(df: DataFrame, key: str) -> list:
    """All values of ``key`` with more than ``FREQUENT_SHARE`` of the rows, and perhaps some others:
    found in one pass over the column, without a shuffle."""
    return df.select(key).where(F.col(key).isNotNull()).stat.freqItems([key], FREQUENT_SHARE).first()[0] or []


def with_bucket(df: DataFrame, key: str, ts: str, bucket_seconds: int, frequent: Sequence) -> DataFrame:
    """Rows that have a ``key``, with ``_b``: the time bucket for ``frequent`` keys, NULL for others."""
    bucket = F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")
    return df.where(F.col(key).isNotNull()).withColumn("_b", F.when(F.col(key).isin(list(frequent)), bucket))


def _in_buckets(df: DataFrame, key: str, ts: str, bucket_seconds: int, frequent: Sequence | None = None,
                rows: int | None = None) -> DataFrame:
    """:func:`with_bucket`, each (key, bucket) whole in one of many parts.  ``frequent`` and ``rows``, the
    number of rows, are found here unless given."""
    b = with_bucket(df, key, ts, bucket_seconds, frequent_keys(df, key) if frequent is None else frequent)
    return in_parts(b, df.count() if rows is None else rows, key, "_b")


def _bucketed(df: DataFrame) -> DataFrame:
    return df.where(F.col("_b").isNotNull())


def with_previous_time(df: DataFrame, key: str, ts: str, out: str = "prev_ts",
                       bucket_seconds: int = DAY_SECONDS) -> DataFrame:
    """Add ``out``: the ``ts`` of the row before each row in the key's time order.

    Rows with equal times are adjacent, so a tie yields a zero gap; the first
    row of a key gets NULL.  ``ts`` must not be NULL.
    """
    b = _in_buckets(df, key, ts, bucket_seconds)
    local = b.withColumn("_lag", F.lag(ts).over(Window.partitionBy(key, "_b").orderBy(ts)))
    last = _bucketed(b).groupBy(key, "_b").agg(F.max(ts).alias("_last"))
    carried = last.withColumn("_carry", F.lag("_last").over(Window.partitionBy(key).orderBy("_b")))
    return (local.join(carried.select(key, "_b", "_carry"), [key, "_b"], "left")
            .withColumn(out, F.coalesce(F.col("_lag"), F.col("_carry")))
            .drop("_b", "_lag", "_carry"))


def with_session_start(df: DataFrame, key: str, ts: str, gap_seconds: int, out: str = "session_start",
                       bucket_seconds: int = DAY_SECONDS, rows: int | None = None) -> DataFrame:
    """Add ``out``: the time of the first row of the row's session.

    A session starts at a key's first row and wherever ``ts`` exceeds the
    previous row's by more than ``gap_seconds`` (exactly the gap stays in the
    session).  Session starts are first found inside each (key, bucket).  Only a
    bucket's first session can have begun earlier: one summary row per bucket
    carries the start of the session that is still running from bucket to
    bucket.  ``ts`` must not be NULL.  ``rows`` is the number of rows where the caller knows it.
    """
    gap = F.lit(gap_seconds * 1_000_000)

    def far(earlier: Column, later: Column) -> Column:
        return earlier.isNull() | (F.unix_micros(later) - F.unix_micros(earlier) > gap)
    w = Window.partitionBy(key, "_b").orderBy(ts)
    b = _in_buckets(df, key, ts, bucket_seconds, rows=rows)
    b = b.withColumn("_open", F.when(far(F.lag(ts).over(w), F.col(ts)), F.col(ts)))
    # A range frame takes every row tied with the current time, so tied rows
    # agree on their session whatever order they sort in.
    b = b.withColumn("_start", F.max("_open").over(w.rangeBetween(Window.unboundedPreceding, Window.currentRow)))
    days = _bucketed(b).groupBy(key, "_b").agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"),
                                               F.max("_start").alias("_running"))
    wd = Window.partitionBy(key).orderBy("_b")
    # The start of the session running at the end of each bucket; NULL where it began earlier.
    begun = F.when((F.col("_running") > F.col("_first")) | F.col("_new"), F.col("_running"))
    days = (days.withColumn("_new", far(F.lag("_last").over(wd), F.col("_first")))
            .withColumn("_begun", begun)
            .withColumn("_carried", F.last("_begun", ignorenulls=True).over(
                wd.rowsBetween(Window.unboundedPreceding, -1)))
            .select(key, "_b", "_first", F.when(~F.col("_new"), F.col("_carried")).alias("_carried")))
    start = F.when(F.col("_start") == F.col("_first"), F.coalesce("_carried", "_start")).otherwise(F.col("_start"))
    return b.join(days, [key, "_b"], "left").withColumn(out, start).select(*df.columns, out)


def _with_quote_state(df: DataFrame, order: WindowSpec, opened: Column, kept: Column) -> DataFrame:
    """Add what decides whether each row starts inside a quoted field.

    ``opened`` tells whether the row ends inside one if it starts outside, ``kept`` whether it
    does if it starts inside.  Where both agree the row sets the state whatever came before;
    where only ``opened`` holds it reverses the state.  A row's state is therefore the last one
    set, ``_set`` (NULL if none was), reversed ``_turns`` times: see :func:`_starts_inside`.
    """
    turn = (opened & ~kept).cast("int")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    return (df.withColumn("_total", F.sum(turn).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_fixed", F.when(opened == kept, (opened.cast("int") + F.col("_total")) % 2))
            .withColumn("_set", F.last("_fixed", ignorenulls=True).over(before))
            .withColumn("_turns", F.col("_total") - turn))


def _starts_inside(first: Column) -> Column:
    """Whether a row starts inside a quoted field (0 or 1), ``first`` being the state of the first row."""
    return (F.coalesce(F.col("_set"), first) + F.col("_turns")) % 2


def with_record_start(df: DataFrame, key: str, pos: str, opened: str, kept: str, empty: str,
                      out: str = "record_start", chunk: int = 4096) -> DataFrame:
    """Group the physical lines of a quoted text file into records.

    ``pos`` is the line number (unique within ``key``), ``empty`` tells whether the line is
    empty, ``opened`` and ``kept`` whether it ends inside a quoted field if it starts outside
    or inside one.  A line that starts outside opens a new record unless it is empty, in which
    case it is skipped.  Adds ``out``: the line number that opened the line's record, NULL for
    a skipped line.

    Lines are cut into chunks of ``chunk`` line numbers.  One ordered pass per chunk finds, for
    both states in which the chunk can start, the latest record opening so far; a window over
    one summary row per chunk then fixes the chunk's real first state and the record still open
    from earlier chunks.  No task ever holds more than one chunk of a file.
    """
    c = df.withColumn("_chunk", F.floor(F.col(pos) / F.lit(chunk)).cast("bigint"))
    w = Window.partitionBy(key, "_chunk").orderBy(pos)
    c = _with_quote_state(c, w, F.col(opened), F.col(kept))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last_fixed = F.max_by("_fixed", F.when(F.col("_fixed").isNotNull(), F.col(pos)))
    ends = []
    for first in (0, 1):
        opens = (_starts_inside(F.lit(first)) == 0) & ~F.col(empty)
        c = c.withColumn(f"_last{first}", F.max(F.when(opens, F.col(pos))).over(upto))
        ends += [F.max(f"_last{first}").alias(f"_end{first}"),
                 ((F.coalesce(last_fixed, F.lit(first)) + F.max("_total")) % 2 == 1).alias(f"_inside{first}")]
    wc = Window.partitionBy(key).orderBy("_chunk")
    summary = _with_quote_state(c.groupBy(key, "_chunk").agg(*ends), wc, F.col("_inside0"), F.col("_inside1"))
    summary = summary.withColumn("_first", _starts_inside(F.lit(0)))
    end = F.when(F.col("_first") == 0, F.col("_end0")).otherwise(F.col("_end1"))
    summary = summary.withColumn("_end", end).select(
        key, "_chunk", "_first",
        F.max("_end").over(wc.rowsBetween(Window.unboundedPreceding, -1)).alias("_open_before"))
    j = c.join(summary, [key, "_chunk"])
    inside = _starts_inside(F.col("_first")) == 1
    local = F.when(F.col("_first") == 0, F.col("_last0")).otherwise(F.col("_last1"))
    start = F.when(inside | ~F.col(empty), F.coalesce(local, F.col("_open_before")))
    return j.withColumn(out, start).select(*df.columns, out)


def with_earlier_mean(df: DataFrame, key: str, ts: str, value: str, count_out: str, mean_out: str,
                      bucket_seconds: int = DAY_SECONDS, frequent: Sequence | None = None,
                      rows: int | None = None) -> DataFrame:
    """Add the number of the key's rows with a strictly earlier ``ts`` and their mean ``value``
    (NULL over no rows).  ``ts`` and ``value`` must not be NULL.  ``frequent`` are the
    :func:`frequent_keys` of ``df`` and ``rows`` the number of its rows, where the caller can find
    them with less work."""
    b = _in_buckets(df, key, ts, bucket_seconds, frequent, rows)
    earlier = Window.partitionBy(key, "_b").orderBy(F.unix_micros(ts)).rangeBetween(Window.unboundedPreceding, -1)
    local = b.withColumn("_n", F.count("*").over(earlier)).withColumn("_s", F.sum(value).over(earlier))
    days = _bucketed(b).groupBy(key, "_b").agg(F.count("*").alias("_n"), F.sum(value).alias("_s"))
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_b", F.sum("_n").over(before).alias("_n_before"), F.sum("_s").over(before).alias("_s_before"))
    none = F.lit(0)
    count = F.col("_n") + F.coalesce("_n_before", none)
    total = F.coalesce("_s", none) + F.coalesce("_s_before", none)
    return local.join(days, [key, "_b"], "left").select(
        *df.columns, count.alias(count_out), F.when(count > 0, total / count).alias(mean_out))
