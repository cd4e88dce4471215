"""Projections, filters, aggregates and set operations shared by the jobs.

Where an operation is a single Spark call the jobs use the call directly; the
helpers here capture the recurring multi-step patterns (dimension rows per
movie, arg-max picks, tagged unions) so that every job agrees on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import fn_year


def project_rename(df: DataFrame, columns: dict[str, str] | Sequence[str]) -> DataFrame:
    """Select and alias columns: ``{"old": "new"}`` or a list of names."""
    if isinstance(columns, dict):
        return df.select(*[F.col(old).alias(new) for old, new in columns.items()])
    return df.select(*columns)


def filter_positive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows whose columns are all strictly positive (NULL fails)."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & (F.col(c) > 0)
    return df.where(cond)


def filter_present(df: DataFrame, column: str) -> DataFrame:
    return df.where(F.col(column).isNotNull())


def filter_year_range(df: DataFrame, column: str, lo: int, hi: int | None = None) -> DataFrame:
    """Inclusive year range on a date column, written as date literals so it reaches the scan."""
    cond = F.col(column) >= F.lit(f"{lo:04d}-01-01").cast("date")
    if hi is not None:
        cond = cond & (F.col(column) < F.lit(f"{hi + 1:04d}-01-01").cast("date"))
    return df.where(cond)


def filter_equals(df: DataFrame, column: str, value) -> DataFrame:
    return df.where(F.col(column) == F.lit(value))


def filter_on_aggregate(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column],
                        predicate: Column) -> DataFrame:
    """Group, aggregate, then keep the groups satisfying ``predicate`` (HAVING)."""
    return df.groupBy(*keys).agg(*aggs).where(predicate)


def explode_words(df: DataFrame, column: str, out: str = "word") -> DataFrame:
    """One row per piece of ``column`` split on single spaces, empty pieces included."""
    return df.withColumn(out, F.explode(F.split(F.col(column), " ", -1)))


def distinct_genres(movie_genres: DataFrame) -> DataFrame:
    """The genre table as a set of (movie_id, genre) pairs, NULL genre dropped, text exact."""
    return movie_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre").distinct()


def movie_profile(movies: DataFrame) -> DataFrame:
    """One row per catalogue movie: its best-known title, popularity and release date.

    popularity is the movie's largest non-NULL popularity (NULL if none); title
    and release_date come from a catalogue row with that popularity, the lowest
    title when several qualify.  A partial-aggregating ``min_by`` keeps this a
    single shuffle on movie_id however many versions a movie has.
    """
    order = F.struct(
        F.col("popularity").isNull(), -F.col("popularity"),
        F.col("title").isNull(), F.col("title"))
    best = F.min_by(F.struct("title", "release_date"), order)
    return (movies.groupBy("movie_id")
            .agg(F.max("popularity").alias("popularity"), best.alias("_best"))
            .select("movie_id", F.col("_best.title").alias("title"), "popularity",
                    F.col("_best.release_date").alias("release_date")))


def first_release_year(movies: DataFrame) -> DataFrame:
    """movie_id -> year of its earliest non-NULL release_date."""
    return (movies.where(F.col("release_date").isNotNull())
            .groupBy("movie_id").agg(fn_year(F.min("release_date")).alias("year")))


def agg_argmax(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
               order: Sequence[Column]) -> DataFrame:
    """Per group, the payload of the row that sorts first by ``order`` (ascending struct).

    Negate a column inside ``order`` to prefer larger values.  This is a
    partial-aggregating ``min_by``, so a hot group is combined map-side.
    """
    picked = F.min_by(F.struct(*payload), F.struct(*order)).alias("_pick")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_pick.{p}").alias(p) for p in payload])


def top_by_count(df: DataFrame, keys: Sequence[str], item: str, count: str) -> DataFrame:
    """Per group, the row with the largest ``count``, the lowest ``item`` on ties.

    Built from two hash aggregations and a join on the group's maximum, so it
    stays a hash-based plan however many rows each group has (an ordered pick
    on a struct would sort every row).
    """
    best = df.groupBy(*keys).agg(F.max(count).alias(count))
    return (df.join(best, [*keys, count]).groupBy(*keys, count)
            .agg(F.min(item).alias(item)).select(*keys, item, count))


def agg_collect_list(df: DataFrame, keys: Sequence[str], column: str, out: str) -> DataFrame:
    """Sorted list of non-NULL values per group, repeats kept."""
    return df.groupBy(*keys).agg(F.sort_array(F.collect_list(column)).alias(out))


def union_tagged(left: DataFrame, right: DataFrame, tag: str = "side",
                 left_tag: str = "left", right_tag: str = "right") -> DataFrame:
    """Stack two differently shaped inputs, tagging the origin of each row and keeping repeats."""
    return (left.withColumn(tag, F.lit(left_tag))
            .unionByName(right.withColumn(tag, F.lit(right_tag)), allowMissingColumns=True))


def limit_rows(df: DataFrame, n: int, order: Sequence[Column]) -> DataFrame:
    """The first ``n`` rows in a total order (a bounded top-k, planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(n)
