"""Joining ratings to genre rows by each physical strategy, and the enriched ratings table.

Two small sides are used.  The genre sample is a fixed table of 100 rows, so
broadcasting it is safe at any scale.  The "first 100 genre rows" side is a
bounded top-n of movie_genres (a TakeOrderedAndProject, never more than 100
rows), joined unhinted or with broadcasting switched off for that join.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.operators.joins import join_stored, join_with_strategy, physical_join_operators
from marquee.operators.relational import distinct_genres, movie_profile
from marquee.schemas import JOINED_RATING_COLUMNS
from marquee.session import run_dir
from marquee.sources.tables import catalog


def genre_sample_join(ratings: DataFrame, genre_sample: DataFrame, strategy: str) -> DataFrame:
    """Every rating paired with every sample row of its movie (inner equi-join on movie_id)."""
    small = genre_sample.select("movie_id", "genre")
    return (join_with_strategy(ratings, small, "movie_id", strategy)
            .select(*JOINED_RATING_COLUMNS))


def first_genre_rows(movie_genres: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` genre rows by movie_id, then genre with NULL first (repeats kept)."""
    return (movie_genres.select("movie_id", "genre")
            .orderBy(F.asc("movie_id"), F.asc_nulls_first("genre")).limit(n))


#: Tasks that share the ratings of one movie in a sort-merge join.
SORTED_SHARES = 64


def genre_limit_join(ratings: DataFrame, movie_genres: DataFrame, strategy: str,
                     n: int = 100) -> DataFrame:
    """Ratings joined to the first ``n`` genre rows on movie_id.

    To be merged, the ratings of a movie are sorted.  A movie may hold a tenth of all ratings, so
    they are dealt out in shares, each of which meets all of the few genre rows."""
    small, on = first_genre_rows(movie_genres, n), ["movie_id"]
    if strategy == "sort_merge":
        on.append("_share")
        ratings = ratings.withColumn("_share", F.pmod(F.xxhash64("user_id", "rated_at"), F.lit(SORTED_SHARES)))
        small = small.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SORTED_SHARES - 1)).cast("array<bigint>")))
    return join_with_strategy(ratings, small, on, strategy).select(*JOINED_RATING_COLUMNS)


GENRE_SAMPLE_JOIN_SQL = """
SELECT r.movie_id, g.genre, r.user_id, r.rating, r.rated_at
FROM ratings r JOIN genre_sample g ON r.movie_id = g.movie_id
"""

GENRE_LIMIT_JOIN_SQL = """
WITH g AS (SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre NULLS FIRST LIMIT 100)
SELECT r.movie_id, g.genre, r.user_id, r.rating, r.rated_at
FROM ratings r JOIN g ON r.movie_id = g.movie_id
"""


def run_genre_sample_join_broadcast(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_sample_join(c.ratings, c.genre_sample, "broadcast")


def run_genre_sample_join_repartition(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_sample_join(c.ratings, c.genre_sample, "repartition")


def run_genre_limit_join_auto(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_limit_join(c.ratings, c.movie_genres, "auto")


def run_genre_limit_join_sort_merge(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return genre_limit_join(c.ratings, c.movie_genres, "sort_merge")


COMPARISON_SCHEMA = T.StructType([
    T.StructField("strategy", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("join_operator", T.StringType()),
])


def run_to_completion(df: DataFrame) -> tuple[int, float, list[str]]:
    """Produce every row of ``df`` with all its columns once and return the row count, the
    wall time in seconds and the join operators of the plan that ran.  The rows are reduced
    to a count and a hash over all columns, so none is skipped and none is collected."""
    digest = df.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64(*df.columns)).alias("h"))
    t0 = time.perf_counter()
    n = digest.collect()[0]["n"]
    return n, time.perf_counter() - t0, physical_join_operators(digest)


def join_strategy_comparison(ratings: DataFrame, genre_sample: DataFrame,
                             movie_genres: DataFrame) -> DataFrame:
    """Run the sample join by broadcast and by repartition and the first-100 join
    automatically and by sort-merge; one row per strategy with its result size, wall time
    and executed join operator."""
    runs = [
        ("broadcast", genre_sample_join(ratings, genre_sample, "broadcast")),
        ("repartition", genre_sample_join(ratings, genre_sample, "repartition")),
        ("auto", genre_limit_join(ratings, movie_genres, "auto")),
        ("sort_merge", genre_limit_join(ratings, movie_genres, "sort_merge")),
    ]
    rows = []
    for name, df in runs:
        n, seconds, ops = run_to_completion(df)
        rows.append((name, n, seconds, ",".join(ops)))
    return ratings.sparkSession.createDataFrame(rows, COMPARISON_SCHEMA)


def run_join_strategy_comparison(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    report = join_strategy_comparison(c.ratings, c.genre_sample, c.movie_genres)
    path = f"{run_dir(spark, 'join_strategy_comparison')}/report"
    report.write.mode("errorifexists").parquet(path)
    return spark.read.schema(COMPARISON_SCHEMA).parquet(path).select("strategy", "n_rows", "seconds")


# ------------------------------------------------------------------ enriched ratings

def movie_details(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """One row per catalogue movie: best-known title and popularity, and its ascending,
    duplicate-free list of non-NULL genres (empty when it has none)."""
    lists = (distinct_genres(movie_genres).groupBy("movie_id")
             .agg(F.array_sort(F.collect_list("genre")).alias("genres")))
    empty = F.array().cast(T.ArrayType(T.StringType()))
    return (movie_profile(movies).join(lists, "movie_id", "left")
            .select("movie_id", "title", "popularity", F.coalesce("genres", empty).alias("genres")))


def ratings_enriched(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each rating of a catalogue movie with the movie's title, popularity and genre list."""
    return (join_stored(ratings, movie_details(movies, movie_genres), "movie_id", name="movie_details")
            .select("user_id", "movie_id", "rating", "rated_at", "title", "popularity", "genres"))


RATINGS_ENRICHED_SQL = """
WITH prof AS (
  SELECT movie_id, popularity, title FROM (
    SELECT movie_id, max(popularity) OVER (PARTITION BY movie_id) AS popularity, title,
           row_number() OVER (PARTITION BY movie_id ORDER BY popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1),
gl AS (SELECT movie_id, list_sort(list(DISTINCT genre)) AS genres FROM movie_genres
       WHERE genre IS NOT NULL GROUP BY movie_id)
SELECT r.user_id, r.movie_id, r.rating, r.rated_at, prof.title, prof.popularity,
       coalesce(gl.genres, []) AS genres
FROM ratings r JOIN prof ON r.movie_id = prof.movie_id LEFT JOIN gl ON r.movie_id = gl.movie_id
"""


def write_ratings_enriched(ratings: DataFrame, movies: DataFrame, movie_genres: DataFrame,
                           path: str, mode: str = "errorifexists") -> DataFrame:
    """Write the enriched ratings as a Parquet table and return the table as written."""
    out = ratings_enriched(ratings, movies, movie_genres)
    out.write.mode(mode).parquet(path)
    return ratings.sparkSession.read.schema(out.schema).parquet(path)


def run_ratings_enriched(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    path = f"{run_dir(spark, 'ratings_enriched')}/table"
    return write_ratings_enriched(c.ratings, c.movies, c.movie_genres, path)
