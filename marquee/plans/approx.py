"""Approximate counts, quantiles, heavy hitters and a reproducible stratified sample.

The distinct counts use Spark's HyperLogLog sketches, which are merged map-side.  A sketch
holds single values until there are many, so the many movies with few raters take little room.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date
from marquee.operators.relational import distinct_genres
from marquee.sources.tables import catalog, load_table_with_position

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# estimate far inside a 10% error band.
SKETCH_RSD = 0.01


def distinct_estimate(column: str, rsd: float) -> Column:
    """Estimated number of different values, with the relative standard deviation ``rsd``."""
    # A merged sketch of 2^k registers deviates by 1.04 / sqrt(2^k).
    registers = min(max(math.ceil(2 * math.log2(1.04 / rsd)), 4), 21)
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, registers))


def approx_distinct_raters_per_movie(ratings: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per movie: estimated distinct raters and exact rating rows (NULL ratings dropped)."""
    return (ratings.where(F.col("rating").isNotNull()).groupBy("movie_id")
            .agg(distinct_estimate("user_id", rsd).alias("n_users_est"),
                 F.count("*").alias("n_ratings")))


def approx_daily_active_raters(ratings: DataFrame, rsd: float = SKETCH_RSD) -> DataFrame:
    """Per UTC day: estimated distinct raters and exact rating rows (NULL times dropped)."""
    return (ratings.where(F.col("rated_at").isNotNull())
            .groupBy(utc_date("rated_at").alias("day"))
            .agg(distinct_estimate("user_id", rsd).alias("n_users_est"),
                 F.count("*").alias("n_ratings")))


def rating_quantiles_per_genre(ratings: DataFrame, movie_genres: DataFrame,
                               probabilities=(0.25, 0.5, 0.75)) -> DataFrame:
    """Quartiles and median of ratings per genre, from a per-genre histogram of values.

    Ratings take few distinct values, so each movie's ratings are first reduced
    to (value, count) pairs; the genre histogram is built from those and the
    quantiles are read off cumulative counts.  The result is exact (the value at
    rank ceil(p * N)), which is within any approximation bound, and no step
    handles more than one row per (genre, value).
    """
    per_movie = (ratings.where(F.col("rating").isNotNull())
                 .groupBy("movie_id", "rating").agg(F.count("*").alias("_c")))
    hist = (per_movie.join(distinct_genres(movie_genres), "movie_id")
            .groupBy("genre", "rating").agg(F.sum("_c").alias("_c")))
    w = Window.partitionBy("genre").orderBy("rating").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_hi", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("genre"))))
    aggs = []
    for p in probabilities:
        rank = F.greatest(F.ceil(F.lit(p) * F.col("_n")), F.lit(1))
        aggs.append(F.min(F.when(F.col("_hi") >= rank, F.col("rating"))).alias(f"q{int(p * 100)}"))
    return cum.groupBy("genre").agg(*aggs, F.max("_n").cast("bigint").alias("n_ratings"))


def heavy_hitter_movies(ratings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Movies drawing at least ``min_share`` of all rating rows, found in bounded memory.

    A one-pass frequent-items sketch (``DataFrame.stat.freqItems``, memory of
    order 1 / support per task) proposes candidates at half the threshold, so
    no movie at or above it can be missed; there are at most 2 / min_share of
    them, a proven bound for broadcasting.  A second pass counts only those
    candidates, together with the total, with one hash-aggregation group per
    candidate; candidates below the threshold are dropped, so the reported
    counts are exact.
    """
    support = min_share / 2
    sketch = ratings.select("movie_id").stat.freqItems(["movie_id"], support)
    cands = sketch.select(F.explode("movie_id_freqItems").alias("movie_id")).distinct()
    tagged = ratings.select("movie_id").join(
        F.broadcast(cands.withColumn("_cand", F.col("movie_id"))), "movie_id", "left")
    counts = tagged.groupBy("_cand").agg(F.count("*").alias("n_est"))
    total = counts.agg(F.sum("n_est").alias("_total"))
    return (counts.where(F.col("_cand").isNotNull()).crossJoin(F.broadcast(total))
            .where(F.col("n_est") >= F.lit(min_share) * F.col("_total"))
            .select(F.col("_cand").alias("movie_id"), "n_est",
                    (F.col("n_est") * F.lit(100.0) / F.col("_total")).alias("share_est")))


def stratified_rating_sample(ratings: DataFrame, movie_genres: DataFrame, fraction: float = 0.01,
                             seed: int = 7, position: Sequence[str] | None = None) -> DataFrame:
    """Each (genre, rating row) kept independently with probability ``fraction``.

    The keep decision is a hash of the seed, the row's identity and the genre:
    reproducible, independent across genres and across repeated identical rows,
    and free of any dependence on shuffle order.  ``position`` names columns
    that locate each row in storage (file and row index, see
    ``load_table_with_position``); without them the identity is the row's
    position in the scan, stable only for the same files and split settings.
    """
    if position:
        rows, ident = ratings, [F.col(c) for c in position]
    else:
        rows, ident = ratings.withColumn("_scan_row", F.monotonically_increasing_id()), [F.col("_scan_row")]
    joined = rows.join(distinct_genres(movie_genres), "movie_id")
    u = (F.pmod(F.xxhash64(F.lit(seed), *ident, F.col("genre")), F.lit(1 << 53))
         / F.lit(float(1 << 53)))
    return (joined.where(u < F.lit(fraction))
            .select("genre", "user_id", "movie_id", "rating", "rated_at"))


def run_approx_distinct_raters_per_movie(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_raters_per_movie(catalog(spark, root).ratings)


def run_approx_daily_active_raters(spark: SparkSession, root: str) -> DataFrame:
    return approx_daily_active_raters(catalog(spark, root).ratings)


def run_approx_rating_quantiles_per_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return rating_quantiles_per_genre(c.ratings, c.movie_genres).select(
        "genre", F.col("q25"), F.col("q50"), F.col("q75"), "n_ratings")


def run_approx_heavy_hitter_movies(spark: SparkSession, root: str) -> DataFrame:
    return heavy_hitter_movies(catalog(spark, root).ratings)


def run_stratified_rating_sample(spark: SparkSession, root: str) -> DataFrame:
    ratings = load_table_with_position(spark, root, "ratings")
    return stratified_rating_sample(ratings, catalog(spark, root).movie_genres, position=["_file", "_row"])
