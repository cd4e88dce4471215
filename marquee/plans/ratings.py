"""Jobs over the ratings table: per-user and per-movie statistics, repeats, validity, activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import utc_date, utc_month_start
from marquee.operators.relational import movie_profile
from marquee.session import run_dir
from marquee.sources.tables import catalog


def rated(ratings: DataFrame) -> DataFrame:
    """Ratings with a non-NULL rating value."""
    return ratings.where(F.col("rating").isNotNull())


def high_rater_share(ratings: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Percentage of users whose mean rating is strictly above ``threshold`` (one row)."""
    users = rated(ratings).groupBy("user_id").agg(F.avg("rating").alias("mean"))
    return users.agg(F.try_divide(F.count_if(F.col("mean") > F.lit(threshold)) * F.lit(100.0),
                                  F.count("*")).alias("percentage"))


HIGH_RATER_SHARE_SQL = """
WITH u AS (SELECT user_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE mean > 3.0) AS DOUBLE) * 100 / count(*) END AS percentage
FROM u
"""


def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per movie: ratings, distinct raters, mean, minimum and maximum rating."""
    return rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       min(rating) AS min_rating, max(rating) AS max_rating
FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
"""


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, distinct movies, mean rating, first and last rating time."""
    return rated(ratings).groupBy("user_id").agg(
        F.count("*").alias("n_ratings"), F.count_distinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("avg_rating"), F.min("rated_at").alias("first_at"),
        F.max("rated_at").alias("last_at"))


USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies, avg(rating) AS avg_rating,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


def distinct_rater_count(ratings: DataFrame) -> DataFrame:
    """Exact distinct users, distinct movies and rows of the whole ratings table."""
    return ratings.agg(F.count_distinct("user_id").alias("n_users"),
                       F.count_distinct("movie_id").alias("n_movies"),
                       F.count("*").alias("n_rows"))


DISTINCT_RATER_COUNT_SQL = """
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies, count(*) AS n_rows
FROM ratings
"""


def rating_value_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value (NULL and out-of-range values included) and their share."""
    counts = ratings.groupBy("rating").agg(F.count("*").alias("n_rows"))
    total = ratings.agg(F.count("*").alias("_total"))
    return (counts.crossJoin(F.broadcast(total))
            .select("rating", "n_rows", (F.col("n_rows") * F.lit(100.0) / F.col("_total")).alias("share")))


RATING_VALUE_HISTOGRAM_SQL = """
SELECT rating, count(*) AS n_rows,
       CAST(count(*) AS DOUBLE) * 100 / (SELECT count(*) FROM ratings) AS share
FROM ratings GROUP BY rating
"""


def _timed(ratings: DataFrame) -> DataFrame:
    return ratings.where(F.col("rating").isNotNull() & F.col("rated_at").isNotNull())


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """The current rating of each (user, movie): latest time, larger value on equal times."""
    latest = F.max_by(F.struct("rating", "rated_at"), F.struct("rated_at", "rating"))
    return (_timed(ratings).groupBy("user_id", "movie_id")
            .agg(latest.alias("_l"), F.count("*").alias("n_rows"),
                 F.count_distinct("rating").alias("n_values"))
            .select("user_id", "movie_id", F.col("_l.rating").alias("rating"),
                    F.col("_l.rated_at").alias("rated_at"), "n_rows", "n_values"))


LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_rows, count(DISTINCT rating) AS n_values
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY user_id, movie_id
"""


def rerated_pairs(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs rated with at least two values: first and last value and the change."""
    key = F.struct("rated_at", "rating")
    val = F.struct("rating", "rated_at")
    g = (_timed(ratings).groupBy("user_id", "movie_id")
         .agg(F.count_distinct("rating").alias("_nv"), F.min_by(val, key).alias("_f"),
              F.max_by(val, key).alias("_l"))
         .where(F.col("_nv") >= 2))
    return g.select("user_id", "movie_id", F.col("_f.rating").alias("first_rating"),
                    F.col("_l.rating").alias("last_rating"),
                    (F.col("_l.rating") - F.col("_f.rating")).alias("change"),
                    F.col("_f.rated_at").alias("first_at"), F.col("_l.rated_at").alias("last_at"))


RERATED_PAIRS_SQL = """
SELECT user_id, movie_id,
       arg_min(rating, (rated_at, rating)) AS first_rating,
       arg_max(rating, (rated_at, rating)) AS last_rating,
       arg_max(rating, (rated_at, rating)) - arg_min(rating, (rated_at, rating)) AS change,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL
GROUP BY user_id, movie_id HAVING count(DISTINCT rating) >= 2
"""


def exact_duplicate_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows repeated with identical values in every column (NULL matching NULL)."""
    return (ratings.groupBy("user_id", "movie_id", "rating", "rated_at")
            .agg(F.count("*").alias("n_copies")).where(F.col("n_copies") >= 2))


EXACT_DUPLICATE_RATINGS_SQL = """
SELECT user_id, movie_id, rating, rated_at, count(*) AS n_copies
FROM ratings GROUP BY ALL HAVING count(*) >= 2
"""


def invalid_rating_values(ratings: DataFrame) -> DataFrame:
    """Rating rows with a missing or impossible value, each with the first reason that applies."""
    r = F.col("rating")
    reason = (F.when(r.isNull(), F.lit("missing_rating"))
              .when((r < 0.5) | (r > 5.0), F.lit("out_of_range"))
              .when(r * 2 != F.floor(r * 2), F.lit("not_half_step"))
              .when(F.col("rated_at").isNull(), F.lit("missing_time")))
    return ratings.withColumn("reason", reason).where(F.col("reason").isNotNull())


INVALID_RATING_VALUES_SQL = """
SELECT * FROM (
  SELECT user_id, movie_id, rating, rated_at,
         CASE WHEN rating IS NULL THEN 'missing_rating'
              WHEN rating < 0.5 OR rating > 5.0 THEN 'out_of_range'
              WHEN rating * 2 <> floor(rating * 2) THEN 'not_half_step'
              WHEN rated_at IS NULL THEN 'missing_time' END AS reason
  FROM ratings) WHERE reason IS NOT NULL
"""


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie id missing from the catalogue: its rating rows, raters and time span.

    Ratings are reduced to one row per movie before the anti-join, so the join
    moves movie-sized data rather than every rating.
    """
    per_movie = ratings.groupBy("movie_id").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.min("rated_at").alias("first_at"), F.max("rated_at").alias("last_at"))
    return per_movie.join(movies.select("movie_id").distinct(), "movie_id", "left_anti")


ORPHAN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n_rows, count(DISTINCT user_id) AS n_users,
       min(rated_at) AS first_at, max(rated_at) AS last_at
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id
"""

# Shared by the jobs that name a movie: its title from the most popular catalogue row.
MOVIE_PROFILE_SQL = """
prof AS (
  SELECT movie_id, popularity, title, release_date FROM (
    SELECT movie_id, max(popularity) OVER (PARTITION BY movie_id) AS popularity, title, release_date,
           row_number() OVER (PARTITION BY movie_id
                              ORDER BY popularity DESC NULLS LAST, title ASC NULLS LAST) AS rn
    FROM movies) WHERE rn = 1)
"""


def unrated_movies(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue movies that no rating row names, with their best-known title and release date."""
    named = ratings.select("movie_id").distinct()
    return (movie_profile(movies).join(named, "movie_id", "left_anti")
            .select("movie_id", "title", "release_date"))


UNRATED_MOVIES_SQL = f"""
WITH {MOVIE_PROFILE_SQL}
SELECT movie_id, title, release_date FROM prof
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""


def most_rated_movies(ratings: DataFrame, movies: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` movies with the most (non-NULL) rating rows, ranked, with title and mean.

    The top-k is a bounded TakeOrderedAndProject; only those ``k`` ids are then
    looked up in the catalogue, so the title lookup joins two small sides.
    """
    stats = rated(ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_ratings"), F.avg("rating").alias("avg_rating"))
    top = stats.orderBy(F.desc("n_ratings"), F.asc("movie_id")).limit(k)
    titles = movie_profile(movies.join(F.broadcast(top.select("movie_id")), "movie_id", "left_semi"))
    w = Window.orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return (top.join(titles.select("movie_id", "title"), "movie_id", "left")
            .select(F.row_number().over(w).alias("rank"), "movie_id", "title", "n_ratings", "avg_rating"))


MOST_RATED_MOVIES_SQL = f"""
WITH {MOVIE_PROFILE_SQL},
s AS (SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating
      FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n_ratings DESC, s.movie_id) AS INTEGER) AS rank,
       s.movie_id, prof.title, s.n_ratings, s.avg_rating
FROM s LEFT JOIN prof ON s.movie_id = prof.movie_id
ORDER BY n_ratings DESC, s.movie_id LIMIT 100
"""


def monthly_rating_activity(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month: ratings, active users, movies rated and mean rating."""
    return _timed(ratings).groupBy(utc_month_start("rated_at").alias("month")).agg(
        F.count("*").alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("movie_id").alias("n_movies"), F.avg("rating").alias("avg_rating"))


MONTHLY_RATING_ACTIVITY_SQL = """
SELECT CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS avg_rating
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1
"""


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    """Monthly retention of users grouped by the month of their first rating.

    Activity is reduced to distinct (user, month) pairs first, so every later
    step is sized by users x active months rather than by ratings.
    """
    act = (ratings.where(F.col("rated_at").isNotNull())
           .select("user_id", utc_month_start("rated_at").alias("month")).distinct())
    cohorts = act.groupBy("user_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    k = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    active = (act.join(cohorts, "user_id").groupBy("cohort", k.alias("k"))
              .agg(F.count("*").alias("n_active")))
    return (active.join(sizes, "cohort")
            .select("cohort", "k", "n_active", "cohort_size",
                    (F.col("n_active") * F.lit(100.0) / F.col("cohort_size")).alias("retention")))


USER_COHORT_RETENTION_SQL = """
WITH act AS (SELECT DISTINCT user_id, CAST(date_trunc('month', rated_at AT TIME ZONE 'UTC') AS DATE) AS month
             FROM ratings WHERE rated_at IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort FROM act GROUP BY user_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort),
a AS (SELECT c.cohort, CAST(datediff('month', c.cohort, act.month) AS INTEGER) AS k, count(*) AS n_active
      FROM act JOIN c ON act.user_id = c.user_id GROUP BY 1, 2)
SELECT a.cohort, a.k, a.n_active, s.cohort_size, CAST(a.n_active AS DOUBLE) * 100 / s.cohort_size AS retention
FROM a JOIN s ON a.cohort = s.cohort
"""


def movie_daily_cumulative_ratings(ratings: DataFrame) -> DataFrame:
    """Per movie and UTC day: that day's ratings and the running count and mean to date.

    Rows are first reduced to (movie, day) partials, so the running window per
    movie spans at most one row per calendar day, even for the hottest movie.
    """
    daily = (_timed(ratings).groupBy("movie_id", utc_date("rated_at").alias("day"))
             .agg(F.count("*").alias("n_day"), F.sum("rating").alias("_s")))
    w = Window.partitionBy("movie_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("movie_id", "day", "n_day", F.sum("n_day").over(w).alias("n_total"),
                        (F.sum("_s").over(w) / F.sum("n_day").over(w)).alias("avg_total"))


MOVIE_DAILY_CUMULATIVE_RATINGS_SQL = """
WITH d AS (SELECT movie_id, CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_day,
                  sum(rating) AS s
           FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY 1, 2)
SELECT movie_id, day, n_day, CAST(sum(n_day) OVER w AS BIGINT) AS n_total, sum(s) OVER w / sum(n_day) OVER w AS avg_total
FROM d WINDOW w AS (PARTITION BY movie_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def popularity_rating_correlation(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Pearson correlation of catalogue popularity with a movie's mean rating and rating count."""
    stats = rated(ratings).groupBy("movie_id").agg(
        F.avg("rating").alias("mean"), F.count("*").alias("n"))
    pop = (movies.groupBy("movie_id").agg(F.max("popularity").alias("popularity"))
           .where(F.col("popularity").isNotNull()))
    j = pop.join(stats, "movie_id")
    g = j.agg(F.count("*").alias("n_movies"),
              F.corr("popularity", "mean").alias("_cm"),
              F.corr("popularity", F.col("n").cast("double")).alias("_cc"))

    def clean(c: str):
        return F.when((F.col("n_movies") >= 2) & ~F.isnan(F.col(c)), F.col(c))
    return g.select("n_movies", clean("_cm").alias("corr_mean"), clean("_cc").alias("corr_count"))


POPULARITY_RATING_CORRELATION_SQL = """
WITH s AS (SELECT movie_id, avg(rating) AS mean, count(*) AS n FROM ratings
           WHERE rating IS NOT NULL GROUP BY movie_id),
p AS (SELECT movie_id, max(popularity) AS popularity FROM movies GROUP BY movie_id HAVING max(popularity) IS NOT NULL),
j AS (SELECT p.popularity, s.mean, CAST(s.n AS DOUBLE) AS n FROM p JOIN s ON p.movie_id = s.movie_id)
SELECT count(*) AS n_movies,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(popularity, mean)) THEN corr(popularity, mean) END AS corr_mean,
       CASE WHEN count(*) >= 2 AND NOT isnan(corr(popularity, n)) THEN corr(popularity, n) END AS corr_count
FROM j
"""


def write_invalid_ratings(ratings: DataFrame, quarantine_path: str) -> DataFrame:
    """Write the invalid rating rows to a quarantine table and return them as written."""
    invalid = invalid_rating_values(ratings)
    invalid.write.mode("errorifexists").parquet(quarantine_path)
    return invalid.sparkSession.read.schema(invalid.schema).parquet(quarantine_path)


def run_high_rater_share(spark: SparkSession, root: str) -> DataFrame:
    return high_rater_share(catalog(spark, root).ratings)


def run_movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return movie_rating_stats(catalog(spark, root).ratings)


def run_user_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    return user_rating_stats(catalog(spark, root).ratings)


def run_distinct_rater_count(spark: SparkSession, root: str) -> DataFrame:
    return distinct_rater_count(catalog(spark, root).ratings)


def run_rating_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    return rating_value_histogram(catalog(spark, root).ratings)


def run_latest_rating_per_pair(spark: SparkSession, root: str) -> DataFrame:
    return latest_rating_per_pair(catalog(spark, root).ratings)


def run_rerated_pairs(spark: SparkSession, root: str) -> DataFrame:
    return rerated_pairs(catalog(spark, root).ratings)


def run_exact_duplicate_ratings(spark: SparkSession, root: str) -> DataFrame:
    return exact_duplicate_ratings(catalog(spark, root).ratings)


def run_invalid_rating_values(spark: SparkSession, root: str) -> DataFrame:
    out = run_dir(spark, "invalid_rating_values")
    return write_invalid_ratings(catalog(spark, root).ratings, f"{out}/quarantine")


def run_orphan_ratings(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return orphan_ratings(c.ratings, c.movies)


def run_unrated_movies(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return unrated_movies(c.movies, c.ratings)


def run_most_rated_movies(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return most_rated_movies(c.ratings, c.movies)


def run_monthly_rating_activity(spark: SparkSession, root: str) -> DataFrame:
    return monthly_rating_activity(catalog(spark, root).ratings)


def run_user_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return user_cohort_retention(catalog(spark, root).ratings)


def run_movie_daily_cumulative_ratings(spark: SparkSession, root: str) -> DataFrame:
    return movie_daily_cumulative_ratings(catalog(spark, root).ratings)


def run_popularity_rating_correlation(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return popularity_rating_correlation(c.ratings, c.movies)


def write_ratings_by_month(ratings: DataFrame, path: str) -> DataFrame:
    """Write every rating row, unchanged, into a Parquet partition per UTC month of
    rated_at ('YYYY-MM'; NULL times in a NULL partition), replacing any earlier output,
    and return rows written per partition as read back.

    Rows are range-partitioned on (month, user_id) before the write, so a busy
    month is spread over several tasks while each task writes few partitions.
    """
    month = F.date_format(utc_date("rated_at"), "yyyy-MM")
    out = ratings.withColumn("month", month).repartitionByRange("month", "user_id")
    out.write.mode("overwrite").partitionBy("month").parquet(path)
    back = ratings.sparkSession.read.schema(out.schema).parquet(path)
    return back.groupBy("month").agg(F.count("*").alias("n_rows"))


WRITE_RATINGS_BY_MONTH_SQL = """
SELECT strftime(rated_at AT TIME ZONE 'UTC', '%Y-%m') AS month, count(*) AS n_rows FROM ratings GROUP BY 1
"""


def run_write_ratings_by_month(spark: SparkSession, root: str) -> DataFrame:
    path = f"{run_dir(spark, 'ratings_by_month')}/ratings"
    return write_ratings_by_month(catalog(spark, root).ratings, path)
