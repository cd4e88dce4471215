"""Small jobs that each exercise one building block over the catalogue tables.

They show every reader, filter, join, aggregate, sort and scalar function the
analytic jobs are made of, applied on its own to the real tables, so each
block can be checked and timed in isolation.  Readers of CSV or text need
files of that format; those jobs first write the table out with Spark and then
scan what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import (
    fn_cast, fn_period_bucket, fn_profit_percent, fn_split_element, fn_word_count, fn_year,
)
from marquee.operators.joins import join_back_to_aggregate, join_stored
from marquee.operators.relational import (
    agg_argmax, agg_collect_list, distinct_genres, explode_words, filter_equals, filter_on_aggregate,
    filter_positive, filter_present, filter_year_range, limit_rows, movie_profile, project_rename,
    union_tagged,
)
from marquee.plans import catalogue, genres, joins
from marquee.schemas import MOVIES, RATINGS
from marquee.session import run_dir
from marquee.sources.csv_files import (
    csv_to_parquet, load_by_format, scan_csv, scan_csv_inferred, scan_parquet, scan_text_delimited, utc_text,
    write_csv,
)
from marquee.sources.tables import catalog, table_path

def _movies_as_csv(spark: SparkSession, root: str, job: str) -> str:
    path = f"{run_dir(spark, job)}/movies_csv"
    write_csv(catalog(spark, root).movies, path)
    return path


# ------------------------------------------------------------------- sources

def run_scan_csv_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Genre rows written as CSV, then read back with inferred types (header-less, positional)."""
    path = f"{run_dir(spark, 'scan_csv_inferred')}/genres_csv"
    write_csv(catalog(spark, root).movie_genres, path)
    return scan_csv_inferred(spark, path, ["movie_id", "genre"])


def run_scan_text_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Ratings written as comma-separated text lines, then split and cast back."""
    path = f"{run_dir(spark, 'scan_text_delimited')}/ratings_txt"
    r = catalog(spark, root).ratings.withColumn("rated_at", utc_text(F.col("rated_at")))
    r.select(F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in r.columns]))\
        .write.text(path)
    return scan_text_delimited(spark, path, RATINGS)


def run_scan_csv_quoted(spark: SparkSession, root: str) -> DataFrame:
    """Movies as quoted CSV (commas, doubled quotes, line breaks) read with a declared schema."""
    return scan_csv(spark, _movies_as_csv(spark, root, "scan_csv_quoted"), MOVIES, multiline=True)


def run_scan_parquet(spark: SparkSession, root: str) -> DataFrame:
    return scan_parquet(spark, table_path(root, "movies"))


def run_csv_to_parquet(spark: SparkSession, root: str) -> DataFrame:
    src = _movies_as_csv(spark, root, "csv_to_parquet")
    return csv_to_parquet(spark, src, f"{run_dir(spark, 'csv_to_parquet')}/movies", MOVIES, multiline=True)


def run_load_by_format(spark: SparkSession, root: str) -> DataFrame:
    """Movies loaded from Parquet, written as CSV, and loaded again from there."""
    path = f"{run_dir(spark, 'load_by_format')}/movies_csv"
    write_csv(load_by_format(spark, table_path(root, "movies"), "parquet", MOVIES), path)
    return load_by_format(spark, path, "csv", MOVIES)


def run_sql_over_views(spark: SparkSession, root: str) -> DataFrame:
    """The genre rating question in Spark SQL over temporary views of the tables."""
    c = catalog(spark, root)
    suffix = run_dir(spark, "views").rsplit("/", 1)[-1]
    r, g = f"ratings_{suffix}", f"movie_genres_{suffix}"
    c.ratings.createOrReplaceTempView(r)
    c.movie_genres.createOrReplaceTempView(g)
    return spark.sql(f"""
        WITH m AS (SELECT movie_id, avg(rating) AS mean FROM {r} WHERE rating IS NOT NULL GROUP BY movie_id),
        d AS (SELECT DISTINCT movie_id, genre FROM {g} WHERE genre IS NOT NULL)
        SELECT d.genre, avg(m.mean) AS avg_rating, count(*) AS n_movies
        FROM m JOIN d ON m.movie_id = d.movie_id GROUP BY d.genre""")


# ---------------------------------------------------------- projections and filters

def run_project_rename(spark: SparkSession, root: str) -> DataFrame:
    return project_rename(catalog(spark, root).movies, {"movie_id": "id", "title": "name", "popularity": "score"})


def run_filter_positive(spark: SparkSession, root: str) -> DataFrame:
    return filter_positive(catalog(spark, root).movies, ["cost", "revenue"]).select("movie_id", "cost", "revenue")


def run_filter_present(spark: SparkSession, root: str) -> DataFrame:
    return filter_present(catalog(spark, root).movies, "release_date").select("movie_id", "release_date")


def run_filter_year_range(spark: SparkSession, root: str) -> DataFrame:
    return filter_year_range(catalog(spark, root).movies, "release_date", 2000, 2019).select("movie_id", "release_date")


def run_filter_equals(spark: SparkSession, root: str) -> DataFrame:
    return filter_equals(catalog(spark, root).movie_genres, "genre", "Drama")


def run_filter_on_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Users whose mean rating is above 3 (a grouped subquery filtered like HAVING)."""
    rated = catalog(spark, root).ratings.where(F.col("rating").isNotNull())
    return filter_on_aggregate(rated, ["user_id"], [F.avg("rating").alias("mean")], F.col("mean") > 3.0)


def run_explode_words(spark: SparkSession, root: str) -> DataFrame:
    m = catalog(spark, root).movies.where(F.col("summary").isNotNull()).select("movie_id", "summary")
    return explode_words(m, "summary").select("movie_id", "word")


# --------------------------------------------------------------------------- joins

def run_join_inner(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return c.movies.select("movie_id", "title").join(c.movie_genres, "movie_id", "inner")


def run_join_multiway(spark: SparkSession, root: str) -> DataFrame:
    """Each rating with its movie's title and popularity and each of its genres.

    The two movie-sized tables are joined first, so the ratings are joined only once."""
    c = catalog(spark, root)
    labelled = c.movies.select("movie_id", "title", "popularity").join(c.movie_genres, "movie_id")
    return join_stored(c.ratings.select("user_id", "movie_id", "rating"), labelled, "movie_id")


def run_join_back_to_aggregate(spark: SparkSession, root: str) -> DataFrame:
    """Costed movie rows at their release year's highest profit (all ties)."""
    q = catalogue.costed_movies(catalog(spark, root).movies)
    return join_back_to_aggregate(q, ["year"], "profit")


def run_join_cross_scalar(spark: SparkSession, root: str) -> DataFrame:
    """Two one-row aggregates combined by a cross join into a percentage."""
    users = (catalog(spark, root).ratings.where(F.col("rating").isNotNull())
             .groupBy("user_id").agg(F.avg("rating").alias("mean")))
    high = users.where(F.col("mean") > 3.0).agg(F.count("*").alias("high"))
    alln = users.agg(F.count("*").alias("total"))
    return high.crossJoin(alln).select(
        F.try_divide(F.col("high") * F.lit(100.0), F.col("total")).alias("percentage"))


def run_join_two_roles(spark: SparkSession, root: str) -> DataFrame:
    """Each user's extremes joined back to the rating rows twice -- once at the maximum,
    once at the minimum -- each role reduced to its lowest movie id before combining."""
    r = catalog(spark, root).ratings.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rating")
    span = r.groupBy("user_id").agg(F.max("rating").alias("max_rating"), F.min("rating").alias("min_rating"))
    best = (span.join(r.withColumnRenamed("rating", "max_rating"), ["user_id", "max_rating"])
            .groupBy("user_id", "max_rating").agg(F.min("movie_id").alias("best_movie")))
    worst = (span.join(r.withColumnRenamed("rating", "min_rating"), ["user_id", "min_rating"])
             .groupBy("user_id", "min_rating").agg(F.min("movie_id").alias("worst_movie")))
    return best.join(worst, "user_id").select("user_id", "max_rating", "best_movie", "min_rating", "worst_movie")


def run_join_broadcast(spark: SparkSession, root: str) -> DataFrame:
    return joins.run_genre_sample_join_broadcast(spark, root)


def run_join_repartition(spark: SparkSession, root: str) -> DataFrame:
    return joins.run_genre_sample_join_repartition(spark, root)


def run_join_limited_auto(spark: SparkSession, root: str) -> DataFrame:
    return joins.run_genre_limit_join_auto(spark, root)


def run_join_limited_sort_merge(spark: SparkSession, root: str) -> DataFrame:
    return joins.run_genre_limit_join_sort_merge(spark, root)


# ---------------------------------------------------------------------- aggregates

def _rated(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).ratings.where(F.col("rating").isNotNull())


def _rated_genres(spark: SparkSession, root: str) -> DataFrame:
    rated = _rated(spark, root).select("user_id", "movie_id", "rating")
    return join_stored(rated, distinct_genres(catalog(spark, root).movie_genres), "movie_id")


def run_agg_count(spark: SparkSession, root: str) -> DataFrame:
    return _rated_genres(spark, root).groupBy("genre", "user_id").agg(F.count("*").alias("n_ratings"))


def run_agg_sum(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).ratings.groupBy("movie_id").agg(
        F.sum("rating").alias("sum_rating"), F.count("rating").alias("n_rated"))


def run_agg_mean(spark: SparkSession, root: str) -> DataFrame:
    return _rated(spark, root).groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def run_agg_min_max(spark: SparkSession, root: str) -> DataFrame:
    return _rated(spark, root).groupBy("user_id").agg(F.min("rating").alias("min_rating"),
                                                      F.max("rating").alias("max_rating"))


def run_agg_count_distinct(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).ratings.agg(F.count_distinct("user_id").alias("n_users"))


def run_agg_grouped_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the sum of movie means over genre rows beside the distinct movie count."""
    c = catalog(spark, root)
    j = genres.movie_means(c.ratings).join(c.movie_genres.where(F.col("genre").isNotNull()), "movie_id")
    return j.groupBy("genre").agg(F.sum("mean").alias("sum_of_means"),
                                  F.count_distinct("movie_id").alias("n_movies"))


def run_agg_conditional_count(spark: SparkSession, root: str) -> DataFrame:
    return _rated(spark, root).agg(F.count_if(F.col("rating") > 3.0).alias("n_high"),
                                   F.count("*").alias("n_rows"))


def run_agg_two_level(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the largest number of ratings any one user gave there."""
    counts = _rated_genres(spark, root).groupBy("genre", "user_id").agg(F.count("*").alias("n"))
    return counts.groupBy("genre").agg(F.max("n").alias("max_user_ratings"))


def run_distinct_rows(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movie_genres.distinct()


def run_agg_argmax(spark: SparkSession, root: str) -> DataFrame:
    return catalogue.run_top_profit_by_year_single(spark, root)


def run_agg_best_and_worst(spark: SparkSession, root: str) -> DataFrame:
    """Per (genre, user): ratings, and the best and worst rated catalogue movie, ties to the
    more popular movie, then the lowest id."""
    c = catalog(spark, root)
    rated = _rated(spark, root).select("user_id", "movie_id", "rating")
    per_movie = genres.genre_lists(distinct_genres(c.movie_genres)).join(
        movie_profile(c.movies).select("movie_id", "title", "popularity"), "movie_id")
    return genres.rating_extremes(genres.rated_genres_by_user(rated, per_movie), ["genre", "user_id"])


def run_agg_first(spark: SparkSession, root: str) -> DataFrame:
    """Per genre, the first (genre, user) count row in the order: most ratings, lowest user."""
    counts = run_agg_count(spark, root)
    return agg_argmax(counts, ["genre"], ["user_id", "n_ratings"], [-F.col("n_ratings"), F.col("user_id")])


def run_agg_collect_list(spark: SparkSession, root: str) -> DataFrame:
    return agg_collect_list(catalog(spark, root).movie_genres, ["movie_id"], "genre", "genres")


# ------------------------------------------------------------- sorts and limits

def run_sort_ascending(spark: SparkSession, root: str) -> DataFrame:
    return genres.run_genre_rating(spark, root).orderBy("genre")


def run_sort_descending_multi(spark: SparkSession, root: str) -> DataFrame:
    return _rated(spark, root).select("user_id", "movie_id", "rating").orderBy(
        F.desc("user_id"), F.desc("rating"), F.desc("movie_id"))


def run_limit_rows(spark: SparkSession, root: str) -> DataFrame:
    return limit_rows(catalog(spark, root).movie_genres, 100,
                      [F.asc("movie_id"), F.asc_nulls_first("genre")])


def run_union_tagged(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return union_tagged(c.movie_genres, c.genre_sample.withColumn("in_sample", F.lit(True)),
                        "origin", "catalogue", "sample")


# ----------------------------------------------------------------- scalar functions

def run_fn_year(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select("movie_id", fn_year("release_date").alias("year"))


def run_fn_profit_percent(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select("movie_id", fn_profit_percent("cost", "revenue").alias("profit"))


def run_fn_cast(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select("movie_id", fn_cast("duration", "double").alias("minutes"))


def run_fn_split_element(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select("movie_id", fn_split_element("title", " ", 0).alias("first_word"))


def run_fn_word_count(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select("movie_id", fn_word_count("summary", False).alias("words"))


def run_fn_period_bucket(spark: SparkSession, root: str) -> DataFrame:
    return catalog(spark, root).movies.select(
        "movie_id", fn_period_bucket(fn_year("release_date"), 2000, 2019, 5).alias("period"))


# DuckDB statements of the building blocks' results.
SCAN_PARQUET_SQL = "SELECT * FROM movies"
SCAN_CSV_INFERRED_SQL = "SELECT movie_id, genre FROM movie_genres"
SCAN_TEXT_DELIMITED_SQL = "SELECT user_id, movie_id, rating, rated_at FROM ratings"
SCAN_CSV_QUOTED_SQL = """
SELECT movie_id, nullif(title, '') AS title, nullif(summary, '') AS summary, release_date,
       nullif(duration, '') AS duration, cost, revenue, popularity FROM movies
"""
PROJECT_RENAME_SQL = "SELECT movie_id AS id, title AS name, popularity AS score FROM movies"
FILTER_POSITIVE_SQL = "SELECT movie_id, cost, revenue FROM movies WHERE cost > 0 AND revenue > 0"
FILTER_PRESENT_SQL = "SELECT movie_id, release_date FROM movies WHERE release_date IS NOT NULL"
FILTER_YEAR_RANGE_SQL = """
SELECT movie_id, release_date FROM movies WHERE year(release_date) BETWEEN 2000 AND 2019
"""
FILTER_EQUALS_SQL = "SELECT movie_id, genre FROM movie_genres WHERE genre = 'Drama'"
FILTER_ON_AGGREGATE_SQL = """
SELECT * FROM (SELECT user_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY user_id)
WHERE mean > 3.0
"""
EXPLODE_WORDS_SQL = """
SELECT movie_id, unnest(string_split(summary, ' ')) AS word FROM movies WHERE summary IS NOT NULL
"""
JOIN_INNER_SQL = """
SELECT m.movie_id, m.title, g.genre FROM movies m JOIN movie_genres g ON m.movie_id = g.movie_id
"""
JOIN_MULTIWAY_SQL = """
SELECT r.movie_id, r.user_id, r.rating, m.title, m.popularity, g.genre
FROM ratings r JOIN movies m ON r.movie_id = m.movie_id JOIN movie_genres g ON r.movie_id = g.movie_id
"""
JOIN_BACK_TO_AGGREGATE_SQL = """
WITH q AS (SELECT CAST(year(release_date) AS BIGINT) AS year, movie_id, title,
                  CAST(revenue - cost AS DOUBLE) * 100 / CAST(cost AS DOUBLE) AS profit
           FROM movies WHERE release_date IS NOT NULL AND cost > 0 AND revenue > 0)
SELECT q.year, q.profit, q.movie_id, q.title
FROM q JOIN (SELECT year, max(profit) AS profit FROM q GROUP BY year) b ON q.year = b.year AND q.profit = b.profit
"""
JOIN_TWO_ROLES_SQL = """
WITH r AS (SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL),
s AS (SELECT user_id, max(rating) AS hi, min(rating) AS lo FROM r GROUP BY user_id)
SELECT s.user_id, s.hi AS max_rating,
       (SELECT min(movie_id) FROM r WHERE r.user_id = s.user_id AND r.rating = s.hi) AS best_movie,
       s.lo AS min_rating,
       (SELECT min(movie_id) FROM r WHERE r.user_id = s.user_id AND r.rating = s.lo) AS worst_movie
FROM s
"""
AGG_COUNT_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT g.genre, r.user_id, count(*) AS n_ratings FROM ratings r JOIN g ON r.movie_id = g.movie_id
WHERE r.rating IS NOT NULL GROUP BY 1, 2
"""
AGG_SUM_SQL = "SELECT movie_id, sum(rating) AS sum_rating, count(rating) AS n_rated FROM ratings GROUP BY movie_id"
AGG_MEAN_SQL = "SELECT movie_id, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id"
AGG_MIN_MAX_SQL = """
SELECT user_id, min(rating) AS min_rating, max(rating) AS max_rating FROM ratings
WHERE rating IS NOT NULL GROUP BY user_id
"""
AGG_COUNT_DISTINCT_SQL = "SELECT count(DISTINCT user_id) AS n_users FROM ratings"
AGG_GROUPED_DISTINCT_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS mean FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT g.genre, sum(m.mean) AS sum_of_means, count(DISTINCT g.movie_id) AS n_movies
FROM m JOIN movie_genres g ON m.movie_id = g.movie_id WHERE g.genre IS NOT NULL GROUP BY g.genre
"""
AGG_CONDITIONAL_COUNT_SQL = """
SELECT count(*) FILTER (WHERE rating > 3.0) AS n_high, count(*) AS n_rows FROM ratings WHERE rating IS NOT NULL
"""
AGG_TWO_LEVEL_SQL = f"SELECT genre, max(n_ratings) AS max_user_ratings FROM ({AGG_COUNT_SQL}) GROUP BY genre"
DISTINCT_ROWS_SQL = "SELECT DISTINCT movie_id, genre FROM movie_genres"
AGG_BEST_AND_WORST_SQL = f"""
WITH {genres.MOVIE_PROFILE_CTE},
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
r AS (SELECT g.genre, x.user_id, x.movie_id, x.rating, prof.title, prof.popularity,
             row_number() OVER (PARTITION BY g.genre, x.user_id
                                ORDER BY x.rating DESC, prof.popularity DESC NULLS LAST, x.movie_id) AS b,
             row_number() OVER (PARTITION BY g.genre, x.user_id
                                ORDER BY x.rating, prof.popularity DESC NULLS LAST, x.movie_id) AS w
      FROM ratings x JOIN g ON x.movie_id = g.movie_id JOIN prof ON x.movie_id = prof.movie_id
      WHERE x.rating IS NOT NULL)
SELECT genre, user_id, count(*) AS n_ratings,
       max(title) FILTER (WHERE b = 1) AS favorite_title, max(rating) AS max_rating,
       max(title) FILTER (WHERE w = 1) AS least_favorite_title, min(rating) AS min_rating
FROM r GROUP BY genre, user_id
"""
AGG_FIRST_SQL = f"""
SELECT genre, user_id, n_ratings FROM (
  SELECT *, row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, user_id) AS rn FROM ({AGG_COUNT_SQL}))
WHERE rn = 1
"""
AGG_COLLECT_LIST_SQL = """
SELECT movie_id, coalesce(list_sort(list(genre) FILTER (WHERE genre IS NOT NULL)), []) AS genres
FROM movie_genres GROUP BY movie_id
"""
SORT_DESCENDING_MULTI_SQL = "SELECT user_id, movie_id, rating FROM ratings WHERE rating IS NOT NULL"
LIMIT_ROWS_SQL = "SELECT movie_id, genre FROM movie_genres ORDER BY movie_id, genre NULLS FIRST LIMIT 100"
UNION_TAGGED_SQL = """
SELECT movie_id, genre, 'catalogue' AS origin, CAST(NULL AS BOOLEAN) AS in_sample FROM movie_genres
UNION ALL SELECT movie_id, genre, 'sample', true FROM genre_sample
"""
FN_YEAR_SQL = "SELECT movie_id, CAST(year(release_date) AS BIGINT) AS year FROM movies"
FN_PROFIT_PERCENT_SQL = """
SELECT movie_id, CASE WHEN cost <> 0 THEN CAST(revenue - cost AS DOUBLE) * 100 / cost END AS profit FROM movies
"""
FN_CAST_SQL = "SELECT movie_id, TRY_CAST(duration AS DOUBLE) AS minutes FROM movies"
FN_SPLIT_ELEMENT_SQL = "SELECT movie_id, string_split(title, ' ')[1] AS first_word FROM movies"
FN_WORD_COUNT_SQL = """
SELECT movie_id, CAST(length(summary) - length(replace(summary, ' ', '')) + 1 AS BIGINT) AS words FROM movies
"""
FN_PERIOD_BUCKET_SQL = f"SELECT movie_id, {genres._period_case(2000, 2019, 5)} AS period FROM movies"
