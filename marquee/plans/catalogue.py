"""Jobs over the movie catalogue: profit leaders, yearly summaries, data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.functions import fn_profit_percent, fn_year
from marquee.operators.relational import (
    agg_argmax, distinct_genres, filter_positive, filter_year_range, first_release_year,
)
from marquee.schemas import MOVIES
from marquee.session import stored
from marquee.sources.tables import catalog

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
NUMERIC_COLUMNS = {"movie_id", "cost", "revenue", "popularity"}
TEXT_COLUMNS = {"title", "summary", "duration"}
#: Profit ranges that a release year is cut into for ranking.
PROFIT_RANGES = 256


def costed_movies(movies: DataFrame, min_year: int | None = None) -> DataFrame:
    """Rows with a release date (from ``min_year`` on), positive cost and revenue, and their profit."""
    q = movies.where(F.col("release_date").isNotNull())
    if min_year is not None:
        q = filter_year_range(q, "release_date", min_year)
    q = filter_positive(q, ["cost", "revenue"])
    return q.select(fn_year("release_date").alias("year"), "movie_id", "title",
                    fn_profit_percent("cost", "revenue").alias("profit"))


def top_profit_by_year(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Per release year, every (movie_id, title) reaching the year's highest profit percentage.

    The per-year maximum has at most one row per calendar year, a bound that
    does not grow with the data, so it is broadcast back to the qualifying rows
    instead of ranking each year's movies inside one window task.
    """
    q = costed_movies(movies, min_year)
    best = q.groupBy("year").agg(F.max("profit").alias("profit"))
    return (q.join(F.broadcast(best), ["year", "profit"])
            .select("year", "movie_id", "title", "profit").distinct())


def top_profit_by_year_single(movies: DataFrame, min_year: int = 2000) -> DataFrame:
    """Exactly one most profitable movie per year: highest profit, then lowest id, then lowest title."""
    q = costed_movies(movies, min_year)
    order = [-F.col("profit"), F.col("movie_id"), F.col("title").isNull(), F.col("title")]
    return agg_argmax(q, ["year"], ["movie_id", "title", "profit"], order)


TOP_PROFIT_BY_YEAR_SQL = """
WITH q AS (
  SELECT CAST(year(release_date) AS BIGINT) AS year, movie_id, title,
         CAST(revenue - cost AS DOUBLE) * 100 / CAST(cost AS DOUBLE) AS profit
  FROM movies
  WHERE release_date IS NOT NULL AND year(release_date) >= 2000 AND cost > 0 AND revenue > 0)
SELECT DISTINCT q.year, q.movie_id, q.title, q.profit
FROM q JOIN (SELECT year, max(profit) AS profit FROM q GROUP BY year) m
  ON q.year = m.year AND q.profit = m.profit
"""

TOP_PROFIT_BY_YEAR_SINGLE_SQL = """
WITH q AS (
  SELECT CAST(year(release_date) AS BIGINT) AS year, movie_id, title,
         CAST(revenue - cost AS DOUBLE) * 100 / CAST(cost AS DOUBLE) AS profit
  FROM movies
  WHERE release_date IS NOT NULL AND year(release_date) >= 2000 AND cost > 0 AND revenue > 0)
SELECT year, movie_id, title, profit FROM (
  SELECT *, row_number() OVER (PARTITION BY year
                               ORDER BY profit DESC, movie_id, title NULLS LAST) AS rn
  FROM q) WHERE rn = 1
"""


def yearly_release_summary(movies: DataFrame) -> DataFrame:
    """Per release year: movies, costed movies, their total cost and takings, and the profitable share."""
    d = movies.distinct().where(F.col("release_date").isNotNull())
    costed = (F.col("cost") > 0) & (F.col("revenue") > 0)
    g = d.groupBy(fn_year("release_date").alias("year")).agg(
        F.count_distinct("movie_id").alias("n_movies"),
        F.count_if(costed).alias("n_costed"),
        F.sum(F.when(costed, F.col("cost"))).alias("total_cost"),
        F.sum(F.when(costed, F.col("revenue"))).alias("total_revenue"),
        F.count_if(costed & (F.col("revenue") > F.col("cost"))).alias("_profitable"))
    return g.select("year", "n_movies", "n_costed", "total_cost", "total_revenue",
                    F.try_divide(F.col("_profitable") * F.lit(100.0), F.col("n_costed"))
                    .alias("profitable_share"))


YEARLY_RELEASE_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM movies WHERE release_date IS NOT NULL)
SELECT CAST(year(release_date) AS BIGINT) AS year,
       count(DISTINCT movie_id) AS n_movies,
       count(*) FILTER (WHERE cost > 0 AND revenue > 0) AS n_costed,
       CAST(sum(cost) FILTER (WHERE cost > 0 AND revenue > 0) AS BIGINT) AS total_cost,
       CAST(sum(revenue) FILTER (WHERE cost > 0 AND revenue > 0) AS BIGINT) AS total_revenue,
       CASE WHEN count(*) FILTER (WHERE cost > 0 AND revenue > 0) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE cost > 0 AND revenue > 0 AND revenue > cost) AS DOUBLE)
                 * 100 / count(*) FILTER (WHERE cost > 0 AND revenue > 0) END AS profitable_share
FROM d GROUP BY 1
"""


def profit_rank_within_year(movies: DataFrame) -> DataFrame:
    """Every distinct costed movie row ranked by profit percentage within its release year.

    Equal profits are counted first, and each year's different profits are cut into ranges
    of about the same size.  Ranks are found inside each range; one row per range carries
    the counts of the higher ones, so no task sorts a whole year.
    """
    q = stored(costed_movies(movies.distinct()), "profit-rank-movies")
    profits = stored(q.groupBy("year", "profit").agg(F.count("*").alias("n")), "profit-rank-profits")
    shares = [k / PROFIT_RANGES for k in range(1, PROFIT_RANGES)]
    bounds = profits.groupBy("year").agg(F.percentile_approx("profit", shares).alias("bounds"))
    ranged = profits.join(F.broadcast(bounds), "year").select(
        "year", "profit", "n", F.size(F.filter("bounds", lambda b: b < F.col("profit"))).alias("range"))

    year = Window.partitionBy("year")
    higher = year.orderBy(F.desc("range")).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("year", "range").agg(F.sum("n").alias("rows"), F.count("*").alias("profits")).select(
        "year", "range", F.sum("rows").over(year).alias("n_year"),
        F.coalesce(F.sum("rows").over(higher), F.lit(0)).alias("rows_above"),
        F.coalesce(F.sum("profits").over(higher), F.lit(0)).alias("profits_above"))
    inside = Window.partitionBy("year", "range").orderBy(F.desc("profit"))
    before = F.coalesce(F.sum("n").over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ranks = stored(ranged.join(F.broadcast(ranges), ["year", "range"]).select(
        "year", "profit", "n_year", (F.col("rows_above") + before + 1).cast("int").alias("rank"),
        (F.col("profits_above") + F.row_number().over(inside)).cast("int").alias("dense_rank")), "profit-ranks")
    pct = F.when(F.col("n_year") > 1, (F.col("rank") - 1) / (F.col("n_year") - 1)).otherwise(F.lit(0.0))
    return q.join(ranks, ["year", "profit"]).select(
        "year", "movie_id", "title", "profit", "rank", "dense_rank", pct.alias("pct"))


PROFIT_RANK_WITHIN_YEAR_SQL = """
WITH q AS (
  SELECT CAST(year(release_date) AS BIGINT) AS year, movie_id, title,
         CAST(revenue - cost AS DOUBLE) * 100 / CAST(cost AS DOUBLE) AS profit
  FROM (SELECT DISTINCT * FROM movies)
  WHERE release_date IS NOT NULL AND cost > 0 AND revenue > 0)
SELECT year, movie_id, title, profit,
       CAST(rank() OVER w AS INTEGER) AS rank,
       CAST(dense_rank() OVER w AS INTEGER) AS dense_rank,
       percent_rank() OVER w AS pct
FROM q WINDOW w AS (PARTITION BY year ORDER BY profit DESC)
"""


def movies_quality_report(movies: DataFrame) -> DataFrame:
    """Per catalogue column: rows, NULLs, zeros, empty and untrimmed strings, distinct values.

    One aggregation pass computes every figure; the single result row is then
    unpivoted to one row per column.  Texts are told apart by their SHA-256, so
    that no long summary is shuffled.
    """
    untrimmed = r"^[ \t\n]|[ \t\n]$"
    aggs = [F.count("*").alias("n_rows")]
    for c in MOVIE_COLUMNS:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__null"))
        if c in NUMERIC_COLUMNS:
            aggs.append(F.count_if(F.col(c) == 0).alias(f"{c}__zero"))
        if c in TEXT_COLUMNS:
            aggs.append(F.count_if(F.col(c) == "").alias(f"{c}__empty"))
            aggs.append(F.count_if(F.col(c).rlike(untrimmed)).alias(f"{c}__untrimmed"))
        value = F.unhex(F.sha2(c, 256)) if c in TEXT_COLUMNS else F.col(c)
        aggs.append(F.count_distinct(value).alias(f"{c}__distinct"))
    one = movies.agg(*aggs)
    none = F.lit(None).cast("bigint")
    rows = [F.struct(
        F.lit(c).alias("column_name"), F.col("n_rows"),
        F.col(f"{c}__null").alias("n_null"),
        (F.col(f"{c}__zero") if c in NUMERIC_COLUMNS else none).alias("n_zero"),
        (F.col(f"{c}__empty") if c in TEXT_COLUMNS else none).alias("n_empty"),
        (F.col(f"{c}__untrimmed") if c in TEXT_COLUMNS else none).alias("n_untrimmed"),
        F.col(f"{c}__distinct").alias("n_distinct")) for c in MOVIE_COLUMNS]
    return one.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _quality_sql() -> str:
    parts = []
    for c in MOVIE_COLUMNS:
        zero = f"count(*) FILTER (WHERE {c} = 0)" if c in NUMERIC_COLUMNS else "CAST(NULL AS BIGINT)"
        empty = f"count(*) FILTER (WHERE {c} = '')" if c in TEXT_COLUMNS else "CAST(NULL AS BIGINT)"
        untrim = (f"count(*) FILTER (WHERE regexp_matches({c}, '^[ \\t\\n]|[ \\t\\n]$'))"
                  if c in TEXT_COLUMNS else "CAST(NULL AS BIGINT)")
        parts.append(
            f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {c} IS NULL) AS n_null, "
            f"{zero} AS n_zero, {empty} AS n_empty, {untrim} AS n_untrimmed, "
            f"count(DISTINCT {c}) AS n_distinct FROM movies")
    return "\nUNION ALL\n".join(parts)


MOVIES_QUALITY_REPORT_SQL = _quality_sql()


def conflicting_movie_versions(movies: DataFrame) -> DataFrame:
    """Movie ids with more than one distinct catalogue row, and the columns that disagree."""
    aggs = [F.count("*").alias("n_rows"),
            F.count_distinct(F.struct(*MOVIE_COLUMNS)).alias("n_versions")]
    for c in MOVIE_COLUMNS[1:]:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"),
                 F.count(c).alias(f"{c}__count")]
    g = movies.groupBy("movie_id").agg(*aggs).where(F.col("n_versions") >= 2)
    flags = []
    for c in MOVIE_COLUMNS:
        if c == "movie_id":
            flags.append(F.lit(None).cast("string"))
            continue
        n = F.col(f"{c}__count")
        differs = (F.col(f"{c}__min") != F.col(f"{c}__max")) | ((n > 0) & (n < F.col("n_rows")))
        flags.append(F.when(differs, F.lit(c)))
    differing = F.filter(F.array(*flags), lambda x: x.isNotNull())
    return g.select("movie_id", "n_rows", "n_versions", differing.alias("differing"))


def _conflicting_sql() -> str:
    flags = ", ".join(
        f"CASE WHEN min({c}) <> max({c}) OR (count({c}) > 0 AND count({c}) < count(*)) THEN '{c}' END"
        for c in MOVIE_COLUMNS[1:])
    cols = ", ".join(MOVIE_COLUMNS)
    return f"""
WITH v AS (SELECT movie_id, count(*) AS n_versions FROM (SELECT DISTINCT {cols} FROM movies) GROUP BY movie_id),
a AS (SELECT movie_id, count(*) AS n_rows, list_filter([{flags}], lambda x: x IS NOT NULL) AS differing
      FROM movies GROUP BY movie_id)
SELECT a.movie_id, a.n_rows, v.n_versions, a.differing
FROM a JOIN v ON a.movie_id = v.movie_id WHERE v.n_versions >= 2
"""


CONFLICTING_MOVIE_VERSIONS_SQL = _conflicting_sql()


def movies_without_genre(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Catalogue movies with no non-NULL genre, and genre rows naming no catalogue movie."""
    with_genre = movie_genres.where(F.col("genre").isNotNull()).select("movie_id").distinct()
    known = movies.select("movie_id").distinct()
    no_genre = (movies.groupBy("movie_id").agg(F.count("*").alias("n_rows"))
                .join(with_genre, "movie_id", "left_anti")
                .select("movie_id", F.lit("no_genre").alias("side"), "n_rows"))
    unknown = (movie_genres.groupBy("movie_id").agg(F.count("*").alias("n_rows"))
               .join(known, "movie_id", "left_anti")
               .select("movie_id", F.lit("unknown_movie").alias("side"), "n_rows"))
    return no_genre.unionByName(unknown)


MOVIES_WITHOUT_GENRE_SQL = """
SELECT movie_id, 'no_genre' AS side, count(*) AS n_rows FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM movie_genres WHERE genre IS NOT NULL)
GROUP BY movie_id
UNION ALL
SELECT movie_id, 'unknown_movie' AS side, count(*) AS n_rows FROM movie_genres
WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""


def decade_genre_share(movies: DataFrame, movie_genres: DataFrame) -> DataFrame:
    """Each genre's share of the movies (with a genre) first released in each decade."""
    dec = first_release_year(movies).select(
        "movie_id", (F.floor(F.col("year") / 10) * 10).cast("bigint").alias("decade"))
    mg = dec.join(distinct_genres(movie_genres), "movie_id")
    per = mg.groupBy("decade", "genre").agg(F.count("*").alias("n_movies"))
    totals = mg.groupBy("decade").agg(F.count_distinct("movie_id").alias("_n_decade"))
    return (per.join(totals, "decade")
            .select("decade", "genre", "n_movies",
                    (F.col("n_movies") * F.lit(100.0) / F.col("_n_decade")).alias("share")))


DECADE_GENRE_SHARE_SQL = """
WITH d AS (SELECT movie_id, CAST(floor(year(min(release_date)) / 10) * 10 AS BIGINT) AS decade
           FROM movies WHERE release_date IS NOT NULL GROUP BY movie_id),
g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
mg AS (SELECT d.decade, g.genre, g.movie_id FROM d JOIN g ON d.movie_id = g.movie_id),
t AS (SELECT decade, count(DISTINCT movie_id) AS n FROM mg GROUP BY decade)
SELECT mg.decade, mg.genre, count(*) AS n_movies, CAST(count(*) AS DOUBLE) * 100 / t.n AS share
FROM mg JOIN t ON mg.decade = t.decade GROUP BY mg.decade, mg.genre, t.n
"""


def run_top_profit_by_year(spark: SparkSession, root: str) -> DataFrame:
    return top_profit_by_year(catalog(spark, root).movies)


def run_top_profit_by_year_single(spark: SparkSession, root: str) -> DataFrame:
    return top_profit_by_year_single(catalog(spark, root).movies)


def run_yearly_release_summary(spark: SparkSession, root: str) -> DataFrame:
    return yearly_release_summary(catalog(spark, root).movies)


def run_profit_rank_within_year(spark: SparkSession, root: str) -> DataFrame:
    return profit_rank_within_year(catalog(spark, root).movies)


def run_movies_quality_report(spark: SparkSession, root: str) -> DataFrame:
    return movies_quality_report(catalog(spark, root).movies)


def run_conflicting_movie_versions(spark: SparkSession, root: str) -> DataFrame:
    return conflicting_movie_versions(catalog(spark, root).movies)


def run_movies_without_genre(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return movies_without_genre(c.movies, c.movie_genres)


def run_decade_genre_share(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    return decade_genre_share(c.movies, c.movie_genres)
