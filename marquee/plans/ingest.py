"""Loading delivered CSV files: typed tables, quarantine, merges into the catalogue,
duplicate files, the one-shot conversion, a resumable load, and export.

Every job that writes takes its output folder as an argument; the ``run_*``
entry points put their output in a fresh folder under the session's shared
checkpoint directory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.plans.catalogue import top_profit_by_year
from marquee.plans.ratings import high_rater_share
from marquee.schemas import MOVIES, RATINGS
from marquee.session import path_exists, run_dir, stored
from marquee.sources.csv_files import read_back_csv, write_csv
from marquee.sources.delivery import (
    FEEDS, OUTPUT_COLUMNS, delivery_order, feed_rows, path_date, split_rows, with_delivery_info,
)
from marquee.sources.tables import catalog

MOVIE_COLUMNS = [f.name for f in MOVIES.fields]
RATING_COLUMNS = [f.name for f in RATINGS.fields]


def ingest_feed(landing_lines: DataFrame, feed: str, out: str, mode: str = "errorifexists") -> DataFrame:
    """Parse one feed, write its valid rows to ``out/<feed>`` and its rejected records to
    ``out/quarantine/<feed>`` as Parquet, and return the valid table as written."""
    # Both outputs come from one parse: the records are kept before they are split
    # (and recomputed from lineage if lost).
    rows = feed_rows(landing_lines, feed).persist()
    try:
        valid, rejected = split_rows(rows)
        valid = valid.select(*OUTPUT_COLUMNS[feed])
        valid.write.mode(mode).parquet(f"{out}/{feed}")
        rejected.write.mode(mode).parquet(f"{out}/quarantine/{feed}")
    finally:
        rows.unpersist()
    spark = landing_lines.sparkSession
    return spark.read.schema(valid.schema).parquet(f"{out}/{feed}")


def _run_ingest(spark: SparkSession, root: str, feed: str) -> DataFrame:
    return ingest_feed(catalog(spark, root).landing_lines, feed, run_dir(spark, f"ingest_{feed}"))


def run_ingest_movie_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run_ingest(spark, root, "movies")


def run_ingest_genre_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run_ingest(spark, root, "movie_genres")


def run_ingest_rating_lines(spark: SparkSession, root: str) -> DataFrame:
    return _run_ingest(spark, root, "ratings")


# -------------------------------------------------------------------- merges

def best_catalogue_rows(movies: DataFrame) -> DataFrame:
    """One row per movie: the one with the largest popularity, then revenue (NULL lowest), then
    the lowest title, then the lowest other values in schema order."""
    def desc_nulls_low(c):
        return [F.col(c).isNull(), -F.col(c)]
    order = F.struct(*desc_nulls_low("popularity"), *desc_nulls_low("revenue"),
                     F.col("title").isNull(), F.col("title"),
                     *[F.col(c) for c in MOVIE_COLUMNS if c not in ("movie_id", "popularity", "revenue", "title")])
    return (movies.groupBy("movie_id").agg(F.min_by(F.struct(*MOVIE_COLUMNS[1:]), order).alias("_r"))
            .select("movie_id", "_r.*"))


def upsert_movies(movies: DataFrame, delivered: DataFrame) -> DataFrame:
    """One current row per movie: its last delivered record, else its best catalogue row."""
    last = (delivered.groupBy("movie_id")
            .agg(F.max_by(F.struct(*MOVIE_COLUMNS[1:]), F.struct(*delivery_order())).alias("_r"))
            .select("movie_id", "_r.*", F.lit("delivery").alias("source")))

    kept = best_catalogue_rows(movies.join(last.select("movie_id"), "movie_id", "left_anti"))
    kept = kept.withColumn("source", F.lit("catalogue"))
    return last.unionByName(kept)


def upsert_ratings(ratings: DataFrame, delivered: DataFrame) -> DataFrame:
    """One current rating per (user, movie): any delivered record beats the table; among
    deliveries the last one wins, among table rows the latest rated_at, then the larger rating."""
    last = (delivered.groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "rated_at"), F.struct(*delivery_order())).alias("_r"))
            .select("user_id", "movie_id", "_r.*", F.lit("delivery").alias("source")))
    table = ratings.where(F.col("rating").isNotNull())
    kept = (table.join(last.select("user_id", "movie_id"), ["user_id", "movie_id"], "left_anti")
            .groupBy("user_id", "movie_id")
            .agg(F.max_by(F.struct("rating", "rated_at"),
                          F.struct(F.col("rated_at").isNotNull(), F.col("rated_at"), F.col("rating"))).alias("_r"))
            .select("user_id", "movie_id", "_r.*", F.lit("table").alias("source")))
    return last.unionByName(kept)


def append_genres(movie_genres: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct (movie, genre) pairs of the table and the deliveries, NULL genre dropped;
    ``in_catalogue`` tells whether the pair is in the table."""
    table = movie_genres.where(F.col("genre").isNotNull()).select("movie_id", "genre", F.lit(True).alias("_t"))
    new = delivered.select("movie_id", "genre", F.lit(False).alias("_t"))
    return (table.unionByName(new).groupBy("movie_id", "genre")
            .agg(F.max("_t").alias("in_catalogue")))


def _write_version(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_upsert_movies_from_deliveries(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    out = run_dir(spark, "upsert_movies")
    delivered = ingest_feed(c.landing_lines, "movies", f"{out}/delivered")
    dated = delivered.withColumn("delivery_date", path_date(F.col("file_name")))
    return _write_version(upsert_movies(c.movies, dated), f"{out}/movies")


def run_upsert_ratings_from_deliveries(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    out = run_dir(spark, "upsert_ratings")
    delivered = ingest_feed(c.landing_lines, "ratings", f"{out}/delivered")
    dated = delivered.withColumn("delivery_date", path_date(F.col("file_name")))
    return _write_version(upsert_ratings(c.ratings, dated), f"{out}/ratings")


def run_append_genre_deliveries(spark: SparkSession, root: str) -> DataFrame:
    c = catalog(spark, root)
    out = run_dir(spark, "append_genres")
    delivered = ingest_feed(c.landing_lines, "movie_genres", f"{out}/delivered")
    return _write_version(append_genres(c.movie_genres, delivered), f"{out}/movie_genres")


# ---------------------------------------------------------- duplicate delivery files

def duplicate_delivery_files(landing_lines: DataFrame) -> DataFrame:
    """Files whose lines repeat an earlier file's exactly, with the first such file.

    Each file gets a 128-bit, order-aware fingerprint (two XOR-combined hashes of
    line number and text) and its line count; files sharing a fingerprint are
    then confirmed line by line, so a hash collision can never report a pair.
    """
    lines = with_delivery_info(landing_lines).select("file_name", "delivery_date", "line_no", "line")
    fp = (lines.groupBy("file_name", "delivery_date")
          .agg(F.count("*").alias("_n"),
               F.bit_xor(F.xxhash64(F.lit("a"), "line_no", "line")).alias("_h1"),
               F.bit_xor(F.xxhash64(F.lit("b"), "line_no", "line")).alias("_h2")))
    first = (fp.groupBy("_n", "_h1", "_h2")
             .agg(F.min_by("file_name", F.struct("delivery_date", "file_name")).alias("same_as")))
    pairs = fp.join(first, ["_n", "_h1", "_h2"]).where(F.col("file_name") != F.col("same_as"))
    mine = lines.select("file_name", "line_no", "line")
    theirs = lines.select(F.col("file_name").alias("same_as"), "line_no", F.col("line").alias("_other"))
    mismatched = (pairs.select("file_name", "same_as").join(mine, "file_name").join(theirs, ["same_as", "line_no"], "left")
                  .where(F.col("_other").isNull() | (F.col("_other") != F.col("line")))
                  .select("file_name").distinct())
    return pairs.select("file_name", "same_as").join(mismatched, "file_name", "left_anti")


DUPLICATE_DELIVERY_FILES_SQL = """
WITH f AS (SELECT file_name, CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS d,
                  string_agg(line, chr(10) ORDER BY line_no) AS body, count(*) AS n
           FROM landing_lines GROUP BY file_name),
r AS (SELECT file_name, first_value(file_name) OVER (PARTITION BY body, n ORDER BY d, file_name) AS same_as FROM f)
SELECT file_name, same_as FROM r WHERE file_name <> same_as
"""


def run_duplicate_delivery_files(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_delivery_files(catalog(spark, root).landing_lines)


# ------------------------------------------------------------- one-shot conversion

CONVERSION_SCHEMA = T.StructType([
    T.StructField("feed", T.StringType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])


def convert_deliveries(landing_lines: DataFrame, out: str, overwrite: bool = False) -> DataFrame:
    """Parse all three feeds and write each as a typed Parquet table under ``out/<feed>``
    (rejected records under ``out/quarantine/<feed>``).  An existing output is an error
    unless ``overwrite``, raised before anything is written.  Returns one row per feed with rows written and rejected."""
    mode = "overwrite" if overwrite else "errorifexists"
    spark = landing_lines.sparkSession
    existing = [p for f in FEEDS for p in (f"{out}/{f}", f"{out}/quarantine/{f}") if path_exists(spark, p)]
    if existing and not overwrite:
        raise FileExistsError(f"output exists: {', '.join(existing)}")
    counts = []
    for feed in FEEDS:
        ingest_feed(landing_lines, feed, out, mode)
        written = spark.read.parquet(f"{out}/{feed}").select(F.lit(feed).alias("feed"), F.lit(1).alias("_v"))
        rejected = spark.read.parquet(f"{out}/quarantine/{feed}").select(F.lit(feed).alias("feed"),
                                                                        F.lit(0).alias("_v"))
        counts.append(written.unionByName(rejected))
    allrows = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return (allrows.groupBy("feed").agg(F.count_if(F.col("_v") == 1).alias("n_rows"),
                                        F.count_if(F.col("_v") == 0).alias("n_rejected")))


def run_csv_to_parquet_conversion(spark: SparkSession, root: str) -> DataFrame:
    return convert_deliveries(catalog(spark, root).landing_lines, run_dir(spark, "csv_to_parquet"))


# ------------------------------------------------------ resumable load

INCREMENTAL_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("feed", T.StringType()),
    T.StructField("n_lines", T.LongType()),
    T.StructField("n_loaded", T.LongType()),
    T.StructField("n_rejected", T.LongType()),
])


#: Lines of one delivery file that are loaded together.
FILE_LINES = 1_000_000


def file_key(file_name: Column) -> Column:
    """The partition of a delivery file in the loaded tables."""
    return F.substring(F.sha2(file_name, 256), 1, 32)


def incremental_delivery_ingest(landing_lines: DataFrame, state_dir: str,
                                max_files: int | None = None) -> DataFrame:
    """Load the delivery files that are not yet done, appending valid rows to
    ``state_dir/tables/<feed>`` and rejected records to ``state_dir/quarantine/<feed>``.

    Every file has its own partition in these tables.  All pending files of a feed are
    parsed and written together, replacing the partitions of these files only, and are
    then reported under ``state_dir/done``, which is what marks them as done.  A run that
    stopped at any point leaves at most partitions of files without a report; the next
    run replaces them, so every file is loaded exactly once.  The number of Spark jobs does
    not depend on the number of files.  ``max_files`` bounds the files loaded by this call,
    taken in order of the date in their path and then the file name.  Returns the report
    of all files done so far.
    """
    spark = landing_lines.sparkSession
    done = f"{state_dir}/done"
    pending = (with_delivery_info(landing_lines).where(F.col("feed").isin(*FEEDS))
               .groupBy("file_name", "feed", "delivery_date").agg(F.count("*").alias("n_lines")))
    if path_exists(spark, done):
        pending = pending.join(spark.read.schema(INCREMENTAL_SCHEMA).json(done), "file_name", "left_anti")
    if max_files is not None:
        pending = pending.orderBy("delivery_date", "file_name").limit(max_files)
    pending = stored(pending, "pending_files")
    todo = landing_lines.join(pending.select("file_name"), "file_name", "left_semi")
    counts = []
    for feed in [r["feed"] for r in pending.select("feed").distinct().collect()]:
        # A task that holds rows of many delivery files writes a file for each of them.
        rows = feed_rows(todo, feed).repartition("file_name", F.floor(F.col("line_no") / FILE_LINES)).persist()
        try:
            for part, sub in zip(split_rows(rows), ("tables", "quarantine")):
                columns = OUTPUT_COLUMNS[feed] if sub == "tables" else part.columns
                (part.select(*columns, file_key(F.col("file_name")).alias("file_key"))
                 .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                 .partitionBy("file_key").parquet(f"{state_dir}/{sub}/{feed}"))
            counts.append(stored(rows.groupBy("file_name").agg(
                F.count_if(F.col("reason").isNull()).alias("n_loaded"),
                F.count_if(F.col("reason").isNotNull()).alias("n_rejected")), "file_counts"))
        finally:
            rows.unpersist()
    if counts:
        none = F.lit(0).cast("bigint")
        (pending.join(reduce(DataFrame.unionByName, counts), "file_name", "left")
         .select("file_name", "feed", "n_lines", F.coalesce("n_loaded", none).alias("n_loaded"),
                 F.coalesce("n_rejected", none).alias("n_rejected"))
         .write.mode("append").json(done))
    if not path_exists(spark, done):
        return spark.createDataFrame([], INCREMENTAL_SCHEMA)
    return spark.read.schema(INCREMENTAL_SCHEMA).json(done)


def run_incremental_delivery_ingest(spark: SparkSession, root: str) -> DataFrame:
    return incremental_delivery_ingest(catalog(spark, root).landing_lines,
                                       run_dir(spark, "incremental_ingest"))


# ------------------------------------------------------------------------ export

def export_movies_csv(movies: DataFrame, path: str) -> DataFrame:
    """Write the catalogue as headerless CSV under ``path`` and return it read back with
    the declared schema."""
    write_csv(movies.select(*MOVIE_COLUMNS), path)
    return read_back_csv(movies.sparkSession, path, MOVIES)


def run_export_movies_csv(spark: SparkSession, root: str) -> DataFrame:
    return export_movies_csv(catalog(spark, root).movies, f"{run_dir(spark, 'export_movies')}/csv")


# ---------------------------------------------------- questions answered from CSV

def load_movies(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """The catalogue from the Parquet table (``parquet``) or from the delivered movie CSV
    lines (``csv``); any other format is an error."""
    if fmt == "parquet":
        return catalog(spark, root).movies
    if fmt == "csv":
        valid, _ = split_rows(feed_rows(catalog(spark, root).landing_lines, "movies"))
        return valid.select(*MOVIE_COLUMNS)
    raise ValueError(f"unknown input format {fmt!r}; expected 'csv' or 'parquet'")


def load_ratings(spark: SparkSession, root: str, fmt: str) -> DataFrame:
    """The ratings from the Parquet table or from the delivered rating CSV lines."""
    if fmt == "parquet":
        return catalog(spark, root).ratings
    if fmt == "csv":
        valid, _ = split_rows(feed_rows(catalog(spark, root).landing_lines, "ratings"))
        return valid.select(*RATING_COLUMNS)
    raise ValueError(f"unknown input format {fmt!r}; expected 'csv' or 'parquet'")


def run_top_profit_by_year_csv(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    return top_profit_by_year(load_movies(spark, root, fmt))


def run_high_rater_share_csv(spark: SparkSession, root: str, fmt: str = "csv") -> DataFrame:
    return high_rater_share(load_ratings(spark, root, fmt))


EXPORT_MOVIES_CSV_SQL = """
SELECT movie_id, title, summary, release_date, duration, cost, revenue, popularity FROM movies
"""


# DuckDB statements of the delivery jobs whose records are single lines.
_LINES_CTE = """
lines AS (
  SELECT file_name, line_no, CASE WHEN line_no = 1 THEN regexp_replace(line, '^' || chr(65279), '') ELSE line END AS text
  FROM landing_lines WHERE file_name LIKE 'incoming/{feed}/%')
"""

RATING_LINES_CTE = _LINES_CTE.format(feed="ratings") + r""",
parts AS (SELECT file_name, line_no, list_transform(string_split(text, ','), lambda x: trim(x, ' ')) AS f
          FROM lines WHERE text <> ''),
rating_lines AS (
  SELECT CAST(f[1] AS BIGINT) AS user_id, CAST(f[2] AS BIGINT) AS movie_id, CAST(f[3] AS DOUBLE) AS rating,
         to_timestamp(CAST(f[4] AS BIGINT)) AS rated_at, file_name, line_no,
         CAST(regexp_extract(file_name, '/([0-9]{4}-[0-9]{2}-[0-9]{2})/', 1) AS DATE) AS delivery_date
  FROM parts
  WHERE len(f) = 4 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS BIGINT) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
    AND TRY_CAST(f[3] AS DOUBLE) BETWEEN 0.5 AND 5.0
    AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL)
"""

GENRE_LINES_CTE = _LINES_CTE.format(feed="movie_genres") + r""",
parts AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM lines WHERE text <> ''),
genre_lines AS (
  SELECT CAST(f[1] AS BIGINT) AS movie_id, f[2] AS genre, file_name, line_no FROM parts
  WHERE len(f) = 2 AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS BIGINT) IS NOT NULL
    AND f[2] <> '')
"""

INGEST_RATING_LINES_SQL = f"""
WITH {RATING_LINES_CTE}
SELECT user_id, movie_id, rating, rated_at, file_name, line_no FROM rating_lines
"""

INGEST_GENRE_LINES_SQL = f"""
WITH {GENRE_LINES_CTE}
SELECT movie_id, genre, file_name, line_no FROM genre_lines
"""

HIGH_RATER_SHARE_CSV_SQL = f"""
WITH {RATING_LINES_CTE},
u AS (SELECT user_id, avg(rating) AS mean FROM rating_lines GROUP BY user_id)
SELECT CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE mean > 3.0) AS DOUBLE) * 100 / count(*) END AS percentage
FROM u
"""

APPEND_GENRE_DELIVERIES_SQL = f"""
WITH {GENRE_LINES_CTE},
t AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
SELECT movie_id, genre, bool_or(in_catalogue) AS in_catalogue FROM (
  SELECT movie_id, genre, true AS in_catalogue FROM t
  UNION ALL SELECT movie_id, genre, false FROM genre_lines) GROUP BY movie_id, genre
"""

UPSERT_RATINGS_FROM_DELIVERIES_SQL = f"""
WITH {RATING_LINES_CTE},
d AS (SELECT user_id, movie_id, arg_max(rating, (delivery_date, file_name, line_no)) AS rating,
             arg_max(rated_at, (delivery_date, file_name, line_no)) AS rated_at
      FROM rating_lines GROUP BY user_id, movie_id),
t AS (SELECT user_id, movie_id,
             arg_max(rating, (rated_at IS NOT NULL, rated_at, rating)) AS rating,
             arg_max(rated_at, (rated_at IS NOT NULL, rated_at, rating)) AS rated_at
      FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id)
SELECT user_id, movie_id, rating, rated_at, 'delivery' AS source FROM d
UNION ALL
SELECT t.user_id, t.movie_id, t.rating, t.rated_at, 'table' FROM t
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.user_id = t.user_id AND d.movie_id = t.movie_id)
"""
