"""Structured Streaming versions of the rating jobs.

``foreachBatch`` aggregates each micro-batch on its own and logs the partial result; reading
the log merges the partials.  No streaming state is kept, so no row is ever too late, and a
batch costs the same however many users and movies came before it.

A batch goes to ``<sink>/batch_id=<n>``, replacing that folder if the batch is replayed after a
failure, so restarts from the checkpoint lose and repeat nothing.

A streaming source reads the Parquet files of one table, stored as a file or a folder.  Each
run takes fresh sink and checkpoint folders unless ``workdir`` names those of
an earlier run, which is then resumed from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from marquee.operators.relational import distinct_genres
from marquee.plans.sessions import user_rating_sessions
from marquee.schemas import LANDING_LINES, RATINGS
from marquee.session import run_dir
from marquee.sources.delivery import OUTPUT_COLUMNS, rating_rows, split_rows
from marquee.sources.tables import catalog


def stream_table(spark: SparkSession, root: str, name: str, schema, files_per_trigger: int = 1000) -> DataFrame:
    """Read the Parquet table ``name`` under ``root`` as a stream of its files: those of
    ``<name>.parquet``, a file or a folder, and of any later ``<name>-<part>.parquet``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{root.rstrip('/')}/{name}{{,-*}}.parquet"))


def run_to_end(stream: DataFrame, sink: str, checkpoint: str, mode: str = "update",
               partial: Callable[[DataFrame], DataFrame] = lambda batch: batch) -> None:
    """Run ``stream`` over everything available now, logging ``partial`` of each batch under ``sink``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        partial(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
    (stream.writeStream.outputMode(mode).foreachBatch(write_batch)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
     .awaitTermination())


def _folders(spark: SparkSession, job: str, workdir: str | None) -> tuple[str, str]:
    """Sink and checkpoint folders: under ``workdir`` when resuming a job, else fresh."""
    base = workdir or run_dir(spark, job)
    return f"{base}/sink", f"{base}/checkpoint"


def _timed(s: DataFrame) -> DataFrame:
    return s.where(F.col("rated_at").isNotNull() & F.col("rating").isNotNull())


# ------------------------------------------------------------- hourly counts

def hourly_partials(ratings: DataFrame) -> DataFrame:
    """Per one-hour UTC window and user: rows and rating sum."""
    return (ratings.groupBy(F.window("rated_at", "1 hour").alias("w"), "user_id")
            .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "user_id", "n", "s"))


def run_stream_hourly_rating_counts(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "stream_hourly_rating_counts", workdir)
    stream = _timed(stream_table(spark, root, "ratings", RATINGS))
    run_to_end(stream, sink, ckpt, "append", hourly_partials)
    schema = hourly_partials(spark.createDataFrame([], RATINGS)).schema
    users = (spark.read.schema(schema).parquet(sink).groupBy("window_start", "window_end", "user_id")
             .agg(F.sum("n").alias("n"), F.sum("s").alias("s")))
    return users.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("n_ratings"), F.count("*").alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("avg_rating"))


STREAM_HOURLY_RATING_COUNTS_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, rated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
       (time_bucket(INTERVAL 1 HOUR, rated_at AT TIME ZONE 'UTC') + INTERVAL 1 HOUR) AT TIME ZONE 'UTC' AS window_end,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating
FROM ratings WHERE rated_at IS NOT NULL AND rating IS NOT NULL GROUP BY 1, 2
"""


# -------------------------------------------------------- genre sliding windows

def run_stream_genre_daily_sliding(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Per genre, 24-hour windows sliding every hour, from the ratings stream joined to the
    (static) genre table."""
    sink, ckpt = _folders(spark, "stream_genre_daily_sliding", workdir)
    genres = distinct_genres(catalog(spark, root).movie_genres)

    def partial(ratings: DataFrame) -> DataFrame:
        return (ratings.join(genres, "movie_id")
                .groupBy("genre", F.window("rated_at", "24 hours", "1 hour").alias("w"))
                .agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
                .select("genre", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "s"))

    run_to_end(_timed(stream_table(spark, root, "ratings", RATINGS)), sink, ckpt, "append", partial)
    log = spark.read.schema(partial(spark.createDataFrame([], RATINGS)).schema).parquet(sink)
    return log.groupBy("genre", "window_start", "window_end").agg(
        F.sum("n").alias("n_ratings"), (F.sum("s") / F.sum("n")).alias("avg_rating"))


STREAM_GENRE_DAILY_SLIDING_SQL = """
WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL),
r AS (SELECT g.genre, x.rating, x.rated_at,
             time_bucket(INTERVAL 1 HOUR, x.rated_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS h
      FROM ratings x JOIN g ON x.movie_id = g.movie_id
      WHERE x.rated_at IS NOT NULL AND x.rating IS NOT NULL),
w AS (SELECT genre, rating, h - to_hours(k) AS window_start FROM r, range(0, 24) t(k))
SELECT genre, window_start, window_start + INTERVAL 24 HOUR AS window_end, count(*) AS n_ratings,
       avg(rating) AS avg_rating
FROM w GROUP BY 1, 2
"""


# ---------------------------------------------------------- running user totals

def user_totals(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.count("*").alias("n_ratings"), F.sum("rating").alias("sum_rating"),
                                          F.max("rated_at").alias("last_at"))


def run_stream_user_running_counts(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    sink, ckpt = _folders(spark, "stream_user_running_counts", workdir)
    s = stream_table(spark, root, "ratings", RATINGS).where(F.col("rating").isNotNull())
    run_to_end(s, sink, ckpt, "append", user_totals)
    log = spark.read.schema(user_totals(spark.createDataFrame([], RATINGS)).schema).parquet(sink)
    total = log.groupBy("user_id").agg(F.sum("n_ratings").alias("n_ratings"), F.sum("sum_rating").alias("sum_rating"),
                                       F.max("last_at").alias("last_at"))
    return total.select("user_id", "n_ratings", "sum_rating",
                        (F.col("sum_rating") / F.col("n_ratings")).alias("avg_rating"), "last_at")


STREAM_USER_RUNNING_COUNTS_SQL = """
SELECT user_id, count(*) AS n_ratings, sum(rating) AS sum_rating, avg(rating) AS avg_rating,
       max(rated_at) AS last_at
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id
"""


# ---------------------------------------------------------------- dedupe stream

def run_stream_dedupe_ratings(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Drop re-delivered duplicates, however late: each batch logs its distinct rows, and
    rows that several batches hold are dropped when the log is read."""
    sink, ckpt = _folders(spark, "stream_dedupe_ratings", workdir)
    s = stream_table(spark, root, "ratings", RATINGS).where(F.col("rated_at").isNotNull())
    run_to_end(s, sink, ckpt, "append", DataFrame.distinct)
    return spark.read.schema(RATINGS).parquet(sink).select(*RATINGS.names).distinct()


STREAM_DEDUPE_RATINGS_SQL = """
SELECT DISTINCT user_id, movie_id, rating, rated_at FROM ratings WHERE rated_at IS NOT NULL
"""


# ------------------------------------------------------------ latest rating state

def latest_ratings(rows: DataFrame, n_rows: Column) -> DataFrame:
    """One row per user and movie: the latest rating (the larger one of equal times) and ``n_rows``."""
    latest = F.max(F.struct("rated_at", "rating")).alias("_l")
    return rows.groupBy("user_id", "movie_id").agg(latest, n_rows.alias("n_rows")).select(
        "user_id", "movie_id", F.col("_l.rating").alias("rating"), F.col("_l.rated_at").alias("rated_at"), "n_rows")


def run_stream_latest_rating_state(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Each batch puts one row per pair into the keyed table; rows of one pair are merged when it is read."""
    sink, ckpt = _folders(spark, "stream_latest_rating_state", workdir)
    of_batch = lambda batch: latest_ratings(batch, F.count("*"))
    run_to_end(_timed(stream_table(spark, root, "ratings", RATINGS)), sink, ckpt, "append", of_batch)
    table = spark.read.schema(of_batch(spark.createDataFrame([], RATINGS)).schema).parquet(sink)
    return latest_ratings(table, F.sum("n_rows"))


STREAM_LATEST_RATING_STATE_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at,
       count(*) AS n_rows
FROM ratings WHERE rating IS NOT NULL AND rated_at IS NOT NULL GROUP BY user_id, movie_id
"""


# ----------------------------------------------------------------- user sessions

def run_stream_user_sessions(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Session windows of each user's ratings (30-minute gap).

    Each batch logs the users, movies and times of its ratings, which are sessionised with the
    batch operator.  That gives the sessions a session window would give once every window
    has closed -- including the newest sessions of a finite stream, which a session window
    in append mode would never emit, and rows that come after their session has closed.
    """
    sink, ckpt = _folders(spark, "stream_user_sessions", workdir)
    keys = ["user_id", "movie_id", "rated_at"]
    s = stream_table(spark, root, "ratings", RATINGS).where(F.col("rated_at").isNotNull())
    run_to_end(s.select(*keys), sink, ckpt, "append")
    return user_rating_sessions(spark.read.schema(T.StructType([RATINGS[k] for k in keys])).parquet(sink))


# -------------------------------------------------------- ingest of rating lines

def run_stream_ingest_rating_lines(spark: SparkSession, root: str, workdir: str | None = None) -> DataFrame:
    """Parse delivered rating lines as they land: valid rows are appended to the typed
    table and rejected lines to the quarantine, each batch written idempotently."""
    base = workdir or run_dir(spark, "stream_ingest_rating_lines")
    ckpt = f"{base}/checkpoint"
    lines = stream_table(spark, root, "landing_lines", LANDING_LINES)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = rating_rows(batch).persist()
        try:
            valid, rejected = split_rows(rows)
            valid.select(*OUTPUT_COLUMNS["ratings"]).write.mode("overwrite").parquet(
                f"{base}/ratings/batch_id={batch_id}")
            rejected.write.mode("overwrite").parquet(f"{base}/quarantine/batch_id={batch_id}")
        finally:
            rows.unpersist()
    (lines.writeStream.foreachBatch(write_batch).option("checkpointLocation", ckpt)
     .trigger(availableNow=True).start().awaitTermination())
    valid_schema = split_rows(rating_rows(spark.createDataFrame([], LANDING_LINES)))[0] \
        .select(*OUTPUT_COLUMNS["ratings"]).schema
    return spark.read.schema(valid_schema).parquet(f"{base}/ratings").select(*OUTPUT_COLUMNS["ratings"])
