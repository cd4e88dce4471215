"""Ratings that arrive in batches after the stored ones: mean ratings kept current, and a sink
that a stopped job neither loses rows from nor repeats them in.

Both jobs read the arrivals as a stream of files, one batch after another.  A micro-batch
writes its results to ``batch_id=<n>`` folders, which a repeated micro-batch replaces, so a
restart from the checkpoint continues where the last recorded micro-batch ended.
"""

from __future__ import annotations

import math

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.schemas import RATING_ARRIVALS
from marquee.session import path_exists, run_dir, set_ages_by_name, stored
from marquee.sources.tables import catalog

PAIR = ["user_id", "movie_id"]
#: The stored ratings' place among the batches of the score table.
STORED = -1


def write_arrival_files(arrivals: DataFrame, path: str) -> None:
    """Store each ``batch_no`` of ``arrivals`` in files of its own, as a collector would have left them.

    One job writes all batches.  A stream takes the oldest file first, so the files then get
    times in the order of their batches."""
    (arrivals.hint("rebalance", "batch_no").withColumn("batch", F.lpad(F.col("batch_no").cast("string"), 19, "0"))
     .write.partitionBy("batch").option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path))
    set_ages_by_name(arrivals.sparkSession, f"{path}/batch=*/*.parquet")


def arrival_stream(spark: SparkSession, path: str, files_per_trigger: int = 4) -> DataFrame:
    """The files written by :func:`write_arrival_files` as a stream, oldest first."""
    return (spark.readStream.schema(RATING_ARRIVALS).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{path}/batch=*"))


# ------------------------------------------------------------- current mean ratings

def current_ratings(rows: DataFrame) -> DataFrame:
    """One row per user and movie with ``current``, the rating given last (the larger one of
    equal times; an unknown time is the oldest)."""
    return (rows.where(F.col("rating").isNotNull()).groupBy(*PAIR)
            .agg(F.max(F.struct("rated_at", "rating")).alias("current")))


def _write_changes(changed: DataFrame, base: str, batch_id: int) -> None:
    """Log ``changed`` ratings (``old`` NULL for a new pair) and what they change in the scores."""
    changed = stored(changed, "changed_ratings")
    changed.select(*PAIR, "current").write.mode("overwrite").parquet(f"{base}/current/batch_id={batch_id}")
    (changed.groupBy("movie_id")
     .agg(F.count_if(F.col("old").isNull()).alias("n_users"),
          F.sum(F.col("current.rating") - F.coalesce("old.rating", F.lit(0.0))).alias("total"))
     .write.mode("overwrite").parquet(f"{base}/scores/batch_id={batch_id}"))


def update_movie_scores(ratings: DataFrame, arrivals: DataFrame, base: str) -> DataFrame:
    """Add the stream ``arrivals`` to the mean ratings of the stored ``ratings``, and return the
    scores: ``movie_id``, ``n_users``, ``avg_rating``, and ``avg_before`` over ``ratings`` alone.

    ``base`` holds the job's tables and progress; a later call with the same folder goes on
    from there.  ``current`` logs every rating that became a pair's current one.  A batch looks
    up the pairs it holds, and writes to ``scores`` per movie how many users it adds and how
    much the sum of ratings moves: by the new rating, less the one it replaces.  A row that is
    sent again, or is older than the known one, changes nothing."""
    spark = ratings.sparkSession
    if not path_exists(spark, f"{base}/scores/batch_id={STORED}/_SUCCESS"):
        first = current_ratings(ratings)
        _write_changes(first.withColumn("old", F.lit(None).cast(first.schema["current"].dataType)), base, STORED)
    log = current_ratings(spark.createDataFrame([], ratings.schema)).withColumn("batch_id", F.lit(0).cast("long"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        new = stored(current_ratings(batch), "arrived_ratings")  # of known size, so that a small one is broadcast
        known = (spark.read.schema(log.schema).parquet(f"{base}/current").where(F.col("batch_id") < batch_id)
                 .join(new.select(*PAIR), PAIR, "left_semi").groupBy(*PAIR).agg(F.max("current").alias("old")))
        changed = new.join(known, PAIR, "left").where(F.col("old").isNull() | (F.col("current") > F.col("old")))
        _write_changes(changed, base, batch_id)

    (arrivals.writeStream.foreachBatch(apply).option("checkpointLocation", f"{base}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    scores = spark.read.schema("movie_id long, n_users long, total double, batch_id long").parquet(f"{base}/scores")
    stored_only = lambda name: F.sum(F.when(F.col("batch_id") == STORED, F.col(name)))
    return scores.groupBy("movie_id").agg(
        F.sum("n_users").alias("n_users"), (F.sum("total") / F.sum("n_users")).alias("avg_rating"),
        (stored_only("total") / stored_only("n_users")).alias("avg_before"))


STREAM_MOVIE_SCORES_SQL = """
WITH both_tables AS (
  SELECT user_id, movie_id, rating, rated_at, true AS before FROM ratings WHERE rating IS NOT NULL
  UNION ALL SELECT user_id, movie_id, rating, rated_at, false FROM rating_arrivals WHERE rating IS NOT NULL),
now AS (SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, coalesce(rated_at, to_timestamp(0)), rating)) AS rating
        FROM both_tables GROUP BY ALL),
old AS (SELECT user_id, movie_id, arg_max(rating, (rated_at IS NOT NULL, coalesce(rated_at, to_timestamp(0)), rating)) AS rating
        FROM both_tables WHERE before GROUP BY ALL),
old_means AS (SELECT movie_id, avg(rating) AS avg_before FROM old GROUP BY ALL)
SELECT movie_id, count(*) AS n_users, avg(rating) AS avg_rating, any_value(avg_before) AS avg_before
FROM now LEFT JOIN old_means USING (movie_id) GROUP BY ALL
"""


def run_stream_movie_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each micro-batch looks through all current ratings, so a long backlog is taken in about three
    large ones: the work then grows with the tables, not with tables times batches."""
    c, base = catalog(spark, root), run_dir(spark, "stream_movie_scores")
    write_arrival_files(c.rating_arrivals, f"{base}/arrivals")
    batches = c.rating_arrivals.select("batch_no").distinct().count()
    stream = arrival_stream(spark, f"{base}/arrivals", files_per_trigger=max(4, math.ceil(batches / 3)))
    return update_movie_scores(c.ratings, stream, base)


# --------------------------------------------------------------- a sink without loss

STOPPED = "stopped before the batch was recorded"


def store_arrivals(arrivals: DataFrame, base: str, stop_in: int | None = None) -> None:
    """Append all rows of the stream to ``base/sink``, going on from ``base/checkpoint``.

    ``stop_in`` names a micro-batch whose rows are written but not recorded as done: the job
    ends there, as it would if its driver were lost at the worst moment."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{base}/sink/batch_id={batch_id}")
        if batch_id == stop_in:
            raise RuntimeError(STOPPED)

    query = (arrivals.writeStream.foreachBatch(write).option("checkpointLocation", f"{base}/checkpoint")
             .trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except StreamingQueryException as error:
        if STOPPED not in str(error):
            raise


def stored_arrivals(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(RATING_ARRIVALS).parquet(f"{base}/sink").select(*RATING_ARRIVALS.names)


def audit_arrivals(arrivals: DataFrame, at_stop: DataFrame, sink: DataFrame) -> DataFrame:
    """Per ``batch_no`` of ``arrivals``: its rows there, in the sink when the job was stopped, and
    in the final sink, and its ids that are missing from the final sink or there more than once."""
    copies = sink.groupBy("arrival_id").agg(F.count("*").alias("copies"))
    ids = arrivals.join(copies, "arrival_id", "left").groupBy("batch_no").agg(
        F.count("*").alias("n_arrived"), F.count_if(F.col("copies").isNull()).alias("n_missing"),
        F.count_if(F.col("copies") > 1).alias("n_repeated"))
    count = lambda table, name: table.groupBy("batch_no").agg(F.count("*").alias(name))
    none = F.lit(0).cast("long")
    return (ids.join(count(at_stop, "n_at_stop"), "batch_no", "left").join(count(sink, "n_stored"), "batch_no", "left")
            .select("batch_no", "n_arrived", F.coalesce("n_at_stop", none).alias("n_at_stop"),
                    F.coalesce("n_stored", none).alias("n_stored"), "n_missing", "n_repeated"))


def run_stream_restart_exactly_once(spark: SparkSession, root: str) -> DataFrame:
    """Store all arrivals with a stop half-way, and audit the sink."""
    arrivals, base = catalog(spark, root).rating_arrivals, run_dir(spark, "stream_restart_exactly_once")
    write_arrival_files(arrivals, f"{base}/arrivals")
    batches = arrivals.select("batch_no").distinct().count()
    stream = lambda: arrival_stream(spark, f"{base}/arrivals", files_per_trigger=max(1, batches // 6))
    store_arrivals(stream(), base, stop_in=2 if batches > 5 else 0)
    at_stop = stored(stored_arrivals(spark, base).select("batch_no"), "arrivals_at_stop") if batches else arrivals
    store_arrivals(stream(), base)
    return audit_arrivals(arrivals, at_stop, stored_arrivals(spark, base) if batches else arrivals)
