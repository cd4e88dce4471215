"""Per-user time-ordered jobs: rating sessions and the gaps between ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.parts import in_parts
from marquee.operators.sequence import with_previous_time, with_session_start
from marquee.sources.tables import catalog


def user_rating_sessions(ratings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Each user's ratings split into sessions separated by more than ``gap_minutes``.

    Rows with NULL rated_at are dropped; repeats and NULL ratings count.
    """
    timed = ratings.where(F.col("rated_at").isNotNull()).select("user_id", "movie_id", "rated_at")
    rows, session = timed.count(), ["user_id", "session_start"]
    s = with_session_start(timed, "user_id", "rated_at", gap_minutes * 60, rows=rows)
    # By movie first: a session of very many ratings then reaches its task as one row per movie.
    per_movie = in_parts(s, rows, *session, "movie_id").groupBy(*session, "movie_id").agg(
        F.max("rated_at").alias("_last"), F.count("*").alias("_n"))
    return in_parts(per_movie, rows, *session).groupBy(*session).agg(
        F.max("_last").alias("session_end"), F.sum("_n").alias("n_ratings"), F.count("movie_id").alias("n_movies"))


USER_RATING_SESSIONS_SQL = """
WITH t AS (SELECT DISTINCT user_id, rated_at FROM ratings WHERE rated_at IS NOT NULL),
f AS (SELECT user_id, rated_at,
             CASE WHEN lag(rated_at) OVER w IS NULL OR rated_at - lag(rated_at) OVER w > INTERVAL 30 MINUTE
                  THEN 1 ELSE 0 END AS opens
      FROM t WINDOW w AS (PARTITION BY user_id ORDER BY rated_at)),
s AS (SELECT user_id, rated_at, sum(opens) OVER (PARTITION BY user_id ORDER BY rated_at) AS sid FROM f)
SELECT r.user_id, min(r.rated_at) AS session_start, max(r.rated_at) AS session_end, count(*) AS n_ratings,
       count(DISTINCT r.movie_id) AS n_movies
FROM ratings r JOIN s ON r.user_id = s.user_id AND r.rated_at = s.rated_at
GROUP BY r.user_id, s.sid
"""


def rating_gap_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: number, mean, median and maximum of the seconds between consecutive ratings.

    The exact median is taken from a per-user histogram of gap values (one row
    per distinct gap), so no user's gaps are gathered into one buffer.
    """
    timed = ratings.where(F.col("rated_at").isNotNull()).select("user_id", "rated_at")
    p = with_previous_time(timed, "user_id", "rated_at", "_prev").where(F.col("_prev").isNotNull())
    gaps = p.select("user_id", (F.unix_seconds("rated_at") - F.unix_seconds("_prev")).alias("gap"))
    hist = gaps.groupBy("user_id", "gap").agg(F.count("*").alias("_c"))
    w = Window.partitionBy("user_id").orderBy("gap").rowsBetween(Window.unboundedPreceding, 0)
    cum = (hist.withColumn("_hi", F.sum("_c").over(w))
           .withColumn("_n", F.sum("_c").over(Window.partitionBy("user_id")))
           .withColumn("_lo", F.col("_hi") - F.col("_c") + 1))
    # 1-based positions of the two middle gaps (equal when the count is odd).
    m1 = F.floor((F.col("_n") + 1) / 2)
    m2 = F.floor(F.col("_n") / 2) + 1

    def covers(m):
        return (F.col("_lo") <= m) & (m <= F.col("_hi"))

    stats = cum.groupBy("user_id").agg(
        F.sum("_c").alias("n_gaps"),
        (F.sum(F.col("gap") * F.col("_c")) / F.sum("_c")).alias("mean_gap"),
        ((F.max(F.when(covers(m1), F.col("gap"))) + F.max(F.when(covers(m2), F.col("gap"))))
         / F.lit(2.0)).alias("median_gap"),
        F.max("gap").alias("max_gap"))
    return stats.select("user_id", F.col("n_gaps").cast("bigint"), "mean_gap", "median_gap",
                        F.col("max_gap").cast("bigint"))


RATING_GAP_PER_USER_SQL = """
WITH r AS (SELECT user_id, epoch(rated_at) - epoch(lag(rated_at) OVER (PARTITION BY user_id ORDER BY rated_at)) AS gap
           FROM ratings WHERE rated_at IS NOT NULL)
SELECT user_id, count(*) AS n_gaps, avg(gap) AS mean_gap, quantile_cont(gap, 0.5) AS median_gap,
       CAST(max(gap) AS BIGINT) AS max_gap
FROM r WHERE gap IS NOT NULL GROUP BY user_id
"""


def run_user_rating_sessions(spark: SparkSession, root: str) -> DataFrame:
    return user_rating_sessions(catalog(spark, root).ratings)


def run_rating_gap_per_user(spark: SparkSession, root: str) -> DataFrame:
    return rating_gap_per_user(catalog(spark, root).ratings)
