"""What ratings say once it is known who gave them, and when.

* Each rating beside the opinions known just before it.
* Movie scores without the strictness or generosity of the raters.
* Sets of movies that many users like together.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.joins import join_stored
from marquee.operators.sequence import frequent_keys, with_earlier_mean
from marquee.plans.learning import clean_ratings
from marquee.session import stored
from marquee.sources.tables import catalog


def last_ratings(ratings: DataFrame) -> DataFrame:
    """``user_id``, ``movie_id`` and the user's latest usable ``rating`` of the movie (the larger
    one of equal times)."""
    return (clean_ratings(ratings).groupBy("user_id", "movie_id").agg(F.max(F.struct("rated_at", "rating")).alias("_last"))
            .select("user_id", "movie_id", F.col("_last.rating").alias("rating")))


# ------------------------------------------------------------------ earlier opinions

def ratings_against_prior_means(ratings: DataFrame) -> DataFrame:
    """Every usable rating with the number and mean of the movie's and of the user's ratings
    given strictly before it."""
    rows = clean_ratings(ratings).select("user_id", "movie_id", "rating", "rated_at")
    n = rows.count()
    of_movie = with_earlier_mean(rows, "movie_id", "rated_at", "rating", "movie_n_before", "movie_avg_before", rows=n)
    return with_earlier_mean(of_movie, "user_id", "rated_at", "rating", "user_n_before", "user_avg_before",
                             frequent=frequent_keys(rows, "user_id"), rows=n)


RATINGS_AGAINST_PRIOR_MEANS_SQL = """
WITH r AS (SELECT *, epoch_us(rated_at) AS t FROM ratings WHERE rating BETWEEN 0.5 AND 5.0 AND rated_at IS NOT NULL)
SELECT user_id, movie_id, rating, rated_at,
       count(*) OVER m AS movie_n_before, avg(rating) OVER m AS movie_avg_before,
       count(*) OVER u AS user_n_before, avg(rating) OVER u AS user_avg_before
FROM r WINDOW m AS (PARTITION BY movie_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
              u AS (PARTITION BY user_id ORDER BY t RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""


def run_ratings_against_prior_means(spark: SparkSession, root: str) -> DataFrame:
    return ratings_against_prior_means(catalog(spark, root).ratings)


# ------------------------------------------------------------------- adjusted scores

def movie_scores_adjusted_for_raters(ratings: DataFrame, damping: float = 10.0, accuracy: float = 5e-4) -> DataFrame:
    """Per movie its raters, their plain mean, and ``score``: the overall mean plus the movie's
    effect ``b``, where user effects ``a`` and movie effects ``b`` minimise the squared errors of
    mean + a + b over all ratings plus ``damping`` times all squared effects.

    Given the movie effects, each user effect is a damped mean, which leaves one linear system
    over the movies.  Conjugate gradients solve it; a step keeps one row per movie.  No eigenvalue
    of the system is below ``damping``, so the length of the residual over ``damping`` bounds every
    movie's error, and the steps end at ``accuracy``.

    The ratings are shuffled by user once and kept that way.  A step sends every task the movies'
    values, two numbers per movie, and shuffles only sums per movie."""
    pairs = last_ratings(ratings).where(F.col("user_id").isNotNull()).repartition("user_id").sortWithinPartitions("user_id").persist()
    try:
        return _adjusted_scores(pairs, damping, accuracy)
    finally:
        pairs.unpersist()


def _adjusted_scores(pairs: DataFrame, damping: float, accuracy: float) -> DataFrame:
    mean = pairs.agg(F.avg("rating")).first()[0] or 0.0
    user = Window.partitionBy("user_id")

    def of_user(value: Column) -> Column:
        """The damped mean of ``value`` over the ratings of the row's user."""
        return F.sum(value).over(user) / (F.count("*").over(user) + damping)

    def through_users(value: DataFrame) -> DataFrame:
        """Per movie, the sum of its users' damped means of ``value`` (``movie_id``, ``value``)."""
        return (pairs.join(F.broadcast(value), "movie_id").select("movie_id", of_user(F.col("value")).alias("of_user"))
                .groupBy("movie_id").agg(F.sum("of_user").alias("through_users")))

    plain = pairs.withColumn("of_user", of_user(F.col("rating") - mean)).groupBy("movie_id").agg(
        F.count("*").alias("n_users"), F.avg("rating").alias("avg_rating"),
        F.sum(F.col("rating") - mean - F.col("of_user")).alias("residual"))
    weight = F.col("n_users") + damping
    lengths = [F.sum(F.col("residual") ** 2), F.sum(F.col("residual") ** 2 / weight)]
    state = stored(plain.withColumn("effect", F.lit(0.0)).withColumn("step", F.col("residual") / weight), "movie_effects")
    squared, scaled = state.agg(*lengths).first()
    while squared and math.sqrt(squared) > accuracy * damping:
        change = weight * F.col("step") - F.col("through_users")
        moved = stored(state.join(through_users(state.select("movie_id", F.col("step").alias("value"))), "movie_id")
                       .withColumn("change", change).drop("through_users"), "movie_effects")
        size = scaled / moved.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = (moved.withColumn("effect", F.col("effect") + size * F.col("step"))
                 .withColumn("residual", F.col("residual") - size * F.col("change")).drop("change"))
        before = scaled
        squared, scaled = state.agg(*lengths).first()
        state = state.withColumn("step", F.col("residual") / weight + scaled / before * F.col("step"))
    return state.select("movie_id", "n_users", "avg_rating", (F.col("effect") + mean).alias("score"))


def run_movie_scores_adjusted_for_raters(spark: SparkSession, root: str) -> DataFrame:
    return movie_scores_adjusted_for_raters(catalog(spark, root).ratings)


# ---------------------------------------------------------------- liked by the same users

def movies_liked_together(ratings: DataFrame, liked_from: float = 4.0, min_users: int = 10,
                          min_share: float = 1 / 200) -> DataFrame:
    """All sets of two or more movies that at least ``min_users`` users, and ``min_share`` of those
    who like anything, like together; as one rule per movie of the set: who likes the others
    (``if_likes``) also likes that one (``then_likes``).

    Spark's parallel FP-growth finds every such set.  Movies that too few users like are left
    out first, so long lists shrink to the popular movies on them."""
    liked = stored(last_ratings(ratings).where(F.col("rating") >= liked_from).select("user_id", "movie_id"), "liked_movies")
    users = liked.select("user_id").distinct().count()
    least = max(min_users, math.ceil(round(users * min_share, 6)))
    popular = liked.groupBy("movie_id").agg(F.count("*").alias("_n")).where(F.col("_n") >= least).select("movie_id")
    baskets = stored(join_stored(liked, popular, "movie_id", name="popular_movies").groupBy("user_id")
                     .agg(F.collect_list("movie_id").alias("items")), "liked_lists")
    # Half a user below the limit, as the support is a share that gets rounded up to users.
    support = min(1.0, (least - 0.5) / max(baskets.count(), least))
    sets = stored(FPGrowth(itemsCol="items", minSupport=support).fit(baskets).freqItemsets
                  .select(F.sort_array("items").alias("items"), F.col("freq").alias("n_users"))
                  .where(F.col("n_users") >= least), "liked_sets")
    rules = (sets.where(F.size("items") > 1).withColumn("then_likes", F.explode("items"))
             .withColumn("if_likes", F.array_remove("items", F.col("then_likes"))))
    others = sets.select(F.col("items").alias("if_likes"), F.col("n_users").alias("_if"))
    single = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("then_likes"), F.col("n_users").alias("_then"))
    confidence = F.col("n_users") / F.col("_if")
    return rules.join(others, "if_likes").join(single, "then_likes").select(
        "if_likes", "then_likes", "n_users", confidence.alias("confidence"),
        (confidence / (F.col("_then") / users)).alias("lift"))


def run_movies_liked_together(spark: SparkSession, root: str) -> DataFrame:
    return movies_liked_together(catalog(spark, root).ratings)
