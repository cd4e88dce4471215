"""One id for catalogue entries that describe the same movie."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators.graph import connected_components
from marquee.plans.text import summary_shingles
from marquee.session import stored
from marquee.sources.tables import catalog

#: Entries are linked if they share this percentage of all their phrases.
PERCENT = 80


def _prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """``phrase``, ``node`` and ``n`` for the rarest phrases of each set, of which two sets that
    share ``percent`` of their phrases always have one in common.

    Of n phrases, at least ceil(n * percent / 100) are shared with any linked set.  So one of the
    others plus one more is shared, whichever they are, as long as all sets use one order."""
    phrases = sets.select("node", "n", F.explode("shingles").alias("phrase")).withColumn("phrase", F.xxhash64("phrase"))
    often = phrases.groupBy("phrase").agg(F.count("*").alias("often"))
    rarest = Window.partitionBy("node").orderBy("often", "phrase")
    shared = F.ceil(F.col("n") * percent / 100)
    return (phrases.join(often, "phrase").withColumn("place", F.row_number().over(rarest))
            .where((F.col("place") <= F.col("n") - shared + 1) & (F.col("often") > 1))
            .select("phrase", "node", "n"))


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the pairs ``a``, ``b`` that share enough phrases."""
    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    common = F.size(F.array_intersect("of_a", "of_b"))
    return (pairs.distinct().join(left, "a").join(right, "b")
            .where(100 * common >= percent * (F.size("of_a") + F.size("of_b") - common)).select("a", "b"))


def linked_sets(sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``node`` and ``component`` of all sets (``node``, ``shingles``, ``n`` of them, all different)
    that are linked, directly or through others.  No link is missed.

    Sets meet by their rarest phrases.  Each is first compared with the smallest node that has
    the phrase, which joins large groups of near copies without pairing their members.  Only
    phrases that still tie different components together are then paired in full."""
    prefixes = stored(_prefixes(sets, percent), "identity_prefixes")
    near_size = lambda one, other: 100 * F.least(one, other) >= percent * F.greatest(one, other)
    hubs = prefixes.groupBy("phrase").agg(F.min(F.struct("node", "n")).alias("hub"))
    to_hub = (prefixes.join(hubs, "phrase").where((F.col("node") > F.col("hub.node")) & near_size(F.col("n"), F.col("hub.n")))
              .select(F.col("hub.node").alias("a"), F.col("node").alias("b")))
    links = stored(_linked(to_hub, sets, percent), "identity_links")
    joined = (prefixes.join(connected_components(links), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    open_phrases = joined.groupBy("phrase").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("phrase")
    rest = stored(joined.join(open_phrases, "phrase"), "identity_open")
    one = rest.select("phrase", F.col("node").alias("a"), F.col("n").alias("n_a"), F.col("component").alias("of_a"))
    other = rest.select("phrase", F.col("node").alias("b"), F.col("n").alias("n_b"), F.col("component").alias("of_b"))
    across = one.join(other, "phrase").where((F.col("of_a") < F.col("of_b")) & near_size(F.col("n_a"), F.col("n_b")))
    return connected_components(links.unionByName(_linked(across.select("a", "b"), sets, percent)))


def movie_identity_map(movies: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per ``movie_id``: ``canonical_id``, the lowest id of all entries whose summaries
    share at least ``percent`` of their three-word phrases, directly or through other entries,
    and ``group_size``, the number of those ids.  Entries without phrases stand alone."""
    texts = stored(summary_shingles(movies).withColumn("content", F.sha2(F.array_join("shingles", "\n"), 256)), "identity_texts")
    # Entries with the same phrases are one set, named by its lowest id.
    names = stored(texts.groupBy("content").agg(F.min("movie_id").alias("node")), "identity_names")
    sets = texts.join(names, "content").where(F.col("movie_id") == F.col("node")).select(
        "node", "shingles", F.size("shingles").alias("n"))
    linked = linked_sets(stored(sets, "identity_sets"), percent)
    named = (texts.select("movie_id", "content").join(names, "content").join(linked, "node", "left")
             .select("movie_id", F.coalesce("component", "node").alias("canonical_id")))
    every = stored(movies.select("movie_id").distinct().join(named, "movie_id", "left")
                   .select("movie_id", F.coalesce("canonical_id", "movie_id").alias("canonical_id")), "identity_map")
    sizes = every.groupBy("canonical_id").agg(F.count("*").alias("group_size"))
    return every.join(sizes, "canonical_id").select("movie_id", "canonical_id", "group_size")


def run_movie_identity_map(spark: SparkSession, root: str) -> DataFrame:
    return movie_identity_map(catalog(spark, root).movies)
