"""Catalogue, genres and ratings in which all entries of one movie share one id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.identity import movie_identity_map
from marquee.plans.opinions import last_ratings
from marquee.session import run_dir, stored
from marquee.sources.tables import Catalog, catalog, table_path

TABLES = ("movies", "movie_genres", "ratings")


def write_consolidated(tables: Catalog, ids: DataFrame, path: str) -> Catalog:
    """Write the three tables below ``path`` with ``movie_id`` replaced by the ``canonical_id`` that
    ``ids`` gives it, and open them.  Ids that ``ids`` does not name stay; no row is dropped."""
    for name in TABLES:
        table = getattr(tables, name)
        one_id = F.coalesce("canonical_id", "movie_id").alias("movie_id")
        (table.join(ids.select("movie_id", "canonical_id"), "movie_id", "left")
         .select(*[one_id if c == "movie_id" else F.col(c) for c in table.columns])
         .write.mode("errorifexists").parquet(table_path(path, name)))
    return catalog(tables.spark, path)


def consolidated_movies(tables: Catalog, path: str) -> DataFrame:
    """One row per movie of the catalogue, whatever its number of entries, after writing the
    rewritten tables below ``path``: title of the most popular entry, all genres, and the mean
    over users, each counted once with the latest rating of any entry."""
    ids = stored(movie_identity_map(tables.movies), "canonical_ids")
    merged = write_consolidated(tables, ids, path)
    entries = ids.groupBy("canonical_id").agg(F.count("*").alias("n_entries"))
    popularity, title = F.col("popularity"), F.col("title")
    first = F.min(F.struct(popularity.isNull(), -popularity, title.isNull(), title.alias("title")))
    titles = merged.movies.groupBy("movie_id").agg(first["title"].alias("title"))
    genres = merged.movie_genres.groupBy("movie_id").agg(F.sort_array(F.collect_set("genre")).alias("genres"))
    scores = last_ratings(merged.ratings).groupBy("movie_id").agg(
        F.count("*").alias("n_users"), F.avg("rating").alias("avg_rating"))
    return (entries.withColumnRenamed("canonical_id", "movie_id").join(titles, "movie_id")
            .join(genres, "movie_id", "left").join(scores, "movie_id", "left")
            .select(F.col("movie_id").alias("canonical_id"), "n_entries", "title",
                    F.coalesce("genres", F.array().cast("array<string>")).alias("genres"),
                    F.coalesce("n_users", F.lit(0).cast("long")).alias("n_users"), "avg_rating"))


def run_consolidated_movies(spark: SparkSession, root: str) -> DataFrame:
    return consolidated_movies(catalog(spark, root), run_dir(spark, "consolidated_movies"))
