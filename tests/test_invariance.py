"""Answers that must not depend on storage format, join strategy, input partitioning or
row order -- and the sort jobs, whose order is the answer."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from marquee.plans import genres, joins, operators
from marquee.sources.tables import catalog
from tests.oracle import spark_rows


def test_strategies_return_the_same_rows(spark, data_dir):
    c = catalog(spark, os.path.join(data_dir, "sf0.01"))
    bc = Counter(spark_rows(joins.genre_sample_join(c.ratings, c.genre_sample, "broadcast")))
    assert bc == Counter(spark_rows(joins.genre_sample_join(c.ratings, c.genre_sample, "repartition")))
    auto = Counter(spark_rows(joins.genre_limit_join(c.ratings, c.movie_genres, "auto")))
    assert auto == Counter(spark_rows(joins.genre_limit_join(c.ratings, c.movie_genres, "sort_merge")))


def test_repartitioned_input_changes_nothing(spark, data_dir):
    c = catalog(spark, os.path.join(data_dir, "sf0.01"))
    shuffled = c.ratings.repartition(13, "user_id").sortWithinPartitions(F.rand(3))
    for job in (genres.genre_top_rater, genres.genre_top_rater_bag):
        assert spark_rows(job(shuffled, c.movies, c.movie_genres.repartition(5))) and \
            Counter(spark_rows(job(shuffled, c.movies, c.movie_genres.repartition(5)))) == \
            Counter(spark_rows(job(c.ratings, c.movies, c.movie_genres)))
    assert Counter(spark_rows(genres.genre_rating(shuffled, c.movie_genres))) == \
        Counter(spark_rows(genres.genre_rating(c.ratings, c.movie_genres)))


def test_sort_jobs_return_sorted_rows(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    asc = [r["genre"] for r in operators.run_sort_ascending(spark, folder).collect()]
    assert asc == sorted(asc)
    desc = [(r["user_id"], r["rating"], r["movie_id"]) for r in operators.run_sort_descending_multi(spark, folder).collect()]
    assert desc == sorted(desc, reverse=True)
    first = [(r["movie_id"], r["genre"]) for r in operators.run_limit_rows(spark, folder).collect()]
    assert len(first) == 100
    assert first == sorted(first, key=lambda p: (p[0], p[1] is not None, p[1] or ""))
