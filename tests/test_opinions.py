"""Earlier opinions, adjusted scores, movies liked together and one record per movie, against
SQL, a direct solution and set-by-set search."""

from __future__ import annotations

import os
from collections import defaultdict

import duckdb
import numpy as np
import pytest

from marquee.plans import consolidation, identity, opinions
from marquee.sources.tables import catalog
from tests.oracle import assert_same, duck_rows, spark_rows
from tests.test_oracle_queries import _folders

LAST_SQL = """
SELECT user_id, movie_id, arg_max(rating, (rated_at, rating)) AS rating FROM ratings
WHERE rating BETWEEN 0.5 AND 5.0 AND rated_at IS NOT NULL GROUP BY ALL"""


def test_earlier_means_match_sql(spark, data_dir):
    for folder in _folders(data_dir):
        assert_same(opinions.run_ratings_against_prior_means(spark, folder), opinions.RATINGS_AGAINST_PRIOR_MEANS_SQL, folder)


def test_adjusted_scores_solve_the_least_squares_problem(spark, data_dir):
    for folder in (os.path.join(data_dir, "sf0.001"), _folders(data_dir)[-1]):
        last = duck_rows(LAST_SQL, folder)
        users = {u: i for i, u in enumerate(sorted({r[0] for r in last}))}
        movies = {m: i for i, m in enumerate(sorted({r[1] for r in last}))}
        by = np.zeros((len(users), len(movies)))
        known = np.zeros_like(by)
        mean = sum(r[2] for r in last) / len(last)
        for u, m, r in last:
            by[users[u], movies[m]], known[users[u], movies[m]] = r - mean, 1
        of_user = 1 / (known.sum(axis=1) + 10)
        system = np.diag(known.sum(axis=0) + 10) - known.T @ (of_user[:, None] * known)
        effects = np.linalg.solve(system, by.sum(axis=0) - known.T @ (of_user * by.sum(axis=1)))
        got = spark_rows(opinions.run_movie_scores_adjusted_for_raters(spark, folder))
        assert {r[0] for r in got} == set(movies) and len(got) == len(movies)
        for movie, n, average, score in got:
            column = movies[movie]
            assert n == known[:, column].sum()
            assert average == pytest.approx(mean + by[:, column].sum() / n, abs=1e-5)
            assert score == pytest.approx(mean + effects[column], abs=1e-3)


def _rules(last, least):
    fans = defaultdict(set)
    for user, movie, rating in last:
        if rating >= 4:
            fans[movie].add(user)
    everyone = len(set().union(*fans.values())) if fans else 0
    least = max(least, -(-everyone // 200))
    single = {(m,): f for m, f in fans.items() if len(f) >= least}
    found, level = dict(single), single
    while level:
        level = {(*s, m): both for s, f in level.items() for (m,), g in single.items()
                 if m > s[-1] and len(both := f & g) >= least}
        found |= level
    return {(tuple(x for x in s if x != m), m): (len(f), len(f) / len(found[tuple(x for x in s if x != m)]),
                                                 len(f) / len(found[tuple(x for x in s if x != m)]) / (len(fans[m]) / everyone))
            for s, f in found.items() if len(s) > 1 for m in s}


def test_movies_liked_together_match_search(spark, data_dir):
    for folder, least in ((_folders(data_dir)[0], 10), (_folders(data_dir)[-1], 3)):
        want = _rules(duck_rows(LAST_SQL, folder), least)
        got = {(r[0], r[1]): r[2:] for r in
               spark_rows(opinions.movies_liked_together(catalog(spark, folder).ratings, min_users=least))}
        assert got.keys() == want.keys()
        assert all(got[k] == pytest.approx(want[k], abs=1e-5) for k in want)
    assert want
    assert opinions.movies_liked_together(catalog(spark, folder).ratings.limit(0)).count() == 0
    assert opinions.movie_scores_adjusted_for_raters(catalog(spark, folder).ratings.limit(0)).count() == 0


CONSOLIDATED_SQL = """
WITH m AS (SELECT ids.canonical_id, movies.* FROM movies JOIN ids USING (movie_id)),
t AS (SELECT canonical_id, title FROM m QUALIFY row_number() OVER (
        PARTITION BY canonical_id ORDER BY popularity DESC NULLS LAST, title NULLS LAST) = 1),
g AS (SELECT coalesce(canonical_id, movie_id) AS canonical_id, list(DISTINCT genre ORDER BY genre) AS genres
      FROM movie_genres LEFT JOIN ids USING (movie_id) WHERE genre IS NOT NULL GROUP BY 1),
r AS (SELECT coalesce(canonical_id, movie_id) AS canonical_id, user_id, arg_max(rating, (rated_at, rating)) AS rating
      FROM ratings LEFT JOIN ids USING (movie_id) WHERE rating BETWEEN 0.5 AND 5.0 AND rated_at IS NOT NULL GROUP BY 1, 2),
s AS (SELECT canonical_id, count(*) AS n_users, avg(rating) AS avg_rating FROM r GROUP BY 1)
SELECT canonical_id, n_entries, title, coalesce(genres, []) AS genres, coalesce(n_users, 0) AS n_users, avg_rating
FROM (SELECT canonical_id, count(*) AS n_entries FROM ids GROUP BY 1)
JOIN t USING (canonical_id) LEFT JOIN g USING (canonical_id) LEFT JOIN s USING (canonical_id)
"""


def test_consolidated_movies_match_sql(spark, data_dir, scratch_dir):
    for n, folder in enumerate(_folders(data_dir)):
        tables = catalog(spark, folder)
        ids = f"{scratch_dir}/ids{n}"
        identity.movie_identity_map(tables.movies).write.parquet(ids)
        sql = CONSOLIDATED_SQL.replace("WITH m AS", f"WITH ids AS (FROM read_parquet('{ids}/*.parquet')), m AS")
        assert_same(consolidation.consolidated_movies(tables, f"{scratch_dir}/out{n}"), sql, folder)
        # The rewritten tables hold every row, with other ids only where entries were merged.
        count = lambda path: duckdb.sql(f"SELECT count(*) FROM read_parquet('{path}')").fetchall()[0][0]
        for name in consolidation.TABLES:
            assert count(f"{scratch_dir}/out{n}/{name}.parquet/*.parquet") == count(f"{folder}/{name}.parquet")
        rewritten = catalog(spark, f"{scratch_dir}/out{n}").movies
        merged = spark.read.parquet(ids).where("movie_id <> canonical_id")
        assert rewritten.join(merged, "movie_id", "left_semi").count() == 0
