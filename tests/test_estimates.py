"""Jobs without an exact SQL answer: approximate counts, samples, near copies, clusters
and learned models, checked against brute force, error bounds or held-out accuracy."""

from __future__ import annotations

import itertools
import math
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from marquee.plans import approx, text
from tests.oracle import duck_rows, spark_rows


def _sf(data_dir, sf="sf0.01"):
    return os.path.join(data_dir, sf)


def test_approx_distinct_raters_within_bounds(spark, data_dir):
    folder = _sf(data_dir)
    got = {r[0]: r[1:] for r in spark_rows(approx.run_approx_distinct_raters_per_movie(spark, folder))}
    exact = {r[0]: r[1:] for r in duck_rows(
        "SELECT movie_id, count(DISTINCT user_id), count(*) FROM ratings WHERE rating IS NOT NULL GROUP BY 1",
        folder)}
    assert got.keys() == exact.keys()
    errs = []
    for m, (est, n) in got.items():
        true, rows = exact[m]
        assert n == rows
        assert abs(est - true) <= max(0.1 * true, 2)
        if true >= 100:
            errs.append(abs(est - true) / true)
    assert not errs or sum(errs) / len(errs) <= 0.03


def test_approx_daily_active_within_bounds(spark, data_dir):
    folder = _sf(data_dir)
    got = {r[0]: r[1:] for r in spark_rows(approx.run_approx_daily_active_raters(spark, folder))}
    exact = {r[0]: r[1:] for r in duck_rows(
        "SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE), count(DISTINCT user_id), count(*) FROM ratings "
        "WHERE rated_at IS NOT NULL GROUP BY 1", folder)}
    assert got.keys() == exact.keys()
    for d, (est, n) in got.items():
        assert n == exact[d][1] and abs(est - exact[d][0]) <= max(0.1 * exact[d][0], 2)


def test_quantiles_are_values_at_allowed_ranks(spark, data_dir):
    folder = _sf(data_dir)
    vals = defaultdict(list)
    for g, r in duck_rows("""
        WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
        SELECT g.genre, r.rating FROM ratings r JOIN g ON r.movie_id = g.movie_id WHERE r.rating IS NOT NULL""",
                          folder):
        vals[g].append(r)
    for genre, q25, q50, q75, n in spark_rows(approx.run_approx_rating_quantiles_per_genre(spark, folder)):
        xs = sorted(vals[genre])
        assert n == len(xs)
        for p, q in ((0.25, q25), (0.5, q50), (0.75, q75)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == q]
            assert any((p - 0.01) * n <= k <= (p + 0.01) * n + 1 for k in ranks)


def test_heavy_hitters(spark, data_dir):
    odd = os.path.join(os.path.dirname(data_dir.rstrip("/")), "odd")
    folders = [_sf(data_dir), _sf(data_dir, "sf0.1")] + ([odd] if os.path.isdir(odd) else [])
    for folder in folders:
        counts = dict(duck_rows("SELECT movie_id, count(*) FROM ratings GROUP BY 1", folder))
        total = sum(counts.values())
        got = {r[0]: r[1] for r in spark_rows(approx.run_approx_heavy_hitter_movies(spark, folder))}
        for m, c in counts.items():
            if c >= 0.01 * total:
                assert m in got and abs(got[m] - c) <= 0.005 * total
            if c < 0.005 * total:
                assert m not in got
        assert max(counts, key=counts.get) in got


def test_stratified_sample_bounds_and_repeatability(spark, data_dir):
    folder = _sf(data_dir)
    a = spark_rows(approx.run_stratified_rating_sample(spark, folder))
    b = spark_rows(approx.run_stratified_rating_sample(spark, folder))
    assert Counter(a) == Counter(b)
    sizes = dict(duck_rows("""
        WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
        SELECT g.genre, count(*) FROM ratings r JOIN g ON r.movie_id = g.movie_id GROUP BY 1""", folder))
    kept = Counter(r[0] for r in a)
    for genre, n in sizes.items():
        assert abs(kept[genre] - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    population = Counter(duck_rows("""
        WITH g AS (SELECT DISTINCT movie_id, genre FROM movie_genres WHERE genre IS NOT NULL)
        SELECT g.genre, r.user_id, r.movie_id, r.rating, r.rated_at FROM ratings r JOIN g ON r.movie_id = g.movie_id""",
                                     folder))
    assert not Counter(a) - population
    # The same rows whatever the scan split: a session cutting files differently agrees.
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64k")
    try:
        c = Counter(spark_rows(approx.run_stratified_rating_sample(spark, folder)))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert c == Counter(a)


def _shingles(text_: str) -> set[str]:
    words = [w.lower() for w in re.findall(r"\S+", text_)]
    return {" ".join(words[i:i + 3]) for i in range(len(words) - 2)}


def test_near_duplicates_against_all_pairs(spark, data_dir):
    for folder in (_sf(data_dir), _sf(data_dir, "sf0.1")):
        per_movie = defaultdict(set)
        for mid, summary in duckdb.connect().execute(
                f"SELECT DISTINCT movie_id, summary FROM read_parquet('{folder}/movies.parquet') "
                "WHERE summary IS NOT NULL").fetchall():
            per_movie[mid] |= _shingles(summary)
        per_movie = {m: s for m, s in per_movie.items() if s}
        truth = {}
        for a, b in itertools.combinations(sorted(per_movie), 2):
            sa, sb = per_movie[a], per_movie[b]
            if len(sa) > 2 * len(sb) or len(sb) > 2 * len(sa):
                continue
            j = len(sa & sb) / len(sa | sb)
            if j >= 0.5:
                truth[(a, b)] = j
        got = {(r[0], r[1]): r[2] for r in spark_rows(text.run_near_duplicate_summaries(spark, folder))}
        for pair, sim in got.items():
            assert sim >= 0.5 and sim == pytest.approx(truth[pair], abs=1e-6)
        high = [p for p, j in truth.items() if j >= 0.8]
        if high:
            assert sum(p in got for p in high) >= 0.9 * len(high)


def _rmse(pairs):
    return math.sqrt(sum((a - b) ** 2 for a, b in pairs) / len(pairs))


def _auc(scores):
    pos = [s for s, y in scores if y]
    neg = [s for s, y in scores if not y]
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_near_duplicates_with_a_group_of_copies(spark):
    # Made-up summaries: five exact copies (two differing only in case and
    # spacing), one near copy, one unrelated text and one too short to count.
    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [(i, base) for i in range(1, 4)] + [(4, base.upper()), (5, "  " + base.replace(" ", "  "))]
    rows += [(6, base.replace("today", "tonight")), (7, "a completely different story about ships and sea"),
             (8, "two words")]
    movies = spark.createDataFrame([(m, f"t{m}", s, None, None, None, None, None) for m, s in rows],
                                   "movie_id bigint, title string, summary string, release_date date, "
                                   "duration string, cost bigint, revenue bigint, popularity double")
    got = {(r["movie_a"], r["movie_b"]): r["similarity"] for r in text.near_duplicate_summaries(movies).collect()}
    copies = {(a, b): 1.0 for a, b in itertools.combinations(range(1, 6), 2)}
    shared = _shingles(base) & _shingles(rows[5][1])
    near = len(shared) / len(_shingles(base) | _shingles(rows[5][1]))
    want = {**copies, **{(a, 6): near for a in range(1, 6)}}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v) for k, v in want.items())


def test_movies_with_few_raters_need_small_sketches(spark):
    """The sketch in use holds single values until there are many, and counts a few exactly."""
    from marquee.plans.approx import approx_distinct_raters_per_movie
    ratings = spark.range(60_000).selectExpr("id % 3 AS user_id", "id div 3 AS movie_id", "4.0D AS rating")
    counts = approx_distinct_raters_per_movie(ratings)
    assert "hll_sketch_agg" in counts._jdf.queryExecution().optimizedPlan().toString()
    assert {tuple(r) for r in counts.select("n_users_est", "n_ratings").distinct().collect()} == {(3, 3)}
