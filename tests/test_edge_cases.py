"""Hand-made tables that pin the semantic decisions of the headline questions: ties,
zero and huge amounts, missing values, repeated genre pairs, unknown movies,
period boundaries and tie-breaks at both ends of a user's ratings.  All rows here
are made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from marquee.operators.sequence import with_previous_time, with_session_start
from marquee.plans import catalogue, genres, joins, ratings as rating_jobs
from marquee.schemas import MOVIE_GENRES, MOVIES, RATINGS

D = dt.date
MOVIE_ROWS = [
    (1, "Alpha, Part One", "one two three", D(2000, 1, 1), "90", 100, 300, 9.0),
    (2, "Beta", 'a "b",  c', D(2000, 6, 1), "90", 50, 150, 9.5),
    (3, "Gamma", None, D(2004, 12, 31), "90", 0, 500, 1.0),
    (4, "映画", "solo", D(2005, 3, 1), "90", 8, 3000000000, 7.0),
    (5, "Epsilon", "x y", D(2021, 5, 1), "90", 200, 100, 2.0),
    (6, "Zeta", "no date", None, "90", 10, 20, 3.0),
    (7, "Eta", "too old", D(1999, 12, 31), "90", 10, 90, 4.0),
]
GENRE_ROWS = [(1, "Drama"), (1, "Drama"), (2, "Drama"), (3, "Drama"), (4, "Drama"), (5, "Drama"),
              (2, "Comedy"), (6, "Comedy"), (99, "Comedy")]
T0 = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
RATING_ROWS = [(10, 1, 5.0), (10, 2, 5.0), (10, 3, 1.0), (10, 4, 1.0), (20, 2, 4.0), (20, 6, 2.0),
               (20, 99, 5.0), (30, 2, 3.0), (30, 6, 3.5), (40, 7, 0.5)]


@pytest.fixture(scope="module")
def tables(spark):
    movies = spark.createDataFrame(MOVIE_ROWS, MOVIES)
    mg = spark.createDataFrame(GENRE_ROWS, MOVIE_GENRES)
    r = spark.createDataFrame([(u, m, x, T0 + dt.timedelta(hours=i)) for i, (u, m, x) in enumerate(RATING_ROWS)],
                              RATINGS)
    return movies, mg, r


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_top_profit_keeps_ties_and_handles_large_amounts(tables):
    movies, _, _ = tables
    got = _rows(catalogue.top_profit_by_year(movies), "year", "title", "profit")
    assert got == [(2000, "Alpha, Part One", 200.0), (2000, "Beta", 200.0),
                   (2005, "映画", 37499999900.0), (2021, "Epsilon", -50.0)]
    single = _rows(catalogue.top_profit_by_year_single(movies), "year", "movie_id")
    assert single == [(2000, 1), (2005, 4), (2021, 5)]


def test_high_rater_share_excludes_mean_equal_to_threshold(tables):
    _, _, r = tables
    assert rating_jobs.high_rater_share(r).first()["percentage"] == pytest.approx(50.0)


def test_genre_rating_set_and_bag(tables):
    _, mg, r = tables
    assert _rows(genres.genre_rating(r, mg), "genre", "n_movies") == [("Comedy", 3), ("Drama", 4)]
    got = {row["genre"]: row["avg_rating"] for row in genres.genre_rating(r, mg).collect()}
    assert got["Comedy"] == pytest.approx(3.916667, abs=1e-6) and got["Drama"] == pytest.approx(2.75)
    bag = {row["genre"]: row["avg_rating"] for row in genres.genre_rating_bag(r, mg).collect()}
    assert bag["Comedy"] == pytest.approx(3.916667, abs=1e-6) and bag["Drama"] == pytest.approx(4.0)


def test_summary_length_by_period_set_and_bag(tables):
    movies, mg, _ = tables
    got = {r["period"]: r["avg_words"] for r in genres.summary_length_by_period(movies, mg).collect()}
    assert got == pytest.approx({"2000-2004": 8 / 3, "2005-2009": 1.0})
    bag = {r["period"]: r["avg_words"] for r in genres.summary_length_by_period_bag(movies, mg).collect()}
    assert bag == pytest.approx({None: 2.0, "2000-2004": 2.5, "2005-2009": 1.0})


def test_genre_top_rater_tie_breaks(tables):
    movies, mg, r = tables
    cols = ("genre", "user_id", "n_ratings", "favorite_title", "max_rating", "least_favorite_title", "min_rating")
    assert _rows(genres.genre_top_rater(r, movies, mg), *cols) == [
        ("Comedy", 20, 2, "Beta", 4.0, "Zeta", 2.0), ("Drama", 10, 4, "Beta", 5.0, "映画", 1.0)]
    assert _rows(genres.genre_top_rater_bag(r, movies, mg), *cols) == [
        ("Drama", 10, 5, "Beta", 5.0, "映画", 1.0)]


@pytest.mark.parametrize("strategy", ["broadcast", "repartition", "sort_merge", "auto"])
def test_join_strategies_multiply_duplicates(tables, strategy):
    _, mg, r = tables
    df = joins.genre_sample_join(r, mg, strategy)
    assert df.count() == 13


def test_join_strategies_choose_their_operator(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "sf0.01")
    expected = {"broadcast": "BroadcastHashJoin", "repartition": "ShuffledHashJoin", "sort_merge": "SortMergeJoin"}
    from marquee.sources.tables import catalog
    c = catalog(spark, folder)
    for strategy, op in expected.items():
        df = joins.genre_sample_join(c.ratings, c.genre_sample, strategy)
        df.write.format("noop").mode("overwrite").save()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert op in plan, (strategy, plan)
        if strategy == "broadcast":
            assert "Exchange hashpartitioning(movie_id" not in plan
    report = {r["strategy"]: r["n_rows"] for r in joins.run_join_strategy_comparison(spark, folder).collect()}
    assert report["broadcast"] == report["repartition"] and report["auto"] == report["sort_merge"]


def test_no_python_in_headline_plans(spark, data_dir):
    import os
    folder = os.path.join(data_dir, "sf0.01")
    for run in (genres.run_genre_top_rater, genres.run_genre_rating, catalogue.run_top_profit_by_year,
                rating_jobs.run_high_rater_share, genres.run_summary_length_by_period):
        plan = run(spark, folder)._jdf.queryExecution().executedPlan().toString()
        assert "Python" not in plan and "ArrowEval" not in plan


def test_year_filter_reaches_the_scan(spark, data_dir):
    import os
    df = catalogue.run_top_profit_by_year(spark, os.path.join(data_dir, "sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(release_date), GreaterThanOrEqual(release_date,20" in plan.replace("\n", " ")\
        or "GreaterThanOrEqual(release_date,20" in plan


def test_session_paths_agree(spark):
    # Made-up activity: one busy user across a day boundary, ties, an exact
    # 30-minute gap and a longer one, plus a quiet user.
    base = dt.datetime(2024, 3, 1, 23, 20, tzinfo=dt.timezone.utc)
    offsets = [0, 0, 30, 60, 61, 120, 200, 230, 230, 300]
    rows = [(1, i, base + dt.timedelta(minutes=m)) for i, m in enumerate(offsets)]
    rows += [(2, 1, base), (2, 2, base + dt.timedelta(minutes=31))]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rated_at timestamp")
    plain = with_session_start(df, "user_id", "rated_at", 1800, bucket_seconds=10**9)
    split = with_session_start(df, "user_id", "rated_at", 1800)
    a = _rows(plain, "user_id", "movie_id", "session_start")
    assert a == _rows(split, "user_id", "movie_id", "session_start")
    starts = sorted({(u, s) for u, _, s in a})
    minutes = [(u, int((s - base.replace(tzinfo=None)).total_seconds() // 60)) if s.tzinfo is None else
               (u, int((s - base).total_seconds() // 60)) for u, s in starts]
    assert minutes == [(1, 0), (1, 120), (1, 200), (1, 300), (2, 0), (2, 31)]
    p1 = _rows(with_previous_time(df, "user_id", "rated_at", bucket_seconds=10**9), "user_id", "movie_id", "prev_ts")
    p2 = _rows(with_previous_time(df, "user_id", "rated_at"), "user_id", "movie_id", "prev_ts")
    gaps1 = sorted((u, m, p is None) for u, m, p in p1)
    assert gaps1 == sorted((u, m, p is None) for u, m, p in p2)


def test_ratings_by_month_round_trip_and_rerun(spark, data_dir, scratch_dir):
    import os
    from collections import Counter
    from tests.oracle import spark_rows
    from marquee.sources.tables import catalog
    r = catalog(spark, os.path.join(data_dir, "sf0.01")).ratings
    path = os.path.join(scratch_dir, "by_month")
    first = sorted(spark_rows(rating_jobs.write_ratings_by_month(r, path)), key=repr)
    second = sorted(spark_rows(rating_jobs.write_ratings_by_month(r, path)), key=repr)
    assert first == second and sum(n for _, n in first) == r.count()
    back = spark.read.parquet(path).select(*RATINGS.fieldNames())
    assert Counter(spark_rows(back)) == Counter(spark_rows(r))
