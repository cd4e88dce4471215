"""Randomised checks of the custom operators against plain-Python equivalents."""

from __future__ import annotations

import csv
import io
import os
import random
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marquee.operators import parts, sequence
from marquee.operators.joins import join_stored, physical_join_operators
from marquee.operators.sequence import frequent_keys, with_bucket, with_earlier_mean
from marquee.operators.topk import top_k_per_group
from marquee.plans import catalogue, genres
from marquee.plans import operators as blocks
from marquee.plans.joins import genre_limit_join
from marquee.plans.sessions import user_rating_sessions
from marquee.sources.delivery import movie_records
from marquee.sources.tables import catalog
from tests.oracle import assert_same


def _random_field(rng: random.Random) -> str:
    alphabet = ['a', 'b', ' ', ',', '"', '\n', 'é', '映']
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 6)))


@pytest.mark.parametrize("seed", range(4))
def test_record_assembly_matches_csv_module(spark, seed):
    # Made-up CSV files: random fields with commas, quotes and line breaks,
    # blank lines between records, written by Python's csv writer.
    rng = random.Random(seed)
    rows, expected = [], []
    for f in range(3):
        name = f"incoming/movies/2026-11-0{f + 1}/batch-{f}.csv"
        buf = io.StringIO()
        writer = csv.writer(buf, lineterminator="\n")
        starts = []
        line = 1
        for _ in range(rng.randint(1, 12)):
            if rng.random() < 0.2:
                buf.write("\n")
                line += 1
            record = [_random_field(rng) for _ in range(rng.randint(1, 4))]
            before = buf.tell()
            writer.writerow(record)
            text = buf.getvalue()[before:]
            starts.append((line, text[:-1]))
            line += text.count("\n")
        physical = buf.getvalue()[:-1].split("\n")
        rows += [(name, i + 1, t) for i, t in enumerate(physical)]
        expected += [(name, n, t) for n, t in starts]
    df = spark.createDataFrame([(i, f, n, t) for i, (f, n, t) in enumerate(rows)],
                               "line_id bigint, file_name string, line_no int, line string")
    for chunk in (1, 2, 5, 4096):
        got = sorted((r["file_name"], r["line_no"], r["text"]) for r in movie_records(df, chunk).collect())
        assert got == sorted(expected), chunk


@pytest.mark.parametrize("seed", range(3))
def test_salted_top_k_equals_plain_ranking(spark, seed):
    rng = random.Random(seed)
    # One dominant group, several small ones, many ties on the score.
    data = [(("hot" if rng.random() < 0.5 else f"g{rng.randint(0, 6)}"), i, float(rng.randint(0, 5)))
            for i in range(600)]
    df = spark.createDataFrame(data, "g string, item long, score double")
    got = top_k_per_group(df, ["g"], [F.desc("score"), F.asc("item")], 7, salt=5)
    want = {}
    for g in {d[0] for d in data}:
        ranked = sorted((d for d in data if d[0] == g), key=lambda d: (-d[2], d[1]))[:7]
        for r, d in enumerate(ranked, 1):
            want[(g, r)] = d[1]
    assert {(row["g"], row["rank"]): row["item"] for row in got.collect()} == want


def test_word_counts_match_python_splitting(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    from marquee.functions import space_word_count, whitespace_word_count, word_tokens

    texts = st.lists(st.text(alphabet=" \t\nab,é映.1", max_size=12), min_size=1, max_size=25)

    @settings(max_examples=5, deadline=None)
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, t string")
        rows = df.select("i", space_word_count("t", True).alias("s"), whitespace_word_count("t").alias("w"),
                         word_tokens("t").alias("k")).collect()
        for r in rows:
            t = batch[r["i"]]
            assert r["s"] == len(t.split(" "))
            assert r["w"] == len(t.split())
            assert r["k"] == [w.lower() for w in re.findall(r"[^\W_]+", t)]

    check()


BLOCKS = sorted(n[:-4].lower() for n in dir(blocks) if n.endswith("_SQL"))


@pytest.mark.parametrize("name", BLOCKS)
def test_building_blocks_match_sql(spark, data_dir, name):
    folder = os.path.join(data_dir, "sf0.01")
    assert_same(getattr(blocks, f"run_{name}")(spark, folder), getattr(blocks, f"{name.upper()}_SQL"), folder)


def test_join_to_a_computed_side_splits_a_hot_key(spark):
    # Made-up rows: half of the large side has one key.
    large = spark.range(0, 200_000, 1, 8).select(F.when(F.col("id") % 2 == 0, -1).otherwise(F.col("id")).alias("k"),
                                                 F.sha2(F.col("id").cast("string"), 256).alias("v"))
    small = large.groupBy("k").agg(F.count("*").alias("n"))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k"}
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        joined = join_stored(large, small, "k").agg(F.count("*"), F.max("n"), F.count("v"))
        assert joined.collect() == [(200_000, 100_000, 200_000)]
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_profit_ranks_need_no_window_over_a_year(spark):
    # Invented movies: most of them in one year, with many equal profits.
    rng = random.Random(4)
    rows = [(i, f"t{i}", f"{2001 if i % 9 else 2002 + i % 4}-05-01", 100, 100 + rng.choice([5, rng.randint(1, 900)]))
            for i in range(3000)] + [(5000, "alone", "1990-01-01", 10, 20)]
    movies = spark.createDataFrame(rows, "movie_id long, title string, day string, cost long, revenue long").select(
        "movie_id", "title", F.to_date("day").alias("release_date"), "cost", "revenue")
    ranked = catalogue.profit_rank_within_year(movies)
    assert "Window" not in ranked._jdf.queryExecution().executedPlan().toString()
    years = {}
    for _, _, day, cost, revenue in rows:
        years.setdefault(int(day[:4]), []).append((revenue - cost) * 100 / cost)
    found = ranked.collect()
    assert len(found) == len(rows)
    for year, profits in years.items():
        order, different = sorted(profits, reverse=True), sorted(set(profits), reverse=True)
        expected = {p: (order.index(p) + 1, k + 1, order.index(p) / max(1, len(order) - 1)) for k, p in enumerate(different)}
        assert all((r["rank"], r.dense_rank, r.pct) == expected[r.profit] for r in found if r.year == year)


def test_only_frequent_keys_are_cut_into_days(spark):
    """Made-up ratings: one user with a third of the rows, 3,000 others with two rows in different years."""
    day = F.timestamp_seconds(F.col("id") * 86_400)
    many = spark.range(6000).select((F.col("id") % 3000).alias("user_id"), day.alias("rated_at"), (F.col("id") % 5).cast("double").alias("rating"))
    one = spark.range(3000).select(F.lit(-1).cast("long").alias("user_id"), day.alias("rated_at"), F.lit(1.0).alias("rating"))
    df = many.unionByName(one)
    buckets = with_bucket(df, "user_id", "rated_at", 86_400, frequent_keys(df, "user_id")).groupBy("user_id").agg(
        F.count_distinct("_b").alias("n")).collect()
    assert {r["user_id"]: r["n"] for r in buckets}[-1] == 3000
    assert sum(r["n"] == 0 for r in buckets) > 2000  # the search returns at most 1,000 keys
    plain = Window.partitionBy("user_id").orderBy(F.unix_micros("rated_at")).rangeBetween(Window.unboundedPreceding, -1)
    want = df.select("*", F.count("*").over(plain).alias("n"), F.avg("rating").over(plain).alias("m"))
    got = with_earlier_mean(df, "user_id", "rated_at", "rating", "n", "m")
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()


@pytest.mark.parametrize("job", [genres.user_favorite_genre, genres.user_genre_affinity])
def test_genres_per_user_need_one_shuffle_of_the_ratings(spark, data_dir, job):
    tables = catalog(spark, os.path.join(data_dir, "sf0.001"))
    plan = job(tables.ratings, tables.movie_genres)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(") == 1


def test_sessions_are_the_same_with_and_without_cuts(spark, data_dir, monkeypatch):
    ratings = catalog(spark, os.path.join(data_dir, "sf0.001")).ratings
    cut = user_rating_sessions(ratings)
    monkeypatch.setattr(sequence, "FREQUENT_SHARE", 0.5)
    whole = user_rating_sessions(ratings)
    assert cut.exceptAll(whole).isEmpty() and whole.exceptAll(cut).isEmpty()


@pytest.mark.parametrize("job", [genres.user_favorite_genre, genres.user_genre_affinity])
def test_more_ratings_are_grouped_by_genre_in_more_parts(spark, data_dir, monkeypatch, job):
    tables = catalog(spark, os.path.join(data_dir, "sf0.001"))
    monkeypatch.setattr(parts, "PART_ROWS", tables.ratings.count() // 60)
    plan = job(tables.ratings, tables.movie_genres)._jdf.queryExecution().executedPlan().toString()
    (n,) = re.findall(r"hashpartitioning\(user_id#\d+L?, (\d+)\), REPARTITION_BY_NUM", plan)
    assert 50 <= int(n) <= 61


@pytest.mark.parametrize("job", [genres.user_favorite_genre, genres.user_genre_affinity])
def test_a_movies_ratings_are_not_sorted_to_find_its_genres(spark, data_dir, job):
    tables = catalog(spark, os.path.join(data_dir, "sf0.001"))
    broadcast = job(tables.ratings, tables.movie_genres)
    expected = broadcast.collect()
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        shuffled = job(tables.ratings, tables.movie_genres)
        assert physical_join_operators(shuffled) == ["ShuffledHashJoin"]
        found = shuffled.collect()
    finally:
        spark.conf.set(key, before)
    assert [r[:3] for r in sorted(found)] == [r[:3] for r in sorted(expected)]
    for got, want in zip(sorted(found), sorted(expected)):
        assert got[3:] == pytest.approx(want[3:])


def test_more_ratings_are_cut_into_sessions_in_more_parts(spark, data_dir, monkeypatch):
    ratings = catalog(spark, os.path.join(data_dir, "sf0.001")).ratings
    monkeypatch.setattr(parts, "PART_ROWS", ratings.count() // 60)
    plan = user_rating_sessions(ratings)._jdf.queryExecution().executedPlan().toString()
    found = [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(found) >= 3 and all(50 <= n <= 61 for n in found)


def test_one_movies_ratings_are_sorted_in_many_parts(spark):
    """Made-up ratings, all of one movie."""
    ratings = spark.range(5000).select(
        F.col("id").alias("user_id"), F.lit(1).cast("long").alias("movie_id"), F.lit(3.0).alias("rating"),
        F.timestamp_seconds("id").alias("rated_at"))
    pairs = spark.createDataFrame([(1, "Drama"), (1, None), (2, "War")], "movie_id long, genre string")
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        joined = genre_limit_join(ratings, pairs, "sort_merge")
        per_part = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set(key, before)
    assert sum(per_part) == 10_000 and max(per_part) < 10_000
