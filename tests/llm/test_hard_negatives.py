"""Hard negatives against scores of all pairs, on small invented vectors."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.llm import hard_negatives as module
from marquee.llm.hard_negatives import AnchorTree, Rows, Search, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, anchor string"


def invented(seed: int, n: int = 300) -> list[tuple]:
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        vector = [rng.choice([-1, 0, 0.5, 1]) * rng.random() ** (i % 3) for _ in range(6)]
        rows.append([i, vector, rng.randrange(4), "x", "y"])
        if i % 3 == 0:  # a third of all rows share one vector and label
            rows[-1][1:3] = [0.5, 0.25, -1.0, 0.0, 1.0, 0.125], 1
    rows[5][1], rows[6][2], rows[7][1], rows[8][1] = None, None, [float("nan")] + 5 * [1.0], [float("inf")] + 5 * [1.0]
    rows[9][1], rows[11][1], rows[12][1] = [None] + 5 * [1.0], [1.0, 1.0], []
    return [tuple(r) for r in [*rows, [None, 6 * [1.0], 1, "", ""], [n, 6 * [3e30], 1, "", ""]]]


def brute(rows: list[tuple], every: int) -> set[tuple]:
    good = [(i, np.floor(256 * np.float32(v).astype(float)), label) for i, v, label, *_ in rows
            if i is not None and v is not None and label is not None and all(x is not None and abs(x) < 1e9 for x in v)]
    found = set()
    for i, vector, label in good:
        if i % every:
            continue
        scored = sorted((-int(sum(a * b for a, b in zip(vector, v))), j, l == label) for j, v, l in good if j != i)
        for p, positive, _ in [s for s in scored if s[2]][:5]:
            fits = [s for s in scored if not s[2] and -50 * p <= -100 * s[0] <= -95 * p][:3]
            found |= {(i, positive, rank, j, -p, -s) for rank, (s, j, _) in enumerate(fits, 1)}
    return found


@pytest.mark.parametrize("tree,part", [(1024, 16_384), (7, 20)])
def test_same_rows_as_scoring_all_pairs(spark, monkeypatch, tree, part):
    monkeypatch.setattr(module, "TREE", tree)
    rows = invented(tree)
    table = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = hard_negatives(table, F.col("vec_id") % 5 == 0, part=part).collect()
    expected = brute(rows, 5)
    assert len(found) == len(expected) > 300
    assert {tuple(r) for r in found} == expected


def test_repeated_anchor_counts_once_and_empty_table(spark):
    rows = [(0, [1.0, 0.0], 1, "", "")] * 3 + [(1, [1.0, 0.0], 1, "", ""), (2, [0.75, 1.0], 2, "", "")]
    table = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in hard_negatives(table, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 2, 65536, 49152)]
    assert hard_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0


def test_bounds_spare_scores_of_far_rows():
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(20, 16)) * 100
    vectors = np.floor(np.repeat(centres, 50, axis=0) + rng.normal(size=(1000, 16)))
    rows = Rows(np.arange(1000), np.zeros(1000, int), vectors, np.linalg.norm(vectors, axis=1))
    tree = AnchorTree.of(rows.take(np.arange(0, 1000, 5)))
    limits = np.full((200, 1), np.iinfo(np.int64).min), np.full((200, 1), np.iinfo(np.int64).max)
    assert Search(tree, *limits, True, 5).start().see(rows) < 0.2 * 200 * 1000


def test_scores_beyond_double_precision_are_exact():
    rows = Rows(np.arange(2), np.zeros(2, int), np.array([[2.0**27, 1], [2.0**27 - 1, 3]]), np.full(2, 2.0**27))
    assert rows.scores(rows)[0, 1] == 2**27 * (2**27 - 1) + 3
