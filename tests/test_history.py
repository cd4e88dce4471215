"""Movie identity, versions of movie records, and answers before and after a merge."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import types as T

from marquee.plans import identity
from marquee.schemas import MOVIES
from marquee.sources.tables import catalog


def groups_by_hand(rows: list[tuple[int, str | None]]) -> dict[int, tuple[int, int]]:
    phrases: dict[int, set] = {}
    for movie, summary in rows:
        words = (summary or "").lower().split()
        phrases.setdefault(movie, set()).update(zip(words, words[1:], words[2:]))
    least = {m: m for m in phrases}
    links = [(a, b) for a in phrases for b in phrases
             if a < b and 5 * len(phrases[a] & phrases[b]) >= 4 * len(phrases[a] | phrases[b]) > 0]
    for _ in phrases:
        for a, b in links:
            least[a] = least[b] = min(least[a], least[b])
    return {m: (c, list(least.values()).count(c)) for m, c in least.items()}


def entries(spark, rows):
    return spark.createDataFrame([(i, None, s, None, None, None, None, None) for i, s in rows], MOVIES)


def test_every_link_between_movies_counts(spark):
    rng, rows = random.Random(3), []
    words = [f"w{i}" for i in range(40)]
    for _ in range(60):  # invented summaries, and copies with a few words changed
        base = rng.choices(words, k=rng.choice([2, 3, 6, 11, 12, 30]))
        for _ in range(rng.randint(1, 6)):
            copy = [rng.choice(words) if rng.random() < 0.03 else w for w in base]
            rows.append((rng.randrange(250), " ".join(copy).upper() if rng.random() < 0.3 else "  ".join(copy)))
    rows += [(900, None), (901, ""), (902, "two words"), (902, None)]
    text = [f"x{i}" for i in range(11)]  # nine phrases; the next shares eight of ten with it
    rows += [(910, " ".join(text)), (911, " ".join([*text[:10], "y"]))]
    found = identity.movie_identity_map(entries(spark, rows).repartition(3)).collect()
    expected = groups_by_hand(rows)
    assert expected[911] == (910, 2)
    assert {r.movie_id: (r.canonical_id, r.group_size) for r in found} == expected and len(found) == len(expected)


@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_movie_identity_of_the_catalogue(spark, data_dir, size):
    movies = catalog(spark, os.path.join(data_dir, size)).movies
    found = {r.movie_id: (r.canonical_id, r.group_size) for r in identity.movie_identity_map(movies).collect()}
    assert found == groups_by_hand([tuple(r) for r in movies.select("movie_id", "summary").collect()])
