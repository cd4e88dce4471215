"""Periodic runs against a search of all periods at all places, on invented texts."""

from __future__ import annotations

import random

from marquee.llm.periodic_runs import find_runs, periodic_runs


def every_run(words: list, least: int, times: int) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // times + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = None
        for at, equal in enumerate(same):
            if equal and start is None:
                start = at
            elif not equal and start is not None:
                length = at - start + period
                if length >= max(least, times * period):
                    found.setdefault((start, length), period)  # the shortest period comes first
                start = None
    return sorted(((a, n, q) for (a, n), q in found.items()), key=lambda r: (r[0], r[2]))


def invented(rng: random.Random) -> list[bytes]:
    letters = [b"a", b"b", b"c", b"d", b"e"][: rng.randint(1, 5)]
    words: list[bytes] = []
    for _ in range(rng.randint(0, 6)):
        period = rng.choices(letters, k=rng.randint(1, 7))
        words += (period * rng.randint(1, 6))[: rng.randint(1, 30)]
    return words


def test_all_runs_are_found():
    rng = random.Random(7)
    for _ in range(300):
        texts = [invented(rng) for _ in range(rng.randint(0, 5))]
        for least in (3, 8):
            assert find_runs(texts, least, 3) == [every_run(words, least, 3) for words in texts]


def test_result_rows(spark):
    prose = " ".join(f"w{i}" for i in range(50))
    texts = {0: None, 1: "", 2: " \n\t ", 3: prose, 4: f"{prose} " + "spam " * 30 + "end", 5: "x\x0by\x0cz " * 10_000,
             6: "a b " * 12 + "c d " * 12, 7: "non break " * 24}
    rows = [(i, t, "x", "y") for i, t in texts.items()] + [(None, "spam " * 24, "", ""), (3, prose, "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, best string").repartition(2)
    found = periodic_runs(docs).collect()
    assert len(found) == len(rows)
    by_id = {r.doc_id: r for r in found}
    runs = {i: [tuple(run) for run in r.runs] for i, r in by_id.items()}
    assert runs == {0: [], 1: [], 2: [], 3: [], 4: [(50, 30, 1)], 5: [(0, 30_000, 3)], 6: [(0, 24, 2), (24, 24, 2)],
                    7: [(0, 24, 1)], None: [(0, 24, 1)]}
    assert by_id[4].collapsed == f"{prose} spam end" and by_id[5].collapsed == "x y z" and by_id[0].collapsed == ""
    assert tuple(by_id[6].best) == (0, 24, 2) and by_id[3].best is None
    assert periodic_runs(docs.limit(0)).count() == 0
