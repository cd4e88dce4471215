"""The corpus operators against plain-Python versions, on small invented documents."""

from __future__ import annotations

import base64
import os
import random
import zlib

import numpy as np
import pytest

import corpus_pipeline
from marquee.llm import (
    byte_bpe, decontaminate, exact_dedup, line_dedup, near_dedup, pii, quality, repeated_text, token_files,
    toxicity,
)

SCHEMA = "doc_id long, text string, id string, doc string"
WORDS = [a + b for a in "ka re mi to su na".split() for b in "lo pe vi da nu s r".split()]


def invented(seed: int, n: int = 60) -> list[tuple[int, str | None]]:
    """Random prose with exact copies, near copies, a shared passage, repeated lines and odd texts."""
    rng = random.Random(seed)
    prose = lambda k: " ".join(rng.choice(WORDS) for _ in range(k))
    shared, texts = prose(60), [None, "", " ", "one", "Ünï çödé 雪 🙂", "\n\n\n\n", "a" * 700, prose(9000)]
    while len(texts) < n:
        texts.append(prose(rng.randint(5, 200)))
        if rng.random() < 0.3:
            texts.append(texts[rng.randrange(8, len(texts))])
        if rng.random() < 0.3:
            words = texts[rng.randrange(8, len(texts))].split(" ")
            words[rng.randrange(len(words))] = "changed"
            texts.append(" ".join(words))
        if rng.random() < 0.3:
            texts.append(f"{prose(10)}\n{shared}\nfirst line\nsecond line\n{prose(5)}")
    return list(enumerate(texts))


@pytest.fixture(scope="module", params=[1, 2])
def rows(request):
    return invented(request.param)


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Extra columns carry the names that operators use inside.
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def texts(rows):
    return {i: t or "" for i, t in rows}


@pytest.mark.parametrize("weak", [False, True])
def test_exact_duplicates(docs, rows, weak):
    import pyspark.sql.functions as F

    options = {"content_hash": lambda t: F.encode(F.length(t).cast("string"), "UTF-8")} if weak else {}
    found = {r.doc_id: r for r in exact_dedup.exact_duplicates(docs, keep="largest", **options).collect()}
    groups = {}
    for i, text in texts(rows).items():
        groups.setdefault(text, []).append(i)
    for group in groups.values():
        for i in group:
            assert (found[i].keep_id, found[i].group_size, found[i].kept) == (max(group), len(group), i == max(group))
    assert exact_dedup.drop_exact_duplicates(docs).count() == len(groups)


def test_repeated_rows_leave_one(spark):
    twice = spark.createDataFrame([(1, "a", "", "")] * 3 + [(None, "a", "", ""), (None, None, "", "")], SCHEMA)
    assert exact_dedup.exact_duplicates(twice).filter("kept").count() == 2
    assert exact_dedup.drop_exact_duplicates(twice).count() == 2


def test_repeated_lines(docs, rows):
    seen, expected = set(), {}
    for i, text in texts(rows).items():
        lines, covered = text.split("\n"), set()
        for k in range(len(lines) - 2):
            window = tuple(lines[k: k + 3])
            covered |= {k, k + 1, k + 2} if window in seen else set()
            seen.add(window)
        expected[i] = "\n".join(x for k, x in enumerate(lines) if k not in covered)
    assert {r.doc_id: r.clean_text for r in line_dedup.drop_repeated_lines(docs).collect()} == expected


def test_benchmark_passages(spark):
    rng = random.Random(5)
    items = [(k, " ".join(rng.choice(WORDS) + str(rng.randrange(90)) for _ in range(50))) for k in range(12)]
    changed = items[1][1].split()
    changed[25] = "other"  # one of 50 words: 41 of 51 shingles are shared
    far = [w if k % 6 else "other" for k, w in enumerate(items[2][1].split())]
    docs = [(0, "before " + items[0][1].upper() + " after"), (1, "so, " + " ".join(changed)), (2, " ".join(far)),
            (3, None), (4, "nothing to see here at all"), (5, items[3][1].replace(" ", ",\n"))]
    found = decontaminate.benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                                             spark.createDataFrame(items + [(99, "too short"), (98, None)], "item_id long, text string"),
                                             block_shingles=100)
    assert {(r.doc_id, r.item_id): round(r.similarity, 3) for r in found.collect()} == {(0, 0): 1, (1, 1): 0.804, (5, 3): 1}


def test_only_texts_with_benchmark_passages_go(spark):
    passage = " ".join(WORDS[:30])
    # Invented documents: a leak and a clean text without an id, and the same under one id.
    clean = [(None, "a clean text of six words"), (4, "another clean text of six words"), (5, None)]
    leaks = [(None, f"before {passage} after"), (4, f"so {passage}")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in clean + leaks], SCHEMA)
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontaminate.drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted([(r.doc_id, r.text) for r in left.collect()], key=str) == sorted(clean, key=str)


def test_dropping_documents_keeps_columns_of_any_name(spark):
    from pyspark.sql import functions as F

    names = ("__key __kept __leaked __sha __kept_id __kept_sha key row unknown id sha kept hash component_id "
             "text_sha256 n_shingles node a.b").split()
    passage = " ".join(WORDS[:30])
    rows = [(1, "one clean text of seven words here"), (2, "another clean text with seven words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").select(
        "*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in names])
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    for left in (exact_dedup.drop_exact_duplicates(docs), near_dedup.drop_near_duplicates(docs),
                 decontaminate.drop_contaminated(docs, items)):
        assert left.columns == docs.columns and sorted(left.collect()) == sorted(docs.collect())


def test_near_duplicates(docs, rows):
    import re

    sets = {}
    for i, text in texts(rows).items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        runs = [tuple(words[k: k + 5]) for k in range(len(words) - 4)] or ([tuple(words)] if words else [])
        sets[i] = frozenset(runs)
    least = {i: i for i in sets}
    linked = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0]
    for _ in sets:
        for a, b in linked:
            least[a] = least[b] = min(least[a], least[b])
    for size in (near_dedup.PART_NODES, 2):  # also with every group cut into parts
        found = near_dedup.near_duplicates(docs, percent=85, part_nodes=size).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(sets[i]), least[i]) for i in sets}


def test_near_copies_go_whatever_their_ids(spark):
    rng = random.Random(5)
    prose = [" ".join(rng.choice(WORDS) for _ in range(80)) for _ in range(7)]
    # Invented documents: clean texts without an id or under a shared one, and near copies.
    rows = [(None, prose[0]), (None, prose[1]), (7, prose[2]), (7, prose[3]), (1, prose[4]), (7, prose[4] + " end"),
            (None, prose[4] + " more"), (None, prose[5]), (None, prose[5] + " end"), (8, prose[6]), (8, prose[6]),
            (None, "..."), (None, "!")]
    docs = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], SCHEMA)
    kept = [(r.doc_id, r.text) for r in near_dedup.drop_near_duplicates(docs).collect()]
    one = [x for x in kept if x in rows[7:9]]
    assert len(one) == 1
    assert sorted(kept, key=str) == sorted([*rows[:5], *one, rows[9], *rows[11:]], key=str)


@pytest.mark.parametrize("wide", [2, 1000])
def test_repeated_text(docs, rows, wide):
    seen, expected = set(), {}
    for i, text in texts(rows).items():
        data, gone = text.encode(), set()
        for p in range(len(data) - 99):
            if data[p: p + 100] in seen:
                gone.update(range(p, p + 100))
            seen.add(data[p: p + 100])
        runs = sum(p - 1 not in gone for p in gone)
        expected[i] = (len(data), len(gone), runs, bytes(b for p, b in enumerate(data) if p not in gone))
    found = repeated_text.drop_repeated_text(docs, wide_from=wide).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == expected


def _vocabulary(name: str) -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def test_byte_bpe(docs, rows):
    import tiktoken

    content = _vocabulary("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    model = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = {r.doc_id: r for r in byte_bpe.decode(byte_bpe.encode(docs, content), content).collect()}
    for i, text in texts(rows).items():
        assert np.frombuffer(found[i].ids, "<u4").tolist() == model.encode_ordinary(text)
        assert found[i].decoded == text.encode()


def test_token_files(docs, rows):
    from tokenizers import Tokenizer

    content, start, expected = _vocabulary("word_bpe_49k.json").decode(), 0, {}
    model = Tokenizer.from_str(content)
    for i, text in texts(rows).items():
        ids = [*model.encode(text, add_special_tokens=False).ids, 1]
        expected[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.through_token_files(docs, content).collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_number_coding():
    numbers = np.array([0, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1, 7], "<u4")
    assert token_files.unpack(*token_files.pack(numbers), len(numbers)).tolist() == numbers.tolist()


def test_personal_data(spark):
    # All addresses and numbers are made up for the test.
    text = ("🙂 write to jo.doe@mail.example.org. card 4111 1111 1111 1111, not 4111 1111 1111 1112; "
            "host 10.0.0.1 or 10.0.0.999, phone +44 (20) 7946 0958, bank GB82 WEST 1234 5698 7654 32")
    found = pii.personal_data(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).collect()
    assert [(s.kind, s.value) for s in found[0].found] == [
        ("email", "jo.doe@mail.example.org"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.1"),
        ("phone", "+44 (20) 7946 0958"), ("iban", "GB82 WEST 1234 5698 7654 32")]
    assert all(text[s.start: s.end] == s.value and 0 < s.score <= 1 for s in found[0].found) and found[1].found == []


def _labelled(spark):
    # Insults and labels are made up for the test.
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(40)), int(i % 5 == 0)) for i in range(300)]
    rows = [(i, f"{t[:60]} {rng.choice(['zorg', 'blick'])} {t[60:]}" if bad else t, bad) for i, t, bad in rows]
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_on_held_out_rows_and_exact_search(spark):
    data = _labelled(spark)
    index = toxicity.fit_toxicity(data, data.filter("doc_id < 200").select("doc_id", "toxic"))
    scored = toxicity.toxicity(data, index).join(data, "doc_id").filter("doc_id >= 200").collect()
    assert all(r.predicted == r.toxic for r in scored)
    full = np.zeros((len(index.example_ids), len(index.terms)))
    for term in range(len(index.terms)):
        a, b = index.first[term, 0], index.first[term, -1]
        full[index.example[a:b], term] = index.weight[a:b]
    for term in range(len(index.terms)):
        terms, weights = index.vector({term: 2, 0: 1})
        best, cosines = index.nearest({term: 2, 0: 1})
        every = full[:, terms] @ weights
        least = max(np.sort(every)[-toxicity.NEIGHBOURS], 1e-12)
        assert sorted(best) == np.flatnonzero(every >= least - 1e-9).tolist()  # with all that tie
        assert np.allclose(cosines, every[best])


def test_toxicity_scores_do_not_depend_on_ids_or_order(spark):
    from pyspark.sql import functions as F

    data = _labelled(spark)
    scores = []
    for new_id in ("doc_id", "1000 - doc_id", "doc_id * 7919 % 1000"):
        renamed = data.withColumn("new", F.expr(new_id)).repartition(5, "new")
        docs = renamed.select(F.col("new").alias("doc_id"), "text")
        labels = renamed.filter("doc_id < 200").select(F.col("new").alias("doc_id"), "toxic")
        index = toxicity.fit_toxicity(docs, labels, max_examples=150)
        found = toxicity.toxicity(docs, index).join(renamed.withColumnRenamed("doc_id", "old"), F.col("new") == F.col("doc_id"))
        scores.append([r.score for r in found.orderBy("old").collect()])
    assert np.allclose(scores[0], scores[1], atol=1e-9) and np.allclose(scores[0], scores[2], atol=1e-9)


def test_toxicity_weights_cover_documents_outside_the_sample(spark):
    data = _labelled(spark)
    index = toxicity.fit_toxicity(data, data.select("doc_id", "toxic"), max_examples=100)
    held = [{t for piece in r.text.split() for t in toxicity._terms_of(piece)} for r in data.collect()]
    expected = [np.log((1 + len(held)) / sum(term in h for h in held)) for term in index.terms]
    assert len(index.terms) and np.allclose(index.idf, expected)


def test_quality_tells_junk_from_prose(spark):
    rng = random.Random(4)
    prose = [" ".join(rng.choice(WORDS) for _ in range(80)) + "." for _ in range(150)]
    junk = [text.upper().replace(" ", "!! ") for text in prose[:15]] + [f"{w} " * 60 for w in WORDS[:15]]
    rows = [(i, t) for i, t in enumerate([*prose, *junk, None])]
    found = {r.doc_id: r.kept for r in quality.quality(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[i] == (i < 150) for i in found)


def test_empty_tables(spark, empty):
    items, labels = spark.createDataFrame([], "item_id long, text string"), spark.createDataFrame([], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(empty, labels)
    results = [exact_dedup.exact_duplicates(empty), line_dedup.drop_repeated_lines(empty), quality.quality(empty),
               decontaminate.benchmark_passages(empty, items), near_dedup.near_duplicates(empty), pii.personal_data(empty),
               repeated_text.drop_repeated_text(empty), toxicity.toxicity(empty, index),
               byte_bpe.encode(empty, _vocabulary("byte_bpe_50k.tiktoken"), decoded=True),
               token_files.through_token_files(empty, _vocabulary("word_bpe_49k.json").decode())]
    assert [r.count() for r in results] == [0] * len(results)


def test_pipeline_keeps_columns_until_the_last_stage(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    size = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.columns == docs.columns and 0 < result.count() <= size
    assert corpus_pipeline.run(spark, folder).count() > 0
