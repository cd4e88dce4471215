"""Packing against the tokenizers library, on small invented documents."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from marquee.llm import packing
from marquee.llm.queries import tokenizer_file


def test_first_fit_decreasing_takes_the_first_bin_with_room():
    rng = random.Random(1)
    for _ in range(50):
        sizes = [rng.randint(1, 20) for _ in range(rng.randint(0, 40))]
        bins: list[list[int]] = []
        for number in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
            fits = next((b for b in bins if sum(sizes[i] for i in b) + sizes[number] <= 20), None)
            if fits is None:
                bins.append(fits := [])
            fits.append(number)
        assert packing.first_fit_decreasing(sizes, 20) == bins


@pytest.mark.parametrize("group", [3, 4096])
def test_pieces_hold_every_token_once_and_nothing_is_padded(spark, group):
    rng = random.Random(2)
    texts = [None, "", " ", "Ünï çödé 雪 🙂  \n\n x", "a" * 700, "<|endoftext|>", "very long " * 900, "same", "same"]
    texts += [" ".join(rng.choices(["alpha", "beta's", "42", "gamma,"], k=rng.randint(1, 300))) for _ in range(40)]
    # Extra columns carry the names that the operator uses inside.
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)] + [(None, "no id", "", ""), (7, "same", "", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string, place string").repartition(3)
    found = packing.pack(docs, tokenizer_file("byte_bpe_50k.tiktoken"), room=64, group=group).collect()

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    model.encode_special_tokens = True
    expected = {i: [*model.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows if i != 7}
    documents: dict = {}
    sequences: dict = {}
    for r in found:
        ids = np.frombuffer(r.tokens, "<u4").tolist()
        assert len(ids) == r.length > 0
        documents.setdefault(r.doc_id, []).append((r.start, ids, r.doc_tokens))
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert documents.pop(7) == 2 * [(0, [*model.encode("same").ids, 1], 2)]  # the row that is there twice
    for i, pieces in documents.items():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [len(p[1]) for p in pieces])[:-1].tolist()
        assert [t for p in pieces for t in p[1]] == expected[i] and {p[2] for p in pieces} == {len(expected[i])}
    assert documents.keys() == expected.keys()
    for pieces in sequences.values():
        pieces.sort()
        assert [p[0] for p in pieces] == np.cumsum([0] + [p[1] for p in pieces])[:-1].tolist()
        assert sum(p[1] for p in pieces) in (1, 2, 4, 8, 16, 32, 64)


def test_white_space_without_end():
    vocabulary = tokenizer_file("byte_bpe_50k.tiktoken")
    ids = packing._token_ids(" " * 1_200_000 + "b", vocabulary, packing.SPLIT_PATTERN)
    tokenizer = packing._tokenizer(vocabulary, packing.SPLIT_PATTERN)
    assert tokenizer.decode(ids.tolist()) == " " * 1_200_000 + "b"


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, tokenizer_file("byte_bpe_50k.tiktoken")).count() == 0
