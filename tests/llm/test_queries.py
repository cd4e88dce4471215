"""The jobs over whole tables, digests included, against plain-Python versions."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from marquee.llm import byte_bpe, queries
from tests.llm.test_corpus import WORDS, invented, texts

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _sha(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def _number_soup(rng: random.Random) -> str:
    """Made-up pieces of addresses and numbers in random order, so that matches touch and overlap."""
    pieces = ["jo.doe", "@", "mail-1", ".example", ".org", "10.0.0.1", ".7", "256.1.1.1", "+44 ", "(20) ", "7946 0958",
              "4111 1111 1111 1111", "4111-1111-1111-1112", "5500005555555559", " ", "-", ".", "🙂", "\n", "9", "call "]
    return "".join(rng.choice(pieces) for _ in range(rng.randint(1, 40)))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    found = invented(3, 40)
    return found + [(1000 + i, _number_soup(rng)) for i in range(600)]


@pytest.fixture(scope="module")
def folder(spark, rows, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, t, "en", "web", 0) for i, t in rows],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{path}/documents.parquet")
    return path


def _valid(kind: str, value: str) -> bool:
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "phone":
        return 9 <= len(digits) <= 15
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return True


def test_personal_data(spark, rows, folder):
    found = {r.doc_id: r for r in queries.run_personal_data(spark, folder).collect()}
    total = Counter()
    for i, text in texts(rows).items():
        spans = sorted((m.start(), place, kind, m.end()) for place, (kind, pattern) in enumerate(KINDS.items())
                       for m in re.finditer(pattern, text) if _valid(kind, m[0]))
        counts = Counter(kind for _, _, kind, _ in spans)
        assert [found[i][f"n_{kind}"] for kind in KINDS] == [counts[kind] for kind in KINDS], text
        joined = [f"{kind}:{start}:{end}" for start, _, kind, end in spans]
        assert found[i].base_sha256 == _sha(",".join(joined).encode())
        assert set(joined) <= set(found[i].spans.split(",")) or not joined
        total += counts
    assert len(found) == len(rows) and min(total[kind] for kind in KINDS) > 20


def test_exact_duplicates(spark, rows, folder):
    newest, size = {}, Counter(texts(rows).values())
    for i, text in sorted(texts(rows).items()):
        newest[text] = i
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in queries.run_exact_duplicates(spark, folder).collect()}
    assert got == {i: (newest[t], size[t], newest[t] == i, _sha(t.encode())) for i, t in texts(rows).items()}


def test_byte_bpe_and_token_files(spark, rows, folder):
    import tiktoken
    from tokenizers import Tokenizer

    content = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, content.splitlines())}
    model = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = {r.doc_id: (r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in queries.run_byte_bpe(spark, folder).collect()}
    ids = {i: model.encode_ordinary(t) for i, t in texts(rows).items()}
    assert got == {i: (len(x), _sha(np.array(x, "<u4").tobytes()), _sha(texts(rows)[i].encode())) for i, x in ids.items()}

    tokenizer, want, start = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), {}, 0
    for i, text in sorted(texts(rows).items()):
        own = [*tokenizer.encode(text, add_special_tokens=False).ids, 1]
        want[i] = (start, len(own), zlib.crc32(np.array(own, "<u4").tobytes()))
        start += len(own)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in queries.run_token_files(spark, folder).collect()} == want


def test_benchmark_passages(spark, tmp_path):
    """Items with words replaced, inside invented prose, against every window of every document."""
    rng = random.Random(12)
    prose = lambda k: [rng.choice(WORDS) for _ in range(k)]
    items = [prose(rng.randint(25, 90)) for _ in range(25)]
    docs = [prose(rng.randint(0, 150)) for _ in range(30)]
    for item in items * 3:
        copy = list(item)
        for _ in range(rng.randint(0, 3)):
            copy[rng.randrange(len(copy))] = "replaced"
        docs.append(prose(rng.randint(0, 30)) + copy + prose(rng.randint(0, 30)))
    table = lambda rows, name: spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(rows)], f"{name} long, text string")
    table(docs, "doc_id").write.parquet(f"{tmp_path}/documents.parquet")
    table(items, "item_id").write.parquet(f"{tmp_path}/benchmark.parquet")

    shingles = lambda words: Counter(tuple(words[k: k + 5]) for k in range(len(words) - 4))
    want = {}
    for i, item in enumerate(items):
        own = shingles(item)
        for d, doc in enumerate(docs):
            if not own.keys() & shingles(doc).keys():
                continue
            windows = (shingles(doc[s: s + len(item)]) for s in range(len(doc)))
            best = max((own & w).total() / (own | w).total() for w in windows)
            if best >= 0.8:
                want[d, i] = best
    got = {(r.doc_id, r.item_id): r.similarity for r in queries.run_benchmark_passages(spark, str(tmp_path)).collect()}
    assert got.keys() == want.keys() and 20 < len(want) < 75
    assert all(got[k] == pytest.approx(want[k]) for k in want)
