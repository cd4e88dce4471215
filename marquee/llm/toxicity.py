"""Toxicity: score documents by the labelled examples most similar to them.

Terms are words and word beginnings that the labelled toxic examples hold far more often
than the others.  A document's vector holds the TF-IDF weights of its terms; its score is
the vote of the examples with the highest cosine, each weighted by it.

Examples lie in an inverted index cut into blocks.  The largest weight of each term in a
block bounds the cosine of every example there, so a search visits blocks from the highest
bound down and stops when no other block can hold a nearer example: the result is exact.

Terms and examples come from at most ``max_examples`` labelled rows, which bounds what is
sent to executors; how rare a term is, is counted over all documents.  Scoring reads every
document whole, once, and shuffles nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import documents, filled, in_slices, stored

#: Labelled texts the index is fitted on, drawn by a hash of the text.
MAX_EXAMPLES = 30_000
#: Neighbours that vote, and examples per index block.
NEIGHBOURS, BLOCK = 15, 128
#: Word beginnings that count as terms besides whole words.
PREFIXES = (4, 5, 6)
#: A document is toxic from this score on.
THRESHOLD = 0.3
_WORD = re.compile(r"[^\W\d_]+")


def _terms_of(piece: str) -> list[str]:
    """Terms of a piece of text between spaces."""
    return [term for word in _WORD.findall(piece.lower())
            for term in (word, *(f"{word[:n]}*" for n in PREFIXES if len(word) > n))]


@dataclass
class ToxicityIndex:
    """Labelled examples as weighted terms, in blocks."""

    terms: dict[str, int]
    idf: np.ndarray
    example_ids: list
    toxic: np.ndarray
    #: Toxic share of the examples, and of those without any term.
    share: float
    share_without_terms: float
    #: Postings by block, then term: first posting of each (block, term), examples, weights.
    first: np.ndarray = field(repr=False)
    example: np.ndarray = field(repr=False)
    weight: np.ndarray = field(repr=False)
    #: The largest weight of each term in each block.
    highest: np.ndarray = field(repr=False)

    def vector(self, counts: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Term numbers and their TF-IDF weights, of length one together."""
        terms = np.array(sorted(counts), np.int64)
        weights = (1 + np.log([counts[t] for t in terms.tolist()])) * self.idf[terms]
        return terms, weights / np.linalg.norm(weights)

    def nearest(self, counts: dict[int, int], k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` examples with the highest cosine, and it, with all that tie with the last."""
        terms, weights = self.vector(counts)
        bounds = weights @ self.highest[terms]
        best, cosines = np.zeros(0, np.int64), np.zeros(0)
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) >= k and bounds[block] < cosines[k - 1] - 1e-9:
                break
            here = np.zeros(BLOCK)
            for term, weight in zip(terms, weights):
                a, b = self.first[term, block], self.first[term, block + 1]
                here[self.example[a:b] - block * BLOCK] += weight * self.weight[a:b]
            some = np.flatnonzero(here)
            best, cosines = np.concatenate([best, some + block * BLOCK]), np.concatenate([cosines, here[some]])
            order = np.lexsort((best, -cosines))
            if len(order) > k:
                order = order[cosines[order] >= cosines[order[k - 1]] - 1e-9]
            best, cosines = best[order], cosines[order]
        return best, cosines

    def score(self, counts: dict[int, int]) -> tuple[float, list[tuple]]:
        """Probability of being toxic, and the nearest examples as evidence.  The share of all
        examples counts as half a neighbour, so few or far neighbours claim little."""
        if not counts:
            return self.share_without_terms, []
        best, cosines = self.nearest(counts)
        score = (cosines @ self.toxic[best] + self.share / 2) / (cosines.sum() + 0.5)
        return float(score), [(self.example_ids[i], float(c), int(self.toxic[i])) for i, c in zip(best[:3], cosines)]


def _surroundings(batches: Iterator[pa.RecordBatch], chosen: frozenset[str] | None) -> Iterator[pa.RecordBatch]:
    """Each different pair of a term and the piece of text before it, as a hash."""
    for batch in in_slices(batches):
        pairs = set()
        for text in batch.column("text").to_pylist():
            before = 0
            for piece in text.split():
                pairs.update((term, before) for term in _terms_of(piece) if chosen is None or term in chosen)
                before = crc32(piece.encode())
        terms, before = zip(*pairs) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(before, pa.int64())],
                                         ["term", "before"])


def _counted(counts: dict[str, int], pieces: Iterable[str], known: dict[str, tuple[int, ...]]) -> dict[int, int]:
    found: dict[int, int] = {}
    for piece in pieces:
        if (terms := known.get(piece)) is None:
            terms = known[piece] = tuple(counts[t] for t in _terms_of(piece) if t in counts)
        for term in terms:
            found[term] = found.get(term, 0) + 1
    return found


def _inverse_frequency(texts: DataFrame, terms: dict[str, int]) -> np.ndarray:
    """IDF of each term over all ``texts``."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        n = np.zeros(len(terms) + 1, np.int64)  # the last counts all documents
        for batch in in_slices(batches):
            if len(known) > 1_000_000:
                known.clear()
            for text in batch.column("text").to_pylist():
                n[[*_counted(terms, set(text.split()), known), -1]] += 1
        some = np.flatnonzero(n)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(n[some])], ["term", "n"])

    n = np.zeros(len(terms) + 1)
    found = texts.select("text").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    for row in found.collect():
        n[row["term"]] = row["n"]
    return np.log((1 + n[-1]) / n[:-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_examples: int = MAX_EXAMPLES) -> ToxicityIndex:
    """Fit the index on rows of ``labels`` (``id_col``, ``label_col`` 0 or 1).

    Rows with a NULL id or label are left out; an id labelled twice counts as toxic if any
    label says so.  Repeated texts with the same label are one example.  Examples are chosen
    and ordered by their texts, so other ids for the same texts change no score."""
    known = (labels.filter(F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
             .groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).cast("int").alias("toxic")))
    texts = documents(docs, id_col, text_col)
    copy = F.xxhash64("text").alias("copy")
    chosen = (texts.select("id", copy).join(known, "id").groupBy("copy", "toxic").agg(F.min("id").alias("id"))
              .orderBy("copy", "toxic").limit(max_examples))
    examples = stored(texts.select("id", "text", copy).join(F.broadcast(chosen), ["id", "copy"])
                      .groupBy("copy", "toxic").agg(F.min(F.struct("id", "text")).alias("first"))
                      .select("toxic", "first.id", "first.text"), "toxicity-examples")
    sizes = dict(examples.groupBy("toxic").count().collect())

    def counted(toxic: int, only: frozenset[str] | None = None) -> DataFrame:
        return (examples.filter(F.col("toxic") == toxic).select("text")
                .mapInArrow(lambda b: _surroundings(b, only), "term string, before long").distinct()
                .groupBy("term").agg(F.count("*").alias("n")))

    # A term counts once for each different piece of text before it, so a passage that many
    # examples copy counts once.  A term is chosen if at least half of its places are in toxic
    # examples, with a margin of two standard errors; that takes four places at least.
    often = counted(1).filter("n >= 4").toPandas().set_index("term")["n"]
    others = counted(0, frozenset(often.index)).toPandas().set_index("term")["n"]
    n = often.add(others, fill_value=0)
    rate = often / n
    least = (rate + 2 / n - 2 * np.sqrt(rate * (1 - rate) / n + 1 / n**2)) / (1 + 4 / n)
    kept = sorted(least.index[least >= 0.5])
    terms = {term: i for i, term in enumerate(kept)}
    total = max(1, sum(sizes.values()))
    idf = _inverse_frequency(texts, terms) if kept else np.zeros(0)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in in_slices(batches):
            found = [_counted(terms, text.split(), known) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("toxic"), pa.array([[*f] for f in found], pa.list_(pa.int64())),
                 pa.array([[*f.values()] for f in found], pa.list_(pa.int64()))], ["id", "toxic", "terms", "counts"])

    kind = examples.schema["id"].dataType.simpleString()
    rows = examples.select("id", "toxic", "text").mapInArrow(
        vectors, f"id {kind}, toxic int, terms array<long>, counts array<long>")
    bare = rows.filter(F.size("terms") == 0).groupBy("toxic").count().collect()
    bare = {row["toxic"]: row["count"] for row in bare}
    share = sizes.get(1, 0) / total
    without = (bare.get(1, 0) + share) / (sum(bare.values()) + 1)
    own = sorted(rows.filter(F.size("terms") > 0).collect(), key=lambda r: (*sorted(zip(r.terms, r.counts)), (r.toxic, r.id)))
    return _index(terms, idf, own, share, without)


def _index(terms: dict[str, int], idf: np.ndarray, rows: list, share: float, without: float) -> ToxicityIndex:
    blocks = -(-len(rows) // BLOCK)
    index = ToxicityIndex(terms, idf, [r[0] for r in rows], np.array([r[1] for r in rows], float), share, without,
                          *[np.zeros(0)] * 4)
    found = [index.vector(dict(zip(r[2], r[3]))) for r in rows]
    term = np.concatenate([np.zeros(0, np.int64), *(f[0] for f in found)])
    weight = np.concatenate([np.zeros(0), *(f[1] for f in found)])
    example = np.repeat(np.arange(len(rows)), [len(f[0]) for f in found])
    order = np.lexsort((example, term))
    term, index.example, index.weight = term[order], example[order], weight[order]
    cell = term * (blocks + 1) + index.example // BLOCK
    index.first = np.searchsorted(cell, np.arange(len(terms) * (blocks + 1))).reshape(len(terms), blocks + 1)
    index.highest = np.zeros((len(terms), blocks))
    np.maximum.at(index.highest, (term, index.example // BLOCK), index.weight)
    return index


def scorer(index: ToxicityIndex) -> Callable[[str], tuple[float, list[tuple]]]:
    """``index.score`` for texts; remembers words and vectors met before."""
    known: dict[str, tuple[int, ...]] = {}
    scored: dict[tuple, tuple] = {}

    def score(text: str) -> tuple[float, list[tuple]]:
        if len(known) > 1_000_000:
            known.clear()
        if len(scored) > 100_000:
            scored.clear()
        counts = _counted(index.terms, text.split(), known)
        key = tuple(sorted(counts.items()))
        if key not in scored:
            scored[key] = index.score(counts)
        return scored[key]

    return score


def toxicity(docs: DataFrame, index: ToxicityIndex, id_col: str = "doc_id", text_col: str = "text",
             threshold: float = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` (0 to 1), ``predicted`` (1 from
    ``threshold`` on) and ``evidence``, the three nearest examples as (id, similarity, toxic).

    A text without any term, such as an empty one, gets the toxic share of such examples."""
    texts = documents(docs, id_col, text_col)
    sent = docs.sparkSession.sparkContext.broadcast(index)
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        score = scorer(sent.value)
        for batch in in_slices(batches):
            found = [score(text) for text in batch.column("text").to_pylist()]
            evidence = [[{"id": i, "similarity": c, "toxic": t} for i, c, t in near] for _, near in found]
            span = pa.struct([("id", batch.schema.field("id").type), ("similarity", pa.float64()), ("toxic", pa.int32())])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([s for s, _ in found], pa.float64()),
                 pa.array([int(s >= threshold) for s, _ in found], pa.int32()), pa.array(evidence, pa.list_(span))],
                [id_col, "score", "predicted", "evidence"])

    return texts.mapInArrow(run, f"`{id_col}` {kind}, score double, predicted int, "
                                 f"evidence array<struct<id: {kind}, similarity: double, toxic: int>>")


def drop_toxic(docs: DataFrame, index: ToxicityIndex, text_col: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """``docs``, with all its columns, without documents that score ``threshold`` or more."""
    sent = docs.sparkSession.sparkContext.broadcast(index)

    @F.pandas_udf("boolean")
    def toxic(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        score = scorer(sent.value)
        for column in columns:
            yield pd.Series([score(text)[0] >= threshold for text in column], dtype=bool)

    return docs.filter(~toxic(filled(F.col(text_col))))
