"""Hard negatives: for vectors and their nearest rows of the same label, rows of other labels
that score a little lower.

Scores are inner products of whole numbers, so they are exact.  Anchors, the vectors that
negatives are mined for, are joined to a spanning tree.  A row's score at an anchor differs
from that at the parent anchor by the length of the edge times that of the row at most.
Going down from the root, only rows whose bounds reach into a window of wanted scores are
scored anew; for the others the bounds widen and pass on.

Anchors go to executors in parts of bounded size, and each part searches all rows once for
positives and once for negatives.  A task sends on the best few rows of each window alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import in_slices
from marquee.session import run_dir

#: Anchors in one broadcast part, anchors in one tree, and rows bounded at once.
PART, TREE, SLICE = 16_384, 1024, 2048
#: Vectors as long as this take no part, since their scores could leave the range of a long.
LONGEST = 2.0**28

_ANY = np.iinfo(np.int64)


@dataclass
class Rows:
    """Vectors of whole numbers."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    @classmethod
    def read(cls, batch: pa.RecordBatch | pa.Table, scale: float, size: int | None = None) -> Rows:
        """Rows of (id, label, vector), their vectors cut or filled with zeros to ``size``."""
        lists = batch.column("vector")
        if isinstance(batch, pa.Table):
            lists = lists.combine_chunks()
        sizes = lists.value_lengths().to_numpy().astype(np.int64)
        size = int(sizes.max(initial=0)) if size is None else size
        row = np.repeat(np.arange(len(sizes)), sizes)
        place = np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        vectors, within = np.zeros((len(sizes), size)), place < size
        vectors[row[within], place[within]] = np.floor(scale * lists.flatten().to_numpy().astype(float)[within])
        rows = cls(*(batch.column(name).to_numpy() for name in ("id", "label")), vectors, np.linalg.norm(vectors, axis=1))
        return rows.take(rows.norms < LONGEST)

    def take(self, which: np.ndarray) -> Rows:
        return Rows(self.ids[which], self.labels[which], self.vectors[which], self.norms[which])

    def scores(self, other: Rows) -> np.ndarray:
        """The inner product of each vector with each one of ``other``."""
        if self.norms.max(initial=0) * other.norms.max(initial=0) < 2.0**53:
            return (self.vectors @ other.vectors.T).astype(np.int64)  # exact, as no sum is longer
        return self.vectors.astype(np.int64) @ other.vectors.T.astype(np.int64)


@dataclass
class AnchorTree:
    """Anchors in the order of their depth in a minimum spanning tree."""

    anchors: Rows
    #: First anchor of each depth, and the number of anchors.
    depths: list[int]
    #: Each anchor's parent and the distance to it.
    parent: np.ndarray
    distance: np.ndarray

    @classmethod
    def of(cls, anchors: Rows) -> AnchorTree:
        vectors, n = anchors.vectors, len(anchors.ids)
        squares = anchors.norms**2
        apart = np.sqrt(np.maximum(0, squares[:, None] + squares - 2 * vectors @ vectors.T))
        root = int(apart.sum(axis=0).argmin())
        nearest, parent, depth = apart[root].copy(), np.full(n, root), np.zeros(n, np.int64)
        outside = np.ones(n, bool)
        outside[root] = False
        for _ in range(n - 1):
            new = int(np.where(outside, nearest, np.inf).argmin())
            outside[new], depth[new] = False, depth[parent[new]] + 1
            closer = outside & (apart[new] < nearest)
            nearest[closer], parent[closer] = apart[new][closer], new
        order = np.argsort(depth, kind="stable")
        place = np.argsort(order)
        parent = place[parent[order]]
        anchors = anchors.take(order)
        distance = np.linalg.norm(anchors.vectors - anchors.vectors[parent], axis=1)
        return cls(anchors, [*np.flatnonzero(np.diff(depth[order], prepend=-1)).tolist(), n], parent, distance)


class Search:
    """The ``most`` highest scores in each window of each anchor of a tree.

    ``lowest`` and ``highest`` (anchor, window) are the windows' inclusive bounds.  Only rows
    with the anchor's label count if ``same``, otherwise only rows with another one."""

    def __init__(self, tree: AnchorTree, lowest: np.ndarray, highest: np.ndarray, same: bool, most: int) -> None:
        self.tree, self.highest, self.same, self.most = tree, highest, same, most
        #: What a row has to reach; rises as better ones are found.
        self.needed = lowest.copy()
        self.found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def start(self) -> Search:
        """Let the anchors themselves, which are rows too, say how high scores have to be."""
        self.see(self.tree.anchors)
        self.found = {}
        return self

    def see(self, rows: Rows) -> int:
        """Search ``rows``; the number of scores that were computed."""
        anchors, computed = self.tree.anchors, 0
        slack = 1e-9 * anchors.norms.max(initial=0)  # far more than rounding takes
        low = high = np.zeros((1, len(rows.ids)))
        above = 0  # the first anchor of the depth before
        for first, end in zip(self.tree.depths, self.tree.depths[1:]):
            own = slice(first, end)
            here = anchors.take(own)
            if first:
                parents = self.tree.parent[own] - above
                reach = (self.tree.distance[own, None] + slack) * rows.norms + 1
                low, high = low[parents] - reach, high[parents] + reach
                wanted = high >= self.needed[own].min(axis=1)[:, None]
                wanted &= low <= self.highest[own].max(axis=1)[:, None]
                wanted &= (here.labels[:, None] == rows.labels) == self.same
            else:
                wanted = np.ones((1, len(rows.ids)), bool)
            if 5 * wanted.sum() > wanted.size:  # one product of matrices costs less than many small ones
                scores = here.scores(rows)
                low = high = scores.astype(float)
                computed += wanted.size
                for number in range(end - first):
                    self._keep(first + number, np.flatnonzero(wanted[number]), scores[number][wanted[number]], rows)
            else:
                for number in np.flatnonzero(wanted.any(axis=1)).tolist():
                    which = np.flatnonzero(wanted[number])
                    scores = here.take(slice(number, number + 1)).scores(rows.take(which))[0]
                    low[number, which] = high[number, which] = scores
                    computed += len(which)
                    self._keep(first + number, which, scores, rows)
            above = first
        return computed

    def _keep(self, anchor: int, which: np.ndarray, scores: np.ndarray, rows: Rows) -> None:
        needed, highest = self.needed[anchor], self.highest[anchor]
        fits = np.flatnonzero((scores >= needed.min()) & (scores <= highest.max()))
        which, scores = which[fits], scores[fits]
        own = self.tree.anchors
        right = ((rows.labels[which] == own.labels[anchor]) == self.same) & (rows.ids[which] != own.ids[anchor])
        ids, scores = rows.ids[which][right], scores[right]
        for window in range(len(needed)) if len(ids) else ():
            fits = (scores >= needed[window]) & (scores <= highest[window])
            if fits.any():
                old = self.found.get((anchor, window), (ids[:0], scores[:0]))
                new = np.append(old[0], ids[fits]), np.append(old[1], scores[fits])
                order = np.lexsort((new[0], -new[1]))[: self.most]
                self.found[anchor, window] = new[0][order], new[1][order]
                if len(order) == self.most:
                    needed[window] = new[1][order[-1]]

    def results(self) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Anchor id, window, and the ids and scores found there."""
        for (anchor, window), (ids, scores) in self.found.items():
            yield int(self.tree.anchors.ids[anchor]), window, ids, scores


def _best(rows: DataFrame, searches: list[Search], scale: float, most: int) -> DataFrame:
    """anchor, window, rank, id and score of the best ``most`` rows of all windows."""
    sent = rows.sparkSession.sparkContext.broadcast(searches)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = sent.value[0].tree.anchors.vectors.shape[1]
        own = [Search(s.tree, s.needed, s.highest, s.same, s.most) for s in sent.value]
        for batch in in_slices(batches, SLICE):
            here = Rows.read(batch, scale, size)
            for search in own:
                search.see(here)
        for search in own:
            if found := [*search.results()]:
                anchors, windows, ids, scores = zip(*found)
                counts = [*map(len, ids)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(anchors, counts)), pa.array(np.repeat(windows, counts)),
                     pa.array(np.concatenate(ids)), pa.array(np.concatenate(scores))], ["anchor", "window", "id", "score"])

    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "anchor long, window long, id long, score long")
            .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most))


def _trees(anchors: Rows) -> list[AnchorTree]:
    """Trees over anchors that lie in the same directions."""
    order = np.lexsort((anchors.vectors < 0).T[::-1])
    return [AnchorTree.of(anchors.take(order[a: a + TREE])) for a in range(0, len(order), TREE)]


def hard_negatives(rows: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: float = 256, positives: int = 5, negatives: int = 3,
                   percent: tuple[int, int] = (50, 95), part: int = PART) -> DataFrame:
    """One row per anchor, positive and negative: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    ``anchors`` is a condition on ``rows``.  A component x counts as floor(scale * x).  An
    anchor's positives are the ``positives`` rows of its label with the highest scores; their
    negatives, ranked from 1, are the ``negatives`` highest rows of other labels whose score
    lies within ``percent`` of the positive's.  Ties go to the smaller id.

    Ids and labels are integers.  Rows without an id, label or vector, or with a component that
    is NULL or not finite, take no part.  Vectors of different sizes count as if zeros followed
    the shorter one.  A repeated row is a row of its own, but no row with the anchor's own id is
    its positive or negative, and a repeated anchor counts once."""
    spark = rows.sparkSession
    complete = rows.select(anchors.alias("anchor"), F.col(id_col).cast("long").alias("id"),
                           F.col(label_col).cast("long").alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    complete = complete.filter("id IS NOT NULL AND label IS NOT NULL").filter(
        F.forall("vector", lambda x: F.abs(x) < float("inf")))
    candidates = complete.select("id", "label", "vector")
    own = complete.filter("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*")
    path = run_dir(spark, "hard-negatives")
    schema = ("anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    spark.createDataFrame([], schema).write.parquet(path)
    parts = -(-own.count() // part)
    for number in range(parts):
        trees = _trees(Rows.read(own.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == number).toArrow(), scale))
        if not trees:
            continue
        everything = [Search(t, np.full((len(t.parent), 1), _ANY.min), np.full((len(t.parent), 1), _ANY.max), True, positives)
                      for t in trees]
        near = _best(candidates, [s.start() for s in everything], scale, positives).toPandas()
        table = {(a, r - 1): (i, s) for a, r, i, s in near[["anchor", "rank", "id", "score"]].itertuples(index=False)}
        windows = []
        for tree in trees:
            score = np.array([[table.get((a, w), (0, -1))[1] for w in range(positives)] for a in tree.anchors.ids.tolist()])
            low, high = -(-percent[0] * score // 100), percent[1] * score // 100
            none = low > high  # as for no positive, or one below zero
            windows.append(Search(tree, np.where(none, _ANY.max, low), np.where(none, _ANY.min, high), False, negatives))
        found = _best(candidates, [s.start() for s in windows], scale, negatives)
        known = spark.createDataFrame([(a, w, i, s) for (a, w), (i, s) in table.items()],
                                      "anchor long, window long, positive_id long, positive_score long")
        found.join(F.broadcast(known), ["anchor", "window"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)
