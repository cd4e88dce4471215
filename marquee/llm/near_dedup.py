"""Near duplicates: documents whose sets of five-word shingles overlap by 80% or more.

1. Each document gets a MinHash signature.  Whole minima are used once, hashed together in
   bands; of each minimum only the two lowest bits are kept and packed.
2. Documents with the same shingle set become one node.  Nodes that share a band are
   candidates; the connected groups of candidates contain every true link.
3. The full shingle sets of a group meet in one task.  A search from node to node looks
   only at nodes not reached yet, estimates the similarity from the packed bits, corrected
   for chance agreement, and confirms it on the full sets.  It emits one link per node
   reached, never all pairs.
4. The links' connected components are the groups of near duplicates.

A group too large for one task is cut into parts, and every two parts meet in a task, so
no link is lost and memory stays bounded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import mixed, shingle_sets
from marquee.llm.tables import documents, in_slices, keyed_rows, stored
from marquee.operators.graph import connected_components

#: 38 bands of 5 minima miss a pair at similarity 0.8 once in three million.  The minima left
#: over fill the last packed word and serve the estimate only.
BANDS, ROWS, HASHES = 38, 5, 192
#: Most shingles, and most nodes, of candidates that meet in one task.
PART_SHINGLES, PART_NODES = 4_000_000, 20_000

_SEED = np.random.default_rng(20240301)
_TIMES = _SEED.integers(0, 2**31, (HASHES, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _SEED.integers(0, 2**32, (HASHES, 1), dtype=np.uint32)
_BAND = _SEED.integers(1, 2**63, ROWS, dtype=np.uint64) | np.uint64(1)
_BAND_NO = np.arange(1, BANDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
_PAIR_LOW = np.uint64(0x5555555555555555)


def signature(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys, and the two low bits of each minimum packed into 64-bit words."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(HASHES, 0xFFFFFFFF, np.uint32)
    for a in range(0, len(short), 4096):
        np.minimum(minima, (short[a: a + 4096] * _TIMES + _PLUS).min(axis=1), out=minima)
    keys = mixed((minima[: BANDS * ROWS].reshape(BANDS, ROWS).astype(np.uint64) * _BAND).sum(axis=1) + _BAND_NO)
    low = (minima & np.uint32(3)).astype(np.uint64).reshape(-1, 32)
    return keys, np.bitwise_or.reduce(low << np.arange(0, 64, 2, dtype=np.uint64), axis=1)


def estimated_similarity(bits: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Similarity of one packed signature to each of ``others``: the share of equal two-bit
    values, less the quarter that agrees by chance."""
    differ = bits ^ others
    differ = (differ | (differ >> np.uint64(1))) & _PAIR_LOW
    equal = 1 - np.bitwise_count(differ).sum(axis=1) / HASHES
    return (equal - 0.25) / 0.75


_SIGNED = ("id {id}, row long, t1 long, t2 long, n_shingles long, s1 long, s2 long, "
           "keys array<long>, bits binary")


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        texts = batch.column("text").to_pylist()
        n, s1, s2, keys, bits = [], [], [], [], []
        for shingles in shingle_sets(texts):
            n.append(len(shingles))
            s1.append(int(shingles.sum(dtype=np.uint64).view(np.int64)))
            s2.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
            if len(shingles):
                band, packed = signature(shingles)
                keys.append(band.view(np.int64))
                bits.append(packed.tobytes())
            else:
                keys.append(None)
                bits.append(None)
        plain = [batch.column(c) for c in ("id", "row", "t1", "t2")]
        yield pa.RecordBatch.from_arrays(
            [*plain, *(pa.array(x, pa.int64()) for x in (n, s1, s2)),
             pa.array(keys, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
            ["id", "row", "t1", "t2", "n_shingles", "s1", "s2", "keys", "bits"])


def spanning_links(sets: list[np.ndarray], bits: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links of ``percent`` similarity or more that connect whatever such links connect:
    one for each set reached, found by searching from set to set."""
    sizes = np.array([len(s) for s in sets])
    flat, starts = np.concatenate(sets), np.concatenate([[0], np.cumsum(sizes)])
    # Six standard errors below the threshold: a true link fails once in a billion.
    share = percent / 100
    agree = 0.25 + 0.75 * share
    least = share - 6 * (agree * (1 - agree) / HASHES) ** 0.5 / 0.75
    left = np.arange(len(sets))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            here = frontier.pop()
            near = estimated_similarity(bits[here], bits[left]) >= least
            near &= 100 * np.minimum(sizes[left], sizes[here]) >= percent * np.maximum(sizes[left], sizes[here])
            some = left[near]
            if not len(some):
                continue
            places = np.repeat(starts[some] - np.concatenate([[0], np.cumsum(sizes[some])[:-1]]), sizes[some])
            values = flat[places + np.arange(len(places))]
            at = np.minimum(np.searchsorted(sets[here], values), sizes[here] - 1)
            shared = np.add.reduceat((sets[here][at] == values).astype(np.int64),
                                     np.concatenate([[0], np.cumsum(sizes[some])[:-1]]))
            linked = some[100 * shared >= percent * (sizes[some] + sizes[here] - shared)]
            yield from ((int(here), int(other)) for other in linked)
            frontier.extend(linked)
            left = left[~np.isin(left, linked, assume_unique=True)]


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    percent: int = 80, part_shingles: int = PART_SHINGLES,
                    part_nodes: int = PART_NODES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_shingles`` (different five-word shingles),
    ``component_id`` (the smallest id connected with it through links, its own included)
    and ``kept`` (whether its id is that one).

    Two documents are linked if they share at least ``percent`` of all their shingles.  A
    text of one to four words is one shingle; a text without words is linked with nothing.
    Rows that repeat an id and a text get the same result.  A NULL id counts only where a
    component has no other."""
    texts = documents(docs, id_col, text_col).withColumns({
        "row": F.monotonically_increasing_id(), "t1": F.xxhash64("text"), "t2": F.xxhash64(F.lit(1), "text")})
    kind = texts.schema["id"].dataType.simpleString()
    signed = stored(texts.select("id", "row", "t1", "t2", "text").mapInArrow(_sign, _SIGNED.format(id=kind)),
                    "near-dedup-signatures")

    # One node for each different shingle set: the row with the smallest number.
    sets = stored(signed.filter("n_shingles > 0").groupBy("s1", "s2", "n_shingles")
                  .agg(F.min("row").alias("node"), F.min("id").alias("least_id"), F.count("*").alias("n")),
                  "near-dedup-sets")
    nodes = signed.join(sets.select(F.col("node").alias("row")), "row", "left_semi")
    bands = nodes.select(F.col("row").alias("node"), F.explode("keys").alias("key"))
    shared = stored(bands.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("n"))
                    .filter("n > 1").drop("n"), "near-dedup-bands")
    candidates = connected_components(bands.join(shared, "key").select("node", "hub"), "node", "hub")

    groups = stored(candidates.join(signed.select(F.col("row").alias("node"), "id", "t1", "t2", "n_shingles", "bits"),
                                    "node"), "near-dedup-candidates")
    parts = stored(groups.groupBy("component").agg(
        F.ceil(F.greatest(F.sum("n_shingles") / part_shingles, F.count("*") / part_nodes)).alias("parts")),
        "near-dedup-parts")
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    met = (groups.join(parts, "component").withColumn("part", part)
           .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
           .select("component", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second"),
                   "node", "bits", F.col("id").alias("__id"), "t1", "t2"))
    same = texts["id"].eqNullSafe(F.col("__id")) & (texts["t1"] == met["t1"]) & (texts["t2"] == met["t2"])
    full = texts.select("id", "t1", "t2", "text").join(met, same).select(
        "component", "first", "second", "node", "bits", "text")

    def links(group: pa.Table) -> pa.Table:
        node, first = np.unique(group.column("node").to_numpy(), return_index=True)  # repeated rows meet here
        group = group.select(["text", "bits"]).take(first)
        bits = np.frombuffer(b"".join(group.column("bits").to_pylist()), np.uint64).reshape(len(node), -1)
        found = [*spanning_links([*shingle_sets(group.column("text").to_pylist())], bits, percent)]
        ends = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": node[ends[:, 0]], "b": node[ends[:, 1]]})

    linked = full.groupBy("component", "first", "second").applyInArrow(links, "a long, b long")
    merged = connected_components(linked)

    named = sets.join(merged, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = stored(named.groupBy("component").agg(F.min("least_id").alias("component_id")), "near-dedup-least")
    named = stored(named.join(least, "component").select("s1", "s2", "n_shingles", "component_id"),
                   "near-dedup-components")
    component = F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id"))
    return signed.join(named, ["s1", "s2", "n_shingles"], "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.col("id").eqNullSafe(component).alias("kept"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         percent: int = 80) -> DataFrame:
    """``docs``, with all its columns, and one document of each group of near duplicates: the
    one with the smallest id.  Different texts are different documents, also under a NULL or
    repeated id; rows that repeat both id and text are one."""
    keyed = keyed_rows(docs, id_col, text_col)
    kept = near_duplicates(keyed, "key", "text", percent).filter("kept").select("key")
    return keyed.join(kept, "key", "left_semi").dropDuplicates(["key"]).select("row.*")
