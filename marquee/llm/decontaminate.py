"""Benchmark decontamination: find passages of evaluation items inside documents.

1. Every document is cut into shingles of five words.  A passage can only be as similar
   as required if it shares a shingle with the item, so such a shared shingle, with its
   place in both texts, names each passage worth looking at: the window of the item's
   length that lines the two up.
2. Windows and items get 64-bit SimHash fingerprints of their words.  The fingerprint is
   cut into ``radius + 1`` blocks; two fingerprints at most ``radius`` bits apart agree in
   at least one block, so an equality join on blocks finds all of them.
3. For those pairs the exact similarity is computed: shared shingles, weighted by how
   often each occurs, against all shingles of both.

All steps are built-in Spark expressions.  Items are read in blocks of a bounded number
of shingles, each broadcast against the documents, so no document text is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import documents, keyed_rows, stored

SHINGLE = 5
BITS = 64
#: Item shingles sent to every executor at once (about 40 bytes each).
BLOCK_SHINGLES = 500_000


def words(text: Column) -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """``df`` with a new column that later expressions read many times per row.  A generator
    in the plan keeps the optimiser from copying ``value`` into each of those places."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def _shingles(column: str, size: int = SHINGLE) -> Column:
    """Hashes of all runs of ``size`` words, in order."""
    return F.transform(
        F.sequence(F.lit(0), F.size(column) - size),
        lambda i: F.xxhash64(*[F.get(F.col(column), i + k) for k in range(size)]))


def _with_simhash(df: DataFrame, column: str, name: str) -> DataFrame:
    """``df`` with the SimHash of the words in ``column``: bit ``b`` is set where most word
    hashes have it set."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate("hashes", F.lit(0), lambda total, h: total + F.getbit(h, bit).cast("int"))
        return F.when(ones * 2 > F.size("hashes"), F.call_function("shiftleft", F.lit(1).cast("long"), bit)
                      ).otherwise(F.lit(0).cast("long"))

    hashed = _computed_once(df, "hashes", F.transform(column, lambda w: F.xxhash64(w)))
    bits = F.sequence(F.lit(0), F.lit(BITS - 1))
    return hashed.withColumn(name, F.aggregate(
        bits, F.lit(0).cast("long"), lambda total, b: total.bitwiseOR(majority(b)))).drop("hashes")


def _blocks(fingerprint: str, radius: int) -> Column:
    """The ``radius + 1`` blocks of a fingerprint, each with its number."""
    edges = [BITS * k // (radius + 1) for k in range(radius + 2)]
    return F.array(*[
        F.struct(F.lit(k).alias("number"),
                 F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
        for k, (a, b) in enumerate(zip(edges, edges[1:]))])


def _similarity(left: str, right: str) -> Column:
    """Weighted Jaccard of two shingle lists: sum of smaller counts over sum of larger."""
    def count(column: str, value: Column) -> Column:
        return F.size(F.filter(F.col(column), lambda x: x == value))

    shared = F.aggregate(F.array_intersect(left, right), F.lit(0),
                         lambda total, h: total + F.least(count(left, h), count(right, h)))
    return shared / (F.size(left) + F.size(right) - shared)


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                       text_col: str = "text", item_id_col: str = "item_id",
                       item_text_col: str = "text", threshold: float = 0.8,
                       radius: int = 15, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """One row per document and item found in it: ``id_col``, ``item_id_col``,
    ``start_word`` and ``n_words`` of the most similar passage (the first of equals),
    ``distance`` of the fingerprints and ``similarity`` (``threshold`` or more).

    Letter case, punctuation and white space are ignored.  Items of fewer than five words
    are too short to tell a leak from a common phrase and match nothing, as do empty texts.
    Repeated rows of either table give one result; NULL ids are ids like any other."""
    known = _computed_once(documents(items, item_id_col, item_text_col), "words", words(F.col("text")))
    known = _with_simhash(known.filter(F.size("words") >= SHINGLE), "words", "item_print")
    known = stored(known.select(F.col("id").alias("item"), F.size("words").alias("n_words"), "item_print",
                                _shingles("words").alias("item_shingles")), "benchmark-items")
    places = known.select("n_words", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    total = known.agg(F.sum(F.size("item_shingles"))).first()[0] or 0
    n_blocks = max(1, -(-total // block_shingles))

    texts = _computed_once(documents(docs, id_col, text_col), "words", words(F.col("text")))
    shingles = texts.filter(F.size("words") >= SHINGLE).select(
        "id", "words", F.posexplode(_shingles("words")).alias("place", "shingle"))

    def aligned(block: int) -> DataFrame:
        part = places.filter(F.pmod("shingle", F.lit(n_blocks)) == block)
        start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
        return shingles.join(F.broadcast(part), "shingle").select(
            "id", start.alias("start"), "n_words", F.slice("words", start + 1, F.col("n_words")).alias("window"))

    windows = stored(reduce(DataFrame.unionAll, map(aligned, range(n_blocks))).distinct(),
                     "benchmark-windows")
    prints = _with_simhash(windows.select("n_words", "window").distinct(), "window", "print")
    prints = stored(prints.filter(F.size("window") >= SHINGLE)
                    .withColumn("shingles", _shingles("window")), "benchmark-prints")
    pairs = (
        prints.withColumn("block", F.explode(_blocks("print", radius)))
        .join(known.withColumn("block", F.explode(_blocks("item_print", radius))), ["n_words", "block"])
        .withColumn("distance", F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))))
        .filter(F.col("distance") <= radius)
        .drop("block").distinct()
        .withColumn("similarity", _similarity("shingles", "item_shingles"))
        .filter(F.col("similarity") >= threshold)
        .select("n_words", "window", "item", "distance", "similarity"))
    best = F.max_by(F.struct("start", "n_words", "distance", "similarity"),
                    F.struct("similarity", -F.col("start"))).alias("best")
    return (windows.join(pairs, ["n_words", "window"]).groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_id_col),
                    F.col("best.start").alias("start_word"), F.col("best.n_words").alias("n_words"),
                    F.col("best.distance").alias("distance"),
                    F.col("best.similarity").alias("similarity")))


def drop_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", **options) -> DataFrame:
    """``docs``, with all its columns, without documents that hold a passage of an item.
    Other texts under the same id, or without one, stay.  ``options`` are those of
    ``benchmark_passages``."""
    keyed = keyed_rows(docs, id_col, text_col)
    found = benchmark_passages(keyed, items, "key", "text", **options)
    leaked = stored(found.select("key").distinct(), "benchmark-leaked")
    return keyed.join(leaked, "key", "left_anti").select("row.*")
