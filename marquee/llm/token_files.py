"""Token files: texts as token ids in a compact binary form that numpy reads back fast.

Ids are replaced by their rank in the corpus, most frequent first, so that common tokens
have small numbers.  Each number takes one to four whole bytes.  Its length stands apart
from it, two bits each, four to a control byte; a table with one entry per control byte
tells a reader where four numbers lie, so it decodes them without looking at any bit.

A token file folder holds two Parquet tables: ``ranks`` (rank, token) and ``shards``, whose
rows hold whole documents in ascending id order: part and first (their place in the
order), ids, n_tokens (per document), control and data.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.tables import documents, in_slices, stored
from marquee.session import run_dir

#: Tokens in one row of the shards table, unless a single document has more.
SHARD_TOKENS = 1 << 18
#: Control bytes decoded at once, and pieces of text remembered per task.
DECODE_BLOCK, MEMORY = 1 << 16, 1_000_000
#: Pieces that the tokenizer gets as one text, as a call costs more than a short piece.
TOGETHER = 64

_CODES = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3
#: Bytes that the four numbers of each control byte take together.
TOTAL = (_CODES + 1).sum(axis=1)
_STARTS = np.cumsum(_CODES + 1, axis=1) - _CODES - 1
#: For each control byte, where each of the 16 bytes of four 32-bit numbers comes from,
#: counted from the first data byte; 16 stands for a zero byte.
SOURCE = np.where(np.arange(4) <= _CODES[:, :, None], _STARTS[:, :, None] + np.arange(4), 16).reshape(256, 16)


def pack(numbers: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    numbers = np.ascontiguousarray(numbers, "<u4")
    codes = (numbers > 0xFF).astype(np.uint8) + (numbers > 0xFFFF) + (numbers > 0xFFFFFF)
    data = numbers.view(np.uint8).reshape(-1, 4)[np.arange(4) <= codes[:, None]]
    codes = np.pad(codes, (0, -len(codes) % 4)).reshape(-1, 4)
    control = (codes << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), data.tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers."""
    control = np.frombuffer(control, np.uint8)
    source = np.frombuffer(data + bytes(16), np.uint8)
    parts, at = [np.zeros(0, "<u4")], 0
    for a in range(0, len(control), DECODE_BLOCK):
        block = control[a: a + DECODE_BLOCK]
        starts = at + np.cumsum(TOTAL[block]) - TOTAL[block]
        take = SOURCE[block]
        found = source[np.minimum(starts[:, None] + take, len(source) - 1)]
        found[take == 16] = 0
        parts.append(found.reshape(-1).view("<u4"))
        at = starts[-1] + TOTAL[block[-1]]
    return np.concatenate(parts)[:count]


@lru_cache(maxsize=1)
def _tokenizer(content: str) -> tuple[Callable, bool, dict[str, bytes]]:
    """The tokenizer, whether it ignores letter case, and the ids of pieces met before, which
    serve later tasks of a worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    encode = Tokenizer.from_str(content).encode_batch_fast
    small, large = (found.ids for found in encode([ascii_lowercase, ascii_uppercase], add_special_tokens=False))
    return encode, small == large, {}


def _piece_ids(encode: Callable, pieces: Iterable[str]) -> Iterator[tuple[str, bytes]]:
    """The ids of each piece.  Pieces without a zero are encoded together, parted by zeros."""
    def ids_of(texts: list[str]) -> list[np.ndarray]:
        return [np.array(found.ids, "<u4") for found in encode(texts, add_special_tokens=False)]
    apart, rest = [p for p in pieces if "0" in p], [p for p in pieces if "0" not in p]
    yield from zip(apart, (ids.tobytes() for ids in ids_of(apart)))
    (zero,) = ids_of(["0"])[0]
    texts = [" 0 ".join([*rest[a: a + TOGETHER], ""]) for a in range(0, len(rest), TOGETHER)]
    ids = np.concatenate([np.zeros(0, "<u4"), *ids_of(texts)])
    data, start = ids.tobytes(), 0
    for piece, end in zip(rest, (4 * np.flatnonzero(ids == zero)).tolist(), strict=True):
        yield piece, data[start:end]
        start = end + 4


def _tokenised(texts: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Ids of each text, in the order of ``texts``, with their place in that order."""
    sent = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, uncased, known = _tokenizer(sent.value)
        end, place = np.array([end_id], "<u4").tobytes(), 0
        for batch in in_slices(batches):
            # White space parts tokens, so each piece between spaces has its own ids.
            cut = [(text.lower() if uncased and text.isascii() else text).replace("\n", " ").split(" ")
                   for text in batch.column("text").to_pylist()]
            if len(known) > MEMORY:
                known.clear()
            new = {*chain.from_iterable(cut)}.difference(known)
            # A comma or full stop after a letter is a token of its own.
            marked = {p for p in new if p[-1:] in (".", ",") and p[-2:-1].isascii() and p[:-1].isalpha()}
            known.update(_piece_ids(encode, [*(new - marked | {
                part for p in marked for part in (p[:-1], p[-1]) if part not in known})]))
            known.update((p, known[p[:-1]] + known[p[-1]]) for p in marked)
            ids = [b"".join(map(known.__getitem__, pieces)) + end for pieces in cut]
            yield pa.RecordBatch.from_arrays(
                [batch.column("part"), pa.array(range(place, place + len(ids)), pa.int64()),
                 batch.column("id"), pa.array(ids, pa.binary())], ["part", "place", "id", "tokens"])
            place += len(ids)

    kind = texts.schema["id"].dataType.simpleString()
    return texts.withColumn("part", F.spark_partition_id()).mapInArrow(
        run, f"part int, place long, id {kind}, tokens binary")


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(0, np.int64)
    for batch in in_slices(batches):
        new = np.bincount(np.frombuffer(b"".join(batch.column("tokens").to_pylist()), "<u4"), minlength=len(total))
        new[: len(total)] += total
        total = new
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["token", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1) -> None:
    """Write ``docs`` to a new token file folder at ``path``, in ascending id order.

    ``tokenizer`` is the JSON of a tokenizer whose tokens never span white space, nor a letter
    and the comma or full stop after it, and which has a token for a zero.  Special tokens are
    added to no text; ``end_id`` ends every document, empty ones too.  Rows with
    a NULL id come first; rows that repeat an id are ordered by their text."""
    spark = docs.sparkSession
    texts = documents(docs, id_col, text_col)
    ordered = texts.repartitionByRange("id", F.xxhash64("text")).sortWithinPartitions("id", "text")
    tokens = stored(_tokenised(ordered, tokenizer, end_id), "token-files-ids")
    counts = tokens.select("tokens").mapInArrow(_counts, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    ranked = counts.orderBy(F.desc("n"), "token").select("token").toPandas()["token"]  # the vocabulary at most
    spark.createDataFrame([(i, int(t)) for i, t in enumerate(ranked)], "rank long, token long").coalesce(1) \
        .write.parquet(f"{path}/ranks")
    rank = np.zeros(max(ranked, default=0) + 1, "<u4")
    rank[ranked] = np.arange(len(ranked))
    sent = spark.sparkContext.broadcast(rank)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, place = batch.column("part").to_numpy(), batch.column("place").to_numpy()
            ids = batch.column("tokens").to_pylist()
            sizes = np.array([len(x) // 4 for x in ids])
            block = np.cumsum(sizes) // SHARD_TOKENS
            new = (np.diff(part) != 0) | (np.diff(place) != 1) | (np.diff(block) != 0)
            cuts = [0, *(np.flatnonzero(new) + 1), len(ids)]
            for a, b in zip(cuts, cuts[1:]):
                control, data = pack(sent.value[np.frombuffer(b"".join(ids[a:b]), "<u4")])
                docs_in = batch.column("id").slice(a, b - a)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part").slice(a, 1), batch.column("place").slice(a, 1),
                     pa.ListArray.from_arrays([0, b - a], docs_in), pa.array([sizes[a:b]], pa.list_(pa.int64())),
                     pa.array([sizes[a:b].sum()], pa.int64()), pa.array([control]), pa.array([data])],
                    ["part", "first", "ids", "n_tokens", "total", "control", "data"])

    kind = texts.schema["id"].dataType.simpleString()
    tokens.mapInArrow(shards, f"part int, first long, ids array<{kind}>, n_tokens array<long>, total long, "
                              "control binary, data binary").write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document of a token file folder: ``id_col``, ``start`` (ids of all
    documents before it), ``n_tokens``, ``ids_crc32`` (of its ids as little-endian unsigned
    32-bit integers) and ``tokens``, those integers."""
    ranks = spark.read.parquet(f"{path}/ranks").toPandas().sort_values("rank")
    sent = spark.sparkContext.broadcast(ranks["token"].to_numpy().astype("<u4"))
    shards = spark.read.parquet(f"{path}/shards")
    before = Window.orderBy("part", "first").rowsBetween(Window.unboundedPreceding, -1)
    starts = shards.select("part", "first", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sizes = np.array(batch.column("n_tokens")[row].as_py(), np.int64)
                total = int(sizes.sum())
                numbers = unpack(batch.column("control")[row].as_py(), batch.column("data")[row].as_py(), total)
                ids = sent.value[numbers].tobytes()
                ends = np.cumsum(sizes)
                own = [ids[4 * (b - n): 4 * b] for b, n in zip(ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("ids")[row].values, pa.array(batch.column("start")[row].as_py() + ends - sizes),
                     pa.array(sizes), pa.array([zlib.crc32(x) for x in own], pa.int64()), pa.array(own, pa.binary())],
                    [id_col, "start", "n_tokens", "ids_crc32", "tokens"])

    kind = shards.schema["ids"].dataType.elementType.simpleString()
    return shards.join(starts, ["part", "first"]).mapInArrow(
        run, f"`{id_col}` {kind}, start long, n_tokens long, ids_crc32 long, tokens binary")


def through_token_files(docs: DataFrame, tokenizer: str, id_col: str = "doc_id",
                        text_col: str = "text", end_id: int = 1) -> DataFrame:
    """Write ``docs`` to a new folder in the shared folder and read it back."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer, id_col, text_col, end_id)
    return read_token_files(docs.sparkSession, path, id_col)
