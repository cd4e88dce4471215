"""Packing: documents as token sequences of one length for training, with nothing padded.

A document's tokens are cut into full sequences and a rest.  Rests meet in random groups of
a few thousand, and each group is packed on its own: the largest rest goes first, each into
the first sequence with room for it.  A tournament tree over the free room finds that
sequence in a few steps.  The room that is left is filled from the emptiest sequences, which
is the only reason to cut a rest; what remains at the end is cut into powers of two.
"""

from __future__ import annotations

import base64
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.byte_bpe import SPLIT_PATTERN, shared_encoder
from marquee.llm.tables import documents, in_slices, stored

#: Rests that are packed together, on average.  A group's tokens take 32 MB at most.
GROUP = 4096

#: Part of a document in a sequence: number of the document, first token, tokens.
Piece = tuple[int, int, int]


def first_fit_decreasing(sizes: list[int], room: int) -> list[list[int]]:
    """Bins of ``room`` that hold all ``sizes``, as lists of their numbers."""
    leaves = 1 << (len(sizes) - 1).bit_length() if sizes else 1
    free = [room] * (2 * leaves)  # of each bin, and above it the most of each pair
    bins: list[list[int]] = [[] for _ in range(leaves)]
    for number in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        at = 1
        while at < leaves:
            at = 2 * at + (free[2 * at] < sizes[number])
        bins[at - leaves].append(number)
        free[at] -= sizes[number]
        while at > 1:
            at //= 2
            free[at] = max(free[2 * at], free[2 * at + 1])
    return [b for b in bins if b]


def _take(pieces: list[Piece], tokens: int) -> list[Piece]:
    """Move ``tokens`` from the end of ``pieces``; the last one may be cut."""
    taken = []
    while tokens:
        document, start, length = pieces.pop()
        cut = min(tokens, length)
        taken.append((document, start + length - cut, cut))
        if cut < length:
            pieces.append((document, start, length - cut))
        tokens -= cut
    return taken


def sequences(sizes: list[int], room: int) -> list[list[Piece]]:
    """Sequences that hold all documents of ``sizes`` tokens, each of ``room`` tokens or, for the
    last few, a smaller power of two."""
    filled = lambda pieces: sum(length for _, _, length in pieces)
    packed = deque(sorted(([(number, 0, sizes[number]) for number in b] for b in first_fit_decreasing(sizes, room)),
                          key=filled, reverse=True))
    done: list[list[Piece]] = [[]]
    while packed:
        done.append(packed.popleft())
        while packed and (gap := room - filled(done[-1])):
            done[-1] += _take(packed[-1], min(gap, filled(packed[-1])))
            if not packed[-1]:
                packed.pop()
    last = done.pop()
    left = filled(last)
    return done[1:] + [_take(last, 1 << bit) for bit in reversed(range(left.bit_length())) if left >> bit & 1]


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: bytes, pattern: str) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("packing", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def _token_ids(text: str, vocabulary: bytes, pattern: str) -> np.ndarray:
    try:
        return _tokenizer(vocabulary, pattern).encode_to_numpy(text, disallowed_special=())
    except ValueError:  # its pattern matcher gives up on a million white-space characters in a row
        return np.frombuffer(shared_encoder(vocabulary, pattern).encode([text])[0], "<u4")


def pack(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text", room: int = 2048,
         end_id: int = 1, pattern: str = SPLIT_PATTERN, group: int = GROUP) -> DataFrame:
    """One row per piece of a document: ``id_col``, ``start`` (the document's tokens before it),
    ``length``, ``doc_tokens`` (of the whole document), ``sequence_id``, ``offset`` (its place
    there, without gaps from 0) and ``tokens``, little-endian unsigned 32-bit integers.

    ``vocabulary`` holds a base64 byte string and its rank on each line; ``end_id`` ends every
    document, so an empty or NULL text has one token.  Each row of ``docs`` is packed once,
    whatever its id.  Sequences hold ``room`` tokens, a power of two; at most one for each
    smaller power of two has less in a group."""
    texts = documents(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        small = np.uint16 if _tokenizer(sent.value, pattern).max_token_value <= 0xFFFF >= end_id else np.uint32
        for batch in in_slices(batches):
            owner, start, size, tokens = [], [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(_token_ids(text, sent.value, pattern), end_id).astype(small)
                for at in range(0, len(ids), room):
                    owner.append(row)
                    start.append(at)
                    size.append(len(ids))
                    tokens.append(ids[at: at + room].tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(owner, pa.int64())), pa.array(start, pa.int64()),
                 pa.array(size, pa.int64()), pa.array(tokens, pa.binary())], ["id", "start", "doc_tokens", "tokens"])

    # Stored, so that the numbers given to pieces hold when a lost task is repeated.
    pieces = stored(texts.mapInArrow(cut, f"id {kind}, start long, doc_tokens long, tokens binary")
                    .withColumn("length", F.least(F.lit(room), F.col("doc_tokens") - F.col("start")))
                    .withColumn("place", F.monotonically_increasing_id()), "packing-pieces")
    rests = pieces.filter(F.col("length") < room)
    groups = -(-rests.count() // group)

    def widened(tokens: pa.Array, length: pa.Array) -> list[np.ndarray]:
        return [np.frombuffer(t, f"<u{len(t) // n}").astype("<u4") for t, n in zip(tokens.to_pylist(), length.to_pylist())]

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            wide = pa.array([t.tobytes() for t in widened(batch.column("tokens"), batch.column("length"))], pa.binary())
            yield batch.set_column(batch.schema.get_field_index("tokens"), "tokens", wide)

    def packed(table: pa.Table) -> pa.Table:
        first = (1 << 62) + (table.column("group")[0].as_py() << 32)  # beyond all places
        tokens = widened(table.column("tokens"), table.column("length"))
        rows = [(document, start, length, first + number, offset)
                for number, sequence in enumerate(sequences([*map(len, tokens)], room))
                for (document, start, length), offset in zip(sequence, np.cumsum([0] + [p[2] for p in sequence]).tolist())]
        document, start, length, sequence, offset = (np.array(column, np.int64) for column in zip(*rows))
        of = table.select(["id", "start", "doc_tokens"]).take(pa.array(document))
        return pa.table({
            "id": of.column("id"), "start": pa.array(of.column("start").to_numpy() + start), "length": pa.array(length),
            "doc_tokens": of.column("doc_tokens"), "sequence_id": pa.array(sequence), "offset": pa.array(offset),
            "tokens": pa.array([tokens[d][a: a + n].tobytes() for d, a, n, *_ in rows], pa.binary())})

    schema = f"id {kind}, start long, length long, doc_tokens long, sequence_id long, offset long, tokens binary"
    full = pieces.filter(F.col("length") == room).select(
        "id", "start", "length", "doc_tokens", F.col("place").alias("sequence_id"), F.lit(0).cast("long").alias("offset"), "tokens")
    found = full.mapInArrow(whole, schema).unionByName(
        rests.withColumn("group", F.pmod(F.xxhash64("place"), F.lit(max(1, groups)))).groupBy("group").applyInArrow(packed, schema))
    return found.withColumnRenamed("id", id_col)
