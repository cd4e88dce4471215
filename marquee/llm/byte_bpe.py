"""Byte-level BPE: texts to token ids and back, from a file of ranked byte strings.

A text is cut into pieces by the vocabulary's split pattern.  The different new pieces of a
block of documents are encoded together: an inverted index holds, for every pair that may
merge, the places where it stands in any piece.  Merges are replayed from the lowest rank
up, each at all of its places, and touch only the neighbours of a merged pair.  Whatever a
worker has encoded before, in this task or an earlier one, is looked up.

The vocabulary (about a megabyte, fixed by its file) is the only thing sent to executors.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from marquee.llm.tables import documents, in_slices

#: The published split pattern of the vocabularies this reads.
SPLIT_PATTERN = (r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
#: Documents whose new pieces are encoded together, and stretches of text that a worker remembers.
TOGETHER, MEMORY = 2000, 600_000
_WITHIN_SPACE, _AFTER_WORD = re.compile(r"\s (?:\s|$)").search, re.compile(r"(?<=\S)(?= )").split


class Vocabulary:
    """Byte strings by rank, and the rank of each two joined."""

    def __init__(self, lines: bytes) -> None:
        self.rank = {base64.b64decode(token): int(rank)
                     for token, rank in (line.split() for line in lines.splitlines() if line)}
        self.size = max(self.rank.values()) + 1
        self.spelling = np.empty(self.size, object)
        for token, rank in self.rank.items():
            self.spelling[rank] = token
        self.byte = np.array([self.rank[bytes([b])] for b in range(256)])
        pairs = sorted((left * self.size + right, rank) for token, rank in self.rank.items() for cut in range(1, len(token))
                       if (left := self.rank.get(token[:cut])) is not None and (right := self.rank.get(token[cut:])) is not None)
        self._pair, self._joined = np.array([*pairs, (self.size * (self.size + 1), -1)]).T.copy()

    def joined(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each two tokens joined, or -1 if they never merge; ``size`` stands for no token."""
        pair = np.where(right < self.size, left * self.size + right, -1)
        found = np.searchsorted(self._pair, pair)
        return np.where(self._pair[found] == pair, self._joined[found], -1)


def replay_merges(pieces: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all pieces, one after another, and where those of each piece end.  No piece
    is empty."""
    if not pieces:
        return np.zeros(0, "<u4"), np.zeros(0, np.int64)
    data = np.frombuffer(b"".join(pieces), np.uint8)
    none, ends = len(data), np.cumsum([len(piece) for piece in pieces])
    token = np.append(vocabulary.byte[data], vocabulary.size)
    after, before = np.arange(1, none + 2), np.arange(-1, none)  # places of the neighbours
    after[ends - 1] = after[none] = before[ends] = before[0] = none
    joined = vocabulary.joined(token, token[after])  # each place's token with the next one
    order = np.argsort(joined, kind="stable")
    ranks, first = np.unique(joined[order], return_index=True)
    places = defaultdict(list, zip(ranks.tolist(), map(np.ndarray.tolist, np.split(order, first[1:]))))
    places.pop(-1, None)
    waiting, unordered = sorted(places), set()
    while waiting:
        rank = heapq.heappop(waiting)
        at = np.array(places.pop(rank))
        at = np.unique(at[joined[at] == rank])  # other merges took a neighbour of the rest
        right = after[at]
        if (chained := right[:-1] == at[1:]).any():  # of overlapping pairs every other one merges
            index = np.arange(len(at))
            start = np.maximum.accumulate(np.where(np.append(False, chained), 0, index))
            at, right = at[(index - start) % 2 == 0], right[(index - start) % 2 == 0]
        token[at], token[right], joined[right] = rank, vocabulary.size, -1
        after[at] = beyond = after[right]
        before[beyond] = at
        touched = np.concatenate([at, before[at]])
        joined[touched] = new = vocabulary.joined(token[touched], token[after[touched]])
        for place, higher in zip(touched.tolist(), new.tolist()):
            if higher > rank:
                if higher not in places:
                    heapq.heappush(waiting, higher)
                places[higher].append(place)
            elif higher >= 0:
                unordered.add(int(np.searchsorted(ends, place, "right")))
    left = token[:-1] < vocabulary.size
    ids, stops = token[:-1][left].astype("<u4"), np.cumsum(left)[ends - 1]
    if unordered:
        apart = np.split(ids, stops[:-1])
        for number in unordered:
            apart[number] = _merged_alone(pieces[number], vocabulary)
        ids, stops = np.concatenate(apart), np.cumsum([*map(len, apart)])
    return ids, stops


def _merged_alone(piece: bytes, vocabulary: Vocabulary) -> np.ndarray:
    """Token ids of one piece in which a merge enables one of a lower rank, which no trained
    vocabulary does: the lowest rank of all neighbours merges, over and over."""
    tokens = [piece[i: i + 1] for i in range(len(piece))]
    while len(tokens) > 1:
        rank, at = min((vocabulary.rank.get(a + b, vocabulary.size), i) for i, (a, b) in enumerate(zip(tokens, tokens[1:])))
        if rank == vocabulary.size:
            break
        tokens[at: at + 2] = [tokens[at] + tokens[at + 1]]
    return np.array([vocabulary.rank[token] for token in tokens], "<u4")


class Encoder:
    """Encodes and decodes texts; remembers stretches of text between spaces."""

    def __init__(self, lines: bytes, pattern: str) -> None:
        self.vocabulary = Vocabulary(lines)
        self._split = regex.compile(pattern).findall
        self._known: dict[str, bytes] = {"": b""}

    def _learn(self, new: list[str]) -> None:
        cut = [*map(self._split, new)]
        ids, stops = replay_merges([piece.encode() for pieces in cut for piece in pieces], self.vocabulary)
        data, start = ids.tobytes(), 0
        for stretch, stop in zip(new, (4 * stops[np.cumsum([*map(len, cut)]) - 1]).tolist() if new else ()):
            self._known[stretch] = data[start:stop]
            start = stop

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        if len(self._known) > MEMORY:
            self._known = {"": b""}
        cut = [stretches(text) for text in texts]
        self._learn([*{*chain.from_iterable(cut)}.difference(self._known)])
        return [b"".join(map(self._known.__getitem__, row)) for row in cut]

    def decode(self, ids: bytes) -> bytes:
        return b"".join(self.vocabulary.spelling[np.frombuffer(ids, "<u4")].tolist())


def stretches(text: str) -> list[str]:
    """``text`` cut before spaces, where no piece of the split pattern goes on: a piece holds a
    space at its start only, unless it is white space all through.  A space within white
    space is no place to cut."""
    if "\0" in text or _WITHIN_SPACE(text):
        return _AFTER_WORD(text)
    return text.replace(" ", "\0 ").split("\0")


@lru_cache(maxsize=1)
def shared_encoder(lines: bytes, pattern: str) -> Encoder:
    """One encoder for all tasks of a worker, as each learns most of its pieces early."""
    return Encoder(lines, pattern)


def encode(docs: DataFrame, vocabulary: bytes, id_col: str = "doc_id", text_col: str = "text",
           pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_tokens`` and ``ids``, the token ids as
    little-endian unsigned 32-bit integers; with ``decoded`` also the bytes those ids decode
    to, in the same pass.

    ``vocabulary`` is the content of a file with a base64 byte string and its rank on each
    line; every single byte needs a rank.  ``pattern`` matches a space at the start of a piece
    only, unless the piece is white space all through.  Special tokens in a text are ordinary
    text.  An empty text has no ids."""
    texts = documents(docs, id_col, text_col)
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value, pattern)
        for batch in in_slices(batches, TOGETHER):
            ids = encoder.encode(batch.column("text").to_pylist())
            columns = [batch.column("id"), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array(map(encoder.decode, ids), pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "ids", "decoded"][: len(columns)])

    kind = texts.schema["id"].dataType.simpleString()
    rows = texts.mapInArrow(run, f"id {kind}, n_tokens long, ids binary" + ", decoded binary" * decoded)
    return rows.withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, vocabulary: bytes) -> DataFrame:
    """``encoded`` with one more column, ``decoded``: the bytes its ``ids`` stand for."""
    sent = encoded.sparkSession.sparkContext.broadcast(vocabulary)
    schema = StructType([*encoded.schema.fields, StructField("decoded", BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(sent.value, SPLIT_PATTERN)
        for batch in in_slices(batches, TOGETHER):
            texts = pa.array(map(encoder.decode, batch.column("ids").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], schema.names)

    return encoded.mapInArrow(run, schema)
