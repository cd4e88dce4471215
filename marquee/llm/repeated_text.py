"""Repeated passages: remove every byte covered by a 100-byte string that starts earlier.

Equal strings have to meet to be compared, but not every position can be shuffled.  Each
100-byte window is filed under one of its 40-byte parts, that with the smallest hash, so
equal windows choose the same part at the same place, and neighbouring windows mostly
share one.  Three steps follow:

1. The hashes of the chosen parts are shuffled to find those that occur more than once.
2. Only windows filed under such a part are shuffled, as the stretch of text they cover,
   and sorted like suffixes in a suffix array: a multikey quicksort to a shallow depth,
   then blind tries for the groups that still agree.  Windows come in document order and
   all sorting is stable, so the first of equal windows is the earliest.
3. The others cover the bytes that are removed from their documents.

Within a task, windows that repeat an earlier one of the same task are settled before the
shuffle, so a passage that a third of all documents share costs one copy per task.  Parts
that very many documents share have their remaining windows spread by their own hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.shingles import blocks, mixed, running_hash
from marquee.llm.tables import documents, stored

#: Bytes of a window, and of the part it is filed under.
WINDOW, PART = 100, 40
_PLACES = WINDOW - PART + 1
#: Text per group of parts, in bytes, which bounds the memory of a task.
GROUP_BYTES = 4 << 20
#: At most this many parts are shared widely enough to have their windows spread.
MAX_WIDE = 10_000
#: Windows sorted at once.
SORT_WINDOWS = 1 << 19

_STRETCH = np.dtype([("part", "<u8"), ("doc", "<i8"), ("start", "<i8"), ("windows", "<i8"), ("ahead", "<i8")])


def _filed(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For blocks of texts: their bytes, a ``_STRETCH`` of windows for each chosen part, with
    ``doc`` the text's index, and the place of each stretch in the bytes."""
    for first, run in blocks(texts):
        data = np.frombuffer(b" ".join(run) + b" ", np.uint8)
        if len(data) <= WINDOW:
            continue
        ends = np.cumsum([len(x) + 1 for x in run])
        sums, scale = running_hash(data)
        parts = mixed((sums[PART:] - sums[:-PART]) * scale[: len(data) - PART + 1])
        # The place in the low bits makes the first of equal hashes the smallest.
        least = (parts & ~np.uint64(0x7FFFFFFF)) | np.arange(len(parts), dtype=np.uint64)
        width = 1
        while width * 2 <= _PLACES:
            least, width = np.minimum(least[:-width], least[width:]), width * 2
        if width < _PLACES:
            least = np.minimum(least[: len(least) - (_PLACES - width)], least[_PLACES - width:])
        chosen = (least & np.uint64(0x7FFFFFFF)).astype(np.int64)
        begins = ends - [len(x) + 1 for x in run]
        doc = np.repeat(np.arange(len(run)), ends - begins)[: len(chosen)]
        inside = np.arange(len(chosen)) + WINDOW < ends[doc]
        new = np.flatnonzero(inside & np.concatenate([[True], (np.diff(chosen) != 0) | (np.diff(doc) != 0)]))
        if not len(new):
            continue
        stretch = np.zeros(len(new), _STRETCH)
        stretch["part"], stretch["doc"] = parts[chosen[new]], doc[new] + first
        stretch["start"], stretch["ahead"] = new - begins[doc[new]], chosen[new] - new
        stretch["windows"] = np.add.reduceat(inside.astype(np.int64), new)
        yield data, stretch, new


def _later(data: np.ndarray, at: np.ndarray, key: np.ndarray) -> np.ndarray:
    """Which windows, starting at ``at`` in ``data``, repeat an earlier one with the same
    ``key``.  Windows with the same key are given in document order."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    wide = np.lib.stride_tricks.sliding_window_view(padded, 8)

    def character(windows: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        """Eight bytes of each window from ``depth`` on, as one number that sorts like them."""
        depth = np.minimum(depth, WINDOW - 8)
        return wide[at[windows] + depth].view(">u8")[:, 0].astype(np.uint64)

    def parted(windows: np.ndarray, group: np.ndarray, by: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort each group by a character; the new groups of two or more, numbered in order.
        Groups that agree, as most do, are left as they stand."""
        change = by[1:] != by[:-1]
        uneven = np.zeros(group[-1] + 1, bool)
        uneven[group[1:][change & (group[1:] == group[:-1])]] = True
        some = np.flatnonzero(uneven[group])
        order = some[np.lexsort((by[some], group[some]))]
        windows[some], by[some] = windows[order], by[order]
        new = np.concatenate([[True], (np.diff(group) != 0) | (by[1:] != by[:-1])])
        number = np.cumsum(new) - 1
        alike = np.bincount(number)[number] > 1
        return windows[alike], number[alike]

    later = np.zeros(len(at), bool)
    if not len(at):
        return later
    windows = np.argsort(key, kind="stable")
    group = np.cumsum(np.concatenate([[0], key[windows][1:] != key[windows][:-1]]))
    alike = np.bincount(group)[group] > 1
    windows, group = windows[alike], group[alike]
    for depth in (0, 8):  # multikey quicksort, to a depth of two characters
        if len(windows):
            windows, group = parted(windows, group, character(windows, depth))
    while len(windows):  # blind tries: skip what a group has in common, branch where it first differs
        first = np.concatenate([[True], np.diff(group) != 0])
        heads = np.flatnonzero(first)
        number = np.cumsum(first) - 1
        leader = windows[heads][number]
        branch = np.full(len(heads), WINDOW)
        for depth in range(WINDOW - 8, 15, -8):
            differs = character(windows, depth) != character(leader, depth)
            branch[number[differs]] = depth
        differs = character(windows, 16) != character(leader, 16)
        branch[number[differs]] = 16
        leaf = branch[number] == WINDOW
        later[windows[leaf & ~first]] = True
        windows, depth, number = windows[~leaf], branch[number][~leaf], number[~leaf]
        if len(windows):
            windows, group = parted(windows, number, character(windows, depth))
    return later


def _settled(data: np.ndarray, stretch: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all windows of stretches at ``at`` in ``data``: the stretch each belongs to, its
    number in it, and whether it repeats an earlier window."""
    order = np.lexsort((stretch["start"], stretch["doc"], stretch["part"]))
    size = stretch["windows"][order]
    owner, number, later = [], [], []
    cuts = np.flatnonzero(np.diff(stretch["part"][order])) + 1  # only stretches of one part can meet
    total = np.concatenate([[0], np.cumsum(size)])
    a = 0
    while a < len(order):
        after = cuts[(cuts > a) & (total[np.minimum(cuts, len(order))] <= total[a] + SORT_WINDOWS)]
        rest = total[-1] <= total[a] + SORT_WINDOWS
        b = len(order) if rest or not (cuts > a).any() else after[-1] if len(after) else cuts[cuts > a][0]
        own = np.repeat(order[a:b], size[a:b])
        step = np.arange(len(own)) - np.repeat(total[a:b] - total[a], size[a:b])
        key = stretch["part"][own] + mixed((stretch["ahead"][own] - step).astype(np.uint64) + np.uint64(1))
        owner.append(own)
        number.append(step)
        later.append(_later(data, at[own] + step, key))
        a = b
    empty = np.zeros(0, np.int64)
    return tuple(np.concatenate([empty.astype(kind), *x]) for x, kind in ((owner, int), (number, int), (later, bool)))


def _covered(doc: np.ndarray, start: np.ndarray) -> dict[str, np.ndarray]:
    """Merged spans of bytes that windows cover, by document."""
    order = np.lexsort((start, doc))
    doc, start = doc[order], start[order]
    new = np.flatnonzero(np.concatenate([[True], (np.diff(doc) != 0) | (np.diff(start) > WINDOW)])[: len(doc)])
    last = np.append(new[1:], len(doc))[: len(new)] - 1
    return {"doc": doc[new], "first": start[new], "last": start[last] + WINDOW}


_PARTS = "slot long, settled boolean, part binary, doc binary, n binary"
_MET = "part long, doc long, wide boolean"
_STRETCHES = "slot long, stretch binary, bytes binary, doc long, first long, last long"
_SPANS = "doc long, first long, last long"


def _parts(batches: Iterator[pa.RecordBatch], slots: int) -> Iterator[pa.RecordBatch]:
    """The chosen parts of each batch, packed by slot.  Of a part that several documents of
    the batch share, one row asks for others; the rest are known to be repeated."""
    for batch in batches:
        found = [stretch[["part", "doc"]] for _, stretch, _ in _filed(batch.column("text").to_pylist())]
        if not found:
            continue
        found = np.concatenate(found)
        part, doc = found["part"], batch.column("doc").to_numpy()[found["doc"]]
        order = np.lexsort((doc, part))
        part, doc = part[order], doc[order]
        first = np.concatenate([[True], part[1:] != part[:-1]])
        n = np.diff(np.append(np.flatnonzero(first), len(part)))
        other = ~first & np.concatenate([[True], (part[1:] != part[:-1]) | (doc[1:] != doc[:-1])])
        rows = []
        for settled, part, doc, n in ((False, part[first], doc[first], n), (True, part[other], doc[other], None)):
            slot = part % np.uint64(slots) if not settled else mixed(doc.astype(np.uint64)) % np.uint64(slots)
            order = np.argsort(slot, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1):
                if len(own):
                    rows.append({"slot": int(slot[own[0]]), "settled": settled, "part": part[own].tobytes(),
                                 "doc": doc[own].tobytes(), "n": n[own].tobytes() if n is not None else b""})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("slot", pa.int64()), ("settled", pa.bool_()), (
            "part", pa.binary()), ("doc", pa.binary()), ("n", pa.binary())]))


def _joined(table: pa.Table, column: str, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(x.as_py() for x in table.column(column)), kind)


def _repeated_parts(table: pa.Table, wide: int) -> pa.Table:
    """Which parts of a slot occur more than once, with their documents."""
    settled = table.filter(table.column("settled"))
    table = table.filter(pc.invert(table.column("settled")))
    part, doc, n = _joined(table, "part", "<u8"), _joined(table, "doc", "<i8"), _joined(table, "n", "<i8")
    _, group = np.unique(part, return_inverse=True)
    total = np.bincount(group, n, minlength=1)[group] if len(part) else np.zeros(0)
    met = total > 1
    return pa.table({
        "part": np.concatenate([part[met].view(np.int64), _joined(settled, "part", "<i8")]),
        "doc": np.concatenate([doc[met], _joined(settled, "doc", "<i8")]),
        "wide": np.concatenate([total[met] >= wide, np.zeros(sum(map(len, settled.column("doc").to_pylist())) // 8, bool)])})


def _remaining(stretch: np.ndarray, at: np.ndarray, own: np.ndarray, step: np.ndarray,
               spread: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Some windows of stretches as stretches of their own: one for each run of neighbours,
    or one for each window where ``spread``."""
    order = np.lexsort((step, own))
    own, step = own[order], step[order]
    apart = (np.diff(own) != 0) | (np.diff(step) != 1) | spread[own[1:]]
    new = np.flatnonzero(np.concatenate([[True], apart])[: len(own)])
    left = stretch[own[new]]
    left["start"] += step[new]
    left["ahead"] -= step[new]
    left["windows"] = np.diff(np.append(new, len(own)))
    return left, at[own[new]] + step[new]


def _stretches(batches: Iterator[pa.RecordBatch], slots: int, wide: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The stretches filed under repeated parts, packed by slot, without the windows that
    repeat one of the same block; those come as spans."""
    for batch in batches:
        texts, docs, parts = (batch.column(c) for c in ("text", "doc", "parts"))
        docs = docs.to_numpy()
        known = np.concatenate([mixed(p.values.to_numpy().view(np.uint64) + np.uint64(i)) for i, p in enumerate(parts)])
        for data, stretch, at in _filed(texts.to_pylist()):
            mine = np.isin(mixed(stretch["part"] + stretch["doc"].astype(np.uint64)), known)
            stretch, at = stretch[mine], at[mine]
            stretch["doc"] = docs[stretch["doc"]]
            _, group, n = np.unique(stretch["part"], return_inverse=True, return_counts=True)
            spread = np.isin(stretch["part"], wide)
            here = (n[group] > 1) | spread
            left, where = stretch[~here], at[~here]
            if here.any():
                stretch, at, spread = stretch[here], at[here], spread[here]
                own, step, later = _settled(data, stretch, at)
                spans = _covered(stretch["doc"][own[later]], stretch["start"][own[later]] + step[later])
                if len(spans["doc"]):
                    yield _rows(spans, slots)
                some, place = _remaining(stretch, at, own[~later], step[~later], spread)
                if spread.any():  # filed under the whole window instead
                    sums, scale = running_hash(data)
                    alone = np.isin(some["part"], wide)
                    whole = sums[place[alone] + WINDOW] - sums[place[alone]]
                    some["part"][alone] = mixed(whole * scale[place[alone]])
                left, where = np.concatenate([left, some]), np.concatenate([where, place])
            slot = left["part"] % np.uint64(slots)
            order = np.argsort(slot, kind="stable")
            groups = [g for g in np.split(order, np.flatnonzero(np.diff(slot[order])) + 1) if len(g)]
            raw = data.tobytes()
            if groups:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(slot[g[0]]) for g in groups]), pa.array([left[g].tobytes() for g in groups]),
                     pa.array([b"".join(raw[a: a + n] for a, n in zip(where[g].tolist(), (left["windows"][g] + WINDOW - 1).tolist()))
                               for g in groups]), *[pa.nulls(len(groups), pa.int64())] * 3],
                    ["slot", "stretch", "bytes", "doc", "first", "last"])


def _rows(spans: dict[str, np.ndarray], slots: int) -> pa.RecordBatch:
    """Spans as rows beside the stretches, dealt evenly to the slots."""
    n = len(spans["doc"])
    return pa.RecordBatch.from_arrays(
        [pa.array((mixed(spans["doc"].astype(np.uint64)) % np.uint64(slots)).astype(np.int64)),
         pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary()), *map(pa.array, spans.values())],
        ["slot", "stretch", "bytes", "doc", "first", "last"])


def _repeated_windows(table: pa.Table) -> pa.Table:
    """Spans that windows of a slot cover which repeat an earlier one, and spans found before."""
    known = pc.is_valid(table.column("doc"))
    found, table = table.filter(known).select(["doc", "first", "last"]), table.filter(pc.invert(known))
    stretch, data = _joined(table, "stretch", _STRETCH), _joined(table, "bytes", np.uint8)
    size = stretch["windows"] + WINDOW - 1
    own, step, later = _settled(data, stretch, np.cumsum(size) - size)
    spans = _covered(stretch["doc"][own[later]], stretch["start"][own[later]] + step[later])
    return pa.concat_tables([found, pa.table(spans)])


def _without(batches: Iterator[pa.RecordBatch], id_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            data, kept, end, removed, runs = text.encode(), [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                if first > end or not runs:
                    kept.append(data[end:first])
                    runs += 1
                    removed += last - first
                    end = last
                elif last > end:
                    removed += last - end
                    end = last
            rows.append((len(data), removed, runs, b"".join([*kept, data[end:]])))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()]))],
            [id_col, "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       wide_from: int = 1000) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` (runs
    removed) and ``kept``, the UTF-8 bytes that remain.

    Strings are judged on the input.  An occurrence is earlier if its document has a smaller
    id, or if it starts earlier in the same document; a NULL id comes first, and different
    texts with the same id follow a fixed order.  Rows that repeat an id and a text are one
    document.  Texts of fewer than 100 bytes keep all of them.  Parts that at least
    ``wide_from`` windows are filed under have their windows spread."""
    spark, texts = docs.sparkSession, documents(docs, id_col, text_col)
    # Documents are numbered in the order of their ids; unique integer ids serve as they are.
    ids = texts.groupBy("id").agg(F.count("*").alias("n"))
    whole = texts.schema["id"].dataType.typeName() in ("long", "integer", "short", "byte")
    if whole and ids.filter("n > 1 OR id IS NULL").isEmpty():
        texts = texts.withColumn("doc", F.col("id").cast("long"))
    else:
        keys = texts.select("id", F.xxhash64("text").alias("key"))
        numbered = stored(keys.distinct().orderBy("id", "key").withColumn("doc", F.monotonically_increasing_id()),
                          "repeated-text-order").withColumnsRenamed({"id": "__id", "key": "__key"})
        texts = texts.join(numbered, F.col("id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__key"))
                           ).select("id", "text", "doc")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slots = int(size // GROUP_BYTES) + 1
    wide_from = max(wide_from, size // (_PLACES // 2) // MAX_WIDE)

    parts = texts.select("doc", "text").mapInArrow(lambda b: _parts(b, slots), _PARTS)
    met = stored(parts.groupBy("slot").applyInArrow(lambda t: _repeated_parts(t, wide_from), _MET), "repeated-text-parts")
    wide = np.array([r[0] for r in met.filter("wide").select("part").distinct().collect()], np.int64).view(np.uint64)
    by_doc = met.groupBy("doc").agg(F.collect_set("part").alias("parts"))
    stretches = (texts.select("doc", "text").join(by_doc, "doc").select("doc", "text", "parts")
                 .mapInArrow(lambda b: _stretches(b, slots, wide), _STRETCHES))
    spans = stretches.groupBy("slot").applyInArrow(_repeated_windows, _SPANS)
    spans = stored(spans.groupBy("doc").agg(F.collect_list(F.struct("first", "last")).alias("spans")), "repeated-text-spans")
    kind = texts.schema["id"].dataType.simpleString()
    return texts.join(spans, "doc", "left").select("id", "text", "spans").mapInArrow(
        lambda b: _without(b, id_col), f"`{id_col}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
