"""Periodic runs: stretches of text that say the same words over and over.

A run with period q is a stretch of words in which words q apart are identical, that no
neighbouring word extends, and that holds its shortest period three times and 24 words at
least.  Its words all occur three times in it, so any word that is rarer within a segment
of text lies in no run there and splits the segment.  The parts are judged anew, with their
own counts, until nothing splits; most prose is gone by then.

What survives is scanned for the lag to the last identical window of words, for windows of
1, 2, 4, ... words.  In a run, windows at least as long as its period repeat at exactly that
lag, so a row of equal lags shows a whole run.  A text of n words takes about n * log(n)^2
steps whatever it holds.

The texts of a block share one array of numbered words, in which each removed word and each
end of a text is a number of its own that nothing can repeat.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marquee.llm.tables import documents, in_slices

#: A run holds this many words, and its period this many times, at least.
WORDS, TIMES = 24, 3


def _surviving(words: np.ndarray, text: np.ndarray, least: int, times: int) -> np.ndarray:
    """Places of the words left after splitting segments at words that occur too rarely there."""
    places, segment = np.arange(len(words)), text
    while len(places):
        _, member, n = np.unique(segment * (words.max() + 1) + words[places], return_inverse=True, return_counts=True)
        stays = n[member] >= times
        gone = np.cumsum(~stays)[stays]  # removed words so far part the ones that stay
        _, segment = np.unique(segment[stays] * (len(places) + 1) + gone, return_inverse=True)
        long = np.bincount(segment)[segment] >= least if len(segment) else stays[:0]
        left, segment = places[stays][long], segment[long]
        if len(left) == len(places):
            break
        places = left
    return places


def _scan(numbers: np.ndarray, least: int, times: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Start, length and period of all runs in ``numbers``, by window size."""
    window, size = numbers, 1
    while len(window) > 1:
        # The distance from each window to the last identical one.
        order = np.argsort(window, kind="stable")
        same = window[order[1:]] == window[order[:-1]]
        if not same.any():
            break
        lag = np.zeros(len(window), np.int64)
        lag[order[1:][same]] = np.diff(order)[same]
        lag[(lag > size) | (2 * lag <= size)] = 0  # other sizes find the other periods
        cuts = np.flatnonzero(np.diff(lag, prepend=0, append=0))
        first, end = cuts[:-1], cuts[1:]
        first, end = first[lag[first] > 0], end[lag[first] > 0]
        period = lag[first]
        length = end - first + period + size - 1
        found = length >= np.maximum(least, times * period)
        yield (first - period)[found], length[found], period[found]
        if 2 * size > len(window):
            break
        pairs = window[:-size] * (window.max() + 1) + window[size:]
        _, window = np.unique(pairs, return_inverse=True)
        size *= 2


def find_runs(texts: list[list[bytes]], least: int = WORDS, times: int = TIMES) -> list[list[tuple[int, int, int]]]:
    """For each list of words its runs as (start, length, period), by start, then period."""
    number = defaultdict(count().__next__)
    words = np.array([number[word] for text in texts for word in text], np.int64)
    sizes = np.array([len(text) for text in texts], np.int64)
    begins = np.cumsum(sizes) - sizes
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    places = _surviving(words, np.repeat(np.arange(len(texts)), sizes), least, times)
    if len(places):
        # One number that nothing repeats stands between words that are no neighbours in a text.
        new = (np.diff(places) > 1) | np.isin(places[1:], begins)
        at = np.arange(len(places)) + np.cumsum(np.append(False, new))
        numbers = np.arange(at[-1] + 1) + len(number)
        numbers[at] = words[places]
        origin = np.zeros(len(numbers), np.int64)
        origin[at] = places
        for start, length, period in _scan(numbers, least, times):
            owner = np.searchsorted(begins, origin[start], "right") - 1
            for text, a, n, q in zip(owner.tolist(), (origin[start] - begins[owner]).tolist(), length.tolist(), period.tolist()):
                found[text].append((a, n, q))
    return [sorted(runs, key=lambda run: (run[0], run[2])) for runs in found]


def collapsed(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """``words`` joined by spaces, without those that a run contains after its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period: start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", least: int = WORDS,
                  times: int = TIMES) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``runs`` (start, length and period in words, by
    start, then period), ``best`` (the run that repeats most often: the greatest length / period,
    then the smallest start and period; NULL without runs) and ``collapsed``, the text's words
    with each run cut down to its first period, joined by single spaces.

    Words are parted by ASCII white space and compared exactly.  A NULL text has no words."""
    texts = documents(docs, id_col, text_col)
    kind = texts.schema["id"].dataType.simpleString()
    run = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
    as_run = lambda found: dict(zip(("start", "length", "period"), found))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            words = [text.encode().split() for text in batch.column("text").to_pylist()]
            found = find_runs(words, least, times)
            best = [max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([[*map(as_run, runs)] for runs in found], pa.list_(run)),
                 pa.array([b and as_run(b) for b in best], run),
                 pa.array([collapsed(w, r).decode() for w, r in zip(words, found)], pa.string())],
                ["id", "runs", "best", "collapsed"])

    fields = "struct<start: long, length: long, period: long>"
    return texts.mapInArrow(search, f"id {kind}, runs array<{fields}>, best {fields}, collapsed string") \
        .withColumnRenamed("id", id_col)
