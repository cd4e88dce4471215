"""Text quality without labels: rules vote, a model of the rules weighs them, and a linear
scorer learns from the result.

1. Each rule looks at one property of a text and votes good, bad or nothing.
2. The rules' accuracies are unknown.  Expectation-maximisation finds those that explain
   how often each combination of votes occurs; it runs on the counts of combinations over
   all documents, of which there are at most ``3 ** rules``.
3. The posterior of each combination labels a bounded sample, on which a logistic scorer
   over hashed word shapes is fitted.  It sees more than the rules and scores every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import documents, in_slices

#: Documents the scorer is fitted on, drawn by a hash of id and text.
MAX_SAMPLE = 20_000
#: Hashed features, besides the constant.
FEATURES = 512
#: Property, highest value that votes good, lowest value that votes bad.  All are shares of
#: the words, but for the last, a share of the characters.
RULES = (("repeats the word before", 0.05, 0.2),
         ("has no letter", 0.05, 0.2),
         ("is in capitals", 0.1, 0.4),
         ("ends in two marks or more", 0.02, 0.2),
         ("is not new in the text", 0.7, 0.9),
         ("is neither letter, digit nor space", 0.06, 0.15))
#: Characters added to every text's length, so that one mark in a short text is no fault.
SHORT = 20
_MARKS = re.compile(r"[^\w\s]{2,}$")
_DIGIT, _CAPITAL, _SMALL = re.compile(r"\d"), re.compile(r"[A-ZÀ-ÖØ-Þ]"), re.compile(r"[^\W\d_A]")
_RUN = re.compile(r"(.)\1+")


class Words:
    """Properties and hashed shape of every different word met so far in a task."""

    def __init__(self) -> None:
        self.number: dict[str, int] = {}
        self.rows = np.zeros((0, 6), np.int64)

    def learn(self, words: set[str]) -> None:
        if len(self.number) > 1_000_000:
            self.__init__()
        new = [word for word in words if word not in self.number]
        if new:
            self.number.update(zip(new, range(len(self.rows), len(self.rows) + len(new))))
            self.rows = np.concatenate([self.rows, np.array([_described(word) for word in new], np.int64)])


def _described(word: str) -> tuple[int, ...]:
    """No letter, in capitals, ends in marks, number of marks, length, hash of the shape."""
    plain = word.isalpha()
    marks = 0 if plain else sum(not c.isalnum() for c in word)
    letters = word if plain else "".join(filter(str.isalpha, word))
    shape = _RUN.sub(r"\1\1", _SMALL.sub("a", _CAPITAL.sub("A", _DIGIT.sub("0", word))))
    return (not letters, len(letters) > 1 and letters.isupper(), marks > 1 and bool(_MARKS.search(word)),
            marks, len(word), crc32(shape.encode()))


def described(texts: list[str], words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Votes (1 good, -1 bad, 0 neither) by rule, and the features of the scorer: shares of
    hashed shapes of words and of neighbouring words, square-rooted."""
    votes = np.full((len(texts), len(RULES)), -1, np.int8)
    features = np.zeros((len(texts), FEATURES + 1), np.float32)
    features[:, -1] = 1
    good, bad = np.array([r[1] for r in RULES]), np.array([r[2] for r in RULES])
    cut = [text.split() for text in texts]
    for start in range(0, len(cut), 256):
        words.learn(set(chain.from_iterable(cut[start: start + 256])))
        for i, own in enumerate(cut[start: start + 256], start):
            if not own:
                continue
            numbers = np.fromiter(map(words.number.__getitem__, own), np.int64, len(own))
            rows = words.rows[numbers]
            again = np.concatenate([[False], numbers[1:] == numbers[:-1]])
            total = rows.sum(axis=0)
            share = np.array([again.mean(), *total[:3] / len(own), 1 - len(set(own)) / len(own),
                              total[3] / (total[4] + SHORT)])
            votes[i] = (share <= good).astype(np.int8) - (share >= bad)
            shape = rows[:, 5] + again
            pairs = shape[1:] * 31 + shape[:-1]
            counts = np.bincount(np.concatenate([shape, pairs]) % FEATURES, minlength=FEATURES)
            features[i, :-1] = np.sqrt(counts / len(own))
    return votes, features


def fit_votes(votes: np.ndarray, counts: np.ndarray, steps: int = 200) -> np.ndarray:
    """Posterior of being good for each combination of votes, by expectation-maximisation.

    Each rule has its own chances of voting good, bad or nothing for good and for bad texts.
    It starts by believing every bad vote, since a text needs only one fault to be bad; that
    also settles which class is the good one."""
    posterior = np.where((votes < 0).any(axis=1), 0.05, 0.95)
    for _ in range(steps):
        weight = np.stack([1 - posterior, posterior]) * counts
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        log = np.log(prior)[:, None] + np.zeros_like(weight)
        for rule in votes.T:
            for vote in (-1, 0, 1):
                chance = (weight[:, rule == vote].sum(axis=1) + 1) / (weight.sum(axis=1) + 3)
                log[:, rule == vote] += np.log(chance)[:, None]
        new = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
        if np.abs(new - posterior).max() < 1e-6:
            break
        posterior = new
    return posterior


def fit_scorer(features: np.ndarray, target: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic model of probabilities ``target``, by Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(12):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (target - chance) - ridge * weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + ridge * np.eye(len(weights))
        change = np.linalg.solve(curve, slope)
        weights += change
        if np.abs(change).max() < 1e-4:
            break
    return weights


def quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
            threshold: float = 0.5, max_sample: int = MAX_SAMPLE) -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``score`` (0 to 1, higher is better) and
    ``kept`` (whether it reaches ``threshold``).  Texts without words score 0."""
    spark, texts = docs.sparkSession, documents(docs, id_col, text_col)
    names = [f"r{i}" for i in range(len(RULES))]

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in in_slices(batches):
            votes, _ = described(batch.column("text").to_pylist(), words)
            seen, counts = np.unique(votes, axis=0, return_counts=True)
            yield pa.RecordBatch.from_arrays([*(pa.array(v, pa.int8()) for v in seen.T), pa.array(counts)], [*names, "n"])

    patterns = (texts.select("text").mapInArrow(vote, ", ".join(f"{n} tinyint" for n in names) + ", n long")
                .groupBy(*names).agg(F.sum("n").alias("n")).orderBy(*names).toPandas())  # 3 ** rules rows at most
    if patterns.empty:
        return texts.select(F.col("id").alias(id_col), F.lit(0.0).alias("score"), F.lit(False).alias("kept"))
    votes = patterns[names].to_numpy()
    belief = dict(zip(map(tuple, votes.tolist()), fit_votes(votes, patterns["n"].to_numpy(float))))

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words()
        for batch in in_slices(batches):
            found, features = described(batch.column("text").to_pylist(), words)
            yield pa.RecordBatch.from_arrays(
                [pa.array([belief[tuple(v)] for v in found.tolist()]), pa.array([f.tobytes() for f in features])],
                ["target", "features"])

    order = F.xxhash64("id", "text")
    share = min(1.0, max_sample / int(patterns["n"].sum()))
    drawn = texts.filter(F.pmod(order, F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    sample = drawn.select("text").mapInArrow(examples, "target double, features binary").toPandas()
    weights = fit_scorer(np.frombuffer(b"".join(sample["features"]), np.float32).reshape(len(sample), -1),
                         sample["target"].to_numpy())
    sent = spark.sparkContext.broadcast(weights)

    @F.pandas_udf("double")
    def scored(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        words = Words()
        for column in columns:
            _, features = described(column.tolist(), words)
            chance = 1 / (1 + np.exp(-np.clip(features @ sent.value, -30, 30)))
            yield pd.Series(np.where(column.str.strip() == "", 0.0, chance))

    return texts.select(F.col("id").alias(id_col), scored("text").alias("score")).withColumn(
        "kept", F.col("score") >= threshold)
