"""Equi-joins with a selectable physical strategy, expressed as Spark join hints.

Hints are attached to one side of one join, so choosing a strategy never
touches a session setting that other jobs share.

* ``broadcast``   -- the small side is shipped whole to every task
  (BroadcastHashJoin); the large side is not shuffled.  Only for a side whose
  size is bounded by construction, such as a fixed sample or a top-n.
* ``repartition`` -- both sides are hash-partitioned on the key and the small
  side is hashed per partition (ShuffledHashJoin).
* ``sort_merge``  -- both sides are partitioned and sorted on the key and merged
  (SortMergeJoin); automatic broadcasting is off for this join only.
* ``auto``        -- no hint; the planner decides, and adaptive execution may
  switch to a broadcast once it has measured the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

STRATEGIES = ("broadcast", "repartition", "sort_merge", "auto")

JOIN_OPERATORS = ("BroadcastHashJoin", "ShuffledHashJoin", "SortMergeJoin",
                  "BroadcastNestedLoopJoin", "CartesianProduct")


def join_with_strategy(large: DataFrame, small: DataFrame, on: str | Sequence[str],
                       strategy: str = "auto", how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small`` on ``on`` with the named physical strategy."""
    if strategy == "broadcast":
        small = F.broadcast(small)
    elif strategy == "repartition":
        small = small.hint("shuffle_hash")
    elif strategy == "sort_merge":
        small = small.hint("merge")
    elif strategy != "auto":
        raise ValueError(f"unknown join strategy {strategy!r}; expected one of {STRATEGIES}")
    return large.join(small, on, how)


def join_stored(large: DataFrame, small: DataFrame, on: str | Sequence[str], how: str = "inner",
                name: str = "join_side", hashed: bool = False) -> DataFrame:
    """Join ``large``, in which a few keys may hold much of the rows, to a computed ``small`` side.

    The result of an aggregate or of another join is already partitioned on the key, so the
    planner adds no shuffle below the join, and adaptive execution can only split a hot key
    where both sides are shuffled for the join itself.  ``small`` is therefore written to the
    shared folder first: the planner then knows its size, broadcasts it if it is small enough,
    and otherwise shuffles both sides and splits the hot key's partition.

    A partition is split by its compressed bytes, and narrow rows of one key shrink so well that
    many millions stay together.  With ``hashed`` they are not sorted for the join: each partition
    of ``small``, which must have few rows per key, is hashed instead.
    """
    small = stored(small, name)
    joined = large.join(small, on, how)
    if hashed and "SortMergeJoin" in physical_join_operators(joined):
        return large.join(small.hint("shuffle_hash"), on, how)
    return joined


def physical_join_operators(df: DataFrame) -> list[str]:
    """Names of the join operators in the plan of ``df``: the plan that ran, if ``df`` itself
    has been collected, not the one it was first given."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return [op for op in JOIN_OPERATORS if op in plan]


def join_back_to_aggregate(df: DataFrame, keys: Sequence[str], measure: str) -> DataFrame:
    """Rows of ``df`` whose ``measure`` equals their group's maximum (all ties kept)."""
    best = df.groupBy(*keys).agg(F.max(measure).alias(measure))
    return df.join(best, [*keys, measure])
