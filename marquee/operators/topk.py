"""Top-k rows per group without sending a whole group to one task.

A plain ``row_number()`` window sorts every row of a group inside a single
task, so one dominant group (a genre holding a third of the catalogue) becomes
one long task.  Here each group is first cut into ``salt`` slices by a hash of
the tie-breaking key; every slice keeps only its own top ``k``, and the final
ranking sees at most ``salt * k`` rows per group.  The result is exact: a row
in the global top ``k`` is necessarily in the top ``k`` of its slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", salt_on: Sequence[str] | None = None,
                    salt: int = 16) -> DataFrame:
    """Rows ranked ``1..k`` within each ``keys`` group by the total order ``order``.

    ``order`` must be a total order (end it with a unique key) so that ranks
    are deterministic.  ``salt_on`` names the columns hashed into slices; it
    defaults to every non-key column.
    """
    salt_cols = list(salt_on) if salt_on else [c for c in df.columns if c not in keys]
    sliced = df.withColumn("_slice", F.pmod(F.xxhash64(*salt_cols), F.lit(salt)))
    w_slice = Window.partitionBy(*keys, "_slice").orderBy(*order)
    local = (sliced.withColumn("_r", F.row_number().over(w_slice))
             .where(F.col("_r") <= k).drop("_r", "_slice"))
    w = Window.partitionBy(*keys).orderBy(*order)
    return local.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
