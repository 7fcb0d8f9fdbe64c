"""Top-k per group and global top-k.

``row_number() <= k`` over a window is planned by Spark as a partial
``WindowGroupLimit`` in every map task, an exchange, and a final limit: each
task sends at most k rows per group, so even a group holding a third of all
rows reaches its final task as k rows per upstream task, never as the whole
group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    n: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Keep the first ``n`` rows of each group in ``order``, numbered 1..n.

    ``order`` must be a total order within a group (add a tie-breaker) so the
    result is deterministic.
    """
    if n < 1:
        raise ValueError("n must be >= 1")
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(
        F.col(rank_col) <= n
    )


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """Global top ``n`` in ``order``, numbered 1..n.

    ``limit`` after ``orderBy`` plans a per-partition top-n and a merge of
    n rows per partition, never a full sort; the final numbering runs over
    those n rows only.
    """
    head = df.orderBy(*order).limit(n)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))
