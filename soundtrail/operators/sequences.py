"""Values carried from row to row in time order, also for keys that hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def carry_forward(
    rows: DataFrame, keys: list[str], order: list[str], bucket: Column, values: dict[str, Column], current: bool = False
) -> DataFrame:
    """Add the last non-null value of each of ``values`` among the earlier rows of the same ``keys``.

    With ``current`` a row's own value counts too. ``bucket`` must not fall
    along ``order``, which must tell all rows of a key apart. Rows are sorted
    within their bucket only. What earlier buckets leave comes from one summary
    row per bucket, so a key with very many rows is spread over as many tasks
    as it has buckets.
    """
    rows = rows.withColumn("_bucket", bucket)
    place = F.struct(*order)
    left = {f"_left_{n}": F.max_by(v, F.when(v.isNotNull(), place)) for n, v in values.items()}
    summary = rows.groupBy(*keys, "_bucket").agg(*(v.alias(n) for n, v in left.items()))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, "_bucket", *(F.last(n, True).over(earlier).alias(n) for n in left))
    within = Window.partitionBy(*keys, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if current else -1)
    return (
        rows.join(summary, [*keys, "_bucket"], "left")
        .withColumns({n: F.coalesce(F.last(v, True).over(within), F.col(f"_left_{n}")) for n, v in values.items()})
        .drop("_bucket", *left)
    )
