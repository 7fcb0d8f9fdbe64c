"""Small daily summaries of the active devices, and distinct counts over any span of days from them.

A summary is a sketch of at most 2**14 hashes, whatever the number of devices.
Summaries of several days unite into that of the whole span, in which a device
counts once, with a standard error of 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_SIZE = 14
SUMMARIES = "event_date date, devices binary, log_date date"


def device_summaries(events: DataFrame, loaded_by: str = "event_date") -> DataFrame:
    """One sketch per ``event_date`` and load day, ``log_date``, which is what a repeated load replaces."""
    # An empty id is a device too, but an empty text would not enter the sketch.
    sketch = F.theta_sketch_agg(F.xxhash64("device_id"), LOG_SIZE)
    days = events.where("device_id is not null").groupBy("event_date", F.col(loaded_by).alias("log_date"))
    return days.agg(sketch.alias("devices")).select("event_date", "devices", "log_date")


def read_device_summaries(spark: SparkSession, table: str, start=None, end=None) -> DataFrame:
    """One sketch per day from ``start`` to ``end``, both included, united over all loads."""
    days = spark.read.schema(SUMMARIES).parquet(table)
    for bound, day in ((F.col("event_date") >= F.lit(start), start), (F.col("event_date") <= F.lit(end), end)):
        days = days if day is None else days.where(bound)
    return days.groupBy("event_date").agg(F.theta_union_agg("devices", LOG_SIZE).alias("devices"))


def range_active_devices(days: DataFrame) -> DataFrame:
    """Estimated distinct devices of every span of the given days, as of :func:`read_device_summaries`.

    Each first day goes through the later days once, adding one summary at a
    time.
    """
    dates = days.select(F.col("event_date").alias("start_date"))
    first = F.lit(dates.agg(F.min("start_date")).scalar())
    spans = days.withColumn("start_date", F.explode(F.sequence(first, "event_date"))).join(dates, "start_date", "left_semi")
    so_far = Window.partitionBy("start_date").orderBy("event_date").rowsBetween(Window.unboundedPreceding, 0)
    united = F.theta_sketch_estimate(F.theta_union_agg("devices", LOG_SIZE).over(so_far))
    return spans.select("start_date", F.col("event_date").alias("end_date"), united.cast("double").alias("approx_active_devices"))
