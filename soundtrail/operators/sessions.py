"""Listening sessions: a device's plays split wherever more than 30 minutes pass without one.

Sessions are built in two stages so that a device sending a large share of all
plays never sends its raw plays to one task:

1. Plays are grouped by (device, hour bucket) and merged into sessions with
   ``session_window`` inside each bucket. Partial aggregation runs before the
   shuffle, and a hot device is spread over as many tasks as it has hours.
2. The per-bucket sessions, far fewer than the plays, are stitched with a
   second ``session_window`` whose gap is set per row to the session's length
   plus the idle gap, so two pieces merge exactly when they are less than the
   idle gap apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.functions.columns import local_date

SESSION_COLUMNS = ["device_id", "session_start", "session_end", "event_date", "plays", "play_seconds"]


def listening_sessions(plays: DataFrame, idle_minutes: int = 30, bucket_seconds: int = 3600) -> DataFrame:
    """One row per session: first and last play, its local day, plays and seconds.

    ``plays`` needs device_id, access_ts and play_time_s; rows without a
    device or time are ignored. Seconds add up the non-negative play times.
    """
    gap = f"{idle_minutes} minutes"
    seconds = F.when(F.col("play_time_s") >= 0, F.col("play_time_s").cast("bigint"))
    rows = plays.where(F.col("device_id").isNotNull() & F.col("access_ts").isNotNull())
    pieces = (
        rows.withColumn("_bucket", F.floor(F.unix_seconds("access_ts") / F.lit(bucket_seconds)))
        .groupBy("device_id", "_bucket", F.session_window("access_ts", gap).alias("_s"))
        .agg(
            F.min("access_ts").alias("_first"),
            F.max("access_ts").alias("_last"),
            F.count(F.lit(1)).alias("_plays"),
            F.sum(seconds).alias("_seconds"),
        )
    )
    span = F.concat(
        (F.unix_seconds("_last") - F.unix_seconds("_first") + F.lit(idle_minutes * 60)).cast("string"),
        F.lit(" seconds"),
    )
    stitched = pieces.groupBy("device_id", F.session_window("_first", span).alias("_w")).agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_plays").cast("bigint").alias("plays"),
        F.coalesce(F.sum("_seconds"), F.lit(0)).cast("bigint").alias("play_seconds"),
    )
    return stitched.withColumn("event_date", local_date(F.col("session_start"))).select(*SESSION_COLUMNS)
