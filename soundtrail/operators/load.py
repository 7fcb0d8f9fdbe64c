"""How plays spread over time: the most at one moment, and hours unlike the weeks before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtrail import LOCAL_UTC_OFFSET_HOURS, PLAY_KEY
from soundtrail.functions.columns import not_blank

DAY = 86400


def peak_concurrent_plays(events: DataFrame, play_key: str = PLAY_KEY) -> DataFrame:
    """The most plays running in one second of each local day, and the first such second.

    An event reports a play of ``play_time_s`` seconds that ends with it. Starts
    and ends are added up by second first, so at most 86,400 rows a day are
    sorted, however many plays there are. A day begins with the plays that the
    days before left running.
    """
    offset = LOCAL_UTC_OFFSET_HOURS * 3600
    end = F.unix_seconds("access_ts")
    marks = F.array(
        F.struct((end - F.col("play_time_s")).alias("at"), F.lit(1).alias("change")), F.struct(end.alias("at"), F.lit(-1).alias("change"))
    )
    day = F.floor((F.col("at") + offset) / DAY)
    plays = events.where((F.col("behavior_key") == play_key) & (F.col("play_time_s") > 0))
    changes = plays.select(F.inline(marks)).groupBy(day.alias("day"), "at").agg(F.sum("change").alias("change"))
    # Every day between the first and the last has a row for its start, where nothing changes.
    spans = changes.agg(F.sequence(F.min("day"), F.max("day")).alias("days")).select(F.explode("days").alias("day"))
    starts = spans.select("day", (F.col("day") * DAY - offset).alias("at"), F.lit(0).cast("long").alias("change"))
    days = changes.unionByName(starts).groupBy("day").agg(F.sum("change").alias("change"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row a day
    left = days.select("day", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("left"))
    changes = changes.unionByName(starts).groupBy("day", "at").agg(F.sum("change").alias("change"))
    running = F.col("left") + F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    return (
        changes.join(left, "day")
        .withColumn("running", running)
        .groupBy("day")
        .agg(F.max(F.struct("running", (-F.col("at")).alias("sooner"))).alias("peak"))
        .where("peak.running > 0")
        .select(
            F.date_from_unix_date(F.col("day").cast("int")).alias("event_date"),
            F.col("peak.running").alias("peak_plays"),
            F.timestamp_seconds(-F.col("peak.sooner")).alias("peak_ts"),
        )
    )


def _median(values: Column, n: int) -> Column:
    """The middle of ``n`` values, or the mean of the middle two."""
    ordered = F.sort_array(values)
    return (F.get(ordered, F.lit((n - 1) // 2)) + F.get(ordered, F.lit(n // 2))) / 2


def unusual_album_hours(events: DataFrame, weeks: int = 4, times: float = 4.0, play_key: str = PLAY_KEY) -> DataFrame:
    """Clock hours whose plays of an album differ much from those at this time of day in the weeks before.

    ``expected`` is the median of the same local hour on the ``7 * weeks`` days
    before, ``spread`` the median difference from it, at least 1. An hour is
    unusual when it is off by more than ``times`` the spread. Hours without
    plays count as 0. The first ``7 * weeks`` days of ``events`` have no
    result.
    """
    past, offset = 7 * weeks, LOCAL_UTC_OFFSET_HOURS * 3600
    first, last = events.agg(F.min("event_date"), F.max("event_date")).first()
    local = F.unix_seconds("access_ts") + offset
    plays = events.where((F.col("behavior_key") == play_key) & not_blank(F.col("album_id")))
    keys = ["album_id", "hour"]
    counts = plays.groupBy(
        "album_id", F.floor(F.pmod(local, F.lit(DAY)) / 3600).alias("hour"), F.floor(local / DAY).cast("int").alias("day")
    ).agg(F.count(F.lit(1)).alias("plays"))
    # Without plays on half of the days before, the median is 0 and an hour without plays is usual.
    busy = counts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.min("day").alias("a"), F.max("day").alias("b")).where(F.col("n") >= past // 2)
    until = F.least(F.col("b") + past, F.unix_date(F.lit(last)))
    empty = busy.select(*keys, F.explode(F.sequence("a", until)).alias("day"), F.lit(0).cast("long").alias("plays"))
    counts = counts.unionByName(empty).groupBy(*keys, "day").agg(F.sum("plays").alias("plays"))
    days_before = Window.partitionBy(*keys).orderBy("day").rangeBetween(-past, -1)
    known = F.collect_list("plays").over(days_before)
    counts = counts.withColumn("known", known).where(F.col("day") >= F.unix_date(F.lit(first)) + past)
    counts = counts.withColumn("known", F.concat("known", F.array_repeat(F.lit(0).cast("long"), past - F.size("known"))))
    counts = counts.withColumn("expected", _median(F.col("known"), past))
    spread = F.greatest(_median(F.transform("known", lambda n: F.abs(n - F.col("expected"))), past), F.lit(1.0))
    start = F.timestamp_seconds(F.col("day").cast("long") * DAY + F.col("hour") * 3600 - offset)
    return (
        counts.withColumn("spread", spread)
        .where(F.abs(F.col("plays") - F.col("expected")) > times * F.col("spread"))
        .select("album_id", start.alias("hour_start"), "plays", "expected", "spread")
    )
