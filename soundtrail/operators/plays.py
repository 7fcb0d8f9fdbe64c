"""Play events and play counts.

Counts are plain aggregations, so Spark pre-aggregates in every map task:
the popular albums that draw nearly half of all plays reach the shuffle as
one partial row per task, not as their raw plays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail import PLAY_KEY
from soundtrail.operators.ranking import top_n, top_n_per_group
from soundtrail.operators.tagging import played_minutes

PLAY_COLUMNS = [
    "file_path",
    "line_no",
    "event_date",
    "device_id",
    "album_id",
    "program_id",
    "anchor_id",
    "play_time_s",
]

# What of a parsed line the play reports need.
PARSED_FOR_PLAYS = (
    "access_ts", "event_date", "device_id", "behavior_key", "album_id", "program_id", "anchor_id", "play_time_s"
)

# Minute levels of the play-time histogram, including the ranges that get no
# profile tag (under one minute, and 6 to 10 minutes).
HISTOGRAM_LEVELS = (
    ("under_1", None, 0),
    ("0_5", 1, 5),
    ("6_10", 6, 10),
    ("10_20", 11, 20),
    ("20_30", 21, 30),
    ("30_plus", 31, None),
)


def play_events(parsed: DataFrame, play_key: str = PLAY_KEY, keep=("access_ts",)) -> DataFrame:
    """Play lines with album and program, with or without a device id.

    Takes parsed lines whose reason is null or ``no_device``, whose behaviour
    key is exactly ``play_key`` and that carry both ids; plays lacking an id
    are dropped. Repeated lines give repeated plays.
    """
    usable = F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit("no_device"))
    plays = parsed.where(
        usable
        & (F.col("behavior_key") == F.lit(play_key))
        & F.col("album_id").isNotNull()
        & F.col("program_id").isNotNull()
    )
    cols = [c for c in PLAY_COLUMNS + list(keep) if c in parsed.columns]
    return plays.select(*cols)


def program_play_counts(plays: DataFrame) -> DataFrame:
    """Plays per (album, program); ids compared exactly as text."""
    return plays.groupBy("album_id", "program_id").agg(F.count(F.lit(1)).alias("play_count"))


def album_play_counts(plays: DataFrame) -> DataFrame:
    """Program counts plus one total per album (program_id null); no grand total.

    A batch is counted by program first, so that only counts, not plays, are
    taken twice. A stream can aggregate only once.
    """
    count = F.count(F.lit(1))
    if not plays.isStreaming:
        plays, count = program_play_counts(plays), F.sum("play_count")
    return plays.groupingSets(
        [["album_id", "program_id"], ["album_id"]], "album_id", "program_id"
    ).agg(count.alias("play_count"))


def play_counters_kv(counts: DataFrame) -> DataFrame:
    """Album and program counts in the counter store's key, field, value layout."""
    return counts.select(
        F.concat(F.lit("albumId_"), F.col("album_id")).alias("key"),
        F.when(F.col("program_id").isNull(), F.lit("album_play_count"))
        .otherwise(F.concat(F.lit("programId_"), F.col("program_id")))
        .alias("field"),
        F.col("play_count").cast("string").alias("value"),
    )


def top_albums(album_counts: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most played albums, ties by album id, ranked 1..n."""
    totals = album_counts.where(F.col("program_id").isNull()).select("album_id", "play_count")
    ranked = top_n(totals, [F.col("play_count").desc(), F.col("album_id").asc()], n)
    return ranked.select("rank", "album_id", "play_count")


def top_programs_per_album(program_counts: DataFrame, n: int = 3) -> DataFrame:
    """Each album's ``n`` most played programs, ties by program id."""
    ranked = top_n_per_group(
        program_counts,
        ["album_id"],
        [F.col("play_count").desc(), F.col("program_id").asc()],
        n,
    )
    return ranked.select("album_id", "rank", "program_id", "play_count")


def album_listeners(plays: DataFrame) -> DataFrame:
    """Distinct listening devices and plays per (day, album)."""
    per_device = (
        plays.where(F.col("device_id").isNotNull())
        .groupBy("event_date", "album_id", "device_id")
        .agg(F.count(F.lit(1)).alias("_plays"))
    )
    return per_device.groupBy("event_date", "album_id").agg(
        F.count(F.lit(1)).alias("listeners"), F.sum("_plays").cast("bigint").alias("plays")
    )


def approx_album_listeners(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct listening devices per album."""
    return (
        plays.where(F.col("device_id").isNotNull())
        .groupBy("album_id")
        .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_listeners"))
    )


def anchor_play_counts(plays: DataFrame) -> DataFrame:
    """Plays, distinct albums and non-negative listening seconds per anchor."""
    seconds = F.when(F.col("play_time_s") >= 0, F.col("play_time_s").cast("bigint"))
    per_album = (
        plays.where(F.col("anchor_id").isNotNull())
        .groupBy("anchor_id", "album_id")
        .agg(F.count(F.lit(1)).alias("_plays"), F.sum(seconds).alias("_seconds"))
    )
    return per_album.groupBy("anchor_id").agg(
        F.sum("_plays").cast("bigint").alias("plays"),
        F.count("album_id").alias("albums"),
        F.coalesce(F.sum("_seconds"), F.lit(0)).cast("bigint").alias("play_seconds"),
    )


def hourly_album_plays(plays: DataFrame) -> DataFrame:
    """Plays per album and clock hour of event time, whatever the session time zone."""
    seconds = F.unix_seconds("access_ts")
    return (
        plays.withColumn("hour_start", F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))
        .groupBy("album_id", "hour_start")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def program_completion(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per program: names, plays, and how much of it listeners hear.

    A play is measured when it has a play time of 0 or more and the catalogue
    a length above 0. Plays are counted per program and play time before they
    meet the catalogue, so a popular program doesn't travel play by play.
    """
    counted = (
        plays.where(F.col("program_id").isNotNull())
        .groupBy("program_id", "play_time_s")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    names = catalog.select("program_id", "program_name", "album_name", "length_s")
    measured = (F.col("play_time_s") >= 0) & (F.col("length_s") > 0)
    heard = F.least(F.col("play_time_s") / F.col("length_s"), F.lit(1.0))
    return (
        counted.join(names, "program_id", "left")
        .groupBy("program_id")
        .agg(
            F.max("program_name").alias("program_name"),
            F.max("album_name").alias("album_name"),
            F.sum("n").alias("plays"),
            F.coalesce(F.sum(F.when(measured, F.col("n"))), F.lit(0)).alias("measured_plays"),
            F.coalesce(
                F.sum(F.when(measured & (F.col("play_time_s") >= F.col("length_s")), F.col("n"))), F.lit(0)
            ).alias("completed_plays"),
            F.sum(F.when(measured, F.col("n") * heard)).alias("_heard"),
        )
        .withColumn("completion_rate", F.when(F.col("measured_plays") > 0, F.col("completed_plays") / F.col("measured_plays")))
        .withColumn("heard_share", F.when(F.col("measured_plays") > 0, F.col("_heard") / F.col("measured_plays")))
        .drop("_heard")
    )


def histogram_level(play_time_s) -> F.Column:
    m = played_minutes(play_time_s)
    expr = None
    for label, lo, hi in HISTOGRAM_LEVELS:
        if lo is None:
            cond = m <= F.lit(hi)
        elif hi is None:
            cond = m >= F.lit(lo)
        else:
            cond = m.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def play_time_histogram(plays: DataFrame) -> DataFrame:
    """Plays per day and minute level, the untagged levels included."""
    return (
        plays.where(F.col("play_time_s").isNotNull())
        .withColumn("level", histogram_level(F.col("play_time_s")))
        .groupBy("event_date", "level")
        .agg(F.count(F.lit(1)).alias("plays"))
    )


def play_time_quantiles(plays: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: plays and approximate median and 90th percentile play time.

    ``percentile_approx`` returns values from the data with a rank error of
    at most 1/accuracy, well inside 0.01.
    """
    q = F.percentile_approx("play_time_s", [0.5, 0.9], accuracy)
    out = (
        plays.where(F.col("play_time_s") >= 0)
        .groupBy("event_date")
        .agg(F.count(F.lit(1)).alias("plays"), q.alias("_q"))
    )
    return out.select(
        "event_date",
        "plays",
        F.get("_q", 0).cast("int").alias("p50"),
        F.get("_q", 1).cast("int").alias("p90"),
    )
