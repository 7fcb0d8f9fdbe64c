"""The orders in which listeners move from album to album within one sitting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.sequences import carry_forward
from soundtrail.sinks.writers import written_once

DAY = 86400


def album_steps(plays: DataFrame, idle: int = 1800) -> DataFrame:
    """Each device's steps from album to album: device_id, sitting, at, album_id and the step ``before``.

    A sitting, named by its first second, ends where more than ``idle`` seconds
    pass without a play; successive plays of one album are one step. Plays
    count once per device, second and album; those of one second are taken by
    album. ``before`` is null at the first step of a sitting.
    """
    rows = (
        plays.where("device_id is not null and album_id is not null and access_ts is not null")
        .select("device_id", F.unix_seconds("access_ts").alias("at"), "album_id")
        .distinct()
    )
    order, bucket, this = ["at", "album_id"], F.floor(F.col("at") / DAY), F.struct("at", "album_id")
    rows = carry_forward(rows, ["device_id"], order, bucket, {"last": this})
    starts = F.col("last").isNull() | (F.col("at") - F.col("last.at") > idle)
    rows = rows.withColumn("starts", starts).withColumn("moves", F.col("starts") | (F.col("album_id") != F.col("last.album_id")))
    rows = rows.where("moves").drop("last", "moves")
    rows = carry_forward(rows, ["device_id"], order, bucket, {"before": this})
    rows = carry_forward(rows, ["device_id"], order, bucket, {"sitting": F.when(F.col("starts"), F.col("at"))}, current=True)
    return rows.select("device_id", "sitting", "at", "album_id", F.when(~F.col("starts"), F.col("before")).alias("before"))


def listening_paths(plays: DataFrame, min_devices: int = 3) -> DataFrame:
    """Every path of two or more directly successive albums that ``min_devices`` devices took.

    ``devices`` and ``sittings`` count those that hold the path, each once. A
    path can be frequent only if the two paths within it that are one step
    shorter are. So each round extends only the places where frequent paths
    end, and the last round is the one that finds none.
    """
    steps = written_once(album_steps(plays), "album-steps")
    moves = steps.where("before is not null")
    ends = moves.select("device_id", "sitting", "at", "album_id", "before", F.array("before.album_id", "album_id").alias("path"))
    found = None
    while True:
        ends = written_once(ends, "path-ends")
        frequent = (
            ends.groupBy("path", "device_id", "sitting").agg(F.lit(1).alias("one"))
            .groupBy("path", "device_id").agg(F.count("one").alias("sittings"))
            .groupBy("path").agg(F.count(F.lit(1)).alias("devices"), F.sum("sittings").alias("sittings"))
            .where(F.col("devices") >= min_devices)
        )
        frequent = written_once(frequent, "paths")
        found = frequent if found is None else found.union(frequent)
        if frequent.isEmpty():
            return found
        ends = ends.join(frequent.select("path"), "path", "left_semi")
        shorter = ends.select("device_id", F.struct("at", "album_id").alias("before"), F.col("path").alias("start"))
        longer = F.concat("start", F.array("album_id"))
        ends = ends.join(shorter, ["device_id", "before"]).select("device_id", "sitting", "at", "album_id", "before", longer.alias("path"))
