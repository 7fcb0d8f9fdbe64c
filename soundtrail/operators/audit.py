"""Operational views of the ingest: what was read, dropped, late or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.functions.columns import is_valid_ipv4, not_blank


def ingest_audit(parsed: DataFrame) -> DataFrame:
    """Per folder day: lines read and lines rejected (``no_device`` included)."""
    return parsed.groupBy("log_date").agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_rows"),
    )


def reject_reason_counts(parsed: DataFrame) -> DataFrame:
    """Lines per folder day and reason; accepted lines under ``accepted``."""
    return (
        parsed.withColumn("reject_reason", F.coalesce(F.col("reject_reason"), F.lit("accepted")))
        .groupBy("log_date", "reject_reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def late_events(valid: DataFrame) -> DataFrame:
    """Valid events sitting in the folder of another day than the one they happened."""
    return (
        valid.where(F.col("event_date") != F.col("log_date"))
        .groupBy("log_date", "event_date")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def unknown_location_counts(valid: DataFrame) -> DataFrame:
    """Per day: valid events, those with an invalid address, and valid ones no range holds.

    Needs the ``geo_matched`` column of a geo-enriched parse.
    """
    bad_ip = ~is_valid_ipv4(F.col("ip"))
    return valid.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(bad_ip).alias("invalid_ip"),
        F.count_if(~bad_ip & ~F.col("geo_matched")).alias("unmatched"),
    )


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines shipped more than once, with copies, first place and folders.

    Lines are first grouped by a 64-bit hash and their length, which moves
    16 bytes per line through the shuffle instead of the line text. Only
    lines whose hash repeats are then grouped by their exact text; that
    semi-join is broadcast at run time by adaptive execution when the
    candidates are few, and shuffled otherwise.
    """
    keyed = lines.where(not_blank(F.col("value"))).withColumns(
        {"_h": F.xxhash64("value"), "_n": F.length("value")}
    )
    candidates = (
        keyed.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2)
    ).select("_h", "_n")
    repeated = keyed.join(candidates, ["_h", "_n"], "left_semi")
    per_folder = repeated.groupBy("value", "log_date").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min(F.struct("file_path", "line_no")).alias("_first"),
    )
    out = per_folder.groupBy("value").agg(
        F.sum("_copies").cast("bigint").alias("copies"),
        F.min(F.struct("log_date", "_first")).alias("_first"),
        F.count(F.lit(1)).alias("folders"),
    )
    return out.where(F.col("copies") >= 2).select(
        "value",
        "copies",
        F.col("_first._first.file_path").alias("first_file_path"),
        F.col("_first._first.line_no").alias("first_line_no"),
        "folders",
    )


def quarantine_lines(parsed_with_value: DataFrame) -> DataFrame:
    """Every rejected line, byte for byte, with its reason."""
    return parsed_with_value.where(F.col("reject_reason").isNotNull()).select(
        "file_path", "line_no", "log_date", "reject_reason", "value"
    )


def device_os_mix(valid: DataFrame) -> DataFrame:
    """Distinct devices and events per day, OS name and version (null as ``unknown``)."""
    keyed = valid.select(
        "event_date",
        F.coalesce(F.col("os_name"), F.lit("unknown")).alias("os_name"),
        F.coalesce(F.col("os_version"), F.lit("unknown")).alias("os_version"),
        "device_id",
    )
    per_device = keyed.groupBy("event_date", "os_name", "os_version", "device_id").agg(
        F.count(F.lit(1)).alias("_events")
    )
    return per_device.groupBy("event_date", "os_name", "os_version").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_events").cast("bigint").alias("events")
    )


def area_daily_active(valid: DataFrame) -> DataFrame:
    """Distinct devices and events per day, country and province."""
    per_device = valid.groupBy("event_date", "country", "province", "device_id").agg(
        F.count(F.lit(1)).alias("_events")
    )
    return per_device.groupBy("event_date", "country", "province").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("_events").cast("bigint").alias("events")
    )
