"""The key-value store layout (key, field, value) and upserts into it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.plays import play_counters_kv

RETENTION_PREFIX = "retention_rate_"
COUNTER_PREFIX = "albumId_"


def retention_kv_view(rates: DataFrame) -> DataFrame:
    """``retention_rate_<N>_day``, base date ``yyyy-MM-dd``, rate with two decimals."""
    return rates.select(
        F.concat(F.lit(RETENTION_PREFIX), F.col("cycle_days").cast("string"), F.lit("_day")).alias(
            "key"
        ),
        F.date_format("base_date", "yyyy-MM-dd").alias("field"),
        F.col("rate").cast("decimal(3,2)").cast("string").alias("value"),
    )


def entries_with_prefix(store: DataFrame, prefix: str) -> DataFrame:
    """Store entries whose key starts with ``prefix``; exact copies collapse."""
    return store.where(F.col("key").startswith(prefix)).select("key", "field", "value").distinct()


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Entries of ``updates`` replace those of ``store`` with the same (key, field)."""
    kept = store.join(updates.select("key", "field"), ["key", "field"], "left_anti")
    return kept.unionByName(updates.select("key", "field", "value"))


def audit_play_counters(store: DataFrame) -> DataFrame:
    """Albums whose stored total differs from the sum of their programs' counters.

    A value that is no whole number counts as 0 and as one of ``bad_values``.
    Albums in order are left out.
    """
    entries = entries_with_prefix(store, COUNTER_PREFIX)
    total, program = F.col("field") == "album_play_count", F.col("field").startswith("programId_")
    number = F.when(F.col("value").rlike(r"^-?[0-9]+\z"), F.col("value").try_cast("bigint"))
    sums = (
        entries.where(total | program)
        .withColumn("n", number)
        .groupBy(F.substring("key", len(COUNTER_PREFIX) + 1, 2**31 - 1).alias("album_id"))
        .agg(
            F.coalesce(F.sum(F.when(total, F.col("n"))), F.lit(0)).alias("album_total"),
            F.coalesce(F.sum(F.when(program, F.col("n"))), F.lit(0)).alias("program_total"),
            F.count_if(F.col("n").isNull()).alias("bad_values"),
        )
        .withColumn("drift", F.col("album_total") - F.col("program_total"))
    )
    return sums.where("drift <> 0 or bad_values > 0").select(
        "album_id", "album_total", "program_total", "drift", "bad_values"
    )


def publish_retention_rates(store: DataFrame, rates: DataFrame) -> DataFrame:
    """The retention entries of the store after upserting ``rates``."""
    return upsert(entries_with_prefix(store, RETENTION_PREFIX), retention_kv_view(rates))


def publish_play_counters(store: DataFrame, counts: DataFrame) -> DataFrame:
    """The counter entries of the store after adding new play counts.

    Entries without new plays keep their value; new entries are created.
    """
    return upsert(entries_with_prefix(store, COUNTER_PREFIX), raised_counters(store, counts))


def raised_counters(store: DataFrame, counts: DataFrame) -> DataFrame:
    """The entries that ``counts`` changes: the value held (0 if absent) plus the count, as decimal text.

    ``counts`` has the album/program count layout.
    """
    old = entries_with_prefix(store, COUNTER_PREFIX).withColumnRenamed("value", "_old")
    number = "decimal(38,0)"
    total = F.coalesce(F.col("_old").try_cast(number), F.lit(0).cast(number)) + F.col("value").cast(number)
    return play_counters_kv(counts).join(old, ["key", "field"], "left").select(
        "key", "field", total.cast(number).cast("string").alias("value")
    )
