"""Devices and addresses whose events look wrong: outsized senders, and places that change too fast."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.operators.sequences import carry_forward
from soundtrail.sinks.writers import written_once

SENDERS = {"device": ("device_id", "ip"), "ip": ("ip", "device_id")}


def heavy_senders(events: DataFrame, share: float = 0.001) -> DataFrame:
    """Devices and addresses that send at least ``share`` of all events, with exact counts.

    ``counterparts`` counts the addresses seen with a device, or the devices
    seen with an address. A sketch of frequent items first names the few
    values that can reach the share; only their events are then shuffled and
    counted. The sketch's error is a tenth of the share, so it misses none, and
    its candidates are at most twice ``1 / share`` of each kind.
    """
    seen = written_once(events.select("device_id", "ip"), "senders")
    most, tracked = math.ceil(2 / share), min(1_000_000, math.ceil(35 / share))
    sketches = [F.expr(f"approx_top_k({value}, {min(most, tracked)}, {tracked})").alias(kind) for kind, (value, _) in SENDERS.items()]
    first = seen.agg(F.count(F.lit(1)).alias("events"), *sketches).first()
    least = math.ceil(Fraction(str(share)) * first.events)
    frequent = [(kind, item["item"]) for kind in SENDERS for item in first[kind] or () if item["count"] * 2 >= least]
    candidates = seen.sparkSession.createDataFrame(frequent, "kind string, value string")
    pairs = F.array(
        *(F.struct(F.lit(kind).alias("kind"), F.col(value).alias("value"), F.col(other).alias("other")) for kind, (value, other) in SENDERS.items())
    )
    return (
        seen.select(F.inline(pairs))
        .join(F.broadcast(candidates), ["kind", "value"])
        .groupBy("kind", "value", "other")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("kind", "value")
        .agg(F.sum("n").alias("events"), F.count("other").alias("counterparts"))
        .where(F.col("events") >= least)
    )


def location_jumps(events: DataFrame, max_gap: int = 7200) -> DataFrame:
    """Successive events of a device in different countries, at most ``max_gap`` seconds apart.

    ``events`` has one row per device and second; those without a known
    country are passed over.
    """
    known = events.where("country <> 'unknown'").select("device_id", "access_ts", "country")
    day = F.floor(F.unix_seconds("access_ts") / 86400)
    rows = carry_forward(known, ["device_id"], ["access_ts"], day, {"before": F.struct("access_ts", "country")})
    gap = F.unix_seconds("access_ts") - F.unix_seconds("before.access_ts")
    return rows.where((F.col("country") != F.col("before.country")) & (gap <= max_gap)).select(
        "device_id", "access_ts", "country",
        F.col("before.access_ts").alias("from_ts"), F.col("before.country").alias("from_country"), gap.alias("gap_s"),
    )
