"""Which devices are likely to stay away, learned from how earlier ones behaved."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soundtrail.sources.tables import parse_day

HISTORY_DAYS, AWAY_DAYS = 28, 7
# Weeks before the cutoff whose outcome is already known and learned from.
LEARN_WEEKS = 3
# A group of devices is trusted like this many devices of the average.
PRIOR = 20


def _habits(days: DataFrame, until: dt.date) -> DataFrame:
    """Per device active in the 28 days before ``until``: days since the last visit and active days, in classes."""
    seen = days.where(F.col("event_date").between(until - dt.timedelta(HISTORY_DAYS), until - dt.timedelta(1)))
    return seen.groupBy("device_id").agg(
        F.floor(F.log2(F.date_diff(F.lit(until), F.max("event_date")))).alias("idle"),
        F.count(F.lit(1)).alias("active"),
    )


def churn_risk(events: DataFrame, cutoff, learn_weeks: int = LEARN_WEEKS) -> DataFrame:
    """Per device active in the 28 days before ``cutoff``: the chance that it stays away for the next seven.

    Devices are classed by how long ago and on how many days they were
    active. The risk of a class is the share of its devices that stayed away
    in earlier weeks, drawn towards the overall share where it is small.
    Events from ``cutoff`` on have no influence. Without any earlier week to
    learn from the risk is 0.5.
    """
    cutoff = parse_day(cutoff)
    days = events.where(F.col("event_date") < F.lit(cutoff)).select("device_id", "event_date").distinct()
    past = None
    for week in range(1, learn_weeks + 1):
        start = cutoff - dt.timedelta(AWAY_DAYS * week)
        back = days.where(F.col("event_date").between(start, start + dt.timedelta(AWAY_DAYS - 1)))
        back = back.select("device_id", F.lit(0).alias("_away")).distinct()
        known = _habits(days, start).join(back, "device_id", "left")
        past = known if past is None else past.union(known)
    away = F.sum(F.coalesce("_away", F.lit(1)))
    classes = past.groupBy("idle", "active").agg(away.alias("away"), F.count(F.lit(1)).alias("n"))
    share = classes.agg(F.coalesce(F.sum("away") / F.sum("n"), F.lit(0.5))).scalar()
    risk = (F.coalesce("away", F.lit(0)) + PRIOR * share) / (F.coalesce("n", F.lit(0)) + PRIOR)
    # There are at most 5 x 28 classes, whatever the number of devices.
    found = _habits(days, cutoff).join(F.broadcast(classes), ["idle", "active"], "left")
    return found.select("device_id", risk.alias("risk"))
