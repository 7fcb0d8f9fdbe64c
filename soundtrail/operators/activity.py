"""Active devices and retention.

A device is active on a day when it has at least one event on that day,
whatever the event kind. Retention for base day D and cycle N is the share of
the devices active on D that are active again exactly on D + N.

Most operators here group the (day, device) pairs by device into the set of
days the device was active. That set is bounded by the calendar span of the
input, not by traffic (``collect_set`` also pre-aggregates in each map task,
so a device that sends a third of all events still yields one short array),
and one shuffle by device then answers every (D, N) at once without a join.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.columns import half_up_rate
from soundtrail.sources.tables import parse_day

DEFAULT_CYCLES = (1, 3, 7)


def _check_cycles(cycles: Iterable[int]) -> list[int]:
    out = [int(n) for n in cycles]
    if not out:
        raise ValueError("at least one cycle is needed")
    bad = [n for n in out if n < 0]
    if bad:
        raise ValueError(f"cycles must be >= 0, got {bad}")
    return sorted(set(out))


def active_devices(events: DataFrame) -> DataFrame:
    """Distinct (event_date, device_id) pairs; ids compared exactly."""
    return events.select("device_id", "event_date").distinct().select("event_date", "device_id")


def daily_active_devices(events: DataFrame) -> DataFrame:
    """Exact number of distinct devices active per day."""
    return active_devices(events).groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_devices")
    )


def approx_daily_active_devices(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of daily active devices.

    With ``rsd`` 0.01 the relative standard error is 1%, so estimates fall
    within 5% of the exact count; sketches merge independently of row order
    and partitioning.
    """
    return events.groupBy("event_date").agg(
        F.approx_count_distinct("device_id", rsd).cast("double").alias("approx_active_devices")
    )


def device_days(events: DataFrame) -> DataFrame:
    """One row per device: ``days``, the set of days it was active."""
    return events.groupBy("device_id").agg(F.collect_set("event_date").alias("days"))


def _resolve_as_of(events: DataFrame, as_of) -> Column:
    if as_of is not None:
        return F.lit(parse_day(as_of))
    return events.agg(F.max("event_date")).scalar()


def retained_devices(events: DataFrame, day, n: int) -> DataFrame:
    """Devices active on ``day`` and again exactly ``n`` days later."""
    if n < 0:
        raise ValueError("n must be >= 0")
    d = parse_day(day)
    base = events.where(F.col("event_date") == F.lit(d)).select("device_id")
    later = events.where(F.col("event_date") == F.date_add(F.lit(d), n)).select("device_id")
    return base.distinct().join(later, "device_id", "left_semi")


def retention_of_day(events: DataFrame, day, n: int, as_of) -> DataFrame:
    """The row of :func:`retention_rate` for one base day and delay, from those two days only."""
    base, last = parse_day(day), parse_day(as_of)
    if n < 0 or (last - base).days < n:
        raise ValueError("the delay must be 0 or more and end by the day of the run")
    back = F.date_add(F.lit(base), n)
    per_device = (
        events.where((F.col("event_date") == F.lit(base)) | (F.col("event_date") == back))
        .groupBy("device_id")
        .agg(F.max(F.col("event_date") == F.lit(base)).alias("active"), F.max(F.col("event_date") == back).alias("back"))
        .where("active")
    )
    counts = per_device.agg(F.count(F.lit(1)).alias("active_devices"), F.count_if("back").alias("retained_devices"))
    return counts.where("active_devices > 0").select(
        F.lit(base).alias("base_date"),
        F.lit(n).cast("int").alias("cycle_days"),
        "active_devices",
        "retained_devices",
        half_up_rate(F.col("retained_devices"), F.col("active_devices")).alias("rate"),
    )


def weekly_growth(events: DataFrame) -> DataFrame:
    """Per week from Monday: active devices, split into new, kept and won back, and those lost.

    Each device is reduced to its weeks once; a week then gets the sums of
    what its devices did. Weeks without activity have a row too.
    """
    week = F.date_trunc("week", F.col("event_date")).cast("date")
    per_device = events.groupBy("device_id").agg(F.sort_array(F.collect_set(week)).alias("weeks"))
    steps = F.flatten(
        F.transform(
            "weeks",
            lambda w, i: F.array(
                F.struct(
                    w.alias("week_start"),
                    F.lit(1).alias("active"),
                    (i == 0).cast("int").alias("new"),
                    F.coalesce(F.get("weeks", i - 1) == F.date_sub(w, 7), F.lit(False)).cast("int").alias("kept"),
                    F.lit(0).alias("lost"),
                ),
                F.struct(
                    F.date_add(w, 7).alias("week_start"),
                    F.lit(0).alias("active"),
                    F.lit(0).alias("new"),
                    F.lit(0).alias("kept"),
                    (~F.coalesce(F.get("weeks", i + 1) == F.date_add(w, 7), F.lit(False))).cast("int").alias("lost"),
                ),
            ),
        )
    )
    sums = per_device.select(F.inline(steps)).groupBy("week_start").agg(
        *[F.sum(c).alias(c) for c in ("active", "new", "kept", "lost")]
    )
    span = events.agg(F.min(week).alias("a"), F.max(week).alias("b"))
    weeks = span.where("a is not null").select(F.explode(F.expr("sequence(a, b, interval 7 days)")).alias("week_start"))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint")
    return weeks.join(sums, "week_start", "left").select(
        "week_start",
        count(F.col("active")).alias("active_devices"),
        count(F.col("new")).alias("new_devices"),
        count(F.col("kept")).alias("kept_devices"),
        count(F.col("active") - F.col("new") - F.col("kept")).alias("won_back_devices"),
        count(F.col("lost")).alias("lost_devices"),
    )


def retention_rate(
    events: DataFrame, cycles: Iterable[int] = DEFAULT_CYCLES, as_of=None
) -> DataFrame:
    """N-day retention of every base day, for every cycle N with D + N <= as_of.

    ``as_of`` defaults to the latest event_date of the input. The cohort is
    every device active on D. ``rate`` is rounded half up to two decimals
    with integer arithmetic.
    """
    ns = _check_cycles(cycles)
    limit = _resolve_as_of(events, as_of)
    per_device = device_days(events.select("device_id", "event_date"))
    rows = per_device.select("days", F.explode("days").alias("base_date"))
    rows = rows.select(
        "days", "base_date", F.explode(F.array(*[F.lit(n) for n in ns])).alias("cycle_days")
    )
    target = F.date_add(F.col("base_date"), F.col("cycle_days"))
    rows = rows.where(target <= limit)
    out = rows.groupBy("base_date", "cycle_days").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if(F.array_contains(F.col("days"), target)).alias("retained_devices"),
    )
    return out.withColumn(
        "rate", half_up_rate(F.col("retained_devices"), F.col("active_devices"))
    ).select("base_date", F.col("cycle_days").cast("int"), "active_devices", "retained_devices", "rate")


def new_device_retention(
    events: DataFrame, cycles: Iterable[int] = DEFAULT_CYCLES, as_of=None
) -> DataFrame:
    """Retention of each day's new devices (first active on that day)."""
    ns = _check_cycles(cycles)
    limit = _resolve_as_of(events, as_of)
    per_device = device_days(events.select("device_id", "event_date"))
    rows = per_device.select(
        "days",
        F.array_min("days").alias("base_date"),
        F.explode(F.array(*[F.lit(n) for n in ns])).alias("cycle_days"),
    )
    target = F.date_add(F.col("base_date"), F.col("cycle_days"))
    rows = rows.where(target <= limit)
    out = rows.groupBy("base_date", "cycle_days").agg(
        F.count(F.lit(1)).alias("new_devices"),
        F.count_if(F.array_contains(F.col("days"), target)).alias("retained_devices"),
    )
    return out.withColumn(
        "rate", half_up_rate(F.col("retained_devices"), F.col("new_devices"))
    ).select("base_date", F.col("cycle_days").cast("int"), "new_devices", "retained_devices", "rate")


def retention_by_country(
    events: DataFrame, cycles: Iterable[int] = (1, 7), as_of=None
) -> DataFrame:
    """Retention of (base day, country) cohorts.

    A device is in cohort (D, country) when it has an event on D with that
    country; it is retained when it is active anywhere on D + N. One shuffle
    by device gathers its active days and its (day, country) pairs, both
    bounded by the calendar and the countries rather than by traffic, and
    every cohort and cycle is answered from them without a join.
    """
    ns = _check_cycles(cycles)
    limit = _resolve_as_of(events, as_of)
    per_device = events.groupBy("device_id").agg(
        F.collect_set("event_date").alias("days"),
        F.collect_set(F.struct("event_date", "country")).alias("cohorts"),
    )
    rows = per_device.select("days", F.explode("cohorts").alias("c")).select(
        "days",
        F.col("c.event_date").alias("base_date"),
        F.col("c.country").alias("country"),
        F.explode(F.array(*[F.lit(n) for n in ns])).alias("cycle_days"),
    )
    target = F.date_add(F.col("base_date"), F.col("cycle_days"))
    out = rows.where(target <= limit).groupBy("base_date", "country", "cycle_days").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if(F.array_contains(F.col("days"), target)).alias("retained_devices"),
    )
    return out.withColumn(
        "rate", half_up_rate(F.col("retained_devices"), F.col("active_devices"))
    ).select(
        "base_date",
        "country",
        F.col("cycle_days").cast("int"),
        "active_devices",
        "retained_devices",
        "rate",
    )


def rolling_active_devices(events: DataFrame) -> DataFrame:
    """Daily, weekly (7-day) and monthly (30-day) active devices for every day.

    Every calendar day from the first to the last event_date gets a row, days
    without activity included. A device counts toward day E for the window
    when it was active on any day in [E - 6, E] (weekly) or [E - 29, E]
    (monthly).
    """
    pairs = events.select("device_id", "event_date")
    bounds = pairs.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    hi = pairs.agg(F.max("event_date")).scalar()
    per_device = device_days(pairs)
    covered = F.array_distinct(
        F.flatten(F.transform(F.col("days"), lambda d: F.sequence(d, F.date_add(d, 29))))
    )
    rows = per_device.select("days", F.explode(covered).alias("event_date"))
    rows = rows.where(F.col("event_date") <= hi)
    e = F.col("event_date")
    in_week = F.exists(F.col("days"), lambda d: (d <= e) & (d >= F.date_sub(e, 6)))
    agg = rows.groupBy("event_date").agg(
        F.count_if(F.array_contains(F.col("days"), e)).alias("dau"),
        F.count_if(in_week).alias("wau"),
        F.count(F.lit(1)).alias("mau"),
    )
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    out = calendar.join(agg, "event_date", "left")
    return out.select(
        "event_date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("dau", "wau", "mau")],
    )


def combined_daily_active_devices(store_events: DataFrame, log_events: DataFrame) -> DataFrame:
    """Daily active devices over two event sources, each device once per day."""
    both = store_events.select(
        "event_date", "device_id", F.lit(True).alias("in_store"), F.lit(False).alias("in_logs")
    ).unionByName(
        log_events.select(
            "event_date", "device_id", F.lit(False).alias("in_store"), F.lit(True).alias("in_logs")
        )
    )
    per_device = both.groupBy("event_date", "device_id").agg(
        F.max("in_store").alias("in_store"), F.max("in_logs").alias("in_logs")
    )
    return per_device.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_devices"),
        F.count_if("in_store").alias("from_store"),
        F.count_if("in_logs").alias("from_logs"),
    )


def return_rate(
    plays: DataFrame, item: str, cycles: Iterable[int] = DEFAULT_CYCLES, as_of=None
) -> DataFrame:
    """Share of an item's listeners on day D who play the same item exactly N days later.

    ``item`` is a play column such as ``album_id`` or ``anchor_id``; plays
    without a device or item are ignored. Plays are grouped by (device, item)
    into the set of days the device played the item; like device day sets
    this is bounded by the calendar, and one shuffle answers every
    (item, D, N). ``as_of`` defaults to the latest play day.
    """
    ns = _check_cycles(cycles)
    pairs = plays.where(F.col("device_id").isNotNull() & F.col(item).isNotNull()).select(
        "device_id", item, "event_date"
    )
    limit = _resolve_as_of(pairs, as_of)
    per_pair = pairs.groupBy("device_id", item).agg(F.collect_set("event_date").alias("days"))
    rows = per_pair.select(item, "days", F.explode("days").alias("base_date"))
    rows = rows.select(
        item, "days", "base_date", F.explode(F.array(*[F.lit(n) for n in ns])).alias("cycle_days")
    )
    target = F.date_add(F.col("base_date"), F.col("cycle_days"))
    out = rows.where(target <= limit).groupBy(item, "base_date", "cycle_days").agg(
        F.count(F.lit(1)).alias("listeners"),
        F.count_if(F.array_contains(F.col("days"), target)).alias("returned"),
    )
    return out.withColumn("rate", half_up_rate(F.col("returned"), F.col("listeners"))).select(
        item, "base_date", F.col("cycle_days").cast("int"), "listeners", "returned", "rate"
    )


def album_retention(plays: DataFrame, cycles: Iterable[int] = DEFAULT_CYCLES, as_of=None) -> DataFrame:
    """Return rate of each album's listeners (see :func:`return_rate`)."""
    return return_rate(plays, "album_id", cycles, as_of)


def anchor_retention(plays: DataFrame, cycles: Iterable[int] = DEFAULT_CYCLES, as_of=None) -> DataFrame:
    """Return rate of each anchor's listeners (see :func:`return_rate`)."""
    return return_rate(plays, "anchor_id", cycles, as_of)


def device_lifetimes(events: DataFrame, silence: int = 28) -> DataFrame:
    """Share of devices still in use after each number of days (the Kaplan-Meier estimate).

    A device has left when it was not active in the last ``silence`` days; its
    age then is the number of days from its first to its last active day. The
    others are followed until the cutoff before those days and count as at risk
    up to their age there, so they neither shorten nor lengthen the estimate.
    Devices first seen after the cutoff are left aside.
    """
    devices = events.groupBy("device_id").agg(F.min("event_date").alias("first"), F.max("event_date").alias("last"))
    cutoff = F.date_sub(F.lit(events.agg(F.max("event_date")).scalar()), silence)
    left = F.col("last") <= cutoff
    age = F.date_diff(F.when(left, F.col("last")).otherwise(cutoff), F.col("first"))
    ages = (
        devices.where(F.col("first") <= cutoff)
        .groupBy(age.alias("age_days"))
        .agg(F.count(F.lit(1)).alias("devices"), F.count_if(left).alias("left_devices"))
    )
    # One row per age in days is left here, so a single task can add them up.
    at_risk = F.sum("devices").over(Window.orderBy(F.desc("age_days")))
    stay = 1 - F.col("left_devices") / F.col("at_risk")
    return (
        ages.withColumn("at_risk", at_risk)
        .where("left_devices > 0")
        .select("age_days", "at_risk", "left_devices", F.product(stay).over(Window.orderBy("age_days")).alias("survival"))
    )
