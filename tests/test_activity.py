import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from soundtrail.functions.columns import half_up_rate
from soundtrail.operators import activity

D = dt.date(2024, 1, 1)


def events(spark, pairs):
    return spark.createDataFrame(
        [(D + dt.timedelta(days=d), dev) for d, dev in pairs], "event_date date, device_id string"
    )


def test_retention_cases(spark):
    ev = events(spark, [(0, "a"), (0, "a"), (0, "b"), (0, "c"), (1, "a"), (1, "b"), (1, "x"), (3, "q")])
    rows = activity.retention_rate(ev, [0, 1, 2], as_of=D + dt.timedelta(days=2)).collect()
    got = {(r.base_date, r.cycle_days): (r.active_devices, r.retained_devices, r.rate) for r in rows}
    assert got[(D, 0)] == (3, 3, Decimal("1.00"))
    assert got[(D, 1)] == (3, 2, Decimal("0.67"))
    assert got[(D, 2)] == (3, 0, Decimal("0.00"))
    # D+1 with N=2 lies after as_of; day 3 is after as_of for every N >= 0.
    assert (D + dt.timedelta(days=1), 2) not in got
    assert all(k[0] != D + dt.timedelta(days=3) for k in got)


def test_default_as_of_is_latest_day(spark):
    ev = events(spark, [(0, "a"), (1, "a"), (2, "b")])
    got = {(r.base_date, r.cycle_days) for r in activity.retention_rate(ev, [1]).collect()}
    assert got == {(D, 1), (D + dt.timedelta(days=1), 1)}


def test_half_up_rounding(spark):
    df = spark.createDataFrame([(1, 8), (29, 200), (1, 3), (2, 3), (0, 5), (5, 5)], "r long, a long")
    out = [x[0] for x in df.select(half_up_rate(F.col("r"), F.col("a"))).collect()]
    assert out == [Decimal("0.13"), Decimal("0.15"), Decimal("0.33"), Decimal("0.67"), Decimal("0.00"),
                   Decimal("1.00")]


def test_negative_cycle_is_an_error(spark):
    ev = events(spark, [(0, "a")])
    with pytest.raises(ValueError):
        activity.retention_rate(ev, [-1])
    with pytest.raises(ValueError):
        activity.retained_devices(ev, D, -1)


def test_ids_compared_exactly(spark):
    ev = events(spark, [(0, "abc"), (0, " abc"), (0, "ABC"), (1, "abc")])
    counts = {r.event_date: r.active_devices for r in activity.daily_active_devices(ev).collect()}
    assert counts == {D: 3, D + dt.timedelta(days=1): 1}
    assert [r.device_id for r in activity.retained_devices(ev, D, 1).collect()] == ["abc"]


def test_rolling_windows_fill_calendar(spark):
    ev = events(spark, [(0, "a"), (1, "b"), (8, "c"), (40, "a")])
    rows = {r.event_date: (r.dau, r.wau, r.mau) for r in activity.rolling_active_devices(ev).collect()}
    assert len(rows) == 41
    assert rows[D + dt.timedelta(days=1)] == (1, 2, 2)
    assert rows[D + dt.timedelta(days=8)] == (1, 1, 3)
    assert rows[D + dt.timedelta(days=35)] == (0, 0, 1)
    assert rows[D + dt.timedelta(days=39)] == (0, 0, 0)
    assert rows[D + dt.timedelta(days=40)] == (1, 1, 1)


def test_new_device_retention(spark):
    ev = events(spark, [(0, "a"), (1, "a"), (1, "b"), (2, "b"), (3, "a")])
    got = {(r.base_date, r.cycle_days): (r.new_devices, r.retained_devices)
           for r in activity.new_device_retention(ev, [0, 1]).collect()}
    assert got[(D, 0)] == (1, 1)
    assert got[(D, 1)] == (1, 1)
    assert got[(D + dt.timedelta(days=1), 1)] == (1, 1)


def test_approximate_counts_within_five_percent(spark):
    rows = [(D + dt.timedelta(days=d % 3), f"dev{i}") for d in range(3) for i in range(d * 5000, d * 5000 + 4000 + d * 900)]
    ev = spark.createDataFrame(rows, "event_date date, device_id string")
    exact = {r.event_date: r.active_devices for r in activity.daily_active_devices(ev).collect()}
    approx = {r.event_date: r.approx_active_devices for r in activity.approx_daily_active_devices(ev).collect()}
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n


def test_album_retention(spark):
    rows = [(D, "a", "7"), (D, "b", "7"), (D, "a", "8"), (D + dt.timedelta(days=1), "a", "7"),
            (D + dt.timedelta(days=1), "b", "8"), (D + dt.timedelta(days=1), None, "7")]
    plays = spark.createDataFrame(rows, "event_date date, device_id string, album_id string")
    got = {(r.album_id, r.base_date, r.cycle_days): (r.listeners, r.returned, str(r.rate))
           for r in activity.album_retention(plays, [1]).collect()}
    assert got == {("7", D, 1): (2, 1, "0.50"), ("8", D, 1): (1, 0, "0.00")}
