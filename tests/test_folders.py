"""Ingest of log folders with late files, and the daily device summaries it writes."""

import datetime as dt
from pathlib import Path

import pytest

from soundtrail.operators.summaries import device_summaries, range_active_devices, read_device_summaries
from soundtrail.plans import jobs
from soundtrail.sources.tables import read_event_table
from tests.helpers import RANGE_LINES, line, ranges_df


def ship(root, path, lines):
    target = Path(root, path)
    target.parent.mkdir(parents=True, exist_ok=True)
    target.write_text("".join(f"{x}\n" for x in lines), encoding="utf-8")


def event(device, second=0, day=7, **inner):
    """A made-up log line of one device."""
    return line(time=f"{day:02}/May/2018:10:00:{second:02} +0800", payload={"deviceId": device, "behaviorKey": "x", "behaviorData": inner})


def test_late_files_join_their_folder(spark, scratch):
    root, table, ledger, summaries = (f"{scratch}/{n}" for n in ("logs", "table", "ledger", "summaries"))
    places = ranges_df(spark, RANGE_LINES)
    run = lambda: jobs.ingest_log_folders(spark, root, places, table, ledger, summaries=summaries)
    ship(root, "2018/05/07/s1/access.log", [event("a", albumId="1"), "", "junk"])
    ship(root, "2018/05/08/s1/access.log", [event("b", day=8), event("a", 5, day=7)])
    assert [a[1:] for a in run().audit] == [(3, 2), (2, 0)]
    assert run() is None

    ship(root, "2018/05/07/s1/access.log.resend", [event("a", anchorId="3"), event("c", 1)])
    ship(root, "2018/05/09/s1/access.log", [])
    assert [a[0] for a in run().audit] == [dt.date(2018, 5, 7)]
    assert run() is None
    rows = {(r.device_id, r.access_ts.second, r.log_date.day): r for r in read_event_table(spark, table).collect()}
    assert set(rows) == {("a", 0, 7), ("c", 1, 7), ("b", 0, 8), ("a", 5, 8)}
    merged = rows["a", 0, 7]
    assert (merged.merged_lines, merged.album_id, merged.anchor_id) == (2, "1", "3")

    spans = range_active_devices(read_device_summaries(spark, summaries)).collect()
    assert {(r.start_date.day, r.end_date.day): r.approx_active_devices for r in spans} == {(7, 7): 2, (7, 8): 3, (8, 8): 1}


def test_missing_root(spark, scratch):
    with pytest.raises(FileNotFoundError):
        jobs.ingest_log_folders(spark, f"{scratch}/none", ranges_df(spark, RANGE_LINES), f"{scratch}/t", f"{scratch}/l")


def test_summaries_of_many_devices(spark, scratch):
    """Within 5% for every span, whatever the partitioning and however often a day was loaded."""
    day = lambda n: dt.date(2024, 1, n)
    ids = spark.range(60_000).selectExpr("cast(id as string) device_id", "explode(array(1, 3)) n").where("n = 1 or device_id % 2 = 0")
    more = spark.range(50_000, 90_000).selectExpr("cast(id as string) device_id", "2 n")
    events = ids.union(more).selectExpr("device_id", "date_add(date'2023-12-31', n) event_date")
    exact = {(1, 1): 60_000, (1, 2): 90_000, (1, 3): 90_000, (2, 2): 40_000, (2, 3): 65_000, (3, 3): 30_000}
    results = []
    for parts in (1, 7):
        table = f"{scratch}/s{parts}"
        jobs.write_days(spark, device_summaries(events.repartition(parts)), table)
        if parts == 7:
            jobs.write_days(spark, device_summaries(events.where(f"event_date = '{day(2)}'")), table)
        spans = range_active_devices(read_device_summaries(spark, table)).collect()
        results.append({(r.start_date.day, r.end_date.day): r.approx_active_devices for r in spans})
    assert results[0] == results[1] and set(exact) == set(results[0])
    assert all(abs(results[0][k] - n) <= 0.05 * n for k, n in exact.items())
    assert read_device_summaries(spark, f"{scratch}/s1", day(2), day(3)).count() == 2
