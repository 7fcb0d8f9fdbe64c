import datetime as dt

import pytest
from pyspark.sql import functions as F

from soundtrail.operators import events, parsing
from soundtrail.plans import jobs
from soundtrail.sinks.writers import replace_day
from soundtrail.sources.tables import read_event_table
from tests.helpers import RANGE_LINES, line, lines_df, ranges_df

DAY = dt.date(2018, 5, 7)
NEXT = dt.date(2018, 5, 8)


def payload(device, **inner):
    return {"deviceId": device, "behaviorKey": "DFSJ400", "behaviorData": inner}


def test_same_second_merge_keeps_latest_non_null(spark):
    values = [
        line(payload=payload("d1", albumId="7", anchorId="3")),
        line(payload=payload("d1", albumId="8")),
        line(payload=payload("Aa", albumId="1")),
        line(payload=payload("BB", albumId="2")),
    ]
    valid = parsing.valid_events(parsing.parse_logs(lines_df(spark, values)))
    rows = {r.device_id: r for r in events.merge_events(valid).collect()}
    assert (rows["d1"].album_id, rows["d1"].anchor_id, rows["d1"].merged_lines) == ("8", "3", 2)
    assert set(rows) == {"d1", "Aa", "BB"}


def test_merge_can_be_switched_off(spark):
    values = [line(payload=payload("d1", albumId="7")), line(payload=payload("d1", albumId="8"))]
    valid = parsing.valid_events(parsing.parse_logs(lines_df(spark, values)))
    assert events.merge_events(valid, merge=False).count() == 2


def _logs(spark):
    day_lines = lines_df(spark, [line(payload=payload("a", albumId="1")),
                                 line(payload=payload("b", albumId="2"), time="07/May/2018:11:00:00 +0800"),
                                 "junk"], DAY, "2018/05/07/s1/access.log")
    next_lines = lines_df(spark, [line(payload=payload("c", albumId="3"), time="08/May/2018:09:00:00 +0800"),
                                  line(payload=payload("late", albumId="4"), time="07/May/2018:23:59:00 +0800")],
                          NEXT, "2018/05/08/s1/access.log")
    return day_lines.unionByName(next_lines)


def snapshot(spark, table):
    return sorted(tuple(r) for r in read_event_table(spark, table).collect())


def test_rerun_changes_nothing_and_late_event_survives(spark, scratch):
    table = f"{scratch}/events"
    lines, rl = _logs(spark), ranges_df(spark, RANGE_LINES)
    report = jobs.ingest_log_day(spark, lines, rl, table, DAY)
    assert report.audit == [(DAY, 3, 1)]
    jobs.ingest_log_day(spark, lines, rl, table, NEXT)
    first = snapshot(spark, table)
    jobs.ingest_log_day(spark, lines, rl, table, NEXT)
    jobs.ingest_log_day(spark, lines, rl, table, NEXT)
    assert snapshot(spark, table) == first
    rows = read_event_table(spark, table).collect()
    late = [r for r in rows if r.device_id == "late"]
    assert len(late) == 1 and late[0].event_date == DAY and late[0].log_date == NEXT
    assert {r.device_id for r in rows if r.log_date == DAY} == {"a", "b"}


def test_rerun_drops_partitions_no_longer_produced(spark, scratch):
    table = f"{scratch}/events"
    rl = ranges_df(spark, RANGE_LINES)
    before = lines_df(spark, [line(payload=payload("x", albumId="1"), time="06/May/2018:10:00:00 +0800"),
                              line(payload=payload("y", albumId="1"))], DAY)
    after = lines_df(spark, [line(payload=payload("y", albumId="1"))], DAY)
    jobs.ingest_log_day(spark, before, rl, table, DAY)
    assert len(read_event_table(spark, table).collect()) == 2
    jobs.ingest_log_day(spark, after, rl, table, DAY)
    assert [r.device_id for r in read_event_table(spark, table).collect()] == ["y"]


def test_backfill_equals_day_by_day(spark, scratch):
    lines, rl = _logs(spark), ranges_df(spark, RANGE_LINES)
    jobs.ingest_log_days(spark, lines, rl, f"{scratch}/a")
    jobs.ingest_log_day(spark, lines, rl, f"{scratch}/b", DAY)
    jobs.ingest_log_day(spark, lines, rl, f"{scratch}/b", NEXT)
    assert snapshot(spark, f"{scratch}/a") == snapshot(spark, f"{scratch}/b")


def test_missing_or_invalid_day_is_an_error(spark, scratch):
    lines, rl = _logs(spark), ranges_df(spark, RANGE_LINES)
    with pytest.raises(ValueError):
        jobs.ingest_log_day(spark, lines, rl, f"{scratch}/t", dt.date(2018, 5, 9))
    with pytest.raises(ValueError):
        jobs.ingest_log_day(spark, lines, rl, f"{scratch}/t", "2018-05-32")


def test_quarantine_keeps_raw_rejected_lines(spark, scratch):
    lines, rl = _logs(spark), ranges_df(spark, RANGE_LINES)
    jobs.ingest_log_days(spark, lines, rl, f"{scratch}/ev", quarantine=f"{scratch}/q")
    q = spark.read.parquet(f"{scratch}/q").collect()
    assert [(r.value, r.reject_reason) for r in q] == [("junk", "no_marker")]


def test_event_table_scan_prunes_partitions(spark, scratch):
    table = f"{scratch}/events"
    jobs.ingest_log_days(spark, _logs(spark), ranges_df(spark, RANGE_LINES), table)
    df = read_event_table(spark, table, DAY, NEXT, ["device_id"])
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert sorted(r.device_id for r in df.collect()) == ["a", "b", "late"]


def test_merged_read_across_folders(spark, scratch):
    table = f"{scratch}/events"
    rl = ranges_df(spark, RANGE_LINES)
    first = lines_df(spark, [line(payload=payload("d1", albumId="7", anchorId="3"))] * 2, DAY)
    # The same event again, resent in the next day's folder with another album.
    again = lines_df(spark, [line(payload=payload("d1", albumId="8"))], NEXT, "2018/05/08/s1/access.log")
    jobs.ingest_log_days(spark, first.unionByName(again), rl, table)
    assert read_event_table(spark, table).count() == 2
    merged = jobs.read_merged_events(spark, table, DAY, NEXT, ["album_id", "anchor_id"]).collect()
    assert [(r.album_id, r.anchor_id, r.log_date, r.merged_lines) for r in merged] == [("8", "3", NEXT, 3)]


def test_failed_rerun_leaves_the_day_as_it_was(spark, scratch):
    rows = spark.range(3).withColumn("log_date", F.lit(DAY))
    replace_day(rows, scratch, DAY)
    broken = rows.withColumn("id", F.when(F.col("id") < 2, F.col("id")).otherwise(F.raise_error(F.lit("broken")).cast("long")))
    with pytest.raises(Exception, match="broken"):
        replace_day(broken, scratch, DAY)
    assert spark.read.parquet(scratch).count() == 3
    replace_day(rows.limit(1), scratch, DAY)
    assert spark.read.parquet(scratch).count() == 1


def test_open_payload_members_survive_the_ingest(spark, scratch):
    values = [line(payload=payload("d1", keyword="jazz", mood="calm")), line(payload=payload("d1", keyword="blues"))]
    for _ in range(2):
        jobs.ingest_log_days(
            spark, lines_df(spark, values, DAY), ranges_df(spark, RANGE_LINES), f"{scratch}/events", attributes=f"{scratch}/members"
        )
    members = {r.name: r.value for r in spark.read.parquet(f"{scratch}/members").where("name in ('keyword', 'mood')").collect()}
    assert members == {"keyword": "blues", "mood": "calm"}
