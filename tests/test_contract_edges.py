"""Odd input that the parser, the writers and the newer reports must treat exactly."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from soundtrail.functions.columns import digits_to_int, not_blank
from soundtrail.operators import activity, kv, parsing, plays
from soundtrail.operators.churn import churn_risk
from soundtrail.operators.events import search_conversion, type_event_store
from soundtrail.operators.tagging import tag_profiles
from soundtrail.plans import jobs
from soundtrail.schemas import EVENT_STORE
from soundtrail.sources import tables
from tests import helpers


def test_payloads_must_be_one_json_object(spark):
    # Made-up payloads; only the first and the last hold one object and nothing else.
    texts = ['{"deviceId":"d1"}', '{"deviceId":"d1"} trailing', '{"deviceId":"d1"}{"a":1}', '{"deviceId":NaN}',
             '{"deviceId":"d1"}] x', '{"deviceId":"d1"},"w":{"a":1}', '{"deviceId":"d1"},{"a":1}', ' {"deviceId":"d1"} ']
    rows = parsing.parse_logs(helpers.lines_df(spark, [helpers.line(payload=t) for t in texts])).orderBy("line_no")
    assert [r.device_id for r in rows.collect()] == ["d1", *[None] * 6, "d1"]


def test_behaviour_text_must_be_one_json_object(spark):
    """Made-up payloads: a string member counts as behaviour data only if it holds one object and nothing else."""
    inner = ['{"albumId":"9"}', '{"albumId":"9"} trailing', '{"albumId":"9"}{"a":1}', '[{"albumId":"9"}]', '{"albumId":"9","x":[[[[{}]]]]}', '{"albumId":"9","x":[[[[{}]]]]} y']
    texts = [json.dumps({"deviceId": "d", "albumId": "1", "behaviorData": t}) for t in inner]
    rows = parsing.parse_logs(helpers.lines_df(spark, [helpers.line(payload=t) for t in texts]), keep_attrs=True).orderBy("line_no").collect()
    assert [r.album_id for r in rows] == ["9", "1", "1", "1", "9", "1"]
    assert [r.attrs.get("albumId") for r in rows] == ["9", "1", "1", "1", "9", "1"]
    assert [r.attrs.get("behaviorData") for r in rows] == [None, *inner[1:4], None, inner[5]]


def test_members_keep_their_text(spark):
    """Made-up payloads with spaces, escapes, repeats and numbers that a JSON reader would write differently."""
    texts = [
        r'{"deviceId":"d", "a": {"b" : 1.0,  "c": "\u00e9}"}, "n":-0, "t":"{\"x\": 1}", "l":[1,  {"z":[]}], "m":-0.0, "behaviorData": {"p": [ 1e2 ], "a":"", "n": -05e}}',
        r'{"deviceId":"d", "a": {"b" : 1.0,  "c": "\u00e9}"}, "n":-0, "t":"{\"x\": 1}", "l":[1,  {"z":[]}], "m":-0.0, "behaviorData": {"p": [ 1e2 ], "a":"", "q":-0}}',
        '{"deviceId":"d","a":[1],"a":[ 2 ],"b":{"c":1},"b":"x","e":{}, "f":null}',
    ]
    rows = parsing.parse_logs(helpers.lines_df(spark, [helpers.line(payload=t) for t in texts]), keep_attrs=True).orderBy("line_no").collect()
    assert rows[0].reject_reason == "bad_payload"
    assert rows[1].attrs == {
        "deviceId": "d", "a": r'{"b" : 1.0,  "c": "\u00e9}"}', "n": "-0", "t": '{"x": 1}', "l": '[1,  {"z":[]}]', "m": "-0.0", "p": "[ 1e2 ]", "q": "-0"
    }
    assert rows[2].attrs == {"deviceId": "d", "a": "[ 2 ]", "b": "x", "e": "{}"}


def test_text_checks(spark):
    rows = spark.createDataFrame([("90",), ("90\n",), ("　",), ("-5",)], "x string")
    got = rows.select(digits_to_int(F.col("x")), not_blank(F.col("x"))).collect()
    assert [tuple(r) for r in got] == [(90, True), (None, True), (None, False), (-5, True)]


def test_times_beyond_any_calendar_are_dropped(spark):
    store = spark.createDataFrame([(t,) for t in ["99999999999999999", "1704067200000", "x"]], "access_time string")
    for field in EVENT_STORE.fieldNames():
        if field != "access_time":
            store = store.withColumn(field, F.lit("d"))
    assert type_event_store(store).count() == 1


def test_hours_do_not_follow_the_session_zone(spark):
    played = spark.createDataFrame([("a", 1704069000)], "album_id string, s long").select("album_id", F.timestamp_seconds("s").alias("access_ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        assert plays.hourly_album_plays(played).select(F.unix_seconds("hour_start")).first()[0] == 1704067200
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_writes_never_leave_rows_out(spark, scratch):
    table = f"{scratch}/t"
    day = lambda d, x: spark.createDataFrame([(dt.date(2024, 1, d), x)], "log_date date, x int")
    jobs.write_days(spark, day(1, 1), table)
    jobs.write_days(spark, day(2, 2), table)
    jobs.write_days(spark, day(1, 3), table)
    assert sorted(r.x for r in spark.read.parquet(table).collect()) == [2, 3]
    with pytest.raises(ValueError):
        jobs.write_days(spark, day(3, 1), table, [dt.date(2024, 1, 1)])


def test_replacing_several_days_computes_their_rows_once(spark, scratch):
    """Days without new rows are emptied, days not named are kept."""
    table, computed = f"{scratch}/t", spark.sparkContext.accumulator(0)
    days = [dt.date(2024, 1, d) for d in (1, 2, 3, 4)]
    schema = "log_date date, event_date date, x int"
    made = lambda *rows: spark.createDataFrame([(days[d], days[e], x) for d, e, x in rows], schema)
    jobs.write_days(spark, made((0, 0, 1), (0, 1, 2), (1, 1, 3), (2, 2, 4)), table, days[:3], ("event_date",))

    def counted(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    new = made((0, 0, 5), (0, 0, 6), (3, 0, 7)).mapInArrow(counted, schema)
    jobs.write_days(spark, new, table, [days[0], days[1], days[3]], ("event_date",), checked=True)
    assert computed.value == 3
    rows = spark.read.schema(schema).parquet(table).select("log_date", "event_date", "x").collect()
    assert sorted(map(tuple, rows)) == [(days[0], days[0], 5), (days[0], days[0], 6), (days[2], days[2], 4), (days[3], days[0], 7)]


ACTIVE = [("a", 1), ("a", 8), ("b", 1), ("c", 15), ("a", 29), ("b", 29)]


def active(spark):
    return spark.createDataFrame([(d, dt.date(2024, 1, n)) for d, n in ACTIVE], "device_id string, event_date date")


def test_retention_of_one_day(spark, scratch):
    table = f"{scratch}/rates"
    for _ in range(2):
        out = jobs.retention_day_job(spark, active(spark), table, "2024-01-01", 7, "2024-01-08")
        assert [tuple(map(str, r)) for r in out.collect()] == [("2024-01-01", "7", "2", "1", "0.50")]
    jobs.retention_day_job(spark, active(spark), table, "2024-01-02", 7, "2024-02-01")
    assert spark.read.parquet(table).count() == 1
    for n, end in ((-1, "2024-02-01"), (7, "2024-01-07")):
        with pytest.raises(ValueError):
            activity.retention_of_day(active(spark), "2024-01-01", n, end)


def test_weekly_growth(spark):
    got = [tuple(r)[1:] for r in activity.weekly_growth(active(spark)).orderBy("week_start").collect()]
    assert got == [(2, 2, 0, 0, 0), (1, 0, 1, 0, 1), (1, 1, 0, 0, 1), (0, 0, 0, 0, 1), (2, 0, 0, 2, 0)]


def test_counter_audit(spark):
    rows = [("albumId_1", "album_play_count", "5"), ("albumId_1", "programId_a", "5"), ("albumId_2", "album_play_count", "5"),
            ("albumId_2", "programId_a", "2"), ("albumId_3", "programId_a", "x"), ("other", "album_play_count", "9")]
    got = kv.audit_play_counters(spark.createDataFrame(rows, "key string, field string, value string")).collect()
    assert sorted(map(tuple, got)) == [("2", 5, 2, 3, 0), ("3", 0, 0, 0, 1)]


def test_program_completion(spark):
    played = spark.createDataFrame([("p", 50), ("p", 200), ("p", None), ("q", 5)], "program_id string, play_time_s int")
    catalog = spark.createDataFrame([("p", "P", "A", 100)], "program_id string, program_name string, album_name string, length_s long")
    got = {r.program_id: tuple(r)[1:] for r in plays.program_completion(played, catalog).collect()}
    assert got == {"p": ("P", "A", 3, 2, 1, 0.5, 0.75), "q": (None, None, 1, 0, 0, None, None)}


def test_numbers_keep_their_text(spark):
    # Made-up payloads with numbers that a JSON reader would write differently.
    texts = ['{"deviceId":1.50,"albumId":"v1.50","behaviorData":{"programId":1e3,"playTime":-61,"x":[1.0,{"y":2.50}]}}',
             r'{"deviceId":"a\"1.5,","behaviorData":"{\"albumId\":7.0 ,\"programId\":8}"}', '{1.5:2,"deviceId":"d"}', '{"deviceId":01.5}']
    rows = parsing.parse_logs(helpers.lines_df(spark, [helpers.line(payload=t) for t in texts]), keep_attrs=True).orderBy("line_no").collect()
    assert [(r.device_id, r.album_id, r.program_id) for r in rows] == [
        ("1.50", "v1.50", "1e3"), ('a"1.5,', "7.0", "8"), (None, None, None), (None, None, None)]
    assert rows[0].attrs == {"deviceId": "1.50", "albumId": "v1.50", "programId": "1e3", "playTime": "-61", "x": '[1.0,{"y":2.50}]'}
    assert rows[0].play_time_s == -61


def test_few_columns_can_be_parsed(spark):
    parsed = parsing.parse_logs(helpers.lines_df(spark, [helpers.line()]), only=("album_id",))
    assert parsed.columns == ["log_date", "file_path", "line_no", "reject_reason", "album_id"]
    assert "user_agent" not in parsed._jdf.queryExecution().executedPlan().toString()


def test_search_followed_by_play(spark):
    t = 1709251200  # the start of a half hour
    attributes = spark.createDataFrame(
        [("d", t, "keyword", "x"), ("d", t + 1799, "keyword", "x"), ("e", t, "keyword", "x"), ("d", t + 5000, "keyword", "y"),
         ("d", t, "other", "x")], "device_id string, at long, name string, value string",
    ).withColumn("access_ts", F.timestamp_seconds("at"))
    played = spark.createDataFrame([("d", t + 1800), ("d", t + 4999), ("e", t + 1801), (None, t + 5000)], "device_id string, at long")
    got = search_conversion(attributes, played.withColumn("access_ts", F.timestamp_seconds("at"))).collect()
    assert sorted(map(tuple, got)) == [("x", 3, 2, 2), ("y", 1, 1, 0)]


def test_stored_events_load_by_day(spark, scratch, data_root):
    store = tables.read_event_store(spark, f"{data_root}/sf0.001/event_store.parquet")
    bad = store.limit(2).withColumn("access_time", F.lit("soon"))
    for _ in range(2):
        jobs.load_event_store(store.union(bad), f"{scratch}/t", f"{scratch}/aside")
    loaded = tables.read_stored_events(spark, f"{scratch}/t")
    assert (loaded.count(), spark.read.parquet(f"{scratch}/aside").count()) == (store.count(), 2)
    profiles = tag_profiles(loaded, "2024-01-08")
    assert "PartitionFilters: [isnotnull(event_date" in profiles._jdf.queryExecution().executedPlan().toString()
    want = tag_profiles(type_event_store(store), "2024-01-08")
    assert sorted(map(tuple, profiles.collect())) == sorted(map(tuple, want.collect()))


def test_upserts_keep_few_files(spark, scratch):
    rates = lambda *rows: spark.createDataFrame(
        [(dt.date(2024, 1, d), n, a) for d, n, a in rows], "base_date date, cycle_days int, active_devices int")
    jobs.write_retention(rates((1, 1, 5), (2, 1, 6), (1, 3, 7)), f"{scratch}/rates")
    jobs.write_retention(rates((2, 1, 9), (3, 1, 8)), f"{scratch}/rates")
    found = spark.read.parquet(f"{scratch}/rates")
    assert sorted((r.cycle_days, r.base_date.day, r.active_devices) for r in found.collect()) == [(1, 1, 5), (1, 2, 9), (1, 3, 8), (3, 1, 7)]
    assert len(found.inputFiles()) == 2


def test_churn_risk_learns_from_the_past_only(spark, data_root):
    events = type_event_store(tables.read_event_store(spark, f"{data_root}/sf0.01/event_store.parquet"))
    cutoff = dt.date(2024, 2, 22)
    risk = {r.device_id: r.risk for r in churn_risk(events, cutoff).collect()}
    assert risk == {r.device_id: r.risk for r in churn_risk(events.where(F.col("event_date") < cutoff), cutoff).collect()}
    back = {r.device_id for r in events.where(F.col("event_date").between(cutoff, cutoff + dt.timedelta(6))).collect()}
    away, came = [r for d, r in risk.items() if d not in back], [r for d, r in risk.items() if d in back]
    wins = sum((a > c) + (a == c) / 2 for a in away for c in came) / (len(away) * len(came))
    assert wins >= 0.7
    assert abs(sum(risk.values()) - len(away)) <= 0.15 * len(risk)
