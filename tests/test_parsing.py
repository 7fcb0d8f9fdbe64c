"""Parsing rules, one changed detail of a canonical line at a time.

Every line and payload here is made up for the tests; many are corrupted on
purpose.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from soundtrail.operators import geo, parsing
from tests.helpers import CANON_PAYLOAD, RANGE_LINES, b64, line, lines_df, ranges_df


def parse_one(spark, value, with_geo=False):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES)) if with_geo else None
    rows = parsing.parse_logs(lines_df(spark, [value]), rt).collect()
    assert len(rows) == 1
    return rows[0]


def test_canonical_line(spark):
    r = parse_one(spark, line(), with_geo=True)
    assert r.reject_reason is None
    assert r.device_id == "d1"
    assert int(r.access_ts.replace(tzinfo=dt.timezone.utc).timestamp()) * 1000 == 1525658400000
    assert r.event_date == dt.date(2018, 5, 7)
    assert (r.request_type, r.behavior_flag, r.behavior_key) == ("GET", "bData", "DFSJ400")
    assert (r.album_id, r.program_id, r.anchor_id, r.play_time_s) == ("7", "70", "3", 125)
    assert (r.os_name, r.os_version, r.model_num) == ("Android", "7.0", "NRD90M")
    assert (r.country, r.province, r.city) == ("CountryA", "ProvinceA", "CityA")


def test_trailing_pipe_and_missing_padding_are_accepted(spark):
    assert parse_one(spark, line() + "|").reject_reason is None
    unpadded = line(request=f"GET /log?bData={b64(CANON_PAYLOAD).rstrip('=')} HTTP/1.1")
    assert parse_one(spark, unpadded).device_id == "d1"


@pytest.mark.parametrize(
    "value",
    [
        "|".join(line().split("|")[:7]),
        line() + "|x|y",
        line(agent=""),
    ],
)
def test_field_count(spark, value):
    assert parse_one(spark, value).reject_reason == "field_count"


def test_no_marker(spark):
    assert parse_one(spark, "   ").reject_reason == "no_marker"
    assert parse_one(spark, line(param="pData")).reject_reason == "no_marker"


def test_pdata_with_marker_elsewhere_is_kept(spark):
    r = parse_one(spark, line(param="pData", field1="bData"))
    assert r.reject_reason is None and r.behavior_flag == "pData"


def test_get_anywhere_in_line(spark):
    assert parse_one(spark, line(method="POST", field1="GET")).request_type == "GET"
    assert parse_one(spark, line(method="POST")).request_type == "POST"


@pytest.mark.parametrize("session_tz", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_local_day_ignores_session_zone(spark, session_tz):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", session_tz)
    try:
        early = parse_one(spark, line(time="07/May/2018:00:00:00 +0800"))
        late = parse_one(spark, line(time="07/May/2018:23:59:59 +0800"))
        utc = parse_one(spark, line(time="06/May/2018:16:00:00 +0000"))
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert early.event_date == late.event_date == utc.event_date == dt.date(2018, 5, 7)


@pytest.mark.parametrize(
    "time",
    ["32/May/2018:10:00:00 +0800", "[07/May/2018:10:00:00 +0800]", "07/MAY/2018:10:00:00 +0800",
     "07/May/2018:24:00:00 +0800", "29/Feb/2018:10:00:00 +0800"],
)
def test_bad_time(spark, time):
    assert parse_one(spark, line(time=time)).reject_reason == "bad_time"


def test_members_are_kept_whole_and_last_repeat_wins(spark):
    payload = '{"deviceId":"d0","deviceId":"d1","behaviorKey":"DFSJ400","zongKey":"a=b"}'
    r = parse_one(spark, line(payload=payload))
    assert (r.device_id, r.zong_key) == ("d1", "a=b")


@pytest.mark.parametrize(
    "payload",
    [{"behaviorKey": "DFSJ400"}, {"deviceId": "", "behaviorKey": "x"}, {"deviceId": None}],
)
def test_no_device(spark, payload):
    assert parse_one(spark, line(payload=payload)).reject_reason == "no_device"


@pytest.mark.parametrize(
    "req",
    [
        "GET /log?bData=!!! HTTP/1.1",
        f"GET /log?bData={b64(CANON_PAYLOAD).rstrip('=')}%3D HTTP/1.1",
        f"GET /log?bData={b64(CANON_PAYLOAD)}&x=1 HTTP/1.1",
        f"GET /log?bData={b64(CANON_PAYLOAD)}",
        f"GET /log?bData={b64('[1, 2]')} HTTP/1.1",
    ],
)
def test_bad_payload(spark, req):
    assert parse_one(spark, line(request=req)).reject_reason == "bad_payload"


def test_behavior_data_not_json_keeps_event(spark):
    r = parse_one(spark, line(payload={"deviceId": "d1", "behaviorData": "oops{"}))
    assert r.reject_reason is None and r.album_id is None and r.os_name == "Android"


def test_behavior_data_as_string_and_inner_wins(spark):
    inner = '{"albumId":"8","playTime":" 90"}'
    r = parse_one(spark, line(payload={"deviceId": "d1", "albumId": "7", "behaviorData": inner}))
    assert r.album_id == "8" and r.play_time_s is None


def test_client_access_time_does_not_move_the_event(spark):
    r = parse_one(spark, line(payload={"deviceId": "d1", "accessTime": "1", "ip": "9.9.9.9"}))
    assert r.event_date == dt.date(2018, 5, 7) and r.ip == "1.0.1.5"


@pytest.mark.parametrize(
    "agent,expected",
    [
        ("a; b; Android 7.0", ("Android", "7.0", None)),
        ("curl/8.0", (None, None, None)),
        ("App/1.0 (Phone; OS 17.1; Scale/3.00)", (None, None, None)),
        ("App/1.0 (Linux; U; OS 17.1; Tab Build/X1/2)", ("OS", "17.1", "X1")),
        ("x; y; Android  10; M/ABC", (None, None, "ABC")),
    ],
)
def test_device_info(spark, agent, expected):
    r = parse_one(spark, line(agent=agent))
    assert (r.os_name, r.os_version, r.model_num) == expected


def test_play_time_forms(spark):
    values = {"12.5": None, "abc": None, "-61": -61, "+5": 5, "90": 90}
    for text, expected in values.items():
        payload = {"deviceId": "d1", "behaviorData": {"playTime": text}}
        assert parse_one(spark, line(payload=payload)).play_time_s == expected, text
    number = '{"deviceId":"d1","behaviorData":{"playTime":300}}'
    assert parse_one(spark, line(payload=number)).play_time_s == 300


def test_every_line_gives_one_row(spark):
    values = [line(), "", "|||", "garbage bData", line(time="x"), None, line() + "|"]
    parsed = parsing.parse_logs(lines_df(spark, values))
    assert parsed.count() == len(values)


def test_filter_does_not_duplicate_json_decoding(spark):
    valid = parsing.valid_events(parsing.parse_logs(lines_df(spark, [line()])))
    plan = valid._jdf.queryExecution().executedPlan().toString()
    # Two decode the members; two each check what follows a deeply nested object.
    assert plan.count("from_json(") == 6
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_payload_attrs_map(spark):
    payload = ('{"deviceId":"d0","deviceId":"d1","zongKey":"","accessTime":"1",'
               '"albumId":"7","behaviorData":{"albumId":"8","x":{"y":1}}}')
    df = parsing.with_payload(parsing.with_payload_text(parsing.split_log_lines(lines_df(spark, [line(payload=payload)]))), keep_attrs=True)
    attrs = df.collect()[0].attrs
    assert attrs["deviceId"] == "d1" and attrs["albumId"] == "8" and attrs["accessTime"] == "1"
    assert "zongKey" not in attrs and attrs["x"] == '{"y":1}'


def test_parse_logs_can_keep_attrs(spark):
    rows = parsing.parse_logs(lines_df(spark, [line(), "junk"]), keep_attrs=True).orderBy("line_no").collect()
    assert rows[0].attrs["behaviorKey"] == "DFSJ400" and rows[0].attrs["albumId"] == "7"
    assert rows[1].attrs is None
