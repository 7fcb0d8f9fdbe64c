"""Reports over a handful of made-up log lines and stored events, with answers worked out by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from soundtrail.plans import queries
from tests.helpers import RANGE_LINES, line, lines_df, ranges_df

STORE_COLUMNS = (
    "row_key device_id access_time ip country province city request_type behavior_flag behavior_key behavior_data "
    "album_id program_id anchor_id play_time os_name os_version model_num zong_key"
).split()


def play(device, album, program, seconds, anchor="3"):
    data = {"albumId": album, "programId": program, "anchorId": anchor, "playTime": seconds}
    return {"deviceId": device, "behaviorKey": "DFSJ400", "behaviorData": data}


def stored(device, day, **values):
    at = dt.datetime.fromisoformat(f"{day}T12:00:00+08:00").timestamp()
    row = {"row_key": f"{device} {day}", "device_id": device, "access_time": str(int(at * 1000)), "province": "P", **values}
    return tuple(row.get(c) for c in STORE_COLUMNS)


TWICE = line()  # device d1 in CountryA plays album 7 for 125 s on 7 May
LINES = {
    "2018-05-07": [
        TWICE,
        TWICE,
        line(ip="9.9.9.9", payload=play("d2", "7", "71", "400")),
        line(ip="nowhere", time="06/May/2018:23:00:00 +0800", payload=play("d2", "8", "80", "30"), agent="x"),
        line(param="pData"),
    ],
    "2018-05-08": [
        TWICE,
        line(time="08/May/2018:09:00:00 +0800", payload=play("d1", "7", "70", "2000", anchor="4")),
        line(time="08/May/2018:09:30:00 +0800", payload=play("D1", "7", "70", "abc", anchor="4"), ip="1.1.0.1"),
    ],
}
STORE = [
    stored("d1", "2018-05-07", country="CountryA"),
    stored("A", "2024-01-08", country="CountryA", album_id="1", anchor_id="9", play_time="60"),
    stored("A", "2024-01-09", country="CountryB", album_id="1", play_time="700"),
    stored("B", "2024-01-08", country="CountryA", album_id=" ", anchor_id="null", play_time="400"),
    stored("B", "2024-01-15", country="CountryA", album_id="2"),
]
MAY_6, MAY_7, MAY_8 = (dt.date(2018, 5, d) for d in (6, 7, 8))
JAN_8, JAN_9 = dt.date(2024, 1, 8), dt.date(2024, 1, 9)
ALBUM, ANCHOR, LEVEL = "interested_album_id", "interested_anchor_id", "interested_program_time_level_"
NONE, HALF = Decimal("0.00"), Decimal("0.50")

ANSWERS = {
    "reject_reason_counts": [(MAY_7, "accepted", 4), (MAY_7, "no_marker", 1), (MAY_8, "accepted", 3)],
    "late_events": [(MAY_7, MAY_6, 1), (MAY_8, MAY_7, 1)],
    "repeated_lines": [(TWICE, 3, "2018-05-07/access.log", 1, 2)],
    "unknown_location_counts": [(MAY_6, 1, 1, 0), (MAY_7, 4, 0, 1), (MAY_8, 2, 0, 0)],
    "device_os_mix": [(MAY_6, "unknown", "unknown", 1, 1), (MAY_7, "Android", "7.0", 2, 4), (MAY_8, "Android", "7.0", 2, 2)],
    "area_daily_active": [
        (MAY_6, "unknown", "unknown", 1, 1),
        (MAY_7, "CountryA", "ProvinceA", 1, 3),
        (MAY_7, "unknown", "unknown", 1, 1),
        (MAY_8, "CountryA", "ProvinceA", 1, 1),
        (MAY_8, "CountryB", "ProvinceB", 1, 1),
    ],
    "album_listeners": [(MAY_6, "8", 1, 1), (MAY_7, "7", 2, 4), (MAY_8, "7", 2, 2)],
    "anchor_play_counts": [("3", 5, 2, 3 * 125 + 400 + 30), ("4", 2, 1, 2000)],
    "play_time_histogram": [(MAY_6, "under_1", 1), (MAY_7, "0_5", 3), (MAY_7, "6_10", 1), (MAY_8, "30_plus", 1)],
    "combined_daily_active_devices": [
        (MAY_6, 1, 0, 1),
        (MAY_7, 2, 1, 2),
        (MAY_8, 2, 0, 2),
        (JAN_8, 2, 2, 0),
        (JAN_9, 1, 1, 0),
        (dt.date(2024, 1, 15), 1, 1, 0),
    ],
    "retention_by_country": [
        (MAY_7, "CountryA", 1, 1, 0, NONE),
        (MAY_7, "CountryA", 7, 1, 0, NONE),
        (JAN_8, "CountryA", 1, 2, 1, HALF),
        (JAN_8, "CountryA", 7, 2, 1, HALF),
        (JAN_9, "CountryB", 1, 1, 0, NONE),
    ],
    "tag_profile_map": [
        ("A", {ALBUM + "1": 2, ANCHOR + "9": 1, LEVEL + "0_5": 1, LEVEL + "10_20": 1}, 4),
        ("B", {ANCHOR + "null": 1}, 1),
    ],
    "top_tags_per_device": [
        ("A", 1, ALBUM + "1", 2),
        ("A", 2, ANCHOR + "9", 1),
        ("A", 3, LEVEL + "0_5", 1),
        ("A", 4, LEVEL + "10_20", 1),
        ("B", 1, ANCHOR + "null", 1),
    ],
    "tag_reach": [(ALBUM + "1", 1, 2), (ANCHOR + "9", 1, 1), (ANCHOR + "null", 1, 1), (LEVEL + "0_5", 1, 1), (LEVEL + "10_20", 1, 1)],
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("reports"))
    first, second = (lines_df(spark, values, dt.date.fromisoformat(day), f"{day}/access.log") for day, values in LINES.items())
    first.union(second).write.parquet(f"{path}/access_log.parquet")
    ranges_df(spark, RANGE_LINES).write.parquet(f"{path}/ip_range_file.parquet")
    store = spark.createDataFrame(STORE, ", ".join(f"{c} string" for c in STORE_COLUMNS))
    store.write.parquet(f"{path}/event_store.parquet")
    return path


@pytest.mark.parametrize("report", ANSWERS)
def test_report(spark, folder, report):
    got = getattr(queries, report)(spark, folder).collect()
    assert sorted(map(tuple, got), key=str) == sorted(ANSWERS[report], key=str)
