"""Builders for made-up log lines used by the tests."""

from __future__ import annotations

import base64
import datetime as dt
import json

from pyspark.sql import types as T

CANON_AGENT = "Dalvik/2.1.0 (Linux; U; Android 7.0; Phone Build/NRD90M)"
CANON_PAYLOAD = {
    "deviceId": "d1",
    "behaviorKey": "DFSJ400",
    "behaviorData": {"albumId": "7", "programId": "70", "anchorId": "3", "playTime": "125"},
}


def b64(payload) -> str:
    text = payload if isinstance(payload, str) else json.dumps(payload, separators=(",", ":"))
    return base64.b64encode(text.encode("utf-8")).decode("ascii")


def line(
    ip="1.0.1.5",
    time="07/May/2018:10:00:00 +0800",
    payload=None,
    request=None,
    agent=CANON_AGENT,
    method="GET",
    param="bData",
    field1="-",
) -> str:
    """A log line in the app's format (all values made up for the tests)."""
    if request is None:
        request = f"{method} /log?{param}={b64(payload or CANON_PAYLOAD)} HTTP/1.1"
    return "|".join([ip, field1, "-", time, request, "200", "0", agent])


def lines_df(spark, values, log_date=dt.date(2018, 5, 7), path="2018/05/07/s1/access.log"):
    rows = [(log_date, path, i + 1, v) for i, v in enumerate(values)]
    schema = T.StructType(
        [
            T.StructField("log_date", T.DateType()),
            T.StructField("file_path", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("value", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def ranges_df(spark, values):
    schema = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())])
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], schema)


# Two made-up ranges; the second spans three /16 blocks.
RANGE_LINES = [
    "1.0.1.0|1.0.3.255|16777472|16778239|-|CountryA|ProvinceA|CityA",
    "1.0.255.0|1.2.0.255|16842496|16908543|-|CountryB|ProvinceB|CityB",
]
