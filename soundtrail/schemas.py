"""Schemas of the inputs and of the event table."""

from __future__ import annotations

from pyspark.sql import types as T

ACCESS_LOG = T.StructType(
    [
        T.StructField("log_date", T.DateType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

LOG_STREAM = T.StructType(
    [
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

IP_RANGE_FILE = T.StructType(
    [T.StructField("line_no", T.LongType()), T.StructField("value", T.StringType())]
)

KV_STORE = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)

# Stored event rows from earlier loads: every value is text.
EVENT_STORE_COLUMNS = [
    "row_key",
    "device_id",
    "access_time",
    "ip",
    "country",
    "province",
    "city",
    "request_type",
    "behavior_flag",
    "behavior_key",
    "behavior_data",
    "album_id",
    "program_id",
    "anchor_id",
    "play_time",
    "os_name",
    "os_version",
    "model_num",
    "zong_key",
]
EVENT_STORE = T.StructType([T.StructField(c, T.StringType()) for c in EVENT_STORE_COLUMNS])

# Columns of a parsed event, in output order (without the line identity).
EVENT_VALUE_COLUMNS = [
    "ip",
    "country",
    "province",
    "city",
    "request_type",
    "behavior_flag",
    "behavior_key",
    "zong_key",
    "album_id",
    "program_id",
    "anchor_id",
    "play_time_s",
    "os_name",
    "os_version",
    "model_num",
]

# The event table written by the ingest job: one row per (device, second)
# and folder day.
EVENT_TABLE = T.StructType(
    [
        T.StructField("device_id", T.StringType()),
        T.StructField("access_ts", T.TimestampType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("log_date", T.DateType()),
        T.StructField("merged_lines", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("province", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("request_type", T.StringType()),
        T.StructField("behavior_flag", T.StringType()),
        T.StructField("behavior_key", T.StringType()),
        T.StructField("zong_key", T.StringType()),
        T.StructField("album_id", T.StringType()),
        T.StructField("program_id", T.StringType()),
        T.StructField("anchor_id", T.StringType()),
        T.StructField("play_time_s", T.IntegerType()),
        T.StructField("os_name", T.StringType()),
        T.StructField("os_version", T.StringType()),
        T.StructField("model_num", T.StringType()),
    ]
)
EVENT_TABLE_COLUMNS = [f.name for f in EVENT_TABLE.fields]

# Events as the stream appends them: one row per message, with its place in the topic.
STREAMED_EVENTS = T.StructType(
    [*LOG_STREAM.fields[:3], *EVENT_TABLE.fields[:3]] + [EVENT_TABLE[c] for c in EVENT_VALUE_COLUMNS]
)

# The stored events of earlier loads, typed, in a table with one folder per event_date.
STORED_EVENTS = T.StructType(
    [T.StructField("row_key", T.StringType()), *EVENT_TABLE.fields[:3], T.StructField("behavior_data", T.StringType())]
    + [EVENT_TABLE[c] for c in EVENT_VALUE_COLUMNS]
)
