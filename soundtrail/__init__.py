"""soundtrail: Spark jobs for the access logs of an audio-streaming app.

Raw log lines become a typed, date-partitioned event table enriched with
location and device details. From that table the library computes daily
active devices, N-day retention and per-device interest profiles, and a
Structured Streaming job keeps running album and program play counts.

Every operator is a DataFrame -> DataFrame function built from Spark's own
expressions, so batch and streaming inputs share one definition and Catalyst
plans the work.
"""

PLAY_KEY = "DFSJ400"
"""Behaviour key of a play event."""

LOCAL_UTC_OFFSET_HOURS = 8
"""Local days of the app are calendar days at UTC+8."""
