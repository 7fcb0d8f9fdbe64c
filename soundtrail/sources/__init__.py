"""Readers for raw logs, the IP range file, the stored event table, the
key-value dump and the log stream."""

from soundtrail.sources.tables import (
    read_access_log,
    read_daily_logs,
    read_event_store,
    read_event_table,
    read_ip_range_file,
    read_ip_range_text,
    read_kv_store,
    read_log_stream,
    read_log_stream_files,
    read_log_topic,
)

__all__ = [
    "read_access_log",
    "read_daily_logs",
    "read_event_store",
    "read_event_table",
    "read_ip_range_file",
    "read_ip_range_text",
    "read_kv_store",
    "read_log_stream",
    "read_log_stream_files",
    "read_log_topic",
]
