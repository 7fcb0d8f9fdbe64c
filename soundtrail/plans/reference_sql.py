"""Reference SQL (DuckDB dialect) for the ready-made reports.

Each statement runs over the input tables registered as views under their
own names (``access_log``, ``ip_range_file``, ``event_store``, ``kv_store``,
``log_stream``) and states what the matching function of
:mod:`soundtrail.plans.queries` returns. The log-line parse is written a
second time here, independently of the Spark expressions, so comparing the
two checks the parser. ``REFERENCE_SQL`` maps report names to statements.
"""

from __future__ import annotations

# Java-style split: trailing delimiters removed first, then split.
_WS = r"[^ \t\n\x0B\f\r]"
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = f"{_OCTET}[.]{_OCTET}[.]{_OCTET}[.]{_OCTET}"
_TIME = (
    "[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:"
    "[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}"
)
_TARGETS = {
    "deviceId": "device_id",
    "behaviorKey": "behavior_key",
    "zongKey": "zong_key",
    "albumId": "album_id",
    "programId": "program_id",
    "anchorId": "anchor_id",
    "playTime": "play_time_raw",
}


def _member_pivot(prefix: str) -> str:
    return ",\n    ".join(
        f"max(CASE WHEN key = '{k}' THEN txt END) AS {prefix}{v}" for k, v in _TARGETS.items()
    )


def parsed_cte(source: str = "access_log", keep: str = "log_date, file_path, line_no", geo: bool = True) -> str:
    """``WITH ...`` clauses ending in a relation ``parsed`` with the parse columns."""
    id_list = keep
    geo_cols = (
        """coalesce(r.country, 'unknown') AS country,
         coalesce(r.province, 'unknown') AS province,
         coalesce(r.city, 'unknown') AS city,
         r.start_ip IS NOT NULL AS geo_matched"""
        if geo
        else "NULL::VARCHAR AS country, NULL::VARCHAR AS province, NULL::VARCHAR AS city, "
        "false AS geo_matched"
    )
    geo_join = "LEFT JOIN ranges r ON w.ip_num BETWEEN r.start_ip AND r.end_ip" if geo else ""
    return f"""
WITH ranges AS (
  SELECT CAST(string_split(value, '|')[3] AS BIGINT) AS start_ip,
         CAST(string_split(value, '|')[4] AS BIGINT) AS end_ip,
         string_split(value, '|')[6] AS country,
         string_split(value, '|')[7] AS province,
         string_split(value, '|')[8] AS city
  FROM ip_range_file
), src AS (
  SELECT {id_list}, value, row_number() OVER () AS _rid,
         string_split(regexp_replace(value, '[|]+$', ''), '|') AS parts
  FROM {source}
), f AS (
  SELECT *,
    coalesce(regexp_matches(value, '{_WS}'), false)
      AND coalesce(contains(value, 'bData'), false) AS has_marker,
    coalesce(len(parts) = 8, false) AS eight_fields,
    parts[1] AS ip, parts[4] AS time_raw, parts[5] AS request, parts[8] AS user_agent,
    CASE WHEN contains(value, 'GET') THEN 'GET' ELSE 'POST' END AS request_type
  FROM src
), t AS (
  SELECT *,
    CASE WHEN regexp_full_match(time_raw, '{_TIME}')
         THEN try_strptime(time_raw, '%d/%b/%Y:%H:%M:%S %z') END AS access_tz,
    string_split(regexp_replace(request, '[?]+$', ''), '?') AS q
  FROM f
), r1 AS (
  SELECT *, CASE WHEN len(q) = 2 THEN string_split(regexp_replace(q[2], ' +$', ''), ' ') END AS sp
  FROM t
), r2 AS (
  SELECT *, CASE WHEN len(sp) = 2 THEN string_split(regexp_replace(sp[1], '=+$', ''), '=') END AS eq
  FROM r1
), r3 AS (
  SELECT *,
    CASE WHEN len(eq) = 2 THEN eq[1] END AS pname,
    CASE WHEN len(eq) = 2 THEN eq[2] END AS pdata
  FROM r2
), r4 AS (
  SELECT *,
    CASE WHEN pname IN ('bData', 'pData') THEN pname END AS behavior_flag,
    CASE WHEN regexp_full_match(pdata, '[A-Za-z0-9+/]+') AND len(pdata) % 4 <> 1
         THEN try(decode(from_base64(pdata || repeat('=', (4 - len(pdata) % 4) % 4)))) END AS payload_json
  FROM r3
), d AS (
  SELECT *,
    coalesce(CASE WHEN json_valid(payload_json) THEN json_type(payload_json) = 'OBJECT' END, false) AS decoded
  FROM r4
), outer_members AS (
  SELECT d._rid, je.key,
         arg_max(CASE WHEN je.type <> 'NULL' THEN json_extract_string(je.value, '$') END, je.id)
           AS txt
  FROM d, json_each(CASE WHEN d.decoded THEN d.payload_json END) je
  GROUP BY ALL
), outer_values AS (
  SELECT _rid,
    {_member_pivot("o_")},
    max(CASE WHEN key = 'behaviorData' THEN txt END) AS behavior_text
  FROM (SELECT _rid, key, nullif(txt, '') AS txt FROM outer_members)
  GROUP BY ALL
), inner_members AS (
  SELECT o._rid, je.key,
         arg_max(CASE WHEN je.type <> 'NULL' THEN json_extract_string(je.value, '$') END, je.id)
           AS txt
  FROM outer_values o, json_each(
    CASE WHEN coalesce(CASE WHEN json_valid(o.behavior_text) THEN json_type(o.behavior_text) = 'OBJECT' END, false)
         THEN o.behavior_text END) je
  GROUP BY ALL
), inner_values AS (
  SELECT _rid,
    {_member_pivot("i_")}
  FROM (SELECT _rid, key, nullif(txt, '') AS txt FROM inner_members)
  GROUP BY ALL
), p AS (
  SELECT d.*,
    {", ".join(f"CASE WHEN d.decoded THEN coalesce(i.i_{v}, o.o_{v}) END AS {v}" for v in _TARGETS.values())}
  FROM d
  LEFT JOIN outer_values o USING (_rid)
  LEFT JOIN inner_values i USING (_rid)
), u AS (
  SELECT *,
    string_split(regexp_replace(user_agent, ';+$', ''), ';') AS ua
  FROM p
), v AS (
  SELECT *,
    string_split(trim(ua[3]), ' ') AS os_words,
    CASE WHEN len(ua) >= 4 AND contains(ua[4], '/')
         THEN nullif(regexp_extract(ua[4], '^[^/]*/([^/)]*)', 1), '') END AS model
  FROM u
), w AS (
  SELECT {id_list}, value,
    CASE WHEN NOT has_marker THEN 'no_marker'
         WHEN NOT eight_fields THEN 'field_count'
         WHEN access_tz IS NULL THEN 'bad_time'
         WHEN NOT decoded THEN 'bad_payload'
         WHEN device_id IS NULL THEN 'no_device' END AS reject_reason,
    access_tz, ip, request_type, behavior_flag, device_id, behavior_key, zong_key,
    album_id, program_id, anchor_id,
    CASE WHEN regexp_full_match(play_time_raw, '[+-]?[0-9]+')
         THEN TRY_CAST(play_time_raw AS INTEGER) END AS play_time_s,
    CASE WHEN len(ua) >= 3 AND len(os_words) = 2 THEN os_words[1] END AS os_name,
    CASE WHEN len(ua) >= 3 AND len(os_words) = 2 THEN os_words[2] END AS os_version,
    model AS model_num,
    CASE WHEN regexp_full_match(ip, '{_IPV4}')
         THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
            + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
            + CAST(string_split(ip, '.')[3] AS BIGINT) * 256
            + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num
  FROM v
), parsed AS (
  SELECT {', '.join('w.' + c.strip() for c in keep.split(','))}, w.value, w.reject_reason,
    CASE WHEN coalesce(w.reject_reason, 'ok') IN ('ok', 'no_device', 'bad_payload')
         THEN CAST(w.access_tz AS TIMESTAMPTZ) END AS access_ts,
    CASE WHEN coalesce(w.reject_reason, 'ok') IN ('ok', 'no_device', 'bad_payload')
         THEN DATE '1970-01-01' + CAST(floor((epoch(w.access_tz) + 28800) / 86400) AS INTEGER) END
         AS event_date,
    w.ip, w.ip_num,
    {geo_cols},
    w.request_type, w.behavior_flag, w.device_id, w.behavior_key, w.zong_key,
    w.album_id, w.program_id, w.anchor_id, w.play_time_s, w.os_name, w.os_version, w.model_num
  FROM (
    SELECT {id_list}, value, reject_reason, access_tz,
      {", ".join(f"CASE WHEN coalesce(reject_reason, 'no_device') = 'no_device' THEN {c} END AS {c}"
                 for c in ("ip", "ip_num", "request_type", "behavior_flag", "device_id", "behavior_key",
                           "zong_key", "album_id", "program_id", "anchor_id", "play_time_s", "os_name",
                           "os_version", "model_num"))}
    FROM w
  ) w {geo_join}
), usable AS (
  SELECT * FROM parsed WHERE reject_reason IS NULL OR reject_reason = 'no_device'
), valid AS (
  SELECT * FROM parsed WHERE reject_reason IS NULL
), plays AS (
  SELECT * FROM usable
  WHERE behavior_key = 'DFSJ400' AND album_id IS NOT NULL AND program_id IS NOT NULL
)
"""


_PARSE_OUT = (
    "file_path, line_no, log_date, reject_reason, access_ts, event_date, ip, country, province, "
    "city, request_type, behavior_flag, device_id, behavior_key, zong_key, album_id, program_id, "
    "anchor_id, play_time_s, os_name, os_version, model_num"
)
_VALID_OUT = _PARSE_OUT.replace("reject_reason, ", "")
_LOGS = parsed_cte()
_LOGS_NOGEO = parsed_cte(geo=False)
_STREAM = parsed_cte("log_stream", "partition_id, msg_offset, arrival_ts", geo=False)

_ALBUM_PLAY_COUNTS = """
SELECT album_id, program_id, count(*) AS play_count FROM plays GROUP BY album_id, program_id
UNION ALL
SELECT album_id, NULL AS program_id, count(*) AS play_count FROM plays GROUP BY album_id
"""

_TYPED_STORE = """
WITH typed AS (
  SELECT row_key, device_id,
    to_timestamp(CAST(access_time AS BIGINT) / 1000.0) AS access_ts,
    DATE '1970-01-01' + CAST(floor((CAST(access_time AS BIGINT) / 1000 + 28800) / 86400) AS INTEGER)
      AS event_date,
    ip, country, province, city, request_type, behavior_flag, behavior_key, album_id,
    program_id, anchor_id,
    CASE WHEN regexp_full_match(play_time, '[+-]?[0-9]+') THEN TRY_CAST(play_time AS INTEGER) END
      AS play_time_s,
    os_name, os_version, model_num, zong_key
  FROM event_store
  WHERE regexp_full_match(access_time, '[+-]?[0-9]+') AND TRY_CAST(access_time AS BIGINT) IS NOT NULL
), active AS (
  SELECT DISTINCT event_date, device_id FROM typed
)
"""


def _rates_cte(cycles: str, source: str = "active") -> str:
    """CTEs ending in ``rates``: retention of every base day for the cycles."""
    return f"""
, bounds AS (SELECT max(event_date) AS as_of FROM {source}),
cycles AS (SELECT CAST(unnest({cycles}) AS INTEGER) AS cycle_days),
base AS (SELECT event_date AS base_date, count(*) AS active_devices FROM {source} GROUP BY 1),
ret AS (
  SELECT b.event_date AS base_date, c.cycle_days, count(l.device_id) AS retained_devices
  FROM {source} b CROSS JOIN cycles c
  LEFT JOIN {source} l ON l.device_id = b.device_id AND l.event_date = b.event_date + c.cycle_days
  GROUP BY 1, 2
), rates AS (
  SELECT r.base_date, CAST(r.cycle_days AS INTEGER) AS cycle_days, b.active_devices,
    CAST(r.retained_devices AS BIGINT) AS retained_devices,
    CAST(CAST(floor((200 * r.retained_devices + b.active_devices) / (2 * b.active_devices)) AS BIGINT)
         / 100.0 AS DECIMAL(3,2)) AS rate
  FROM ret r JOIN base b USING (base_date), bounds
  WHERE r.base_date + r.cycle_days <= bounds.as_of
)
"""


def _retention(cycles: str, source: str = "active") -> str:
    return _rates_cte(cycles, source) + "SELECT * FROM rates"


_TAG_PROFILES = """
, win AS (SELECT * FROM typed WHERE event_date >= DATE '{start}' AND event_date < DATE '{start}' + 7),
tags AS (
  SELECT device_id, 'interested_album_id' || album_id AS tag FROM win
    WHERE regexp_matches(album_id, '[^ \\t\\n\\x0B\\f\\r]')
  UNION ALL
  SELECT device_id, 'interested_anchor_id' || anchor_id FROM win
    WHERE regexp_matches(anchor_id, '[^ \\t\\n\\x0B\\f\\r]')
  UNION ALL
  SELECT device_id, 'interested_program_time_level_' || CASE
      WHEN trunc(play_time_s / 60) BETWEEN 1 AND 5 THEN '0_5'
      WHEN trunc(play_time_s / 60) BETWEEN 11 AND 20 THEN '10_20'
      WHEN trunc(play_time_s / 60) BETWEEN 21 AND 30 THEN '20_30'
      WHEN trunc(play_time_s / 60) > 30 THEN '30_plus' END
  FROM win WHERE play_time_s IS NOT NULL AND (trunc(play_time_s / 60) BETWEEN 1 AND 5
      OR trunc(play_time_s / 60) > 10)
), profiles AS (
  SELECT device_id, tag, CAST(count(*) AS BIGINT) AS weight FROM tags GROUP BY 1, 2
)
"""

REFERENCE_SQL: dict[str, str] = {
    "split_log_lines": _LOGS
    + "SELECT file_path, line_no, ip, time_raw, request, user_agent FROM f "
    "WHERE has_marker AND eight_fields",
    "parse_access_time": _LOGS
    + """SELECT file_path, line_no, CAST(access_tz AS TIMESTAMPTZ) AS access_ts,
      DATE '1970-01-01' + CAST(floor((epoch(access_tz) + 28800) / 86400) AS INTEGER) AS event_date
      FROM t WHERE has_marker AND eight_fields""",
    "classify_request_type": "SELECT file_path, line_no, "
    "CASE WHEN contains(value, 'GET') THEN 'GET' ELSE 'POST' END AS request_type FROM access_log",
    "decode_payloads": _LOGS
    + """SELECT file_path, line_no, behavior_flag, decoded,
      CASE WHEN decoded THEN list_sort(list_distinct(json_keys(payload_json))) END AS member_names
      FROM d WHERE has_marker AND eight_fields""",
    "flatten_behavior": _LOGS
    + """SELECT file_path, line_no, device_id, behavior_key, zong_key, album_id, program_id,
      anchor_id, CASE WHEN regexp_full_match(play_time_raw, '[+-]?[0-9]+')
      THEN TRY_CAST(play_time_raw AS INTEGER) END AS play_time_s
      FROM p WHERE has_marker AND eight_fields AND decoded""",
    "parse_device_info": _LOGS
    + """SELECT file_path, line_no,
      CASE WHEN len(ua) >= 3 AND len(os_words) = 2 THEN os_words[1] END AS os_name,
      CASE WHEN len(ua) >= 3 AND len(os_words) = 2 THEN os_words[2] END AS os_version,
      model AS model_num FROM v WHERE has_marker AND eight_fields""",
    "load_ip_ranges": """SELECT line_no, CAST(string_split(value, '|')[3] AS BIGINT) AS start_ip,
      CAST(string_split(value, '|')[4] AS BIGINT) AS end_ip, string_split(value, '|')[6] AS country,
      string_split(value, '|')[7] AS province, string_split(value, '|')[8] AS city FROM ip_range_file""",
    "enrich_geo": _LOGS
    + """, g AS (SELECT file_path, line_no, ip, CASE WHEN regexp_full_match(ip, '"""
    + _IPV4
    + """')
         THEN CAST(string_split(ip, '.')[1] AS BIGINT) * 16777216
            + CAST(string_split(ip, '.')[2] AS BIGINT) * 65536
            + CAST(string_split(ip, '.')[3] AS BIGINT) * 256
            + CAST(string_split(ip, '.')[4] AS BIGINT) END AS ip_num
      FROM f WHERE has_marker AND eight_fields)
      SELECT g.file_path, g.line_no, g.ip, g.ip_num, coalesce(r.country, 'unknown') AS country,
        coalesce(r.province, 'unknown') AS province, coalesce(r.city, 'unknown') AS city
      FROM g LEFT JOIN ranges r ON g.ip_num BETWEEN r.start_ip AND r.end_ip""",
    "parse_logs": _LOGS + f"SELECT {_PARSE_OUT} FROM parsed",
    "valid_events": _LOGS + f"SELECT {_VALID_OUT} FROM valid",
    "reject_reason_counts": _LOGS_NOGEO
    + "SELECT log_date, coalesce(reject_reason, 'accepted') AS reject_reason, count(*) AS lines "
    "FROM parsed GROUP BY 1, 2",
    "ingest_audit": _LOGS_NOGEO
    + "SELECT log_date, count(*) AS input_rows, count(reject_reason) AS rejected_rows "
    "FROM parsed GROUP BY 1",
    "late_events": _LOGS_NOGEO
    + "SELECT log_date, event_date, count(*) AS events FROM valid "
    "WHERE event_date <> log_date GROUP BY 1, 2",
    "unknown_location_counts": _LOGS
    + """SELECT event_date, count(*) AS events, count(*) FILTER (WHERE ip_num IS NULL) AS invalid_ip,
      count(*) FILTER (WHERE ip_num IS NOT NULL AND NOT geo_matched) AS unmatched
      FROM valid GROUP BY 1""",
    "quarantine_rejected_lines": _LOGS_NOGEO
    + "SELECT file_path, line_no, log_date, reject_reason, value FROM parsed "
    "WHERE reject_reason IS NOT NULL",
    "device_os_mix": _LOGS_NOGEO
    + """SELECT event_date, coalesce(os_name, 'unknown') AS os_name,
      coalesce(os_version, 'unknown') AS os_version, count(DISTINCT device_id) AS devices,
      count(*) AS events FROM valid GROUP BY 1, 2, 3""",
    "area_daily_active": _LOGS
    + """SELECT event_date, country, province, count(DISTINCT device_id) AS devices,
      count(*) AS events FROM valid GROUP BY 1, 2, 3""",
    "repeated_lines": """
      SELECT value, count(*) AS copies,
        arg_min(file_path, (log_date, file_path, line_no)) AS first_file_path,
        arg_min(line_no, (log_date, file_path, line_no)) AS first_line_no,
        count(DISTINCT log_date) AS folders
      FROM access_log WHERE regexp_matches(value, '"""
    + _WS
    + """') GROUP BY value HAVING count(*) >= 2""",
    "play_events": _LOGS_NOGEO
    + "SELECT file_path, line_no, event_date, device_id, album_id, program_id, anchor_id, "
    "play_time_s FROM plays",
    "program_play_counts": _LOGS_NOGEO
    + "SELECT album_id, program_id, count(*) AS play_count FROM plays GROUP BY 1, 2",
    "album_play_counts": _LOGS_NOGEO + _ALBUM_PLAY_COUNTS,
    "play_counters_kv": _LOGS_NOGEO
    + ", apc AS ("
    + _ALBUM_PLAY_COUNTS
    + """) SELECT 'albumId_' || album_id AS key,
      CASE WHEN program_id IS NULL THEN 'album_play_count' ELSE 'programId_' || program_id END
        AS field, CAST(play_count AS VARCHAR) AS value FROM apc""",
    "top_albums": _LOGS_NOGEO
    + """, totals AS (SELECT album_id, count(*) AS play_count FROM plays GROUP BY 1)
      SELECT CAST(row_number() OVER (ORDER BY play_count DESC, album_id) AS INTEGER) AS rank,
        album_id, play_count FROM totals ORDER BY play_count DESC, album_id LIMIT 20""",
    "top_programs_per_album": _LOGS_NOGEO
    + """, c AS (SELECT album_id, program_id, count(*) AS play_count FROM plays GROUP BY 1, 2),
      r AS (SELECT *, CAST(row_number() OVER (PARTITION BY album_id
        ORDER BY play_count DESC, program_id) AS INTEGER) AS rank FROM c)
      SELECT album_id, rank, program_id, play_count FROM r WHERE rank <= 3""",
    "album_listeners": _LOGS_NOGEO
    + """SELECT event_date, album_id, count(DISTINCT device_id) AS listeners, count(*) AS plays
      FROM plays WHERE device_id IS NOT NULL GROUP BY 1, 2""",
    "anchor_play_counts": _LOGS_NOGEO
    + """SELECT anchor_id, count(*) AS plays, count(DISTINCT album_id) AS albums,
      CAST(coalesce(sum(play_time_s) FILTER (WHERE play_time_s >= 0), 0) AS BIGINT) AS play_seconds
      FROM plays WHERE anchor_id IS NOT NULL GROUP BY 1""",
    "hourly_album_plays": _LOGS_NOGEO
    + """SELECT album_id, date_trunc('hour', access_ts) AS hour_start, count(*) AS plays
      FROM plays GROUP BY 1, 2""",
    "play_time_histogram": _LOGS_NOGEO
    + """SELECT event_date, CASE
        WHEN trunc(play_time_s / 60) <= 0 THEN 'under_1'
        WHEN trunc(play_time_s / 60) <= 5 THEN '0_5'
        WHEN trunc(play_time_s / 60) <= 10 THEN '6_10'
        WHEN trunc(play_time_s / 60) <= 20 THEN '10_20'
        WHEN trunc(play_time_s / 60) <= 30 THEN '20_30'
        ELSE '30_plus' END AS level, count(*) AS plays
      FROM plays WHERE play_time_s IS NOT NULL GROUP BY 1, 2""",
    "merge_events": _LOGS
    + """SELECT device_id, access_ts,
      DATE '1970-01-01' + CAST(floor((epoch(access_ts) + 28800) / 86400) AS INTEGER) AS event_date,
      max(log_date) AS log_date, count(*) AS merged_lines, """
    + ", ".join(
        f"arg_max({c}, (log_date, file_path, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in (
            "ip country province city request_type behavior_flag behavior_key zong_key album_id "
            "program_id anchor_id play_time_s os_name os_version model_num"
        ).split()
    )
    + " FROM valid GROUP BY device_id, access_ts",
    "type_event_store": _TYPED_STORE + "SELECT * FROM typed",
    "scan_events": _TYPED_STORE
    + """SELECT row_key, event_date, device_id, album_id, anchor_id, play_time_s FROM typed
      WHERE event_date >= DATE '2024-01-08' AND event_date < DATE '2024-01-15'""",
    "active_devices": _TYPED_STORE + "SELECT event_date, device_id FROM active",
    "daily_active_devices": _TYPED_STORE
    + "SELECT event_date, count(*) AS active_devices FROM active GROUP BY 1",
    "retained_devices": _TYPED_STORE
    + """SELECT DISTINCT a.device_id FROM active a JOIN active b ON a.device_id = b.device_id
      WHERE a.event_date = DATE '2024-01-10' AND b.event_date = DATE '2024-01-11'""",
    "retention_rate": _TYPED_STORE + _retention("[1, 3, 7]"),
    "retention_job": _TYPED_STORE + _retention("[1, 3, 7]"),
    "retention_matrix": _TYPED_STORE + _retention("range(0, 31)"),
    "retention_kv_view": _TYPED_STORE
    + _rates_cte("[1, 3, 7]")
    + """SELECT 'retention_rate_' || cycle_days || '_day' AS key,
      strftime(base_date, '%Y-%m-%d') AS field, CAST(rate AS VARCHAR) AS value FROM rates""",
    "tag_profiles": _TYPED_STORE + _TAG_PROFILES.format(start="2024-01-08") + "SELECT * FROM profiles",
    "tagging_job": _TYPED_STORE + _TAG_PROFILES.format(start="2024-01-08") + "SELECT * FROM profiles",
    "tag_reach": _TYPED_STORE
    + _TAG_PROFILES.format(start="2024-01-08")
    + "SELECT tag, count(*) AS devices, CAST(sum(weight) AS BIGINT) AS total_weight FROM profiles "
    "GROUP BY 1",
    "top_tags_per_device": _TYPED_STORE
    + _TAG_PROFILES.format(start="2024-01-08")
    + """, r AS (SELECT *, CAST(row_number() OVER (PARTITION BY device_id ORDER BY weight DESC, tag)
        AS INTEGER) AS rank FROM profiles)
      SELECT device_id, rank, tag, weight FROM r WHERE rank <= 5""",
    "stream_parse_audit": _STREAM
    + "SELECT coalesce(reject_reason, 'accepted') AS outcome, count(*) AS messages FROM parsed "
    "GROUP BY 1",
    "stream_active_devices": _STREAM
    + "SELECT event_date, count(DISTINCT device_id) AS active_devices, count(*) AS events "
    "FROM valid GROUP BY 1",
    "play_count_stream": _STREAM + _ALBUM_PLAY_COUNTS,
    "stream_running_play_counts": _STREAM + _ALBUM_PLAY_COUNTS,
    "play_count_stream_restart": _STREAM + _ALBUM_PLAY_COUNTS,
}


_NONBLANK = f"regexp_matches({{c}}, '{_WS}')"


def _nonblank(c: str) -> str:
    return _NONBLANK.format(c=c)


_LEVEL = """CASE
      WHEN trunc(play_time_s / 60) BETWEEN 1 AND 5 THEN '0_5'
      WHEN trunc(play_time_s / 60) BETWEEN 11 AND 20 THEN '10_20'
      WHEN trunc(play_time_s / 60) BETWEEN 21 AND 30 THEN '20_30'
      WHEN trunc(play_time_s / 60) > 30 THEN '30_plus' END"""

_EVENT_TAGS = f"""
, interest AS (
  SELECT row_key, device_id, 'interested_album_id' || album_id AS tag FROM typed
    WHERE {_nonblank('album_id')}
  UNION ALL
  SELECT row_key, device_id, 'interested_anchor_id' || anchor_id FROM typed
    WHERE {_nonblank('anchor_id')}
), duration AS (
  SELECT row_key, device_id, 'interested_program_time_level_' || {_LEVEL} AS tag
  FROM typed WHERE {_LEVEL} IS NOT NULL
), area AS (
  SELECT row_key, device_id, 'area_' || country || '_' || coalesce(province, 'unknown') || '_'
    || coalesce(city, 'unknown') AS tag
  FROM typed WHERE {_nonblank('country')}
), device AS (
  SELECT DISTINCT row_key, device_id, 'device_' || v AS tag FROM (
    SELECT row_key, device_id, unnest([device_id, os_name, model_num]) AS v FROM typed
  ) WHERE {_nonblank('v')}
)
"""


def _profiles_from(source: str, start: str) -> str:
    return f"""
, win AS (SELECT * FROM {source}
          WHERE event_date >= DATE '{start}' AND event_date < DATE '{start}' + 7),
wtags AS (
  SELECT device_id, 'interested_album_id' || album_id AS tag FROM win WHERE {_nonblank('album_id')}
  UNION ALL
  SELECT device_id, 'interested_anchor_id' || anchor_id FROM win WHERE {_nonblank('anchor_id')}
  UNION ALL
  SELECT device_id, 'interested_program_time_level_' || {_LEVEL} FROM win WHERE {_LEVEL} IS NOT NULL
)
SELECT device_id, tag, CAST(count(*) AS BIGINT) AS weight FROM wtags GROUP BY 1, 2
"""


_MERGE_COLS = (
    "ip country province city request_type behavior_flag behavior_key zong_key album_id "
    "program_id anchor_id play_time_s os_name os_version model_num"
).split()


def _merged(keys: str, log_date: str) -> str:
    aggs = ", ".join(
        f"arg_max({c}, (log_date, file_path, line_no)) FILTER (WHERE {c} IS NOT NULL) AS {c}"
        for c in _MERGE_COLS
    )
    return f"""SELECT device_id, access_ts,
      DATE '1970-01-01' + CAST(floor((epoch(access_ts) + 28800) / 86400) AS INTEGER) AS event_date,
      {log_date} AS log_date, count(*) AS merged_lines, {aggs}
      FROM valid GROUP BY {keys}"""


REFERENCE_SQL["stream_ingest"] = (
    parsed_cte("log_stream", "partition_id, msg_offset, arrival_ts")
    + "SELECT device_id, access_ts, event_date, count(*) AS messages, "
    + ", ".join(
        f"arg_max({c}, (arrival_ts, partition_id, msg_offset)) FILTER (WHERE {c} IS NOT NULL) AS {c}" for c in _MERGE_COLS
    )
    + " FROM valid GROUP BY device_id, access_ts, event_date"
)

_LOG_ACTIVE = ", active AS (SELECT DISTINCT event_date, device_id FROM valid)"

REFERENCE_SQL.update(
    {
        "interest_tags": _TYPED_STORE + _EVENT_TAGS
        + "SELECT row_key, device_id, tag, CAST(1 AS BIGINT) AS weight FROM interest",
        "duration_tags": _TYPED_STORE + _EVENT_TAGS
        + "SELECT row_key, device_id, tag, CAST(1 AS BIGINT) AS weight FROM duration",
        "area_tags": _TYPED_STORE + _EVENT_TAGS
        + "SELECT row_key, device_id, tag, CAST(1 AS BIGINT) AS weight FROM area",
        "device_tags": _TYPED_STORE + _EVENT_TAGS
        + "SELECT row_key, device_id, tag, CAST(1 AS BIGINT) AS weight FROM device",
        "apply_taggers": _TYPED_STORE + _EVENT_TAGS
        + """SELECT row_key, device_id, tag, CAST(count(*) AS BIGINT) AS weight FROM (
          SELECT * FROM interest UNION ALL SELECT * FROM duration UNION ALL SELECT * FROM area
          UNION ALL SELECT * FROM device) GROUP BY 1, 2, 3""",
        "tag_profile_map": _TYPED_STORE
        + _TAG_PROFILES.format(start="2024-01-08")
        + """SELECT device_id, map_from_entries(list((tag, weight))) AS tags,
          CAST(count(*) AS INTEGER) AS tag_count FROM profiles GROUP BY 1""",
        "tag_profile_backfill": _TYPED_STORE
        + f"""
, starts AS (
  SELECT CAST(unnest(generate_series(min(event_date), max(event_date) - 6, INTERVAL 1 DAY)) AS DATE) AS s
  FROM typed
), tagged AS (
  SELECT device_id, event_date, 'interested_album_id' || album_id AS tag FROM typed
    WHERE {_nonblank('album_id')}
  UNION ALL
  SELECT device_id, event_date, 'interested_anchor_id' || anchor_id FROM typed
    WHERE {_nonblank('anchor_id')}
  UNION ALL
  SELECT device_id, event_date, 'interested_program_time_level_' || {_LEVEL} FROM typed
    WHERE {_LEVEL} IS NOT NULL
)
SELECT s AS start_date, device_id, tag, CAST(count(*) AS BIGINT) AS weight
FROM starts JOIN tagged ON event_date >= s AND event_date < s + 7
GROUP BY 1, 2, 3""",
        "new_device_retention": _TYPED_STORE
        + """
, bounds AS (SELECT max(event_date) AS as_of FROM active),
firsts AS (SELECT device_id, min(event_date) AS base_date FROM active GROUP BY 1),
cycles AS (SELECT CAST(unnest([1, 3, 7]) AS INTEGER) AS cycle_days),
r AS (
  SELECT f.base_date, c.cycle_days, count(*) AS new_devices, count(a.device_id) AS retained_devices
  FROM firsts f CROSS JOIN cycles c
  LEFT JOIN active a ON a.device_id = f.device_id AND a.event_date = f.base_date + c.cycle_days
  GROUP BY 1, 2
)
SELECT base_date, cycle_days, new_devices, CAST(retained_devices AS BIGINT) AS retained_devices,
  CAST(CAST(floor((200 * retained_devices + new_devices) / (2 * new_devices)) AS BIGINT) / 100.0
       AS DECIMAL(3,2)) AS rate
FROM r, bounds WHERE base_date + cycle_days <= as_of""",
        "rolling_active_devices": _TYPED_STORE
        + """
, days AS (
  SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS e
  FROM active
)
SELECT e AS event_date,
  count(DISTINCT a.device_id) FILTER (WHERE a.event_date = e) AS dau,
  count(DISTINCT a.device_id) FILTER (WHERE a.event_date >= e - 6) AS wau,
  count(DISTINCT a.device_id) AS mau
FROM days LEFT JOIN active a ON a.event_date BETWEEN e - 29 AND e
GROUP BY 1""",
        "retention_by_country": _TYPED_STORE
        + """
, bounds AS (SELECT max(event_date) AS as_of FROM typed),
cohorts AS (SELECT DISTINCT event_date AS base_date, country, device_id FROM typed),
cycles AS (SELECT CAST(unnest([1, 7]) AS INTEGER) AS cycle_days),
r AS (
  SELECT c.base_date, c.country, y.cycle_days, count(*) AS active_devices,
    count(a.device_id) AS retained_devices
  FROM cohorts c CROSS JOIN cycles y
  LEFT JOIN active a ON a.device_id = c.device_id AND a.event_date = c.base_date + y.cycle_days
  GROUP BY 1, 2, 3
)
SELECT base_date, country, cycle_days, active_devices,
  CAST(retained_devices AS BIGINT) AS retained_devices,
  CAST(CAST(floor((200 * retained_devices + active_devices) / (2 * active_devices)) AS BIGINT)
       / 100.0 AS DECIMAL(3,2)) AS rate
FROM r, bounds WHERE base_date + cycle_days <= as_of""",
        "combined_daily_active_devices": _TYPED_STORE
        + ", logs AS ("
        + _LOGS_NOGEO
        + """SELECT DISTINCT event_date, device_id FROM valid
), both_sources AS (
  SELECT event_date, device_id, true AS s, false AS l FROM active
  UNION ALL SELECT event_date, device_id, false, true FROM logs
), per_device AS (
  SELECT event_date, device_id, bool_or(s) AS s, bool_or(l) AS l FROM both_sources GROUP BY 1, 2
)
SELECT event_date, count(*) AS active_devices, count(*) FILTER (WHERE s) AS from_store,
  count(*) FILTER (WHERE l) AS from_logs FROM per_device GROUP BY 1""",
        "logs_retention_rate": _LOGS_NOGEO + _LOG_ACTIVE + _retention("[1, 3, 7]"),
        "logs_tag_profiles": _LOGS_NOGEO
        + ", merged AS ("
        + _merged("device_id, access_ts", "max(log_date)")
        + ")"
        + _profiles_from("merged", "2024-03-04"),
        "ingest_log_day": _LOGS.replace(
            "FROM access_log\n", "FROM access_log WHERE log_date = DATE '2024-03-05'\n", 1
        )
        + _merged("log_date, device_id, access_ts", "log_date"),
        "backfill_log_days": _LOGS + _merged("log_date, device_id, access_ts", "log_date"),
        "rerun_log_day": _LOGS + _merged("log_date, device_id, access_ts", "log_date"),
        "publish_retention_rates": _TYPED_STORE
        + _rates_cte("[1, 3, 7]")
        + """, new_entries AS (
  SELECT 'retention_rate_' || cycle_days || '_day' AS key, strftime(base_date, '%Y-%m-%d') AS field,
    CAST(rate AS VARCHAR) AS value FROM rates
), old_entries AS (
  SELECT DISTINCT key, field, value FROM kv_store WHERE starts_with(key, 'retention_rate_')
)
SELECT * FROM old_entries o
WHERE NOT EXISTS (SELECT 1 FROM new_entries n WHERE n.key = o.key AND n.field = o.field)
UNION ALL SELECT * FROM new_entries""",
        "publish_play_counters": _STREAM
        + ", apc AS ("
        + _ALBUM_PLAY_COUNTS
        + """), new_entries AS (
  SELECT 'albumId_' || album_id AS key,
    CASE WHEN program_id IS NULL THEN 'album_play_count' ELSE 'programId_' || program_id END AS field,
    play_count FROM apc
), old_entries AS (
  SELECT DISTINCT key, field, value FROM kv_store WHERE starts_with(key, 'albumId_')
)
SELECT coalesce(o.key, n.key) AS key, coalesce(o.field, n.field) AS field,
  CASE WHEN n.play_count IS NULL THEN o.value
       ELSE CAST(CAST(coalesce(TRY_CAST(o.value AS DECIMAL(38,0)), 0) + n.play_count AS DECIMAL(38,0))
                 AS VARCHAR) END AS value
FROM old_entries o FULL OUTER JOIN new_entries n ON o.key = n.key AND o.field = n.field""",
        "stream_lateness_report": _STREAM
        + """SELECT date_trunc('hour', arrival_ts) AS arrival_hour, count(*) AS messages,
  count(*) FILTER (WHERE epoch(arrival_ts)::BIGINT - epoch(access_ts)::BIGINT > 600) AS late_10m,
  max(floor(epoch(arrival_ts))::BIGINT - epoch(access_ts)::BIGINT) AS max_lag_s
FROM parsed WHERE access_ts IS NOT NULL GROUP BY 1""",
    }
)


REFERENCE_SQL["listening_sessions"] = (
    _LOGS_NOGEO
    + """, ordered AS (
  SELECT device_id, access_ts, play_time_s, file_path, line_no,
    CASE WHEN lag(access_ts) OVER (PARTITION BY device_id ORDER BY access_ts, file_path, line_no) IS NULL
           OR epoch(access_ts) - epoch(lag(access_ts) OVER (PARTITION BY device_id
                                                          ORDER BY access_ts, file_path, line_no)) > 1800
         THEN 1 ELSE 0 END AS starts
  FROM plays WHERE device_id IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY access_ts, file_path, line_no
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n
  FROM ordered
)
SELECT device_id, min(access_ts) AS session_start, max(access_ts) AS session_end,
  DATE '1970-01-01' + CAST(floor((epoch(min(access_ts)) + 28800) / 86400) AS INTEGER) AS event_date,
  count(*) AS plays,
  CAST(coalesce(sum(play_time_s) FILTER (WHERE play_time_s >= 0), 0) AS BIGINT) AS play_seconds
FROM numbered GROUP BY device_id, n"""
)

def _return_rate_sql(item: str) -> str:
    return (
        _LOGS_NOGEO
        + f""", pa AS (
  SELECT DISTINCT device_id, {item}, event_date FROM plays
  WHERE device_id IS NOT NULL AND {item} IS NOT NULL
),
bounds AS (SELECT max(event_date) AS as_of FROM pa),
cycles AS (SELECT CAST(unnest([1, 3, 7]) AS INTEGER) AS cycle_days),
r AS (
  SELECT b.{item}, b.event_date AS base_date, c.cycle_days, count(*) AS listeners,
    count(l.device_id) AS returned
  FROM pa b CROSS JOIN cycles c
  LEFT JOIN pa l ON l.device_id = b.device_id AND l.{item} = b.{item}
    AND l.event_date = b.event_date + c.cycle_days
  GROUP BY 1, 2, 3
)
SELECT {item}, base_date, cycle_days, listeners, CAST(returned AS BIGINT) AS returned,
  CAST(CAST(floor((200 * returned + listeners) / (2 * listeners)) AS BIGINT) / 100.0 AS DECIMAL(3,2)) AS rate
FROM r, bounds WHERE base_date + cycle_days <= as_of"""
    )


REFERENCE_SQL["album_retention"] = _return_rate_sql("album_id")
REFERENCE_SQL["anchor_retention"] = _return_rate_sql("anchor_id")


REFERENCE_SQL["event_attributes"] = (
    _LOGS_NOGEO
    + """, inner_texts AS (
  SELECT _rid, key, txt FROM inner_members WHERE txt <> ''
), texts AS (
  SELECT _rid, key, txt FROM inner_texts
  UNION ALL
  SELECT _rid, key, txt FROM outer_members o
  WHERE txt <> '' AND NOT EXISTS (SELECT 1 FROM inner_texts i WHERE i._rid = o._rid AND i.key = o.key)
    AND NOT (key = 'behaviorData' AND coalesce(CASE WHEN json_valid(txt) THEN json_type(txt) = 'OBJECT' END, false))
)
SELECT p.device_id, to_timestamp(epoch(p.access_tz)) AS access_ts, t.key AS name,
  arg_max(t.txt, (p.log_date, p.file_path, p.line_no)) AS value
FROM p JOIN texts t USING (_rid)
WHERE p.has_marker AND p.eight_fields AND p.access_tz IS NOT NULL AND p.device_id IS NOT NULL
GROUP BY ALL"""
)

REFERENCE_SQL["search_conversion"] = (
    REFERENCE_SQL["event_attributes"].rpartition("\nSELECT p.device_id")[0]
    + ", attributes AS (SELECT p.device_id"
    + REFERENCE_SQL["event_attributes"].rpartition("\nSELECT p.device_id")[2]
    + """)
SELECT s.value AS keyword, count(*) AS searches, count(DISTINCT s.device_id) AS devices,
  count(*) FILTER (WHERE EXISTS (
    SELECT 1 FROM plays y WHERE y.device_id = s.device_id
      AND epoch(y.access_ts) BETWEEN epoch(s.access_ts) AND epoch(s.access_ts) + 1800)) AS played
FROM attributes s WHERE s.name = 'keyword' GROUP BY 1"""
)

REFERENCE_SQL["load_event_store"] = """
SELECT row_key, device_id, to_timestamp(CAST(access_time AS BIGINT) / 1000.0) AS access_ts,
  DATE '1970-01-01' + CAST(floor((CAST(access_time AS BIGINT) / 1000.0 + 28800) / 86400) AS INTEGER) AS event_date,
  behavior_data, ip, country, province, city, request_type, behavior_flag, behavior_key, zong_key, album_id, program_id,
  anchor_id, CASE WHEN regexp_full_match(play_time, '[+-]?[0-9]+') THEN TRY_CAST(play_time AS INTEGER) END AS play_time_s,
  os_name, os_version, model_num
FROM event_store WHERE regexp_full_match(access_time, '[+-]?[0-9]+')"""

_AUDIENCES = _LOGS_NOGEO + """, heard AS (SELECT DISTINCT album_id, device_id FROM plays WHERE device_id IS NOT NULL),
sizes AS (SELECT album_id, count(*) AS n FROM heard GROUP BY 1),
shared AS (
  SELECT a.album_id, b.album_id AS similar_album_id, count(*) AS shared_listeners
  FROM heard a JOIN heard b ON a.device_id = b.device_id AND a.album_id <> b.album_id GROUP BY ALL HAVING count(*) >= 2
), compared AS (
  SELECT s.*, shared_listeners / (x.n + y.n - shared_listeners) AS similarity
  FROM shared s JOIN sizes x USING (album_id) JOIN sizes y ON y.album_id = s.similar_album_id
), similar_albums AS (
  SELECT album_id, CAST(row_number() OVER (PARTITION BY album_id ORDER BY similarity DESC, similar_album_id) AS INTEGER) AS rank,
    similar_album_id, shared_listeners, similarity
  FROM compared QUALIFY rank <= 10
)"""
REFERENCE_SQL["similar_albums"] = _AUDIENCES + "SELECT * FROM similar_albums"
REFERENCE_SQL["album_recommendations"] = _AUDIENCES + """
SELECT device_id, CAST(row_number() OVER (PARTITION BY device_id ORDER BY votes DESC, album_id) AS INTEGER) AS rank, album_id, votes
FROM (
  SELECT h.device_id, s.similar_album_id AS album_id, count(*) AS votes
  FROM heard h JOIN similar_albums s USING (album_id) GROUP BY ALL
) v ANTI JOIN heard USING (device_id, album_id)
QUALIFY rank <= 10"""

REFERENCE_SQL["listening_paths"] = _LOGS_NOGEO + """, played AS (
  SELECT DISTINCT device_id, epoch(access_ts) AS sec, album_id FROM plays WHERE device_id IS NOT NULL
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY device_id ORDER BY sec, album_id) AS sitting FROM (
    SELECT *, CAST(coalesce(sec - lag(sec) OVER w > 1800, true) AS INTEGER) AS starts, lag(album_id) OVER w AS last
    FROM played WINDOW w AS (PARTITION BY device_id ORDER BY sec, album_id)
  )
), sittings AS (
  SELECT device_id, sitting, list(album_id ORDER BY sec, album_id) AS albums
  FROM numbered WHERE starts = 1 OR album_id <> last GROUP BY ALL
), a AS (SELECT *, unnest(range(1, len(albums))) AS i FROM sittings),
b AS (SELECT *, unnest(range(i + 1, len(albums) + 1)) AS j FROM a)
SELECT albums[i:j] AS path, count(DISTINCT device_id) AS devices, count(DISTINCT (device_id, sitting)) AS sittings
FROM b GROUP BY 1 HAVING count(DISTINCT device_id) >= 3"""

REFERENCE_SQL["heavy_senders"] = _LOGS_NOGEO + """, senders AS (
  SELECT 'device' AS kind, device_id AS value, ip AS other FROM valid UNION ALL SELECT 'ip', ip, device_id FROM valid
)
SELECT kind, value, count(*) AS events, count(DISTINCT other) AS counterparts
FROM senders GROUP BY ALL HAVING count(*) * 1000 >= (SELECT count(*) FROM valid)"""

REFERENCE_SQL["location_jumps"] = _LOGS + """, placed AS (
  SELECT device_id, access_ts, arg_max(country, (log_date, file_path, line_no)) AS country FROM valid GROUP BY ALL
), ordered AS (
  SELECT *, lag(access_ts) OVER w AS from_ts, lag(country) OVER w AS from_country
  FROM placed WHERE country <> 'unknown' WINDOW w AS (PARTITION BY device_id ORDER BY access_ts)
)
SELECT *, CAST(epoch(access_ts) - epoch(from_ts) AS BIGINT) AS gap_s
FROM ordered WHERE country <> from_country AND epoch(access_ts) - epoch(from_ts) <= 7200"""

REFERENCE_SQL["peak_concurrent_plays"] = _LOGS_NOGEO + """, m AS (
  SELECT epoch(access_ts) AS until, arg_max(behavior_key, (log_date, file_path, line_no)) FILTER (behavior_key IS NOT NULL) AS k,
    arg_max(play_time_s, (log_date, file_path, line_no)) FILTER (play_time_s IS NOT NULL) AS t
  FROM valid GROUP BY device_id, access_ts
), runs AS (SELECT until - t AS since, until FROM m WHERE k = 'DFSJ400' AND t > 0),
days AS (SELECT unnest(range(CAST(floor((min(since) + 28800) / 86400) AS BIGINT), CAST(floor((max(until) + 28800) / 86400) AS BIGINT) + 1)) AS d FROM runs),
seconds AS (SELECT since AS s FROM runs UNION SELECT d * 86400 - 28800 FROM days),
running AS (SELECT s, count(*) AS n FROM seconds JOIN runs ON since <= s AND s < until GROUP BY 1)
SELECT DATE '1970-01-01' + CAST(floor((s + 28800) / 86400) AS INTEGER) AS event_date, max(n) AS peak_plays,
  to_timestamp(arg_max(s, (n, -s))) AS peak_ts
FROM running GROUP BY 1"""

REFERENCE_SQL["device_lifetimes"] = _TYPED_STORE + """, cut AS (SELECT max(event_date) - 28 AS c FROM active),
d AS (SELECT device_id, min(event_date) AS a, max(event_date) AS b FROM active GROUP BY 1),
ages AS (SELECT b <= c AS gone, CASE WHEN b <= c THEN b - a ELSE CAST(c AS DATE) - a END AS age FROM d, cut WHERE a <= c),
counts AS (
  SELECT x.age AS age_days, (SELECT count(*) FROM ages y WHERE y.age >= x.age) AS at_risk, count(*) AS left_devices
  FROM ages x WHERE gone GROUP BY 1
)
SELECT CAST(age_days AS INTEGER) AS age_days, at_risk, left_devices,
  (SELECT product(1 - y.left_devices / y.at_risk) FROM counts y WHERE y.age_days <= x.age_days) AS survival
FROM counts x"""

REFERENCE_SQL["unusual_album_hours"] = _TYPED_STORE + f""", n AS (
  SELECT album_id, CAST(floor(epoch(access_ts) / 3600) AS BIGINT) AS h, count(*) AS plays FROM typed
  WHERE behavior_key = 'DFSJ400' AND regexp_matches(album_id, '{_WS}') GROUP BY ALL
), span AS (SELECT min(event_date) AS a, max(event_date) AS b FROM typed),
hours AS (
  SELECT album_id, unnest(range(CAST(epoch(a + 28) / 3600 AS BIGINT) - 8, CAST(epoch(b + 1) / 3600 AS BIGINT) - 8)) AS h
  FROM (SELECT DISTINCT album_id FROM n), span
), past AS (
  SELECT t.album_id, t.h, coalesce(p.plays, 0) AS x FROM (SELECT *, unnest(range(1, 29)) AS back FROM hours) t
  LEFT JOIN n p ON p.album_id = t.album_id AND p.h = t.h - 24 * back
), e AS (SELECT album_id, h, quantile_cont(x, 0.5) AS expected FROM past GROUP BY ALL),
s AS (
  SELECT album_id, h, expected, greatest(quantile_cont(abs(x - expected), 0.5), 1.0) AS spread
  FROM past JOIN e USING (album_id, h) GROUP BY ALL
)
SELECT album_id, to_timestamp(h * 3600) AS hour_start, coalesce(plays, 0) AS plays, expected, spread
FROM s LEFT JOIN n USING (album_id, h) WHERE abs(coalesce(plays, 0) - expected) > 4 * spread"""

REFERENCE_SQL["unique_play_counts"] = _STREAM + """, once AS (
  SELECT DISTINCT value, album_id, program_id FROM plays WHERE epoch_us(arrival_ts) - epoch_us(access_ts) <= 86400000000
)
SELECT album_id, program_id, count(*) AS play_count FROM once GROUP BY ALL
UNION ALL SELECT album_id, NULL, count(*) FROM once GROUP BY ALL"""

REFERENCE_SQL["live_search_conversion"] = (
    _STREAM
    + REFERENCE_SQL["event_attributes"].removeprefix(_LOGS_NOGEO).partition("\nSELECT p.device_id")[0]
    + """, searches AS (
  SELECT DISTINCT p.device_id, epoch(p.access_tz) AS sec, t.txt AS keyword FROM p JOIN texts t USING (_rid)
  WHERE p.has_marker AND p.eight_fields AND p.access_tz IS NOT NULL AND p.device_id IS NOT NULL AND t.key = 'keyword'
    AND epoch_us(p.arrival_ts) - epoch_us(p.access_tz) <= 3600000000
), listens AS (
  SELECT device_id, epoch(access_ts) AS sec FROM plays WHERE epoch_us(arrival_ts) - epoch_us(access_ts) <= 3600000000
)
SELECT keyword, count(*) AS searches, count(DISTINCT device_id) AS devices, count(*) FILTER (WHERE EXISTS (
  SELECT 1 FROM listens l WHERE l.device_id = s.device_id AND l.sec BETWEEN s.sec AND s.sec + 1800)) AS played
FROM searches s GROUP BY 1"""
)
