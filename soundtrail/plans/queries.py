"""Ready-made reports over a folder of tables.

Each function takes a SparkSession and a folder holding ``access_log``,
``ip_range_file``, ``event_store``, ``kv_store`` and ``log_stream`` as
``<name>.parquet``, and returns a DataFrame. Jobs that write tables write them
to a new folder below the session's checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.operators import (
    activity,
    audit,
    churn,
    events,
    geo,
    kv,
    load,
    parsing,
    paths,
    plays,
    sessions,
    similarity,
    summaries,
    suspects,
    tagging,
)
from soundtrail.operators.ranking import top_n_per_group
from soundtrail.plans import jobs
from soundtrail.schemas import EVENT_TABLE_COLUMNS
from soundtrail.session import work_dir
from soundtrail.sinks.writers import written_once
from soundtrail.sources import tables

PARSE_LOG_COLUMNS = ["file_path", "line_no", "log_date", "reject_reason", *parsing.PARSED_COLUMNS]
VALID_EVENT_COLUMNS = ["file_path", "line_no", "log_date", *parsing.PARSED_COLUMNS]
TAG_COLUMNS = ["row_key", "device_id", "tag", "weight"]

# Example days for the reports that take a day: a folder day of the raw logs,
# a week start in the stored event table, a week start in the raw logs and a
# base day for the retained-device list. Each report takes its own day too.
DEFAULT_INGEST_DAY = "2024-03-05"
DEFAULT_PROFILE_START = "2024-01-08"
DEFAULT_LOG_PROFILE_START = "2024-03-04"
DEFAULT_RETAINED_DAY = "2024-01-10"


# ------------------------------------------------------------------ inputs


def _path(sf_dir: str, name: str) -> str:
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def access_log(spark: SparkSession, sf_dir: str) -> DataFrame:
    # One machine's cores share a small table; a cluster reads it as it is split.
    sc = spark.sparkContext
    cores = sc.defaultParallelism if sc.master.startswith("local") else None
    return tables.read_access_log(spark, _path(sf_dir, "access_log"), cores)


def range_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_ip_range_file(spark, _path(sf_dir, "ip_range_file"))


def _version(spark: SparkSession, path: str) -> tuple:
    """What changes when a file or a table's files change, or in another session."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = ((st.getPath().toString(), st.getLen(), st.getModificationTime()) for st in fs.listStatus(hpath))
    return (spark.sparkContext.applicationId, path, *files)


_VALIDATED: dict = {}
_LOADED: dict = {}


def ranges(spark: SparkSession, sf_dir: str) -> geo.RangeTable:
    """The validated IP ranges; an unchanged range file is validated once per session."""
    key = _version(spark, _path(sf_dir, "ip_range_file"))
    if key not in _VALIDATED:
        _VALIDATED[key] = geo.load_ip_ranges(range_lines(spark, sf_dir))
    return _VALIDATED[key]


def typed_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return events.type_event_store(tables.read_event_store(spark, _path(sf_dir, "event_store")))


def stored_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events in a table with one folder per day, for reports on a few days.

    An unchanged store is loaded once per session; filters on ``event_date``
    then choose the folders that are read.
    """
    key = _version(spark, _path(sf_dir, "event_store"))
    if key not in _LOADED:
        table = work_dir(spark, "stored-events")
        jobs.load_event_store(tables.read_event_store(spark, key[1]), table, work_dir(spark, "stored-events-aside"))
        _LOADED[key] = table
    return tables.read_stored_events(spark, _LOADED[key])


def kv_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tables.read_kv_store(spark, _path(sf_dir, "kv_store"))


def parsed_lines(spark: SparkSession, sf_dir: str, with_geo: bool = False, **kw) -> DataFrame:
    rt = ranges(spark, sf_dir) if with_geo else None
    return parsing.parse_logs(access_log(spark, sf_dir), rt, **kw)


def _plays(spark, sf_dir) -> DataFrame:
    return plays.play_events(parsed_lines(spark, sf_dir, only=plays.PARSED_FOR_PLAYS))


def _valid(spark, sf_dir, with_geo=False, **kw) -> DataFrame:
    return parsing.valid_events(parsed_lines(spark, sf_dir, with_geo, **kw))


# ----------------------------------------------------------- line parsing


def split_log_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines with the payload marker and eight fields, split into the four read fields."""
    out = parsing.split_log_lines(access_log(spark, sf_dir))
    return out.select("file_path", "line_no", "ip", "time_raw", "request", "user_agent")


def parse_access_time(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Server time of each kept line as an instant and its UTC+8 day."""
    out = parsing.with_access_time(parsing.split_log_lines(access_log(spark, sf_dir)))
    return out.select("file_path", "line_no", "access_ts", "event_date")


def classify_request_type(spark: SparkSession, sf_dir: str) -> DataFrame:
    """GET or POST for every line, by searching the whole line."""
    return access_log(spark, sf_dir).select(
        "file_path", "line_no", parsing.request_type(F.col("value")).alias("request_type")
    )


def decode_payloads(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parameter name, decodability and top-level member names of each kept line."""
    out = parsing.decode_payloads(parsing.split_log_lines(access_log(spark, sf_dir)))
    return out.select("file_path", "line_no", "behavior_flag", "decoded", "member_names")


def flatten_behavior(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Payload members lifted into event columns, for lines whose payload decodes."""
    out = parsing.flatten_behavior(parsing.split_log_lines(access_log(spark, sf_dir)))
    return out.select(
        "file_path",
        "line_no",
        "device_id",
        "behavior_key",
        "zong_key",
        "album_id",
        "program_id",
        "anchor_id",
        "play_time_s",
    )


def parse_device_info(spark: SparkSession, sf_dir: str) -> DataFrame:
    """OS name, version and model from the user agent of each kept line."""
    out = parsing.with_device_info(parsing.split_log_lines(access_log(spark, sf_dir)))
    return out.select("file_path", "line_no", "os_name", "os_version", "model_num")


def load_ip_ranges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validated numeric ranges of the IP range file."""
    return ranges(spark, sf_dir).df


def enrich_geo(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Country, province and city of every kept line's address."""
    split = parsing.split_log_lines(access_log(spark, sf_dir))
    out = geo.enrich_geo(split, ranges(spark, sf_dir))
    return out.select("file_path", "line_no", "ip", "ip_num", "country", "province", "city")


def parse_logs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every line as one event row with location and device details, or its reject reason."""
    return parsed_lines(spark, sf_dir, with_geo=True).select(*PARSE_LOG_COLUMNS)


def valid_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines that became events."""
    return _valid(spark, sf_dir, with_geo=True).select(*VALID_EVENT_COLUMNS)


def reject_reason_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines per folder day and reject reason."""
    return audit.reject_reason_counts(parsed_lines(spark, sf_dir, only=()))


def ingest_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines read and rejected per folder day."""
    return audit.ingest_audit(parsed_lines(spark, sf_dir, only=()))


def late_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid events sitting in another day's folder."""
    return audit.late_events(_valid(spark, sf_dir))


def repeated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Raw lines shipped more than once."""
    return audit.repeated_lines(access_log(spark, sf_dir))


def unknown_location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid events per day that could not be placed, by cause."""
    valid = _valid(spark, sf_dir, with_geo=True, keep_geo_match=True)
    return audit.unknown_location_counts(valid)


def quarantine_rejected_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rejected lines written to a quarantine table partitioned by folder day."""
    table = work_dir(spark, "quarantine")
    parsed = parsed_lines(spark, sf_dir, keep_value=True)
    jobs.write_days(spark, audit.quarantine_lines(parsed), table)
    schema = "file_path string, line_no bigint, reject_reason string, value string, log_date date"
    return spark.read.schema(schema).parquet(table).select(
        "file_path", "line_no", "log_date", "reject_reason", "value"
    )


def device_os_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct devices per day, OS name and version."""
    return audit.device_os_mix(_valid(spark, sf_dir))


def area_daily_active(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct devices per day, country and province."""
    return audit.area_daily_active(_valid(spark, sf_dir, with_geo=True))


# ------------------------------------------------------------------ plays


def play_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Play lines with album and program, with or without a device id."""
    return _plays(spark, sf_dir).select(*plays.PLAY_COLUMNS)


def program_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per album and program."""
    return plays.program_play_counts(_plays(spark, sf_dir))


def album_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per program plus each album's total."""
    return plays.album_play_counts(_plays(spark, sf_dir))


def play_counters_kv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Album and program play counts in the counter store layout."""
    return plays.play_counters_kv(album_play_counts(spark, sf_dir))


def top_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The twenty most played albums."""
    return plays.top_albums(album_play_counts(spark, sf_dir), 20)


def top_programs_per_album(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The three most played programs of every album."""
    return plays.top_programs_per_album(program_play_counts(spark, sf_dir), 3)


def album_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct listening devices and plays per day and album."""
    return plays.album_listeners(_plays(spark, sf_dir))


def anchor_play_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays, albums and listening seconds per anchor."""
    return plays.anchor_play_counts(_plays(spark, sf_dir))


def hourly_album_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per album and hour of event time."""
    return plays.hourly_album_plays(_plays(spark, sf_dir))


def play_time_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plays per day and minute level."""
    return plays.play_time_histogram(_plays(spark, sf_dir))


def approx_album_listeners(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct listeners per album."""
    return plays.approx_album_listeners(_plays(spark, sf_dir))


def play_time_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Approximate median and 90th percentile play time per day."""
    return plays.play_time_quantiles(_plays(spark, sf_dir))


def album_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1, 3 and 7-day return rate of each album's listeners, from the raw logs' plays."""
    return activity.album_retention(_plays(spark, sf_dir), activity.DEFAULT_CYCLES)


def anchor_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1, 3 and 7-day return rate of each anchor's listeners, from the raw logs' plays."""
    return activity.anchor_retention(_plays(spark, sf_dir), activity.DEFAULT_CYCLES)


def listening_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listening sessions of every device from the raw logs' plays."""
    return sessions.listening_sessions(_plays(spark, sf_dir))


def _audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    return written_once(similarity.album_audiences(_plays(spark, sf_dir)), "audiences")


def similar_albums(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten albums whose audiences overlap most with each album's."""
    return similarity.similar_albums(_audiences(spark, sf_dir))


def album_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Up to ten albums for each device that listeners of its albums also play."""
    heard = _audiences(spark, sf_dir)
    return similarity.album_recommendations(heard, similarity.similar_albums(heard))


def listening_paths(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Orders of albums that at least three devices went through in one sitting."""
    return paths.listening_paths(_plays(spark, sf_dir))


def heavy_senders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices and addresses that send at least a thousandth of all events."""
    return suspects.heavy_senders(_valid(spark, sf_dir, only=("device_id", "ip")))


def location_jumps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices seen in two countries within two hours."""
    merged = events.merge_events(_valid(spark, sf_dir, with_geo=True), value_columns=["country"])
    return suspects.location_jumps(merged)


def peak_concurrent_plays(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The most plays running at one moment of each day, and when that was."""
    merged = events.merge_events(_valid(spark, sf_dir), value_columns=["behavior_key", "play_time_s"])
    return load.peak_concurrent_plays(merged)


# ----------------------------------------------------------- event table


def merge_events(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Valid events of all folders merged to one row per device and second."""
    return events.merge_events(_valid(spark, sf_dir, with_geo=True))


def ingest_log_day(spark: SparkSession, sf_dir: str, day: str = DEFAULT_INGEST_DAY) -> DataFrame:
    """Daily ingest of one folder day into a new event table; returns its rows."""
    table = work_dir(spark, "event-table")
    jobs.ingest_log_day(spark, access_log(spark, sf_dir), range_lines(spark, sf_dir), table, day)
    return tables.read_event_table(spark, table)


def backfill_log_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest of every folder day into a new event table; returns its rows."""
    table = work_dir(spark, "event-table")
    jobs.ingest_log_days(spark, access_log(spark, sf_dir), range_lines(spark, sf_dir), table)
    return tables.read_event_table(spark, table)


def rerun_log_day(spark: SparkSession, sf_dir: str, day: str = DEFAULT_INGEST_DAY) -> DataFrame:
    """Backfill, then ingest one day twice more; the table must not change."""
    table = work_dir(spark, "event-table")
    lines, rl = access_log(spark, sf_dir), range_lines(spark, sf_dir)
    jobs.ingest_log_days(spark, lines, rl, table)
    jobs.ingest_log_day(spark, lines, rl, table, day)
    jobs.ingest_log_day(spark, lines, rl, table, day)
    return tables.read_event_table(spark, table).select(*EVENT_TABLE_COLUMNS)


def type_event_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored event table with typed columns and a local day."""
    return typed_store(spark, sf_dir)


def load_event_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The stored events loaded into a new table by day; returns its rows."""
    table = work_dir(spark, "stored-events")
    store = tables.read_event_store(spark, _path(sf_dir, "event_store"))
    jobs.load_event_store(store, table, f"{work_dir(spark, 'stored-events-aside')}")
    return tables.read_stored_events(spark, table)


def event_attributes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every payload member that clients sent, per device and second."""
    return events.event_attributes(_valid(spark, sf_dir, keep_attrs=True, only=("device_id", "access_ts")))


def search_conversion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What listeners search for and how often they play something within half an hour."""
    return events.search_conversion(event_attributes(spark, sf_dir), _plays(spark, sf_dir))


def scan_events(
    spark: SparkSession, sf_dir: str, start: str = DEFAULT_PROFILE_START, days: int = 7
) -> DataFrame:
    """Default event columns of seven local days of the stored table."""
    return events.scan_events(stored_days(spark, sf_dir), start, days)


# --------------------------------------------------------------- activity


def active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct devices of each local day."""
    return activity.active_devices(typed_store(spark, sf_dir))


def daily_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Distinct active devices per day."""
    return activity.daily_active_devices(typed_store(spark, sf_dir))


def approx_daily_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct active devices per day."""
    return activity.approx_daily_active_devices(typed_store(spark, sf_dir))


def retained_devices(
    spark: SparkSession, sf_dir: str, day: str = DEFAULT_RETAINED_DAY, n: int = 1
) -> DataFrame:
    """Devices active on a base day and again exactly n days later."""
    return activity.retained_devices(stored_days(spark, sf_dir), day, n)


def retention_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1, 3 and 7-day retention of every base day."""
    return activity.retention_rate(typed_store(spark, sf_dir), activity.DEFAULT_CYCLES)


def retention_matrix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention of every base day for every delay from 0 to 30 days."""
    return activity.retention_rate(typed_store(spark, sf_dir), range(31))


def new_device_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention of the devices first seen on each day."""
    return activity.new_device_retention(typed_store(spark, sf_dir))


def rolling_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily, weekly and monthly active devices of every day."""
    return activity.rolling_active_devices(typed_store(spark, sf_dir))


def retention_by_country(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1 and 7-day retention per base day and country."""
    return activity.retention_by_country(typed_store(spark, sf_dir), (1, 7))


def combined_daily_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Daily active devices over the stored table and the raw logs together."""
    return activity.combined_daily_active_devices(typed_store(spark, sf_dir), _valid(spark, sf_dir))


def logs_retention_rate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """1, 3 and 7-day retention computed from the raw logs."""
    return activity.retention_rate(_valid(spark, sf_dir), activity.DEFAULT_CYCLES)


def retention_day(
    spark: SparkSession, sf_dir: str, day="2024-01-10", n: int = 7, as_of="2024-02-29"
) -> DataFrame:
    """The daily retention run for one base day and delay."""
    table = f"{work_dir(spark, 'retention')}/rates"
    return jobs.retention_day_job(spark, stored_days(spark, sf_dir), table, day, n, as_of)


def churn_risk(spark: SparkSession, sf_dir: str, cutoff: str = "2024-02-22") -> DataFrame:
    """How likely each recently active device stays away in the week from ``cutoff`` on."""
    return churn.churn_risk(typed_store(spark, sf_dir), cutoff)


def device_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Share of devices still in use after each number of days."""
    return activity.device_lifetimes(typed_store(spark, sf_dir))


def range_active_devices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimated distinct devices of every span of days, from one stored summary per day."""
    table = work_dir(spark, "device-summaries")
    jobs.write_days(spark, summaries.device_summaries(typed_store(spark, sf_dir)), table)
    return summaries.range_active_devices(summaries.read_device_summaries(spark, table))


def unusual_album_hours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hours in which an album is played far more or less than at this time on the 28 days before."""
    return load.unusual_album_hours(typed_store(spark, sf_dir))


def weekly_growth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each week's change in active devices is made of."""
    return activity.weekly_growth(typed_store(spark, sf_dir).select("device_id", "event_date"))


def audit_play_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Albums whose stored total disagrees with their programs' counters."""
    return kv.audit_play_counters(kv_store(spark, sf_dir))


def program_completion(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How far listeners get through each program, with names from the catalogue."""
    catalog = spark.read.parquet(f"{sf_dir.rstrip('/')}/program_catalog.parquet")
    return plays.program_completion(play_events(spark, sf_dir), catalog)


def retention_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention report written to a new retention table and key-value layout."""
    out = work_dir(spark, "retention")
    return jobs.retention_job(
        spark, typed_store(spark, sf_dir), f"{out}/rates", activity.DEFAULT_CYCLES, None, f"{out}/kv"
    )


def retention_kv_view(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention results in the key-value layout."""
    return kv.retention_kv_view(retention_rate(spark, sf_dir))


def publish_retention_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retention entries of the key-value store after upserting new rates."""
    out = work_dir(spark, "kv-retention")
    rates = jobs.retention_job(spark, typed_store(spark, sf_dir), f"{out}/rates")
    updated = kv.publish_retention_rates(kv_store(spark, sf_dir), rates)
    updated.write.parquet(f"{out}/store")
    return spark.read.parquet(f"{out}/store")


# ---------------------------------------------------------------- tagging


def interest_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Album and anchor interest tags of every stored event."""
    return tagging.single_tagger(typed_store(spark, sf_dir), "interest_tags").select(*TAG_COLUMNS)


def duration_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Listening-length tags of every stored event."""
    return tagging.single_tagger(typed_store(spark, sf_dir), "duration_tags").select(*TAG_COLUMNS)


def area_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Area tags of every stored event."""
    return tagging.single_tagger(typed_store(spark, sf_dir), "area_tags").select(*TAG_COLUMNS)


def device_tags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Device id, OS and model tags of every stored event."""
    return tagging.single_tagger(typed_store(spark, sf_dir), "device_tags").select(*TAG_COLUMNS)


def apply_taggers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All four taggers applied in one pass."""
    return tagging.apply_taggers(typed_store(spark, sf_dir)).select(*TAG_COLUMNS)


def tag_profiles(spark: SparkSession, sf_dir: str, start: str = DEFAULT_PROFILE_START) -> DataFrame:
    """Weekly interest profiles of every device."""
    return tagging.tag_profiles(stored_days(spark, sf_dir), start)


def tag_profile_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly profiles as one tag -> weight map per device."""
    return tagging.tag_profile_map(tag_profiles(spark, sf_dir))


def tag_profile_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weekly profiles for every possible start date."""
    return tagging.tag_profile_backfill(typed_store(spark, sf_dir))


def top_tags_per_device(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five strongest tags of each device's weekly profile."""
    ranked = top_n_per_group(
        tag_profiles(spark, sf_dir),
        ["device_id"],
        [F.col("weight").desc(), F.col("tag").asc()],
        5,
    )
    return ranked.select("device_id", "rank", "tag", "weight")


def tag_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Devices and total weight per tag of the weekly profiles."""
    return tagging.tag_reach(tag_profiles(spark, sf_dir))


def tagging_job(spark: SparkSession, sf_dir: str, start: str = DEFAULT_PROFILE_START) -> DataFrame:
    """Weekly profiles written to a new profile table; returns its rows."""
    return jobs.tagging_job(spark, stored_days(spark, sf_dir), start, work_dir(spark, "profiles"))


def logs_tag_profiles(
    spark: SparkSession, sf_dir: str, start: str = DEFAULT_LOG_PROFILE_START
) -> DataFrame:
    """Weekly profiles straight from raw logs, merged by device and second first."""
    merged = events.merge_events(
        _valid(spark, sf_dir), value_columns=["album_id", "anchor_id", "play_time_s"]
    )
    return tagging.tag_profiles(merged, start)
