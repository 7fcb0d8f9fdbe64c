"""End-to-end batch jobs: daily ingest, backfill, retention report, weekly profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.operators.activity import DEFAULT_CYCLES, retention_of_day, retention_rate
from soundtrail.operators.audit import ingest_audit, quarantine_lines
from soundtrail.operators.events import event_attributes, merge_events, stored_millis, type_event_store
from soundtrail.operators.geo import load_ip_ranges
from soundtrail.operators.kv import retention_kv_view
from soundtrail.operators.parsing import parse_logs, valid_events
from soundtrail.operators.summaries import device_summaries
from soundtrail.operators.tagging import DEFAULT_PROFILE_TAGGERS, tag_profiles
from soundtrail.schemas import EVENT_TABLE
from soundtrail.session import work_dir
from soundtrail.sinks.writers import by_folder, path_exists, remove_own_folder, replace_day, replace_days, write_by_keys, written_once
from soundtrail.sources.tables import list_log_files, parse_day, read_event_table, read_log_folders


RATES_SCHEMA = (
    "base_date date, cycle_days int, active_devices bigint, retained_devices bigint, rate decimal(3,2)"
)
PROFILE_SCHEMA = "device_id string, tag string, weight bigint, start_date date"


@dataclass(frozen=True)
class IngestReport:
    """Per folder day: (log_date, input_rows, rejected_rows)."""

    audit: list[tuple]
    table: str
    quarantine: str | None


def ingest_log_days(
    spark: SparkSession,
    lines: DataFrame,
    range_lines: DataFrame,
    table: str,
    days=None,
    quarantine: str | None = None,
    merge: bool = True,
    attributes: str | None = None,
    summaries: str | None = None,
) -> IngestReport:
    """Parse, place, validate, merge and write folder days of raw logs.

    ``lines`` is the access-log layout (log_date, file_path, line_no, value).
    ``days`` lists the folder days to load (default: every day present);
    each must hold lines, else ValueError. The range file is validated once.

    Each folder day's events are merged by (device, second) within that
    folder only and written to ``table/log_date=<day>/event_date=<day>``,
    replacing whatever an earlier run wrote for the same folder day. Rejected
    lines go to ``quarantine`` the same way when it is given, and every
    payload member, those without a column in the event table too, to
    ``attributes``, one row per device, second and name. A small summary of
    each day's active devices goes to ``summaries``.

    The lines are parsed once into a staging table in the shared checkpoint
    folder; the audit counts, the events and the quarantine are all read from
    it, so the counts are exact whatever tasks were retried.
    """
    ranges = load_ip_ranges(range_lines)
    wanted = None
    if days is not None:
        wanted = sorted({parse_day(d) for d in ([days] if isinstance(days, str) else days)})
        lines = lines.where(F.col("log_date").isin(wanted))

    parsed = parse_logs(lines, ranges, keep_value=quarantine is not None, keep_attrs=attributes is not None)
    if quarantine is not None:
        parsed = parsed.withColumn(
            "value", F.when(F.col("reject_reason").isNotNull(), F.col("value"))
        )
    staging = work_dir(spark, "ingest-staging")
    parsed.write.parquet(staging)
    try:
        staged = spark.read.schema(parsed.schema).parquet(staging)
        audit = [
            (r["log_date"], r["input_rows"], r["rejected_rows"])
            for r in ingest_audit(staged).orderBy("log_date").collect()
        ]
        present = [a[0] for a in audit]
        if wanted is None:
            # Every folder day present, known from the audit of the staged parse.
            wanted = present
            if not wanted:
                raise ValueError("no log lines to ingest")
        missing = sorted(set(wanted) - set(present))
        if missing:
            raise ValueError(f"no log lines for folder day(s) {[d.isoformat() for d in missing]}")
        # The audit has listed the days of all staged rows, so the writers needn't look for others.
        events = merge_events(
            valid_events(staged), keys=("log_date", "device_id", "access_ts"), merge=merge
        )
        write_events(spark, events, table, wanted, checked=True)
        if quarantine is not None:
            write_days(spark, quarantine_lines(staged), quarantine, wanted, checked=True)
        if attributes is not None:
            members = event_attributes(valid_events(staged), ("log_date", "device_id", "access_ts"))
            write_days(spark, members, attributes, wanted, checked=True)
        if summaries is not None:
            write_days(spark, device_summaries(valid_events(staged), "log_date"), summaries, wanted, checked=True)
    finally:
        remove_own_folder(spark, staging)
    return IngestReport(audit, table, quarantine)


def write_days(spark: SparkSession, df: DataFrame, table: str, days=None, sub_partitions=(), checked: bool = False) -> None:
    """Write rows partitioned by log_date, replacing the given folder days.

    Without ``days`` the days of the rows are replaced. Rows outside the
    given days raise, rather than being left out; ``checked`` says that there
    are none, which saves computing the rows to find out.
    """
    if days is None:
        days = [r[0] for r in df.select("log_date").distinct().orderBy("log_date").collect()]
    elif not checked and not df.where(~F.coalesce(F.col("log_date").isin(list(days)), F.lit(False))).isEmpty():
        raise ValueError("some rows lie outside the days to write")
    replace_days(df, table, days, "log_date", sub_partitions)


def write_events(spark: SparkSession, events: DataFrame, table: str, days, checked: bool = False) -> None:
    """Write merged events to ``table/log_date=<day>/event_date=<day>``, replacing those folder days."""
    write_days(spark, events, table, [parse_day(d) for d in days], ("event_date",), checked)


def write_retention(rates: DataFrame, table: str) -> None:
    """Upsert retention rows by (cycle_days, base_date)."""
    write_by_keys(rates, table, ("cycle_days", "base_date"), "cycle_days")


def ingest_log_day(
    spark: SparkSession,
    lines: DataFrame,
    range_lines: DataFrame,
    table: str,
    day,
    quarantine: str | None = None,
    attributes: str | None = None,
) -> IngestReport:
    """The daily job: ingest one folder day (see :func:`ingest_log_days`)."""
    return ingest_log_days(spark, lines, range_lines, table, [parse_day(day)], quarantine, attributes=attributes)


def ingest_log_folders(
    spark: SparkSession, root: str, range_lines: DataFrame, table: str, ledger: str, **outputs
) -> IngestReport | None:
    """Ingest every ``yyyy/MM/dd`` folder below ``root`` that holds files not ingested yet.

    ``ledger`` remembers each ingested file and its length. A folder with a new
    or longer file is ingested as a whole and replaces its day, so late lines
    merge with the earlier ones as if all had come together; other folders
    aren't read. The ledger is written last: a run that fails is simply
    repeated by the next. None when there is nothing new. ``outputs`` are those
    of :func:`ingest_log_days`.
    """
    files = list_log_files(spark, root)
    new = files
    if path_exists(spark, ledger):
        new = files.join(spark.read.schema(files.schema).parquet(ledger), ["log_date", "file_path", "length"], "left_anti")
    # Listed before the lines are read: a file that arrives in between is new to the next run.
    seen = written_once(new, "new-files")
    days = sorted(r.log_date for r in seen.select("log_date").distinct().collect())
    if not days:
        return None
    lines = read_log_folders(spark, root, days)
    report = IngestReport([], table, outputs.get("quarantine"))
    if not lines.isEmpty():
        report = ingest_log_days(spark, lines, range_lines, table, **outputs)
    seen.coalesce(1).write.mode("append").parquet(ledger)
    return report


def load_event_store(store: DataFrame, table: str, aside: str) -> None:
    """Load the stored text events into a typed table with one folder per ``event_date``.

    Reports that read the table open only the days they need. Rows without a
    usable time go to ``aside`` unchanged. A rerun replaces both.
    """
    typed = type_event_store(store, keep=("behavior_data",))
    by_folder(typed, "event_date").write.mode("overwrite").partitionBy("event_date").parquet(table)
    store.where(stored_millis().isNull()).write.mode("overwrite").parquet(aside)


def read_merged_events(
    spark: SparkSession,
    table: str,
    start=None,
    end=None,
    value_columns: list[str] | None = None,
) -> DataFrame:
    """Event table rows with one row per (device, second) across folder days.

    A key found in several folders is merged again in folder-day order. The
    day bounds are partition filters, and only ``value_columns`` (default:
    all) are merged, so a weekly profile shuffles one week of three columns.
    Retention needs no merge: merging never changes which devices were active
    on which day, so read ``device_id`` and ``event_date`` directly.
    """
    cols = value_columns or [c for c in EVENT_TABLE.fieldNames() if c not in
                             ("device_id", "access_ts", "event_date", "log_date", "merged_lines")]
    rows = read_event_table(spark, table, start, end,
                            ["device_id", "access_ts", "event_date", "log_date", "merged_lines", *cols])
    merged = merge_events(
        rows.withColumnRenamed("merged_lines", "_lines")
        .withColumn("file_path", F.lit(""))
        .withColumn("line_no", F.lit(0)),
        value_columns=cols,
        lines_col="_lines",
    )
    return merged


def retention_job(
    spark: SparkSession,
    events: DataFrame,
    table: str,
    cycles=DEFAULT_CYCLES,
    as_of=None,
    kv_table: str | None = None,
) -> DataFrame:
    """Retention report: compute rates, upsert them by (cycle_days, base_date).

    With ``kv_table`` the rates are also published in the key-value layout,
    upserted by (key, field). Returns the rows written.
    """
    written = _computed_once(retention_rate(events, cycles, as_of))
    write_retention(written, table)
    if kv_table is not None:
        write_by_keys(retention_kv_view(written), kv_table, ("key", "field"), "key")
    return written.select("base_date", "cycle_days", "active_devices", "retained_devices", "rate")


def _computed_once(rates: DataFrame) -> DataFrame:
    """The rates as a small table of this run, so that later steps don't read the events again."""
    path = work_dir(rates.sparkSession, "rates")
    rates.coalesce(1).write.parquet(path)
    return rates.sparkSession.read.schema(RATES_SCHEMA).parquet(path)


def retention_day_job(spark: SparkSession, events: DataFrame, table: str, day, n: int, as_of) -> DataFrame:
    """The daily run: the rate of one base day and delay, replacing an earlier one in ``table``.

    Reads only the two days. The return day must not lie after ``as_of``.
    Nothing is stored when no device was active on ``day``.
    """
    written = _computed_once(retention_of_day(events, day, n, as_of))
    write_retention(written, table)
    return written


def tagging_job(
    spark: SparkSession,
    events: DataFrame,
    start,
    table: str,
    days: int = 7,
    taggers=DEFAULT_PROFILE_TAGGERS,
) -> DataFrame:
    """Weekly profiles for ``start``, replacing an earlier run for the same start."""
    s = parse_day(start)
    profiles = tag_profiles(events, s, days, taggers)
    replace_day(profiles.withColumn("start_date", F.lit(s)), table, s, "start_date")
    return (
        spark.read.schema(PROFILE_SCHEMA)
        .parquet(table)
        .where(F.col("start_date") == F.lit(s))
        .select("device_id", "tag", "weight")
    )
