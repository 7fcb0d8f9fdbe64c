"""Event-table operators: same-second merge, typing of the stored table, scans."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtrail.functions.columns import digits_to_int, local_date
from soundtrail.schemas import EVENT_TABLE_COLUMNS, EVENT_VALUE_COLUMNS
from soundtrail.sources.tables import parse_day

WRITE_ORDER = ("log_date", "file_path", "line_no")


def merge_events(
    events: DataFrame,
    value_columns: list[str] | None = None,
    order: tuple[str, ...] = WRITE_ORDER,
    keys: tuple[str, ...] = ("device_id", "access_ts"),
    merge: bool = True,
    lines_col: str | None = None,
) -> DataFrame:
    """One row per device and second; the latest non-null value of each column wins.

    The event table is keyed by (device, second), so events of one device in
    one second become one row. For every value column the result is the
    value of the latest row in write ``order`` where it is not null; an
    earlier value survives a later null. ``log_date`` is the latest row's,
    ``merged_lines`` the number of lines merged.

    ``max_by`` is a declarative aggregate, so each map task pre-merges its
    rows before the shuffle and a hot key never sends all its lines to one
    task. With ``merge=False`` every event stays a row of its own. When
    already-merged rows are merged again, ``lines_col`` names their line
    counts, which are added up.
    """
    cols = [c for c in (value_columns or EVENT_VALUE_COLUMNS) if c in events.columns]
    if not merge:
        out = events.withColumn("merged_lines", F.lit(1).cast("bigint"))
    else:
        position = F.struct(*[F.col(c) for c in order])
        latest_folder = [F.max("log_date").alias("log_date")] if "log_date" in order and "log_date" not in keys else []
        out = events.groupBy(*keys).agg(
            *latest_folder,
            (F.sum(lines_col) if lines_col else F.count(F.lit(1))).cast("bigint").alias("merged_lines"),
            *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), position)).alias(c) for c in cols],
        )
    out = out.withColumn("event_date", local_date(F.col("access_ts")))
    return out.select(*[c for c in EVENT_TABLE_COLUMNS if c in out.columns])


TYPED_EVENT_COLUMNS = [
    "row_key",
    "device_id",
    "access_ts",
    "event_date",
    "ip",
    "country",
    "province",
    "city",
    "request_type",
    "behavior_flag",
    "behavior_key",
    "album_id",
    "program_id",
    "anchor_id",
    "play_time_s",
    "os_name",
    "os_version",
    "model_num",
    "zong_key",
]


# The first and the last millisecond of the years 1 to 9999 at UTC+8.
_FIRST_MS, _LAST_MS = -62135625600000, 253402271999999


def stored_millis() -> Column:
    """The ``access_time`` text as milliseconds; null when it is no whole number or no day of the years 1 to 9999."""
    ms = F.when(F.col("access_time").rlike(r"^[+-]?[0-9]+\z"), F.col("access_time").try_cast("bigint"))
    return F.when(ms.between(_FIRST_MS, _LAST_MS), ms)


def type_event_store(store: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows of the stored text-valued event table.

    Rows without a usable time (see :func:`stored_millis`) are dropped.
    ``event_date`` is the UTC+8 day. ``play_time_s`` is the play time when it
    is an optional sign followed by digits, else null. Every other value is
    copied unchanged: the texts ``null``, `` `` and ``unknown`` are values.
    ``keep`` names further columns to pass through.
    """
    typed = store.withColumn("_ms", stored_millis()).where(F.col("_ms").isNotNull())
    typed = typed.withColumn("access_ts", F.timestamp_millis(F.col("_ms")))
    typed = typed.withColumns(
        {
            "event_date": local_date(F.col("access_ts")),
            "play_time_s": digits_to_int(F.col("play_time")),
        }
    )
    return typed.select(*TYPED_EVENT_COLUMNS, *keep)


def event_attributes(events: DataFrame, keys: tuple[str, ...] = ("device_id", "access_ts")) -> DataFrame:
    """Every payload member of every event: device, second, ``name`` and its latest ``value``.

    Takes parsed events with ``attrs``. Members without a column of their own
    stay open to analysis this way.
    """
    members = events.select(
        *keys, F.struct(*WRITE_ORDER).alias("_at"), F.explode("attrs").alias("name", "value")
    )
    return members.groupBy(*keys, "name").agg(F.max_by("value", "_at").alias("value"))


def search_conversion(attributes: DataFrame, plays: DataFrame, within: int = 1800) -> DataFrame:
    """Per keyword: searches, searching devices, and searches followed by a play within ``within`` seconds.

    Plays are summed up per device and time slot of that length first. What
    follows a search then lies in its own slot or the next, whose last and
    first play decide, so a device with very many plays is never joined play
    by play.
    """
    slot = F.floor(F.col("at") / within)
    slots = (
        plays.where("device_id is not null")
        .select("device_id", F.unix_seconds("access_ts").alias("at"))
        .groupBy("device_id", slot.alias("slot"))
        .agg(F.min("at").alias("first"), F.max("at").alias("last"))
    )
    after = (
        slots.select("device_id", "slot", "last", F.lit(None).cast("long").alias("next"))
        .union(slots.select("device_id", F.col("slot") - 1, F.lit(None).cast("long"), "first"))
        .groupBy("device_id", "slot")
        .agg(F.max("last").alias("last"), F.min("next").alias("next"))
    )
    searches = attributes.where("name = 'keyword'").select(
        "device_id", F.col("value").alias("keyword"), F.unix_seconds("access_ts").alias("at")
    )
    followed = F.coalesce((F.col("last") >= F.col("at")) | (F.col("next") <= F.col("at") + within), F.lit(False))
    return (
        searches.withColumn("slot", slot)
        .join(after, ["device_id", "slot"], "left")
        .groupBy("keyword", "device_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(followed).alias("hit"))
        .groupBy("keyword")
        .agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("devices"), F.sum("hit").alias("played"))
    )


def scan_events(
    events: DataFrame,
    start,
    days: int,
    columns: tuple[str, ...] = ("device_id", "album_id", "anchor_id", "play_time_s"),
    id_columns: tuple[str, ...] = ("row_key", "event_date"),
) -> DataFrame:
    """Rows with ``start <= event_date < start + days`` and the chosen columns.

    On a date-partitioned source the bounds become partition filters.
    """
    if days < 0:
        raise ValueError("days must be >= 0")
    s = parse_day(start)
    window = (F.col("event_date") >= F.lit(s)) & (
        F.col("event_date") < F.date_add(F.lit(s), days)
    )
    ids = [c for c in id_columns if c in events.columns]
    return events.where(window).select(*ids, *[c for c in columns if c not in ids])
