"""Taggers and device profiles.

A tagger maps one event to zero or more weighted tags. Here a tagger is a
function of nothing that returns a Column of ``array<struct<tag, weight>>``
over the event's own columns, so any number of taggers run in one projection
of one scan and adding a tagger never changes another's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soundtrail.functions.columns import not_blank
from soundtrail.sources.tables import parse_day

Tagger = Callable[[], Column]

# Tag prefixes, as the profile consumers expect them (no separator before ids).
ALBUM_PREFIX = "interested_album_id"
ANCHOR_PREFIX = "interested_anchor_id"
DURATION_PREFIX = "interested_program_time_level_"
AREA_PREFIX = "area_"
DEVICE_PREFIX = "device_"

# Listening-length levels over whole minutes (inclusive bounds, None = open).
# Minutes 6 to 10 and anything under one minute get no level.
DEFAULT_DURATION_LEVELS = (
    ("0_5", 1, 5),
    ("10_20", 11, 20),
    ("20_30", 21, 30),
    ("30_plus", 31, None),
)
UNKNOWN = "unknown"


def _tag(text: Column) -> Column:
    return F.struct(text.alias("tag"), F.lit(1).cast("bigint").alias("weight"))


def _one(condition: Column, text: Column) -> Column:
    return F.when(condition, _tag(text))


def played_minutes(play_time_s: Column) -> Column:
    """Whole minutes played, truncated toward zero."""
    return (play_time_s / F.lit(60)).cast("int")


def interest_tags() -> Column:
    """``interested_album_id<id>`` and ``interested_anchor_id<id>`` for non-blank ids."""
    album, anchor = F.col("album_id"), F.col("anchor_id")
    return F.array_compact(
        F.array(
            _one(not_blank(album), F.concat(F.lit(ALBUM_PREFIX), album)),
            _one(not_blank(anchor), F.concat(F.lit(ANCHOR_PREFIX), anchor)),
        )
    )


def duration_level(play_time_s: Column, levels=DEFAULT_DURATION_LEVELS) -> Column:
    """The level label of a play time, or null when no level covers it."""
    m = played_minutes(play_time_s)
    expr = None
    for label, lo, hi in levels:
        cond = m >= F.lit(lo) if hi is None else m.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def duration_tags(levels=DEFAULT_DURATION_LEVELS) -> Tagger:
    """A tagger giving ``interested_program_time_level_<level>``."""

    def tagger() -> Column:
        level = duration_level(F.col("play_time_s"), levels)
        return F.array_compact(
            F.array(_one(level.isNotNull(), F.concat(F.lit(DURATION_PREFIX), level)))
        )

    return tagger


def area_tags() -> Column:
    """``area_<country>_<province>_<city>`` when the country is not blank."""
    parts = [F.coalesce(F.col(c), F.lit(UNKNOWN)) for c in ("country", "province", "city")]
    text = F.concat(F.lit(AREA_PREFIX), F.concat_ws("_", *parts))
    return F.array_compact(F.array(_one(not_blank(F.col("country")), text)))


def device_tags() -> Column:
    """``device_<v>`` for the non-blank device id, OS name and model; equal values once."""
    values = F.array_distinct(
        F.filter(
            F.array(F.col("device_id"), F.col("os_name"), F.col("model_num")),
            lambda v: not_blank(v),
        )
    )
    return F.transform(values, lambda v: _tag(F.concat(F.lit(DEVICE_PREFIX), v)))


TAGGERS: dict[str, Tagger] = {
    "interest_tags": interest_tags,
    "duration_tags": duration_tags(),
    "area_tags": area_tags,
    "device_tags": device_tags,
}
DEFAULT_PROFILE_TAGGERS = ("interest_tags", "duration_tags")


def _resolve(taggers: Sequence[str | Tagger]) -> list[Tagger]:
    out = []
    for t in taggers:
        if isinstance(t, str):
            if t not in TAGGERS:
                raise ValueError(f"unknown tagger {t!r}; known: {sorted(TAGGERS)}")
            out.append(TAGGERS[t])
        else:
            out.append(t)
    if not out:
        raise ValueError("at least one tagger is needed")
    return out


def all_tags(taggers: Sequence[str | Tagger]) -> Column:
    """The concatenated tag arrays of several taggers for one event."""
    columns = [t() for t in _resolve(taggers)]
    return columns[0] if len(columns) == 1 else F.concat(*columns)


def summed_tags(tags: Column) -> Column:
    """Collapse equal tags within one event's array, adding their weights."""
    names = F.array_distinct(F.transform(tags, lambda t: t["tag"]))
    return F.transform(
        names,
        lambda name: F.struct(
            name.alias("tag"),
            F.aggregate(
                F.filter(tags, lambda t: t["tag"] == name),
                F.lit(0).cast("bigint"),
                lambda acc, t: acc + t["weight"],
            ).alias("weight"),
        ),
    )


def apply_taggers(
    events: DataFrame,
    taggers: Sequence[str | Tagger] = tuple(TAGGERS),
    id_columns: Sequence[str] = ("row_key", "device_id"),
) -> DataFrame:
    """All weighted tags of every event in one pass: id columns, tag, weight.

    Two taggers giving the same tag for one event add their weights; this is
    done inside the event's array, so no shuffle is needed.
    """
    tags = all_tags(taggers)
    if len(_resolve(taggers)) > 1:
        tags = summed_tags(tags)
    return events.select(*id_columns, F.inline(tags))


def single_tagger(events: DataFrame, tagger: str | Tagger, id_columns=("row_key", "device_id")):
    """Rows of one tagger: id columns, tag, weight."""
    return events.select(*id_columns, F.inline(all_tags([tagger])))


def tag_profiles(
    events: DataFrame,
    start,
    days: int = 7,
    taggers: Sequence[str | Tagger] = DEFAULT_PROFILE_TAGGERS,
) -> DataFrame:
    """Summed tag weights per device over ``start <= event_date < start + days``.

    Events of every behaviour key count; devices without tags are absent.
    """
    s = parse_day(start)
    window = (F.col("event_date") >= F.lit(s)) & (F.col("event_date") < F.date_add(F.lit(s), days))
    tagged = events.where(window).select("device_id", F.inline(all_tags(taggers)))
    return tagged.groupBy("device_id", "tag").agg(F.sum("weight").cast("bigint").alias("weight"))


def tag_profile_map(profiles: DataFrame) -> DataFrame:
    """One row per device with its tag -> weight map and the number of tags.

    The map is the requested output, so each device's tags meet in one row;
    their number is bounded by the catalogue (albums, anchors and four
    listening levels), not by how many events the device sent, because the
    profile rows are already summed per (device, tag).
    """
    out = profiles.groupBy("device_id").agg(
        F.map_from_entries(F.collect_list(F.struct("tag", "weight"))).alias("tags")
    )
    return out.withColumn("tag_count", F.size("tags").cast("int"))


def tag_profile_backfill(
    events: DataFrame,
    days: int = 7,
    taggers: Sequence[str | Tagger] = DEFAULT_PROFILE_TAGGERS,
) -> DataFrame:
    """Profiles for every start date S from the first day to the last minus days-1.

    Tags are first summed per (device, day, tag); each daily row then feeds
    the ``days`` windows that contain its day, so the event rows are read
    once for all start dates.
    """
    pairs = events.select("device_id", "event_date")
    lo = pairs.agg(F.min("event_date")).scalar()
    last_start = pairs.agg(F.date_sub(F.max("event_date"), days - 1)).scalar()
    daily = events.select("device_id", "event_date", F.inline(all_tags(taggers)))
    daily = daily.groupBy("device_id", "event_date", "tag").agg(F.sum("weight").alias("weight"))
    starts = F.sequence(
        F.greatest(F.date_sub(F.col("event_date"), days - 1), lo),
        F.least(F.col("event_date"), last_start),
    )
    spread = daily.where(lo <= last_start).where(F.col("event_date") >= lo).select(
        "device_id", "tag", "weight", F.explode(starts).alias("start_date")
    )
    out = spread.groupBy("start_date", "device_id", "tag").agg(
        F.sum("weight").cast("bigint").alias("weight")
    )
    return out.select("start_date", "device_id", "tag", "weight")


def tag_reach(profiles: DataFrame) -> DataFrame:
    """Per tag: devices carrying it and its total weight."""
    return profiles.groupBy("tag").agg(
        F.count(F.lit(1)).alias("devices"), F.sum("weight").cast("bigint").alias("total_weight")
    )
