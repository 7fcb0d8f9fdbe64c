"""Streaming jobs over log-topic messages (partition_id, msg_offset, arrival_ts, value).

The line parser and the play operators are the batch ones: they are built from
stateless expressions, so they apply to a streaming DataFrame unchanged, with
no geo lookup. Stateful results are kept by Spark's state store and survive a
restart from the query's checkpoint.

Sinks write each micro-batch's changed rows as absolute values into their own
``batch_id=<n>`` folder, overwriting it, so a batch replayed after a failure
rewrites the same folder instead of adding to it. Readers take the latest
value of every key. Empty batches write nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from soundtrail import PLAY_KEY
from soundtrail.functions.columns import local_date
from soundtrail.operators import kv, parsing, plays
from soundtrail.operators.events import merge_events
from soundtrail.schemas import KV_STORE, STREAMED_EVENTS
from soundtrail.sinks.writers import by_folder, path_exists

MESSAGE_KEEP = ("partition_id", "msg_offset", "arrival_ts")
PLAY_COUNTER_KEYS = ("album_id", "program_id")


def parse_messages(messages: DataFrame, only: tuple[str, ...] | None = None) -> DataFrame:
    """Parse every message as a log line, without location; ``only`` names the columns to build."""
    return parsing.parse_logs(messages, None, keep=MESSAGE_KEEP, only=only)


def _plays(messages: DataFrame) -> DataFrame:
    return plays.play_events(parse_messages(messages, plays.PARSED_FOR_PLAYS))


def running_play_counts(messages: DataFrame) -> DataFrame:
    """All-time plays per (album, program) and per album (program_id null).

    No watermark: totals never expire, and the state grows with the catalogue
    of albums and programs, not with traffic. Late events count when they
    arrive; redelivered messages count each time.
    """
    return plays.album_play_counts(_plays(messages))


def parse_outcomes(messages: DataFrame) -> DataFrame:
    """Running number of messages per parse outcome (reason, or ``accepted``)."""
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return parse_messages(messages, ()).groupBy(outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("messages")
    )


def device_day_events(messages: DataFrame, keep_state_for: str | None = None) -> DataFrame:
    """Running events per (local day, device) over accepted messages.

    The state holds one counter per active (day, device) pair; late events
    update the day they happened, however late. :func:`active_devices_from`
    turns the published pairs into per-day distinct counts. By default the
    state is never dropped, so it grows with devices times days; with
    ``keep_state_for`` (for instance ``"3 days"``) a watermark on event time
    lets Spark drop days that old, and events arriving later than that no
    longer count.
    """
    valid = parsing.valid_events(parse_messages(messages))
    if keep_state_for is None:
        return valid.groupBy("event_date", "device_id").agg(F.count(F.lit(1)).alias("events"))
    day = F.window("access_ts", "1 day", startTime="16 hours")
    return (
        valid.withWatermark("access_ts", keep_state_for)
        .groupBy(day.alias("_day"), "device_id")
        .agg(F.count(F.lit(1)).alias("events"))
        .select(local_date(F.col("_day.start")).alias("event_date"), "device_id", "events")
    )


def active_devices_from(pairs: DataFrame) -> DataFrame:
    """Per day: distinct devices and events, from the published pair counters."""
    return pairs.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("active_devices"), F.sum("events").cast("bigint").alias("events")
    )


def lateness_by_arrival_hour(messages: DataFrame, state_delay: str | None = None) -> DataFrame:
    """Per arrival hour: messages with a readable time, those over 10 minutes late, max lag.

    Every message counts, however late. The state is one row per hour; with
    ``state_delay`` (for instance ``"2 hours"``) Spark drops finished hours,
    and messages arriving further out of order than that no longer count.
    """
    parsed = parse_messages(messages).where(
        ~F.col("reject_reason").isin("no_marker", "field_count", "bad_time")
        | F.col("reject_reason").isNull()
    )
    lag = F.unix_seconds(F.col("arrival_ts")) - F.unix_seconds(F.col("access_ts"))
    rows = parsed.withColumn("lag_s", lag)
    if state_delay is not None:
        rows = rows.withWatermark("arrival_ts", state_delay)
    return (
        rows.groupBy(F.window("arrival_ts", "1 hour").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(F.col("lag_s") > 600).alias("late_10m"),
            F.max("lag_s").cast("bigint").alias("max_lag_s"),
        )
        .select(F.col("w.start").alias("arrival_hour"), "messages", "late_10m", "max_lag_s")
    )


def windowed_plays(
    messages: DataFrame, window: str = "10 minutes", watermark: str = "1 hour"
) -> DataFrame:
    """Plays per album in event-time windows; events later than the watermark are dropped."""
    p = _plays(messages)
    return (
        p.withWatermark("access_ts", watermark)
        .groupBy(F.window("access_ts", window).alias("w"), "album_id")
        .agg(F.count(F.lit(1)).alias("plays"))
        .select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "album_id",
            "plays",
        )
    )


def unique_play_counts(messages: DataFrame, copies_within: str = "24 hours") -> DataFrame:
    """Running album and program counts in which a play counts once, however often it is delivered.

    Messages with equal text are copies of one play. Those that arrive more
    than ``copies_within`` after their access time are ignored, so a text needs
    to be remembered for that long after it first arrives; the state therefore
    grows with the traffic of that span, not with all of it.
    """
    marked = messages.withColumn("copy_of", F.unhex(F.sha2("value", 256)))
    parsed = parsing.parse_logs(marked, None, keep=("arrival_ts", "copy_of"), only=plays.PARSED_FOR_PLAYS)
    in_time = F.col("arrival_ts") <= F.col("access_ts") + F.expr(f"interval {copies_within}")
    found = plays.play_events(parsed, keep=("access_ts", "arrival_ts", "copy_of")).where(in_time)
    once = found.withWatermark("arrival_ts", copies_within).dropDuplicatesWithinWatermark(["copy_of"])
    return plays.album_play_counts(once)


# Searches are followed for half an hour, and messages may be an hour late.
FOLLOWED_S, LATE_S = 1800, 3600


def search_slots(messages: DataFrame) -> DataFrame:
    """Per device and half hour: its searches, its last play there, and its first play in the next half hour.

    A search is followed by a play when that last play isn't before it or that
    next play isn't more than half an hour after it. Sets, latest and earliest
    values stay the same when a message comes again or in another batch, and a
    device with very many plays keeps two numbers per half hour. A half hour is
    forgotten when no message that counts can still belong to it. That is told
    from the latest access time so far, so messages dated more than ten minutes
    after they arrive, by a wrong clock, are left out.
    """
    only = ("access_ts", "device_id", "behavior_key", "album_id", "program_id")
    parsed = parsing.valid_events(parsing.parse_logs(messages, None, keep=("arrival_ts",), keep_attrs=True, only=only))
    at = F.unix_seconds("access_ts")
    late = F.unix_micros("arrival_ts") - F.unix_micros("access_ts")
    slot = F.floor(at / FOLLOWED_S)
    none = F.lit(None).cast("long")

    def entry(slot, search, last, following):
        return F.struct(slot.alias("slot"), search.alias("search"), last.alias("last"), following.alias("following"))

    search = F.struct(at.alias("at"), F.col("attrs")["keyword"].alias("keyword"))
    is_play = (F.col("behavior_key") == PLAY_KEY) & F.col("album_id").isNotNull() & F.col("program_id").isNotNull()
    nothing = F.lit(None).cast("struct<at:long,keyword:string>")
    entries = F.array(
        F.when(search["keyword"].isNotNull(), entry(slot, search, none, none)),
        F.when(is_play, entry(slot, nothing, at, none)),
        F.when(is_play, entry(slot - 1, nothing, none, at)),
    )
    rows = parsed.where(late.between(-600_000_000, LATE_S * 1_000_000)).select("device_id", F.inline(F.array_compact(entries)))
    return (
        rows.withColumn("slot_start", F.timestamp_seconds(F.col("slot") * FOLLOWED_S))
        .withWatermark("slot_start", f"{2 * FOLLOWED_S + LATE_S + 600} seconds")
        .groupBy("slot_start", "device_id")
        .agg(F.collect_set("search").alias("searches"), F.max("last").alias("last"), F.min("following").alias("following"))
        .where(F.size("searches") > 0)
    )


def searches_from(slots: DataFrame) -> DataFrame:
    """Per keyword: searches, searching devices, and searches that led to a play, from published slots."""
    at = F.col("search.at")
    led = F.coalesce((F.col("last") >= at) | (F.col("following") <= at + FOLLOWED_S), F.lit(False))
    return (
        slots.withColumn("search", F.explode("searches"))
        .groupBy(F.col("search.keyword").alias("keyword"), "device_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if(led).alias("led"))
        .groupBy("keyword")
        .agg(F.sum("n").alias("searches"), F.count(F.lit(1)).alias("devices"), F.sum("led").alias("played"))
    )


def batch_play_counts(batch: DataFrame) -> DataFrame:
    """Plays per (album, program) within one micro-batch of messages."""
    return plays.program_play_counts(_plays(batch))


# ------------------------------------------------------------------ sinks


def _batch_writer(sink: str, transform: Callable[[DataFrame], DataFrame] | None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform is not None else batch
        out = out.persist()
        try:
            if out.isEmpty():
                return
            out.write.mode("overwrite").parquet(f"{sink.rstrip('/')}/batch_id={batch_id}")
        finally:
            out.unpersist()

    return write


class CheckpointMismatch(RuntimeError):
    """A sink and a checkpoint that do not belong together."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _fs_mkdirs(spark: SparkSession, path: str) -> None:
    hpath, fs = _fs(spark, path)
    fs.mkdirs(hpath)


def _batch_folders(spark: SparkSession, sink: str) -> list[str]:
    hpath, fs = _fs(spark, sink)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.getPath().getName().startswith("batch_id=")]


def check_pairing(spark: SparkSession, sink: str, checkpoint: str) -> None:
    """Refuse to start when output and checkpoint do not belong together.

    Published totals are absolute, so output written under another
    checkpoint would mix with state that never saw it, and a checkpoint
    whose output folder is gone would resume with earlier keys missing.
    Output and checkpoint are therefore reset together, by giving both new
    paths. The sink folder is created when a query first starts, so a
    stream whose batches were all empty still pairs up.
    """
    has_output = bool(_batch_folders(spark, sink))
    has_progress = path_exists(spark, f"{checkpoint.rstrip('/')}/offsets")
    if has_output and not has_progress:
        raise CheckpointMismatch(f"{sink} holds output but {checkpoint} has no progress")
    if has_progress and not path_exists(spark, sink):
        raise CheckpointMismatch(f"{checkpoint} has progress but its output {sink} is missing")


def start_publishing(
    result: DataFrame,
    sink: str,
    checkpoint: str,
    output_mode: str = "update",
    trigger: dict | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start a query that publishes each batch's rows to ``sink/batch_id=<n>``.

    ``trigger`` is passed to ``DataStreamWriter.trigger``, for instance
    ``{"processingTime": "3 seconds"}``; ``transform`` turns each batch
    (for stateless per-batch counts) before it is written. See
    :func:`check_pairing` for the output/checkpoint rule.
    """
    spark = result.sparkSession
    check_pairing(spark, sink, checkpoint)
    _fs_mkdirs(spark, sink)
    writer = (
        result.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(_batch_writer(sink, transform))
    )
    if trigger:
        writer = writer.trigger(**trigger)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def write_play_counters(
    counts: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish a streaming album/program count aggregate in update mode."""
    return start_publishing(counts, sink, checkpoint, "update", trigger)


def start_play_count_stream(
    messages: DataFrame, sink: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """The play-count job: running album and program totals published per batch."""
    return write_play_counters(running_play_counts(messages), sink, checkpoint, trigger)


def start_event_ingest(
    messages: DataFrame, ranges, table: str, aside: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Parse and place messages as they arrive and append them to an event table by day.

    Events go to ``table/batch_id=<n>/event_date=<day>``, one row per message,
    and rejected messages with their reason to ``aside/batch_id=<n>``. A batch
    that is run again replaces its own folders. Nothing is kept in state, so
    an event counts however late it arrives; :func:`read_streamed_events`
    merges the rows of a device and second.
    """
    spark = messages.sparkSession
    check_pairing(spark, table, checkpoint)
    _fs_mkdirs(spark, table)

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parsing.parse_logs(batch, ranges, keep=MESSAGE_KEEP, keep_value=True).persist()
        rejected = parsed.where("reject_reason is not null").select(*MESSAGE_KEEP, "reject_reason", "value")
        events = by_folder(parsing.valid_events(parsed).select(*STREAMED_EVENTS.names), "event_date")
        try:
            rejected.write.mode("overwrite").parquet(f"{aside.rstrip('/')}/batch_id={batch_id}")
            events.write.mode("overwrite").partitionBy("event_date").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
        finally:
            parsed.unpersist()

    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    return (writer.trigger(**trigger) if trigger else writer).start()


def read_streamed_events(spark: SparkSession, table: str) -> DataFrame:
    """The events of :func:`start_event_ingest`, one row per device and second.

    Each column has the value of the latest message that holds one;
    ``messages`` counts them. Filters on ``event_date`` open only those days.
    """
    rows = spark.read.schema(STREAMED_EVENTS).parquet(table)
    merged = merge_events(
        rows, order=("arrival_ts", "partition_id", "msg_offset"), keys=("event_date", "device_id", "access_ts")
    )
    return merged.withColumnRenamed("merged_lines", "messages")


def start_live_counters(
    messages: DataFrame, held: DataFrame, store: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Add every batch's plays to the counter store ``store`` as the batch ends.

    ``held`` are the counters (key, field, value) from before the stream first
    started. They are copied into the store once; a restart reads that copy,
    so nothing is added twice. Each batch publishes the new values of the
    counters that it raised, and a batch that is run again publishes the same.
    """
    base = f"{store.rstrip('/')}/held"
    if not path_exists(messages.sparkSession, f"{base}/_SUCCESS"):
        kv.entries_with_prefix(held, kv.COUNTER_PREFIX).write.mode("overwrite").parquet(base)

    def raised(counts: DataFrame) -> DataFrame:
        return kv.raised_counters(counts.sparkSession.read.schema(KV_STORE).parquet(base), counts)

    return start_publishing(
        running_play_counts(messages), f"{store.rstrip('/')}/batches", checkpoint, "update", trigger, raised
    )


def read_counters(spark: SparkSession, store: str) -> DataFrame:
    """The counters of a store that :func:`start_live_counters` keeps, as they are now."""
    held = spark.read.schema(KV_STORE).parquet(f"{store.rstrip('/')}/held")
    latest = read_latest(spark, f"{store.rstrip('/')}/batches", ("key", "field"), ["value"])
    return held if latest is None else kv.upsert(held, latest)


def read_latest(
    spark: SparkSession,
    sink: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: str | None = None,
) -> DataFrame | None:
    """Latest published value of every key (None when nothing was published).

    With ``snapshot`` (written by :func:`compact_published`), only the batches
    after the snapshot's batch are read besides it; the ``batch_id`` bound
    is a partition filter, so older batch folders are never opened.
    """
    rows = None
    if snapshot is not None and path_exists(spark, snapshot):
        rows = spark.read.parquet(snapshot)
        upto = rows.agg(F.max("batch_id")).scalar()
        if _batch_folders(spark, sink):
            newer = spark.read.parquet(sink).where(F.col("batch_id") > upto)
            rows = rows.unionByName(newer.select(*rows.columns))
    elif _batch_folders(spark, sink):
        rows = spark.read.parquet(sink)
    if rows is None:
        return None
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values]), F.col("batch_id")).alias("_v")
    )
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def compact_published(
    spark: SparkSession,
    sink: str,
    keys: Sequence[str],
    values: Sequence[str],
    snapshot: str,
    previous: str | None = None,
) -> str:
    """Write the latest value of every key to a new ``snapshot`` folder.

    ``previous`` is an earlier snapshot to start from. Each row keeps the
    batch id it came from, so later reads take the snapshot plus newer
    batches only. Batch folders are left in place.
    """
    if path_exists(spark, snapshot):
        raise FileExistsError(f"snapshot folder already exists: {snapshot}")
    if not _batch_folders(spark, sink):
        raise ValueError(f"nothing published yet in {sink}")
    rows = spark.read.parquet(sink)
    if previous is not None:
        rows = rows.unionByName(spark.read.parquet(previous).select(*rows.columns))
    latest = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*[F.col(v) for v in values], F.col("batch_id")), F.col("batch_id")).alias("_v")
    )
    latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in [*values, "batch_id"]]).write.parquet(
        snapshot
    )
    return snapshot


def read_play_counts(spark: SparkSession, sink: str, snapshot: str | None = None) -> DataFrame | None:
    """Current album and program totals from the play-count sink."""
    return read_latest(spark, sink, PLAY_COUNTER_KEYS, ["play_count"], snapshot)
