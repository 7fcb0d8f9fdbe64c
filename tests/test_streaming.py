import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundtrail.operators.geo import load_ip_ranges
from soundtrail.schemas import KV_STORE, LOG_STREAM
from soundtrail.sources.tables import read_log_stream_files
from soundtrail.streaming import jobs as S
from tests.helpers import RANGE_LINES, line, ranges_df

T0 = dt.datetime(2024, 3, 21, 16, 0, 0)


def messages(spark, items, start_offset=0):
    rows = []
    for i, (album, program) in enumerate(items):
        inner = {k: v for k, v in (("albumId", album), ("programId", program)) if v is not None}
        value = line(time="22/Mar/2024:00:00:00 +0800",
                     payload={"deviceId": f"d{i}", "behaviorKey": "DFSJ400", "behaviorData": inner})
        rows.append((0, start_offset + i, T0 + dt.timedelta(seconds=start_offset + i), value))
    return spark.createDataFrame(rows, LOG_STREAM)


def drop_last_commit(spark, checkpoint):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    ids = [int(s.getPath().getName()) for s in fs.listStatus(path) if s.getPath().getName().isdigit()]
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{checkpoint}/commits/{max(ids)}"), False)


def totals(spark, sink):
    return {(r.album_id, r.program_id): r.play_count for r in S.read_play_counts(spark, sink).collect()}


def test_restart_and_replay_do_not_change_totals(spark, scratch):
    source, checkpoint, sink = f"{scratch}/src", f"{scratch}/ck", f"{scratch}/sink"
    messages(spark, [("7", "70"), ("7", "70"), ("7", "71"), ("9", None)]).coalesce(1).write.parquet(source)
    q = S.start_play_count_stream(read_log_stream_files(spark, source), sink, checkpoint)
    q.processAllAvailable()
    q.stop()
    drop_last_commit(spark, checkpoint)
    q = S.start_play_count_stream(read_log_stream_files(spark, source), sink, checkpoint)
    q.processAllAvailable()
    messages(spark, [("7", "70")], start_offset=10).coalesce(1).write.mode("append").parquet(source)
    q.processAllAvailable()
    q.stop()
    assert totals(spark, sink) == {("7", None): 4, ("7", "70"): 3, ("7", "71"): 1}


def test_stream_equals_batch(spark, scratch):
    from soundtrail.operators import parsing, plays

    items = [(str(i % 3), str(i % 5)) for i in range(40)] + [("x", None)]
    msgs = messages(spark, items)
    msgs.limit(20).coalesce(1).write.parquet(f"{scratch}/src")
    q = S.start_play_count_stream(read_log_stream_files(spark, f"{scratch}/src"), f"{scratch}/sink",
                                  f"{scratch}/ck")
    q.processAllAvailable()
    msgs.subtract(msgs.limit(20)).coalesce(1).write.mode("append").parquet(f"{scratch}/src")
    q.processAllAvailable()
    q.stop()
    batch = plays.album_play_counts(plays.play_events(parsing.parse_logs(msgs, None, keep=S.MESSAGE_KEEP)))
    assert totals(spark, f"{scratch}/sink") == {(r.album_id, r.program_id): r.play_count for r in batch.collect()}


def test_parse_outcomes_cover_every_message(spark, scratch):
    msgs = messages(spark, [("1", "2")]).unionByName(
        spark.createDataFrame([(1, 1, T0, "junk"), (1, 2, T0, "")], LOG_STREAM))
    msgs.coalesce(1).write.parquet(f"{scratch}/src")
    q = S.start_publishing(S.parse_outcomes(read_log_stream_files(spark, f"{scratch}/src")),
                           f"{scratch}/sink", f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    out = {r.outcome: r.messages for r in S.read_latest(spark, f"{scratch}/sink", ["outcome"], ["messages"]).collect()}
    assert out == {"accepted": 1, "no_marker": 2}


def test_output_and_checkpoint_are_reset_together(spark, scratch):
    import pytest

    source = f"{scratch}/src"
    messages(spark, [("7", "70")]).coalesce(1).write.parquet(source)
    q = S.start_play_count_stream(read_log_stream_files(spark, source), f"{scratch}/sink", f"{scratch}/ck")
    q.processAllAvailable()
    q.stop()
    with pytest.raises(S.CheckpointMismatch):
        S.start_play_count_stream(read_log_stream_files(spark, source), f"{scratch}/sink", f"{scratch}/ck2")
    with pytest.raises(S.CheckpointMismatch):
        S.start_play_count_stream(read_log_stream_files(spark, source), f"{scratch}/sink2", f"{scratch}/ck")
    q = S.start_play_count_stream(read_log_stream_files(spark, source), f"{scratch}/sink3", f"{scratch}/ck3")
    q.processAllAvailable()
    q.stop()
    assert totals(spark, f"{scratch}/sink3") == {("7", None): 1, ("7", "70"): 1}


def test_compaction_keeps_totals(spark, scratch):
    source, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    messages(spark, [("7", "70"), ("8", "80")]).coalesce(1).write.parquet(source)
    q = S.start_play_count_stream(read_log_stream_files(spark, source), sink, ck)
    q.processAllAvailable()
    snap = S.compact_published(spark, sink, S.PLAY_COUNTER_KEYS, ["play_count"], f"{scratch}/snap1")
    messages(spark, [("7", "71")], start_offset=10).coalesce(1).write.mode("append").parquet(source)
    q.processAllAvailable()
    q.stop()
    got = {(r.album_id, r.program_id): r.play_count for r in S.read_play_counts(spark, sink, snap).collect()}
    assert got == totals(spark, sink) == {("7", None): 2, ("7", "70"): 1, ("7", "71"): 1,
                                          ("8", None): 1, ("8", "80"): 1}


def _plays_at(spark, items, offset):
    rows = []
    for i, (album, ts) in enumerate(items):
        value = line(time=ts.strftime("%d/%b/%Y:%H:%M:%S +0000"),
                     payload={"deviceId": "d", "behaviorKey": "DFSJ400",
                              "behaviorData": {"albumId": album, "programId": "1"}})
        rows.append((0, offset + i, T0, value))
    return spark.createDataFrame(rows, LOG_STREAM)


def test_windowed_plays_drop_very_late_events(spark, scratch):
    base = dt.datetime(2024, 3, 21, 12, 0, 0)
    source = f"{scratch}/src"
    _plays_at(spark, [("a", base), ("a", base + dt.timedelta(minutes=3)), ("a", base + dt.timedelta(hours=3))], 0) \
        .coalesce(1).write.parquet(source)
    q = S.start_publishing(S.windowed_plays(read_log_stream_files(spark, source)), f"{scratch}/sink", f"{scratch}/ck")
    q.processAllAvailable()
    # Far behind the watermark (3 h seen, 1 h allowed): dropped; 30 min late: counted.
    _plays_at(spark, [("a", base + dt.timedelta(minutes=5)), ("a", base + dt.timedelta(hours=2, minutes=30))], 10) \
        .coalesce(1).write.mode("append").parquet(source)
    q.processAllAvailable()
    q.stop()
    out = S.read_latest(spark, f"{scratch}/sink", ["window_start", "album_id"], ["plays"]).collect()
    got = {r.window_start.replace(tzinfo=None) if r.window_start.tzinfo else r.window_start: r.plays for r in out}
    assert got[base] == 2
    assert got[base + dt.timedelta(hours=2, minutes=30)] == 1
    assert got[base + dt.timedelta(hours=3)] == 1


def test_cli_catch_up_run(spark, scratch):
    from soundtrail.__main__ import main

    source, sink, ck = f"{scratch}/src", f"{scratch}/sink", f"{scratch}/ck"
    messages(spark, [("7", "70"), ("7", "71")]).coalesce(1).write.parquet(source)
    args = ["play-counts", "--topic-files", source, "--sink", sink, "--checkpoint", ck, "--available-now"]
    assert main(args) == 0
    messages(spark, [("7", "70")], start_offset=10).coalesce(1).write.mode("append").parquet(source)
    assert main(args) == 0
    assert totals(spark, sink) == {("7", None): 3, ("7", "70"): 2, ("7", "71"): 1}


def test_bounded_device_state_keeps_recent_counts(spark, scratch):
    msgs = messages(spark, [("1", "2"), ("1", "3"), ("4", "5")])
    msgs.coalesce(1).write.parquet(f"{scratch}/src")
    results = []
    for i, keep in enumerate([None, "30 days"]):
        q = S.start_publishing(S.device_day_events(read_log_stream_files(spark, f"{scratch}/src"), keep),
                               f"{scratch}/sink{i}", f"{scratch}/ck{i}")
        q.processAllAvailable()
        q.stop()
        pairs = S.read_latest(spark, f"{scratch}/sink{i}", ["event_date", "device_id"], ["events"])
        results.append(sorted(tuple(r) for r in S.active_devices_from(pairs).collect()))
    assert results[0] == results[1] == [(dt.date(2024, 3, 22), 3, 3)]


def test_live_counters_add_each_batch_once(spark, scratch):
    source, store, ck = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ck"
    rows = [("albumId_7", "album_play_count", "10"), ("albumId_9", "album_play_count", "4"), ("retention_rate_1_day", "x", "1")]
    held = spark.createDataFrame(rows, KV_STORE)
    messages(spark, [("7", "70"), ("7", "71")]).coalesce(1).write.parquet(source)
    for later in (held, held.withColumn("value", F.lit("999"))):
        q = S.start_live_counters(read_log_stream_files(spark, source), later, store, ck)
        q.processAllAvailable()
        q.stop()
        got = {(r.key, r.field): r.value for r in S.read_counters(spark, store).collect()}
        assert got == {("albumId_7", "album_play_count"): "12", ("albumId_7", "programId_70"): "1",
                       ("albumId_7", "programId_71"): "1", ("albumId_9", "album_play_count"): "4"}
        drop_last_commit(spark, ck)


def test_event_ingest_merges_across_batches_and_replays(spark, scratch):
    table, checkpoint = f"{scratch}/events", f"{scratch}/ck"
    ranges = load_ip_ranges(ranges_df(spark, RANGE_LINES))
    start = lambda: S.start_event_ingest(read_log_stream_files(spark, f"{scratch}/src"), ranges, table, f"{scratch}/aside", checkpoint)
    msgs = messages(spark, [("7", "70"), ("8", None)])
    msgs.unionByName(msgs.limit(1).withColumn("value", F.lit("junk"))).write.parquet(f"{scratch}/src")
    query = start()
    query.processAllAvailable()
    query.stop()
    drop_last_commit(spark, checkpoint)
    query = start()
    query.processAllAvailable()
    # The same device and second again, without a program.
    messages(spark, [("9", None)], start_offset=50).write.mode("append").parquet(f"{scratch}/src")
    query.processAllAvailable()
    query.stop()
    got = {(r.device_id, r.album_id, r.program_id, r.messages) for r in S.read_streamed_events(spark, table).collect()}
    assert got == {("d0", "9", "70", 2), ("d1", "8", None, 1)}
    assert [r.value for r in spark.read.parquet(f"{scratch}/aside").collect()] == ["junk"]
