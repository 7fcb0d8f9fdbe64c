from pyspark.sql import functions as F

from soundtrail.operators import kv, parsing, plays
from tests.helpers import line, lines_df


def _plays(spark, items):
    values = []
    for album, program, device in items:
        inner = {k: v for k, v in (("albumId", album), ("programId", program)) if v is not None}
        values.append(line(payload={"deviceId": device, "behaviorKey": "DFSJ400", "behaviorData": inner}))
    values.append(line(payload={"deviceId": "d", "behaviorKey": "dfsj400", "behaviorData": {"albumId": "7", "programId": "70"}}))
    return plays.play_events(parsing.parse_logs(lines_df(spark, values)))


def test_album_totals_are_sums_of_programs(spark):
    p = _plays(spark, [("7", "70", "d1"), ("7", "70", None), ("7", "71", "d2"), ("8", "80", "d1"), ("9", None, "d1")])
    got = {(r.album_id, r.program_id): r.play_count for r in plays.album_play_counts(p).collect()}
    assert got == {("7", "70"): 2, ("7", "71"): 1, ("7", None): 3, ("8", "80"): 1, ("8", None): 1}


def test_counter_layout(spark):
    p = _plays(spark, [("7", "70", "d1"), ("7", "71", "d1")])
    rows = sorted(tuple(r) for r in plays.play_counters_kv(plays.album_play_counts(p)).collect())
    assert rows == [("albumId_7", "album_play_count", "2"), ("albumId_7", "programId_70", "1"),
                    ("albumId_7", "programId_71", "1")]


def test_publish_adds_to_existing_counters(spark):
    p = _plays(spark, [("7", "70", "d1"), ("9", "90", "d1")])
    store = spark.createDataFrame(
        [("albumId_7", "album_play_count", "10"), ("albumId_7", "album_play_count", "10"),
         ("albumId_5", "album_play_count", "4"), ("retention_rate_1_day", "2024-01-01", "0.50")],
        "key string, field string, value string")
    out = {(r.key, r.field): r.value for r in kv.publish_play_counters(store, plays.album_play_counts(p)).collect()}
    assert out == {("albumId_7", "album_play_count"): "11", ("albumId_7", "programId_70"): "1",
                   ("albumId_5", "album_play_count"): "4", ("albumId_9", "album_play_count"): "1",
                   ("albumId_9", "programId_90"): "1"}


def test_top_programs_ties_by_id(spark):
    counts = spark.createDataFrame([("a", "p2", 5), ("a", "p1", 5), ("a", "p3", 9), ("a", "p4", 1), ("b", "q", 1)],
                                   "album_id string, program_id string, play_count long")
    rows = [(r.album_id, r.rank, r.program_id) for r in
            plays.top_programs_per_album(counts).orderBy("album_id", "rank").collect()]
    assert rows == [("a", 1, "p3"), ("a", 2, "p1"), ("a", 3, "p2"), ("b", 1, "q")]


def test_quantiles_are_close_in_rank(spark):
    import datetime as dt
    vals = list(range(0, 5000, 3))
    df = spark.createDataFrame([(dt.date(2024, 1, 1), v) for v in vals], "event_date date, play_time_s int")
    r = plays.play_time_quantiles(df).collect()[0]
    n = len(vals)
    assert r.plays == n
    assert abs(sum(v <= r.p50 for v in vals) / n - 0.5) <= 0.01
    assert abs(sum(v <= r.p90 for v in vals) / n - 0.9) <= 0.01


def test_top_k_limits_before_the_shuffle(spark):
    counts = spark.createDataFrame([("a", f"p{i}", i) for i in range(50)],
                                   "album_id string, program_id string, play_count long")
    df = plays.top_programs_per_album(counts.repartition(4))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan
    assert [r.program_id for r in df.orderBy("rank").collect()] == ["p49", "p48", "p47"]
