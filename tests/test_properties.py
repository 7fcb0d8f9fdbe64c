"""Properties over generated lines (all generated input is made up for the tests)."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from soundtrail.operators import activity, parsing, plays
from tests.helpers import b64, line, lines_df

REASONS = {None, "no_marker", "field_count", "bad_time", "bad_payload", "no_device"}

member = st.sampled_from(["deviceId", "behaviorKey", "albumId", "programId", "playTime", "x", "behaviorData"])
scalar = st.one_of(st.none(), st.text(max_size=6), st.integers(-100, 10**6), st.sampled_from(["DFSJ400", "7", ""]))
payload = st.dictionaries(member, scalar, max_size=6)


@st.composite
def log_lines(draw):
    kind = draw(st.integers(0, 5))
    if kind == 0:
        return draw(st.text(max_size=40))
    if kind == 1:
        return line(payload=draw(payload))
    if kind == 2:
        raw = line(payload=draw(payload))
        cut = draw(st.integers(0, len(raw)))
        return raw[:cut] + draw(st.text(alphabet="|=?; bData", max_size=4)) + raw[cut:]
    if kind == 3:
        return line(request=f"GET /log?bData={b64(draw(st.text(max_size=30)))} HTTP/1.1")
    if kind == 4:
        return line(time=draw(st.text(max_size=30)))
    return line(agent=draw(st.text(max_size=30)))


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(log_lines(), min_size=1, max_size=60))
def test_parsing_never_fails_and_keeps_every_line(spark, values):
    parsed = parsing.parse_logs(lines_df(spark, values)).collect()
    assert len(parsed) == len(values)
    assert {r.reject_reason for r in parsed} <= REASONS
    valid = [r for r in parsed if r.reject_reason is None]
    assert all(r.device_id is not None and r.access_ts is not None for r in valid)
    assert all(r.request_type in ("GET", "POST") for r in valid)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.integers(0, 9), st.sampled_from(["a", "b", "c", "d", " a"])), min_size=1, max_size=80))
def test_rates_stay_between_zero_and_one(spark, pairs):
    base = dt.date(2024, 1, 1)
    ev = spark.createDataFrame([(base + dt.timedelta(days=d), dev) for d, dev in pairs],
                               "event_date date, device_id string")
    for r in activity.retention_rate(ev, [0, 1, 2, 5]).collect():
        assert 0 <= r.retained_devices <= r.active_devices
        assert 0 <= float(r.rate) <= 1
        if r.cycle_days == 0:
            assert float(r.rate) == 1.0


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(st.sampled_from(["1", "2", "07", "7"]), st.sampled_from(["a", "b", "c"])), max_size=60))
def test_album_totals_equal_program_sums(spark, items):
    df = spark.createDataFrame(items or [("1", "a")], "album_id string, program_id string")
    rows = plays.album_play_counts(df).collect()
    totals = {r.album_id: r.play_count for r in rows if r.program_id is None}
    sums = {}
    for r in rows:
        if r.program_id is not None:
            sums[r.album_id] = sums.get(r.album_id, 0) + r.play_count
    assert totals == sums
