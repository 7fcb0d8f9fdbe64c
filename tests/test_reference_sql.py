"""Each report against its DuckDB reference statement over the sf0.001 tables."""

import collections
import datetime as dt
import decimal

import duckdb
import pytest

from soundtrail.plans import queries
from soundtrail.plans.reference_sql import REFERENCE_SQL

TABLES = ["access_log", "ip_range_file", "event_store", "kv_store", "log_stream"]
NAMES = sorted(n for n in REFERENCE_SQL if hasattr(queries, n))


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((_norm(k), _norm(x)) for k, x in v.items()))
    return v


@pytest.fixture(scope="module")
def duck(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/sf0.001/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference(spark, duck, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    rel = duck.sql(REFERENCE_SQL[name])
    want = collections.Counter(tuple(_norm(x) for x in r) for r in rel.fetchall())
    assert df.columns == rel.columns
    assert got == want


ODD_NAMES = ["parse_logs", "merge_events", "album_play_counts", "repeated_lines", "retention_rate",
             "tag_profiles", "apply_taggers", "publish_retention_rates", "rolling_active_devices",
             "combined_daily_active_devices", "unknown_location_counts"]


@pytest.fixture(scope="module")
def duck_odd(data_root):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root}/odd/{t}.parquet'")
    return con


@pytest.mark.parametrize("name", ODD_NAMES)
def test_matches_reference_on_odd_rows(spark, duck_odd, data_root, name):
    """Tables with nulls, repeated rows and repeated keys."""
    df = getattr(queries, name)(spark, f"{data_root}/odd")
    got = collections.Counter(tuple(_norm(x) for x in r) for r in df.collect())
    want = collections.Counter(tuple(_norm(x) for x in r) for r in duck_odd.sql(REFERENCE_SQL[name]).fetchall())
    assert got == want


def test_approximate_listeners_within_five_percent(spark, duck, data_root):
    df = queries.approx_album_listeners(spark, f"{data_root}/sf0.001")
    approx = {r.album_id: r.approx_listeners for r in df.collect()}
    exact_sql = REFERENCE_SQL["album_listeners"].replace(
        "SELECT event_date, album_id, count(DISTINCT device_id) AS listeners, count(*) AS plays\n"
        "      FROM plays WHERE device_id IS NOT NULL GROUP BY 1, 2",
        "SELECT album_id, count(DISTINCT device_id) FROM plays WHERE device_id IS NOT NULL GROUP BY 1",
    )
    exact = dict(duck.sql(exact_sql).fetchall())
    assert set(approx) == set(exact)
    for album, n in exact.items():
        assert abs(approx[album] - n) <= 0.05 * n


def test_quantile_ranks_within_a_hundredth(spark, duck, data_root):
    df = queries.play_time_quantiles(spark, f"{data_root}/sf0.001")
    values = duck.sql(REFERENCE_SQL["play_events"]).fetchall()
    by_day = {}
    for r in values:
        if r[7] is not None and r[7] >= 0:
            by_day.setdefault(r[2], []).append(r[7])
    for row in df.collect():
        vals = sorted(by_day[row.event_date])
        assert row.plays == len(vals)
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            assert v in vals
            lo = sum(x < v for x in vals) / len(vals)
            hi = sum(x <= v for x in vals) / len(vals)
            assert lo - 0.01 <= q <= hi + 0.01
