import pytest
from pyspark.sql import functions as F

from soundtrail.operators import geo, parsing
from tests.helpers import RANGE_LINES, line, lines_df, ranges_df


def places(spark, ips):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES))
    df = parsing.split_log_lines(lines_df(spark, [line(ip=ip) for ip in ips]))
    out = geo.enrich_geo(df, rt).orderBy("line_no").collect()
    return [r.city for r in out]


def test_inclusive_bounds_and_multi_block_range(spark):
    assert places(spark, ["1.0.1.0", "1.0.3.255", "1.1.7.7", "1.2.0.255"]) == [
        "CityA", "CityA", "CityB", "CityB"]


def test_unmatched_and_invalid_addresses(spark):
    ips = ["1.0.0.255", "1.0.4.0", "01.0.1.5", "256.0.0.1", "::1", "-", "1.0.1.5 "]
    assert places(spark, ips) == ["unknown"] * len(ips)


def test_single_address_range(spark):
    rt = geo.load_ip_ranges(ranges_df(spark, ["x|x|167772161|167772161|r|C|P|Town"]))
    df = parsing.split_log_lines(lines_df(spark, [line(ip="10.0.0.1"), line(ip="10.0.0.2")]))
    assert [r.city for r in geo.enrich_geo(df, rt).orderBy("line_no").collect()] == ["Town", "unknown"]


def test_one_row_out_per_row_in(spark):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES))
    df = parsing.split_log_lines(lines_df(spark, [line(ip="1.1.0.1")] * 5))
    assert geo.enrich_geo(df, rt).count() == 5


@pytest.mark.parametrize(
    "bad",
    [
        ["a|b|1|2|c|d|e"],
        ["a|b|x|2|c|d|e|f"],
        ["a|b|5|2|c|d|e|f"],
        ["a|b|1|4294967296|c|d|e|f"],
        ["a|b|1|100|c|d|e|f", "a|b|100|200|c|d|e|f"],
        ["a|b|1|200000|c|d|e|f", "a|b|70000|70001|c|d|e|f"],
    ],
)
def test_refuses_bad_or_overlapping_ranges(spark, bad):
    with pytest.raises(geo.InvalidRangeFile):
        geo.load_ip_ranges(ranges_df(spark, bad))


def test_range_join_is_a_broadcast_hash_join(spark):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES))
    df = geo.enrich_geo(parsing.split_log_lines(lines_df(spark, [line()])), rt)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "NestedLoop" not in plan


def test_large_range_side_falls_back_to_shuffle_join(spark):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES))
    df = geo.enrich_geo(parsing.split_log_lines(lines_df(spark, [line()])), rt, max_broadcast_rows=10)
    assert [r.city for r in df.collect()] == ["CityA"]


def test_shuffle_join_spreads_invalid_addresses(spark):
    rt = geo.load_ip_ranges(ranges_df(spark, RANGE_LINES))
    ips = ["-", "::1", "1.0.1.5", "256.1.1.1", "1.1.0.9"] * 3
    df = parsing.split_log_lines(lines_df(spark, [line(ip=ip) for ip in ips]))
    out = geo.enrich_geo(df, rt, max_broadcast_rows=10).orderBy("line_no").collect()
    assert [r.city for r in out] == ["unknown", "unknown", "CityA", "unknown", "CityB"] * 3
    assert [r.ip_num for r in out][:3] == [None, None, 16777477]
