import datetime as dt
import os

import pytest

from soundtrail.operators import parsing
from soundtrail.sources.tables import parse_day, read_daily_logs
from tests.helpers import line


def test_daily_folder_reader(spark, scratch):
    folder = os.path.join(scratch, "2018", "05", "07", "srv1")
    os.makedirs(folder)
    values = [line(), "", line(ip="1.1.1.1"), "junk"]
    with open(os.path.join(folder, "access.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(values) + "\n")
    df = read_daily_logs(spark, scratch, "2018-05-07")
    rows = df.orderBy("line_no").collect()
    assert [r.value for r in rows] == values
    assert {r.file_path for r in rows} == {"2018/05/07/srv1/access.log"}
    assert {r.log_date for r in rows} == {dt.date(2018, 5, 7)}
    reasons = [r.reject_reason for r in parsing.parse_logs(df).orderBy("line_no").collect()]
    assert reasons == [None, "no_marker", None, "no_marker"]


def test_missing_folder_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        read_daily_logs(spark, scratch, "2018-05-08")


@pytest.mark.parametrize("bad", ["2018-02-30", "2018-5-7", "yesterday", 20180507])
def test_bad_day(bad):
    with pytest.raises(ValueError):
        parse_day(bad)


def test_cli_runs_ingest_retention_and_tagging(spark, scratch):
    from soundtrail.__main__ import main
    from soundtrail.sources.tables import read_event_table
    from tests.helpers import RANGE_LINES

    folder = os.path.join(scratch, "logs", "2018", "05", "07", "srv1")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "w", encoding="utf-8") as fh:
        fh.write(line() + "\n" + line(ip="1.1.1.1", time="07/May/2018:11:00:00 +0800") + "\n")
    ranges = os.path.join(scratch, "ranges.txt")
    with open(ranges, "w", encoding="utf-8") as fh:
        fh.write("\n".join(RANGE_LINES) + "\n")
    table = os.path.join(scratch, "events")
    assert main(["ingest", "--logs", os.path.join(scratch, "logs"), "--ranges", ranges,
                 "--table", table, "--day", "2018-05-07"]) == 0
    rows = read_event_table(spark, table).collect()
    assert sorted(r.city for r in rows) == ["CityA", "CityB"]
    assert main(["retention", "--table", table, "--out", os.path.join(scratch, "ret"), "--cycles", "0"]) == 0
    rates = spark.read.parquet(os.path.join(scratch, "ret", "rates")).collect()
    assert [(r.active_devices, str(r.rate)) for r in rates] == [(1, "1.00")]
    assert main(["tagging", "--table", table, "--out", os.path.join(scratch, "tags"), "--start", "2018-05-07"]) == 0
    assert spark.read.parquet(os.path.join(scratch, "tags")).count() == 3


def test_position_key_increases_across_splits(spark, scratch):
    folder = os.path.join(scratch, "2018", "05", "07", "srv1")
    os.makedirs(folder)
    values = [line(ip=f"1.0.{i // 256}.{i % 256}") for i in range(300)]
    with open(os.path.join(folder, "big.log"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(values) + "\n")
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, "4096")
    try:
        df = read_daily_logs(spark, scratch, "2018-05-07")
        assert df.rdd.getNumPartitions() > 5
        rows = df.orderBy("line_no").collect()
    finally:
        spark.conf.set(key, before)
    assert [r.value for r in rows] == values
