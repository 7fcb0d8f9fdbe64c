"""Plan checks over the ready-made reports: no Python on the hot path, no nested loops."""

import inspect
import re

import pytest

from soundtrail.operators.parsing import parse_logs
from soundtrail.plans import queries

WRITES = {"ingest_log_day", "backfill_log_days", "rerun_log_day", "retention_job", "tagging_job",
          "publish_retention_rates", "quarantine_rejected_lines", "load_event_store"}
HELPERS = {"access_log", "range_lines", "ranges", "typed_store", "stored_days", "kv_store", "parsed_lines"}
REPORTS = sorted(
    n for n, f in inspect.getmembers(queries, inspect.isfunction)
    if f.__module__ == queries.__name__ and not n.startswith("_") and n not in WRITES | HELPERS
)


@pytest.mark.parametrize("name", REPORTS)
def test_plan_is_jvm_only(spark, data_root, name):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                 "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert node not in plan, f"{name} plans {node}"


@pytest.mark.parametrize(
    "name,columns",
    [
        ("daily_active_devices", {"device_id", "access_time"}),
        ("retention_rate", {"device_id", "access_time"}),
        ("tag_profiles", {"device_id", "album_id", "anchor_id", "play_time_s"}),
        ("classify_request_type", {"file_path", "line_no", "value"}),
    ],
)
def test_scans_read_only_needed_columns(spark, data_root, name, columns):
    df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for schema in schemas:
        read = {field.split(":")[0] for field in schema.split(",")}
        assert read <= columns, f"{name} reads {read - columns}"


@pytest.mark.parametrize("name", ["scan_events", "retained_devices", "tag_profiles"])
def test_reports_on_a_few_days_read_only_those(spark, data_root, name):
    plan = getattr(queries, name)(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    assert filters and all("event_date" in f for f in filters)


def test_the_jvm_compiles_the_parser(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes, which takes far longer."""
    lines = spark.range(1).selectExpr("date'2024-03-01' log_date", "'f' || id file_path", "id line_no", "string(id) value")
    plain = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        parse_logs(lines).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", plain)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
