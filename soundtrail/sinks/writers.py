"""Parquet writers with replace-by-partition semantics.

Tables written by the daily job are laid out ``log_date=<day>/event_date=<day>``
so that a rerun of one folder day replaces exactly that day's output, stale
event days included, and leaves every other folder day untouched. Readers
filter on both columns as partition filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.session import work_dir


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder this run created itself (never user data)."""
    hpath, fs = _fs_path(spark, path)
    if fs.exists(hpath):
        fs.delete(hpath, True)


def written_once(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new working folder and read it back, so that later steps don't compute it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def replace_day(
    df: DataFrame,
    table: str,
    day: dt.date,
    day_column: str = "log_date",
    sub_partitions: tuple[str, ...] = (),
) -> None:
    """Replace the ``<day_column>=<day>`` folder of ``table`` with ``df``'s rows.

    The folder is overwritten as a whole, so partitions a rerun no longer
    produces disappear with it; other days are not touched. The new content is
    complete in the working folder before any old file goes, so a run that
    fails leaves the day as it was.
    """
    spark, rows = df.sparkSession, df.drop(day_column)
    target = _day_folder(table, day, day_column)
    if path_exists(spark, target):
        content = work_dir(spark, "day")
        rows.write.parquet(content)
        rows = spark.read.schema(rows.schema).parquet(content)
    _overwrite(by_folder(rows, *sub_partitions), target, sub_partitions)


def replace_days(df: DataFrame, table: str, days, day_column: str = "log_date", sub_partitions: tuple[str, ...] = ()) -> None:
    """Replace the folders of several days like :func:`replace_day`, computing ``df`` once for all of them.

    All rows must lie in ``days``. When the table holds none of these days,
    the rows go there directly. Otherwise every day is complete in the working
    folder, laid out like the table, before the first old file goes.
    """
    spark, folders = df.sparkSession, (day_column, *sub_partitions)
    writer = by_folder(df, *folders).write.partitionBy(*folders)
    if not path_exists(spark, table) or not any(path_exists(spark, _day_folder(table, day, day_column)) for day in days):
        writer.mode("append").parquet(table)
        return
    content = work_dir(spark, "days")
    writer.parquet(content)
    rows = spark.read.schema(df.schema).parquet(content)
    for day in days:
        _overwrite(rows.where(F.col(day_column) == F.lit(day)).drop(day_column), _day_folder(table, day, day_column), sub_partitions)


def _day_folder(table: str, day: dt.date, day_column: str) -> str:
    return f"{table.rstrip('/')}/{day_column}={day.isoformat()}"


def _overwrite(rows: DataFrame, target: str, sub_partitions: tuple[str, ...]) -> None:
    writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if sub_partitions:
        writer = writer.partitionBy(*sub_partitions)
    writer.parquet(target)


def by_folder(df: DataFrame, *folders: str) -> DataFrame:
    """Gather the rows of each output folder, so that it gets few files; Spark splits large ones."""
    return df.hint("rebalance", *map(F.col, folders)) if folders else df


def write_by_keys(df: DataFrame, table: str, keys: tuple[str, ...], folder: str) -> None:
    """Replace or add the rows with the given keys, in a table with one folder per ``folder`` value.

    For small tables such as rates. Only folders that ``df`` has rows for are
    written again; their other rows are kept. The new content is complete in
    the working folder before any old file goes.
    """
    spark = df.sparkSession
    if path_exists(spark, table):
        old = spark.read.schema(df.schema).parquet(table).join(df.select(folder).distinct(), folder, "left_semi")
        df = df.unionByName(old.join(df.select(*keys), list(keys), "left_anti"))
    content = work_dir(spark, "upsert")
    df.write.parquet(content)
    by_folder(spark.read.schema(df.schema).parquet(content), folder).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(folder).parquet(table)
