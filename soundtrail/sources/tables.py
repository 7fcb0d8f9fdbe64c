"""Readers. Each returns a DataFrame with a fixed schema; nothing is inferred.

Parquet readers select only the columns named in the schema, so Catalyst can
prune columns and push filters into the scan.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail import schemas

# Every line takes at least one byte, its line break, so a split holds no more
# lines than bytes. Twice the split's start offset plus the row index then
# increases through a file of any size.
_SPLIT_SHIFT = 2
_ROW_INDEX_MASK = (1 << 33) - 1


def _select(df: DataFrame, schema) -> DataFrame:
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread(df: DataFrame, min_partitions: int | None) -> DataFrame:
    """Round-robin a scan that has fewer splits than ``min_partitions``.

    Parsing costs far more than reading, so a small input held in a few row
    groups is spread over all cores first. Large inputs already have more
    splits than cores and are left as they are (no shuffle).
    """
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        return df.repartition(min_partitions)
    return df


def read_access_log(
    spark: SparkSession, path: str, min_partitions: int | None = None
) -> DataFrame:
    """Raw log lines stored as a table: log_date, file_path, line_no, value."""
    return spread(_select(spark.read.parquet(path), schemas.ACCESS_LOG), min_partitions)


def parse_day(day) -> dt.date:
    """A day as a date; raises ValueError on anything but a real yyyy-MM-dd day."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    if isinstance(day, str) and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", day):
        try:
            return dt.date.fromisoformat(day)
        except ValueError:
            pass
    raise ValueError(f"not a valid yyyy-MM-dd day: {day!r}")


def _positioned_lines(spark: SparkSession, path: str | list[str], recursive: bool) -> DataFrame:
    """Text lines with their file path and a position key increasing within a file."""
    reader = spark.read.option("recursiveFileLookup", "true") if recursive else spark.read
    lines = reader.text(path).select(
        "value",
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    position = F.col("_block") * F.lit(_SPLIT_SHIFT) + F.col("_mid").bitwiseAND(
        F.lit(_ROW_INDEX_MASK)
    )
    return lines.select("_path", position.alias("line_no"), "value")


def _require(spark: SparkSession, path: str, what: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        raise FileNotFoundError(f"{what} does not exist: {path}")


def read_daily_logs(spark: SparkSession, root: str, day) -> DataFrame:
    """Read the raw text files of one folder day, ``<root>/yyyy/MM/dd``.

    Returns the access-log layout. ``file_path`` is the path below ``root``;
    ``line_no`` is a position key that increases with the line's position in
    its file (text splits carry no line numbers). A missing folder raises.
    """
    d = parse_day(day)
    folder = f"{root.rstrip('/')}/{d:%Y/%m/%d}"
    _require(spark, folder, f"log folder for {d}")
    marker = f"/{d:%Y/%m/%d}/"
    lines = _positioned_lines(spark, folder, recursive=True)
    return lines.select(
        F.lit(d).alias("log_date"),
        F.concat(F.lit(marker.lstrip("/")), F.substring_index(F.col("_path"), marker, -1)).alias(
            "file_path"
        ),
        "line_no",
        "value",
    )


# The day folder and the rest of a log file's path.
_LOG_FILE = r"^.*/(\d{4}/\d{2}/\d{2}/[^/].*)$"


def _folder_day(file_path) -> F.Column:
    return F.to_date(F.left(file_path, F.lit(10)), "yyyy/MM/dd")


def list_log_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file in the day folders below ``root``: log_date, file_path below the root, and its length."""
    _require(spark, root, "log root")
    # Only the listing is used; the contents aren't read.
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    files = files.select(F.regexp_extract("path", _LOG_FILE, 1).alias("file_path"), "length")
    return files.where("file_path <> ''").select(_folder_day("file_path").alias("log_date"), "file_path", "length")


def read_log_folders(spark: SparkSession, root: str, days) -> DataFrame:
    """The raw lines of several day folders at once, in the layout of :func:`read_daily_logs`."""
    folders = [f"{root.rstrip('/')}/{parse_day(d):%Y/%m/%d}" for d in days]
    for folder in folders:
        _require(spark, folder, "log folder")
    lines = _positioned_lines(spark, folders, recursive=True).withColumn("file_path", F.regexp_extract("_path", _LOG_FILE, 1))
    return lines.select(_folder_day("file_path").alias("log_date"), "file_path", "line_no", "value")


def read_ip_range_text(spark: SparkSession, path: str) -> DataFrame:
    """The IP range file as plain text: one (line_no, value) row per line."""
    _require(spark, path, "IP range file")
    return _positioned_lines(spark, path, recursive=False).select("line_no", "value")


def read_ip_range_file(spark: SparkSession, path: str) -> DataFrame:
    """The IP range file as rows of (line_no, value)."""
    return _select(spark.read.parquet(path), schemas.IP_RANGE_FILE)


def read_event_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored event table of earlier loads, every value as text."""
    return _select(spark.read.parquet(path), schemas.EVENT_STORE)


def read_event_table(
    spark: SparkSession,
    table: str,
    start=None,
    end=None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read the event table written by the ingest job.

    ``start`` (inclusive) and ``end`` (exclusive) bound ``event_date``; the
    bounds become partition filters, so other days are never listed or read.
    """
    df = spark.read.schema(schemas.EVENT_TABLE).parquet(table)
    if start is not None:
        df = df.where(F.col("event_date") >= F.lit(parse_day(start)))
    if end is not None:
        df = df.where(F.col("event_date") < F.lit(parse_day(end)))
    return df.select(*(columns or schemas.EVENT_TABLE_COLUMNS))


def read_stored_events(spark: SparkSession, table: str) -> DataFrame:
    """The typed table of earlier loads; filters on ``event_date`` choose the folders that are read."""
    return spark.read.schema(schemas.STORED_EVENTS).parquet(table).select(*schemas.STORED_EVENTS.fieldNames())


def read_kv_store(spark: SparkSession, path: str) -> DataFrame:
    """A dump of the key-value store: key, field, value."""
    return _select(spark.read.parquet(path), schemas.KV_STORE)


def read_log_stream(spark: SparkSession, path: str) -> DataFrame:
    """Messages of the log topic as a batch table."""
    return _select(spark.read.parquet(path), schemas.LOG_STREAM)


def read_log_stream_files(
    spark: SparkSession, folder: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Messages of the log topic as a stream over Parquet files in a folder.

    Each new file becomes part of a micro-batch, oldest first.
    """
    reader = spark.readStream.schema(schemas.LOG_STREAM)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _select(reader.parquet(folder), schemas.LOG_STREAM)


def read_log_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Messages of the log topic as a stream from Kafka.

    A new query starts at the latest offset; afterwards its checkpoint holds
    the offsets, so a restart resumes where it stopped. When the topic no
    longer holds those offsets the stream stops instead of skipping messages.
    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").cast("int").alias("partition_id"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").alias("arrival_ts"),
        F.col("value").cast("string").alias("value"),
    )
