"""Command line for the four jobs.

    python -m soundtrail ingest --logs ROOT --ranges FILE --table PATH --day 2024-03-05
    python -m soundtrail retention --table PATH --out PATH [--cycles 1 3 7] [--as-of DAY]
    python -m soundtrail tagging --table PATH --out PATH --start 2024-03-04
    python -m soundtrail play-counts --topic-files DIR --sink PATH --checkpoint PATH [--available-now]

``--logs`` is the root of the ``yyyy/MM/dd`` log folders and ``--ranges`` the
pipe-separated IP range text file. Tagging reads its seven days of the event
table with one row per (device, second), merged across folder days; retention
reads only devices and days, which merging cannot change.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession


def _args(argv):
    p = argparse.ArgumentParser(prog="soundtrail")
    sub = p.add_subparsers(dest="job", required=True)
    ing = sub.add_parser("ingest", help="parse, place, merge and write one folder day")
    ing.add_argument("--logs", required=True)
    ing.add_argument("--ranges", required=True)
    ing.add_argument("--table", required=True)
    ing.add_argument("--day", required=True)
    ing.add_argument("--quarantine", help="table for rejected lines")
    ing.add_argument("--attributes", help="table for all payload members")
    ret = sub.add_parser("retention", help="N-day retention of every base day")
    ret.add_argument("--table", required=True)
    ret.add_argument("--out", required=True)
    ret.add_argument("--cycles", type=int, nargs="+", default=[1, 3, 7])
    ret.add_argument("--as-of")
    tag = sub.add_parser("tagging", help="weekly device interest profiles")
    tag.add_argument("--table", required=True)
    tag.add_argument("--out", required=True)
    tag.add_argument("--start", required=True)
    play = sub.add_parser("play-counts", help="running album and program play counts")
    play.add_argument("--topic-files", help="folder of message files")
    play.add_argument("--kafka-servers")
    play.add_argument("--topic")
    play.add_argument("--sink", required=True)
    play.add_argument("--checkpoint", required=True)
    play.add_argument("--trigger", default="3 seconds")
    play.add_argument(
        "--available-now",
        action="store_true",
        help="process every pending message, then stop (catch-up runs)",
    )
    return p.parse_args(argv)


def main(argv=None) -> int:
    from soundtrail.plans import jobs
    from soundtrail.sources import tables
    from soundtrail.streaming import jobs as streams

    args = _args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"soundtrail-{args.job}").getOrCreate()
    if args.job == "ingest":
        lines = tables.read_daily_logs(spark, args.logs, args.day)
        ranges = tables.read_ip_range_text(spark, args.ranges)
        report = jobs.ingest_log_day(spark, lines, ranges, args.table, args.day, args.quarantine, args.attributes)
        for log_date, read, rejected in report.audit:
            print(f"{log_date} input_rows={read} rejected_rows={rejected}")
    elif args.job == "retention":
        events = tables.read_event_table(spark, args.table, columns=["device_id", "event_date"])
        jobs.retention_job(spark, events, f"{args.out}/rates", args.cycles, args.as_of, f"{args.out}/kv")
    elif args.job == "tagging":
        start = tables.parse_day(args.start)
        end = start + dt.timedelta(days=7)
        events = jobs.read_merged_events(
            spark, args.table, start, end, ["album_id", "anchor_id", "play_time_s"]
        )
        jobs.tagging_job(spark, events, start, args.out)
    else:
        if args.topic_files:
            msgs = tables.read_log_stream_files(spark, args.topic_files)
        else:
            msgs = tables.read_log_topic(spark, args.kafka_servers, args.topic)
        trigger = {"availableNow": True} if args.available_now else {"processingTime": args.trigger}
        query = streams.start_play_count_stream(msgs, args.sink, args.checkpoint, trigger)
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
