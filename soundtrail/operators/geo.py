"""IP range file and the address -> region range join.

Ranges are inclusive and must be disjoint. The join explodes each range into
the /16 blocks it touches and equi-joins on the block number, so Spark plans a
hash join instead of a nested loop; the ``between`` condition then picks the
one range holding the address. Disjoint ranges explode to at most
2^16 + (number of ranges) rows, a bound that does not grow with the logs,
which is what makes broadcasting the range side safe. Above
``max_broadcast_rows`` the join falls back to a shuffle join on the block.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from soundtrail.functions.columns import ip_to_number

MAX_IP = 4294967295
UNKNOWN = "unknown"


class InvalidRangeFile(ValueError):
    """The range file has a malformed line or two ranges share an address."""


@dataclass(frozen=True)
class RangeTable:
    """Validated ranges and their row count (known from validation)."""

    df: DataFrame
    rows: int


def _bound(c):
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("decimal(38,0)"))


def parse_ip_ranges(range_lines: DataFrame) -> DataFrame:
    """Split range lines; adds ``malformed`` for lines that break the format.

    Field 2 is start_ip and field 3 end_ip (decimal integers, inclusive);
    fields 5, 6 and 7 are country, province and city, kept as written.
    """
    parts = F.split(F.col("value"), r"\|")
    start = _bound(F.get(parts, 2))
    end = _bound(F.get(parts, 3))
    ok = (
        (F.size(parts) >= 8)
        & start.isNotNull()
        & end.isNotNull()
        & (start <= F.lit(MAX_IP))
        & (end <= F.lit(MAX_IP))
        & (start <= end)
    )
    return range_lines.select(
        "line_no",
        F.when(ok, start.cast("bigint")).alias("start_ip"),
        F.when(ok, end.cast("bigint")).alias("end_ip"),
        F.get(parts, 5).alias("country"),
        F.get(parts, 6).alias("province"),
        F.get(parts, 7).alias("city"),
        (~F.coalesce(ok, F.lit(False))).alias("malformed"),
    )


def _blocks(ranges: DataFrame, bucket_bits: int) -> DataFrame:
    return ranges.withColumn(
        "ip_block",
        F.explode(
            F.sequence(
                F.shiftright(F.col("start_ip"), bucket_bits),
                F.shiftright(F.col("end_ip"), bucket_bits),
            )
        ),
    )


def find_overlaps(ranges: DataFrame, bucket_bits: int = 16) -> DataFrame:
    """Pairs of ranges that share an address.

    Two ranges that overlap share the block of a common address, so the
    check runs per block in parallel: within a block, sorted by start, a range
    overlaps when it starts at or before the largest end seen before it.
    """
    w = Window.partitionBy("ip_block").orderBy("start_ip", "line_no")
    prior = Window.partitionBy("ip_block").orderBy("start_ip", "line_no").rowsBetween(
        Window.unboundedPreceding, -1
    )
    blocks = _blocks(ranges.select("line_no", "start_ip", "end_ip"), bucket_bits)
    return (
        blocks.withColumn("_prev_end", F.max("end_ip").over(prior))
        .withColumn("_prev_line", F.lag("line_no").over(w))
        .where(F.col("_prev_end") >= F.col("start_ip"))
        .select("line_no", "start_ip", "end_ip", "_prev_line")
        .distinct()
    )


def load_ip_ranges(range_lines: DataFrame, bucket_bits: int = 16) -> RangeTable:
    """Parse and validate the range file; raises :class:`InvalidRangeFile`.

    Fails on a line with fewer than 8 fields, a bound that is not an integer
    in 0..4294967295, start above end, or two ranges sharing an address.
    """
    parsed = parse_ip_ranges(range_lines)
    ranges = parsed.where(~F.col("malformed")).drop("malformed")
    # One job finds up to five problems and counts the lines.
    problems = (
        parsed.where("malformed")
        .select(F.lit("malformed").alias("kind"), "line_no", F.lit(None).cast("bigint").alias("other"))
        .unionByName(
            find_overlaps(ranges, bucket_bits).select(
                F.lit("overlap").alias("kind"), "line_no", F.col("_prev_line").alias("other")
            )
        )
        .limit(5)
    )
    total = parsed.agg(F.count(F.lit(1)).alias("line_no")).select(
        F.lit("rows").alias("kind"), "line_no", F.lit(None).cast("bigint").alias("other")
    )
    found = problems.unionByName(total).collect()
    rows = next(r["line_no"] for r in found if r["kind"] == "rows")
    bad = [r["line_no"] for r in found if r["kind"] == "malformed"]
    if bad:
        raise InvalidRangeFile(f"malformed range line(s), for example line(s) {bad}")
    pairs = [(r["other"], r["line_no"]) for r in found if r["kind"] == "overlap"]
    if pairs:
        raise InvalidRangeFile(f"overlapping ranges, for example line pairs {pairs}")
    return RangeTable(ranges, rows)


def enrich_geo(
    df: DataFrame,
    ranges: RangeTable,
    ip_col: str = "ip",
    bucket_bits: int = 16,
    max_broadcast_rows: int = 2_000_000,
    keep_match: bool = False,
) -> DataFrame:
    """Left range join: add ``ip_num``, country, province and city.

    One row out per row in. Invalid or unmatched addresses get ``unknown``
    in all three columns. With ``keep_match``, ``ip_num`` and
    ``geo_matched`` stay in the output.
    """
    side = _blocks(ranges.df, bucket_bits).select(
        "ip_block",
        F.col("start_ip").alias("_start"),
        F.col("end_ip").alias("_end"),
        F.col("country").alias("_country"),
        F.col("province").alias("_province"),
        F.col("city").alias("_city"),
    )
    block_rows_bound = ranges.rows + (1 << (32 - bucket_bits))
    broadcast = block_rows_bound <= max_broadcast_rows
    if broadcast:
        side = F.broadcast(side)
    base = df.drop("country", "province", "city").withColumn("ip_num", ip_to_number(F.col(ip_col)))
    block = F.shiftright(F.col("ip_num"), bucket_bits)
    if not broadcast:
        # Shuffle join: rows without a valid address would all share the null
        # key and one task; spread them over negative blocks, which no range has.
        salt = F.lit(-1) - F.pmod(F.xxhash64(*[F.col(c) for c in base.columns]), F.lit(4096))
        block = F.coalesce(block, salt)
    base = base.withColumn("_block", block)
    cond = (base["_block"] == side["ip_block"]) & base["ip_num"].between(side["_start"], side["_end"])
    joined = base.join(side, cond, "left")
    out = joined.withColumns(
        {
            "country": F.coalesce(F.col("_country"), F.lit(UNKNOWN)),
            "province": F.coalesce(F.col("_province"), F.lit(UNKNOWN)),
            "city": F.coalesce(F.col("_city"), F.lit(UNKNOWN)),
            "geo_matched": F.col("_start").isNotNull(),
        }
    )
    out = out.drop("_block", "ip_block", "_start", "_end", "_country", "_province", "_city")
    if not keep_match:
        out = out.drop("geo_matched")
    return out
