"""Scalar building blocks, all JVM-side built-in expressions.

They keep whole-stage code generation intact and behave the same on batch and
streaming DataFrames.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from soundtrail import LOCAL_UTC_OFFSET_HOURS

# One IPv4 octet: 0..255 written without leading zeros.
_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}(\.{_OCTET}){{3}}\z"


def java_split(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty parts.

    The log format was written by code whose split drops trailing empty
    strings, so a trailing delimiter adds no field. Leading and inner empty
    parts are kept.
    """
    if len(delimiter) != 1:
        raise ValueError("delimiter must be one character")
    # rtrim scans back from the end; a regex replace would scan the whole line.
    return F.split(F.rtrim(col, F.lit(delimiter)), re.escape(delimiter))


def not_blank(col: Column) -> Column:
    """True when the text holds at least one non-white-space character."""
    return F.coalesce(col.rlike(r"\P{javaWhitespace}"), F.lit(False))


def is_valid_ipv4(col: Column) -> Column:
    """Whole-text dotted IPv4 check: four 0..255 numbers, no leading zeros."""
    return F.coalesce(col.rlike(IPV4_PATTERN), F.lit(False))


def ip_to_number(col: Column) -> Column:
    """Numeric value a*2^24 + b*2^16 + c*2^8 + d of a valid IPv4 text, else null."""
    octets = F.split(col, r"\.")
    number = (
        F.get(octets, 0).cast("bigint") * F.lit(16777216)
        + F.get(octets, 1).cast("bigint") * F.lit(65536)
        + F.get(octets, 2).cast("bigint") * F.lit(256)
        + F.get(octets, 3).cast("bigint")
    )
    return F.when(is_valid_ipv4(col), number)


def digits_to_int(col: Column) -> Column:
    """An optional sign followed by digits only, as int; anything else is null."""
    return F.when(col.rlike(r"^[+-]?[0-9]+\z"), col.try_cast("int"))


def local_date(ts: Column, offset_hours: int = LOCAL_UTC_OFFSET_HOURS) -> Column:
    """Calendar day of an instant at a fixed UTC offset.

    Computed from epoch seconds, so the session time zone never changes it.
    """
    seconds = F.unix_seconds(ts) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def half_up_rate(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator rounded half up to two decimals, exactly.

    Integer arithmetic avoids the binary rounding of a double: 29 of 200 gives
    0.15.
    """
    n = F.lit(200) * numerator.cast("bigint") + denominator.cast("bigint")
    d = F.lit(2) * denominator.cast("bigint")
    # (n - n mod d) / d is an exact integer quotient for any count below 2^53.
    hundredths = ((n - F.pmod(n, d)) / d).cast("bigint")
    return (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(3,2)")
