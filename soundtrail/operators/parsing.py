"""Raw log line -> typed event row, as a chain of column expressions.

A line has eight ``|``-separated fields: 0 client IPv4, 3 server time
``dd/MMM/yyyy:HH:mm:ss +0800``, 4 request
``<method> <path>?bData=<base64 JSON> <protocol>`` and 7 user agent. The JSON
payload holds ``deviceId``, ``behaviorKey``, ``zongKey`` and a
``behaviorData`` object (or a string holding one) whose members override the
outer ones.

Every step is a built-in Spark expression, so the same functions serve batch
DataFrames and streaming ones, and a malformed line never stops a job: it gets
a ``reject_reason`` instead (first match wins):

``no_marker``   blank, or no ``bData`` anywhere in the line
``field_count`` not exactly eight fields once trailing ``|`` are removed
``bad_time``    server time malformed or not a real instant
``bad_payload`` request not splittable, base64 invalid, or not a JSON object
``no_device``   no ``deviceId`` (the line still counts as a play)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from soundtrail.functions.columns import digits_to_int, java_split, local_date, not_blank

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"
TIME_PATTERN = (
    rf"^[0-9]{{2}}/({MONTHS})/[0-9]{{4}}:[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}} [+-][0-9]{{4}}\z"
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"
BASE64_PATTERN = r"^[A-Za-z0-9+/]+\z"

# Payload member -> event column. Members may sit at either JSON level.
PAYLOAD_COLUMNS = {
    "deviceId": "device_id",
    "behaviorKey": "behavior_key",
    "zongKey": "zong_key",
    "albumId": "album_id",
    "programId": "program_id",
    "anchorId": "anchor_id",
    "playTime": "play_time_raw",
}
CORRUPT = "_corrupt_record"
_INNER_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in PAYLOAD_COLUMNS]
    + [T.StructField(CORRUPT, T.StringType())]
)
_OUTER_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in PAYLOAD_COLUMNS]
    + [T.StructField("behaviorData", T.StringType()), T.StructField(CORRUPT, T.StringType())]
)
# Strict JSON: a text that is not a JSON object lands in the corrupt column.
# The parser keeps the last of repeated member names.
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}

# The JSON reader rewrites numbers (1.50 becomes 1.5, -0 becomes 0), so those it
# would change are handed to it as strings that begin with this noncharacter.
_MARK = "\uffff"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_FRACTION = (
    rf'\G((?:[^"0-9-]++|{_STRING}|(?!-0(?![.eE0-9]))-?[0-9]++(?![.eE0-9]))*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?=[.eE])(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+|-0)(?=\s*[,}\]])"
)


def _bracketed(depth: int) -> str:
    """Pattern of an object or array with at most ``depth`` levels inside it."""
    inner = f"|{_bracketed(depth - 1)}" if depth else ""
    return rf'[\[{{](?:[^"{{}}\[\]]++|{_STRING}{inner})*+[\]}}]'


# A text that is one object and nothing else; one nested more deeply may be so too.
_ONE_OBJECT = rf"^\s*+{_bracketed(3)}\s*+\z"
# What comes before the next nested member of an object, and that member's value.
_NESTED = rf'\G((?:^\s*+\{{)?+(?:[^"{{}}\[\]]++|{_STRING})*+)({_bracketed(3)})'

REJECT_REASONS = ["no_marker", "field_count", "bad_time", "bad_payload", "no_device"]

PARSED_COLUMNS = [
    "access_ts",
    "event_date",
    "ip",
    "country",
    "province",
    "city",
    "request_type",
    "behavior_flag",
    "device_id",
    "behavior_key",
    "zong_key",
    "album_id",
    "program_id",
    "anchor_id",
    "play_time_s",
    "os_name",
    "os_version",
    "model_num",
]


def _absent_if_empty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


_EXPRESSIONS: dict = {}


def _cached(key, build):
    """Build a set of column expressions once per SparkContext.

    Column objects are unresolved expressions that any DataFrame of the same
    context can use; building the parser's few hundred nested expressions
    costs thousands of JVM calls, so each query reuses them instead.
    """
    from pyspark import SparkContext

    sc = SparkContext._active_spark_context
    k = (sc.applicationId if sc is not None else None, key)
    if k not in _EXPRESSIONS:
        _EXPRESSIONS[k] = build()
    return _EXPRESSIONS[k]


def _apply(df: DataFrame, stages, drop=()) -> DataFrame:
    for stage in stages:
        df = df.withColumns(stage)
    return df.drop(*drop) if drop else df


# ---------------------------------------------------------------- fields


def with_log_fields(lines: DataFrame) -> DataFrame:
    """Add the four fields the jobs read plus the two line checks.

    ``has_marker``: not blank and contains ``bData`` (case-sensitive).
    ``eight_fields``: exactly eight ``|`` fields after trailing ``|`` are
    dropped, so a trailing ``|`` is accepted and an empty last field is not.
    """
    def build():
        v = F.col("value")
        parts = F.col("_parts")
        return [
            {"_parts": java_split(v, "|")},
            {
                "has_marker": not_blank(v) & F.coalesce(v.contains("bData"), F.lit(False)),
                "eight_fields": F.coalesce(F.size(parts) == 8, F.lit(False)),
                "ip": F.get(parts, 0),
                "time_raw": F.get(parts, 3),
                "request": F.get(parts, 4),
                "user_agent": F.get(parts, 7),
            },
        ]

    return _apply(lines, _cached("fields", build), ["_parts"])


def split_log_lines(lines: DataFrame) -> DataFrame:
    """Keep lines with the payload marker and exactly eight fields.

    Returns the input columns (without ``value``) plus ``ip``, ``time_raw``,
    ``request`` and ``user_agent``, each exactly as written.
    """
    out = with_log_fields(lines).where(F.col("has_marker") & F.col("eight_fields"))
    return out.drop("has_marker", "eight_fields", "value")


# ------------------------------------------------------------------ time


def access_time(time_raw: Column) -> Column:
    """Instant of a server time ``dd/MMM/yyyy:HH:mm:ss +hhmm``, else null.

    The written offset is honoured, the month must be an English abbreviation
    with an upper-case first letter, and the date must exist.
    """
    return F.when(
        time_raw.rlike(TIME_PATTERN), F.try_to_timestamp(time_raw, F.lit(TIME_FORMAT))
    )


def with_access_time(df: DataFrame, time_col: str = "time_raw") -> DataFrame:
    """Add ``access_ts`` (an instant, whole seconds) and its UTC+8 ``event_date``."""
    def build():
        return [
            {"access_ts": access_time(F.col(time_col))},
            {"event_date": local_date(F.col("access_ts"))},
        ]

    return _apply(df, _cached(("time", time_col), build))


# --------------------------------------------------------------- request


def request_type(value: Column) -> Column:
    """``GET`` when the text GET occurs anywhere in the line, else ``POST``."""
    return F.when(F.coalesce(value.contains("GET"), F.lit(False)), F.lit("GET")).otherwise(
        F.lit("POST")
    )


def with_request_type(df: DataFrame) -> DataFrame:
    return _apply(df, _cached("request_type", lambda: [{"request_type": request_type(F.col("value"))}]))


def with_payload_text(df: DataFrame, request_col: str = "request") -> DataFrame:
    """Add ``behavior_flag`` and ``payload_json``, the decoded payload text.

    The request must split on ``?`` into two parts, the second on a space into
    two, and the first of those on ``=`` into two (trailing empty parts are
    ignored, so base64 ``=`` padding may end the value). ``payload_json`` is
    null unless the value is standard base64 (padding optional) of UTF-8 text.
    """
    def build():
        eq_ok = F.coalesce(F.size("_eq") == 2, F.lit(False))
        data = F.col("_data")
        b64_ok = data.rlike(BASE64_PATTERN) & (F.length(data) % 4 != 1)
        return [
            {"_q": java_split(F.col(request_col), "?")},
            {"_sp": F.when(F.size("_q") == 2, java_split(F.get(F.col("_q"), 1), " "))},
            {"_eq": F.when(F.size("_sp") == 2, java_split(F.get(F.col("_sp"), 0), "="))},
            {"_name": F.when(eq_ok, F.get(F.col("_eq"), 0)), "_data": F.when(eq_ok, F.get(F.col("_eq"), 1))},
            {"_text": F.when(b64_ok, F.try_to_binary(data, F.lit("base64")).cast("string"))},
            {
                "behavior_flag": F.when(F.col("_name").isin("bData", "pData"), F.col("_name")),
                "payload_json": F.when(F.is_valid_utf8(F.col("_text")), F.col("_text")),
            },
        ]

    return _apply(
        df, _cached(("payload_text", request_col), build), ["_q", "_sp", "_eq", "_name", "_data", "_text"]
    )


def _nothing_follows(json_text: Column) -> Column:
    """Whether a text that begins with a JSON value ends with it.

    The reader stops after the first value. Most texts show by their brackets
    that it is the only one. The others are put into a list and into an object:
    anything behind the value breaks one of the two.
    """
    listed = F.from_json(F.concat(F.lit("["), json_text, F.lit("]")), "array<string>", {"mode": "PERMISSIVE"})
    member = F.from_json(
        F.concat(F.lit('{"v":'), json_text, F.lit("}")), f"v string, {CORRUPT} string", _JSON_OPTIONS
    )
    return F.when(json_text.rlike(_ONE_OBJECT), True).otherwise((F.size(listed) == 1) & member[CORRUPT].isNull())


def _mark_numbers(json_text: Column) -> Column:
    """Quote and mark the numbers that the JSON reader would rewrite."""
    marked = F.regexp_replace(json_text, _FRACTION, f'$1"{_MARK}$2"')
    # Most texts have no such number; hexadecimal ids in strings don't look like one.
    return F.when(json_text.rlike(r"(?:^|[:,\[\s])-?(?:[0-9]++[.eE]|(?<=-)0)"), marked).otherwise(json_text)


def _as_written(value: Column) -> Column:
    """Take the marks of :func:`_mark_numbers` out of a member's value."""
    plain = F.regexp_replace(value, f'"{_MARK}([^"]*+)"|{_MARK}', "$1")
    return F.when(value.contains(_MARK), plain).otherwise(value)


def with_payload(df: DataFrame, keep_attrs: bool = False) -> DataFrame:
    """Parse ``payload_json`` and lift its members into the event columns.

    ``decoded`` is true when the payload is a JSON object. Members of
    ``behaviorData`` (an object, or a string holding one and nothing else)
    override outer members of the same name. JSON null and empty strings count
    as absent; numbers keep the text they are written with. ``keep_attrs`` adds
    all members as ``attrs`` (see :func:`_attrs_stages`).
    """
    def build():
        decoded = (
            F.col("_outer").isNotNull()
            & F.col(f"_outer.{CORRUPT}").isNull()
            & _nothing_follows(F.col("payload_json"))
        )
        inner_ok = F.col("_inner").isNotNull() & F.col(f"_inner.{CORRUPT}").isNull() & _nothing_follows(F.col("_behavior"))
        found = {}
        for member, column in PAYLOAD_COLUMNS.items():
            inner_value = F.when(F.col("_inner_ok"), _absent_if_empty(F.col(f"_inner.{member}")))
            found[column] = F.when(F.col("decoded"), F.coalesce(inner_value, _absent_if_empty(F.col(f"_outer.{member}"))))
        return [
            {"_outer": F.from_json(_mark_numbers(F.col("payload_json")), _OUTER_SCHEMA, _JSON_OPTIONS)},
            {
                "decoded": F.coalesce(decoded, F.lit(False)),
                "_behavior": _mark_numbers(_absent_if_empty(F.col("_outer.behaviorData"))),
            },
            {"_inner": F.from_json(F.col("_behavior"), _INNER_SCHEMA, _JSON_OPTIONS)},
            {"_inner_ok": F.coalesce(inner_ok, F.lit(False))},
            # Found first and unmarked after that: together they'd make a method that the JVM won't compile.
            found,
            {column: _as_written(F.col(column)) for column in found},
            {"play_time_s": digits_to_int(F.col("play_time_raw"))},
            *(_attrs_stages() if keep_attrs else []),
        ]

    helpers = ["_outer", "_inner", "_behavior", "_inner_ok", "play_time_raw"]
    if keep_attrs:
        helpers += [f"_{level}_{part}" for level in ("out", "in") for part in ("text", "nested", "entries", "names", "members")]
    return _apply(df, _cached(("payload", keep_attrs), build), helpers)


def _member_stages(level: str, text: Column) -> list[dict]:
    """Stages that read an object's members into the map ``_<level>_members``.

    The last of repeated names wins, and null and empty values are absent.
    Objects and arrays are set aside before the text is read, so that they keep
    their own text; those nested more than three levels deep come as the reader
    writes them.
    """
    col = lambda part: F.col(f"_{level}_{part}")
    marked = F.when(F.size(col("nested")) > 0, F.regexp_replace(col("text"), _NESTED, f'$1"{_MARK}{{"')).otherwise(col("text"))
    aside = F.lit(f"{_MARK}{{")

    def own_text(e: Column, i: Column) -> Column:
        before = F.filter(F.slice(col("entries"), 1, i + 1), lambda x: x["value"] == aside)
        value = F.when(e["value"] == aside, F.get(col("nested"), F.size(before) - 1)).otherwise(_as_written(e["value"]))
        return F.struct(e["key"].alias("key"), value.alias("value"))

    last = F.filter(
        F.transform(col("entries"), own_text),
        lambda e, i: ~F.array_contains(F.slice(col("names"), i + 2, F.size(col("names"))), e["key"]) & (e["value"] != F.lit("")),
    )
    return [
        {f"_{level}_text": text},
        {f"_{level}_nested": F.regexp_extract_all(col("text"), F.lit(_NESTED), F.lit(2))},
        {f"_{level}_entries": F.map_entries(F.from_json(_mark_numbers(marked), "map<string,string>", {"allowSingleQuotes": "false"}))},
        {f"_{level}_names": F.transform(col("entries"), lambda e: e["key"])},
        {f"_{level}_members": F.map_from_entries(last)},
    ]


def _attrs_stages() -> list[dict]:
    """Stages that add ``attrs``: every payload member as text.

    Members of ``behaviorData`` override outer ones. Keys such as ``zongKey`` or
    a client-sent ``accessTime`` that have no column of their own stay here.
    ``behaviorData`` itself is left out when it is, or holds, an object. Each
    value is a column of its own, since an expression used inside a lambda
    would be computed for every member again.
    """
    inner, outer = F.col("_in_members"), F.col("_out_members")
    without = F.map_filter(outer, lambda k, v: ~F.map_contains_key(inner, k) & (k != F.lit("behaviorData")))
    attrs = F.when(F.col("_inner_ok"), F.map_concat(without, inner)).otherwise(outer)
    return [
        *_member_stages("out", F.when(F.col("decoded"), F.col("payload_json"))),
        *_member_stages("in", F.when(F.col("_inner_ok"), F.element_at("_out_members", F.lit("behaviorData")))),
        {"attrs": attrs},
    ]


def decode_payloads(split_lines: DataFrame) -> DataFrame:
    """Split lines plus ``behavior_flag``, ``decoded`` and ``member_names``.

    ``member_names`` lists the distinct top-level payload members, sorted by
    code point, for payloads that decode to a JSON object.
    """
    out = with_payload(with_payload_text(split_lines))
    return out.withColumn(
        "member_names", F.when(F.col("decoded"), member_names(F.col("payload_json")))
    )


def flatten_behavior(split_lines: DataFrame) -> DataFrame:
    """Decoded lines with the payload members lifted into event columns."""
    lifted = with_payload(with_payload_text(split_lines))
    # The generator keeps the filter from being pushed down with copies of the decoding.
    return lifted.select(F.inline(F.array(F.struct(*lifted.columns)))).where(F.col("decoded"))


def member_names(json_text: Column) -> Column:
    """Distinct top-level member names of a JSON object, sorted by code point."""
    return F.array_sort(F.array_distinct(F.json_object_keys(json_text)))


# ---------------------------------------------------------------- device


def with_device_info(df: DataFrame, agent_col: str = "user_agent") -> DataFrame:
    """Add ``os_name``, ``os_version`` and ``model_num`` from the user agent.

    Split on ``;`` (trailing empty parts dropped). Part 2, trimmed of spaces,
    gives the OS when it is exactly two space-separated words. Part 3 gives
    the model: the text after its first ``/`` up to the next ``/`` or ``)``.
    """
    def build():
        has_os = (F.size("_ua") >= 3) & (F.size("_os") == 2)
        part3 = F.col("_part3")
        has_model = (F.size("_ua") >= 4) & part3.contains("/")
        return [
            {"_ua": java_split(F.col(agent_col), ";")},
            {"_os": F.split(F.trim(F.get(F.col("_ua"), 2)), " "), "_part3": F.get(F.col("_ua"), 3)},
            {"_model": F.when(has_model, F.regexp_extract(part3, r"^[^/]*/([^/)]*)", 1))},
            {
                "os_name": F.when(has_os, F.get(F.col("_os"), 0)),
                "os_version": F.when(has_os, F.get(F.col("_os"), 1)),
                "model_num": _absent_if_empty(F.col("_model")),
            },
        ]

    return _apply(df, _cached(("device", agent_col), build), ["_ua", "_os", "_part3", "_model"])


# ------------------------------------------------------------ whole line


def reject_reason() -> Column:
    return (
        F.when(~F.col("has_marker"), F.lit("no_marker"))
        .when(~F.col("eight_fields"), F.lit("field_count"))
        .when(F.col("access_ts").isNull(), F.lit("bad_time"))
        .when(~F.col("decoded"), F.lit("bad_payload"))
        .when(F.col("device_id").isNull(), F.lit("no_device"))
    )


def parse_logs(
    lines: DataFrame,
    ranges=None,
    keep: tuple[str, ...] = ("log_date", "file_path", "line_no"),
    keep_value: bool = False,
    keep_geo_match: bool = False,
    keep_attrs: bool = False,
    only: tuple[str, ...] | None = None,
) -> DataFrame:
    """Parse every line into one event row with a ``reject_reason``.

    ``lines`` needs a ``value`` column; the ``keep`` columns pass through.
    With ``ranges`` (see :func:`soundtrail.operators.geo.load_ip_ranges`) the
    rows get country, province and city; without, those are null and no join
    is planned. Rows rejected before ``no_device`` carry only the kept
    columns and the reason. With ``keep_attrs`` the open attribute map of
    every payload member is added as ``attrs``.
    ``only`` names the parsed columns to build, for reports that need few;
    the others are never computed.
    """
    from soundtrail.operators.geo import enrich_geo

    keep = tuple(c for c in keep if c in lines.columns)
    columns = tuple(c for c in PARSED_COLUMNS if only is None or c in only)
    places = ("country", "province", "city")
    df = with_log_fields(lines)
    df = with_access_time(df)
    df = with_request_type(df)
    df = with_payload_text(df)
    df = with_payload(df, keep_attrs)
    df = with_device_info(df)
    df = _apply(df, _cached("reason", lambda: [{"reject_reason": reject_reason()}]))

    def barrier_fields():
        usable = F.col("reject_reason").isNull() | (F.col("reject_reason") == F.lit("no_device"))
        # The instant stays on bad_payload rows too: it was read before the payload.
        timed = usable | (F.col("reject_reason") == F.lit("bad_payload"))
        value_cols = [c for c in PARSED_COLUMNS if c not in places and (c in columns or (ranges is not None and c == "ip"))]
        fields = [F.col(c) for c in keep]
        if keep_value:
            fields.append(F.col("value"))
        fields.append(F.col("reject_reason"))
        fields += [
            F.when(timed if c in ("access_ts", "event_date") else usable, F.col(c)).alias(c)
            for c in value_cols + (["attrs"] if keep_attrs else [])
        ]
        # The generator is an optimisation barrier: filters on reject_reason stay
        # above it instead of being pushed down with copies of the JSON decoding.
        return F.inline(F.array(F.struct(*fields)))

    df = df.select(_cached(("barrier", keep, keep_value, keep_attrs, columns, ranges is None), barrier_fields))
    if ranges is not None:
        df = enrich_geo(df, ranges, keep_match=keep_geo_match)
    else:
        df = df.withColumns({c: F.lit(None).cast("string") for c in places})
    extra = ["value"] if keep_value else []
    if keep_attrs:
        extra.append("attrs")
    if keep_geo_match and ranges is not None:
        extra += ["ip_num", "geo_matched"]
    return df.select(*keep, *extra, "reject_reason", *columns)


def valid_events(parsed: DataFrame) -> DataFrame:
    """Lines that became events: fully parsed and carrying a device id."""
    return parsed.where(F.col("reject_reason").isNull()).drop("reject_reason")
