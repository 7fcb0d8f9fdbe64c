"""Chat formatting that provably reads back: render, reparse, compare, escape.

Turns are framed as ``<|im_start|>role``, a line break, the text and
``<|im_end|>`` with a line break. A text that holds a control string would
read back wrongly; only such texts are escaped, by a backslash between ``<``
and ``|``. One more backslash marks text that looked escaped before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
_TURN = "struct<role:string,text:string>"


def escape(text: Column) -> Column:
    """Add a backslash inside every ``<|``, ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take one backslash out of every ``<\\|``, ``<\\\\|`` and so on."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    # A role ends at the line break, so its own line breaks become "<n|".
    return F.replace(F.regexp_replace(role, r"<(\\*)(n?)\|", r"<\\$1$2|"), F.lit("\n"), F.lit("<n|"))


def _unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.replace(role, F.lit("<n|"), F.lit("\n")), r"<\\(\\*)(n?)\|", r"<$1$2|")


def render(turns: Column) -> Column:
    """The formatted string of an array of (role, text) turns, as they are."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(START), t["role"], F.lit("\n"), t["text"], F.lit(END))), ""
    )


def parse(formatted: Column) -> Column:
    """Read the turns back: an array of (role, text), unescaped.

    Deterministic: a turn begins at each start mark and ends at the end mark
    before the next one; its role is what precedes the first line break.
    """
    parts = F.split(formatted, r"<\|im_start\|>")
    inside = F.filter(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda p: p.isNotNull())

    def turn(part: Column) -> Column:
        rest = F.substr(part, F.instr(part, F.lit("\n")) + 1)
        body = F.regexp_replace(rest, r"<\|im_end\|>\n\z", "")
        return F.struct(
            _unescape_role(F.substring_index(part, "\n", 1)).alias("role"), unescape(body).alias("text")
        )

    return F.transform(inside, turn)


def format_chats(messages: DataFrame, key: str = "conv_id", order: str = "turn") -> DataFrame:
    """One row per conversation: ``formatted``, the turns ``read`` back from it, ``escaped`` turns.

    Null roles and texts count as empty. Turns come by ``order``, nulls
    first, then role and text where it repeats; repeated rows are repeated
    turns. Rows without a key form one conversation. Each turn is rendered
    and parsed on its own first; those that come back changed are escaped.
    A conversation whose rendering still read back otherwise would stop the
    job rather than be returned.
    """
    given = F.struct(F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    chats = messages.select(F.col(key).alias("_key"), F.struct(F.col(order).alias("o"), given.alias("t")).alias("m"))
    chats = chats.groupBy("_key").agg(F.sort_array(F.collect_list("m")).alias("m"))
    turns = F.transform("m", lambda m: m["t"])

    def safe(t: Column) -> Column:
        # Texts with an odd "<" sequence are parsed; others cannot conflict.
        clean = ~F.contains(t["text"], F.lit("<")) & ~F.contains(t["role"], F.lit("<")) & ~F.contains(t["role"], F.lit("\n"))
        same = F.get(parse(render(F.array(t))), F.lit(0)) == t
        whole = F.size(parse(render(F.array(t)))) == 1
        fixed = F.struct(_escape_role(t["role"]).alias("role"), escape(t["text"]).alias("text"))
        return F.when(clean | (F.coalesce(same, F.lit(False)) & whole & ~F.contains(t["text"], F.lit("<|im_end|>"))), t).otherwise(fixed)

    return (
        chats.withColumn("turns", turns)
        .withColumn("sent", F.transform("turns", safe))
        .withColumn("formatted", render(F.col("sent")))
        .withColumn("read", parse(F.col("formatted")).cast(f"array<{_TURN}>"))
        .withColumn(
            "escaped",
            F.when(F.col("read") == F.col("turns"), F.size(F.array_except("sent", "turns"))).otherwise(
                F.raise_error(F.lit("a formatted conversation does not read back")).cast("int")
            ),
        )
        .select(F.col("_key").alias(key), "formatted", "read", "escaped")
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format all conversations and sum up what reads back from the output.

    The loss mask covers the texts of assistant turns.
    """
    lines = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    answers = F.array_join(
        F.transform(F.filter("read", lambda t: t["role"] == "assistant"), lambda t: t["text"]), ""
    )
    return format_chats(messages).where("escaped >= 0").select(
        "conv_id",
        F.size("read").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length(answers).cast("long").alias("loss_chars"),
        F.sha2(answers, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
