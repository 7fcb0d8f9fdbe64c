"""Quality rules: a table of thresholds, compiled into one Spark projection.

Every figure comes from built-in functions over the whole text, so the rules
run inside the scan without a shuffle or a user function.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import table

# Frequent words of English, French, German and Spanish. Running text holds many
# of them; tables, keyword lists and generated junk hold few. Whatever the
# language, most frequent words are short, so words of up to three characters
# count as stop words too, unless they begin with a digit or a sign before "A".
STOP_WORDS = (
    "the of and to in is that for it on was with as be by at this are from or an not have "
    "le la les de des et un une du en que qui est dans pour pas sur au par il elle ne ce "
    "der die das und ist nicht ein eine zu den mit von auf im dem des sich auch als "
    "el los las y que se del una por con no para su al lo como es"
).split()

# Scripts that don't part words by spaces; their "words" are whole clauses.
_UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}\p{IsTibetan}]"

# Figure, least and most allowed value; None leaves a side open. Texts in
# unspaced scripts are exempt from the figures about words.
RULES: list[tuple[str, float | None, float | None]] = [
    ("mean_word_chars", 2.0, 15.0),
    ("symbols_per_word", None, 0.2),
    ("shouts_per_word", None, 0.3),
    ("stop_word_share", 0.04, None),
    ("repeated_line_share", None, 0.5),
]
WORD_FIGURES = ("mean_word_chars", "symbols_per_word", "shouts_per_word", "stop_word_share")

_SPACE = " \t\n\x0b\f\r"


def quality_figures(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the counts and ratios that the rules are about.

    Words are runs without ASCII white space. A null text counts as empty;
    every count of an empty text is 0 and so is every ratio.
    ``n_repeat_words`` counts the words that lie in a three-word sequence
    occurring twice or more in the text, the first occurrence included.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    words, lines, order = F.col("_words"), F.col("_lines"), F.col("_order")
    triples = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda w, i: F.struct(F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    twice = F.filter(
        order,
        lambda t, i: F.coalesce(F.get(order, i - 1)["h"] == t["h"], F.lit(False))
        | F.coalesce(F.get(order, i + 1)["h"] == t["h"], F.lit(False)),
    )
    covered = F.aggregate(
        F.sort_array(F.transform(twice, lambda t: t["i"])),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(-3).alias("last")),
        lambda acc, i: F.struct((acc["n"] + F.least(F.lit(3), i - acc["last"])).alias("n"), i.alias("last")),
    )["n"]
    n_words = F.col("n_words")
    return (
        docs.withColumn("_words", F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != ""))
        .withColumn("_lines", F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(_SPACE)) != ""))
        .withColumn("_order", F.sort_array(triples))
        .withColumns(
            {
                "n_words": F.size(words).cast("long"),
                "word_chars": F.length(F.array_join(words, "")).cast("long"),
                "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long"),
                "n_dup_lines": (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"),
                "n_repeat_words": covered,
                "_shouts": F.length(text) - F.length(F.replace(text, F.lit("!"), F.lit(""))),
                "_stops": F.size(
                    F.filter(words, lambda w: ((F.length(w) <= 3) & (w >= F.lit("A"))) | F.lower(w).isin(STOP_WORDS))
                ),
                "_n_lines": F.size(lines),
            }
        )
        .withColumns(
            {
                "mean_word_chars": _ratio(F.col("word_chars"), n_words),
                "symbols_per_word": _ratio(F.col("n_symbols"), n_words),
                "shouts_per_word": _ratio(F.col("_shouts"), n_words),
                "stop_word_share": _ratio(F.col("_stops"), n_words),
                "repeated_line_share": _ratio(F.col("n_dup_lines"), F.col("_n_lines")),
            }
        )
        .drop("_words", "_lines", "_order", "_shouts", "_stops", "_n_lines")
    )


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b).otherwise(F.lit(0.0))


def passes(rules=None, text_col: str = "text") -> Column:
    """The rule table as one condition over the figures."""
    good, good_words = F.lit(True), F.lit(True)
    for name, least, most in RULES if rules is None else rules:
        within = (F.lit(True) if least is None else F.col(name) >= least) & (F.lit(True) if most is None else F.col(name) <= most)
        if name in WORD_FIGURES:
            good_words = good_words & within
        else:
            good = good & within
    # The script is looked at only where the figures about words fail.
    unspaced = F.regexp_count(F.col(text_col), F.lit(_UNSPACED)) * 2 > F.col("word_chars")
    return good & F.when(good_words, True).otherwise(F.coalesce(unspaced & (F.col("symbols_per_word") <= 2), F.lit(False)))


def quality_verdicts(docs: DataFrame, text_col: str = "text", rules=None) -> DataFrame:
    """Add the figures, ``base_failed`` and ``kept``.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated three-word sequences. ``kept``: passes the base and every rule.
    An empty or null text fails. All other columns stay; a column that has
    the name of a figure is replaced.
    """
    base_failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        quality_figures(docs, text_col)
        .withColumn("base_failed", base_failed)
        .withColumn("kept", ~F.col("base_failed") & passes(rules, text_col))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of every document."""
    return quality_verdicts(table(spark, folder, "documents").select("doc_id", "text")).drop("text")


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the quality rules, with their own columns only."""
    own = docs.select(F.struct("*").alias("_row"), "text")
    # A filter would be pushed below the figures and compute them again, once
    # per word; exploding one row or none is not.
    kept = F.explode(F.when(F.col("kept"), F.array("_row"))).alias("_row")
    return quality_verdicts(own).select(kept).select("_row.*")
