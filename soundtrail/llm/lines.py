"""Line deduplication by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import table

_SPACE = " \t\n\x0b\f\r"
WINDOW = 3


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Windows of three lines that occurred before: ``id``, ``at`` (line that the window begins with).

    Lines are compared without white space at their ends, blank lines do not
    count. The first occurrence is the one with the smallest (id, line); it
    and windows overlapping it are not returned.
    """
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda x, i: F.struct(F.btrim(x, F.lit(_SPACE)).alias("x"), i.alias("i")))
    kept = F.col("_lines")
    windows = F.transform(
        F.slice(kept, 1, F.greatest(F.size(kept) - WINDOW + 1, F.lit(0))),
        lambda a, i: F.struct(
            F.xxhash64(a["x"], F.get(kept, i + 1)["x"], F.get(kept, i + 2)["x"]).alias("h1"),
            F.xxhash64(F.lit(1), a["x"], F.get(kept, i + 1)["x"], F.get(kept, i + 2)["x"]).alias("h2"),
            i.alias("at"),
        ),
    )
    rows = (
        docs.select(F.col(id_col).alias("id"), F.filter(lines, lambda a: a["x"] != "").alias("_lines"))
        .where("id is not null")
        .select("id", F.explode(windows).alias("w"))
        .select("id", "w.*")
    )
    first = (
        rows.groupBy("h1", "h2")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "at")).alias("first"))
        .where("n > 1")
        .drop("n")
    )
    return rows.join(first, ["h1", "h2"]).where(f"id <> first.id or at >= first.at + {WINDOW}").select("id", "at")


def dedup_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every later occurrence of a repeated three-line window from the texts.

    Positions that several windows cover are merged and removed once. Adds
    ``n_lines`` (lines that are not blank) and ``n_removed``; a text that
    loses nothing stays as it is, a null one stays null. All other columns
    stay. Rows without an id are left alone; rows that share an id are
    treated alike.
    """
    spots = (
        repeated_windows(docs, id_col, text_col)
        .groupBy("id")
        .agg(F.collect_set("at").alias("_spots"))
        .withColumnRenamed("id", "_of")
    )
    lines = F.split(F.col(text_col), "\n")
    solid = F.filter(
        F.transform(lines, lambda x, i: F.when(F.btrim(x, F.lit(_SPACE)) != "", i)), lambda i: i.isNotNull()
    )
    covered = F.array_distinct(F.flatten(F.transform("_spots", lambda p: F.array(*[p + k for k in range(WINDOW)]))))
    gone = F.transform(covered, lambda k: F.get(F.col("_solid"), k))
    left = F.array_except(F.sequence(F.lit(0), F.size("_all") - 1), F.col("_gone"))
    return (
        docs.join(spots, F.col(id_col) == F.col("_of"), "left")
        .withColumn("_all", lines)
        .withColumn("_solid", solid)
        .withColumn("_gone", F.when(F.col("_of").isNotNull(), gone))
        .withColumn("n_lines", F.greatest(F.size("_solid"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
        .withColumn("n_removed", F.greatest("n_removed", F.lit(0).cast("long")))
        .withColumn(
            text_col,
            F.when(F.col("n_removed") > 0, F.array_join(F.transform(left, lambda i: F.get(F.col("_all"), i)), "\n"))
            .otherwise(F.col(text_col)),
        )
        .drop("_of", "_spots", "_all", "_solid", "_gone")
    )


def document_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the passages that earlier documents hold."""
    return dedup_lines(table(spark, folder, "documents").select("doc_id", "text"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, their texts without repeated passages and ``n_chars`` brought up to date."""
    own = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("_row")))
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    kinds = dict(docs.dtypes)
    return own.select([new[c].cast(kinds[c]).alias(c) if c in new else F.col("_row")[c].alias(c) for c in docs.columns])
