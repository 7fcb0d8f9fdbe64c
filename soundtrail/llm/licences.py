"""Licence scan: which licences a document's notices or licence texts name.

A template is compared with stretches of its own length anywhere in the text,
across line breaks, by the Dice coefficient over word bigrams. A stretch that
reaches the threshold must hold one of the template's few longest bigrams, so
only the places where one occurs are compared at all.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import table
from soundtrail.llm.licence_templates import TEMPLATES

THRESHOLD = 0.8


def _words(text: str) -> list[str]:
    return re.sub(r"[^\w]+", " ", text.lower()).split()


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _bigrams(words: Column) -> Column:
    """The distinct pairs of neighbouring words."""
    pairs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))), lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))
    )
    return F.array_distinct(pairs)


def _overlap_best(found: Column) -> Column:
    """Of notices that overlap, the best; ``found`` is sorted by where they start.

    Gives the distinct licences and the best notice. Only the last notice is
    held back for comparison, so a text may hold any number of them.
    """
    notice = "struct<start:int,end:int,dice:double,rank:int,licence:string>"
    empty = F.struct(
        F.lit(None).cast(notice).alias("last"), F.array().cast("array<string>").alias("licences"), F.lit(None).cast(notice).alias("best")
    )

    def settle(state: Column, then: Column) -> Column:
        """Accept the notice held back and hold back ``then``."""
        last, best = state["last"], state["best"]
        better = best.isNull() | (last["dice"] > best["dice"])
        return F.when(last.isNull(), F.struct(then.alias("last"), state["licences"].alias("licences"), best.alias("best"))).otherwise(
            F.struct(
                then.alias("last"),
                F.array_union(state["licences"], F.array(last["licence"])).alias("licences"),
                F.when(better, last).otherwise(best).alias("best"),
            )
        )

    def step(state: Column, new: Column) -> Column:
        last = state["last"]
        # Equal coefficients: the longer notice, then the earlier template.
        order = [F.struct(n["dice"], n["end"] - n["start"], -n["rank"]) for n in (new, last)]
        held = F.struct(F.when(order[0] > order[1], new).otherwise(last).alias("last"), state["licences"].alias("licences"), state["best"].alias("best"))
        return F.when(new["start"] < last["end"], held).otherwise(settle(state, new))

    return F.aggregate(found, empty, step, lambda state: settle(state, F.lit(None).cast(notice)))


def licence_scan(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    threshold: float = THRESHOLD,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
) -> DataFrame:
    """One row per document row: id, ``licences`` (sorted names), ``licence`` and ``dice`` of the best match.

    Text is lower-cased and cut into words at everything but letters, digits
    and underscores. A template matches a stretch of as many words as it has,
    placed where one of its bigrams puts it. Where matches overlap, the one
    with the highest coefficient counts. Null and empty texts and those without
    a match have an empty list and nulls; rows may share an id or have none.
    """
    known = [(name, _words(text)) for name, text in sorted(set(templates))]
    known = [(name, words) for name, words in known if len(words) > 1]
    # The smallest and largest bigram set, relative to the template's, that can reach the threshold.
    least, most = threshold / (2 - threshold), (2 - threshold) / threshold
    places, rows = defaultdict(list), []
    for rank, (name, words) in enumerate(known):
        pairs = [f"{a} {b}" for a, b in zip(words, words[1:])]
        own = sorted(set(pairs), key=lambda p: (-len(p), p))
        rows.append({"licence": name, "n": len(words), "pairs": own})
        # A match lacks at most a share of 1 - least of them, so it holds one of these.
        needed = set(own[: int((1 - least) * len(own) + 1e-9) + 1])
        for at, pair in enumerate(pairs):
            if pair in needed:
                places[pair].append({"rank": rank, "at": at})
    all_templates = F.from_json(F.lit(json.dumps(rows)), "array<struct<licence:string,n:int,pairs:array<string>>>")
    all_places = F.from_json(F.lit(json.dumps(places)), "map<string,array<struct<rank:int,at:int>>>")
    first_words = sorted({pair.split()[0] for pair in places})

    def starts(words: Column) -> Column:
        """Where in the text which template would start."""

        def here(word: Column, i: Column) -> Column:
            pair = F.concat_ws(" ", word, F.get(words, i + 1))
            return F.when(
                word.isin(first_words) & pair.isin(list(places)),
                F.transform(all_places[pair], lambda p: F.struct((i - p["at"]).alias("start"), p["rank"].alias("rank"))),
            )

        return F.array_distinct(F.flatten(F.array_compact(F.transform(words, here))))

    def match(words: Column, place: Column) -> Column:
        """The comparison of one template with the stretch at its place."""

        def compare(template: Column) -> Column:
            begin, end = F.greatest(place["start"], F.lit(0)), place["start"] + template["n"]

            def score(pairs: Column) -> Column:
                own = F.size(template["pairs"])
                dice = 2 * F.size(F.array_intersect(pairs, template["pairs"])) / (F.size(pairs) + own)
                return F.struct(
                    begin.alias("start"),
                    end.alias("end"),
                    F.when(F.size(pairs).between(least * own, most * own), dice).otherwise(0.0).alias("dice"),
                    place["rank"].alias("rank"),
                    template["licence"].alias("licence"),
                )

            return _let(F.slice(words, begin + 1, end - begin), lambda stretch: _let(_bigrams(stretch), score))

        return _let(F.get(all_templates, place["rank"]), compare)

    def scan(words: Column) -> Column:
        found = F.transform(starts(words), lambda place: match(words, place))
        return _overlap_best(F.array_sort(F.filter(found, lambda m: m["dice"] >= threshold)))

    text = F.split(F.lower(F.coalesce(F.col(text_col), F.lit(""))), r"[^\p{L}\p{N}_]+")
    # Unpacking an array keeps the scan from being repeated for each of its fields.
    return docs.select(F.col(id_col), F.explode(F.array(_let(text, scan))).alias("_found")).select(
        id_col, F.sort_array("_found.licences").alias("licences"), "_found.best.licence", "_found.best.dice"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or contains."""
    return licence_scan(table(spark, folder, "documents"))
