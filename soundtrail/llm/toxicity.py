"""Toxicity scores from a weighted lexicon.

Texts are folded first: look-alike letters of other scripts, digits and
symbols that stand for letters, accents of no meaning and case all become
plain letters. An Aho-Corasick automaton then finds the lexicon's entries,
whole words or beginnings of words, in one pass. Exceptions are longer
phrases that are harmless although they hold an entry. The summed weights,
set against the length of the text, give the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.common import staged, table

# Cyrillic and Greek letters that look like Latin ones, then digits and
# symbols used in place of letters.
LOOK_ALIKES = dict(zip("аеорсухіјѕԁһкмтвαεοικνρτυ", "aeopcyxijsdhkmtbaeoikvptu"))
STAND_INS = dict(zip("0134578@$", "oieastbas"))

#: At most so many labelled texts of each class are learned from.
LEARN_TOXIC, LEARN_CLEAN = 6_000, 12_000
#: Shortest and longest beginnings of words that can be entries.
PREFIXES = range(4, 10)
#: At most so many entries, harmless words and harmless phrases, the strongest or most common first.
ENTRIES = 20_000
PREDICTED = 0.7

_DIGITS = str.maketrans(STAND_INS)
# Look-alikes become letters, invisible characters go, other punctuation parts words.
_LETTERS = str.maketrans(
    LOOK_ALIKES
    | dict.fromkeys([0xAD, *range(0x200B, 0x2010), 0x2060, 0xFEFF], "")
    | dict.fromkeys([*range(0xA0, 0xAA), 0xAB, 0xAC, 0xBB, 0xBF, *range(0x2010, 0x2060), *range(0x3000, 0x3012)], " ")
)
_STRANGE = re.compile("[\xa0-\xbf\u0370-\u052f\u2000-\u206f\u3000-\u3011\ufeff]").search
_DIGIT = re.compile("[0134578@$]").search
_WITH_DIGITS = re.compile(r"(?<!\S)[^\s0134578@$]*+[0134578@$]\S*").sub
_PUNCTUATION = bytes.maketrans(bytes(c for c in range(128) if not chr(c).isalnum()), b" " * 66)


def _spell(word: re.Match) -> str:
    # Numbers stay what they are.
    return word[0].translate(_DIGITS) if any(map(str.isalpha, word[0])) else word[0]


def fold(text: str) -> str:
    """Lower case, plain letters, words between single spaces, a space at either end.

    Digits and symbols count as letters only in words that hold a letter, so
    numbers stay what they are.
    """
    text = text.lower()
    if _STRANGE(text):
        text = text.translate(_LETTERS)
    if _DIGIT(text):
        text = _WITH_DIGITS(_spell, text)
    plain = text.encode("utf-8", "ignore").translate(_PUNCTUATION).decode()
    return f" {' '.join(plain.split())} "


@dataclass
class Lexicon:
    """Entries with weights, harmless phrases, and how a text's evidence becomes a score.

    An entry `` word `` is a whole word, `` word`` any word that begins so.
    """

    entries: dict[str, float]
    exceptions: list[str] = field(default_factory=list)
    slope: tuple[float, float, float] = (-3.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for phrase, weight in [*self.entries.items(), *((e, None) for e in self.exceptions)]:
            found.add_word(phrase, (len(phrase), weight))
        if len(found):
            found.make_automaton()
        return found

    def score(self, evidence: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1 of rows (evidence, evidence by length)."""
        a, b, c = self.slope
        return 1 / (1 + np.exp(-np.clip(a + b * evidence[:, 0] + c * evidence[:, 1], -30, 30)))


def evidence(text: str | None, automaton: ahocorasick.Automaton) -> tuple[float, float]:
    """The summed weights of the words found, as a logarithm, and the same per hundred words.

    Each word counts once, with its heaviest entry; words inside an exception
    don't count.
    """
    if not text or not len(automaton):
        return 0.0, 0.0
    folded = fold(text)
    best: dict[int, float] = {}
    harmless = []
    for end, (size, weight) in automaton.iter(folded):
        begin = end - size + 1
        if weight is None:
            harmless.append((begin, end))
        elif weight > best.get(begin, 0.0):
            best[begin] = weight
    for begin, end in harmless:
        for at in [k for k in best if begin <= k < end] if len(best) < end - begin else range(begin, end):
            best.pop(at, None)
    total = sum(best.values())
    return math.log1p(total), math.log1p(100 * total / folded.count(" "))


def _beginnings(word: str) -> list[str]:
    """The entries that ``word`` could be found by: itself and its beginnings."""
    return [f" {word} ", *(f" {word[:k]}" for k in PREFIXES if len(word) >= k)]


def _phrases_around(words: list[str], entries: dict[str, float]) -> set[str]:
    """Two and three words in a row that hold a word of the lexicon."""
    found = set()
    for i, word in enumerate(words):
        if any(map(entries.__contains__, _beginnings(word))):
            for size in (2, 3):
                for at in range(max(0, i - size + 1), min(i, len(words) - size) + 1):
                    found.add(f" {' '.join(words[at : at + size])} ")
    return found


def _counted(texts: DataFrame, terms_of: Callable[[list[str]], Iterable[str]]) -> DataFrame:
    """In how many ``toxic`` and ``clean`` texts each ``term`` that ``terms_of`` finds occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(set(terms_of(fold(text or "").split())))
        terms = [t for t in counts[0].keys() | counts[1].keys() if counts[1][t]]
        clean = [t for t in counts[0] if not counts[1][t]]
        for own in (terms, clean):
            yield pa.RecordBatch.from_arrays(
                [pa.array(own, pa.string()), *(pa.array([counts[k][t] for t in own], pa.int64()) for k in (1, 0))],
                names=["term", "toxic", "clean"],
            )

    counted = texts.mapInArrow(count, "term string, toxic long, clean long")
    return counted.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def learn_lexicon(texts: DataFrame) -> Lexicon:
    """Learn a lexicon from rows ``text, toxic`` (0 or 1), at most ``LEARN_TOXIC`` + ``LEARN_CLEAN`` of them.

    A term's weight is the logarithm of how much more often toxic texts hold
    it. Whole words that clean texts hold as often become exceptions where a
    beginning of theirs is an entry, and so do phrases of two or three words
    around an entry that are commoner in clean texts. Without toxic or clean rows the lexicon
    is empty and every score is low.
    """
    n = {int(r["toxic"]): r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(n) < 2:
        return Lexicon({})
    share = F.log((F.col("toxic") + 0.5) / (n[1] + 1)) - F.log((F.col("clean") + 0.5) / (n[0] + 1))
    terms = _counted(texts, lambda words: (term for word in set(words) for term in _beginnings(word)))
    terms = staged(terms.withColumn("weight", share).where("toxic >= 4 or clean >= 8"), "terms")
    chosen = terms.where("toxic >= 4 and weight >= 1.5").orderBy(F.desc(F.col("weight") * F.sqrt("toxic")), "term")
    entries = {r["term"]: r["weight"] for r in chosen.limit(ENTRIES).collect()}
    common = terms.where("term like '% ' and clean >= 8 and weight < 1").orderBy(F.desc("clean"), "term").limit(ENTRIES)
    exceptions = [r["term"] for r in common.collect() if any(r["term"][: k + 1] in entries for k in PREFIXES)]
    phrases = _counted(texts, lambda words: _phrases_around(words, entries)).withColumn("weight", share)
    harmless = phrases.where("clean >= 8 and weight < 0").orderBy(F.desc("clean"), "term").limit(ENTRIES)
    exceptions += [r["term"] for r in harmless.collect()]
    lexicon = Lexicon(entries, exceptions)
    sample = texts.select("toxic", _evidence_column(lexicon, "text").alias("e")).toArrow()
    x = np.array(sample["e"].to_pylist(), float).reshape(-1, 2)
    lexicon.slope = _fit(x, sample["toxic"].to_numpy().astype(float))
    return lexicon


def _fit(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton's method, slightly regularised."""
    x = np.concatenate([np.ones((len(x), 1)), x], 1)
    w = np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        pull = np.diag([0, 0.1, 0.1])
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + pull + 1e-6 * np.eye(3), x.T @ (p - y) + pull @ w)
    return float(w[0]), float(w[1]), float(w[2])


def _evidence_column(lexicon: Lexicon, text_col: str):
    shared = {}

    @F.arrow_udf("array<double>")
    def run(texts: pa.Array) -> pa.Array:
        if "a" not in shared:
            shared["a"] = lexicon.automaton()
        return pa.array([evidence(t, shared["a"]) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return run(F.col(text_col))


def score_toxicity(docs: DataFrame, lexicon: Lexicon, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from 0.7 on) to every row.

    Whole texts count. Null and empty texts get the score of a text without
    any entry. All other columns stay.
    """
    a, b, c = lexicon.slope
    x = F.col("_evidence")
    return (
        docs.withColumn("_evidence", _evidence_column(lexicon, text_col))
        .withColumn("score", 1 / (1 + F.exp(-(F.lit(a) + b * F.get(x, F.lit(0)) + c * F.get(x, F.lit(1))))))
        .withColumn("predicted", (F.col("score") >= PREDICTED).cast("int"))
        .drop("_evidence")
    )


def held_out(id_col: str = "doc_id"):
    """A fixed third of all ids, never learned from."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded, fixed choice of labelled texts outside the held-out third."""
    open_labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(~held_out() & F.col("toxic").isin(0, 1))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    chosen = open_labels.where("toxic = 1").orderBy(*order).limit(LEARN_TOXIC).union(
        open_labels.where("toxic = 0").orderBy(*order).limit(LEARN_CLEAN)
    )
    return staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic").repartition(12), "labelled")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    lexicon = learn_lexicon(labelled_texts(docs, table(spark, folder, "labels")))
    return score_toxicity(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")
