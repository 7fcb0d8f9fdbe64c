"""From raw documents to a tokenised training corpus, in stages.

Each stage takes ``(spark, docs, folder)`` and works on all documents that
the one before kept; its result is written and read again for the next. All
but the last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from soundtrail.llm.common import staged, table
from soundtrail.llm.lines import drop_repeated_lines
from soundtrail.llm.mixing import take_mix
from soundtrail.llm.near_duplicates import keep_one_of_each
from soundtrail.llm.quality import keep_good_documents
from soundtrail.llm.tokens import encode_corpus

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", keep_one_of_each),
    ("mix of sources", take_mix),
    ("tokens", encode_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder; the token ids of the mixed corpus."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
