import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from soundtrail.llm import token_counts
from soundtrail.llm.textbytes import text_bytes
from soundtrail.llm.tokens import tokenizer_file

# Texts made up to meet every rule of the pre-tokenizer.
TEXTS = [
    "", "a", "'s", "a's dog're 'street", "  x", "x  ", "x \n y", "\n\ny", " 's", "''s", "it'll", "it'l", "x'", "s", "'r", "e",
    "<|endoftext|>", "a <|endoftext|> b", "<|endoftext|><|endoftext|>'s", "x<|endof", "text|>", "漢字，かな 123", " 　x", "-" * 150, " " * 90 + "y",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


def expected(library, texts):
    return [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]


def random_texts(n):
    r = random.Random(7)
    letters = "abeorstl'dmv  \n\t19é漢.,- 　<|>"
    short = ["".join(r.choice(letters) for _ in range(r.randrange(60))) for _ in range(n)]
    wide = ["".join(chr(r.choice([r.randrange(32, 0x3000), r.randrange(0x1F300, 0x1FAFF)])) for _ in range(30)) for _ in range(n // 10)]
    return short + wide + ["".join(r.choice("etaoin ") for _ in range(20_000))]


@pytest.mark.parametrize("most_states", [200_000, 500])
def test_counts_equal_the_library(library, monkeypatch, most_states):
    """Also where compiled states are forgotten again and again."""
    monkeypatch.setattr(token_counts, "MOST_STATES", most_states)
    texts = TEXTS + random_texts(3000)
    counter = token_counts.TokenCounter(tokenizer_file())
    assert counter(*text_bytes(pa.array(texts))).tolist() == expected(library, texts)


def test_counts_in_small_portions(spark, library):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, None]], "text string")
    got = rows.select("text", token_counts.count_tokens(F.col("text"), tokenizer_file(), most=20).alias("n")).collect()
    assert [r.n for r in got] == expected(library, [r.text or "" for r in got])


def test_documents(spark, library, scratch):
    """Null and repeated texts and ids, and a column whose name clashes."""
    long = "One more sentence. " * 400
    rows = [(1, "é a", 5), (1, "é a", 5), (None, None, None), (2, "", 0), (3, long, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = token_counts.document_token_counts(spark, scratch).collect()
    want = [(i, len((t or "").encode()), n, n > 512) for (i, t, _), n in zip(rows, expected(library, [r[1] or "" for r in rows]))]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    docs.limit(0).write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
    assert token_counts.document_token_counts(spark, scratch).count() == 0
