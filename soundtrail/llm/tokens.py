"""Byte-pair encoding and decoding by splitting texts at forced boundaries.

Some byte pairs never occur inside any vocabulary token, so no token can span
them: the text may be cut there and the fragments encoded one by one. Most
fragments are common words, which are encoded once per task and looked up
afterwards.
"""

from __future__ import annotations

import itertools
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from soundtrail.llm.common import table

# How byte-level vocabularies part a text before they merge bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_ASCII_SPACE = " \t\n\r\x0b\x0c"
# The white space that the pre-tokenizer's \s knows beyond ASCII.
_WIDE_SPACE = "".join(map(chr, [0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
REMEMBERED = 500_000
# Longer fragments, such as sentences of scripts without spaces, seldom come
# again and would fill the memory.
LONGEST_REMEMBERED = 64


def byte_alphabet() -> dict[str, int]:
    """The printable stand-in for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def inner_pairs(vocabulary: list[str]) -> set[tuple[int, int]]:
    """Every pair of neighbouring bytes inside any token."""
    code = byte_alphabet()
    return {pair for token in vocabulary for pair in itertools.pairwise([code[c] for c in token if c in code])}


class ForcedSplitEncoder:
    """Encodes and decodes exactly as the library that the tokenizer file is for does on whole texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        if any(re.search(r"\s", t["content"]) for t in spec.get("added_tokens", [])):
            raise ValueError("an added token holds white space, so texts can't be cut before white space")
        joined = inner_pairs(list(spec["model"]["vocab"]))
        space = {ord(c) for c in _ASCII_SPACE}
        # A cut before white space is certain unless a token holds that
        # white space after another byte that is none.
        cut = "".join(c for c in _ASCII_SPACE if not any((b, ord(c)) in joined for b in range(256) if b not in space))
        every = f"{_ASCII_SPACE}{_WIDE_SPACE}"
        soft = "".join(c for c in _ASCII_SPACE if c not in cut) + _WIDE_SPACE
        # Leading white space, then text; white space that starts with a soft
        # character doesn't end a fragment.
        self.fragments = re.compile(f"[{every}]*[^{every}]+(?:[{soft}][{every}]*[^{every}]+)*|[{every}]+").findall
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        code = byte_alphabet()
        ids = {bytes(code[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in added}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
        made = [ids[bytes(code[c] for c in a + b)] for a, b in pairs]
        if made != sorted(made):
            raise ValueError("the vocabulary isn't numbered in the order of its merges")
        self.fragment_ids = Encoding("file", pat_str=_WORDS, mergeable_ranks=ids, special_tokens=added).encode
        # Ids are kept and joined as 32-bit integers in bytes, which costs far
        # less than lists of Python numbers.
        self.known: dict[str, bytes] = {}
        names = {i: b for b, i in ids.items()} | {i: t.encode() for t, i in added.items()}
        token_bytes = [names.get(i, b"") for i in range(max(names) + 1)]
        self.sizes = np.array([len(b) for b in token_bytes])
        self.places = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(token_bytes), np.uint8)

    def encode(self, text: str) -> bytes:
        """The token ids of one text."""
        pieces = self.fragments(text)
        known = self.known
        new = [p for p in dict.fromkeys(pieces) if p not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(dict.fromkeys(pieces))
        for piece in new:
            known[piece] = array("i", self.fragment_ids(piece, allowed_special="all")).tobytes()
        ids = b"".join(map(known.__getitem__, pieces))
        for piece in new:
            if len(piece) > LONGEST_REMEMBERED:
                del known[piece]
        return ids

    def decode(self, ids: np.ndarray) -> str:
        """The text of token ids, added tokens included; bytes that aren't UTF-8 are replaced."""
        sizes = self.sizes[ids]
        shift = np.repeat(self.places[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=2)
def _encoder(path: str) -> ForcedSplitEncoder:
    return ForcedSplitEncoder(path)


def encode(text: Column, path: str) -> Column:
    """Token ids of whole texts; null and empty texts have none. ``path`` must exist on every executor."""

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        run = _encoder(path).encode
        found = [run(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *map(len, found)], dtype=np.int64) // 4
        values = pa.array(np.frombuffer(b"".join(found), np.int32))
        return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), values)

    return ids(text)


def decode(ids: Column, path: str) -> Column:
    """The texts of arrays of token ids; a null array gives an empty text."""

    @F.arrow_udf("string")
    def texts(arrays: pa.Array) -> pa.Array:
        run = _encoder(path).decode
        none = np.zeros(0, np.int32)
        return pa.array((run(np.asarray(a.values) if a.is_valid else none) for a in arrays), pa.string())

    return texts(ids)


def tokenizer_file(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(docs: DataFrame, path: str | None = None, text_col: str = "text") -> DataFrame:
    """Add ``token_ids`` and what they decode to, ``decoded``. All other columns stay."""
    path = tokenizer_file(path)
    return docs.withColumn("token_ids", encode(F.col(text_col), path)).withColumn(
        "decoded", decode(F.col("token_ids"), path)
    )


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return tokenize(table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encode_corpus(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training corpus: id, source and token ids of every document."""
    return docs.select("doc_id", "source", encode(F.col("text"), tokenizer_file()).alias("token_ids")).withColumn(
        "n_tokens", F.size("token_ids").cast("long")
    )
