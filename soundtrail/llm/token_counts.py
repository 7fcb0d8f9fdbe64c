"""Token counts by finite-state transducers, without making the tokens.

Two deterministic machines read the text. The first reads classes of
characters and marks where the pre-tokenizer begins a piece. Its text is cut
into chunks of equal length; each chunk gives a map from every state it could
start in to the state it ends in, and a parallel prefix scan composes these
maps into the true start of each chunk.

The second reads the bytes of each piece. Every transition is annotated with
the number of tokens that its byte adds, which is negative where several
tokens merge into one. A state holds what later merges depend on: the longest
end of the text that a longer token could still begin with, and for every
place in it the last token and the count up to there. States are compiled when
a text first reaches them.
"""

from __future__ import annotations

import json
import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from soundtrail.llm.common import table
from soundtrail.llm.textbytes import text_bytes
from soundtrail.llm.tokens import byte_alphabet, tokenizer_file

# What the pre-tokenizer's machine reads. White space before more white space
# or the end stays in its run; the last of a run is a joiner if it is a blank,
# which the next piece takes in, and else alone. An apostrophe may begin a
# short ('s) or a long ('re) ending.
LETTER, NUMBER, OTHER, SPACE, JOINER, ALONE, SHORT, LONG = range(8)
# Its states: what kind of piece is open.
CLOSED, LETTERS, NUMBERS, OTHERS, SPACES, JOINED, ONE_LEFT, TWO_LEFT = range(8)
_OPENS = {LETTER: LETTERS, NUMBER: NUMBERS, OTHER: OTHERS, SPACE: SPACES, JOINER: JOINED, ALONE: CLOSED, SHORT: ONE_LEFT, LONG: TWO_LEFT}
_GOES_ON = {
    (LETTERS, LETTER): LETTERS, (NUMBERS, NUMBER): NUMBERS, (SPACES, SPACE): SPACES,
    **{(state, read): OTHERS for state in (OTHERS, JOINED) for read in (OTHER, SHORT, LONG)},
    (JOINED, LETTER): LETTERS, (JOINED, NUMBER): NUMBERS,
    (TWO_LEFT, LETTER): ONE_LEFT, (ONE_LEFT, LETTER): CLOSED,
}
_FIRST = 8  # added to what begins a text
_PADDING = 16
CHUNK = 256
# States remembered at a time; each takes about half a kilobyte.
MOST_STATES = 200_000
_UNKNOWN = 255


def _piece_machine() -> tuple[np.ndarray, np.ndarray]:
    """For each thing read and each state: the next state, and whether a piece begins."""
    moves, begins = np.zeros((17, 8), np.uint8), np.zeros((17, 8), bool)
    for state in range(8):
        for read, opened in _OPENS.items():
            begins[read, state] = (state, read) not in _GOES_ON
            moves[read, state] = _GOES_ON.get((state, read), opened)
            begins[read + _FIRST, state], moves[read + _FIRST, state] = True, opened
        moves[_PADDING, state] = state
    return moves.ravel(), begins.ravel()


class PieceFinder:
    """Finds where the pre-tokenizer of byte-level vocabularies begins its pieces."""

    def __init__(self) -> None:
        self.moves, self.begins = _piece_machine()
        self.kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self.split = ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str

    def _kinds(self, chars: np.ndarray) -> np.ndarray:
        """Letter, number, other or space; the library says which when a character is first seen."""
        kinds = self.kinds[chars]
        if (kinds == _UNKNOWN).any():
            for char in np.unique(chars[kinds == _UNKNOWN]).tolist():
                alike = [len(self.split(before + chr(char))) == 1 for before in "a1!"]
                self.kinds[char] = alike.index(True) if True in alike else SPACE
            kinds = self.kinds[chars]
        return kinds

    def __call__(self, chars: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Whether a piece begins at each code point; ``first`` marks those that begin a text."""
        read = self._kinds(chars)
        last = np.append(first[1:], True)
        space = np.flatnonzero(read == SPACE)
        ends_run = ~last[space] & (read[np.minimum(space + 1, len(read) - 1)] != SPACE)
        read[space[ends_run]] = np.where(chars[space[ends_run]] == 32, JOINER, ALONE)
        for at in np.flatnonzero(chars == 39).tolist():
            if last[at]:
                continue
            follow = chr(chars[at + 1])
            if follow in "stmd":
                read[at] = SHORT
            elif not last[at + 1] and follow + chr(chars[at + 2]) in ("re", "ve", "ll"):
                read[at] = LONG
        read[first] += _FIRST

        lanes = -(-len(read) // CHUNK)
        steps = np.full(lanes * CHUNK, _PADDING, np.int16)
        steps[: len(read)] = read
        steps = np.ascontiguousarray(steps.reshape(lanes, CHUNK).T) * 8
        maps = np.tile(np.arange(8, dtype=np.uint8), (lanes, 1))
        for step in steps:
            maps = self.moves[step[:, None] + maps]
        reach = 1
        while reach < lanes:
            maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], 1)
            reach *= 2
        state = np.append(np.uint8(CLOSED), maps[:-1, CLOSED])
        found = np.zeros(steps.shape, bool)
        for row, step in zip(found, steps):
            at = step + state
            row[:] = self.begins[at]
            state = self.moves[at]
        return found.T.ravel()[: len(read)]


class TokenCounter:
    """Counts the tokens that a byte-level vocabulary file gives for whole texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, before = spec["model"], spec.get("pre_tokenizer") or {}
        if model["type"] != "BPE" or before.get("type") != "ByteLevel" or before.get("add_prefix_space") or spec.get("normalizer"):
            raise ValueError("not a plain byte-level vocabulary")
        added = [t["content"] for t in spec.get("added_tokens", [])]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec.get("added_tokens", [])):
            raise ValueError("added tokens that depend on the text around them can't be counted")
        code = byte_alphabet()
        self.ids = {bytes(code[c] for c in t): i for t, i in model["vocab"].items() if t not in added}
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {bytes(code[c] for c in a + b): rank for rank, (a, b) in reversed([*enumerate(pairs)])}
        self.tokens = {i: t for t, i in self.ids.items()}
        self.openings = {t[:k] for t in self.ids for k in range(len(t))}
        self.added = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(added, key=len, reverse=True))) if added else None
        self.pieces = PieceFinder()
        self.fitting: dict[tuple[int, int], bool] = {}
        self._restart([(b"", (-1,), (0,))])

    # A state is (end, tokens, counts): the longest end of the piece that opens
    # a longer token, then per place in it the last token before that place (-1:
    # none) and the count up to there, less the count up to the piece's end.
    # A state has few transitions, so they lie in rows of 16, one row for each
    # upper half of a byte that occurs. Row 0 has none.

    def _restart(self, states: list[tuple]) -> None:
        self.states = list(states)
        self.numbers = {s: n for n, s in enumerate(self.states)}
        self.rows = np.zeros((max(4096, 2 * len(states)), 16), np.int32)
        self.moves = np.full((4096, 16), -1, np.int32)
        self.used_rows = 1
        self.fitting.clear()

    def _merged(self, piece: bytes) -> list[bytes]:
        """Tokens of a short piece by its merges, lowest rank first."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fit(self, token: int, after: int) -> bool:
        """Whether ``after`` stays a token of its own behind ``token``."""
        if (token, after) not in self.fitting:
            both = [self.tokens[t] for t in (token, after) if t >= 0]
            self.fitting[token, after] = self._merged(b"".join(both)) == both
        return self.fitting[token, after]

    def _compile(self, state: int, byte: int) -> None:
        """Add the transition of one state and byte: next state times 256, plus the tokens it adds plus 128."""
        end, tokens, counts = self.states[state]
        end += bytes([byte])
        at = next(k for k in range(len(end)) if end[k:] in self.ids and self._fit(tokens[k], self.ids[end[k:]]))
        more = counts[at] + 1
        tokens, counts = (*tokens, self.ids[end[at:]]), (*counts, more)
        opens = [end[k:] in self.openings for k in range(len(end) + 1)]
        keep = opens.index(True)
        reached = (
            end[keep:],
            tuple(t if o else -1 for t, o in zip(tokens[keep:], opens[keep:])),
            tuple(c - more if o else 0 for c, o in zip(counts[keep:], opens[keep:])),
        )
        if reached not in self.numbers:
            self.numbers[reached] = len(self.states)
            self.states.append(reached)
            if len(self.states) > len(self.rows):
                self.rows = np.concatenate([self.rows, np.zeros_like(self.rows)])
        if not self.rows[state, byte >> 4]:
            if self.used_rows == len(self.moves):
                self.moves = np.concatenate([self.moves, np.full_like(self.moves, -1)])
            self.rows[state, byte >> 4] = self.used_rows
            self.used_rows += 1
        self.moves[self.rows[state, byte >> 4], byte & 15] = self.numbers[reached] * 256 + more + 128

    def _advance(self, state: np.ndarray, byte: np.ndarray) -> np.ndarray:
        """The compiled transitions of many states and bytes."""
        moved = self.moves[self.rows[state, byte >> 4], byte & 15]
        if (moved < 0).any():
            if len(self.states) > MOST_STATES:  # forget all but those in use
                used, state[:] = np.unique(state, return_inverse=True)
                self._restart([(b"", (-1,), (0,)), *(self.states[s] for s in used.tolist() if s)])
                state += used[0] != 0
                moved = self.moves[self.rows[state, byte >> 4], byte & 15]
            for key in np.unique((state * 256 + byte)[moved < 0]).tolist():
                self._compile(*divmod(key, 256))
            moved = self.moves[self.rows[state, byte >> 4], byte & 15]
        return moved

    def _piece_counts(self, data: np.ndarray, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        order = np.argsort(-size, kind="stable")
        begin, longest = begin[order], -size[order]
        state, total = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
        for k in range(-int(longest[0]) if len(order) else 0):
            still = int(np.searchsorted(longest, -k, "left"))
            moved = self._advance(state[:still], data[begin[:still] + k])
            total[:still] += (moved & 255) - 128
            state[:still] = moved >> 8
        out = np.empty_like(total)
        out[order] = total
        return out

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Tokens of each text, given all texts' bytes back to back and the offsets between them."""
        if not len(data):
            return np.zeros(len(offsets) - 1, np.int64)
        whole = data.tobytes()
        places = np.flatnonzero((data & 0xC0) != 0x80)
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        special = []
        for match in self.added.finditer(whole) if self.added else ():
            if np.searchsorted(offsets, match.start(), "right") == np.searchsorted(offsets, match.end(), "left"):
                special.append(match.span())
                first[list(match.span())] = True
        chars = np.frombuffer(whole.decode().encode("utf-32-le"), np.uint32)
        begin = places[self.pieces(chars, first[places])]
        size = np.diff(begin, append=len(data))
        one = np.zeros(len(data) + 1, np.int8)  # added tokens count as one, whatever pieces they hold
        for a, b in special:
            one[a] += 1
            one[b] -= 1
        plain = np.cumsum(one)[begin] == 0 if special else np.ones(len(begin), bool)
        counts = np.zeros(len(begin), np.int64)
        counts[plain] = self._piece_counts(data, begin[plain], size[plain])
        sums = np.append(0, np.cumsum(counts))[np.searchsorted(begin, offsets)]
        return np.diff(sums) + np.diff(np.searchsorted([a for a, _ in special], offsets))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def count_tokens(text: Column, path: str, most: int = 1 << 20) -> Column:
    """Number of tokens of whole texts; null and empty texts have none.

    ``path`` must exist on every executor. About ``most`` bytes of text are
    read at a time, or one text that is longer.
    """

    @F.arrow_udf("long")
    def counts(texts: pa.Array) -> pa.Array:
        run, found = _counter(path), []
        data, offsets = text_bytes(texts)
        begin = 0
        while begin < len(texts):
            end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, "right")) - 1)
            found.append(run(data[offsets[begin] : offsets[end]], offsets[begin : end + 1] - offsets[begin]))
            begin = end
        return pa.array(np.concatenate(found) if found else np.zeros(0, np.int64))

    return counts(F.make_valid_utf8(text))


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a model's ``limit`` of tokens.

    Added tokens such as an end-of-text mark count as one where a text holds
    them. Documents without text have no bytes and no tokens; repeated rows
    and rows without an id are counted like any other.
    """
    docs = table(spark, folder, "documents").select("doc_id", "text")
    counted = docs.withColumn("n_tokens", count_tokens(F.col("text"), tokenizer_file(path)))
    return counted.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
    )
