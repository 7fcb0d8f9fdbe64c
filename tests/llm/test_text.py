"""Filters, mixing, tokens and chat formatting on small made-up rows."""

import os
import random
from collections import Counter

import pytest
from tokenizers import Tokenizer

from soundtrail.llm import chat, mixing, quality, tokens, toxicity
from tests.llm import brute

ODD = [None, "", "  ", "a", "a b c a b c", "x\nx\n\nx", "# * é b <|>", "!" * 50, "la la la la " * 60, "퟿ \U0001f600 z"]


def test_quality_figures_match_plain_counts(spark):
    rnd = random.Random(2)
    texts = ODD + [" ".join(rnd.choice(["a", "b", "c", "the", "\n", "$"]) for _ in range(rnd.randint(1, 90))) for _ in range(60)]
    rows = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id int, text string, n_words int")
    for r in quality.quality_verdicts(rows).collect():
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute.quality(texts[r.doc_id])
        assert not (r.kept and r.base_failed)
    kept = quality.keep_good_documents(spark, rows, "")
    assert kept.columns == rows.columns


def test_mix_meets_targets_and_repeats_itself(spark):
    rnd = random.Random(4)
    rows = [(i, " w" * rnd.randint(0, 40), rnd.choice(["a", "b", "c", None])) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first = mixing.mix_sources(docs).collect()
    assert sorted(first) == sorted(mixing.mix_sources(docs.repartition(5)).collect())
    source = {i: s for i, _, s in rows}
    taken, target, size = {}, {}, {}
    for r in first:
        assert 0 <= r.taken <= 3 * r.size
        s = source[r.doc_id]
        taken[s], target[s], size[s] = taken.get(s, 0) + r.taken, r.target, r.source_size
    assert all(abs(taken[s] - target[s]) <= 40 for s in taken)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["a"] == pytest.approx(target["b"] * 5 / 2) or target["a"] == pytest.approx(3 * size["a"])
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_each_row_of_the_mix_has_its_own_count(spark):
    # Ids are missing or shared within and across sources.
    rows = [(i % 5 or None, f"{i // 2 * 2} w w", "abc"[i % 3]) for i in range(300)] + [(1, "same w w", "a")] * 20
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = Counter(tuple(r) for r in mixing.take_mix(spark, docs, "").collect())
    there = Counter(rows)
    assert all(n <= 3 * there[row] for row, n in taken.items())
    assert any(row[0] is None for row in taken)
    targets = {r.source: r.target for r in mixing.source_targets(docs.selectExpr("source", "3L as size")).collect()}
    assert all(abs(3 * sum(n for row, n in taken.items() if row[2] == s) - t) <= 3 for s, t in targets.items())


def test_targets_stop_at_the_cap(spark):
    sizes = spark.createDataFrame([(1, "a", 10), (2, "b", 500), (3, "c", 490), (4, None, 0)], "doc_id long, source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got["a"] == 30 and got[None] == 0
    assert got["b"] == pytest.approx(970 * 2 / 3) and got["c"] == pytest.approx(970 / 3)


def test_tokens_equal_the_library_on_whole_texts(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rnd = random.Random(6)
    bits = [" ", "  ", "\n", "\t", " ", "　", "\r\n", "the", "don't", "'s", "123", "é", "漢字", "!?", "<|endoftext|>", "\x1c", "\x85", "A", "_", "\U0001f600"]
    texts = ["".join(rnd.choice(bits) for _ in range(rnd.randint(0, 30))) for _ in range(800)] + [None, "", "x" * 5000]
    rows = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, decoded int")
    plain = Tokenizer.from_file(path)
    for r in tokens.tokenize(rows).collect():
        want = plain.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.token_ids == want and r.decoded == plain.decode(want, skip_special_tokens=False)


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    bits = ["<|im_end|>", "<|im_start|>", "\n", "<|", "<\\|", "<\\\\|", "\\", "a", "<n|", "|>", "assistant", "<", "|im_end|>"]
    rnd = random.Random(8)
    text = lambda: rnd.choice([None, "", "".join(rnd.choice(bits) for _ in range(rnd.randint(1, 9)))])
    rows = [(c, t, rnd.choice(["user", "assistant", text()]), text()) for c in range(150) for t in range(rnd.randint(1, 5))]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in chat.format_chats(chats).collect():
        assert [tuple(t) for t in r.read] == [(a or "", b or "") for c, _, a, b in rows if c == r.conv_id]
    assert chat.format_chats(chats.limit(0)).count() == 0


def test_folding_undoes_disguises():
    # Made-up disguises: digits, symbols and a Cyrillic letter for Latin ones.
    assert toxicity.fold("You 1d10t! Sсum, l0ser @ 1984") == " you idiot scum loser 1984 "
    assert toxicity.fold("") == "  "


def test_exceptions_are_harmless():
    lexicon = toxicity.Lexicon({" clown": 3.0}, [" clown fish "])
    found = lexicon.automaton()
    assert toxicity.evidence("a clown fish", found)[0] == 0 < toxicity.evidence("what a clown", found)[0]
    assert toxicity.evidence(None, found) == (0.0, 0.0)


def test_harmless_phrases_are_learned(spark):
    # Texts made up for this test.
    rows = [(f"what a clown {i}", 1) for i in range(60)] + [(f"the clown fish of reef {i}", 0) for i in range(10)]
    rows += [(f"a quiet day {i}", 0) for i in range(90)] + [(None, 0), ("", 1)]
    lexicon = toxicity.learn_lexicon(spark.createDataFrame(rows, "text string, toxic int"))
    assert " clown " in lexicon.entries and " clown fish " in lexicon.exceptions and " a clown " not in lexicon.exceptions
    docs = spark.createDataFrame([("my clown fish",), ("you clown",), (None,)], "text string")
    assert [r.predicted for r in toxicity.score_toxicity(docs, lexicon).collect()] == [0, 1, 0]


def test_scores_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert sum(r.toxic == r.predicted for r in rows) >= 0.95 * len(rows)
    assert sum(r.toxic == r.predicted for r in rows if r.toxic) >= 0.8 * sum(r.toxic for r in rows)
