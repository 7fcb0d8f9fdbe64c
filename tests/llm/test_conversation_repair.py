import hashlib
import random
import re
from functools import lru_cache

from pyspark.sql import functions as F

from soundtrail.llm.conversation_repair import repair_conversations, repair_digests

SCHEMA = "conv_id long, turn long, role string, text string"
WANTED = {"": "user", "s": "user", "u": "assistant", "a": "user"}


def faults(rows):
    seen, found = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\x0b\x0c\r")
        found.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return found


def cheapest(rows, found):
    """Cost, letters and turns of the best repair, by trying every edit."""

    @lru_cache(None)
    def best(i, state, inserts):
        options = [(0, "", ())] if i == len(rows) and state in ("", "a") else []
        wanted = WANTED[state]

        def add(cost, letter, turn, then):
            if then:
                options.append((cost + then[0], letter + then[1], ((turn,) if turn else ()) + then[2]))

        if inserts < 3:
            add(5, "I", f"{wanted}:", best(i, wanted[0], inserts + 1))
        if i < len(rows):
            _, role, text = rows[i]
            add(2, "D", None, best(i + 1, state, 0))
            if found[i] not in ("blank", "duplicate"):
                more = 5 * (found[i] == "truncated")
                if role[:1] == wanted[0] or (role[:1] == "s" and not state):
                    add(more, "K", f"{role}:{text}", best(i + 1, role[0], 0))
                add(1 + more, "R", f"{wanted}:{text}", best(i + 1, wanted[0], 0))
        return min(options, default=None)

    return best(0, "", 0)


def expected(rows):
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    found = faults(rows)
    cost, letters, turns = cheapest(rows, found)
    numbers = {t for t, _, _ in rows if t is not None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [found.count(f) for f in ("blank", "duplicate", "truncated")]
    return (gaps, *counts, illegal, cost, letters, hashlib.sha256("\n".join(turns).encode()).hexdigest())


def made_up(conversations):
    """Conversations made up for the test, with odd roles, repeats, gaps and nulls."""
    r, rows = random.Random(3), []
    roles = ["user", "assistant"] * 4 + ["system", "tool", "", None]
    for conv in range(conversations):
        for turn in range(r.randrange(1, 12)):
            text = r.choice(["Yes.", "No", "Why?", " ", None, f"{turn} é!", f"{turn} and", "Fine.\n"])
            rows += [(conv, r.choice([turn, turn, turn + 1, None]), r.choice(roles), text)] * r.choice([1, 1, 1, 1, 2])
    return rows


def test_repairs_equal_trying_every_edit(spark):
    rows = made_up(300)
    rows += [(None, 0, "user", "Hi."), (None, 1, "assistant", "Hi.")]
    got = {r.conv_id: tuple(r)[1:] for r in repair_digests(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()}
    want = {c: expected([r[1:] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got == want
    assert all(re.fullmatch("[DIKR]*", v[6]) for v in got.values())


def test_repaired_turns_of_a_long_conversation(spark):
    """One conversation over many Arrow batches, made up of turns whose roles are missing."""
    rows = [(7, t, "tool" if t % 5 == 0 else "ua"[t % 2] + "x", f"{t}.") for t in range(25_001)]
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).withColumn("step", F.lit("clash")))
    found = edits.where("role is not null").orderBy("step").collect()
    assert [r.role[0] for r in found] == ["u", "a"] * (len(found) // 2)
    assert edits.where("edit = 'D'").count() == 1 and len(found) == 25_000


def test_no_conversations(spark):
    assert repair_digests(spark.createDataFrame([], SCHEMA)).count() == 0
