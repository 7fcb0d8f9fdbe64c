"""Plain single-process versions of the corpus operators, to compare results with."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def words(text):
    return re.findall(f"[^{SPACE}]+", text or "")


def quality(text):
    """(n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)"""
    own = words(text)
    lines = [x for x in (text or "").split("\n") if words(x)]
    triples = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
    count = Counter(triples)
    covered = {i + k for i, t in enumerate(triples) if count[t] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text or "")
    return len(own), sum(map(len, own)), symbols, len(lines) - len(set(lines)), len(covered)


def shingles(text):
    own = words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not own:
        return frozenset()
    return frozenset(tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4)))


def roots(nodes, links):
    """The smallest node that links lead to, for each node."""
    up = {n: n for n in nodes}

    def top(n):
        while up[n] != n:
            up[n] = up[up[n]]
            n = up[n]
        return n

    for a, b in links:
        a, b = top(a), top(b)
        up[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def near_duplicates(texts):
    """{id: (n_shingles, component)} for {id: text}, by comparing all texts that share a shingle."""
    sets = {i: shingles(t) for i, t in texts.items()}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    common = Counter()
    for own in holders.values():
        common.update((a, b) for k, a in enumerate(own) for b in own[k + 1 :])
    links = [(a, b) for (a, b), n in common.items() if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n)]
    top = roots(sets, links)
    return {i: (len(s), top[i]) for i, s in sets.items()}


def remove_repeats(texts, length=400):
    """[(n_bytes, n_removed, n_spans, sha256)] for a list of texts."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i + 1 : i + length + 1] = True
        kept = bytes(b for b, g in zip(d, gone[1:]) if not g)
        out.append((len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def vectors(rows, threshold=0.98):
    """{id: (n_links, component)} for rows (id, vector, label)."""
    good = {
        i: (label, np.array(v, float) / np.linalg.norm(np.array(v, float)))
        for i, v, label in rows
        if v and label is not None and None not in v and np.isfinite(v).all() and any(v)
    }
    links = []
    by = defaultdict(list)
    for i, (label, v) in good.items():
        by[label, len(v)].append(i)
    for own in by.values():
        m = np.array([good[i][1] for i in own])
        a, b = np.nonzero(np.triu(m @ m.T >= threshold, 1))
        links += [(own[x], own[y]) for x, y in zip(a, b)]
    n = Counter(x for link in links for x in link)
    top = roots([r[0] for r in rows], links)
    return {i: (n[i], top[i]) for i in top}


def dedup_lines(texts):
    """{id: text} without the later occurrences of repeated three-line windows."""
    lines = {i: [(k, x.strip(SPACE)) for k, x in enumerate(t.split("\n")) if x.strip(SPACE)] for i, t in texts.items() if t is not None}
    first, gone = {}, defaultdict(set)
    for i in sorted(lines):
        for k in range(len(lines[i]) - 2):
            window = tuple(x for _, x in lines[i][k : k + 3])
            where = first.setdefault(window, (i, k))
            if where[0] != i or k >= where[1] + 3:
                gone[i] |= {at for at, _ in lines[i][k : k + 3]}
    return {i: t if t is None else "\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone[i]) for i, t in texts.items()}
