"""Licence scan: wrapped and inline notices, whole texts, a plain comparison of every stretch."""

import random
import re

from soundtrail.llm import licences
from soundtrail.llm.licence_templates import BSD_CONDITIONS, BSD_DISCLAIMER, BSD_ENDORSEMENT, TEMPLATES


def scan(spark, texts, **options):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    return {r.doc_id: r for r in licences.licence_scan(rows, **options).collect()}


def pairs(words):
    return {tuple(words[i : i + 2]) for i in range(len(words) - 1)}


def plain_scan(text, template):
    """The highest Dice coefficient of any stretch of the template's length."""
    words, own = (re.findall(r"\w+", t.lower()) for t in (text, template))
    stretches = [pairs(words[i : i + len(own)]) for i in range(max(1, len(words) - len(own) + 1))]
    return max(2 * len(s & pairs(own)) / (len(s) + len(pairs(own))) for s in stretches)


def test_notices_and_texts(spark):
    # Documents made up for this test.
    cases = {
        "some text\nReleased under the MIT License.\nmore": ["MIT"],
        "licensed UNDER the apache license version 2.0": ["Apache-2.0"],
        "Copyright 2024 Acme. Licensed under the Apache License, Version 2.0; see LICENSE for more.": ["Apache-2.0"],
        "# Licensed under the Apache License,\n# Version 2.0 (the \"License\"); you may\n# not use this file except in\n# compliance with the License.": ["Apache-2.0"],
        "/* This program is free software; you can redistribute it\n * and/or modify it under the terms of the GNU General\n"
        " * Public License as published by the Free Software Foundation;\n * either version 2 of the License, or (at your option)\n"
        " * any later version. */ int main() {}": ["GPL-2.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Copyright Acme\n" + BSD_CONDITIONS + BSD_DISCLAIMER: ["BSD-2-Clause"],
        "Copyright Acme\n" + BSD_CONDITIONS + BSD_ENDORSEMENT + BSD_DISCLAIMER: ["BSD-3-Clause"],
        "Code: released under the MIT License. Texts: licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0", "MIT"],
        "the licence of my heart is under the general public": [],
        "": [], "x": [], " \n ": [], None: [],
    }
    got = scan(spark, list(cases))
    assert {text: got[i].licences for i, text in enumerate(cases)} == cases
    assert got[0].licence == "MIT" and got[0].dice == 1 and got[9].licence is None and got[9].dice is None


def test_same_as_comparing_every_stretch(spark):
    rnd = random.Random(3)
    texts, chosen = [], []
    some = rnd.sample(TEMPLATES, 8)
    for _ in range(80):
        name, text = rnd.choice(some)
        words = re.findall(r"\w+", text)
        for _ in range(rnd.randint(0, max(1, len(words) // 5))):
            words[rnd.randrange(len(words))] = "changed"
        filler = ["".join(rnd.choices("abcde", k=4)) for _ in range(rnd.randint(0, 60))]
        cut = rnd.randint(0, len(filler))
        texts.append(" ".join(filler[:cut] + words + filler[cut:]))
        chosen.append((name, text))
    for template in set(chosen):
        mine = [i for i, c in enumerate(chosen) if c == template]
        got = scan(spark, [texts[i] for i in mine], templates=[template])
        for row, i in enumerate(mine):
            best = plain_scan(texts[i], template[1])
            assert got[row].licences == ([template[0]] if best >= licences.THRESHOLD else []), texts[i]


def test_any_rows(spark):
    rows = [(None, "Released under the MIT License.", 1), (1, "MIT", 2), (1, "Licensed under CC BY 4.0. " * 3000, 2)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, licence int")
    assert sorted(r.licence or "" for r in licences.licence_scan(docs).collect()) == ["", "CC-BY-4.0", "MIT"]
    assert licences.licence_scan(docs.limit(0)).count() == 0
    assert licences.licence_scan(docs, templates=[]).where("size(licences) > 0").count() == 0
