"""Licence notices against a direct comparison with every notice. All texts are made up for the test."""

from wagepulse.llm.licences import NOTICES, find_licences, word_pairs

SCHEMA = "doc_id long, text string, licence string"


def expected(text):
    lines = (text or "").split("\n")
    found = {}
    for passage in lines + ([text] if len(lines) > 1 else []):
        pairs = set(word_pairs(passage))
        options = [
            (-2 * len(pairs & set(own)) / (len(pairs) + len(own)), licence)
            for licence, notices in NOTICES.items()
            for own in map(word_pairs, notices)
        ]
        dice, licence = min(options)
        if -dice >= 0.8:
            count, best = found.get(licence, (0, 0))
            found[licence] = (count + 1, max(best, -dice))
    return {(licence, *value) for licence, value in found.items()}


def test_matches_direct_comparison(spark):
    mit = NOTICES["MIT"][1]
    texts = [None, "", "\n", "some text", "text\nAll Rights Reserved\nALL RIGHTS RESERVED!", "x\nReleased under the MIT license",
             "Licensed under CC BY-NC 4.0.", "licensed under cc by 4.0", mit, mit.replace("any person", "anybody"),
             "\n".join(mit.split(" to ")), "This work is licensed under the GNU General Public License, version 2.",
             "Permission is hereby granted", "é " * 30000]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    got = {}
    for row in find_licences(spark.createDataFrame(rows, SCHEMA)).collect():
        got.setdefault(row["doc_id"], set()).add((row["licence"], row["notices"], row["dice"]))
    assert got == {i: expected(text) for i, text in enumerate(texts) if expected(text)}
    assert len(got) >= 8


def test_notices_inside_other_text(spark):
    mit, filler = NOTICES["MIT"][1], "and so it goes on " * 400
    texts = {
        "Copyright (c) 2020 Jane Doe. All rights reserved.": {("All rights reserved", 1)},
        "It was a long day. Released under the MIT License. Then we went home.": {("MIT", 1)},
        f"{filler}Licensed under CC BY 4.0. {filler}All rights reserved. {filler}All rights reserved. {filler}": {("CC-BY-4.0", 1), ("All rights reserved", 2)},
        f"{filler}{mit.replace('any person', 'anybody').replace(' to ', chr(10))} {filler}": {("MIT", 1)},
        f"{filler}the rights of all are reserved, under the terms of this software {filler}": set(),
    }
    found = find_licences(spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)).collect()
    for i, (text, licences) in enumerate(texts.items()):
        assert {(row["licence"], row["notices"]) for row in found if row["doc_id"] == i} == licences, text[:80]


def test_close_licences_are_told_apart(spark):
    gnu = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as"
           " published by the Free Software Foundation; either version {} of the License, or (at your option) any later version.")
    texts = {
        gnu.format("General", "2"): "GPL-2.0",
        gnu.format("General", "3"): "GPL-3.0",
        gnu.format("Affero General", "3"): "AGPL-3.0",
        gnu.format("Lesser General", "2.1").replace("program", "library"): "LGPL-2.1",
        gnu.format("General", "2").replace("program", "library"): "GPL-2.0",
        gnu.format("General", "1"): None,
        "Licensed under CC BY-NC-SA 4.0.": "CC-BY-NC-SA-4.0",
        "Licensed under CC BY-NC-SA 2.5.": None,
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy": "MPL-2.0",
        NOTICES["Apache-2.0"][1].replace("Apache", "Educational Community").replace("apache", "example"): None,
    }
    texts |= {text: licence for licence, notices in NOTICES.items() for text in notices}
    found = find_licences(spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], SCHEMA)).collect()
    assert {row["doc_id"]: row["licence"] for row in found} == {i: licence for i, licence in enumerate(texts.values()) if licence}
    assert len(found) == len(texts) - 3


def test_repeated_rows_add_to_the_count(spark):
    rows = [(1, "All rights reserved.", "x")] * 2
    assert [row["notices"] for row in find_licences(spark.createDataFrame(rows, SCHEMA)).collect()] == [2]


def test_empty_table(spark):
    assert find_licences(spark.createDataFrame([], SCHEMA)).count() == 0
