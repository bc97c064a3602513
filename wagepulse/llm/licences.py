"""Licence notices in texts, found by the Dice coefficient of word pairs with known notices."""

from __future__ import annotations

import re
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Notices as they stand in files and at the end of texts, one paragraph each. Licences that are not listed give no match.
NOTICES = {
    "All rights reserved": ["All rights reserved."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance'
        " with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Released under the BSD License.",
        "Licensed under the BSD License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that"
        " the following conditions are met:",
    ],
    "BSD-2-Clause": ["Released under the BSD 2-Clause License.", "Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Released under the BSD 3-Clause License.", "Licensed under the BSD 3-Clause License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC0-1.0": [
        "Released under CC0 1.0.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to"
        " this work under CC0 1.0.",
    ],
    "CDDL-1.0": [
        "The contents of this file are subject to the terms of the Common Development and Distribution License (the"
        ' "License"). You may not use this file except in compliance with the License.',
    ],
    "EPL-1.0": [
        "made available under the terms of the Eclipse Public License v1.0",
        "made available under the terms of the Eclipse Public License, version 1.0",
    ],
    "EPL-2.0": [
        "made available under the terms of the Eclipse Public License v2.0",
        "made available under the terms of the Eclipse Public License, version 2.0",
    ],
    "GFDL-1.3": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free"
        " Documentation License, Version 1.3 or any later version published by the Free Software Foundation",
    ],
    "ISC": [
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby"
        " granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
        ' documentation files (the "Software"), to deal in the Software without restriction, including without'
        " limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the"
        " Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
        " conditions:",
        "Licensed under the MIT License.",
    ],
    "MPL-1.1": [
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not'
        " use this file except in compliance with the License.",
    ],
    "MPL-2.0": [
        "Licensed under the Mozilla Public License, version 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
    "Zlib": [
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to"
        " alter it and redistribute it freely, subject to the following restrictions:",
    ],
}
for _licence, _name, _version in [
    ("AGPL-3.0", "Affero General", "3"),
    ("GPL-2.0", "General", "2"),
    ("GPL-3.0", "General", "3"),
    ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"),
    ("LGPL-3.0", "Lesser General", "3"),
]:
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    NOTICES[_licence] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"Licensed under the GNU {_name} Public License v{_version}.",
        f"This program is free software: {_terms} as published by the Free Software Foundation, either version {_version}"
        " of the License, or (at your option) any later version.",
        f"This program is free software: {_terms} version {_version} as published by the Free Software Foundation.",
    ]
for _code, _name in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _reach in ("3.0", "Unported"), ("4.0", "International"):
        _old = _name.replace("NoDerivatives", "NoDerivs") if _version == "3.0" else _name
        NOTICES[f"CC-{_code}-{_version}"] = [
            f"Licensed under CC {_code} {_version}.",
            f"This work is licensed under a Creative Commons {_old} {_version} {_reach} License.",
        ]

#: Names that a run must hold if the notice does.
NAMES = frozenset("apache boost bsd cc0 eclipse gnu isc mit mozilla".split())
#: Words and word pairs that tell licences of one name apart: a run must hold those of the notice and no others.
VARIANTS = frozenset("affero lesser nc nd sa noncommercial commercial noderivatives noderivs derivatives sharealike alike".split()) | {"gnu library", "gnu free"}


def marks(notice: str) -> tuple[list[str], list[str]]:
    """What a run must hold to name the notice's licence and version, and what it must not hold."""
    pairs = word_pairs(notice)
    held = {word for pair in pairs for word in pair.split(" ")} | {*pairs}
    numbers = {word for word in held if re.fullmatch("v?[1-9][0-9]*", word)}
    return sorted(held & (NAMES | VARIANTS) | numbers), sorted(VARIANTS - held)


def word_pairs(notice: str) -> list[str]:
    """The distinct neighbouring word pairs of a normalised text, with its borders as words."""
    words = ["", *re.sub("[^a-z0-9]+", " ", notice.lower()).split(), ""]
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


#: Words of notices that most texts hold too.
COMMON = frozenset("a all and any are at by for from in is it may no not of on or that the this to under with work you your".split())


def telling_words(notice: str, fewest: int) -> list[str]:
    """Rare words of a notice, one of which stands in every text that shares ``fewest`` of its word pairs."""
    pairs = [pair.split(" ") for pair in word_pairs(notice)]
    words = sorted({word for pair in pairs for word in pair if word}, key=lambda w: (w in COMMON or w.isdigit(), -len(w), w))
    for n in range(1, len(words) + 1):
        if sum(bool({*words[:n]} & {*pair}) for pair in pairs) > len(pairs) - fewest:
            return words[:n]
    return words


def _words(text: Column) -> Column:
    """The words of a text, normalised as in ``word_pairs``."""
    return F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")


def find_licences(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, least: float = 0.8) -> DataFrame:
    """Licences named in each document: ``doc_id``, ``licence``, ``notices`` (how many) and ``dice`` (the best match).

    Takes ``doc_id`` and ``text``; other columns are ignored. A notice is a run
    of words that matches a known one from ``least`` upwards. It may share its
    line with other text and go on over line ends, but not over blank lines. Of
    runs that overlap, the best match counts; of equal matches, the first
    licence by name. Version numbers and the words in ``NAMES`` and ``VARIANTS``
    must agree, so a notice never counts for a neighbouring licence. Documents without a notice, null and empty texts give no
    row. Repeated rows add to the count.
    """
    known = []
    for licence, texts in notices.items():
        for text in texts:
            pairs = word_pairs(text)
            # A run that shares fewer pairs cannot reach the least coefficient, nor can a longer one.
            fewest = ceil(len(pairs) * least / (2 - least) - 1e-9)
            words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
            reach = ceil(len(words) * (2 - least) / least) + 1
            known += [(word, licence, pairs, words[0], words[-1], fewest, reach, *marks(text)) for word in telling_words(text, fewest)]
    telling, widest = sorted({row[0] for row in known}), max(row[6] for row in known)
    schema = "word string, licence string, notice array<string>, head string, tail string, fewest int, reach int, needed array<string>, barred array<string>"
    known = docs.sparkSession.createDataFrame(known, schema)

    text = F.col("text").cast("string")
    passages = docs.where(F.arrays_overlap(_words(text), F.array(*map(F.lit, telling)))).select(
        "doc_id", F.monotonically_increasing_id().alias("row"), F.posexplode(F.split(text, r"\n[ \t\r]*\n")).alias("passage_no", "passage")
    )
    words = F.col("words")

    def around(at: Column) -> Column:
        """The words near a telling word, and where both stand."""
        start = F.greatest(at - widest, F.lit(1))
        return F.struct(F.get(words, at - 1).alias("word"), start.alias("start"), (at - start + 1).alias("at"), F.slice(words, start, at - start + widest + 1).alias("near"))

    places = F.filter(F.sequence(F.lit(1), F.size(words)), lambda at: F.get(words, at - 1).isin(telling))
    places = passages.withColumn("words", _words(F.col("passage"))).select("doc_id", "row", "passage_no", F.inline(F.transform(places, around)))

    # Each notice looks only as far as it can reach.
    skipped = F.greatest(F.col("at") - F.col("reach") - 1, F.lit(0))
    near = F.slice("near", skipped + 1, F.col("at") - skipped + F.col("reach"))
    options = (
        places.join(F.broadcast(known), "word")
        .select("doc_id", "row", "passage_no", "licence", "notice", "head", "tail", "fewest", "needed", "barred", (F.col("start") + skipped).alias("start"), (F.col("at") - skipped).alias("at"), near.alias("near"))
        .withColumn("pairs", F.zip_with(F.slice("near", F.lit(1), F.size("near") - 1), F.slice("near", F.lit(2), F.size("near")), lambda a, b: F.concat(a, F.lit(" "), b)))
        .where(F.size(F.array_intersect("pairs", "notice")) + 2 >= F.col("fewest"))
        .withColumn("held", F.transform("pairs", lambda pair: F.array_contains("notice", pair)))
    )

    # The best run starts and ends with a word of the notice's own border, or where shared pairs start and end.
    def held(at: Column) -> Column:
        return F.coalesce(F.get("held", at - 1), F.lit(False))

    def word(at: Column | str) -> Column:
        return F.get("near", (F.col(at) if isinstance(at, str) else at) - 1)

    firsts = F.filter(F.sequence(F.lit(1), "at"), lambda i: (word(i) == F.col("head")) | (held(i) & ~held(i - 1)))
    lasts = F.filter(F.sequence("at", F.size("near")), lambda i: (word(i) == F.col("tail")) | (held(i - 1) & ~held(i)))
    inner = F.slice("pairs", F.col("first"), F.col("last") - F.col("first"))
    common = F.size(F.array_intersect(inner, "notice")) + (word("first") == F.col("head")).cast("int") + (word("last") == F.col("tail")).cast("int")
    matches = (
        options.withColumn("first", F.explode(firsts))
        .withColumn("last", F.explode(lasts))
        .withColumn("dice", 2 * common / (F.size(F.array_distinct(inner)) + 2 + F.size("notice")))
        .where(F.col("dice") >= least)
        .withColumn("run", F.concat(F.slice("near", F.col("first"), F.col("last") - F.col("first") + 1), inner))
        .where((F.size(F.array_except("needed", "run")) == 0) & ~F.arrays_overlap("barred", "run"))
        .select("doc_id", "row", "passage_no", "licence", "dice", (F.col("start") + F.col("first")).alias("begins"), (F.col("start") + F.col("last")).alias("ends"))
    )

    # Matches that overlap, directly or through others, form a cluster; in it the best are taken first.
    earlier = Window.partitionBy("row", "passage_no").orderBy("begins", "ends", "licence", "dice")
    apart = F.coalesce(F.col("begins") > F.max("ends").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(True))
    clusters = (
        matches.withColumn("apart", apart.cast("int"))
        .withColumn("cluster", F.sum("apart").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "passage_no", "cluster")
        .agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_set(F.struct((-F.col("dice")).alias("rank"), "licence", (F.col("ends") - F.col("begins")).alias("length"), "begins", "ends", "dice"))).alias("found"))
    )

    def take(taken: Column, match: Column) -> Column:
        overlaps = F.exists(taken, lambda other: (other["begins"] <= match["ends"]) & (match["begins"] <= other["ends"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(match)))

    best = clusters.select("doc_id", F.inline(F.aggregate("found", F.slice("found", 1, 0), take)))
    return best.groupBy("doc_id", "licence").agg(F.count("*").alias("notices"), F.max("dice").alias("dice"))
