"""Licences of files: from their own text, else from the nearest folder above that has a licence file.

Texts are compared by the cosine of sparse TF-IDF vectors: every line with short
notices, and every paragraph and the whole text with standard headers and full
licence texts. A word's weight falls with the share of all lines that hold it;
words in no template weigh as much as the rarest. Of the matches at or above
`LEAST_COSINE`, the one that shares the most weight decides, so a full licence
text outweighs a short notice in it. An SPDX tag names its licence outright and
comes first. A licence file's match also holds for its folder, and files without
a match inherit from their nearest ancestor folder that has one. Folders are
resolved once each, so a folder with very many files costs one row, and the
files then take their folder's answer.

Defined results: a null text has no notice; a null path has no folder and
inherits nothing; of several matches in one file, or licence files in one
folder, the heaviest counts, ties by cosine and name; of several SPDX tags in
one file the first counts, as written; repeated rows each get a result.
"""

from __future__ import annotations

import json
import math
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_COSINE = 0.6
LICENCE_FILE = r"(?i)(^|/)(licen[sc]e|copying)([.-][^/]*)?$"
SPDX_TAG = r"SPDX-License-Identifier:[ \t]*(\(*ID\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*ID\)*)*)".replace("ID", r"[A-Za-z0-9]+(?:[-.:][A-Za-z0-9]+)*\+?")
# Every header and licence text has one of these; texts without any are only searched for short notices.
LEGAL_WORDS = ("licen", "permission", "permitted")
# Lines without letters or digits part paragraphs, also inside comments.
BETWEEN_PARAGRAPHS = r"\n[^\p{L}\p{N}]*\n"
# A comment line right before a line of code.
END_OF_COMMENT = r"(?m)^([ \t]*(?:#|//|--|;|%)[^\n]*\n)(?=[ \t]*[\p{L}\p{N}_@<{(])"

CC_TERMS = {"": "", "-NC": "NonCommercial", "-SA": "ShareAlike", "-ND": "NoDerivatives", "-NC-SA": "NonCommercial ShareAlike", "-NC-ND": "NonCommercial NoDerivatives"}
# One-line notices as authors put them at the head of a file, by SPDX identifier.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": ["Released under the MIT License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license"],
    "GPL-2.0-only": ["This work is licensed under the GNU General Public License, version 2"],
    "GPL-3.0-only": ["This work is licensed under the GNU General Public License, version 3"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0"],
    **{f"CC-BY{x}-4.0": [f"Licensed under CC BY{x} 4.0", f"This work is licensed under a Creative Commons Attribution {terms} 4.0 International License"]
       for x, terms in CC_TERMS.items()},
    "LicenseRef-Proprietary": ["All rights reserved"],
}
GNU_HEADER = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public License "
              "as published by the Free Software Foundation, {}")
# The paragraph that names the licence in standard headers of several lines.
HEADERS = {
    "Apache-2.0": ['Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
                   "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    **{f"{name}-{which}": [GNU_HEADER.format(kind, words)]
       for name, kind, n in (("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.1", "Lesser General", "2.1"),
                             ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"))
       for which, words in (("only", f"version {n} of the License."), ("or-later", f"either version {n} of the License, or (at your option) any later version."))},
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
            '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
            "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
            "subject to the following conditions:"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
            "the above copyright notice and this permission notice appear in all copies."],
    "BSD-2-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "BSD-3-Clause": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                     "from this software without specific prior written permission."],
    **{f"CC-BY{x}-4.0": ["By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
                         f'Creative Commons Attribution {terms} 4.0 International Public License ("Public License").'] for x, terms in CC_TERMS.items()},
}
# What the Affero licence adds to the text of the GPL.
AFFERO_SECTION = """Remote Network Interaction. Notwithstanding any other provision of this License, if you modify the Program, your modified version
must prominently offer all users interacting with it remotely through a computer network (if your version supports such interaction) an opportunity to
receive the Corresponding Source of your version by providing access to the Corresponding Source from a network server at no charge, through some
standard or customary means of facilitating copying of software."""


def license_texts() -> dict[str, list[str]]:
    """Full licence texts by SPDX identifier."""
    texts = {file.stem: [file.read_text(encoding="utf-8")] for file in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))}
    return texts | {"AGPL-3.0-only": [texts["GPL-3.0-only"][0] + AFFERO_SECTION]}


def words_of(text: Column) -> Column:
    """Distinct lower-case words of a text column; a number keeps its inner dots."""
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+(?:\.\p{N}+)*)"), 1))


def telling_words(square: dict[str, float], least_cosine: float) -> list[str]:
    """Words of a notice, by squared weight, of which every line at `least_cosine` to it must hold at least one.

    The cosine is at most the root of the shared part of the notice's squared
    length, so the most common words below that part can't match on their own.
    """
    common, words = 0.0, sorted(square, key=lambda w: (square[w], w))
    for i, word in enumerate(words):
        common += square[word]
        if common >= least_cosine**2 * sum(square.values()):
            return words[i:]
    return words


def fewest_shared(square: dict[str, float], least_cosine: float) -> int:
    """How many words of a template, by squared weight, a text at `least_cosine` to it must hold at least."""
    shared, least = 0.0, least_cosine**2 * sum(square.values())
    for n, weight in enumerate(sorted(square.values(), reverse=True), 1):
        shared += weight
        if shared >= least:
            return n
    return len(square)


def best_matches(texts: DataFrame, templates: list[tuple[str, list[str]]], square: dict[str, float], rarest: float, least_cosine: float) -> DataFrame:
    """`file_id`, `path` and `match` (weight, cosine, license) for the rows of `texts` (`file_id`, `path`, `words`) that match a template."""
    holders: dict[str, list[int]] = {}
    for i, (_, words) in enumerate(templates, 1):
        for word in words:
            holders.setdefault(word, [0]).append(i)
    # Number 0 holds every word, so its sum is the squared length of the text.
    table = json.dumps([{"term": w, "weight": square[w], "templates": held} for w, held in holders.items()])
    terms = texts.sparkSession.range(1).select(F.inline(F.from_json(F.lit(table), "array<struct<term string, weight double, templates array<int>>>")))
    words = texts.withColumn("part", F.monotonically_increasing_id()).select("file_id", "path", "part", F.explode("words").alias("word"))
    words = words.join(F.broadcast(terms), F.col("word") == F.col("term"), "left").select(
        "file_id", "path", "part", F.coalesce("weight", F.lit(rarest)).alias("weight"), F.explode(F.coalesce("templates", F.array(F.lit(0)))).alias("template"))
    sums = words.groupBy("file_id", "path", "part", "template").agg(F.round(F.sum("weight"), 6).alias("weight"))
    sums = sums.groupBy("file_id", "path", "part").agg(F.max(F.when(F.col("template") == 0, F.col("weight"))).alias("length"),
                                                       F.collect_list(F.struct("template", "weight")).alias("sums"))  # one entry a template
    names = F.array(F.lit(None).cast("string"), *(F.lit(name) for name, _ in templates))
    lengths = F.array(F.lit(None).cast("double"), *(F.lit(sum(square[w] for w in words)) for _, words in templates))
    found = sums.select("file_id", "path", "length", F.inline("sums")).where("template > 0")
    found = found.withColumn("cosine", F.col("weight") / F.sqrt(F.col("length") * F.get(lengths, F.col("template"))))
    return found.where(F.col("cosine") >= least_cosine).select(
        "file_id", "path", F.struct("weight", "cosine", F.get(names, F.col("template")).alias("license")).alias("match"))


def scan_licenses(files: DataFrame, notices: dict[str, str | list[str]] = NOTICES, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """`file_id`, `path`, `license` and `origin` (`notice`, `folder` or null) for every row of `files` (`file_id`, `path`, `text`).

    notices: one-line notices by licence, used beside the standard headers and full texts.
    """
    spark = files.sparkSession
    named = lambda templates: [(name, text) for name, texts in templates.items() for text in ([texts] if isinstance(texts, str) else texts)]
    short, long = named(notices), named(HEADERS) + named(license_texts())
    read = spark.range(1).select(F.explode(F.transform(F.from_json(F.lit(json.dumps([text for _, text in short + long])), "array<string>"), words_of))).collect()
    templates = [(name, words) for (name, _), (words,) in zip(short + long, read)]
    one_liners, passages = templates[: len(short)], templates[len(short) :]
    terms = sorted({w for _, words in templates for w in words})

    lines = files.select("file_id", "path", F.explode(F.transform(F.split("text", "\n"), words_of)).alias("words"))
    # The empty word stands for the line itself.
    held = lines.select(F.explode(F.concat("words", F.array(F.lit("")))).alias("word")).where(F.col("word").isin(["", *terms]))
    found = dict(map(tuple, held.groupBy("word").count().collect()))  # one row a term
    count = found.get("", 0)
    rarest = (1 + math.log(1 + count)) ** 2
    square = {t: (1 + math.log((1 + count) / (1 + found.get(t, 0)))) ** 2 for t in terms}

    telling = sorted({w for _, words in one_liners for w in telling_words({w: square[w] for w in words}, least_cosine)})
    likely = lines.where(F.arrays_overlap("words", F.array(*map(F.lit, telling))))
    in_lines = best_matches(likely, one_liners, square, rarest, least_cosine)

    legal = files.where(reduce(or_, (F.contains(F.lower("text"), F.lit(w)) for w in LEGAL_WORDS)))
    parts = F.split(F.regexp_replace("text", END_OF_COMMENT, "$1\n"), BETWEEN_PARAGRAPHS)
    parts = legal.select("file_id", "path", F.explode(F.transform(F.array_distinct(F.concat(parts, F.array("text"))), words_of)).alias("words"))
    fewest = min(fewest_shared({w: square[w] for w in words}, least_cosine) for _, words in passages)
    in_parts = best_matches(parts.where(F.size("words") >= fewest), passages, square, rarest, least_cosine)

    tag = F.regexp_extract("text", SPDX_TAG, 1)
    tagged = files.where(F.contains("text", F.lit("SPDX-License-Identifier:")) & (tag != ""))
    tagged = tagged.select("file_id", "path", F.struct(F.lit(math.inf).alias("weight"), F.lit(1.0).alias("cosine"), tag.alias("license")).alias("match"))
    noticed = in_lines.union(in_parts).union(tagged).groupBy("file_id", "path").agg(F.max("match").alias("match"))

    folder = F.regexp_extract("path", r"^(.*/)?[^/]*$", 1)
    licensed = noticed.where(F.col("path").rlike(LICENCE_FILE)).groupBy(folder.alias("above")).agg(F.max("match").alias("folder_match"))
    folders = files.where("path is not null").select(folder.alias("folder")).distinct()
    depth = F.size(F.split("folder", "/"))
    above = F.transform(F.sequence(F.lit(1), depth), lambda n: F.concat_ws("/", F.slice(F.split("folder", "/"), F.lit(1), n - 1), F.lit("")))
    inherited = folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
    inherited = inherited.groupBy("folder").agg(F.max_by("folder_match", F.length("above")).alias("folder_match"))

    of_file = noticed.select(F.col("file_id").alias("noticed_id"), F.col("path").alias("noticed_path"), "match")
    result = files.select("file_id", "path", folder.alias("folder"))
    result = result.join(of_file, (F.col("file_id") == F.col("noticed_id")) & F.col("path").eqNullSafe(F.col("noticed_path")), "left").join(inherited, "folder", "left")
    origin = F.when(F.col("match").isNotNull(), "notice").when(F.col("folder_match").isNotNull(), "folder")
    return result.select("file_id", "path", F.coalesce("match.license", "folder_match.license").alias("license"), origin.alias("origin"))
