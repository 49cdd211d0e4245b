"""Licence of every file: its own notices, else that of the nearest directory above.

A file is cut into the passages that may hold a notice: comments, paragraphs and
lines, and the whole text of files named LICENSE, LICENCE or COPYING.  Each
passage is compared with full licence texts, standard headers, short notices and
the SPDX tag as sparse term vectors (TF-IDF, cosine).  The weights come from the
templates alone, so that a file's licence never depends on the files beside it.
Licence files also speak for their directory and those below it.  Everything is
DataFrame functions.
"""

from __future__ import annotations

import math
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelscope.session import store

# Short notices of common licences, as they stand in file headers and licence files.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "MIT License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-1.0-or-later", "GNU General Public License"),  # no version named: any may be chosen
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0"),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International Public License"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International Public License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
]
GNU_HEADER = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by"
    " the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
# Standard headers of source files.
HEADERS = [
    ("GPL-2.0", GNU_HEADER.format("General Public License", "2")),
    ("GPL-3.0", GNU_HEADER.format("General Public License", "3")),
    ("LGPL-2.1", GNU_HEADER.format("Lesser General Public License", "2.1")),
    ("LGPL-3.0", GNU_HEADER.format("Lesser General Public License", "3")),
    ("AGPL-3.0", GNU_HEADER.format("Affero General Public License", "3")),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in'
                   " compliance with the License. You may obtain a copy of the License at"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL"
                " was not distributed with this file, You can obtain one at"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file"),
]
# The tag that names a licence, and what it names.
TAG = "SPDX-License-Identifier:"
SPDX = TAG + r"[ \t]*([\w.+()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+()-]+)*)"
# Every template holds one of these words.
CLAUSE = r"(?i)licen[cs]e|redistribution|permission|CC BY"
NOTICE = r"(?i)licen[cs]e"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying)([.-].*)?$"
# Ends of block comments; runs of lines that are comments; lines without words.
DELIMITER = r"""/\*|\*/|<!--|-->|\"\"\"|'''"""
COMMENT_LINES = r"(?m)(?:^[ \t]*+(?:#|//|--|;|%)[^\n]*+\n?)++"
BLANK_LINE = r"\n[ \t]*+[#/*;%-]*+[ \t\r]*+(?=\n|\z)"
# Names and years of owners differ from file to file.
OWNER = r"(?mi)^[^\w\n]*+copyright\b[^\n]*+"
SIMILARITY = 0.7


def terms(text: Column) -> Column:
    """Lower-case words and version numbers, without lines that name an owner and without what an SPDX tag names."""
    wording = F.regexp_replace(F.regexp_replace(text, OWNER, ""), SPDX, TAG)
    return F.filter(F.split(F.lower(wording), r"[^a-z0-9.]+|\.(?=\s|$)"), lambda x: x != "")


def passages(path: Column, text: Column) -> Column:
    """The parts of a file that may hold a notice, each once."""
    whole = F.when(F.element_at(F.split(path, "/"), -1).rlike(LICENCE_FILE), F.array(text)).otherwise(F.array().cast("array<string>"))
    parts = F.concat(whole, F.split(text, DELIMITER), F.regexp_extract_all(text, F.lit(COMMENT_LINES), F.lit(0)),
                     F.split(text, BLANK_LINE), F.split(text, "\n"))
    return F.array_distinct(F.filter(parts, lambda x: x.rlike(CLAUSE)))


def templates() -> list[tuple[str, str]]:
    """(licence, text) of the stored licence texts, standard headers and short notices; the SPDX tag has no licence of its own."""
    stored = resources.files(__package__) / "licence_texts"
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in stored.iterdir() if f.name.endswith(".txt")]
    # The Affero licence is version 3 of the general one under its own name, but for one section.
    general = " ".join(dict(texts)["GPL-3.0"].split())
    for name in ("General Public License", "GENERAL PUBLIC LICENSE"):
        general = general.replace(f"GNU {name}", f"GNU Affero {name}")
    return [("", TAG), *sorted([*texts, *HEADERS, *TEMPLATES, ("AGPL-3.0", general)])]


def template_vectors(spark: SparkSession, texts: list[tuple[str, str]]) -> DataFrame:
    """(term, weight, t0, t1, ...): how rare each term is among the templates, and its part in the unit vector of each."""
    rows = spark.createDataFrame([(k, text) for k, (_, text) in enumerate(texts)], "template int, text string")
    counts = rows.select("template", F.explode(terms(F.col("text"))).alias("term")).groupBy("template", "term").count()
    weights = counts.groupBy("term").agg((1 + F.ln((1 + len(texts)) / (1 + F.count("*")))).alias("weight"))
    parts = counts.join(weights, "term").select("template", "term", "weight", (damped(F.col("count")) * F.col("weight")).alias("y"))
    lengths = parts.groupBy("template").agg(F.sqrt(F.sum(F.col("y") ** 2)).alias("length"))
    unit = parts.join(lengths, "template")
    columns = [F.sum(F.when(F.col("template") == k, F.col("y") / F.col("length"))).alias(f"t{k}") for k in range(len(texts))]
    return unit.groupBy("term", "weight").agg(*columns)


def damped(count: Column) -> Column:
    """The tenth repeat of a word says less than the first."""
    return 1 + F.ln(count)


def own_licences(files: DataFrame) -> DataFrame:
    """(path, licence, similarity) of the (path, text) files with a passage close enough to a template.

    What an SPDX tag names counts first, then the longest passage, then the closest, then the first name.
    """
    texts = templates()
    vectors = template_vectors(files.sparkSession, texts)
    found = files.where(F.col("text").rlike(CLAUSE)).select("path", F.explode(passages(F.col("path"), F.col("text"))).alias("passage")).distinct()
    key = ["path", "id", "named"]
    # First each passage by itself: next to explode, its hash would be taken once a word.
    split = found.select("path", F.xxhash64("passage").alias("id"), F.regexp_extract("passage", SPDX, 1).alias("named"),
                         terms(F.col("passage")).alias("terms"))
    words = split.select(*key, F.explode("terms").alias("term")).groupBy(*key, "term").count()
    # A word that no template holds weighs as much as the rarest could.
    x = damped(F.col("count")) * F.coalesce("weight", F.lit(1 + math.log(1 + len(texts))))
    parts = words.join(F.broadcast(vectors), "term", "left").withColumn("x", x)
    products = parts.groupBy(*key).agg(F.sum("count").alias("words"), F.sqrt(F.sum(F.col("x") ** 2)).alias("length"),
                                       *(F.sum(F.col("x") * F.col(f"t{k}")).alias(f"t{k}") for k in range(len(texts))))
    cosines = F.array(*(F.struct((F.coalesce(f"t{k}", F.lit(0.0)) / F.col("length")).alias("similarity"), F.lit(-k).alias("k"))
                        for k in range(len(texts))))
    names = F.array(*(F.lit(name) for name, _ in texts))
    near = products.select("path", "named", "words", F.array_max(cosines).alias("best")).where(F.col("best.similarity") >= SIMILARITY)
    tagged = F.col("best.k") == 0
    licence = F.when(tagged, F.col("named")).otherwise(F.element_at(names, 1 - F.col("best.k")))
    order = F.struct((~tagged).alias("t"), (-F.col("words")).alias("w"), (-F.col("best.similarity")).alias("s"), licence.alias("licence"))
    best = near.where(licence != "").groupBy("path").agg(F.min(order).alias("best"))
    return best.select("path", "best.licence", (-F.col("best.s")).alias("similarity"))


def licences(table: DataFrame, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """(path, licence, similarity, inherited_from) of every distinct path.

    inherited_from is the directory whose licence file decides, null where the
    file's own notice does; licence is null where neither exists.  A licence file
    of unknown terms leaves its directory without a licence, whatever stands
    above.  Of several licence files in a directory the closest match counts,
    then the first name.
    Rows with a null path are left out; texts of a repeated path count together.
    """
    files = table.select(F.col(f"`{path_col}`").alias("path"), F.col(f"`{text_col}`").cast("string").alias("text")).where("path is not null")
    own = store(own_licences(files), "licences")
    parts = F.split("path", "/")
    folder = F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/")
    terms_of = F.when(F.col("licence").isNotNull(), F.struct((-F.col("similarity")).alias("s"), "licence"))
    speaking = files.where(F.element_at(parts, -1).rlike(LICENCE_FILE)).select("path").distinct().join(own, "path", "left").groupBy(
        folder.alias("above")).agg(F.min(terms_of)["licence"].alias("granted"))
    paths = files.select("path", folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))
    folders = paths.select("folder").distinct().select("folder", F.explode(F.array_distinct(above)).alias("above"))
    # The nearest directory above has the longest path.
    order = Window.partitionBy("folder").orderBy(F.length("above").desc())
    nearest = folders.join(speaking, "above").withColumn("n", F.row_number().over(order)).where("n = 1").drop("n")
    joined = paths.join(own, "path", "left").join(nearest, "folder", "left")
    return joined.select("path", F.coalesce("licence", "granted").alias("licence"), "similarity", F.when(F.col("licence").isNull(), F.col("above")).alias("inherited_from"))
