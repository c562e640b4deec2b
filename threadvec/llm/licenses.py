"""Which license covers each file: from its own notice, or from the nearest folder that has one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from threadvec.llm.tables import written

# Usual notices of common licenses, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 license, CC BY 4.0",
    "CC-BY-NC-4.0": "Licensed under Creative Commons CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under Creative Commons CC BY-SA 4.0",
    "CC0-1.0": "Dedicated to the public domain under CC0 1.0 Universal",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, version 2.0",
    "proprietary": "Copyright. All rights reserved",
}
_GNU_HEADER = ("This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} "
               "as published by the Free Software Foundation; either version {version} of the License, or (at your option) any later version.")
# Standard file headers, and the headings and grants by which the full license texts are known.
PASSAGES = {
    "AGPL-3.0": ["GNU Affero General Public License Version 3, 19 November 2007",
                 "This work is licensed under the GNU Affero General Public License, version 3",
                 _GNU_HEADER.format(work="program", name="Affero General Public License", version="3")],
    "Apache-2.0": [
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with '
        "the License. You may obtain a copy of the License at",
        "Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE file "
        "distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You "
        'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:"],
    "CC0-1.0": ["Creative Commons Legal Code CC0 1.0 Universal", "CC0 1.0 Universal"],
    "EPL-1.0": ["Eclipse Public License - v 1.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
                "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "EPL-2.0": ["Eclipse Public License - v 2.0",
                "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
                "which is available at https://www.eclipse.org/legal/epl-2.0/"],
    "GPL-1.0": ["GNU General Public License Version 1, February 1989",
                _GNU_HEADER.format(work="program", name="General Public License", version="1")],
    "GPL-2.0": ["GNU General Public License Version 2, June 1991",
                _GNU_HEADER.format(work="program", name="General Public License", version="2")],
    "GPL-3.0": ["GNU General Public License Version 3, 29 June 2007",
                _GNU_HEADER.format(work="program", name="General Public License", version="3")],
    "ISC": ["ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."],
    "LGPL-2.0": ["GNU Library General Public License Version 2, June 1991",
                 _GNU_HEADER.format(work="library", name="Library General Public License", version="2")],
    "LGPL-2.1": ["GNU Lesser General Public License Version 2.1, February 1999",
                 _GNU_HEADER.format(work="library", name="Lesser General Public License", version="2.1")],
    "LGPL-3.0": ["GNU Lesser General Public License Version 3, 29 June 2007",
                 _GNU_HEADER.format(work="library", name="Lesser General Public License", version="3")],
    "MIT": [
        "The MIT License (MIT)",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation the '
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "MPL-1.1": ["Mozilla Public License Version 1.1"],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
}
_CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "SA": "ShareAlike", "ND": "NoDerivatives"}
for _parts in ("BY", "BY-NC", "BY-SA", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    _name = "-".join(_CREATIVE_COMMONS[part] for part in _parts.split("-"))
    PASSAGES[f"CC-{_parts}-4.0"] = [
        f"This work is licensed under a Creative Commons {_name} 4.0 International License.",
        f"Creative Commons {_name} 4.0 International Public License", f"Licensed under Creative Commons CC {_parts} 4.0"]
# Clauses that decide between licenses with the same grant; a later one outweighs an earlier one.
CLAUSES = {
    "BSD-2-Clause": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                    "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "BSD-3-Clause": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                    "products derived from this software without specific prior written permission.",
}
CUES = r"(?i)licen[cs]e|copyright|public domain|redistribution|rights reserved|spdx|creative commons|\bcc0\b|endorse or promote"
LICENSE_FILE = r"(?i)^(?:licen[cs]e|copying|notice)(?:\.[a-z]+)?$"
SENTENCE_END = r"\n|(?<=[.!?;])[ \t]+"
# What stands before and after the text of a comment's line.
COMMENT_MARKS = r"(?m)^[ \t]*(?:<!--|/?\*+/?|//+|#+|;+|--+|%+|dnl\b|rem\b)?[ \t]*|[ \t]*(?:\*+/|-->)?[ \t\r]*$"
# After wrapped lines are joined; "v. 2.0" is no end.
JOINED_SENTENCE_END = r"(?<=[.!?]) (?=[^a-z0-9])"
SPDX_TAG = r"SPDX-License-Identifier:\s*\(*([\w.+-]+(?:[\s)]+(?:AND|OR|WITH)[\s(]+[\w.+-]+)*)"
LEAST_COSINE = 0.6


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def _pieces(text: Column) -> Column:
    """The lines and sentences of a text, and its paragraphs and their sentences with wrapped lines joined."""
    paragraphs = F.transform(F.split(F.regexp_replace(text, COMMENT_MARKS, ""), r"\n{2,}"),
                             lambda p: F.trim(F.regexp_replace(p, r"\s+", " ")))
    paragraphs = F.filter(paragraphs, lambda p: p.rlike(CUES))
    joined = F.flatten(F.transform(paragraphs, lambda p: F.split(p, JOINED_SENTENCE_END)))
    return F.array_distinct(F.filter(F.concat(F.split(text, SENTENCE_END), paragraphs, joined), lambda p: p.rlike(CUES)))


def _tagged(pieces: DataFrame) -> DataFrame:
    """``(path, best)``: the licenses that SPDX tags name, without "only" or "or later"."""
    names = F.flatten(F.transform(F.regexp_extract_all("text", F.lit(SPDX_TAG), F.lit(1)),
                                  lambda tag: F.split(tag, r"[\s()]+(?:AND|OR)[\s()]+")))
    return (pieces.where(F.col("text").contains("SPDX-License-Identifier:")).select("path", F.explode(names).alias("name"))
            .select("path", F.regexp_replace("name", r"[\s()]+WITH.*|(?:-only|-or-later|\+)(?=$|[\s()]+WITH)", "").alias("license"))
            .where(~F.col("license").isin("NONE", "NOASSERTION"))
            .select("path", F.struct(F.lit(1.0).alias("score"), F.lit(len(CLAUSES) + 1).alias("clause"), "license").alias("best")))


def _weights(units: DataFrame, frequencies: DataFrame, n: int) -> DataFrame:
    """``(unit, term, weight)``: TF-IDF weights of ``units (unit, text)``, each unit's of length one."""
    counts = units.select("unit", F.explode(_terms(F.col("text"))).alias("term")).groupBy("unit", "term").count()
    weighted = counts.join(F.broadcast(frequencies), "term", "left").select(
        "unit", "term", (F.col("count") * (F.log((1 + n) / (1 + F.coalesce("df", F.lit(0)))) + 1)).alias("weight"))
    lengths = weighted.groupBy("unit").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    return weighted.join(lengths, "unit").select("unit", "term", (F.col("weight") / F.col("length")).alias("weight"))


def _templates(spark: SparkSession, templates: dict[str, list[str]], clauses: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """``(unit, term, weight)`` of every wording, and how many licenses use a term.

    A unit is ``(license, number, clause)``; ``clause`` is 0, or the place of a deciding clause.
    """
    rows = [((license, k, 0), text) for license, texts in templates.items() for k, text in enumerate(texts)]
    rows += [((license, -1, k), text) for k, (license, text) in enumerate(clauses.items(), 1)]
    units = spark.createDataFrame(rows, "unit struct<license: string, number: int, clause: int>, text string")
    frequencies = (units.select("unit.license", F.explode(_terms(F.col("text"))).alias("term"))
                   .groupBy("term").agg(F.count_distinct("license").alias("df")))
    return _weights(units, frequencies, len(templates)), frequencies


def scan_licenses(files: DataFrame, templates: dict[str, str] | None = None,
                  least: float = LEAST_COSINE) -> DataFrame:
    """``(path, license, score, found)`` for every row of ``files (path, text)``.

    Lines, sentences and paragraphs that speak of licensing, anywhere in a text and also
    if wrapped over the lines of a comment, are compared by TF-IDF cosine with the notices in
    ``templates``, or else with those in ``TEMPLATES`` and ``PASSAGES``.  An SPDX tag counts as
    an exact notice of the license it names, and so does a clause in ``CLAUSES``, which tells apart
    licenses with the same grant.  The best of at least ``least`` names the license
    (``found`` is ``notice``).  A file without one has that of the nearest folder above it with
    a license file (``found`` is ``folder``), or none: then all three are null.

    Inheritance is resolved once per folder, not per file.  Equal scores go to
    the later identifier by name.  Null and empty texts have no notice; a null
    path has no folder.  Repeated rows are kept.  Other columns are ignored.
    """
    notices = ({k: [t] for k, t in templates.items()} if templates else
               {k: ([TEMPLATES[k]] if k in TEMPLATES else []) + PASSAGES.get(k, []) for k in TEMPLATES | PASSAGES})
    known, frequencies = _templates(files.sparkSession, notices, {} if templates else CLAUSES)
    pieces = written(files.where(F.col("text").rlike(CUES)).select("path", F.explode(_pieces(F.col("text"))).alias("text"))
                     .select("path", F.md5("text").alias("unit"), "text"), "license-pieces")
    # Notices are copied word for word, so each wording is compared once.
    wordings = pieces.groupBy("unit").agg(F.first("text").alias("text"))
    cosines = (_weights(wordings, frequencies, len(notices))
               .join(F.broadcast(known.select("term", F.col("unit").alias("notice"), F.col("weight").alias("theirs"))), "term")
               .groupBy("unit", "notice").agg(F.sum(F.col("weight") * F.col("theirs")).alias("score"))
               .where(F.col("score") >= least)
               .groupBy("unit").agg(F.max(F.struct(
                   F.when(F.col("notice.clause") > 0, 1.0).otherwise(F.round("score", 9)).alias("score"),
                   F.col("notice.clause").alias("clause"), F.col("notice.license").alias("license"))).alias("best")))
    own = (pieces.join(cosines, "unit").select("path", "best").union(_tagged(pieces))
           .groupBy("path").agg(F.max("best").alias("own")))
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    name = F.regexp_extract("path", "([^/]*)$", 1)
    licensed = (own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("above"))
                .agg(F.max("own").alias("theirs")))
    folders = files.where(F.col("path").isNotNull()).select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, F.lit(1), n), "/"))
    inherited = (folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(licensed, "above")
                 .groupBy("folder").agg(F.max_by("theirs", F.length("above")).alias("inherited")))
    best = F.coalesce("own", "inherited")
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", best["license"].alias("license"), best["score"].alias("score"),
                    F.when(F.col("own").isNotNull(), "notice").when(best.isNotNull(), "folder").alias("found")))
