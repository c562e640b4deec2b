"""The text operators against plain Python, on small made-up documents with odd rows."""

import random
import re
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from threadvec.llm import near_duplicates as near_duplicates_module
from threadvec.llm.decontamination import find_contamination, remove_contamination
from threadvec.llm.fingerprints import fingerprint_edits
from threadvec.llm.languages import identify_languages, language_profiles
from threadvec.llm.licenses import scan_licenses
from threadvec.llm.mixing import mix_sources, source_targets
from threadvec.llm.near_duplicates import near_duplicates
from threadvec.llm.personal_data import find_personal_data
from threadvec.llm.quality import learn_preferences, score_quality
from threadvec.llm.repeated_lines import repeated_lines
from threadvec.llm.sharding import shard_documents

WORDS = "sun moon river stone cloud bird tree house road light été größe niño".split()
SCHEMA = "doc_id long, text string, lang string, source string"


def prose(rng, n):
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))


def corpus():
    """Made-up texts: null, empty, one word, very long, copies, near copies and a hot source."""
    rng = random.Random(5)
    texts = [None, "", " \n ", "word", prose(rng, 30_000), "aaaa" * 5000]
    for _ in range(12):
        words = prose(rng, 120).split()
        texts.append(" ".join(words))
        texts.append(" ".join(words))
        for edits in (1, 2, 4, 8):
            other = list(words)
            for _ in range(edits):
                other[rng.randrange(len(other))] = "changed"
            texts.append(" ".join(other))
    return [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else "hot" if i % 3 else f"s{i % 5}")
            for i, t in enumerate(texts)]


ROWS = corpus()


@pytest.fixture(scope="module")
def docs(spark):
    # Extra columns with names the operators use themselves.
    return spark.createDataFrame(ROWS, SCHEMA).withColumns(
        {c: F.lit("x") for c in ("size", "key", "shard", "position", "score", "_row", "id", "band", "features")}).repartition(4)


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_mix_takes_near_the_targets(docs):
    rows = mix_sources(docs).collect()
    assert sorted(r.doc_id for r in rows) == [i for i, *_ in ROWS]
    assert all(0 <= r.copies <= 3 and r.taken == r.copies * r["size"] for r in rows)
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source].append(r)
    for group in by_source.values():
        largest = max(r["size"] for r in group)
        assert abs(sum(r.taken for r in group) - group[0].target) <= largest + 1
    assert sum(g[0].target for g in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert sorted(rows) == sorted(mix_sources(docs.repartition(3)).collect())


def test_targets_stop_at_the_bound_and_share_the_rest(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    got = {r.source: r.target for r in source_targets(sized).collect()}
    # a stops at 30; the other 270 are shared 2 : 1 : 5
    assert got == pytest.approx({"a": 30, "b": 67.5, "c": 33.75, None: 168.75})


def test_shards_have_equal_bytes_and_gapless_slots(spark):
    rng = random.Random(1)
    rows = [(i, "x" * rng.randrange(200)) for i in range(4000)] + [(9000 + i, "the same text" * 9) for i in range(2000)]
    placed = shard_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(placed) == len(rows) and len(sizes) == 8
    assert max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_benchmark_passages_are_found_and_cut(spark, docs):
    long_item = " ".join(ROWS[6][1].split()[20:40])
    items = [(1, long_item), (2, "word"), (3, None), (4, ""), (5, "nothing like this"), (2, "word")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = defaultdict(set)
    for item, text in items:
        w = words(text)
        for a in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[a:a + 10])].add(str(item))
    for r in find_contamination(docs, benchmark).collect():
        w, hit, found = words(ROWS[r.doc_id][1]), set(), set()
        for size in {len(x) for x in windows}:
            for a in range(len(w) - size + 1):
                if names := windows.get(tuple(w[a:a + size])):
                    hit |= set(range(a, a + size))
                    found |= names
        assert (r.n_words, r.n_hit, r["items"]) == (len(w), len(hit), sorted(found))
    plain = docs.select("doc_id", "text")
    cleaned = remove_contamination(plain, benchmark)
    assert find_contamination(cleaned, benchmark).where("n_hit > 0").count() == 0
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert 3 not in kept and kept[4] == ROWS[4][1] and kept[0] is None and kept[1] == ""


def test_near_duplicates_match_all_pairs(docs):
    sets = {}
    for i, text, *_ in ROWS:
        w = words(text)
        sets.setdefault(text or "", (i, {tuple(w[a:a + 5]) for a in range(max(1, len(w) - 4) if w else 0)}))
    group, links = {i: i for i, _ in sets.values()}, defaultdict(int)
    for (a, x), (b, y) in combinations(sets.values(), 2):
        if x and y and len(x & y) >= 0.8 * len(x | y):
            links[a] += 1
            links[b] += 1
            low, high = sorted((group[a], group[b]))
            group = {k: low if v == high else v for k, v in group.items()}
    for r in near_duplicates(docs).collect():
        first = sets[ROWS[r.doc_id][1] or ""][0]
        assert (r.class_id, r.n_links) == (group[first], links[first])


def test_links_do_not_depend_on_the_block_size(spark, monkeypatch):
    rng = random.Random(8)
    base = prose(rng, 200).split()
    rows = [(i, " ".join([*base[:i], f"changed{i}", *base[i + 1:]])) for i in range(6)]
    docs = spark.createDataFrame([*rows, (9, "nothing like it")], "doc_id long, text string")
    for size in (near_duplicates_module.BLOCK_BYTES, 3000, 1):
        monkeypatch.setattr(near_duplicates_module, "BLOCK_BYTES", size)
        got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates(docs).collect()}
        assert got == {**{i: (0, 5) for i in range(6)}, 9: (9, 0)}


def test_fingerprints_survive_edits(docs):
    got = {r.doc_id: r for r in fingerprint_edits(docs).collect()}
    assert set(got) == {i for i, *_ in ROWS}
    assert got[6].fingerprint == got[7].fingerprint and got[6].near_next == 1
    assert all(r.n_chars == len(ROWS[i][1] or "") and 0 <= r.near_edited <= 1 for i, r in got.items())
    assert got[4].near_edited > 0.3 > got[4].near_next


def test_languages_are_told_apart(spark):
    text = {"en": "the quick brown fox jumps over the lazy dog and the cat with the hat",
            "de": "der schnelle braune fuchs springt über den faulen hund und die katze mit dem hut",
            "fr": "le renard brun rapide saute par dessus le chien paresseux et le chat avec le chapeau"}
    known = spark.createDataFrame([(t, lang) for lang, t in text.items()] + [("x", None)], "text string, lang string")
    asked = [(1, "the dog and the fox", "en"), (2, "der hund und der fuchs", "de"), (3, "le chien et le renard", "fr"),
             (4, None, "und"), (5, "", "und"), (6, "123 !?", "und")]
    found = identify_languages(spark.createDataFrame(asked, "doc_id int, text string, expected string"),
                               language_profiles(known), keep=("doc_id", "expected")).collect()
    assert all(r.lang_pred == r.expected and 0 <= r.score <= 1 for r in found) and len(found) == 6
    none = identify_languages(known.withColumn("doc_id", F.lit(1)), language_profiles(known.limit(0)))
    assert {r.lang_pred for r in none.collect()} == {"und"}


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 50) if i % 3 else " | ".join(prose(rng, 50).split()), int(i % 3 > 0)) for i in range(240)]
    docs = spark.createDataFrame([*rows, (999, None, None)], "doc_id long, text string, label int")
    learned = learn_preferences(docs, docs.where("doc_id < 160").select("doc_id", "label"))
    scores = {r.doc_id: r.score for r in score_quality(docs, learned).collect()}
    assert sum((scores[i] >= 0.5) == label for i, _, label in rows[160:]) >= 78 and 0 <= scores[999] <= 1
    assert learn_preferences(docs, docs.limit(0).select("doc_id", "label")) is None


def test_quality_learns_from_every_labelled_document(spark):
    # Made-up texts; only the ids with the greatest hashes, few among many, have label 0.
    order = spark.range(20_050).orderBy(F.xxhash64("id"))
    bad = {r.id for r in order.collect()[-50:]}
    docs = spark.createDataFrame([(i, f"| {i} | |" if i in bad else f"some plain words {i}", int(i not in bad)) for i in range(20_050)],
                                 "doc_id long, text string, label int")
    learned = learn_preferences(docs, docs.select("doc_id", "label"))
    asked = spark.createDataFrame([(1, "| 7 | |"), (2, "some plain words 7")], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_quality(asked, learned).collect()}
    assert scores[1] < 0.5 < scores[2]


def test_repeated_lines_match_brute_force(spark):
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    rng = random.Random(3)
    base = ["".join(rng.choice("abcdé ") for _ in range(size)) for size in (1, 2, 3, 4, 5, 6, 8, 11, 15, 19, 20, 24, 28, 33, 39)]

    def edited(line):
        for _ in range(rng.randrange(5)):
            at = rng.randrange(len(line) or 1)
            line = line[:at] + rng.choice(["", "q", line[at:at + 1] + "z"]) + line[at + 1:]
        return line

    texts = {i: "\n".join(edited(rng.choice(base)) for _ in range(rng.randrange(1, 6))) for i in range(60)} | {60: "", 61: None, 62: " \n\n \n\u00a0"}
    found = repeated_lines(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    seen, expected = [], {}
    for i, text in texts.items():
        expected[i] = []
        for k, line in enumerate((text or "").split("\n")):
            if line.strip():
                if any(line == s or min(len(line), len(s)) > 2 >= distance(line, s) for s in seen):
                    expected[i].append(k)
                seen.append(line)
    assert {r.doc_id: r.repeated for r in found} == expected


def test_short_lines_are_repeated_too(spark):
    docs = spark.createDataFrame([(1, "Menu\nNo\n\nSign in"), (2, "\nSign in\nMenus\nOK\nNo")], "doc_id long, text string")
    assert {r.doc_id: r.repeated for r in repeated_lines(docs).collect()} == {1: [], 2: [1, 2, 4]}


def test_personal_data_keeps_exact_formats_and_adds_looser_ones(spark):
    # Made-up addresses and numbers.
    texts = {1: "a@b.com%x@y.z 1.2.3.4.5 300.1.1.1", 2: "4111-1111-1111-1111 é +49 30 1234567", 3: None, 4: "9" * 9000,
             5: "call me (212) 555-0123 or write to bob at mail dot com", 6: "4111 1111 1111 1112"}
    rows = find_personal_data(spark.createDataFrame(list(texts.items()), "doc_id int, text string")).collect()
    exact = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.exact] for r in rows}
    every = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in rows}
    assert exact == {1: ["a@b.com", "%x@y.z", "1.2.3.4"], 2: ["4111-1111-1111-1111", "+49 30 1234567"],
                     3: [], 4: [], 5: [], 6: []}
    assert every[5] == ["bob at mail dot com", "(212) 555-0123"] and all(set(exact[i]) <= set(every[i]) for i in every)


def test_licenses_come_from_notices_or_folders(spark):
    rows = [("a/LICENSE", "Released under the MIT License."), ("a/b/x.txt", "no word of it"),
            ("a/b/y.txt", "Intro.\nLicensed under the Apache License, Version 2.0.\nMore"), ("c/z.txt", ""),
            ("a/b/c/LICENSE", "GNU General Public License, version 3"), ("a/b/c/d/w.txt", None), (None, "text")]
    got = {r.path: (r.license, r.found) for r in scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert got == {"a/LICENSE": ("MIT", "notice"), "a/b/x.txt": ("MIT", "folder"), "a/b/y.txt": ("Apache-2.0", "notice"),
                   "c/z.txt": (None, None), "a/b/c/LICENSE": ("GPL-3.0", "notice"),
                   "a/b/c/d/w.txt": ("GPL-3.0", "folder"), None: (None, None)}


def test_licenses_are_found_in_wrapped_headers_and_tags(spark):
    gnu = """{0} Copyright (C) 2001 A. Writer
{0}
{0} This program is free software{2} you can redistribute it and/or modify
{0} it under the terms of the GNU General Public License as published by
{0} the Free Software Foundation{3} either version {1} of the License, or
{0} (at your option) any later version.
{0}
{0} This program is distributed in the hope that it will be useful,
{0} but WITHOUT ANY WARRANTY; without even the implied warranty of
{0} MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
{0} GNU General Public License for more details.
"""
    texts = {
        "GPL-2.0": [gnu.format(" *", 2, ";", ";"), "SPDX-License-Identifier: GPL-2.0", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;",
                    """                    GNU GENERAL PUBLIC LICENSE
                       Version 2, June 1991

 Copyright (C) 1989, 1991 Free Software Foundation, Inc.,
 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA
 Everyone is permitted to copy and distribute verbatim copies
 of this license document, but changing it is not allowed.
"""],
        "GPL-3.0": [gnu.format("#", 3, ":", ","), "/* SPDX-License-Identifier: GPL-3.0-only WITH Classpath-exception-2.0 */"],
        "MPL-2.0": ["""/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at http://mozilla.org/MPL/2.0/. */
"""],
        "Apache-2.0": ["""# Licensed to the Apache Software Foundation (ASF) under one or more
# contributor license agreements.  See the NOTICE file distributed with
# this work for additional information regarding copyright ownership.
# The ASF licenses this file to You under the Apache License, Version 2.0
# (the "License"); you may not use this file except in compliance with
# the License.  You may obtain a copy of the License at
""", "SPDX-License-Identifier: Apache-2.0"],
        "MIT": ["""Copyright (c) 2001 A. Writer

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
""", "SPDX-License-Identifier: MIT", "# SPDX-License-Identifier: (MIT OR Apache-2.0)"],
        "BSD-3-Clause": ["SPDX-License-Identifier: BSD-3-Clause", """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions
are met:
"""],
        "CC0-1.0": ["Creative Commons Legal Code\n\nCC0 1.0 Universal\n\n    CREATIVE COMMONS CORPORATION IS NOT A LAW FIRM"],
        None: ["SPDX-License-Identifier: NONE", "The driver showed a license\nto the officer."],
    }
    rows = [(f"{name}-{k}/LICENSE", text, name) for name, group in texts.items() for k, text in enumerate(group)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string, name string")).collect()
    assert {r.path: r.license for r in found} == {path: name for path, _, name in rows}


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert [f(none).count() for f in (mix_sources, shard_documents, near_duplicates, fingerprint_edits, repeated_lines,
                                      find_personal_data)] == [0] * 6
    assert find_contamination(none, none.select(F.col("doc_id").alias("item_id"), "text")).count() == 0


def test_licenses_with_similar_wordings_are_told_apart(spark):
    bsd = """Copyright (c) 2001, A. Writer

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
"""
    texts = {
        "AGPL-3.0": ["""    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU Affero General Public License as published
    by the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.
""", """                    GNU AFFERO GENERAL PUBLIC LICENSE
                       Version 3, 19 November 2007

 Copyright (C) 2007 Free Software Foundation, Inc. <https://fsf.org/>
"""],
        "BSD-2-Clause": [bsd],
        "BSD-3-Clause": [bsd + """
3. Neither the name of the University nor the names of its contributors may be
   used to endorse or promote products derived from this software without
   specific prior written permission.
"""],
        "ISC": ["""Copyright (c) 2001, A. Writer

Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""],
        "EPL-2.0": ["""/*******************************************************************************
 * Copyright (c) 2019 A. Writer
 *
 * This program and the accompanying materials are made available under the
 * terms of the Eclipse Public License 2.0 which is available at
 * https://www.eclipse.org/legal/epl-2.0/
 *
 * SPDX-License-Identifier: EPL-2.0
 *******************************************************************************/
""", "Eclipse Public License - v 2.0\n\n    THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC"],
        "CC-BY-ND-4.0": ["This work is licensed under a\nCreative Commons Attribution-NoDerivatives 4.0 International License."],
        "CC-BY-NC-SA-4.0": ["This work is licensed under CC BY-NC-SA 4.0.", "Text is available under the Creative Commons "
                            "Attribution-NonCommercial-ShareAlike 4.0 International License."],
        "CC-BY-SA-4.0": ["This work is licensed under CC BY-SA 4.0."],
        "CC-BY-4.0": ["This work is licensed under CC BY 4.0.", "Licensed under a Creative Commons Attribution 4.0 International License"],
    }
    rows = [(f"{name}-{k}/LICENSE", text, name) for name, group in texts.items() for k, text in enumerate(group)]
    found = scan_licenses(spark.createDataFrame(rows, "path string, text string, name string")).collect()
    assert {r.path: r.license for r in found} == {path: name for path, _, name in rows}
