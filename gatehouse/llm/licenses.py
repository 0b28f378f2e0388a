"""Finds licence notices in documents by MinHash bands over text windows.

Every text is covered by overlapping windows, for notices of each size two to four
times as long as the notice, so that a notice lies whole in one of them. A window
is sketched by the shingles that occur in some notice: prose around a notice
doesn't dilute it, and where other notices fill the rest of the window, its
similarity to the notice is still a fifth or more. One of ``BANDS`` MinHash values
then retrieves the notice in all but one of a million cases.

What is retrieved counts only if the window contains enough of the notice's own
shingles, and of those with a number in them, which tell versions apart. Related
licences share most of their words, so notices compete for each place in a text,
and the one with the most shingles there wins it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gatehouse.llm.text import let, shingles, terms
from gatehouse.plans.runtime import materialize

SIZE, CONTAINED = 5, 0.8
BANDS = 64

GNU = [("GPL", "General Public License", ("1.0", "2.0", "3.0")), ("LGPL", "Library General Public License", ("2.0",)),
       ("LGPL", "Lesser General Public License", ("2.1", "3.0")), ("AGPL", "Affero General Public License", ("3.0",)),
       ("GFDL", "Free Documentation License", ("1.1", "1.2", "1.3"))]
CREATIVE_COMMONS = [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-ND", "Attribution-NoDerivatives"),
                    ("BY-NC", "Attribution-NonCommercial"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")]
BSD = ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
       "following conditions are met:",
       "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
       "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
       "disclaimer in the documentation and/or other materials provided with the distribution.",
       "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
       "derived from this software without specific prior written permission."]

#: Notices by SPDX identifier, in the words that their licences and publishers suggest.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("EPL-1.0", "made available under the terms of the Eclipse Public License v1.0"),
    ("EPL-2.0", "made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held "
             "liable for any damages arising from the use of this software."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
]
for family, name, versions in GNU:
    for version in versions:
        number = version.removesuffix(".0")
        NOTICES.append((f"{family}-{version}-only", f"licensed under the GNU {name}, version {number}"))
        if family != "GFDL":
            NOTICES += [(f"{family}-{version}-{kind}", f"is free software: you can redistribute it and/or modify it under the terms of "
                         f"the GNU {name} as published by the Free Software Foundation, {choice}")
                        for kind, choice in (("only", f"version {number} of the License."),
                                             ("or-later", f"either version {number} of the License, or (at your option) any later version."))]
for short, name in CREATIVE_COMMONS:
    for version, port in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NOTICES += [(f"CC-{short}-{version}", f"licensed under a Creative Commons {name} {version} {port} License"),
                    (f"CC-{short}-{version}", f"Licensed under CC {short} {version}.")]
for conditions in (2, 3):
    # The conditions are numbered or not.
    NOTICES += [(f"BSD-{conditions}-Clause", " ".join([BSD[0], *(mark.format(i) + BSD[i] for i in range(1, conditions + 1))]))
                for mark in ("", "{}. ")]


def bands(held: Column) -> Column:
    """The MinHash values of a list of shingles, each with its number."""
    return F.array(*[F.struct(F.lit(b).alias("band"), F.array_min(F.transform(held, lambda h: F.xxhash64(h, F.lit(b)))).alias("least"))
                     for b in range(BANDS)])


def densest(hits: Column, length: Column) -> Column:
    """The most hits within ``length`` words, of a list in order; the first of equals."""
    within = lambda start: F.filter(hits, lambda x: (x.at >= start) & (x.at < start + length))
    best = F.array_max(F.transform(hits, lambda x: F.struct(F.size(within(x.at)).alias("n"), (-x.at).alias("back"))))
    return let(-best.back, within)


def share(held: str, part: str) -> Column:
    """How much of a list of shingles is held."""
    return F.size(F.array_intersect(held, part)) / F.size(part)


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] | None = None, contained: float = CONTAINED) -> DataFrame:
    """``doc_id``, ``license``, ``contained`` and ``first_word`` for each licence that a document states.

    ``notices`` are (licence, text) pairs, the usual ones by default. ``contained`` is the
    best share of a notice's shingles found in one place, and ``first_word`` the
    first word of the first such place, counted from 0. Case and punctuation make no
    difference. Notices of fewer than five words are passed over, as are documents
    without an id; null and empty texts state no licence. Rows that share an id
    count as one document.
    """
    table = docs.sparkSession.createDataFrame(
        [(i, *notice) for i, notice in enumerate(notices or NOTICES)], "notice_id int, license string, text string")
    table = table.select("notice_id", "license", terms(F.col("text")).alias("w")).where(F.size("w") >= SIZE)
    numbered = F.filter(F.sequence(F.lit(0), F.size("w") - SIZE), lambda i: F.exists(F.slice("w", i + 1, SIZE), lambda x: x.rlike(r"\d")))
    table = table.select("notice_id", "license", shingles(F.col("w"), SIZE).alias("all"), numbered.alias("at")).select(
        "notice_id", "license", F.array_distinct("all").alias("notice"),
        F.array_distinct(F.transform("at", lambda i: F.get("all", i))).alias("numbered"))
    # Notices of up to 4, 8, 16, ... shingles share their windows.
    table = materialize(table.withColumn("span", F.pow(2, F.greatest(F.lit(2), F.ceil(F.log2(F.size("notice"))))).cast("int")), "notices")
    # The notices are a parameter, so their shingles and sizes are few.
    rows = table.collect()
    known = sorted({h for r in rows for h in r.notice})
    spans = F.array(*[F.lit(n) for n in sorted({r.span for r in rows})]).cast("array<int>")

    hits = docs.where("doc_id is not null").select("doc_id", let(
        shingles(terms(F.col("text")), SIZE),
        lambda s: F.filter(F.transform(s, lambda h, i: F.when(h.isin(known), F.struct(i.alias("at"), h.alias("h")))),
                           lambda x: x.isNotNull())).alias("hits")).where(F.size("hits") > 0)
    # A window starts at each multiple of its step, and a hit lies in two of them.
    windows = (hits.withColumn("span", F.explode(spans)).select("doc_id", "span", F.explode("hits").alias("x"))
               .withColumn("window", F.explode(F.array(F.floor(F.col("x.at") / F.col("span")), F.floor(F.col("x.at") / F.col("span")) - 1)))
               .groupBy("doc_id", "span", "window").agg(F.collect_set("x").alias("hits"))
               .withColumn("held", F.array_sort(F.array_distinct("hits.h"))))
    windows = materialize(windows.withColumn("content", F.xxhash64("held")), "windows")
    # Notices repeat word by word, so each distinct window is sketched once.
    distinct = windows.groupBy("span", "content").agg(F.first("held").alias("held"))
    keyed = lambda x, held: x.withColumn("b", F.explode(bands(F.col(held)))).select("*", "b.*").drop("b")
    near = keyed(distinct, "held").join(keyed(table, "notice").select("span", "band", "least", "notice_id"), ["span", "band", "least"]).select(
        "span", "content", "held", "notice_id").dropDuplicates(["span", "content", "notice_id"])
    enough = lambda held: ((share(held, "notice") >= contained) & ((F.size("numbered") == 0) | (share(held, "numbered") >= contained)))
    found = near.join(table.drop("span"), "notice_id").where(enough("held")).drop("held")

    # The shingles must stand together, not spread over neighbouring notices.
    places = windows.join(found, ["span", "content"]).withColumn("run", let(
        F.array_sort(F.filter("hits", lambda x: F.array_contains("notice", x.h))), lambda x: densest(x, F.size("notice"))))
    places = places.withColumn("held", F.array_distinct("run.h")).where(enough("held"))
    # Every place in a text goes to the notice with the most shingles around it.
    match = F.struct(F.size("held").alias("shingles"), share("held", "notice").alias("contained"), "license", "notice_id", "window",
                     F.size("run").alias("places"))
    won = (places.select("doc_id", match.alias("match"), "run").withColumn("at", F.explode("run.at"))
           .groupBy("doc_id", "at").agg(F.max("match").alias("match"))
           .groupBy("doc_id", "match").agg(F.count("*").alias("won"), F.min("at").alias("at")).where("2 * won >= match.places"))
    return won.groupBy("doc_id", "match.license").agg(F.max("match.contained").alias("contained"), F.min("at").alias("first_word"))
