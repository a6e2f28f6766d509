"""Licence notices in documents, found by MinHash and verified by containment.

Only shingles that occur in some notice can prove one, so each text is reduced
to those first. Overlapping windows of what is left are compared with the
notices by MinHash bands; every candidate is then checked exactly. Licences of one
family share most of their words, so a passage counts for the closest one only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read, text_of

#: Creative Commons licences by their short and long names.
COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
           ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"), ("BY-ND", "Attribution-NoDerivs"),
           ("BY-NC-ND", "Attribution-NonCommercial-NoDerivs"))

#: GNU licences: name, long name, version, and the date in the heading of the licence text.
GNU = (("GPL-2.0", "General", "2", "June 1991"), ("GPL-3.0", "General", "3", "29 June 2007"),
       ("LGPL-2.1", "Lesser General", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General", "3", "29 June 2007"),
       ("LGPL-2.0", "Library General", "2", "June 1991"), ("AGPL-3.0", "Affero General", "3", "19 November 2007"))

#: Notices by the name of their licence, as projects print them.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License "
                   "is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express "
                   "or implied."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
            "including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, "
            "and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted."),
    ("MPL-1.1", "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\"); you "
                "may not use this file except in compliance with the License."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License v1.0 which accompanies this distribution"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public "
                "License 2.0 which is available at"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *((name, text) for name, kind, version, date in GNU for text in (
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        f"GNU {kind} Public License as published by the Free Software Foundation; either version "
        f"{version} of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        f"GNU {kind} Public License as published by the Free Software Foundation; version {version} of the License.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the "
        f"GNU {kind} Public License version {version} as published by the Free Software Foundation.",
        f"licensed under the GNU {kind} Public License, version {version}",
        f"GNU {kind} Public License Version {version}, {date}")),
    *((f"CC-{short}-{version.split()[0]}", f"licensed under {article} Creative Commons {name} {version} License")
      for short, name in COMMONS for version in ("4.0 International", "3.0 Unported") for article in ("a", "the")),
    *((f"CC-{short}-{version}", f"licensed under CC {short} {version}")
      for short, _ in COMMONS[:6] for version in ("4.0", "3.0")),
)

SHINGLE_WORDS = 5

#: Share of a notice's shingles that a window must contain.
CONTAINED = 0.8

#: Bands of one MinHash each. A window that holds CONTAINED of a notice and as many foreign shingles
#: again has a Jaccard similarity of at least 0.4, so it is missed with a probability of 0.6 ** 24 < 1e-5.
BANDS = 24


def shingles(text: Column) -> Column:
    """Hashes of all runs of five words, in order, lower-cased and without punctuation."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        starts = F.when(F.size(w) >= SHINGLE_WORDS, F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)).otherwise(
            F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(SHINGLE_WORDS)]))

    # The one-element array makes the words a value that is listed once, not in every step.
    return F.element_at(F.transform(F.array(words), runs), 1)


def bands(hashes: Column) -> Column:
    """The least value of every band's permutation of ``hashes``."""

    def band(number: int) -> Column:
        least = F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(number))))
        return F.struct(F.lit(number).alias("band"), least.alias("least"))

    return F.array(*map(band, range(BANDS)))


def windows_of(hits: str, reach: int) -> Column:
    """Starts of the windows that hold any of ``hits``: two reaches long, one reach apart, so that
    whatever spans one reach lies wholly in one of them."""
    numbers = F.flatten(F.transform(hits, lambda x: F.array(F.floor(x["at"] / reach) - 1, F.floor(x["at"] / reach))))
    return F.transform(F.array_distinct(numbers),
                       lambda n: F.struct(F.lit(reach).alias("reach"), (n * reach).alias("start")))


def notice_table(spark: SparkSession, notices=NOTICES) -> DataFrame:
    """(license, notice, reach): distinct shingles per notice, and the power of two that spans them."""
    table = spark.createDataFrame(list(notices), "license string, text string")
    return (table.select("license", F.array_distinct(shingles(F.col("text"))).alias("notice"))
                 .where(F.size("notice") > 0)
                 .withColumn("reach", F.pow(F.lit(2), F.ceil(F.log2(F.size("notice")))).cast("int")))


def license_notices(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """(doc_id, license, containment, first_word): every licence that a document's text states.

    One row per document and licence, with the best match's containment and the
    word at which the first matching run begins. A licence whose every matching
    word run also belongs to a better match of another is not reported. Texts without a notice, NULL and empty
    ones have no row; rows that repeat a doc_id count as one document. Notices
    of fewer than five words are ignored. The notices are a fixed list of texts,
    so they fit in every task.
    """
    known = notice_table(docs.sparkSession, notices)
    rows = known.collect()
    vocabulary = sorted({h for r in rows for h in r["notice"]})
    reaches = sorted({r["reach"] for r in rows})

    every = shingles(text_of())
    at = F.filter(F.transform(every, lambda h, i: F.struct(i.alias("at"), h.alias("h"))),
                  lambda x: x["h"].isin(vocabulary))
    hits = docs.select("doc_id", at.alias("hits")).where(F.size("hits") > 0)

    starts = F.concat(*[windows_of("hits", reach) for reach in reaches])
    windows = (hits.select("doc_id", "hits", F.explode(starts).alias("w"))
                   .select("doc_id", "w.reach", F.filter("hits", lambda x: x["at"].between(
                       F.col("w.start"), F.col("w.start") + 2 * F.col("w.reach") - 1)).alias("seen")))
    banded = windows.select("*", F.explode(bands(F.col("seen.h"))).alias("b")).select("doc_id", "seen", "reach", "b.*")
    sought = known.select("*", F.explode(bands(F.col("notice"))).alias("b")).select("license", "notice", "reach", "b.*")
    share = F.size(F.array_intersect("seen.h", "notice")) / F.size("notice")
    places = F.array_sort(F.filter("seen", lambda x: F.array_contains("notice", x["h"]))["at"])
    matches = (banded.join(F.broadcast(sought), ["reach", "band", "least"])
                     .select("doc_id", F.struct("license", share.alias("containment"), places.alias("places")).alias("m"))
                     .where(F.col("m.containment") >= CONTAINED)
                     .groupBy("doc_id").agg(F.collect_set("m").alias("all")))

    def outdone(m: Column, other: Column) -> Column:
        """Whether ``other`` is another licence's better match of the same passage."""
        better = (other["containment"] > m["containment"]) | (
            (other["containment"] == m["containment"]) & (F.size(other["places"]) > F.size(m["places"])))
        return (other["license"] != m["license"]) & better & (F.size(F.array_except(m["places"], other["places"])) == 0)

    closest = F.filter("all", lambda m: ~F.exists("all", lambda other: outdone(m, other)))
    return (matches.select("doc_id", F.explode(closest).alias("m"))
                   .groupBy("doc_id", "m.license")
                   .agg(F.max("m.containment").alias("containment"), F.min(F.get("m.places", F.lit(0))).alias("first_word")))


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences stated in the documents of the corpus."""
    return license_notices(read(spark, folder, "documents"))
