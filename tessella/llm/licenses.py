"""License scans: MinHash of overlapping text windows finds templates, exact containment confirms.

Texts and templates are read as runs of five words (shingles). A window is some
neighbouring shingles; its MinHash is the least of their hashes. The window sizes
are such that a text with three quarters of a template's shingles always holds one
of the template's windows whole, so the two share that window's MinHash with
certainty. A notice of under five words is one shingle of its own length, and its only
window. Everything is built from Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORDS = 5
MIN_CONTAINED = 0.75
WINDOWS = (1, 2, 4, 8)  # shingles in a window
LEAST_SHINGLES = (1, 3, 8, 19)  # of a notice for each window: one word put in its middle breaks four shingles

_BETWEEN = r"[\s\p{Punct}]+"

#: Notices by which common licenses are granted and rights reserved, as their authors word them.
NOTICES = {
    "AGPL-3.0": "under the GNU Affero General Public License, version 3",
    "AGPL header": (
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    "AGPL short": "under the AGPL",
    "All rights reserved": "All rights reserved.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
        "with the License. You may obtain a copy of the License at"),
    "Apache-2.0 short": "under the Apache License 2.0",
    "Apache-2.0 name": "under the Apache 2.0 License",
    "BSD": "under the BSD License",
    "BSD-2-Clause": "under the BSD 2-Clause License",
    "BSD-3-Clause": "under the BSD 3-Clause License",
    "BSD style": "governed by a BSD-style license",
    "BSD text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"),
    "CC0-1.0": "under CC0 1.0",
    "CC0 name": "CC0 1.0 Universal",
    "CC0 text": "has waived all copyright and related or neighboring rights to",
    "CC-BY-4.0": "under a Creative Commons Attribution 4.0 International License",
    "CC-BY-4.0 short": "under CC BY 4.0",
    "CC-BY-SA-4.0": "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-SA-4.0 short": "under CC BY-SA 4.0",
    "CC-BY-ND-4.0": "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "CC-BY-ND-4.0 short": "under CC BY-ND 4.0",
    "CC-BY-NC-4.0": "under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC-BY-NC-4.0 short": "under CC BY-NC 4.0",
    "CC-BY-NC-SA-4.0": "under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "CC-BY-NC-SA-4.0 short": "under CC BY-NC-SA 4.0",
    "CC-BY-NC-ND-4.0": "under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
    "CC-BY-NC-ND-4.0 short": "under CC BY-NC-ND 4.0",
    "CC-BY-3.0": "under a Creative Commons Attribution 3.0 Unported License",
    "CC-BY-3.0 short": "under CC BY 3.0",
    "CC-BY-SA-3.0": "under a Creative Commons Attribution-ShareAlike 3.0 Unported License",
    "CC-BY-SA-3.0 short": "under CC BY-SA 3.0",
    "CC-BY-ND-3.0": "under a Creative Commons Attribution-NoDerivs 3.0 Unported License",
    "CC-BY-ND-3.0 short": "under CC BY-ND 3.0",
    "CC-BY-NC-3.0": "under a Creative Commons Attribution-NonCommercial 3.0 Unported License",
    "CC-BY-NC-3.0 short": "under CC BY-NC 3.0",
    "CC-BY-NC-SA-3.0": "under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License",
    "CC-BY-NC-SA-3.0 short": "under CC BY-NC-SA 3.0",
    "CC-BY-NC-ND-3.0": "under a Creative Commons Attribution-NonCommercial-NoDerivs 3.0 Unported License",
    "CC-BY-NC-ND-3.0 short": "under CC BY-NC-ND 3.0",
    "EPL-2.0": "under the terms of the Eclipse Public License 2.0",
    "GPL-2.0": "under the GNU General Public License, version 2",
    "GPL-3.0": "under the GNU General Public License, version 3",
    "GPL-2.0 short": "under the GPLv2",
    "GPL-3.0 short": "under the GPLv3",
    "GPL": "under the GPL",
    "GPL-2.0 title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "GPL-3.0 title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "GPL header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation"),
    "ISC": "under the ISC License",
    "ISC text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    "LGPL-2.1": "under the GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "under the GNU Lesser General Public License, version 3",
    "LGPL header": (
        "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    "LGPL short": "under the LGPL",
    "MIT": "under the MIT License",
    "MIT terms": "under MIT license terms",
    "MIT title": "The MIT License (MIT)",
    "MIT text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction"),
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    "MPL-2.0 name": "under the Mozilla Public License 2.0",
    "Unlicense": "This is free and unencumbered software released into the public domain",
}

#: Identifiers that source files name after ``SPDX-License-Identifier:``; those of the GNU licenses may go on with ``-only`` or ``-or-later``.
IDENTIFIERS = (
    "0BSD", "AGPL-3.0", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSL-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0",
    "GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-2.0", "Unlicense", "Zlib")
NOTICES |= {f"SPDX {name}": f"SPDX-License-Identifier: {name}" for name in IDENTIFIERS}


class Template(NamedTuple):
    """A notice of five words or more."""

    license: str
    shingles: list[int]
    window: int  # shingles in a window
    least: list[int]  # MinHash of every window
    version: list[int]  # shingles that name the version: a match holds one of them


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out only once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), _BETWEEN), "")


def _runs(words: Column, size: int) -> Column:
    """Hashes of all runs of ``size`` words; null if there is none."""
    count = F.size(words) - size + 1
    return F.when(count > 0, F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda k: F.xxhash64(F.slice(words, k, size))))


def _shingles(text: Column) -> Column:
    """Hashes of all five-word runs; case, white space and punctuation don't count."""
    return _once(_words(text), lambda words: _runs(words, WORDS))


def _windows(shingles: Column) -> Column:
    """One array per window size: the MinHash of the window that starts at each shingle."""
    def wider(level: int, known: Column) -> Column:
        if level == len(WINDOWS):
            return known
        half = WINDOWS[level - 1]

        def add(all_so_far: Column) -> Column:
            least = F.get(all_so_far, F.lit(level - 1))
            count = F.greatest(F.size(least) - half, F.lit(0))
            pairs = F.zip_with(F.slice(least, 1, count), F.slice(least, half + 1, count), lambda a, b: F.least(a, b))
            return F.concat(all_so_far, F.array(pairs))

        return wider(level + 1, _once(known, add))

    return wider(1, F.array(shingles))


def window_size(shingles: int) -> int:
    """The largest window that a text with three quarters of the shingles must hold whole."""
    return max(w for w, least in zip(WINDOWS, LEAST_SHINGLES) if shingles >= least)


def scan_licenses(documents: DataFrame, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """``(doc_id, license, contained, first_word)`` for every document and notice found in it.

    ``contained`` is the largest share of the notice's shingles that one stretch of
    the text, twice the notice's length, holds; ``first_word`` is where that match
    starts, about. If the notice names a version, the match does, too. Notices under five
    words must be there word for word. Null and empty texts hold no notice; of repeated
    rows, each notice is returned once.
    """
    known, short = _templates(documents.sparkSession, notices)
    parts = [f(documents, x) for f, x in ((_find_long, known), (_find_short, short)) if x]
    return reduce(DataFrame.unionByName, parts)


def _find_short(documents: DataFrame, notices: list[tuple[str, list[str], int]]) -> DataFrame:
    """Notices of under five words, given as name, words and the hash of these."""
    rare = sorted({max(words, key=len) for _, words, _ in notices})
    texts = documents.where(reduce(or_, (F.lower("text").contains(x) for x in rare))).select(
        F.col("doc_id").cast("long"), F.explode(F.array(_words(F.col("text")))).alias("words"))

    def hits_of(size: int) -> Column:
        listed = F.array(*(F.lit(key) for _, words, key in notices if len(words) == size))
        marked = F.transform(_runs(F.col("words"), size), lambda h, at: F.when(
            F.array_contains(listed, h), F.struct(F.lit(size).alias("size"), h.alias("least"), at.cast("long").alias("at"))))
        return F.coalesce(F.filter(marked, lambda x: x.isNotNull()), F.array())

    hits = F.concat(*map(hits_of, sorted({len(words) for _, words, _ in notices})))
    table = F.array(*(F.struct(F.lit(name).alias("license"), F.lit(len(words)).alias("size"), F.lit(key).alias("least")) for name, words, key in notices))
    templates = documents.sparkSession.range(1).select(F.explode(table).alias("t")).select("t.*")
    # Equal hashes of whole notices are equal shingles, so nothing is left to verify.
    return (
        texts.select("doc_id", F.explode(hits).alias("hit")).select("doc_id", "hit.*")
        .join(F.broadcast(templates), ["size", "least"])
        .groupBy("doc_id", "license").agg(F.lit(1.0).alias("contained"), F.min("at").alias("first_word"))
    )


def _find_long(documents: DataFrame, known: list[Template]) -> DataFrame:
    """Notices given as by :func:`_templates`."""
    keys = {w: sorted({k for _, _, size, own, _ in known for k in own if size == w}) for w in WINDOWS}
    used = [(w, k, F.array(*map(F.lit, keys[w]))) for k, w in enumerate(WINDOWS) if keys[w]]
    texts = documents.select(F.col("doc_id").cast("long"), _shingles(F.col("text")).alias("shingles")).where("shingles is not null")
    # Exploding a single-element array keeps Spark from working the windows out again for each use.
    texts = texts.select("doc_id", "shingles", F.explode(F.array(_windows(F.col("shingles")))).alias("windows"))

    def hits_of(size: int, k: int, listed: Column) -> Column:
        marked = F.transform(F.get("windows", F.lit(k)), lambda h, at: F.when(
            F.array_contains(listed, h), F.struct(F.lit(size).alias("size"), h.alias("least"), at.alias("at"))))
        return F.filter(marked, lambda x: x.isNotNull())

    hits = F.concat(*(hits_of(*x) for x in used))
    near = reduce(or_, (F.arrays_overlap(F.get("windows", F.lit(k)), listed) for _, k, listed in used))
    found = texts.where(near).select("doc_id", "shingles", F.explode(hits).alias("hit")).select("doc_id", "shingles", "hit.*")
    table = F.array(*(
        F.struct(F.lit(name).alias("license"), F.array(*map(F.lit, own)).alias("template"), F.lit(size).alias("size"),
                 F.array(*map(F.lit, windows)).alias("windows"), F.array(*map(F.lit, version)).cast("array<long>").alias("version")) for name, own, size, windows, version in known))
    templates = documents.sparkSession.range(1).select(F.explode(table).alias("t")).select("t.license", "t.template", "t.version", "t.size", F.explode("t.windows").alias("least"))
    length = F.size("template")
    start = F.greatest(F.col("at") - length + 1, F.lit(0))
    stretch = F.slice("shingles", start + 1, 2 * length)
    share = F.size(F.array_intersect("template", stretch)) / length
    return (
        found.join(F.broadcast(templates), ["size", "least"])
        .where((F.size("version") == 0) | F.arrays_overlap(stretch, "version"))
        .select("doc_id", "license", share.alias("contained"), F.col("at").cast("long").alias("first_word"))
        .where(F.col("contained") >= MIN_CONTAINED)
        .groupBy("doc_id", "license").agg(F.max("contained").alias("contained"), F.min("first_word").alias("first_word"))
    )


def _templates(spark: SparkSession, notices: Mapping[str, str]) -> tuple[list[Template], list[tuple[str, list[str], int]]]:
    """The notices as templates; apart from them name, words and hash of those under five words."""
    given = F.array(*(F.struct(F.lit(k).alias("license"), F.lit(v).alias("text")) for k, v in notices.items()))
    rows = spark.range(1).select(F.explode(given).alias("n")).select("n.license", _words(F.col("n.text")).alias("words"), _shingles(F.col("n.text")).alias("shingles"))
    out, short = [], []
    for r in rows.withColumn("windows", _windows(F.col("shingles"))).withColumn("whole", F.xxhash64("words")).collect():
        if not r.words:
            raise ValueError(f"the notice of {r.license} has no words")
        if r.shingles is None:
            short.append((r.license, r.words, r.whole))
            continue
        size = window_size(len(r.shingles))
        out.append(Template(r.license, sorted(set(r.shingles)), size, sorted(set(r.windows[WINDOWS.index(size)])), _with_version(r.words, r.shingles)))
    return out, short


def _with_version(words: list[str], shingles: list[int]) -> list[int]:
    """The shingles that hold a notice's last version number, such as ``2 0``, whole."""
    numbers = [k for k, word in enumerate(words) if word.isdigit()]
    if not numbers:
        return []
    last = first = numbers[-1]
    while first - 1 in numbers and last - first + 1 < WORDS:
        first -= 1
    return [h for k, h in enumerate(shingles) if k <= first and last < k + WORDS]
