"""License notices inside longer texts.

Templates are retrieved by MinHash over overlapping windows of the text. A
window of shingles has two bands of one key each: the smallest of its hashes,
and the largest, which is the smallest in the reverse order. A text that contains a template by at least the required
share (0.8) has a run of unchanged shingles as long as a window. This window
also occurs in the template and has the same band keys there, so retrieval
can't miss it. Windows with a few changed shingles still collide with high
probability. Each template retrieved is then verified at each place: it must
have the required share of its shingles there, and the words that tell
licenses apart, such as "Lesser" or a version number, must be the same.

Everything is a DataFrame expression within one scan of the texts.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campaignstar.llm.arrays import first_places, with_later, words_of

SHINGLE = 4
WINDOW = 4  # shingles, and so 7 words
GAP = 8  # words that may be added or left out between two shingles of a notice
PART = 512  # words of a text that are verified together

# Words that tell licenses apart, besides numbers. A notice has the same ones as its template, in the same order.
DECIDING = """affero alike apache bsd by cc0 commercial derivatives derivs eclipse isc later lesser library mit mozilla nc
nd noncommercial noderivatives noderivs sa share sharealike zero""".split()
NUMBER = r"^(v|gplv)?[0-9]+$"


def _gnu_notices():
    later = "or (at your option) any later version"
    for family, kind, versions in (("GPL", "", "123"), ("LGPL", "Lesser ", ("2.1", "3")), ("LGPL", "Library ", "2"),
                                   ("AGPL", "Affero ", "3")):
        name = f"GNU {kind}General Public License"
        yield family, f"under the {name}"
        yield family, f"under the terms of the {name}"
        yield family, f"under the {family} license"
        yield family, f"under the GNU {family}"
        for version in versions:
            license = f"{family}-{version}" + ".0" * ("." not in version)
            published = f"{name} as published by the Free Software Foundation"
            for said in (f"version {version}", f"v{version}", version):
                for called in (name, f"{name} ({family})", f"the GNU {family}", f"under GNU {family}", f"under the {family}"):
                    yield license, f"{called} {said}"
                    for ending in ("or later", "or any later version", later):
                        # "3.0 or later" has a word more than "3 or later".
                        yield f"{license}-or-later", f"{called} {said} {ending}"
                        if "." not in version:
                            yield f"{license}-or-later", f"{called} {said}.0 {ending}"
            yield license, f"under the {family}v{version} license"
            yield license, f"version {version} of the {name}"
            yield license, f"{published}, version {version}"
            yield license, f"{published}, either version {version} of the License"
            yield f"{license}-or-later", f"{published}, either version {version} of the License, {later}"
            yield f"{license}-or-later", ("you can redistribute it and/or modify it under the terms of the "
                                          f"{published}, either version {version} of the License, {later}.")


def _creative_commons_notices():
    spelled = {"BY": ["Attribution"], "NC": ["NonCommercial", "Non-Commercial"], "SA": ["ShareAlike", "Share Alike"],
               "ND": ["NoDerivatives", "NoDerivs", "No Derivatives"]}
    for code in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        names = [""]
        for part in code.split("-"):
            names = [f"{name} {word}" for name in names for word in spelled[part]]
        yield f"CC-{code}", f"under a CC {code} license"
        yield f"CC-{code}", f"under the CC {code} license"
        for name in names:
            yield f"CC-{code}", f"Creative Commons{name} License"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{code}-{version}", f"CC {code} {version}"
            yield f"CC-{code}-{version}", f"Licensed under CC {code} {version}."
            for name in names:
                yield f"CC-{code}-{version}", f"Creative Commons{name} {version}"
                yield (f"CC-{code}-{version}",
                       f"This work is licensed under a Creative Commons{name} {version} International License.")
    for text in ("CC0 1.0 Universal", "under the CC0 license", "under CC0 1.0", "Creative Commons CC0 1.0",
                 "Creative Commons Zero v1.0", "Creative Commons Zero 1.0", "under the Creative Commons Zero license", "under Creative Commons CC0"):
        yield "CC0-1.0", text


def _versioned_notices():
    for family, name, versions in (("Apache", "Apache", ("1.0", "1.1", "2.0")), ("MPL", "Mozilla Public", ("1.0", "1.1", "2.0")),
                                   ("EPL", "Eclipse Public", ("1.0", "2.0")), ("BSL", "Boost Software", ("1.0",)),
                                   ("Artistic", "Artistic", ("1.0", "2.0"))):
        yield family, f"under the {name} License"
        yield family, f"under the terms of the {name} License"
        for version in versions:
            for text in (f"{name} License, Version {version}", f"{name} License, v. {version}", f"{name} License v{version}",
                         f"the {name} License {version}", f"under the {name} {version}", f"under {name} {version}",
                         f"Licensed under the {name} License, Version {version}."):
                yield f"{family}-{version}", text


def _plain_notices():
    for license, names in (("MIT", ("MIT", "MIT/X11", "Expat")), ("ISC", ("ISC",)), ("BSD", ("BSD", "BSD-style")),
                           ("BSD-2-Clause", ("BSD 2-Clause", "2-Clause BSD", "Simplified BSD")),
                           ("BSD-3-Clause", ("BSD 3-Clause", "3-Clause BSD", "New BSD", "Modified BSD")), ("Zlib", ("zlib",))):
        for name in names:
            for before in ("under the", "under a", "under an", "terms of the", "Released under the", "Licensed under the"):
                yield license, f"{before} {name} License"


_TEXTS = (
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors "
             "be held liable for any damages arising from the use of this software."),
)

# Licence identifiers and the notices by which works refer to them. A family without a version stands for notices that
# name none. Where several match, the one that says most counts.
_WORDINGS = tuple(dict.fromkeys((*_TEXTS, *_plain_notices(), *_versioned_notices(), *_gnu_notices(),
                                 *_creative_commons_notices())))
NOTICES = (*_WORDINGS, *((name, f"SPDX-License-Identifier: {name}") for name in dict.fromkeys(name for name, _ in _WORDINGS)))


def _words(text: Column) -> Column:
    return words_of(F.lower(text), r"[^\p{L}\p{M}\p{N}]")


def _hashed(docs: DataFrame, names: list[str]) -> DataFrame:
    """Add `shingles`, the hash of every SHINGLE successive `words`."""
    rows = docs.select(*names, F.transform("words", lambda word: F.xxhash64(word)).alias("one"))
    rows = rows.select(*names, with_later(F.col("one"), 1, lambda a, b: F.xxhash64(a, b)).alias("two"))
    rows = rows.select(*names, with_later(F.col("two"), 2, lambda a, b: F.xxhash64(a, b)).alias("four"))
    return rows.select(*names, first_places(F.col("four"), SHINGLE - 1).alias("shingles"))


def band_keys(docs: DataFrame) -> DataFrame:
    """Add `keys` to rows with a column `words`: `short` holds the hash of each
    single shingle, `low` and `high` the band keys of each window of WINDOW shingles."""
    names = docs.columns
    rows = _hashed(docs, names)
    for distance in (1, 2):  # extremes of 2, then of 4 shingles
        low, high = (F.col(name if distance > 1 else "shingles") for name in ("low", "high"))
        rows = rows.select(*names, "shingles", with_later(low, distance, lambda a, b: F.least(a, b)).alias("low"),
                           with_later(high, distance, lambda a, b: F.greatest(a, b)).alias("high"))
    windows = [first_places(F.col(name), WINDOW - 1).alias(name) for name in ("low", "high")]
    return rows.select(*names, F.struct(F.col("shingles").alias("short"), *windows).alias("keys"))


def _shingle_texts(words: Column) -> Column:
    """Successive SHINGLE words, space-joined."""
    joined = words
    for distance in range(1, SHINGLE):
        later = F.slice(words, distance + 1, F.size(words))
        joined = F.zip_with(joined, later, lambda a, b: F.concat(a, F.lit(" "), b))
    return first_places(joined, SHINGLE - 1)


def _deciding(words: Column) -> Column:
    return F.filter(words, lambda word: word.isin(DECIDING) | word.rlike(NUMBER))


def templates(spark: SparkSession, notices) -> list[dict]:
    """Words, shingles and band keys of each notice. A notice of fewer than
    SHINGLE words is an error, since no shingle could verify it, and so is one
    that repeats a shingle, whose place would be unclear."""
    rows = spark.createDataFrame([(i, *notice) for i, notice in enumerate(notices)], "id int, license string, text string")
    keyed = band_keys(rows.coalesce(1).select("id", "license", _words(F.col("text")).alias("words")))
    found = keyed.select("*", _shingle_texts(F.col("words")).alias("shingles"),
                         _deciding(F.col("words")).alias("deciding")).orderBy("id").collect()
    if short := [row["license"] for row in found if not row["shingles"]]:
        raise ValueError(f"notices of fewer than {SHINGLE} words: {short}")
    if again := [row["license"] for row in found if len(set(row["shingles"])) < len(row["shingles"])]:
        raise ValueError(f"notices that repeat {SHINGLE} successive words: {again}")
    # A template of up to WINDOW shingles must occur in full: one of them finds it.
    return [{"id": row["id"], "license": row["license"], "words": len(row["words"]), "shingles": row["shingles"],
             "deciding": row["deciding"],
             "keys": sorted({*row["keys"]["low"], *row["keys"]["high"]} if len(row["shingles"]) > WINDOW
                            else row["keys"]["short"][-1:])}
            for row in found]


def _given(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body` of a value that is computed once, however often it is used."""
    return F.transform(F.array(value), body)[0]


def _places(template: Column, shingles: Column) -> Column:
    """Where a template's shingles occur in order, with up to GAP words added
    or left out between them: template, containment, start and end word."""
    same = F.filter(F.transform(shingles, lambda shingle, at: F.struct(
        at.alias("at"), F.array_position(template["shingles"], shingle).cast("int").alias("nth"))), lambda x: x["nth"] > 0)

    def follows(last: Column, this: Column) -> Column:
        return (this["nth"] > last["nth"]) & (F.abs(this["at"] - last["at"] - this["nth"] + last["nth"]) <= GAP)

    def runs(same: Column) -> Column:
        starts = F.array_compact(F.transform(same, lambda this, i: F.when(
            ~F.coalesce(follows(F.get(same, i - 1), this), F.lit(False)), i)))
        return _given(starts, lambda starts: F.transform(
            with_later(starts, 1, lambda a, b: F.struct(a.alias("a"), F.coalesce(b, F.size(same)).alias("b"))),
            lambda run: F.struct(template["id"].alias("id"), template["license"].alias("license"),
                                 template["deciding"].alias("deciding"),
                                 ((run["b"] - run["a"]) / F.size(template["shingles"])).alias("containment"),
                                 F.get(same, run["a"])["at"].alias("start"),
                                 (F.get(same, run["b"] - 1)["at"] + SHINGLE).alias("end"))))

    return _given(same, runs)


def _best(places: Column) -> Column:
    """Of places that share words, the one that says most: first by deciding
    words, then by length."""
    ranked = F.reverse(F.array_sort(F.transform(places, lambda place: F.struct(
        F.size(place["deciding"]).alias("says"), (place["end"] - place["start"]).alias("length"),
        place["containment"].alias("containment"), place["start"].alias("start"), place["end"].alias("end"),
        place["license"].alias("license")))))
    return F.aggregate(ranked, F.slice(ranked, 1, 0), lambda chosen, place: F.when(
        F.exists(chosen, lambda other: (other["start"] < place["end"]) & (place["start"] < other["end"])), chosen)
        .otherwise(F.concat(chosen, F.array(place))))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", notices=NOTICES,
                  least: float = 0.8) -> DataFrame:
    """One row for each place of a notice in a row's text: doc_id, license,
    containment (the share of the notice's shingles that the text has there),
    word (place of the first of them, from 0) and the matching text.

    Words are compared in lower case and without punctuation. Texts that are
    NULL or empty have no rows; repeated rows have theirs each time; an empty
    table gives an empty result.
    """
    known = templates(docs.sparkSession, notices)
    single = sorted({k for t in known if len(t["shingles"]) <= WINDOW for k in t["keys"]})
    windows = sorted({k for t in known if len(t["shingles"]) > WINDOW for k in t["keys"]})
    margin = 2 * max((t["words"] for t in known), default=0)  # no match is longer
    fields = "array<struct<id:int,license:string,shingles:array<string>,deciding:array<string>,keys:array<bigint>>>"
    table = F.from_json(F.lit(json.dumps(known)), fields)

    def among(keys: str, wanted: list[int]) -> Column:
        return F.array_intersect(keys, F.lit(wanted)) if wanted else F.array().cast("array<bigint>")

    def parts(keys: str) -> Column:
        """The parts in which a notice with a hit may start."""
        return F.flatten(F.array_compact(F.transform(keys, lambda k, i: F.when(F.array_contains("hits", k), F.array(
            F.floor(i / PART), F.floor(F.greatest(i - margin, F.lit(0)) / PART))))))

    rows = docs.select(F.col(key).cast("long").alias("doc_id"), _words(F.col(text)).alias("words"))
    hits = band_keys(rows).select("doc_id", "words", "keys", F.concat(
        among("keys.short", single), among("keys.low", windows), among("keys.high", windows)).alias("hits"))
    # A filter here would be pushed down and repeat the array work, an outer
    # explode isn't. Rows without a hit have no template.
    found = F.when(F.size("hits") > 0, F.array_distinct(F.concat(*map(parts, ("keys.short", "keys.low", "keys.high")))))
    begin = F.greatest(F.col("part") * PART - margin, F.lit(0)).cast("int")
    pieces = (hits.select("doc_id", "words", "hits", F.explode_outer(found).alias("part")).filter("part is not null")
              .select("doc_id", "hits", "part", begin.alias("begin"),
                      F.slice("words", begin + 1, F.lit(PART + 2 * margin)).alias("words")))

    def verified(words: Column) -> Column:
        retrieved = F.filter(table, lambda t: F.arrays_overlap(t["keys"], F.col("hits")))
        places = _given(_shingle_texts(words), lambda shingles: F.flatten(
            F.transform(retrieved, lambda t: _places(t, shingles))))
        return _given(F.filter(places, lambda place: (place["containment"] >= least) & (
            _deciding(F.slice(words, place["start"] + 1, place["end"] - place["start"])) == place["deciding"])), _best)

    places = pieces.select("doc_id", "part", "begin", "words",
                           F.explode_outer(_given(F.col("words"), verified)).alias("place"))
    word = F.col("begin") + F.col("place.start")
    return places.filter(F.col("place").isNotNull() & (F.floor(word / PART) == F.col("part"))).select(
        "doc_id", "place.license", "place.containment", word.alias("word"),
        F.array_join(F.slice("words", F.col("place.start") + 1, F.col("place.end") - F.col("place.start")), " ").alias("notice"))
