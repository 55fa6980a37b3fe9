"""Licences recognised by their sentences.

A text is cut into normalised sentences: unwrapped, without comment signs, in
lower case.  Each is mapped to the identifiers of the licence sentences it holds,
and a sentence that puts something under a list of licences names each of them.
Ordered rules then match sequences of identifiers, so a notice is found however
its lines are wrapped or commented out, and several licences in one text are
told apart.

Covered: Apache 1.x and 2.0, Artistic, Boost, BSD (2, 3 and 4 clauses), Creative
Commons, EPL, EUPL, GPL, LGPL and AGPL, ISC, MIT, MPL, the Unlicense, zlib, and
whatever an SPDX line names.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecurate.llm.storage import text_or_empty

VERSION = r"(?: licen[sc]e)?,? ?(?:version |v(?:\. ?)?|- ?v?)?"
LATER = r"(?P<later>\+|,?[ -]or[ -](?:later|newer)|,? or (?:\(?at your option\)?,? )?any later version)?"

# How licences are named in a sentence that puts something under them -> licence.
NAMES = {
    rf"apache(?: software)?{VERSION}(?P<n>1\.[01]|2(?:\.0)?)(?!\.?\d)": "apache-{n}",
    rf"(?:gnu )?(?:(?P<letter>[al])?gpl|(?P<kind>lesser |affero |library )?general public licen[sc]e)(?:{VERSION}(?P<n>[123](?:\.\d)?)(?!\d))?{LATER}": "{kind}{letter}gpl-{n}{later}",
    r"(?:(?:4|four)[ -]clause bsd|original bsd|bsd[ -](?:4|four)[ -]clause)": "bsd-4-clause",
    r"(?:(?:3|three)[ -]clause bsd|(?:new|modified|revised) bsd|bsd[ -](?:3|three)[ -]clause)": "bsd-3-clause",
    r"(?:(?:2|two)[ -]clause bsd|(?:simplified |free)bsd|bsd[ -](?:2|two)[ -]clause)": "bsd-2-clause",
    r"bsd(?:[ -]style)?(?= licen[sc]e|,| and | or |/)": "bsd",
    r"(?:mit|expat)\b": "mit",
    r"isc(?= licen[sc]e|,| and | or |/)": "isc",
    rf"(?:mpl|mozilla public licen[sc]e){VERSION}(?P<n>1\.[01]|2(?:\.0)?)(?!\.?\d)": "mpl-{n}",
    rf"(?:epl|eclipse public licen[sc]e){VERSION}(?P<n>[12]\.0)": "epl-{n}",
    rf"(?:eupl|european union public licen[sc]e)(?:{VERSION}(?P<n>1\.[012]))?": "eupl-{n}",
    rf"artistic(?: licen[sc]e)(?:{VERSION}(?P<n>[12]\.0))?": "artistic-{n}",
    r"boost(?: software)?(?= licen[sc]e)": "bsl-1.0",
    r"zlib(?:/libpng)?(?= licen[sc]e|,| and | or )": "zlib",
    r"unlicense": "unlicense",
    rf"(?:cc|creative commons)[ -](?P<terms>by(?:-(?:nc|nd|sa))*|0|zero|attribution(?:[ -]non-?commercial|[ -]no[ -]?deriv(?:ative)?s|[ -]share[ -]?alike)*)(?:{VERSION}(?P<n>\d\.\d))?": "cc-{terms}-{n}",
}
KINDS = {"lesser ": "l", "library ": "l", "affero ": "a"}
TERMS = {"attribution": "by", "noncommercial": "nc", "noderivatives": "nd", "noderivs": "nd", "sharealike": "sa"}

GRANT = r"(?:licen[sc]ed|released|distributed|available|provided|published|governed|covered|used|subject)(?: to you)? (?:under|by|to) (?:either (?:of )?|both )?"
ARTICLE = r"(?:the |an? )?(?:terms (?:and conditions )?of (?:either |both )?(?:the |an? )?)?"

# Identifier -> the normalised sentence.
SENTENCES = {
    "spdx": r"spdx-license-identifier: (?P<spdx>[a-z0-9.+-]+(?: (?:or|and|with) [a-z0-9.+-]+)*)",
    "gpl_free": r"(?:is free software[:;] )?you can redistribute it and/or modify it under the terms of the gnu (?P<free_kind>lesser |affero |library )?general public licen[sc]e as published by the free software foundation[,;] (?:either )?version (?P<free_n>[123](?:\.\d)?)",
    "later": r"(?:or )?\(?at your option\)? any later version",
    "gpl_title": r"gnu (?P<title_kind>lesser |affero |library )?general public license version (?P<title_n>[123](?:\.\d)?), (?:\d+ )?(?:february|june|november) \d{4}",
    "apache_title": r"apache license version 2\.0, january 2004",
    "comply": r"you may not use (?:this file|this work|these files) except in compliance with the license",
    "copy": r"you may obtain a copy of the license at",
    "basis": r"unless required by applicable law or agreed to in writing, software distributed under the license is distributed on an \W?as is\W? basis",
    "permission": r"permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "permission_notice": r"the above copyright notice and this permission notice (?:\(including the next paragraph\) )?shall be included in all copies",
    "isc": r"permission to use, copy, modify, and(?:/or)? distribute this software for any purpose with or without fee is hereby granted",
    "bsd_source": r"redistributions of source code must retain the above copyright notice",
    "bsd_binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd_names": r"neither the names? of .{1,120}? nor the names of (?:its|any) contributors",
    "bsd_ads": r"all advertising materials mentioning features or use of this software must display",
    "public_domain": r"this is free and unencumbered software released into the public domain",
    "boost": r"permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "zlib": r"permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    "grant": GRANT + ARTICLE + r"(?=(?:" + "|".join(re.sub(r"\?P<\w+>", "?:", name) for name in NAMES) + "))",
}

# Sequences of identifiers -> licence; the longest rule that fits at a place wins, then the first.
# A grant counts once for each licence that it names.  Names in braces are filled from what the sentences say.
RULES: list[tuple[tuple[str, ...], str]] = [
    (("spdx",), "{spdx}"),
    (("grant", "comply", "copy", "basis"), "{granted}"),
    (("grant", "comply"), "{granted}"),
    (("grant", "later"), "{granted}-or-later"),
    (("grant",), "{granted}"),
    (("gpl_free", "later"), "{free_kind}gpl-{free_n}-or-later"),
    (("gpl_free",), "{free_kind}gpl-{free_n}"),
    (("gpl_title",), "{title_kind}gpl-{title_n}"),
    (("apache_title",), "apache-2.0"),
    (("permission", "permission_notice"), "mit"),
    (("isc",), "isc"),
    (("bsd_source", "bsd_binary", "bsd_ads", "bsd_names"), "bsd-4-clause"),
    (("bsd_source", "bsd_binary", "bsd_names"), "bsd-3-clause"),
    (("bsd_source", "bsd_binary"), "bsd-2-clause"),
    (("public_domain",), "unlicense"),
    (("boost",), "bsl-1.0"),
    (("zlib",), "zlib"),
]

ANY_SENTENCE = re.compile("|".join(rf"\b(?P<{name}_>{pattern})" for name, pattern in SENTENCES.items()))
NAMED = [(re.compile(pattern), licence) for pattern, licence in NAMES.items()]
# Between two licences of a list.
ALSO = re.compile(r"(?:,? licen[sc]es?)?(?: \([^()]{0,60}\))?(?:,? and/or | ?/ ?|,? (?:and|or) |, )(?:under )?" + ARTICLE)
# Line breaks with the comment signs around them.
WRAPPED = re.compile(r"[ \t]*\n[ \t]*(?:(?:[/*#;%]+|--|//|rem\b|dnl\b)[ \t]*)*|\s+")
# Between sentences; a blank line ends one too.
SENTENCE_END = re.compile(r"(?<=[.!?]) (?=[\"'(]*[A-Z])|\n")
# Single words, one of which every sentence above holds.
SIGNS = re.compile(r"licen[sc]|redistribut|permission|domain|gpl|apache|bsd|mpl|epl|eupl|artistic|creative|\b(?:mit|expat|isc|zlib|cc)\b", re.IGNORECASE)


def sentences(text: str) -> Iterator[tuple[str, list[int], list[int]]]:
    """The normalised sentences of ``text``, each with the places in it where a line starts and those lines' numbers."""
    shown, places, numbers = [], [0], [0]
    at = size = 0
    for match in WRAPPED.finditer(text):
        shown += [text[at : match.start()], " "]
        size += match.start() - at + 1
        if "\n" in match[0]:
            if at == match.start() and at or match[0].count("\n") > 1:
                shown[-1] = "\n"
            places.append(size)
            numbers.append(numbers[-1] + match[0].count("\n"))
        at = match.end()
    flat = "".join([*shown, text[at:]])
    ends = [(match.start(), match.end()) for match in SENTENCE_END.finditer(flat)]
    for start, end in zip([0, *(end for _, end in ends)], [*(start for start, _ in ends), len(flat)]):
        if SIGNS.search(flat, start, end) or "any later version" in flat[start:end]:
            sentence = flat[start:end]
            lower = sentence.lower()
            if len(lower) != len(sentence):
                lower = "".join(c.lower() if len(c.lower()) == 1 else c for c in sentence)
            first = bisect_right(places, start) - 1
            last = bisect_right(places, end)
            yield lower, [place - start for place in places[first:last]], numbers[first:last]


def granted(sentence: str, at: int) -> tuple[list[str], int]:
    """The licences in the list that starts at a place in a sentence, and where the list ends."""
    found: list[str] = []
    while True:
        fits = [(match, licence) for pattern, licence in NAMED if (match := pattern.match(sentence, at))]
        if not fits:
            return found, at
        match, licence = max(fits, key=lambda fit: fit[0].end())
        said = {k: v or "" for k, v in match.groupdict().items()}
        said["kind"] = KINDS.get(said.get("kind", ""), "")
        said["later"] = "-or-later" if said.get("later") else ""
        if "terms" in said:
            words = said["terms"].replace("non-", "non").replace("no deriv", "noderiv").replace("no-deriv", "noderiv").replace("share alike", "sharealike").replace("share-alike", "sharealike")
            said["terms"] = "-".join(TERMS.get(word, word) for word in re.split("[ -]", words))
        if licence.startswith(("apache", "mpl")) and said["n"] == "2":
            said["n"] = "2.0"
        found.append(licence.format_map({"letter": "", **said}).replace("--", "-").strip("-"))
        more = ALSO.match(sentence, match.end())
        if not more:
            return found, match.end()
        at = more.end()


def sentence_ids(text: str) -> list[tuple[str, dict[str, str], int]]:
    """The licence sentences of ``text`` in order: identifier, what they name, and line number."""
    if not SIGNS.search(text):
        return []
    found = []
    for sentence, places, numbers in sentences(text):
        past = 0
        for match in ANY_SENTENCE.finditer(sentence):
            if match.start() < past:
                continue
            said = {k: v for k, v in match.groupdict().items() if v is not None}
            name = next(k for k in SENTENCES if f"{k}_" in said)
            line = numbers[bisect_right(places, match.start()) - 1]
            if name == "grant":
                listed, past = granted(sentence, match.end())
                found += [(name, {"granted": licence}, line) for licence in listed]
            else:
                found.append((name, said, line))
    return found


def licences(text: str) -> list[dict]:
    """Every licence notice of ``text``: ``licence``, its ``sentences`` and the ``line`` where it starts."""
    found, made, at = sentence_ids(text), [], 0
    names = tuple(name for name, _, _ in found)
    while at < len(found):
        fits = [(rule, licence) for rule, licence in RULES if names[at : at + len(rule)] == rule]
        if fits:
            rule, licence = max(fits, key=lambda fit: len(fit[0]))
            said = {k: v for _, named, _ in found[at : at + len(rule)] for k, v in named.items()}
            for kind in ("free_kind", "title_kind"):
                said[kind] = KINDS.get(said.get(kind, ""), "")
            made.append({"licence": licence.format_map(said), "sentences": list(rule), "line": found[at][2]})
            at += len(rule)
        else:
            at += 1
    return made


def licence_notices(documents: DataFrame) -> DataFrame:
    """One row per licence notice: ``doc_id``, ``licence``, ``sentences`` (identifiers) and ``line`` (from 0).

    Texts of any length are read whole.  Documents without a notice, null texts among
    them, have no rows, and neither has an empty table; repeated rows have repeated notices.
    """
    names = ["doc_id", "licence", "sentences", "line"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(row, notice) for row, text in enumerate(batch.column(1).to_pylist()) for notice in licences(text)]
            owner = batch.column(0).take(pa.array([row for row, _ in rows], pa.int64()))
            columns = [
                pa.array([n["licence"] for _, n in rows], pa.string()),
                pa.array([n["sentences"] for _, n in rows], pa.list_(pa.string())),
                pa.array([n["line"] for _, n in rows], pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays([owner, *columns], names)

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text"))
    return rows.mapInArrow(run, "doc_id long, licence string, sentences array<string>, line int")
