"""License recognition by sentences and ordered rules.

Sentences are normalised and looked up among known license sentences; a
text becomes the sequence of the identifiers found. License rules, tried in order,
then name the licenses that the sequence states. A sentence that belongs to a
matched rule isn't used again, so a full notice isn't also reported as its parts.
Licenses carry their SPDX names, but GNU ones without a ".0" or what later versions may do.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a license is called after normalising (lower case, letters and digits only, one blank between words).
NAMES = {
    "MIT": r"(?:mit|expat)",
    "Apache": r"apache(?: software)?(?: license)?",
    "AGPL": r"(?:gnu )?(?:affero general public license|agpl)",
    "LGPL": r"(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
    "GPL": r"(?:gnu )?(?:general public license|gpl)",
    "MPL": r"(?:mozilla public license|mpl)",
    "EPL": r"(?:eclipse public license|epl)",
    "BSL": r"boost software license",
    "BSD-3-Clause": r"(?:(?:3 clause|three clause|new|revised|modified) bsd|bsd (?:3|three) clause)",
    "BSD-2-Clause": r"(?:(?:2 clause|two clause|simplified) bsd|bsd (?:2|two) clause)",
    "BSD": r"bsd",
    "ISC": r"isc",
    "Unlicense": r"unlicense",
    "CC0": r"(?:cc0|cc zero|creative commons zero)",
    "CC": r"(?:cc|creative commons) (?P<terms>(?:by|attribution)(?: (?:nc|nd|sa|non ?commercial|no ?deriv(?:ative)?s|share ?alike))*)",
}
_VERSION = r"(?P<version>\d+(?: \d+)*)"
#: How a sentence puts something under a license.
_UNDER = (
    r"(?:(?:\w+ ){0,12}?(?:(?:is|are) (?:\w+ly |also |dual |made )?)|made )?(?:(?:re)?licensed|released|distributed|available|provided|published)"
    r"(?: to you)? under |(?:\w+ ){0,12}?licenses this \w+ to you under "
)
_ARTICLES = r"(?:(?:the|a|an) )?(?:terms (?:and conditions )?of (?:(?:the|a|an) )?)?"

#: Beginnings of known license sentences after normalising; {v} stands for a version.
SENTENCES = {
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software\b.*",
    "mit-notice": r"the above copyright notice and this permission notice (?:including the next paragraph )?shall be included in all copies\b.*",
    "as-is": r"the software is provided as is without warranty of any kind\b.*",
    "compliance": r"you may not use this (?:file|work|software) except in compliance with the license\b",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted\b.*",
    "bsd-source": r"redistributions of source code must retain the above copyright notice\b.*",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice\b.*",
    "bsd-advertising": r"all advertising materials mentioning features or use of this software must display\b.*",
    "bsd-endorsement": r"(?:neither the names? of|the names? of (?:\w+ ){1,30}?may not be used to endorse)\b.*",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided\b.*",
    "0bsd-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted\b",
    "unlicense": r"this is free and unencumbered software released into the public domain\b",
    "mpl": r"this source code form is subject to the terms of the mozilla public license v(?:ersion)? ?{v}",
    "apache-title": r"apache license version {v} january 2004\b",
    "apache-terms": r"(?:http www apache org licenses )?terms and conditions for use reproduction and distribution\b",
    "verbatim": r"everyone is permitted to copy and distribute verbatim copies of this license document\b.*",
    "public-domain": r"(?:this \w+ is )?(?:released|dedicated|placed) (?:in)?to the public domain\b",
    "reserved": r"all rights reserved\b",
}
for _name in ("AGPL", "LGPL", "GPL"):
    SENTENCES[f"{_name} title"] = rf"{NAMES[_name]} version {{v}} \d+ \w+ \d{{4}}\b"
    SENTENCES[f"{_name} free"] = (
        rf"(?:\w+ ){{1,12}}?free software you can redistribute it and or modify it under the terms of the {NAMES[_name]}\b(?:.*? version {{v}}\b)?.*"
    )
for _name, _called in NAMES.items():
    SENTENCES[f"under {_name}"] = rf"(?:{_UNDER}){_ARTICLES}{_called}\b(?: license)?(?: ?(?:version |v ?)?{{v}}\b)?"

#: License names and the sentence sequences that state them, the most specific first.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-endorsement")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-endorsement")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD", ("bsd-grant",)),
    ("Apache", ("apache-title", "apache-terms")),
    ("Apache", ("under Apache", "compliance")),
    ("MPL", ("mpl",)),
    ("ISC", ("isc-grant", "as-is")),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant", "as-is")),
    ("0BSD", ("0bsd-grant",)),
    ("Unlicense", ("unlicense",)),
    *((name, (f"{name} title", "verbatim")) for name in ("AGPL", "LGPL", "GPL")),
    *((name, (f"{name} free",)) for name in ("AGPL", "LGPL", "GPL")),
    *((name, (f"under {name}",)) for name in NAMES),
    # The tag itself names the license.
    ("", ("spdx",)),
    ("Public domain", ("public-domain",)),
    ("All rights reserved", ("reserved",)),
)
#: Parts of Creative Commons names and how license sentences put them.
_TERMS = {"BY": "by|attribution", "NC": "nc|non ?commercial", "ND": r"nd|no ?deriv\w*", "SA": "sa|share ?alike"}
_KNOWN = [(name, re.compile(pattern.replace("{v}", _VERSION))) for name, pattern in SENTENCES.items()]
#: Every known sentence holds one of these.
_HINT = re.compile(
    r"licen[cs]|permi(?:ssion|tted)|provided\W+as\W+is|copyright\s+notice|public\s+domain|free\s+software|rights\s+reserved|"
    r"under\s+(?:the\s+)?(?:terms|[\w-]*\s*(?:cc|creative|a?l?gpl|mit|apache|bsd|mpl|isc))|terms\s+and\s+conditions|advertising\s+materials|"
    r"endorse\s+or",
    re.I,
)
#: What comments begin and end their lines with.
_COMMENT_MARKS = re.compile(r"^[ \t]*(?:/\*+!?|\*+/|\*+|//+!?|#+|--+|;+|%+|<!--+|>+)(?=\s|$)|(?:\*+/|--+>)[ \t]*$", re.M)
#: A sentence ends at a mark before white space, but not within "v. 2.0", or at a blank line.
_END = re.compile(r"(?<!\bv)[.!?](?=\s|$)|\n[^\S\n]*\n", re.I)
_WORDS = re.compile(r"[^\W_]+")
_SPDX_NAME = r"\(*[A-Za-z0-9][\w.+-]*\)*"
_SPDX = re.compile(rf"SPDX-License-Identifier:[ \t]*({_SPDX_NAME}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_SPDX_NAME})*)", re.I)
#: Licenses of a tag; what follows WITH is an exception to one.
_SPDX_LICENSE = re.compile(r"(?:\b(?:AND|OR)\s+|\bWITH\s+\S+|[\s()]+)|([A-Za-z0-9][\w.+-]*)", re.I)
_GNU = re.compile(r"(A?GPL|LGPL)-(\d+(?:\.[1-9]\d*)?)(?:\.0)?(?:\+|-only|-or-later)?", re.I)


def _license_name(name: str) -> str:
    """GNU licenses by family and version only; all others as they are."""
    gnu = _GNU.fullmatch(name)
    return f"{gnu[1].upper()}-{gnu[2]}" if gnu else name


def _tags(text: str) -> Iterator[tuple[str, str, int, int]]:
    for tag in _SPDX.finditer(text):
        for part in _SPDX_LICENSE.finditer(text, *tag.span(1)):
            if part[1]:
                yield "spdx", part[1], *part.span(1)


def _known_sentences(text: str, start: int, end: int) -> Iterator[tuple[str, str, int, int]]:
    """Known sentences that begin where a line of ``text[start:end]`` does.

    A heading or a name may stand in the lines before a sentence without any mark between.
    "All rights reserved" usually ends a copyright line, so it may begin anywhere.
    """
    words = list(_WORDS.finditer(text, start, end))
    plain = " ".join(w[0].lower() for w in words)
    # Where each word ends in the normalised sentence.
    ends, at = [], -1
    for word in words:
        at += len(word[0].lower()) + 1
        ends.append(at)
    done = 0
    for i, word in enumerate(words):
        if i < done:
            continue
        if i and (words[i - 1][0].lower() == "not" or ("\n" not in text[words[i - 1].end() : word.start()] and word[0].lower() != "all")):
            continue
        for name, pattern in _KNOWN:
            if k := pattern.match(plain, ends[i - 1] + 1 if i else 0):
                found = k.groupdict()
                terms = [code for code, called in _TERMS.items() if re.search(rf"\b(?:{called})\b", found.get("terms") or "")]
                version = (found.get("version") or "").replace(" ", ".")
                last = bisect_left(ends, k.end())
                yield name, "-".join(p for p in (*terms, version) if p), word.start(), words[last].end()
                done = last + 1
                break


def sentence_ids(text: str) -> list[tuple[str, str, int, int]]:
    """Known sentences in order: identifier, what it adds to the name (terms, version), start and end."""
    if not _HINT.search(text):
        return []
    found = list(_tags(text))
    # Marks give way to as many blanks, so places stay the same.
    text = _COMMENT_MARKS.sub(lambda marks: " " * len(marks[0]), text)
    start = 0
    for end in [*(m.span() for m in _END.finditer(text)), (len(text), len(text))]:
        if _HINT.search(text, start, end[0]):
            found += _known_sentences(text, start, end[0])
        start = end[1]
    return sorted(found, key=lambda x: x[2])


def recognise(text: str) -> list[dict]:
    """Licenses that a text states, in text order, each with the span of its sentences."""
    left, found = sentence_ids(text), []
    for licence, sequence in RULES:
        at = 0
        while at + len(sequence) <= len(left):
            own = left[at : at + len(sequence)]
            if tuple(s[0] if s else None for s in own) == sequence:
                detail = next((s[1] for s in own if s[1]), "")
                name = _license_name("-".join(p for p in (licence, detail) if p))
                found.append({"license": name, "start": own[0][2], "end": own[-1][3]})
                left[at : at + len(sequence)] = [None] * len(sequence)
            at += 1
    return sorted(found, key=lambda x: x["start"])


def scan_licenses(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The licenses stated in each whole text.

    Returns one row per input row: the id, ``licenses`` (distinct names in order
    of first mention, empty if none) and ``found`` (name and character span of
    each statement). A missing text states none. Other input columns are ignored.
    """
    spans = "array<struct<license: string, start: int, end: int>>"

    @F.pandas_udf(spans)
    def scan(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in parts:
            yield pd.Series([recognise(t or "") for t in texts], dtype=object)

    found = documents.select(F.col(id_col), scan(F.col(text_col)).alias("found"))
    return found.select(id_col, F.array_distinct("found.license").alias("licenses"), "found")
