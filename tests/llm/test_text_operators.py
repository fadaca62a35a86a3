"""Operators on single texts: tokenising, languages, quality, licenses and page text."""

from __future__ import annotations

import base64
import hashlib
import html
import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from countyrisk.llm import byte_bpe, html_text, jobs, language, licenses, quality, word_tokens

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters that take part in some rule of the splitting.
ALPHABET = list("''''   \n\t\r\x1c\x85\xa0　stmdrevlaSZ09!?.<|>ß٣é́Ⅷ漢Σ\U0001f600")
#: Letters that only newer versions of Unicode know, which libraries may tell apart differently.
ALPHABET += ["\u1c89", "\ua7cb", "\u0558", "\U00010940", "\U00010d40", "\U000323b0"]


def _texts(n: int) -> list[str]:
    draw = random.Random(5)
    return ["", "'s's 're''ve", "<|endoftext|> a"] + ["".join(draw.choice(ALPHABET) for _ in range(draw.randint(0, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def ranks() -> bytes:
    return byte_bpe.read_ranks(str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken"))


def test_byte_level_ids_equal_the_library(ranks):
    merges = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={})
    bpe, texts = byte_bpe.load(ranks), _texts(3000)
    for text, ids in zip(texts, bpe.encode(texts)):
        assert ids.tolist() == library.encode_ordinary(text)
        assert bpe.decode(ids) == text.encode()


def test_encoded_documents_round_trip(spark, ranks):
    rows = [(1, "Two words", "x"), (2, None, "x"), (2, "", None), (None, "a\n b" * 200_000, "x")]
    found = byte_bpe.encode_documents(spark.createDataFrame(rows, "doc_id long, text string, ids string"), ranks).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"] > 0) for r in found) == [(0, True), (1, True), (2, False), (2, False)]
    for r in found:
        text = next(t for i, t, _ in rows if i == r["doc_id"]) or ""
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (r["offsets"] or [0])[-1] == len(text.encode())


def test_word_ids_equal_the_library():
    data = word_tokens.read_vocabulary(str(Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"))
    tokenizer = word_tokens.load(data)
    for text in _texts(3000):
        assert np.frombuffer(tokenizer.encode(text), "<u4").tolist() == tokenizer.library.encode(text, add_special_tokens=False).ids


def test_languages_of_held_out_texts(spark, tables_sf001):
    found = jobs.document_languages(spark, tables_sf001)
    lang = spark.read.parquet(f"{tables_sf001}/documents.parquet").select("doc_id", "lang")
    held_out = found.join(lang, "doc_id").where("held_out AND lang IS NOT NULL").toPandas()
    assert (held_out["lang"] == held_out["lang_pred"]).mean() > 0.97
    assert all((zlib.crc32(str(i).encode()) % 5 == 0) for i in held_out["doc_id"])


def test_languages_of_odd_texts(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("the cat and the dog", "en"), ("der Hund und die Katze", "de")] * 5)]
    odd = [(20, None, "en"), (21, "", None), (22, "12 345 !?", "de"), (23, "the dog " * 50_000, None), (24, "und die", None)]
    labelled = spark.createDataFrame(rows + odd[:3], "doc_id long, text string, lang string")
    model = language.fit_language_model(labelled)
    asked = spark.createDataFrame(odd, "doc_id long, text string, accepted string")
    found = {r["doc_id"]: r["f"] for r in asked.select("doc_id", model.identify(F.col("text")).alias("f")).collect()}
    assert [found[i]["lang"] for i in range(20, 25)] == ["und", "und", "und", "en", "de"]
    assert all(0 <= f["score"] <= 1 for f in found.values())
    assert not asked.limit(0).select(model.identify(F.col("text"))).collect()
    assert language.fit_language_model(labelled.limit(0)).languages == ["und"]


def test_quality_grades_follow_the_ratings(spark, tables_sf001):
    grades = jobs.graded_documents(spark, tables_sf001).select("doc_id", "grade")
    found = jobs.document_quality(spark, tables_sf001).join(grades, "doc_id").toPandas()
    means = found.groupby("grade")["expected_grade"].mean()
    assert means[0] < 0.5 < means[1] < 1.5 < means[2]
    assert (found["kept"] == (found["grade"] == 2)).mean() > 0.95
    assert (found["p_usable"] >= found["p_clean"]).all()


def test_cumulative_link_recovers_ordered_grades():
    draw = np.random.default_rng(3)
    features = [np.unique(draw.integers(0, 40, 12)) for _ in range(3000)]
    weights = draw.normal(size=40)
    score = np.array([weights[f].sum() for f in features]) + draw.logistic(size=3000)
    grades = np.digitize(score, [-2.0, 0.5, 2.0])
    found, thresholds = quality.fit_cumulative_link(features[:2000], grades[:2000], 4, steps=400)
    assert (np.diff(thresholds) > 0).all()
    assert np.corrcoef(found[:40], weights)[0, 1] > 0.95
    assert np.abs(thresholds - thresholds[1] - np.array([-2.5, 0, 1.5])).max() < 0.5
    # On held-out rows the fitted score ranks the grades as well as the score that made them.
    fitted, true = (np.corrcoef([w[f].sum() for f in features[2000:]], grades[2000:])[0, 1] for w in (found, weights))
    assert fitted > true - 0.02


def test_quality_of_odd_rows(spark):
    rated = spark.createDataFrame([(1, "good text", 1), (2, None, 0), (3, "x", None)], "doc_id long, text string, grade int")
    asked = spark.createDataFrame([(1, None), (2, ""), (3, "word " * 100_000)], "doc_id long, text string")
    for ratings in (rated, rated.where("grade = 1"), rated.limit(0)):
        model = quality.fit_quality_model(ratings)
        assert asked.select(model.grade(F.col("text")).alias("q")).where("q.expected_grade BETWEEN 0 AND 1").count() == 3


def test_license_sequences():
    # A made-up notice in the wording of a common license.
    grant = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and files."
    notice = "The above copyright notice and this permission notice shall be included in all copies of it."
    as_is = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, express or implied.'
    names = lambda text: [x["license"] for x in licenses.recognise(text)]
    assert names(f"Words. {grant}\n{notice}\n\n{as_is} More words.") == ["MIT"]
    assert names("Licensed under CC BY-NC 4.0.\nText.\nReleased under the MIT License.") == ["CC-BY-NC-4.0", "MIT"]
    assert names("This work is licensed under the GNU General Public License, version 3.") == ["GPL-3"]
    assert names("A driving license is needed. The rights were reserved.") == []
    text = "x\nAll rights reserved.\ny"
    assert [text[x["start"] : x["end"]] for x in licenses.recognise(text)] == ["All rights reserved"]


@pytest.mark.parametrize(
    "name, notice",
    [
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.\nYou may obtain a copy of the License at'),
        ("Apache-2.0", "This file is licensed under the\nApache License, Version 2.0."),
        ("LGPL-2.1", "This library is free software; you can redistribute it and/or\nmodify it under the terms of the GNU Lesser General Public\nLicense as published by the Free Software Foundation; either\nversion 2.1 of the License, or (at your option) any later version."),
        ("AGPL-3", "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU Affero General Public License as published\nby the Free Software Foundation, either version 3 of the License, or later."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was not distributed with this file,"),
        ("ISC", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
    ],
)
def test_standard_license_notices(name, notice):
    assert [x["license"] for x in licenses.recognise(f"Some code.\n\n{notice}\n\nMore.")] == [name]


APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation.
"""
ENDORSEMENT = "3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from it."


def _comment(text, first, each, last):
    return "\n".join([first, *(each + line for line in text.split("\n")), last])


@pytest.mark.parametrize(
    "text, names",
    [
        (_comment(APACHE, "/*", " * ", " */\nint x;"), ["Apache-2.0"]),
        (_comment(APACHE, "#!/bin/sh", "# ", "set -e"), ["Apache-2.0"]),
        (_comment(BSD + ENDORSEMENT, "//", "// ", "int x;"), ["BSD-3-Clause"]),
        (BSD, ["BSD-2-Clause"]),
        ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) OR MIT */", ["GPL-2", "MIT"]),
        ("The project is licensed under the MIT License.", ["MIT"]),
        ("This project is licensed under the MIT License - see the file for details.", ["MIT"]),
        ("This project is not licensed under the MIT License. It is not\nlicensed under the GPL.", []),
        ("Licensed under the BSD 3-Clause License.", ["BSD-3-Clause"]),
        ("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.", ["CC-BY-SA-4.0"]),
        ("Text is available under the Creative Commons Attribution-NonCommercial-NoDerivs 3.0 License.", ["CC-BY-NC-ND-3.0"]),
        ("Our\nBig\nTool\nAnd\nAll\nOf\nIts\nParts\nAre\nLicensed\nUnder\nThe\nMIT\nLicense", ["MIT"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nEveryone is permitted to copy and distribute verbatim copies\nof this license document.", ["GPL-3"]),
        ("Apache License\nVersion 2.0, January 2004\n\nTERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION", ["Apache-2.0"]),
        ("She was released under the terms of a new law. The permit and the license were provided as agreed.", []),
    ],
)
def test_licenses_in_comments_tags_and_prose(text, names):
    assert [x["license"] for x in licenses.recognise(text)] == names


def test_license_scan_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (None, "Licensed under the Apache License, Version 2.0.", "c"), (4, "word " * 200_000, "d")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, found string")).collect()
    assert {r["doc_id"]: r["licenses"] for r in found} == {1: [], 2: [], None: ["Apache-2.0"], 4: []}


def test_main_text_of_pages():
    # A made-up page with the usual parts around an article.
    page = """<html><head><title>t</title><script>var a = "</p>";</script></head><body>
      <div class="cookie-notice">We use cookies</div><nav><a href="/">Home</a></nav>
      <div id="sidebar"><p>Popular posts this week</p></div>
      <article><h1>Heading</h1><p>First &amp; fore<b>most</b> text,
      of two lines.<p>Second<br>part <a href="/x">with a link</a>.</p><div class="ad">Buy this</div>
      <ul><li>one<li>two</ul><form>Your name</form><section id="comments"><p>Nice post!</p></section></article>
      <footer>&copy; someone</footer></body></html>"""
    assert html_text.main_text(page) == "Heading First & foremost text, of two lines. Second part with a link . one two".replace(" .", ".")
    links = "".join(f"<a href='/{i}'>Page {i}</a> " for i in range(40))
    plain = f"<body><div>{links}</div><div><p>{'Some words of text. ' * 20}</p><p>{'And more of it. ' * 20}</p></div></body>"
    assert html_text.main_text(plain).startswith("Some words") and "Page 3" not in html_text.main_text(plain)


#: Made-up paragraphs of about 300 characters.
PARAGRAPHS = [f"Part {i} says " + "some plain words " * 17 + "here." for i in range(10)]


def test_main_text_in_sibling_containers():
    first, second = ("<div>" + "".join(f"<p>{p}</p>" for p in half) + "</div>" for half in (PARAGRAPHS[:5], PARAGRAPHS[5:]))
    links = "<div>" + "".join(f"<a href='/{i}'>Page {i}</a> " for i in range(40)) + "</div>"
    whole = " ".join(PARAGRAPHS)
    assert html_text.main_text(f"<body>{links}<div>{first}{second}</div></body>") == whole
    assert html_text.main_text(f"<body>{links}<h1>Heading</h1>{first}{second}</body>") == "Heading " + whole


def test_main_text_after_unclosed_skipped_elements():
    text = "".join(f"<p>{p}" for p in PARAGRAPHS)
    assert html_text.main_text(f'<body><article><p class="notice">Old{text}</article>') == " ".join(PARAGRAPHS)
    assert html_text.main_text(f'<ul><li class="promo">Buy<li>{PARAGRAPHS[0]}</ul>') == PARAGRAPHS[0]
    assert html_text.main_text(f"<head><title>t</title><body>{text}") == " ".join(PARAGRAPHS)


def test_main_text_in_wrappers_named_for_other_parts():
    text = "".join(f"<p>{p}</p>" for p in PARAGRAPHS)
    comments = '<div class="comments"><p>Nice post!</p></div>'
    for page in (f"<article>{text}{comments}</article>", f"<div>{text}</div>{comments}"):
        assert html_text.main_text(f'<div class="layout has-sidebar"><div id="content-with-comments">{page}</div></div>') == " ".join(PARAGRAPHS)


@pytest.mark.parametrize(
    "part, text",
    [
        ('<p><a href="/x">A paragraph that is one long link to the report it is about</a></p>', "A paragraph that is one long link to the report it is about"),
        ('<ul><li><a href="/1">First source</a><li><a href="/2">Second source</a></ul>', "First source Second source"),
        ('<p class="lead social-history">How people lived.</p>', "How people lived."),
        ('<header class="article-header"><h1>The heading</h1></header>', "The heading"),
        ('<div class="social-links"><a href="/s">Send</a></div>', ""),
        ('<div class="related-posts"><p>Read this too</p></div>', ""),
        ('<div id="newsletter-top"><p>Get our letter</p></div>', ""),
        ('<p class="notice">This page has moved.</p>', ""),
        ("<nav><a href='/'>Home</a></nav><aside>By the way</aside><footer>Filed under</footer>", ""),
    ],
)
def test_parts_of_an_article(part, text):
    for place in (0, 3, 6):
        paragraphs = [f"<p>{p}</p>" for p in PARAGRAPHS[:6]]
        expected = PARAGRAPHS[:place] + [text] * bool(text) + PARAGRAPHS[place:6]
        page = f"<header><h1>Site</h1></header><article>{''.join(paragraphs[:place] + [part] + paragraphs[place:])}</article><footer>End</footer>"
        assert html_text.main_text(page) == " ".join(expected)


def test_main_text_of_generated_pages():
    """Pages built from known blocks give back the blocks, whatever stands between and around them."""
    draw = random.Random(4)
    # Made-up parts that belong to no article.
    others = [
        '<nav><ul><li><a href="/">Home</a></ul></nav>', '<div class="ad">Buy now</div>', "<script>var a = '<p>no</p>';</script>",
        '<form><label>Name</label><input></form>', '<aside><p>Most read</p></aside>', '<div class="cookie-notice"><p>We use cookies</p></div>',
        '<section class="comments"><p>Nice post!</p></section>', "<!-- <p>old</p> -->", "<style>p { color: red }</style>",
    ]
    for _ in range(200):
        blocks, inside = [], []
        for _ in range(draw.randint(2, 12)):
            words = [f"{draw.choice(['word', 'Tom & Ann', 'a < b', 'é'])}{draw.randint(0, 99)}" for _ in range(draw.randint(5, 60))]
            blocks.append(" ".join(words))
            marked_up = [f"<{t}>{html.escape(w)}</{t}>" if (t := draw.choice(["", "", "", "b", "a", "em"])) else html.escape(w) for w in words]
            tag = draw.choice(["p", "p", "h2", "blockquote", "div"])
            inside += [f"<{tag}>\n  " + draw.choice([" ", "\n", " \t "]).join(marked_up) + f"</{tag}>", draw.choice(others + [""] * 9)]
        around = [draw.choice(others) for _ in range(4)]
        page = f"<html><body>{''.join(around[:2])}<article>{''.join(inside)}</article>{''.join(around[2:])}</body></html>"
        assert html_text.main_text(page) == " ".join(blocks)


def test_page_text_of_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "no markup", "c"), (4, "<div>" * 20_000 + "deep", "d"), (5, "<p>" + "long " * 100_000, "e")]
    found = html_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"))
    got = {r["page_id"]: (r["text"][:9], r["n_chars"]) for r in found.collect()}
    assert got == {1: ("", 0), 2: ("", 0), 3: ("no markup", 9), 4: ("deep", 4), 5: ("long long", 499_999)}
