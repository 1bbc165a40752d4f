"""Language, quality, licence, benchmark and page operators on small texts."""

from __future__ import annotations

import random
import re
import time

import pytest

from ticketlake.llm.decontamination import NAME_START, OPEN_START, document_windows, find_leaks, remove_leaks
from ticketlake.llm.language import fit_language_model, identify_languages, keep_identified
from ticketlake.llm.licenses import KEYWORDS, SENTENCES, scan_licenses
from ticketlake.llm.pages import extract_text, text_blocks_of
from ticketlake.llm.quality_classifier import fit_neighbours, score_quality
from ticketlake.llm.quality_rules import RULES, apply_quality_rules, order_rules

DOCUMENT = "doc_id long, text string"
ODD_TEXTS = [None, "", " \n ", "123 456", "x"]
WORDS = {
    "en": "the of and that with this from have which would there their about these other into time could them than".split(),
    "de": "der die und das mit nicht auch eine sich auf werden können über ihre wurde haben oder aber einem schon".split(),
}


def sentences(words: list[str], count: int, seed: int, length: int = 30) -> list[str]:
    rng = random.Random(seed)
    return [" ".join(rng.choices(words, k=length)).capitalize() + "." for _ in range(count)]


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENT)


def test_languages_of_unseen_texts(spark):
    rows = [(k, text, lang) for lang, words in WORDS.items() for k, text in enumerate(sentences(words, 100, 1))]
    model = fit_language_model(spark.createDataFrame([*rows, (1, None, "en"), (2, "the", None)], f"{DOCUMENT}, lang string"))
    unseen = [text for words in WORDS.values() for text in sentences(words, 20, 2, length=6)]
    got = {r["doc_id"]: r for r in identify_languages(documents(spark, unseen + ODD_TEXTS), model).collect()}
    assert [got[k]["lang_pred"] for k in range(40)] == ["en"] * 20 + ["de"] * 20
    assert all(0.5 <= got[k]["score"] <= 1 for k in range(40))
    assert [(got[k]["lang_pred"], got[k]["score"], got[k]["rejected"]) for k in range(40, 44)] == [("und", 0.0, True)] * 4
    kept = keep_identified(spark.createDataFrame([(1, unseen[0], 5), (2, None, 6)], f"{DOCUMENT}, score int"), model)
    assert [tuple(r) for r in kept.collect()] == [(1, unseen[0], 5)]


def test_languages_without_training_rows(spark):
    model = fit_language_model(spark.createDataFrame([], f"{DOCUMENT}, lang string"))
    assert [r["lang_pred"] for r in identify_languages(documents(spark, ["the"]), model).collect()] == ["und"]


def counted(text: str | None) -> tuple:
    """The basic counts, word by word and window by window."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = [tuple(words[k : k + 8]) for k in range(len(words) - 7)]
    repeated = {k + i for k, window in enumerate(windows) if windows.count(window) > 1 for i in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_quality_rules(spark):
    clean = sentences(WORDS["en"], 5, 3, length=60)
    junk = [re.sub(" ", "*** ", clean[0]), clean[1].upper(), clean[2].replace(" ", " | "), " ".join(w for w in WORDS["en"] for _ in range(6))]
    repeats = ["\n".join([clean[0][:90]] * 3), "é à\né à\r\né à\n\n", "one two three four five six seven eight " * 3]
    texts = [*clean, *junk, *repeats, *ODD_TEXTS]
    rules = order_rules(documents(spark, texts))
    assert set(rules) == set(RULES)
    got = {r["doc_id"]: r for r in apply_quality_rules(documents(spark, texts), rules).collect()}
    for k, text in enumerate(texts):
        assert tuple(got[k])[1:6] == counted(text), text
        words, *_, again = counted(text)
        assert got[k]["base_failed"] == (words < 20 or 100 * again > 30 * words)
    assert [got[k]["kept"] for k in range(len(texts))] == [True] * 5 + [False] * (len(texts) - 5)
    assert apply_quality_rules(documents(spark, []), rules).count() == 0


def test_quality_rules_without_any_text(spark):
    empty = documents(spark, [None, "", None, ""])
    got = apply_quality_rules(empty, order_rules(empty)).collect()
    assert sorted(tuple(r) for r in got) == [(k, 0, 0, 0, 0, 0, True, False) for k in range(4)]


def test_quality_scores_of_unseen_texts(spark):
    good, bad = sentences(WORDS["en"], 60, 4), [re.sub(" ", "$$$ ", text) for text in sentences(WORDS["en"], 60, 5)]
    labelled = [(k, text, int(k < 50)) for k, text in enumerate(good[:50] + bad[:50])]
    model = fit_neighbours(spark.createDataFrame([*labelled, (200, "x", None), (201, None, 0)], f"{DOCUMENT}, quality int"))
    got = {r["doc_id"]: r["score"] for r in score_quality(documents(spark, good[50:] + bad[50:] + ODD_TEXTS), model).collect()}
    assert min(got[k] for k in range(10)) > 0.5 > max(got[k] for k in range(10, 20))
    assert all(0 <= score <= 1 for score in got.values()) and len(got) == 25
    nothing = fit_neighbours(spark.createDataFrame([], f"{DOCUMENT}, quality int"))
    assert [r["score"] for r in score_quality(documents(spark, ["a b"]), nothing).collect()] == [0.5]


def test_licences(spark):
    texts = {
        "Some text.\nLicensed under the Apache License, Version 2.0.": ["Apache-2.0"],
        "This work is licensed under the GNU General Public License, version 3.": ["GPL-3.0-only"],
        "Licensed under the GNU General Public License, version 3; or any later version.": ["GPL-3.0-or-later"],
        "Released under the MIT License. More. Licensed under CC BY-NC 4.0.": ["MIT", "CC-BY-NC-4.0"],
        "A driving license is not a permission.": [],
        "Released under the MIT License.\nReleased under the MIT License.": ["MIT"],
    }
    got = {r["doc_id"]: r["licences"] for r in scan_licenses(documents(spark, [*texts, *ODD_TEXTS])).collect()}
    assert [got[k] for k in range(len(got))] == [*texts.values(), *[[]] * len(ODD_TEXTS)]


MIT = """MIT License

Copyright (c) 2020 Somebody

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
GPL = """# This program is free software{0} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{1} either version {2} of the License, or
# (at your option) any later version.
#
# You should have received a copy."""
BSD = """Copyright (c) 2020, Somebody
All rights reserved.

Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice."""
ENDORSE = """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission."""


def test_licence_notices(spark):
    texts = {
        MIT: ["MIT"],
        MIT.split("\n\n", 2)[2]: ["MIT"],
        GPL.format(";", ";", 2): ["GPL-2.0-or-later"],
        GPL.format(":", ",", 3): ["GPL-3.0-or-later"],
        BSD: ["BSD-2-Clause"],
        BSD + ENDORSE: ["BSD-3-Clause"],
        "// SPDX-License-Identifier: MIT\npragma once;": ["MIT"],
        "/* SPDX-License-Identifier: (GPL-2.0 WITH Linux-syscall-note OR EUPL-1.2) */": ["GPL-2.0-only", "EUPL-1.2"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "This project is licensed under the MIT License - see the LICENSE file for details.": ["MIT"],
        "Some heading\nReleased under the MIT License\nand more text": ["MIT"],
        "This code is not licensed under the MIT License.": [],
    }
    got = {r["doc_id"]: r["licences"] for r in scan_licenses(documents(spark, list(texts))).collect()}
    assert [got[k] for k in range(len(got))] == list(texts.values())
    assert all(re.search(KEYWORDS, sentence) for sentence in SENTENCES if not sentence.startswith("under ") and "endorse" not in sentence)


QUESTION = "A train leaves the old station at 7 and runs for 90 km before it meets another train that left at 7 too. How long did it run?"


def test_benchmark_items_in_documents(spark):
    filler = sentences(WORDS["en"], 2, 6, length=80)
    texts = [
        f"{filler[0]} {QUESTION} {filler[1]}",
        f"{filler[0]} {QUESTION.replace('7', '8').replace('90', '120.5')} {filler[1]}",
        QUESTION.replace("at 7 and", "at 8 and").replace("90", "10"),
        " ".join(QUESTION.split()[:9]) + " " + filler[0],
        *filler,
        *ODD_TEXTS,
    ]
    bench = spark.createDataFrame([(7, QUESTION), (8, None), (9, ""), (10, "one two")], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in find_leaks(documents(spark, texts), bench).collect()}
    assert got == {(0, 7, True), (1, 7, False)}
    left = remove_leaks(documents(spark, texts), bench)
    assert {r["doc_id"] for r in left.collect()} == set(range(2, len(texts)))
    assert find_leaks(documents(spark, []), bench).count() == 0


def test_texts_stay_in_place_when_leaks_are_dropped(spark, capsys):
    bench = spark.createDataFrame([(7, QUESTION)], "item_id int, text string")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left = remove_leaks(documents(spark, [QUESTION, None, "x"]), bench)
        left.explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
    assert sorted(r["doc_id"] for r in left.collect()) == [1, 2]


def test_text_before_a_name_is_only_read_at_capitals():
    assert all(pattern.startswith(r"(?=\p{Lu}") for pattern in (NAME_START, OPEN_START))


def test_names_at_sentence_starts_and_short_items(spark):
    filler = sentences(WORDS["en"], 1, 6, length=80)[0]
    apples = "{0} has {1} apples. {0} buys {2} more apples. How many apples does {0} have now?"
    texts = [
        f"{filler} {apples.format('Anna', 7, 4)} {filler}",
        f"{filler} {apples.format('Tom', 5, 3)}",
        f"{filler} What is 17 + 25? {filler}",
        f"{filler} What is 8 + 9? {filler}",
        f"{filler} From 3 to 4 km, 5 6. {filler}",
        apples.format("Anna", 7, 4).replace("Anna buys", "Paul buys"),
    ]
    bench = spark.createDataFrame([(1, apples.format("Tom", 5, 3)), (2, "What is 17 + 25?"), (3, "17 + 25")], "item_id int, text string")
    got = {(r["doc_id"], r["item_id"], r["verbatim"]) for r in find_leaks(documents(spark, texts), bench).collect()}
    assert got == {(0, 1, False), (1, 1, True), (2, 2, True), (2, 3, True), (3, 2, False)}


PAGE = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href="/">Home</a></nav>
<div class="top"><a href="/x">Link {0}</a></div><article><h1>Title&nbsp;{0} &amp; more</h1><p><b>First   part<br>of {0}.<p>Second
part {0}.</p><div class="terms">Read our terms.</div></article><section id="comments"><p>Nice {0}!</p></section><footer>&copy;</footer>"""


@pytest.mark.parametrize("pages", [2, 12])
def test_page_texts(spark, pages):
    rows = [(k, f"https://a.example/{k}", PAGE.format(k)) for k in range(pages)] + [(90, None, None), (91, "x", ""), (92, "http://b.example", "<p>Only &lt;text&gt;")]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for k in range(pages):
        assert got[k] == f"Title {k} & more\nFirst part of {k}.\nSecond part {k}.\nRead our terms."
    assert (got[90], got[91], got[92]) == ("", "", "Only <text>")


ARTICLE = """<html class="cookies-not-set"><head><title>T</title><body class="single has-sidebar"><div class="site-header">Menu</div><div class="widget"><article class="no-sidebar">
<header><h1>Title {0}</h1></header><p>Text {0}.</p><figure><img src="x"><figcaption>Caption {0}</figcaption></figure><ul><li><a href="/{0}">Source {0}</a></li></ul>
<div class="share">Share {0}</div></article></div><div id="comments"><article class="comment">Nice {0}!</article></div></body></html>"""


@pytest.mark.parametrize("pages", [2, 12])
def test_whole_articles_stay(spark, pages):
    rows = [(k, f"https://a.example/{k}", ARTICLE.format(k)) for k in range(pages)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Title {k}\nText {k}.\nCaption {k}\nSource {k}" for k in range(pages)}


def page_texts(spark, rows, **options) -> list[tuple]:
    return sorted((r["page_id"], r["text"]) for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string"), **options).collect())


@pytest.mark.parametrize("headed", [9, 12])
def test_headings_that_articles_share_stay(spark, headed):
    page = "<article><h2>{1}</h2><p>Text {0}.</p></article><p>All rights reserved.</p>"
    rows = [(k, "https://a.example/x", page.format(k, "Summary" if k < headed else f"Part {k}")) for k in range(12)]
    wanted = [(k, f"{'Summary' if k < headed else f'Part {k}'}\nText {k}.") for k in range(12)]
    assert page_texts(spark, rows) == wanted
    assert page_texts(spark, rows, broadcast_tokens=0) == wanted
    assert page_texts(spark, rows * 2) == sorted(wanted * 2)


def test_no_pages(spark):
    assert page_texts(spark, []) == []


@pytest.mark.parametrize(
    "source, text",
    [
        ('<p title=5">One.</p>', "One."),
        ('<p title="a > b">One.</p>', "One."),
        ("<p title = 'a > b' class=x>1 < 2 &amp; 3</p>", "1 < 2 & 3"),
        ("<!--> One.<!-- <p>Two</p> --><p>Three<a href=x", "One. Three"),
        ("<svg-icon>One.</svg-icon><script>if (a</b>c) d</script >Two.", "One. Two."),
    ],
)
def test_markup_is_no_text(source, text):
    assert " ".join(block.text for block in text_blocks_of(source)) == text


@pytest.mark.parametrize("piece", ["<a ", "<p title='", "</script", "<div>", "<b><li>", "<form><main>", "<!"])
def test_malformed_pages_take_linear_time(piece):
    def seconds(times: int) -> float:
        start = time.process_time()
        text_blocks_of(piece * times)
        return time.process_time() - start

    assert seconds(80_000) < 8 * seconds(20_000) + 0.5


def test_names_that_only_start_sentences(spark):
    item = "Tom has 5 apples. Tom buys 3 more apples. How many apples are left?"
    changed = [item, item.replace("Tom", "Anna").replace("5", "7"), item.replace("Tom", "Anna", 1), "Tom has apples. How many?"]
    found = find_leaks(documents(spark, changed), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted((r["doc_id"], r["verbatim"]) for r in found.collect()) == [(0, True), (1, False)]


def test_leaks_in_a_very_long_text(spark):
    item = "A farmer named Ole sells 12 eggs per day to the market and keeps the rest for breakfast."
    filler = " ".join(f"word{chr(97 + k % 26)}{chr(97 + k // 26 % 26)} is" for k in range(100_000))
    found = find_leaks(documents(spark, [filler, f"{filler} {item} {filler}"]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [(r["doc_id"], r["share"]) for r in found.collect()] == [(1, 1.0)]


def test_windows_are_not_sliced_from_all_words(spark):
    windows = document_windows(documents(spark, ["one two three four five six"]), [5])
    assert [r["doc_words"] for r in windows.collect()] == ["one two three four five".split(), "two three four five six".split()]
    assert "slice(" not in windows._jdf.queryExecution().executedPlan().toString()


def test_random_letters_are_rejected(spark):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"

    def word() -> str:
        return "".join(rng.choices(letters, k=rng.randint(2, 7)))

    lexicons = {f"l{k:02}": [word() for _ in range(40)] for k in range(20)}
    rows = [(k, text, lang) for lang, words in lexicons.items() for k, text in enumerate(sentences(words, 60, 1, length=40))]
    model = fit_language_model(spark.createDataFrame(rows, f"{DOCUMENT}, lang string"))
    clean = [text for words in lexicons.values() for text in sentences(words, 10, 2, length=40)]
    noise = [" ".join(word() for _ in range(40)) for _ in range(200)]
    got = sorted((r["doc_id"], r["rejected"]) for r in identify_languages(documents(spark, clean + noise), model).collect())
    assert sum(rejected for _, rejected in got[:200]) <= 4
    assert sum(rejected for _, rejected in got[200:]) >= 180
