"""Recognise the licences that documents are under, sentence by sentence.

Each sentence is normalised and looked up among known licence sentences.  The
identifiers found in a document, in their order, are then matched against
licence rules: sequences of identifiers, the most specific first.  A rule uses
up the sentences it matches, so that a short statement does not count again
where it is part of a longer one.

Everything runs as built-in column functions, within each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.sources.tables import read_table

# Names that licences go by in statements such as "released under the ...": identifier.
NAMES = {
    "mit license": "mit", "mit": "mit", "apache license version 2 0": "apache-2", "apache license 2 0": "apache-2", "apache 2 0 license": "apache-2", "apache 2 0": "apache-2",
    "mozilla public license version 2 0": "mpl-2", "mozilla public license 2 0": "mpl-2", "mpl 2 0": "mpl-2", "isc license": "isc", "boost software license version 1 0": "bsl-1",
    "bsd 3 clause license": "bsd-3", "3 clause bsd license": "bsd-3", "bsd 2 clause license": "bsd-2", "2 clause bsd license": "bsd-2", "eclipse public license 2 0": "epl-2",
    "cc0 1 0": "cc0-1", "cc by 4 0": "cc-by-4", "cc by sa 4 0": "cc-by-sa-4", "cc by nc 4 0": "cc-by-nc-4", "cc by nd 4 0": "cc-by-nd-4",
    "creative commons attribution 4 0 international license": "cc-by-4", "creative commons attribution sharealike 4 0 international license": "cc-by-sa-4",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4", "creative commons attribution noderivatives 4 0 international license": "cc-by-nd-4",
}

# Normalised sentence: its identifier.  Sentences of one meaning share an identifier.
SENTENCES = {
    "mit license": "mit",
    "the mit license": "mit",
    "the mit license mit": "mit",
    "apache license version 2 0 january 2004": "apache-2",
    "the asf licenses this file to you under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "license-copy",
    "you may obtain a copy of the license at http www apache org licenses license 2 0": "license-copy",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software": "mit-grant",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software"
    " without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit"
    " persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-notice",
    "the software is provided as is without warranty of any kind": "no-warranty",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a"
    " particular purpose and noninfringement": "no-warranty",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "all advertising materials mentioning features or use of this software must display the following acknowledgement": "bsd-advertising",
    "may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this"
    " permission notice appear in all copies": "isc",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this"
    " permission notice appear in all copies": "isc",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd",
    "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the"
    " following restrictions": "zlib",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2",
    "or any later version": "or-later",
    "all rights reserved": "reserved",
}

# Sequence of sentence identifiers: the licence it stands for.  Rules are tried in this order.
RULES = [
    ("apache-2 apache-compliance license-copy", "Apache-2.0"),
    ("apache-2 apache-compliance", "Apache-2.0"),
    ("apache-2", "Apache-2.0"),
    ("mit mit-grant mit-notice no-warranty", "MIT"),
    ("reserved mit-grant", "MIT"),
    ("mit-grant mit-notice no-warranty", "MIT"),
    ("mit-grant mit-notice", "MIT"),
    ("mit-grant", "MIT"),
    ("mit", "MIT"),
]

# The GNU licences: name, identifier, SPDX name and versions.
GNU = (
    ("gnu general public license", "gpl", "GPL", ("2", "3")),
    ("gnu lesser general public license", "lgpl", "LGPL", ("2 1", "3")),
    ("gnu library general public license", "lgpl", "LGPL", ("2",)),
    ("gnu affero general public license", "agpl", "AGPL", ("3",)),
)
for _name, _id, _spdx, _versions in GNU:
    _terms = f"you can redistribute it and or modify it under the terms of the {_name}"
    _publisher = "as published by the free software foundation"
    SENTENCES[f"{_terms} {_publisher}"] = f"{_id}-terms"
    for _version in _versions:
        _dotted = _version.replace(" ", ".")
        _licence = f"{_spdx}-{_dotted if '.' in _dotted else _dotted + '.0'}"
        _later = f"either version {_version} of the license or at your option any later version"
        NAMES |= {f"{_name} {_word}{_version}": f"{_id}-{_dotted}" for _word in ("version ", "v")} | {f"{_id} v{_version}": f"{_id}-{_dotted}", f"{_id}v{_version}": f"{_id}-{_dotted}"}
        SENTENCES |= {_later: f"{_dotted}-or-later", f"{_terms} {_publisher} {_later}": f"{_id}-{_dotted}-or-later", f"{_terms} version {_version} {_publisher}": f"{_id}-{_dotted}"}
        RULES += [(f"{_id}-{_dotted} {_dotted}-or-later", f"{_licence}-or-later"), (f"{_id}-{_dotted} or-later", f"{_licence}-or-later")]
        RULES += [(f"{_id}-terms {_dotted}-or-later", f"{_licence}-or-later"), (f"{_id}-{_dotted}-or-later", f"{_licence}-or-later"), (f"{_id}-{_dotted}", f"{_licence}-only")]

RULES += [
    ("mpl-2", "MPL-2.0"),
    *((f"{before}{rest}", name) for rest, name in (("bsd-grant bsd-advertising bsd-endorsement", "BSD-4-Clause"), ("bsd-grant bsd-endorsement", "BSD-3-Clause"), ("bsd-grant", "BSD-2-Clause")) for before in ("reserved ", "")),
    ("bsd-3", "BSD-3-Clause"),
    ("bsd-2", "BSD-2-Clause"),
    ("isc", "ISC"),
    ("0bsd", "0BSD"),
    ("zlib", "Zlib"),
    ("bsl-1", "BSL-1.0"),
    ("epl-2", "EPL-2.0"),
    ("unlicense", "Unlicense"),
    ("cc-by-sa-4", "CC-BY-SA-4.0"),
    ("cc-by-nc-4", "CC-BY-NC-4.0"),
    ("cc-by-nd-4", "CC-BY-ND-4.0"),
    ("cc-by-4", "CC-BY-4.0"),
    ("cc0-1", "CC0-1.0"),
    ("reserved", "proprietary"),
]
SENTENCES |= {f"under {name}": found for name, found in NAMES.items()}

# A sentence ends at a line without words, or at its closing mark before white space; "v. 2.0" goes on.
SENTENCE_END = r"\n[^\p{L}\p{N}\n]*(?=\n)|(?<=[.!?;:])(?<! v\.)\s+"

# Lines that a sentence without closing marks around it may be wrapped over.
WRAPPED_LINES = 16

# Every known sentence holds one of these words.
KEYWORDS = "(?i)licen[sc]e|permission|warranty|later version|rights reserved|redistribut|advertising|public domain|under (?:the )?(?:mit|apache|mpl|cc|l?gpl|agpl)"

# Statements differ in what they call the work and in what follows the licence's name.
STATEMENT = r"^(?:(?:this|the) (?:[a-z]+ ){1,3}(?:is|are) )?(?:made )?(?:licensed|released|distributed|available|published) under (?:the terms of )?(?:the |an? )?"
STATEMENT_REST = r"^(under .+?)(?: the license| see (?:the )?(?:accompanying )?(?:license|copying)\b.*)$"
ENDORSEMENT = r"^.*\bnor (?:the )?names? of .* (?=may be used to endorse)"

# A tag with its licence expression; it stands by itself whatever comes after it.
SPDX_ID = r"[A-Za-z0-9]+(?:[.-]+[A-Za-z0-9]+)*\+?"
SPDX_TAG = rf"(?i:SPDX-License-Identifier):[ \t]*(\(*{SPDX_ID}\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*{SPDX_ID}\)*)*)"
SPDX_MARK = "SPDX-License-Identifier:"


def spdx_ids(sentence: Column) -> Column:
    """Licences of an SPDX expression, marked ``spdx:``; exceptions are left out and old GNU identifiers brought up to date."""
    expression = F.regexp_replace(F.substring(sentence, len(SPDX_MARK) + 1, 10_000), rf"\s+WITH\s+{SPDX_ID}|\b(?:AND|OR)\b(?=\s)", " ")

    def current(name: Column) -> Column:
        return F.regexp_replace(F.regexp_replace(name, r"^([AL]?GPL-\d\.\d)$", "$1-only"), r"^([AL]?GPL-\d\.\d)\+$", "$1-or-later")

    return F.transform(F.regexp_extract_all(expression, F.lit(SPDX_ID), F.lit(0)), lambda name: F.concat(F.lit("spdx:"), current(name)))


def sentence_ids(text: Column) -> Column:
    """Identifiers of the known licence sentences of a text, in order.

    A sentence may be wrapped over lines, with comment marks before each.  Where
    it isn't known as a whole, runs of its lines are looked up, since headings
    and short statements often have no closing mark.
    """
    known = F.create_map(*(F.lit(x) for pair in SENTENCES.items() for x in pair))
    tagged = F.regexp_replace(text, SPDX_TAG, f"\n\n{SPDX_MARK}$1\n\n")
    sentences = F.filter(F.split(tagged, SENTENCE_END), lambda sentence: sentence.rlike(KEYWORDS))

    def look_up(words: Column) -> Column:
        statement = F.regexp_replace(F.regexp_replace(words, STATEMENT, "under "), STATEMENT_REST, "$1")
        return F.try_element_at(known, F.regexp_replace(statement, ENDORSEMENT, ""))

    def runs(lines: Column) -> Column:
        def from_line(_: Column, k: Column) -> Column:
            counts = F.sequence(F.lit(1), F.least(F.lit(WRAPPED_LINES), F.size(lines) - k))
            return F.transform(counts, lambda count: look_up(F.array_join(F.slice(lines, k + 1, count), " ")))

        return F.flatten(F.transform(lines, from_line))

    def find(sentence: Column) -> Column:
        normal = F.transform(F.split(sentence, "\n"), lambda line: F.trim(F.regexp_replace(F.lower(line), "[^a-z0-9]+", " ")))
        lines = F.filter(normal, lambda line: line != "")
        whole, tag = look_up(F.array_join(lines, " ")), F.trim(sentence, F.lit(" \n"))
        return F.when(tag.startswith(SPDX_MARK), spdx_ids(tag)).when(whole.isNotNull() | (F.size(lines) < 2), F.array(whole)).otherwise(runs(lines))

    return F.filter(F.flatten(F.transform(sentences, find)), lambda found: found.isNotNull())


def match_rules(ids: Column) -> Column:
    """Licences whose rules match a sequence of identifiers, each once, in rule order; then those of SPDX tags."""
    rules = F.array(*(F.struct(F.lit(f" {sequence} ").alias("ids"), F.lit(name).alias("licence")) for sequence, name in RULES))
    start = F.struct(F.concat(F.lit(" "), F.array_join(ids, "  "), F.lit(" ")).alias("left"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        sequence = F.replace(rule["ids"], F.lit(" "), F.lit("  "))
        pattern = F.substring(sequence, F.lit(2), F.length(sequence) - 2)
        return F.struct(
            F.replace(state["left"], pattern, F.lit(" | ")).alias("left"),
            F.when(F.contains(state["left"], pattern), F.array_append(state["found"], rule["licence"])).otherwise(state["found"]).alias("found"),
        )

    tagged = F.transform(F.filter(ids, lambda found: found.startswith("spdx:")), lambda found: F.substring(found, 6, 1_000))
    return F.array_distinct(F.concat(F.aggregate(rules, start, apply, lambda state: state["found"]), tagged))


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licences of every document.

    Returns ``doc_id``, ``licences`` (SPDX identifiers, or ``proprietary``) and
    ``sentences`` (identifiers of the licence sentences found).  Both are empty
    where nothing is recognised, NULL and empty texts included.  Repeated rows
    are scanned alike; other columns are left out.
    """
    found = documents.select("doc_id", F.when(F.col("text").rlike(KEYWORDS), F.col("text")).alias("text"))
    ids = found.select("doc_id", F.coalesce(sentence_ids(F.col("text")), F.array().cast("array<string>")).alias("sentences"))
    none = F.array().cast("array<string>")
    return ids.select("doc_id", F.when(F.size("sentences") > 0, match_rules(F.col("sentences"))).otherwise(none).alias("licences"), "sentences")


def license_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
