"""Test that notices and full licence texts are detected by sentence order, and that passing mentions do not match."""

import random

import pytest
import regex

from riskloom.llm.licence_catalogue import (
    LEGAL_TERMS,
    RULES,
    SENTENCE_PATTERNS,
    LicenceRule,
)
from riskloom.llm.licences import scan_licences
from riskloom.llm.queries import licence_scan, read_table
from tests.helpers import get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

# Abridged standard licence texts. Their copyright holders, and all other notices here, are fictional.
MIT = """Copyright (c) 2021 Nobody Inc. All rights reserved.

Permission is hereby granted, free of charge, to any person obtaining a copy
of this software, to deal in the Software without restriction, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND."""

BSD = [
    " * Redistribution and use in source and binary forms, with or without\n * modification, are permitted if:",
    " * 1. Redistributions of source code must retain the above copyright notice.",
    " * 2. Redistributions in binary form must reproduce the above copyright\n *    notice.",
    " * 3. Neither the name of Nobody may be used to endorse or promote products derived from this software\n"
    " *    without specific prior written permission.",
    ' * THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE VOID.',
]

GNU = """# This is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public
# License as published by the Free Software Foundation, either version {} of the License, or (at your option) any
# later version."""

CASES = [
    (MIT, ["MIT"], "permissive"),
    ("\n".join(BSD), ["BSD-3-Clause"], "permissive"),
    ("\n".join(BSD[:3] + BSD[4:]), ["BSD-2-Clause"], "permissive"),
    ("\n".join([BSD[0], BSD[2], BSD[1], *BSD[3:]]), [], "unknown"),
    (
        "\n".join([*BSD[:3], "3. Redistribution on Tuesdays is forbidden.", BSD[4]]),
        [],
        "unknown",
    ),
    (GNU.format("", 3), ["GPL-3.0-or-later"], "copyleft"),
    (GNU.format("Lesser ", 2.1), ["LGPL-2.1-or-later"], "copyleft"),
    (GNU.format("Affero ", 3), ["AGPL-3.0-or-later"], "copyleft"),
    (
        "Distributed under the GNU General Public License (GPL) v2.",
        ["GPL-2.0"],
        "copyleft",
    ),
    ("Some code\nLicense: GPL", ["GPL"], "copyleft"),
    (
        "This form is subject to the terms of the Mozilla Public License, v. 2.0. More.",
        ["MPL-2.0"],
        "copyleft",
    ),
    (
        "// SPDX-License-Identifier: Apache-2.0 OR MIT",
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    (
        "a | b |\nLICENCED UNDER A CREATIVE COMMONS ATTRIBUTION-SHAREALIKE 4.0 LICENCE",
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    (
        "Licensed under CC BY 4.0. Photos shared under CC-BY-NC-ND.",
        ["CC-BY-4.0", "CC-BY-NC-ND"],
        "non-commercial",
    ),
    (
        "This poem is released into the public domain.",
        ["Public-Domain"],
        "public-domain",
    ),
    (
        prose(1, 60_000) + "\nAll rights reserved.",
        ["All-Rights-Reserved"],
        "proprietary",
    ),
    ("This is not licensed under the MIT License.", [], "unknown"),
    (
        "This isn't licensed under the MIT License. It cannot be distributed under the GPL.",
        [],
        "unknown",
    ),
    (
        "Copyright (c) Foo Corporation. All rights reserved. Licensed under the MIT License.",
        ["MIT"],
        "permissive",
    ),
    (
        "SPDX-License-Identifier: MIT\nCopyright 2020 Foo. All rights reserved.",
        ["MIT"],
        "permissive",
    ),
    (
        "Copyright 2020 Foo. All rights reserved.\nIts use is governed by a BSD-style license.",
        ["BSD"],
        "permissive",
    ),
    ("Licensed under the Apache License.", ["Apache"], "permissive"),
    ("Licensed under the Apache License, Version 2.0.", ["Apache-2.0"], "permissive"),
    ("Released under the new BSD license.", ["BSD-3-Clause"], "permissive"),
    ("Licensed under the MIT License, not the GPL.", ["MIT"], "permissive"),
    (
        "Released under the Affero General Public License version 1.",
        ["AGPL-1.0"],
        "copyleft",
    ),
    (
        "Released under the GNU Affero General Public License (AGPL) v3.",
        ["AGPL-3.0"],
        "copyleft",
    ),
    ("We talked about the Apache License, Version 2.0.", [], "unknown"),
    ("Er kam mit Freunden. Human rights matter. Copyright 1999 Nobody.", [], "none"),
    *((text, [], "none") for text in EDGE_CASE_TEXTS),
]


@pytest.fixture(scope="module")
def found(spark):
    return sorted(
        scan_licences(documents(spark, [text for text, _, _ in CASES])).collect()
    )


@pytest.mark.parametrize("case", range(len(CASES)))
def test_detects_expected_licences_and_category(found, case):
    assert (found[case].licences, found[case].category) == CASES[case][1:]


def plain_scan(sentences):
    """Return the sentence identifiers and licences, using a pure-Python reference implementation."""
    identifiers = []
    for sentence in map(str.lower, sentences):
        if any(term in sentence for term in LEGAL_TERMS):
            normalized = sentence.replace("licenc", "licens").replace("n't", " not")
            normalized = " ".join(
                regex.findall(r"(?:[\p{L}\p{N}©]|(?<=\d)\.(?=\d))+", normalized)
            )
            matches = {
                name: regex.search(pattern, normalized)
                for name, pattern in SENTENCE_PATTERNS.items()
            }
            matches = sorted(
                (match.start(), name) for name, match in matches.items() if match
            )
            identifiers += [name for _, name in matches] or [
                "UNKNOWN" if "licens" in normalized else "OTHER"
            ]
    tokens = list(identifiers)
    for rule in RULES:
        for start in range(len(tokens)):
            end = start + 2 * (
                tokens[start : start + 2] == ["COPYRIGHT", "RESERVED"]
                and rule.sentences != "RESERVED"
            )
            for rule_token in rule.sentences.split():
                if tokens[end : end + 1] == [rule_token.rstrip("?")]:
                    end += 1
                elif not rule_token.endswith("?"):
                    break
            else:
                tokens[
                    start : end
                    + 2 * (tokens[end : end + 2] == ["COPYRIGHT", "RESERVED"])
                ] = [rule]
    return identifiers, list(
        dict.fromkeys(
            token.licence for token in tokens if isinstance(token, LicenceRule)
        )
    )


def test_scan_matches_reference_on_generated_notices(spark):
    rng = random.Random(3)
    clauses = [regex.sub(r"\s+\*( \d\.)?", " ", line).rstrip(".:") for line in BSD]
    prefixes = [
        "Licensed under",
        "It isn't released under",
        "Use is governed by",
        "SPDX-License-Identifier:",
        "We like",
    ]
    names = [
        "MIT Licence",
        "GPLv2",
        "LGPL-2.1 or later",
        "BSD, not ISC",
        "Apache-2.0 OR MIT",
        "CC BY-NC 4.0",
        "AGPL",
    ]
    passages = [[f"{prefix} {name}"] for prefix in prefixes for name in names]
    extra_passages = [
        clauses,
        clauses[:3] + clauses[4:],
        clauses[1:],
        ["© Nobody", "All rights reserved"],
        [prose(1, 9)],
    ]
    notices = [
        sum(rng.choices(passages + 5 * extra_passages, k=rng.randint(1, 5)), [])
        for _ in range(400)
    ]
    results = sorted(
        scan_licences(
            documents(spark, [". ".join(notice) for notice in notices])
        ).collect()
    )
    assert [(row.sentences, row.licences) for row in results] == list(
        map(plain_scan, notices)
    )


def test_sentence_identifiers_preserve_text_order(found):
    assert found[0].sentences == [
        "COPYRIGHT",
        "RESERVED",
        "MIT_PERMISSION",
        "MIT_CONDITION",
        "AS_IS",
    ]


def test_custom_catalogue_handles_duplicates_conflicting_columns_and_empty_input(spark):
    rows = [(None, "Ask first. Then ask again!", 1, 2)] * 2
    docs_df = spark.createDataFrame(
        rows, "doc_id long, text string, sentences int, licences int"
    )
    catalogue = {
        "sentences": {"FIRST": "^ask first$", "AGAIN": "ask again"},
        "rules": [
            LicenceRule("Ask-Twice", "polite", "FIRST PLEASE? AGAIN"),
            LicenceRule("Ask", "polite", "FIRST"),
        ],
        "legal_terms": ["ask"],
    }
    assert (
        scan_licences(docs_df, **catalogue).collect()
        == [(None, ["FIRST", "AGAIN"], ["Ask-Twice"], "polite")] * 2
    )
    assert scan_licences(docs_df.limit(0), **catalogue).collect() == []


def test_query_finds_all_notices_without_shuffle_or_python_udf(spark, tables):
    expected_df = read_table(spark, tables, "documents").filter(
        "text rlike '(?i)licensed? |license[.,]|rights reserved'"
    )
    result_df = licence_scan(spark, tables)
    assert {row.doc_id for row in result_df.collect() if row.licences} == {
        row.doc_id for row in expected_df.collect()
    }
    assert not any(
        node in get_physical_plan(result_df) for node in ("Exchange", "Python")
    )
