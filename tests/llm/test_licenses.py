"""Tests for license family classification on unseen, synthetic notices."""

import random
import re
import textwrap

import pytest

from forecourt.llm.licenses import (
    classify_paragraphs,
    train_license_model,
    scan_licenses,
)
from tests.llm.corpus import make_documents, make_edge_case_texts, prose
from tests.support import assert_rows_equal, get_physical_plan

NOTICES = {
    "This plugin is released under the MIT licence, see the file COPYING.": "MIT",
    '# licensed under the apache license, version 2.0 (the "License");': "Apache",
    "The library is licensed under the BSD 2-Clause License.": "BSD",
    "This game is licensed under the GNU General Public License, version 2.": "GPL",
    "It is licensed under the GNU Lesser General Public License, version 2.1.": "LGPL",
    "The server is licensed under the GNU Affero General Public License.": "AGPL",
    "// SPDX-License-Identifier: MPL-2.0": "MPL",
    "Photos licensed under CC BY 4.0": "CC-BY",
    "Maps licensed under CC BY-SA 4.0": "CC-BY-SA",
    "Songs licensed under CC BY-NC 4.0": "CC-BY-NC",
    "This book is licensed under a Creative Commons Attribution-NonCommercial 4.0 License.": (
        "CC-BY-NC"
    ),
    "Copyright 2031 Example Ltd. ALL RIGHTS RESERVED": "proprietary",
    "The general public may use the license plate reader.": "unknown",
    "A degree from MIT is no license to print money.": "unknown",
    "All tables are reserved, but you have rights.": "unknown",
    "The software was released under pressure.": "unknown",
}

# Opening paragraphs of the public license texts. The copyright holder is fictional.
HEADERS = {
    "GPL": [
        "Copyright (C) 2031 Example Ltd.",
        "This program is free software: you can redistribute it and/or modify it under the terms of"
        " the GNU General Public License as published by the Free Software Foundation, either"
        " version 3 of the License, or (at your option) any later version.",
    ],
    "BSD": [
        "Copyright (c) 2031 Example Ltd. All rights reserved.",
        "Redistribution and use in source and binary forms, with or without modification, are"
        " permitted provided that the following conditions are met:",
        "1. Redistributions of source code must retain the above copyright notice, this list of"
        " conditions and the following disclaimer.",
    ],
    "MIT": [
        "Copyright (c) 2031 Example Ltd.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction, including without limitation the rights to use, copy, modify, merge,"
        " publish, distribute, sublicense, and/or sell copies of the Software, and to permit"
        " persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
}


def wrap_as_comment(paragraphs, width=72, prefix="", newline="\n"):
    """Wrap paragraphs to `width`, add a blank line after each, and prefix every line."""
    lines = [line for text in paragraphs for line in [*textwrap.wrap(text, width), ""]]
    return newline.join(prefix + line for line in lines)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    texts = [
        f"{prose(rng, 30)}\n{prose(rng, 9, 'cc')}" for _ in range(300)
    ] + make_edge_case_texts(rng)
    return train_license_model(
        make_documents(spark, texts + ["Released under the MIT License."] * 50)
    )


def test_classifies_reworded_notices_and_ignores_incidental_keywords(spark, model):
    rng = random.Random(19)
    docs = make_documents(
        spark, [f"{prose(rng, 40)}\n{prose(rng, 5)} {notice}\r\n" for notice in NOTICES]
    )
    licenses_df = scan_licenses(docs, model)
    assert_rows_equal(
        licenses_df.select("doc_id", "license"), enumerate(NOTICES.values())
    )
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", get_physical_plan(licenses_df)
    )


@pytest.mark.parametrize("family", HEADERS)
def test_wrapped_headers_fully_match_templates(spark, model, family):
    texts = [
        wrap_as_comment(HEADERS[family], width, prefix, newline)
        for width in (72, 30)
        for prefix in ("", "  ", "# ", " * ")
        for newline in ("\n", "\r\n", "\r")
    ]
    expected = {family: 1.0} | ({"proprietary": 1.0} if family == "BSD" else {})
    actual = scan_licenses(make_documents(spark, texts), model).collect()
    assert [{n.family: n.similarity for n in r.notices} for r in actual] == [
        expected
    ] * len(texts)
    assert {r.license for r in actual} == {family}


def test_detects_wrapped_notices_without_blank_line_separators(spark, model):
    rng = random.Random(21)
    notices = [text for header in HEADERS.values() for text in header]
    text = wrap_as_comment([prose(rng, 500), *notices, prose(rng, 500)]).replace(
        "\n\n", "\n"
    )
    row = scan_licenses(make_documents(spark, [text]), model).first()
    assert {n.family for n in row.notices} == {*HEADERS, "proprietary"}


def test_multiline_passage_scores_match_space_joined_lines(spark, model):
    text = "Released under\nthe MIT License.\nSee the file\n\nAll rights\n#\nreserved."
    lines = re.split("\n+", text)
    line_spans = [(start, 1) for start in range(len(lines))] + [(0, 2), (0, 3)]
    joined_docs = make_documents(
        spark, [" ".join(lines[start : start + count]) for start, count in line_spans]
    )
    assert_rows_equal(
        classify_paragraphs(make_documents(spark, [text]), model).drop("doc_id"),
        [
            (*line_spans[r.doc_id], *r[3:])
            for r in classify_paragraphs(joined_docs, model).collect()
        ],
    )


def test_classifies_prose_as_unknown_with_high_confidence(spark, model):
    docs = make_documents(spark, [prose(random.Random(n), 30, "bb") for n in range(20)])
    assert all(
        r.family == "unknown" and r.probability > 0.95
        for r in classify_paragraphs(docs, model).collect()
    )


def test_template_matching_rejects_out_of_order_keywords(spark, model):
    docs = make_documents(
        spark, ["apache license, 2.0 apache 2, the apache licensed version"]
    )
    assert classify_paragraphs(docs, model).first().family == "Apache"
    assert scan_licenses(docs, model).first().license == "unknown"


def test_handles_edge_case_rows_and_multiple_licenses(spark, model):
    rng = random.Random(20)
    texts = make_edge_case_texts(rng)
    rights_notice = "All rights reserved."
    multi_license = "\n".join(
        [texts[-1], rights_notice, "Licensed under the ISC License.", rights_notice]
    )
    rows = [
        *enumerate(texts),
        (50, multi_license),
        (50, multi_license),
        (None, "All rights reserved."),
        (None, ""),
    ]
    families_by_id = {
        r.doc_id: {n.family for n in r.notices}
        for r in scan_licenses(make_documents(spark, rows), model).collect()
    }
    assert families_by_id == {n: set() for n in range(len(texts))} | {
        50: {"ISC", "proprietary"},
        None: {"proprietary"},
    }
