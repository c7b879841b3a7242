"""Tests for PII seed matching and context-based discovery. All identifiers are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from forecourt.llm.identifiers import may_contain_identifier, seed_spans
from forecourt.llm.personal_data import find_personal_data, redact
from tests.llm.corpus import make_documents, make_edge_case_texts, prose
from tests.support import assert_rows_equal, to_multiset


def is_luhn_valid(digits):
    return (
        sum(
            int(c)
            for n, d in enumerate(digits[::-1])
            for c in str(int(d) * (1 + n % 2))
        )
        % 10
        == 0
    )


def find_reference_spans(text):
    def get_digits(match):
        return re.sub("[^0-9]", "", match)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (r"[0-9]+(\.[0-9]+){3}", lambda m: max(map(int, m.split("."))) <= 255),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda m: 13 <= len(get_digits(m)) <= 19 and is_luhn_valid(get_digits(m)),
        ),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(get_digits(m)) <= 15),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


TEXT_FRAGMENTS = [
    *"a@.._+- ()é\U0001f6000019",
    "b.c",
    "@x.y",
    "255.",
    "256.",
    "1.1",
    "0000",
    "4111 1111",
    "+1",
]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), min_size=6, max_size=40).map("".join))
def test_seed_spans_equal_leftmost_reference_regex_matches(text):
    assert seed_spans(text) == find_reference_spans(text)
    assert may_contain_identifier(text) or not find_reference_spans(text)


@pytest.mark.parametrize("unit", ["a", "7", "1.", "a@", "+1 ", "0"])
def test_long_repetitive_input_avoids_quadratic_time(unit):
    assert all(kind == "ip" for kind, _, _ in seed_spans(unit * 300_000))


def marked(spark, texts, **options):
    rows = find_personal_data(make_documents(spark, texts), **options).collect()
    return {
        (span.kind, texts[row.doc_id][span.start : span.end])
        for row in rows
        for span in row.spans
        if not span.seed
    }


def test_bootstrapping_discovers_unseen_formats_across_passes(spark, spread_out):
    rng = random.Random(15)
    local_numbers = [f"555 01{n}0" for n in range(4)]
    lines = [f"ring me on +1 202 555 01{n:02d} tonight" for n in range(30)]
    lines += [f"ring me on {number} tonight" for number in local_numbers]
    lines += [f"faxline: {number}." for number in local_numbers * 3] + [
        "faxline: 555-0199."
    ]
    lines += [f"mailto user{n}@example.org" for n in range(9)] + [
        "mailto (kim[at]example.org)"
    ]
    lines += [f"the 192.0.2.{n}" for n in range(9)] + ["the model-3000", *["the"] * 60]
    lines += [
        "twice seen@example.org",
        "twice seen@example.org",
        "twice part_number",
    ] * 9
    texts = [f"{prose(rng, 9)} é {line} {prose(rng, 9)}" for line in lines]
    first_pass = {
        ("email", "kim[at]example.org"),
        *(("phone", number) for number in local_numbers),
    }
    assert marked(spark, texts, passes=1) == first_pass
    assert marked(spark, texts) == first_pass | {("phone", "555-0199")}


def test_returns_seed_spans_for_every_edge_case_row(spark):
    rng = random.Random(16)
    texts = [
        *make_edge_case_texts(rng),
        "\U0001f600 a@example.org 192.0.2.1 +1 411 1111 1111 11 b@example.org",
    ]
    texts.append(f"{prose(rng, 20_000)} 4111-1111-1111-1111")
    rows = [*enumerate(texts), (10, texts[10]), (None, "192.0.2.7"), (None, None)]
    result_rows = find_personal_data(make_documents(spark, rows)).collect()
    actual = [
        (doc_id, tuple(span[:3] for span in spans)) for doc_id, spans in result_rows
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(find_reference_spans(text))) for doc_id, text in rows
    )


def test_redacts_overlapping_spans_once(spark):
    docs = make_documents(spark, ["é x@192.0.2.1 or 192.0.2.9!", "none", None])
    spans_df = docs.select("doc_id", "text").join(find_personal_data(docs), "doc_id")
    redacted_df = spans_df.select(redact(col("text"), col("spans")))
    assert_rows_equal(redacted_df, [("é <email> or <ip>!",), ("none",), (None,)])
