"""All addresses, card numbers and phone numbers in this module are synthetic test data."""

import hashlib
import random
import re

from sparrowmill.llm.personal_data import find_personal_data
from sparrowmill.llm.queries import personal_data_spans
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_dicts,
    documents,
    make_random_text,
    make_document_rows,
    add_colliding_columns,
)
from tests.support import read_table_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        13 <= len(digits) <= 19
        and sum([*digits[::2], *[sum(divmod(2 * d, 10)) for d in digits[1::2]]]) % 10
        == 0
    )


REFERENCE_PII_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_FORMATS.items()
        if re.search("[0-9@]", text or "")
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def extract_spans(row, learned):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["learned"] == learned
    ]


def test_fixed_format_spans_match_reference_regexes_on_random_and_edge_case_texts(
    spark,
):
    fragments = [
        *"@@..--+  (_😀é\na07",
        "b.c",
        "255",
        "256",
        "1.2.3",
        "4111 1111 1111 1111",
        "+1 (555) 010-0199",
        "x@y.org",
    ]
    texts = [
        "".join(random.Random(seed).choices(fragments, k=40)) for seed in range(600)
    ]
    rows = [
        *make_document_rows(
            [*texts, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 0001.2.3.4 1.2.3.256"]
        ),
        *EDGE_CASE_ROWS,
    ]
    rows += [(None, "😀 me@example.org", None, None, None)] * 2
    actual = collect_dicts(
        find_personal_data(add_colliding_columns(documents(spark, rows)))
    )
    expected = [(doc_id, reference_spans(text)) for doc_id, text, *_ in rows]
    assert sorted(
        ((row["doc_id"], extract_spans(row, False)) for row in actual), key=str
    ) == sorted(expected, key=str)
    assert {kind for _, spans in expected for kind, *_ in spans} == set(
        REFERENCE_PII_FORMATS
    )
    for row in actual:
        assert not any(
            start < fixed_end and fixed_start < end
            for _, start, end in extract_spans(row, True)
            for _, fixed_start, fixed_end in extract_spans(row, False)
        )


def test_search_does_not_overflow_or_hang_on_long_repetitive_text(spark):
    prefixes = [
        "7" * 300_000,
        "7 " * 150_000,
        "a" * 300_000,
        "a." * 150_000,
        "a-" * 150_000,
        "+1" + "(" * 300_000,
    ]
    actual = collect_dicts(
        find_personal_data(
            documents(
                spark,
                make_document_rows(f"{prefix}, me@example.org" for prefix in prefixes),
            )
        )
    )
    assert all(
        [kind for kind, *_ in extract_spans(row, False)] == ["email"] for row in actual
    )


def test_bootstrapping_learns_new_patterns_from_discovered_identifiers(spark):
    seeds = [f"please ring +44 20 7946 0{number:03}" for number in range(60)]
    new_format_mentions = [f"please ring 020-7946-1{number:03}" for number in range(16)]
    new_context_mentions = [
        f"night desk: 020-7946-1{number:03}" for number in range(16)
    ]
    candidates = [
        "night desk: 0161 496 0000",
        "invoice number 2024-000123",
        "please ring 12",
    ]
    mentions = [*candidates, *seeds, *new_format_mentions, *new_context_mentions]
    texts = [
        f"{make_random_text(4, number)} {mention} {make_random_text(4, -number)}"
        for number, mention in enumerate(mentions)
    ]
    docs = documents(spark, make_document_rows(texts))

    def find_learned_identifiers(**options):
        rows = collect_dicts(find_personal_data(docs, **options))
        return {
            (kind, texts[row["doc_id"]][start:end])
            for row in rows
            for kind, start, end in extract_spans(row, True)
        }

    expected_first_iteration = {
        ("phone", text.split()[-1]) for text in new_format_mentions
    }
    assert find_learned_identifiers(max_turns=1) == expected_first_iteration
    assert find_learned_identifiers() == expected_first_iteration | {
        ("phone", "0161 496 0000")
    }


def test_bootstrapping_follows_chained_patterns_until_convergence(spark):
    values = ["+44 20 7946 0000", *[f"020-7946-100{step}" for step in range(7)]]
    texts = [
        f"{word} {value}"
        for step, word in enumerate("abcdefg")
        for value in values[step : step + 2]
    ]
    rows = collect_dicts(
        find_personal_data(
            documents(spark, make_document_rows(texts)), min_confidence=0.005, doubt=0.0
        )
    )
    learned = {
        (kind, texts[row["doc_id"]][start:end])
        for row in rows
        for kind, start, end in extract_spans(row, True)
    }
    assert learned == {("phone", value) for value in values[1:]}


def test_query_hashes_and_counts_fixed_format_spans(spark, medium_dir):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_dicts(personal_data_spans(spark, medium_dir))
    }
    for doc_id, text, *_ in read_table_rows(medium_dir, "documents"):
        spans, row = [
            ":".join(map(str, span)) for span in reference_spans(text)
        ], rows_by_id.pop(doc_id)
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_PII_FORMATS
        )
        assert set(spans) <= set(row["spans"].split(","))
    assert not rows_by_id


def test_handles_empty_input(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
