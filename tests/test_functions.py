"""Test column expressions against pure Python reference implementations. All malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, concat, lit, struct, when

from sparrowmill.functions.arrays import (
    argmax_label,
    chunks,
    pad_left,
    pad_right,
    term_counts,
)
from sparrowmill.functions.dates import DayRange, compact_day
from sparrowmill.functions.json_values import is_json
from sparrowmill.functions.text import alphabetic_words, message_body, terms
from sparrowmill.plans.coins.payload import extract_usd_decimal, parse_payload, usd
from sparrowmill.sources.tables import create_literal_df
from tests.odd_rows import make_response_body


def evaluate_expression(spark, expression, values, data_type="string"):
    input_df = create_literal_df(
        spark, enumerate(values), f"place int, value {data_type}"
    )
    return [
        result
        for _, result in sorted(
            input_df.select("place", expression(col("value"))).collect()
        )
    ]


def assert_expression_results(spark, expression, cases, data_type="string"):
    values = [value for value, _ in cases]
    assert list(
        zip(values, evaluate_expression(spark, expression, values, data_type))
    ) == list(cases)


def test_compact_day_matches_strptime(spark):
    def parse_reference_date(date_int):
        try:
            return (
                datetime.strptime(str(date_int), "%Y%m%d").date()
                if len(str(date_int)) == 8
                else None
            )
        except ValueError:
            return None

    date_ints = [
        year * 10000 + month_day
        for year in (999, 1900, 2000, 2023, 2024, 9999, 10000)
        for month_day in range(1400)
    ]
    date_ints += [None, -(2**31), 2**31 - 1]
    assert_expression_results(
        spark,
        compact_day,
        [(date_int, parse_reference_date(date_int)) for date_int in date_ints],
        "int",
    )


@pytest.mark.parametrize(
    "bounds",
    [
        ("2025-01-02", "2025-01-01"),
        ("2025-1-2", "2025-02-01"),
        ("2025-01-01", None),
        ("20250101", "20250102"),
    ],
)
def test_day_range_rejects_invalid_bounds(bounds):
    with pytest.raises(ValueError):
        DayRange.parse(*bounds)


def test_day_range_detects_overlapping_periods():
    day_range = DayRange(date(2024, 11, 30), date(2025, 1, 1))
    assert all(
        map(
            day_range.touches,
            [
                "2024",
                "2025",
                "2024-11",
                "2024-12",
                "2025-01",
                "2024-11-30",
                "2025-01-01",
            ],
        )
    )
    assert not any(
        map(
            day_range.touches,
            ["2023", "2026", "2024-10", "2025-02", "2024-11-29", "2025-01-02"],
        )
    )


def test_json_parsing_matches_python_json_module(spark):
    def extract_price(document):
        for field in ("market_data", "current_price", "usd"):
            document = document.get(field) if isinstance(document, dict) else None
        return float(document) if type(document) in (int, float) else None

    def parse_with_python(text):
        try:
            return True, extract_price(json.loads(text))
        except ValueError:
            return False, None

    def parse_with_spark(text):
        return struct(
            is_json(text),
            when(is_json(text), usd(parse_payload(text), "current_price")),
        )

    rng = random.Random(1)
    valid_json = make_response_body("12.5")
    texts = [
        '{"a": 1, "a": 2}',
        make_response_body('1, "usd": 2'),
        valid_json * 2,
        f"{valid_json}]",
        f"{valid_json},1]",
        "1],[2",
    ]
    for _ in range(1500):
        offset = rng.randrange(len(valid_json))
        texts.append(
            valid_json[:offset]
            + rng.choice(['"', "", *"{}[],:0e-. x\\\n"])
            + valid_json[offset + rng.randrange(3) :]
        )
    assert_expression_results(
        spark, parse_with_spark, [(text, parse_with_python(text)) for text in texts]
    )
    assert_expression_results(
        spark,
        is_json,
        [
            (None, False),
            (make_response_body("NaN"), False),
            (make_response_body("Infinity"), False),
        ],
    )


def test_decimals_are_parsed_without_float_precision_loss(spark):
    cases = [
        ("2e23", Decimal(2 * 10**23)),
        ("1.2345678901234567890123e12", Decimal("1234567890123.4567890123")),
        ("1234567890.12345678905", Decimal("1234567890.1234567891")),
        ("4.99999999999999999999e-11", Decimal(0)),
        ("-5e-11", Decimal("-1e-10")),
        ("1e28", None),
        ("1e400", None),
        ('"1e3"', None),
    ]
    payload_cases = [
        (make_response_body(literal), expected) for literal, expected in cases
    ]
    assert_expression_results(
        spark,
        lambda text: extract_usd_decimal(
            parse_payload(text), text, "current_price", "decimal(38,10)"
        ),
        payload_cases,
    )


def test_message_body_extraction(spark):
    cases = [
        (None, ""),
        ("no blank line", ""),
        ("H\n\n body \n", " body \n"),
        ("H\n\n one\n\ntwo\n -- \nsig\n\n", "one\n\ntwo"),
        ("H\n\n--\nafter a first rule", "--\nafter a first rule"),
        ("H\n\nbody\n- -\nmore\n---", "body\n- -\nmore"),
        ("H\n\n>a\n >b\n|c\nhe said: d\nHe Said: e\nQuoted from f", " >b\nHe Said: e"),
    ]
    assert_expression_results(spark, message_body, cases)


def test_message_body_matches_line_based_reference(spark):
    def extract_reference_body(text):
        body = text.partition("\n\n")[2]
        lines = body.strip().split("\n")
        last_separator = max(
            (index for index, line in enumerate(lines) if set(line.strip()) <= {"-"}),
            default=0,
        )
        body_lines = lines[:last_separator] if last_separator else body.split("\n")
        return "\n".join(
            line
            for line in body_lines
            if "said:" not in line and not line.startswith(">")
        )

    rng = random.Random(2)
    parts = [
        "\n",
        "\n",
        "\n\n",
        "-",
        "--",
        " ",
        "\r",
        "\xa0",
        "\x1c",
        "\u2028",
        ">",
        "said:",
        "a",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(16))) for _ in range(3000)]
    assert_expression_results(
        spark, message_body, [(text, extract_reference_body(text)) for text in texts]
    )


def test_tokenisers(spark):
    text = "The Ñandú's b2b a_b x 42 Да"
    assert evaluate_expression(spark, lambda value: terms(value, ["the"]), [text]) == [
        ["ñandú", "b2b", "a_b", "42", "да"]
    ]
    assert evaluate_expression(spark, alphabetic_words, [text]) == [
        ["the", "ñandú", "s", "a", "b", "x", "да"]
    ]


def test_padding_and_chunks(spark):
    arrays = [[], [1], [1, 2, 3]]
    assert evaluate_expression(
        spark, lambda ids: pad_left(ids, 2), arrays, "array<int>"
    ) == [[0, 0], [0, 1], [2, 3]]
    assert evaluate_expression(
        spark, lambda ids: pad_right(ids, 2), arrays, "array<int>"
    ) == [[0, 0], [1, 0], [2, 3]]
    assert (
        evaluate_expression(
            spark,
            lambda ids: concat(pad_left(ids, 0), pad_right(ids, 0)),
            arrays,
            "array<int>",
        )
        == [[]] * 3
    )
    assert evaluate_expression(
        spark, lambda ids: chunks(ids, 2), arrays, "array<int>"
    ) == [None, [[1]], [[1, 2], [3]]]


def test_term_counts_are_sorted_by_term(spark):
    cases = [
        ([], []),
        (["a"], [("a", 1)]),
        (["ñ", "b", "ñ", "a", "ñ", "a"], [("a", 2), ("b", 1), ("ñ", 3)]),
    ]
    assert_expression_results(spark, term_counts, cases, "array<string>")


def test_argmax_label_breaks_near_ties_by_smallest_label(spark):
    cases = [([1.0, 1.0 - 1e-10, 0.0], 3), ([1.0, 1.0 - 1e-8, 0.0], 7)]
    assert_expression_results(
        spark,
        lambda scores: argmax_label(lit([7, 3, 1]), scores),
        cases,
        "array<double>",
    )
