"""Edge-case rows for every input table.

All rows are synthetic test data, including the messages, the API responses and the deliberately malformed
text. Their keys don't collide with those of the sample tables.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

OUTLET_ORDERS = [
    *[(1, 20231205, 10, 0.5, 3)] * 120,
    (1, 20231201, 10, 0.25, 2),
    (1, 20231221, 10, 0.75, 5),
    (1, 20231222, 10, 0.75, 5),
    (1, 20231210, 10, 900.0, 4),
    (1, 20231210, 10, None, 4),
    (1, 20231210, 10, 0.1, None),
    (2, 20231215, 10, -0.5, -2),
    (2, 20231215, 11, 0.0, 0),
    (2, 20231215, 12, -0.0, 600),
    (3, 20231208, 10, 0.3, 6),
    (None, 20231205, 10, 0.5, 3),
    (1, 20231205, None, 0.5, 3),
    (1, 20221201, 77, 0.5, 7),
    (2, 20221221, 77, 800.0, 2**31 - 1),
    (None, None, None, None, None),
    *[
        (1, date_key, 10, 0.2, 1)
        for date_key in (
            0,
            -20231205,
            231205,
            202312051,
            20231200,
            20230229,
            20240229,
            99999999,
        )
    ],
]

PROMO_OFFERS = [
    *[(1, 10, "D", "2023-12-01", "2023-12-21", "Group 0", 2.0, 3, 5)] * 3,
    (1, 10, "D", "2023-12-10", "2023-12-31", "Group 1", 4.0, 4, 999),
    (1, 10, "D", "2023-12-21", "2023-12-01", "Group 1", 4.0, 1, 999),
    (2, 10, None, "2023-12-15", "2023-12-15", "Group 1", None, None, 999),
    (2, 12, 'a,"b"\nc', "2023-11-01", "2024-01-01", "Group 1", 4.0, 500, 999),
    (3, 10, "\\", "2023-12-01", "2023-12-21", "Group 0", 0.0, 2, None),
    (None, 10, "D", "2023-12-01", "2023-12-21", "Group 0", 2.0, 19, 999),
    *[
        (3, 10, "", start, "2023-12-21", "Group 1", 2.0, 18, 999)
        for start in (
            None,
            "",
            "2023-12-1",
            " 2023-12-01",
            "2023-12-01\n",
            "2023-02-30",
            "0000-01-01",
            "٢٠٢٣-١٢-٠١",
        )
    ],
    *[
        (1, 10, "D", "2023-12-01", "2023-12-21", group, 2.0, 1, 999)
        for group in (
            None,
            "",
            "group 0",
            "Group 1 ",
            " Group 0",
            "Group 0\n",
            "Group 6 Outliers",
        )
    ],
]

INVOICE_LINES = [
    (-index, *line)
    for index, line in enumerate(
        [
            *[
                (1, 7, 20240301, cases)
                for cases in (0.75, -1.5, 0.0, -0.0, None, 2.0**63, -(2.0**63), 1e300)
            ],
            *[
                (2, 8, date_key, 1.0)
                for date_key in (None, 20240230, 2024031, 20240615, 20240615)
            ],
            (None, 7, 20240301, 1.0),
            (1, None, 20240701, 1.0),
            (99, 9, 20240301, 1.0),
            (6, 9, 20240301, 1.0),
            (7, 9, 20240301, 1.0),
        ],
        1,
    )
]

OUTLET_ATTRIBUTES = [
    (-poc, poc, *attributes)
    for poc, attributes in enumerate(
        [
            ("HighUsage", 5.0, 2.0, 10, "2.5", "Alto", "5.Select", "COMIDA"),
            ("HighUsage", 5.0, 2.0, 10, "2.5", "Alto", "5.Select", "COMIDA"),
            ("MinimalUsage", -1.0, 2.0, 0, "007", "Bajo", "1.Inactivos", "Tradicional"),
            ("HighUsage", None, 2.0, 10, "2", "Alto", "5.Select", "COMIDA"),
            ("S/D", None, None, None, "2", "Alto", "5.Select", "COMIDA"),
            ("HighUsage", 5.0, 2.0, 10, "2", "Alto", "5.Select", "COMIDA "),
            ("HighUsage", 5.0, 2.0, 10, "2", "Alto", "5.Select", None),
            ("HighUsage", 5.0, 2.0, 10, "2", "Alto", "5.Select", ""),
            ("HighUsage", 5.0, 2.0, 10, "2", "Alto", None, "comida"),
            ("HighUsage", 5.0, 2.0, 10, "2", "S/D", None, "COMIDA"),
            (None, 5.0, 2.0, 10, "2", None, "5.Select", "Ñ"),
            *[
                ("HighUsage", 5.0, 2.0, 10, density, "Alto", "5.Select", "COMIDA")
                for density in (None, "S/D", "2.", ".5", "-1", "1e3", " 2", "2\n")
            ],
        ],
        1,
    )
]


def make_response_body(
    price: str, volume: str = "1000", cap: str = "5000.5", symbol: str = '"ñ🜁"'
) -> str:
    """Build an API response body with the given values interpolated as raw JSON."""
    usd_values = {"current_price": price, "total_volume": volume, "market_cap": cap}
    fields = ",\n".join(
        f'"{name}": {{"usd": {value}}}' for name, value in usd_values.items()
    )
    return f'{{\n  "symbol": {symbol},\n  "market_data": {{{fields}}}\n}}'


def make_price_history(
    coin: str, prices: list, last_day: date = date(2025, 10, 31), step: int = 1
) -> list[tuple]:
    days = [
        last_day - timedelta(step * offset) for offset in reversed(range(len(prices)))
    ]
    return [
        (
            coin,
            day,
            None if price is None else Decimal(str(price)),
            make_response_body("1"),
        )
        for day, price in zip(days, prices)
    ]


COIN_RAW_DATA = [
    *make_price_history(
        "stairs", [9, 8, 7, 6, 5, 5.005, 9, 8, 7, 6, 4, None, 9, 8, 8, 7, 6, 5, 4]
    ),
    *make_price_history("Stairs", [5, 4, 3, 2, 1, 1], step=20),
    *make_price_history("fifth", [0.35, 0.28, 0.28]),
    *make_price_history("half", [0.0000000002, 0.0000000001, 0, 0, 1]),
    *make_price_history("yearly", [10, 1], step=365),
    *make_price_history("month-end", [10, 1], last_day=date(2025, 10, 1)),
    *make_price_history("negative", [-10, -8, -2]),
    *make_price_history("blank", [None, None]),
    *make_price_history("cent", [0.004, 0.006]),
    *make_price_history("stuck", [0.1] * 45),
    ("shapes", date(2025, 10, 26), Decimal(1), None),
    ("shapes", date(2025, 10, 27), Decimal(1), "[]"),
    (
        "shapes",
        date(2025, 10, 28),
        Decimal(1),
        '{"market_data": {"market_cap": 3, "total_volume": {"usd": 2e3}}}',
    ),
    ("shapes", date(2025, 10, 29), Decimal(1), make_response_body("1", volume='"12"')),
    (
        "shapes",
        date(2025, 10, 30),
        Decimal("9999999999.9999999999"),
        make_response_body("1", volume="-1"),
    ),
]


def make_response_row(
    fetch_id: int,
    coin: str,
    day: str,
    body: str | None,
    status: int | None = 200,
    hour: int = 3,
) -> tuple:
    return fetch_id, datetime(2025, 11, 1, hour, tzinfo=UTC), coin, day, status, body


COIN_RESPONSES = [
    *[make_response_row(-1, "stairs", "2025-10-30", make_response_body("1.5"), hour=9)]
    * 3,
    make_response_row(2**40, "stairs", "2025-10-30", make_response_body("99")),
    make_response_row(-3, "stairs", "2025-10-30", make_response_body('"n/a"'), hour=23),
    make_response_row(-4, "stairs", "2025-10-29", make_response_body("7"), hour=23),
    make_response_row(
        -6,
        "new-2025-01-01",
        "2025-10-30",
        make_response_body("2", cap="null", symbol="7"),
    ),
    make_response_row(
        -5,
        "new-2025-01-01",
        "2025-10-30",
        make_response_body("3", volume="[1]", cap='"5"', symbol="null"),
    ),
    make_response_row(-7, "blank", "2025-10-30", None, status=None),
    make_response_row(-8, "Stairs", "2025-10-30", make_response_body("1"), status=429),
    make_response_row(-9, "x" * 51, "2025-10-30", make_response_body("1")),
    make_response_row(-10, "🜁" * 50, "2020-02-29", make_response_body("1")),
    make_response_row(-11, "../a/b\n", "2025-11-03", make_response_body("1")),
    make_response_row(-12, "", "2025-11-04", make_response_body("1")),
    *[
        make_response_row(-20 - n, "dates", day, make_response_body("1"))
        for n, day in enumerate(["", "2025-02-29", "2025-10-30 ", "30-10-2025"])
    ],
    *[
        make_response_row(
            -30 - n, f"price-{n}", "2025-10-30", make_response_body(price)
        )
        for n, price in enumerate(
            [
                "0",
                "-2",
                "1.5E-5",
                "0.00000000005",
                "1e10",
                "1e9",
                "true",
                "null",
                '"1.5"',
                "{}",
            ]
        )
    ],
    *[
        make_response_row(-50 - n, f"body-{n}", "2025-10-30", body)
        for n, body in enumerate(
            [
                None,
                "",
                " ",
                "null",
                "[]",
                "7",
                "1,2",
                "<html>",
                make_response_body("1")[:-2],
                make_response_body("1") + "x",
                make_response_body("01"),
            ]
            + [
                make_response_body("1").replace('"', "'"),
                f"[{make_response_body('1')}]",
            ]
            + [json.dumps({"market_data": None}), f" {make_response_body('1')}\n"]
        )
    ],
]

HOLIDAY_CALENDAR = [
    (date(2025, 10, 30), "US", "First"),
    (date(2025, 10, 30), "US", "Second"),
    (date(2025, 10, 30), "CN", "Third"),
    (date(2025, 10, 29), "us", "Fourth"),
]

AD_USERS = [
    (1, "male", 30, 50000, 0),
    (2, "Male ", 60, 90000, 1),
    (3, None, 45, 0, 1),
    (4, "Male", None, 50000, 1),
    (5, "Male", 30, None, None),
    (6, "", 30, 50000, None),
    (7, "Female", 30, 50000, 2),
    (8, "Male", 120, 2**31 - 1, None),
    (9, "Male", 22, 20000, 0),
]

POST_HEADER = "From: someone@board.example\nSubject: car\n\n"
QUOTED_LINES = "> quoted god\n| piped\n > kept\nAnn wrote: this\nIn article one\n"
FORUM_POSTS = [
    (post_id, split, label, f"topic.{label}", text)
    for post_id, (split, label, text) in enumerate(
        [
            ("train", 3, None),
            ("train", 0, ""),
            ("train", 0, "Subject: header only"),
            *[
                ("train", index % 3, POST_HEADER + "Car engine, car WHEEL and the road")
                for index in range(30)
            ],
            ("train", 1, POST_HEADER + QUOTED_LINES + "faith god\n--\nsig"),
            ("train", 1, POST_HEADER + "\n first\n\nsecond\n  --- \t\nthird\n\n"),
            ("train", 2, POST_HEADER + "-----\nonly a first rule, baseball\r\n"),
            ("train", 2, POST_HEADER + "Ñandú ñandú nandu x2 a_b 鳴砂 🙂 Да 7 77"),
            ("train", 21, POST_HEADER + "solitary"),
            *[
                ("test", index % 2, POST_HEADER + "car engine car wheel road")
                for index in range(4)
            ],
            ("test", 1, POST_HEADER + "god unheard"),
            ("test", 22, POST_HEADER + "entirely unheard"),
            ("test", 21, POST_HEADER + "solitary solitary"),
            ("test", 0, None),
        ],
        -5,
    )
]

BOOK_FILES = [
    (-file_id, f"odd-{file_id}.{file_type}", file_type, content)
    for file_id, (file_type, content) in enumerate(
        [
            ("txt", None),
            ("txt", "123 --"),
            ("txt", "El GAUCHO's año-2 b2b 3x ñandú 𝒜b x²\r\nİ " * 45),
            ("html", None),
            ("html", "<pre>none</pre>"),
            ("html", "<p>ab"),
            *[("html", "<P class='a>b'>Ñu 🜁 &amp;lt; &#xF3;<i>x</i>\r\n<p></p>" * 120)]
            * 2,
            *[
                ("html", "<p>" + "z" * length + "</p>")
                for length in (102, 103, 199, 200, 999, 1000)
            ],
        ],
        1,
    )
]

PAIR_LINES = list(
    enumerate(
        [
            "",
            "no tab",
            "nothing after\t  ",
            "one\ttwo\tthree",
            "\tempty source",
            "Don't <stop>!\t¿No <eos> <sos> ¡pares ya?\t\t ",
            "...\t...",
            *["Same line.\tMisma línea."] * 3,
            "İ🜁" * 60 + "\tlarga " * 1,
        ],
        -20,
    )
)


def make_vector_line(word: str, *leading_values: str, size: int = 50) -> str:
    return " ".join([word, *leading_values, *["0.5"] * (size - len(leading_values))])


VECTOR_LINES = list(
    enumerate(
        [
            "",
            make_vector_line("short", size=49),
            make_vector_line("long", size=51),
            *[
                make_vector_line("bad", field)
                for field in ("NaN", "inf", "1f", "0x1p3", "1e999", "1,5", "-")
            ],
            make_vector_line("same", "1"),
            "\t "
            + make_vector_line("same", "+1.", ".5", "-3E-2").replace(" ", " \t")
            + " ",
            make_vector_line("same", "x"),
            make_vector_line("vigüela", "-2"),
            make_vector_line("null_embedding"),
            make_vector_line("line", *["0"] * 50),
            *[make_vector_line("w" * 60 + suffix, suffix) for suffix in "12"],
            *[make_vector_line(f"twin{index}") for index in range(15)],
        ],
        -50,
    )
)

TABLES = {
    "outlet_orders": OUTLET_ORDERS,
    "promo_offers": PROMO_OFFERS,
    "invoice_lines": INVOICE_LINES,
    "outlet_attributes": OUTLET_ATTRIBUTES,
    "coin_raw_data": COIN_RAW_DATA,
    "coin_responses": COIN_RESPONSES,
    "holiday_calendar": HOLIDAY_CALENDAR,
    "ad_users": AD_USERS,
    "forum_posts": FORUM_POSTS,
    "book_files": BOOK_FILES,
    "pair_lines": PAIR_LINES,
    "vector_lines": VECTOR_LINES,
}
