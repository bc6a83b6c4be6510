"""Schema and parsing helpers for the price API's JSON response payload."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import from_json

from sparrowmill.functions.json_values import (
    STRICT_JSON_OPTIONS,
    as_decimal,
    as_number,
    is_number,
)

PRICE_TYPE = "decimal(20,10)"

# Leaf fields use the variant type to distinguish JSON numbers from numeric strings.
PAYLOAD_SCHEMA = """
    symbol variant,
    market_data struct<
        current_price: struct<usd: variant>, market_cap: struct<usd: variant>, total_volume: struct<usd: variant>>
"""


def parse_payload(raw_json: Column | str) -> Column:
    """Parse the fields in ``PAYLOAD_SCHEMA``; a field that is missing or does not match the schema is null."""
    return from_json(raw_json, PAYLOAD_SCHEMA, STRICT_JSON_OPTIONS)


def usd(payload: Column, metric: str) -> Column:
    """Return the USD value of 'current_price', 'market_cap' or 'total_volume', or null if it is not a number."""
    return as_number(payload["market_data"][metric]["usd"])


def has_usd(payload: Column, metric: str) -> Column:
    return is_number(payload["market_data"][metric]["usd"])


def extract_usd_decimal(
    payload: Column, raw_json: Column, metric: str, data_type: str
) -> Column:
    """Return the USD value as a decimal rounded half up, or null on overflow."""
    return as_decimal(
        payload["market_data"][metric]["usd"],
        raw_json,
        f"market_data.{metric}.usd",
        data_type,
    )
