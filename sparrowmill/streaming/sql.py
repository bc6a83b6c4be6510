"""DuckDB reference queries that compute each stream's expected final result in batch over the same input."""

from sparrowmill.plans.coins.sql import RESPONSES_CTES
from sparrowmill.plans.promotions.sql import EXPERIMENT_CTES

REDEMPTION_COUNTS_STREAM = f"""
WITH {EXPERIMENT_CTES}
SELECT order_day, test_group, count(*) AS redemptions, count(*) FILTER (redeemed.accepted) AS accepted,
       coalesce(sum(total_volume) FILTER (redeemed.accepted), 0) AS accepted_volume
FROM redeemed WHERE scenario = 'all' GROUP BY order_day, test_group
"""

COIN_INGEST_STREAM = f"""
WITH {RESPONSES_CTES},
months AS (
    SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket, count(*) AS day_count,
           sum(price_usd)::DECIMAL(30,10) AS price_sum_usd
    FROM merged GROUP BY ALL)
SELECT * FROM months LEFT JOIN widened USING (coin_id, month_bucket)
"""

COIN_MONTHLY_EXTREMES_STREAM = f"""
WITH {RESPONSES_CTES}
SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket, min(price_usd) AS min_price_usd,
       max(price_usd) AS max_price_usd, count(*) AS fetches
FROM accepted GROUP BY ALL
"""

COIN_LATEST_QUOTE_STREAM = f"""
WITH {RESPONSES_CTES}
SELECT coin_id, data_date, fetch_id, price_usd, market_cap_usd FROM accepted
QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY data_date DESC, fetched_at DESC, fetch_id DESC) = 1
"""
