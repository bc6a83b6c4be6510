"""DuckDB SQL reference queries for the coin results that have an exact definition."""

from sparrowmill.plans.promotions.sql import iso_day_sql


def usd_sql(json_col: str, metric: str) -> str:
    """Build SQL that extracts a metric's USD value as text, or NULL if it is not a JSON number."""
    path = f"'$.market_data.{metric}.usd'"
    return (
        f"CASE WHEN json_type({json_col}, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
        f"THEN json_extract_string({json_col}, {path}) END"
    )


def rounded_mean_sql(column: str) -> str:
    """Build SQL for the exact mean of a decimal column, rounded half away from zero to cents."""
    scaled_sum = f"(sum({column}) * 10000000000)::HUGEINT"
    cents = f"sign({scaled_sum}) * ((abs({scaled_sum}) + 50000000 * count({column})) // (100000000 * count({column})))"
    return f"(({cents})::DECIMAL(30,0) * 0.01)::DECIMAL(20,2)"


RESPONSES_CTES = f"""
calls AS (
    SELECT DISTINCT *, {iso_day_sql("date_iso")} AS data_date, CASE WHEN json_valid(body) THEN body END AS doc
    FROM coin_responses),
figures AS (
    SELECT *, {usd_sql("doc", "current_price")} AS digits, try_cast(digits AS DECIMAL(20,10)) AS price_usd,
           ({usd_sql("doc", "total_volume")})::DOUBLE AS volume_usd,
           ({usd_sql("doc", "market_cap")})::DOUBLE AS market_cap_usd
    FROM calls),
judged AS (
    SELECT *, CASE WHEN data_date IS NULL THEN 'bad_date'
                   WHEN http_status IS DISTINCT FROM 200 THEN 'fetch_failed'
                   WHEN doc IS NULL THEN 'bad_json'
                   WHEN digits IS NULL THEN 'no_price'
                   WHEN length(coin_id) > 50 OR price_usd IS NULL THEN 'too_large'
                   ELSE 'accepted' END AS verdict
    FROM figures),
accepted AS (SELECT * FROM judged WHERE verdict = 'accepted'),
winners AS (
    SELECT * FROM accepted
    QUALIFY row_number() OVER (PARTITION BY coin_id, data_date ORDER BY fetched_at DESC, fetch_id DESC) = 1),
merged AS (
    SELECT coin_id, data_date, coalesce(winners.price_usd, stored.price_usd) AS price_usd,
           coalesce(body, full_json_response) AS full_json_response,
           CASE WHEN fetch_id IS NULL THEN 'kept' WHEN present THEN 'updated' ELSE 'inserted' END AS origin
    FROM (SELECT *, true AS present FROM coin_raw_data) stored FULL JOIN winners USING (coin_id, data_date)),
widened AS (
    SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket,
           min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
    FROM (SELECT coin_id, data_date, price_usd FROM coin_raw_data
          UNION ALL SELECT coin_id, data_date, price_usd FROM accepted)
    WHERE price_usd IS NOT NULL GROUP BY ALL)
"""

COIN_RESPONSE_VALIDATION = f"""
WITH {RESPONSES_CTES}
SELECT fetch_id, judged.verdict, judged.data_date, strftime(judged.data_date, '%d-%m-%Y') AS api_date,
       accepted.price_usd, accepted.volume_usd, accepted.market_cap_usd
FROM judged LEFT JOIN accepted USING (fetch_id)
"""

COIN_LANDING_FOLDER = f"""
WITH {RESPONSES_CTES}
SELECT coin_id || '-' || date_iso || '.json' AS document_name, coin_id, data_date,
       CASE WHEN json_type(doc, '$.symbol') = 'VARCHAR' THEN json_extract_string(doc, '$.symbol') END AS symbol,
       digits::DOUBLE AS price_usd
FROM judged WHERE verdict IN ('no_price', 'too_large', 'accepted')
QUALIFY row_number() OVER (PARTITION BY coin_id, data_date ORDER BY fetched_at DESC, fetch_id DESC) = 1
"""

COIN_TABLES_CREATE = """
SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket,
       min(price_usd) AS min_price_usd, max(price_usd) AS max_price_usd
FROM coin_raw_data WHERE price_usd IS NOT NULL GROUP BY ALL
"""

COIN_RAW_UPSERT = f"WITH {RESPONSES_CTES} SELECT * FROM merged"

COIN_SUMMARY_MERGE = f"""
WITH {RESPONSES_CTES},
remaining AS (
    SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket,
           min(price_usd) AS low, max(price_usd) AS high
    FROM merged GROUP BY ALL)
SELECT widened.*, low <> min_price_usd OR high <> max_price_usd AS is_stale
FROM widened JOIN remaining USING (coin_id, month_bucket)
"""

COIN_DAILY_LOAD = f"""
WITH {RESPONSES_CTES},
asked AS (SELECT DISTINCT coin_id, data_date FROM judged WHERE date_iso = '2025-10-30'),
extremes AS (
    SELECT coin_id, min(price_usd) AS month_min_usd, max(price_usd) AS month_max_usd
    FROM (SELECT coin_id, price_usd FROM coin_raw_data WHERE data_date BETWEEN '2025-10-01' AND '2025-10-31'
          UNION ALL SELECT coin_id, price_usd FROM accepted WHERE date_iso = '2025-10-30')
    GROUP BY ALL)
SELECT coin_id, coalesce(nullif(origin, 'kept'), 'failed') AS outcome, price_usd, month_min_usd, month_max_usd
FROM asked LEFT JOIN merged USING (coin_id, data_date) LEFT JOIN extremes USING (coin_id)
"""

COIN_RANGE_BACKFILL = f"""
WITH {RESPONSES_CTES},
days AS (
    SELECT coin_id, DATE '2024-11-04' + unnest(range(365))::INT AS data_date
    FROM (SELECT DISTINCT coin_id FROM coin_responses)),
attempts AS (
    SELECT coin_id, data_date, if(bool_or(verdict = 'accepted'), 'loaded', 'failed') AS status
    FROM judged GROUP BY ALL)
SELECT coin_id, data_date, coalesce(status, 'not_fetched') AS status, price_usd
FROM days LEFT JOIN attempts USING (coin_id, data_date) LEFT JOIN merged USING (coin_id, data_date)
"""

COIN_MONTHLY_AVERAGE = f"""
SELECT coin_id, date_trunc('month', data_date)::DATE AS month_bucket, {rounded_mean_sql("price_usd")} AS avg_price
FROM coin_raw_data GROUP BY ALL
"""

STREAKS_CTES = """
steps AS (
    SELECT *, lag(price_usd) OVER days AS earlier, lead(price_usd) OVER days AS later, row_number() OVER days AS n
    FROM coin_raw_data WINDOW days AS (PARTITION BY coin_id ORDER BY data_date)),
drops AS (
    SELECT *, n - row_number() OVER (PARTITION BY coin_id ORDER BY n) AS streak
    FROM steps WHERE price_usd < earlier),
streaks AS (
    SELECT coin_id, min(data_date) AS start_date, max(data_date) AS end_date, count(*) AS drop_count,
           first(earlier ORDER BY n) AS price_before, last(price_usd ORDER BY n) AS bottom_price,
           last(later ORDER BY n) AS next_price, first(price_usd ORDER BY n) AS first_price
    FROM drops GROUP BY coin_id, streak)
"""

COIN_DROP_STREAKS = f"WITH {STREAKS_CTES} SELECT * EXCLUDE (first_price) FROM streaks"

COIN_STREAK_RECOVERY = f"""
WITH {STREAKS_CTES},
long_streaks AS (
    SELECT *, lead(first_price) OVER (PARTITION BY coin_id ORDER BY start_date) AS next_first
    FROM streaks WHERE drop_count > 3),
gains AS (
    SELECT unnest(['next_day', 'next_streak']) AS variant, coin_id,
           unnest([next_price, next_first]) - bottom_price AS gain
    FROM long_streaks),
latest AS (
    SELECT coin_id, try_cast({usd_sql("full_json_response", "market_cap")} AS DECIMAL(38,10)) AS cap
    FROM coin_raw_data QUALIFY row_number() OVER (PARTITION BY coin_id ORDER BY data_date DESC) = 1)
SELECT variant, coin_id, count(*) AS recoveries, {rounded_mean_sql("gain")} AS avg_recovery_gain_usd,
       cap AS latest_market_cap_usd
FROM gains JOIN latest USING (coin_id) WHERE gain > 0 GROUP BY ALL
"""

COIN_RISK_AND_TREND = """
WITH steps AS (
    SELECT coin_id, data_date, price_usd,
           CASE WHEN month(lag(data_date) OVER days) = month(data_date)
                THEN nullif(lag(price_usd) OVER days, 0) END AS earlier,
           list(price_usd::DOUBLE) OVER (days ROWS 6 PRECEDING) AS recent
    FROM coin_raw_data WINDOW days AS (PARTITION BY coin_id ORDER BY data_date))
SELECT coin_id, data_date, price_usd, min(price_usd::DOUBLE / earlier::DOUBLE - 1) OVER coin AS worst_change,
       CASE WHEN bool_or(sign(earlier) * (2 * price_usd - earlier) <= 0) OVER coin THEN 'High Risk'
            WHEN bool_or(sign(earlier) * (5 * price_usd - 4 * earlier) <= 0) OVER coin THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_type,
       CASE WHEN list_count(recent) = 7 THEN list_avg(recent) END AS trend_7d,
       CASE WHEN list_count(recent) = 7 THEN list_var_samp(recent) END AS variance_7d
FROM steps WINDOW coin AS (PARTITION BY coin_id)
"""

RECENT_PRICES_CTE = "recent AS (SELECT * FROM coin_raw_data WHERE data_date > (SELECT max(data_date) - 30 FROM coin_raw_data))"

COIN_RECENT_PRICE_PIVOT = f"""
WITH {RECENT_PRICES_CTE}
SELECT data_date, max(price_usd) FILTER (coin_id = 'aurivex') AS aurivex,
       max(price_usd) FILTER (coin_id = 'nimbrel-chain') AS nimbrel_chain,
       max(price_usd) FILTER (coin_id = 'quovanta') AS quovanta
FROM recent WHERE coin_id IN ('aurivex', 'nimbrel-chain', 'quovanta') GROUP BY data_date
"""

COIN_REBASED_PRICES = f"""
WITH {RECENT_PRICES_CTE},
bases AS (SELECT coin_id, price_usd AS base FROM recent WHERE data_date = (SELECT min(data_date) FROM recent))
SELECT coin_id, data_date, price_usd, price_usd::DOUBLE / nullif(base, 0)::DOUBLE AS rebased
FROM recent LEFT JOIN bases USING (coin_id)
"""


def weekly_stats_sql(prefix: str, list_col: str) -> str:
    sum_cubed_deviations = (
        f"list_sum([(x - list_avg({list_col})) ** 3 FOR x IN {list_col}])"
    )
    is_constant = f"list_min({list_col}) = list_max({list_col})"
    return f"""
    CASE WHEN list_count({list_col}) = 7 THEN list_avg({list_col}) END AS {prefix}_trend,
    CASE WHEN list_count({list_col}) = 7 THEN list_var_samp({list_col}) END AS {prefix}_variance,
    CASE WHEN list_count({list_col}) < 7 THEN NULL WHEN {is_constant} THEN 0
         ELSE 7 / 30 * {sum_cubed_deviations} / list_var_samp({list_col}) ** 1.5 END AS {prefix}_skew"""


LAG_COLUMNS_SQL = ", ".join(
    f"lag(log_price, {offset}) OVER days AS lag_{offset}" for offset in range(1, 8)
)

FEATURES_CTES = f"""
logs AS (
    SELECT coin_id, data_date, price_usd, ({usd_sql("full_json_response", "total_volume")})::DOUBLE AS volume_usd,
           CASE WHEN price_usd > 0 THEN ln(price_usd::VARCHAR::DOUBLE) END AS log_price,
           CASE WHEN volume_usd > -1 THEN ln(volume_usd + 1) END AS log_volume
    FROM coin_raw_data),
weeks AS (
    SELECT *, list(log_price) OVER recent AS prices, list(log_volume) OVER recent AS volumes
    FROM logs WINDOW recent AS (PARTITION BY coin_id ORDER BY data_date ROWS 6 PRECEDING)),
features AS (
    SELECT coin_id, data_date, volume_usd, log_price, log_volume,
           {weekly_stats_sql("log", "prices")}, {weekly_stats_sql("volume", "volumes")}, {LAG_COLUMNS_SQL},
           (data_date IN (SELECT holiday_date FROM holiday_calendar WHERE country IN ('US', 'CN')))::INT
               AS is_holiday,
           sin(2 * pi() * (isodow(data_date) - 1) / 7) AS weekday_sin,
           cos(2 * pi() * (isodow(data_date) - 1) / 7) AS weekday_cos,
           sin(2 * pi() * month(data_date) / 12) AS month_sin, cos(2 * pi() * month(data_date) / 12) AS month_cos,
           lead(log_price) OVER days AS target_log_price, lead(price_usd) OVER days AS target_price
    FROM weeks WINDOW days AS (PARTITION BY coin_id ORDER BY data_date))
"""

COIN_FEATURE_TABLE = f"WITH {FEATURES_CTES} SELECT * FROM features"

COIN_MODEL_ROWS = f"""
WITH {FEATURES_CTES}
SELECT coin_id, data_date,
       if(row_number() OVER (PARTITION BY coin_id ORDER BY data_date DESC)
          <= ceil(count(*) OVER (PARTITION BY coin_id) / 5), 'test', 'train') AS split,
       log_price, lag_1, log_trend, log_skew, volume_trend, volume_skew, target_log_price
FROM features WHERE COLUMNS(*) IS NOT NULL
"""
