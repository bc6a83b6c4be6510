"""DuckDB SQL queries for the retail data profiles."""

from sparrowmill.plans.promotions.sql import (
    EXPERIMENT_CTES,
    compact_day_sql,
    iso_day_sql,
)
from sparrowmill.plans.recommender.sql import HAS_DATA_PREDICATE
from sparrowmill.sources.schemas import SCHEMAS

RETAIL_COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, '{data_type}' AS data_type,
           count(*) AS row_count, count({column}) AS non_null_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, count(DISTINCT {column}) = 1 AS is_constant
    FROM {table}"""
    for table in ("promo_offers", "outlet_orders", "invoice_lines", "outlet_attributes")
    for column, data_type in map(str.split, SCHEMAS[table].split(","))
)

RETAIL_DATE_RANGES = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, min(parsed) AS first_day, max(parsed) AS last_day,
           count(parsed) AS valid_count, count(raw) - count(parsed) AS invalid_count,
           count(*) - count(raw) AS null_count
    FROM (SELECT {column} AS raw, {parse(column)} AS parsed FROM {table})"""
    for table, column, parse in (
        ("promo_offers", "period_start_dt", iso_day_sql),
        ("promo_offers", "period_end_dt", iso_day_sql),
        ("outlet_orders", "order_date", compact_day_sql),
        ("invoice_lines", "invoice_date", compact_day_sql),
    )
)

OFFER_VALUE_COUNTS = f"""
WITH {EXPERIMENT_CTES},
terms AS (
    SELECT test_group, unnest(['discount', 'min_qty', 'max_qty']) AS column_name,
           unnest([discount, min_qty, max_qty]) AS column_value
    FROM offers)
SELECT test_group, column_name, column_value, count(*) AS offers,
       row_number() OVER (PARTITION BY test_group, column_name ORDER BY count(*) DESC, column_value)::INT AS rank
FROM terms WHERE column_value IS NOT NULL GROUP BY test_group, column_name, column_value
"""

OUTLET_ATTRIBUTE_LEVELS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {column} AS level, count(*) AS outlets,
           count(*) FILTER ({HAS_DATA_PREDICATE}) AS outlets_with_data
    FROM outlet_attributes GROUP BY {column}"""
    for column in (
        "business_segment",
        "concentracion",
        "nse",
        "segmento_unico",
        "canal",
    )
)

SUMMARY_STATS_SQL = """
count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
"""

OUTLET_MEASURE_STATISTICS = " UNION ALL ".join(
    f"SELECT '{column}' AS column_name, {SUMMARY_STATS_SQL} FROM (SELECT {column}::DOUBLE AS x FROM outlet_attributes)"
    for column in ("total_volumen", "skus_per_order", "skus_total")
)

ORDER_SUMMARY_STATISTICS = f"WITH {EXPERIMENT_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{subset}' AS subset, '{column}' AS column_name, {SUMMARY_STATS_SQL}
    FROM (SELECT {column}::DOUBLE AS x FROM lines WHERE {condition})"""
    for subset, condition in (
        ("all", "true"),
        (
            "season",
            "order_day IS NULL OR order_day BETWEEN '2023-12-01' AND '2023-12-21'",
        ),
        ("volume_over_7", "total_volume > 7"),
        ("units_over_25", "unidades > 25"),
    )
    for column in ("total_volume", "unidades")
)

ORDER_HISTOGRAMS = """
WITH cells AS (
    SELECT * FROM (SELECT unnest(['total_volume', 'unidades']) AS column_name,
                          unnest([total_volume, unidades]) AS x FROM outlet_orders)
    WHERE x IS NOT NULL),
spans AS (
    SELECT column_name, min(x) - if(min(x) = max(x), 0.5, 0) AS lo, max(x) + if(min(x) = max(x), 0.5, 0) AS hi
    FROM cells GROUP BY column_name),
binned AS (
    SELECT column_name, x, least(floor((x - lo) * 100 / (hi - lo)), 99)::INT AS bin
    FROM cells JOIN spans USING (column_name))
SELECT column_name, bin, lo + bin * (hi - lo) / 100 AS lower_edge,
       lo + (bin + 1) * (hi - lo) / 100 AS upper_edge, count(x) AS line_count
FROM (SELECT *, unnest(range(100))::INT AS bin FROM spans) LEFT JOIN binned USING (column_name, bin)
GROUP BY ALL
"""

OUTLIER_BOXPLOTS = f"""
WITH {EXPERIMENT_CTES},
observed AS (
    SELECT scenario, unnest(['total_volume', 'unidades']) AS column_name, unnest([total_volume, unidades]) AS x
    FROM scenario_lines
    UNION ALL SELECT scenario, 'min_qty', min_qty FROM scenario_offers
    UNION ALL SELECT scenario, unnest(['total_volume', 'unidades', 'min_qty']), NULL FROM scenarios),
boxes AS (
    SELECT scenario, column_name, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
           quantile_cont(x, 0.75) AS q3
    FROM observed GROUP BY ALL),
whiskers AS (
    SELECT scenario, column_name, q1, median, q3,
           least(q1, min(x) FILTER (x >= q1 - 1.5 * (q3 - q1))) AS low_whisker,
           greatest(q3, max(x) FILTER (x <= q3 + 1.5 * (q3 - q1))) AS high_whisker
    FROM boxes JOIN observed USING (scenario, column_name) GROUP BY 1, 2, 3, 4, 5)
SELECT whiskers.*, count(*) FILTER (x < low_whisker OR x > high_whisker) AS outliers
FROM whiskers JOIN observed USING (scenario, column_name) GROUP BY ALL
"""

OFFER_GROUP_BALANCE = f"""
WITH {EXPERIMENT_CTES}
SELECT test_group, count(*) AS offers, count(DISTINCT poc_id) AS distinct_poc_id, count(DISTINCT sku) AS distinct_sku,
       count(DISTINCT period_start) AS distinct_period_start, count(DISTINCT period_end) AS distinct_period_end,
       count(DISTINCT discount) AS distinct_discount, count(DISTINCT min_qty) AS distinct_min_qty,
       count(DISTINCT max_qty) AS distinct_max_qty
FROM offers GROUP BY test_group
"""

OFFER_TERM_STATISTICS = f"WITH {EXPERIMENT_CTES}" + " UNION ALL ".join(
    f"""
    SELECT '{subset}' AS subset, '{column}' AS column_name, {SUMMARY_STATS_SQL}
    FROM (SELECT {column}::DOUBLE AS x FROM offers WHERE {condition})"""
    for subset, condition in (
        ("group_0", "test_group = 0"),
        ("group_1", "test_group = 1"),
        ("high_minimum", "min_qty > 18"),
    )
    for column in ("discount", "min_qty", "max_qty")
)

SEASON_VALUE_COUNTS = f"""
WITH {EXPERIMENT_CTES}
SELECT column_name, column_value, count(*) AS line_count,
       row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, column_value)::INT AS rank
FROM (SELECT unnest(['total_volume', 'unidades']) AS column_name, unnest([total_volume, unidades]) AS column_value
      FROM lines WHERE coalesce(order_day BETWEEN '2023-12-01' AND '2023-12-21', true))
WHERE column_value IS NOT NULL GROUP BY column_name, column_value
"""
