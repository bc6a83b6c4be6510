"""DuckDB SQL queries for the promotion results, computed at row level without pre-aggregation."""


def compact_day_sql(column: str) -> str:
    return f"CASE WHEN {column} BETWEEN 10000000 AND 99999999 THEN try_strptime({column}::VARCHAR, '%Y%m%d')::DATE END"


def iso_day_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} >= '0001' "
        f"THEN try_cast({column} AS DATE) END"
    )


EXPERIMENT_CTES = f"""
offers AS (
    SELECT poc_id, sku, {iso_day_sql("period_start_dt")} AS period_start,
           {iso_day_sql("period_end_dt")} AS period_end,
           right(measurement_group, 1)::INT AS test_group, discount, min_qty, max_qty
    FROM promo_offers WHERE measurement_group IN ('Group 0', 'Group 1')),
lines AS (
    SELECT poc_id, {compact_day_sql("order_date")} AS order_day, sku, total_volume, unidades
    FROM outlet_orders),
volume_fences AS (
    SELECT q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM (SELECT quantile_cont(total_volume, 0.25) AS q1, quantile_cont(total_volume, 0.75) AS q3 FROM lines)),
minimum_fences AS (
    SELECT q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
    FROM (SELECT quantile_cont(min_qty::DOUBLE, 0.25) AS q1, quantile_cont(min_qty::DOUBLE, 0.75) AS q3
          FROM offers)),
scenario_lines AS (
    SELECT 'all' AS scenario, * FROM lines
    UNION ALL
    SELECT 'trimmed', lines.* FROM lines, volume_fences WHERE coalesce(total_volume BETWEEN low AND high, true)),
scenario_offers AS (
    SELECT 'all' AS scenario, * FROM offers
    UNION ALL
    SELECT 'trimmed', offers.* FROM offers, minimum_fences WHERE coalesce(min_qty BETWEEN low AND high, true)),
season_lines AS (SELECT * FROM scenario_lines WHERE order_day BETWEEN '2023-12-01' AND '2023-12-21'),
redeemed AS (
    SELECT *, coalesce(unidades BETWEEN min_qty AND max_qty, false) AS accepted
    FROM season_lines JOIN scenario_offers USING (scenario, poc_id, sku)
    WHERE order_day BETWEEN period_start AND period_end),
scenarios AS (SELECT unnest(['all', 'trimmed']) AS scenario),
cells AS (SELECT scenario, unnest([0, 1]) AS test_group FROM scenarios)
"""

PROMO_OFFERS_LOAD = f"WITH {EXPERIMENT_CTES} SELECT * FROM offers"

SEASON_ORDERS_LOAD = f"""
WITH {EXPERIMENT_CTES}
SELECT * FROM lines WHERE order_day IS NULL OR order_day BETWEEN '2023-12-01' AND '2023-12-21'
"""

ORDER_OUTLIER_FILTER = f"""
WITH {EXPERIMENT_CTES}
SELECT outlet_orders.* FROM outlet_orders, volume_fences
WHERE total_volume IS NULL OR total_volume BETWEEN low AND high
"""

PROMO_REDEMPTIONS = f"""
WITH {EXPERIMENT_CTES}
SELECT poc_id, sku, order_day, total_volume, unidades, test_group, discount, min_qty, max_qty, accepted
FROM redeemed WHERE scenario = 'all'
"""

PROMO_EXPERIMENT_REPORT = f"""
WITH {EXPERIMENT_CTES},
figures AS (
    SELECT scenario, test_group, count(DISTINCT poc_id) AS redeeming,
           count(DISTINCT poc_id) FILTER (accepted) AS accepting,
           coalesce(sum(total_volume) FILTER (accepted), 0) AS accepted_volume,
           avg(discount) FILTER (accepted) AS avg_discount
    FROM cells LEFT JOIN redeemed USING (scenario, test_group) GROUP BY ALL),
offered AS (SELECT test_group, count(DISTINCT poc_id) AS outlets FROM offers GROUP BY ALL)
SELECT scenario, test_group, coalesce(outlets, 0) AS offered_outlets,
       redeeming / nullif(outlets, 0) AS simple_rate, accepting / nullif(outlets, 0) AS real_rate,
       accepted_volume, avg_discount, accepted_volume * avg_discount AS cost_proxy
FROM figures LEFT JOIN offered USING (test_group)
"""

REDEMPTION_RATES = f"""
WITH {EXPERIMENT_CTES},
members AS (SELECT *, unnest(['group_' || test_group, 'overall']) AS population FROM cells),
offered AS (
    SELECT scenario, population, count(DISTINCT poc_id) AS offered_outlets
    FROM members LEFT JOIN offers USING (test_group) GROUP BY ALL),
active AS (
    SELECT scenario, population, count(DISTINCT poc_id) AS redeeming_outlets,
           count(DISTINCT poc_id) FILTER (accepted) AS accepting_outlets
    FROM members LEFT JOIN redeemed USING (scenario, test_group) GROUP BY ALL)
SELECT *, redeeming_outlets / nullif(offered_outlets, 0) AS simple_rate,
       accepting_outlets / nullif(offered_outlets, 0) AS real_rate
FROM offered JOIN active USING (scenario, population)
"""

REDEEMED_VOLUME_BY_SEGMENT = f"""
WITH {EXPERIMENT_CTES},
purchases AS (
    SELECT scenario, 'redeemed_' || test_group AS segment, total_volume, 1 AS one FROM redeemed
    UNION ALL
    SELECT scenario, 'accepted_' || test_group, total_volume, 1 FROM redeemed WHERE accepted
    UNION ALL
    SELECT scenario, 'unredeemed', total_volume, 1
    FROM season_lines ANTI JOIN redeemed USING (scenario, poc_id, sku, order_day)),
segments AS (
    SELECT scenario, unnest(['redeemed_0', 'redeemed_1', 'accepted_0', 'accepted_1', 'unredeemed']) AS segment
    FROM scenarios),
figures AS (
    SELECT scenario, segment, count(one) AS row_count, coalesce(sum(total_volume), 0) AS volume_sum,
           avg(total_volume) AS volume_mean
    FROM segments LEFT JOIN purchases USING (scenario, segment) GROUP BY ALL)
SELECT own.*, own.volume_mean / nullif(treated.volume_mean, 0) - 1 AS lift
FROM figures own LEFT JOIN figures treated
  ON own.scenario = treated.scenario AND own.segment = 'accepted_0' AND treated.segment = 'accepted_1'
"""

DISCOUNT_EFFICIENCY = f"""
WITH {EXPERIMENT_CTES}
SELECT scenario, test_group, count(*) AS redemptions, coalesce(sum(total_volume), 0) AS volume_sum,
       avg(discount) AS avg_discount, volume_sum / nullif(avg_discount, 0) AS volume_per_discount
FROM redeemed GROUP BY scenario, test_group
"""

MIN_QTY_ATTAINABILITY = f"""
WITH {EXPERIMENT_CTES},
habits AS (
    SELECT scenario, test_group, avg(unidades) AS history_units
    FROM scenario_lines JOIN (SELECT DISTINCT poc_id, test_group FROM offers) USING (poc_id)
    WHERE order_day BETWEEN '2022-12-01' AND '2022-12-21' GROUP BY ALL),
minimums AS (
    SELECT scenario, test_group, avg(min_qty) AS redeemed_min_qty,
           avg(min_qty) FILTER (accepted) AS accepted_min_qty
    FROM redeemed GROUP BY ALL)
SELECT * FROM cells
LEFT JOIN habits USING (scenario, test_group) LEFT JOIN minimums USING (scenario, test_group)
"""

HIGH_MINIMUM_OFFERS = f"""
WITH {EXPERIMENT_CTES}
SELECT test_group, count(offers.test_group) AS offers, count(*) FILTER (min_qty > 18) AS high_offers,
       count(DISTINCT poc_id) FILTER (min_qty > 18) AS high_outlets,
       count(DISTINCT sku) FILTER (min_qty > 18) AS high_skus,
       avg(min_qty) FILTER (min_qty > 18) AS mean_min_qty, max(min_qty) FILTER (min_qty > 18) AS max_min_qty
FROM (SELECT DISTINCT test_group FROM cells) LEFT JOIN offers USING (test_group) GROUP BY test_group
"""

PROMO_COST_SAVING = f"""
WITH report AS ({PROMO_EXPERIMENT_REPORT})
SELECT scenario, control.cost_proxy AS control_cost, tailored.cost_proxy AS tailored_cost,
       100 * (1 - tailored.cost_proxy / nullif(control.cost_proxy, 0)) AS saving_pct
FROM report control JOIN report tailored USING (scenario)
WHERE control.test_group = 0 AND tailored.test_group = 1
"""
