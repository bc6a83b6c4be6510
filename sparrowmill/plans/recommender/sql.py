"""DuckDB reference queries for the recommender's deterministic results."""

from sparrowmill.plans.promotions.sql import compact_day_sql

HAS_DATA_PREDICATE = """
concentracion IS DISTINCT FROM 'S/D' AND nse IS DISTINCT FROM 'S/D'
AND segmento_unico IS NOT NULL AND canal IS NOT NULL
"""

ENCODED_OUTLETS_CTES = """
coded AS (
    SELECT poc, total_volumen, skus_per_order, skus_total,
           list_position(['MinimalUsage', 'MediumUsage', 'HighUsage', 'PowerUsage'], business_segment)
               AS business_segment,
           CASE WHEN regexp_full_match(concentracion, '[0-9]+([.][0-9]+)?')
                THEN try_cast(concentracion AS DOUBLE) END AS concentracion,
           list_position(['Bajo', 'Medio', 'Alto'], nse) AS nse,
           list_position(['1.Inactivos', '2.Masivos', '3.Potenciales', '4.Activos', '5.Select'], segmento_unico)
               AS segmento_unico,
           list_position(['Autoservicio', 'COMIDA', 'Kioscos/Maxikioscos', 'Tradicional'], canal) AS canal
    FROM outlet_attributes),
judged AS (
    SELECT *, CASE WHEN concentracion IS NULL THEN 'concentracion'
                   WHEN nse IS NULL THEN 'nse'
                   WHEN segmento_unico IS NULL THEN 'segmento_unico'
                   WHEN canal IS NULL THEN 'canal'
                   WHEN business_segment + total_volumen + skus_per_order + skus_total IS NULL THEN 'other'
                   ELSE 'served' END AS reason
    FROM coded)
"""

SCALED_COLUMNS_SQL = ", ".join(
    f"coalesce(({name} - min({name}) OVER ()) / nullif(max({name}) OVER () - min({name}) OVER (), 0), 0) AS {name}"
    for name in "business_segment total_volumen skus_per_order skus_total concentracion nse segmento_unico".split()
)

OUTLET_FEATURE_MATRIX = f"""
WITH {ENCODED_OUTLETS_CTES}
SELECT poc, {SCALED_COLUMNS_SQL}, (canal = 1)::INT AS canal_autoservicio, (canal = 2)::INT AS canal_comida,
       (canal = 3)::INT AS canal_kioscos, (canal = 4)::INT AS canal_tradicional
FROM judged WHERE reason = 'served'
"""

OUTLET_FILTER_LOSS = f"""
WITH {ENCODED_OUTLETS_CTES},
reasons AS (
    SELECT unnest(['concentracion', 'nse', 'segmento_unico', 'canal', 'other', 'served', 'no_attributes'])
        AS reason),
lines AS (
    SELECT coalesce(reason, 'no_attributes') AS reason FROM invoice_lines LEFT JOIN judged ON account_id = poc),
counts AS (
    SELECT reason, (SELECT count(*) FROM judged WHERE judged.reason = reasons.reason) AS outlets,
           (SELECT count(*) FROM lines WHERE lines.reason = reasons.reason) AS line_count
    FROM reasons)
SELECT reason, outlets, 100 * outlets / nullif(sum(outlets) OVER (), 0) AS outlet_pct,
       line_count, 100 * line_count / nullif(sum(line_count) OVER (), 0) AS line_pct
FROM counts
"""

INVOICE_LINES_LOAD = f"""
SELECT account_id, sku_id, invoice_day, trunc(items_phys_cases)::BIGINT AS cases,
       trunc(items_phys_cases) <> items_phys_cases AS was_fractional
FROM (SELECT *, {compact_day_sql("invoice_date")} AS invoice_day FROM invoice_lines)
WHERE invoice_day IS NOT NULL AND try_cast(trunc(items_phys_cases) AS BIGINT) IS NOT NULL
"""

SKU_PARETO = """
WITH counts AS (SELECT sku_id, count(*) AS line_count FROM invoice_lines WHERE sku_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER by_lines AS rank, sum(line_count) OVER by_lines AS reached,
           sum(line_count) OVER () AS whole
    FROM counts WINDOW by_lines AS (ORDER BY line_count DESC, sku_id))
SELECT sku_id, line_count, rank, 100 * line_count / whole AS pct, 100 * reached / whole AS cumulative_pct,
       5 * reached <= 4 * whole AS in_top_80,
       100 * avg((5 * reached <= 4 * whole)::INT) OVER () AS top_80_product_pct
FROM ranked
"""

OUTLET_SEGMENT_SHARES = """
WITH members AS (
    SELECT 'business_segment' AS dimension, business_segment AS level, total_volumen, skus_total
    FROM outlet_attributes WHERE business_segment IS NOT NULL
    UNION ALL SELECT 'nse', nse, total_volumen, skus_total FROM outlet_attributes WHERE nse <> 'S/D'),
levels AS (
    SELECT dimension, level, count(*) AS outlets, coalesce(sum(total_volumen), 0) AS volume_sum,
           avg(total_volumen) AS volume_mean, avg(skus_total) AS skus_mean
    FROM members GROUP BY ALL)
SELECT *, 100 * outlets / sum(outlets) OVER whole AS outlet_pct,
       100 * volume_sum / nullif(sum(volume_sum) OVER whole, 0) AS volume_sum_pct,
       100 * volume_mean / nullif(sum(volume_mean) OVER whole, 0) AS volume_mean_pct
FROM levels WINDOW whole AS (PARTITION BY dimension)
"""

CHANNEL_PARETO = f"""
WITH channels AS (
    SELECT canal, count(*) AS outlets, coalesce(sum(total_volumen), 0) AS volume
    FROM outlet_attributes WHERE {HAS_DATA_PREDICATE} GROUP BY canal),
shares AS (
    SELECT *, 100 * outlets / sum(outlets) OVER () AS outlet_pct,
           100 * volume / nullif(sum(volume) OVER (), 0) AS volume_pct
    FROM channels)
SELECT canal, outlets, outlet_pct, sum(outlet_pct) OVER (ORDER BY outlets DESC, canal) AS outlet_cumulative_pct,
       volume, volume_pct, sum(volume_pct) OVER (ORDER BY volume DESC, canal) AS volume_cumulative_pct
FROM shares
"""

CHANNEL_TOP_PRODUCTS = """
WITH counts AS (
    SELECT canal, sku_id, count(*) AS lines FROM invoice_lines JOIN outlet_attributes ON account_id = poc
    WHERE canal IS NOT NULL AND sku_id IS NOT NULL GROUP BY ALL)
SELECT canal, list(sku_id ORDER BY lines DESC, sku_id)[:10] AS top_skus,
       list(lines ORDER BY lines DESC, sku_id)[:10] AS line_counts
FROM counts GROUP BY canal
"""
