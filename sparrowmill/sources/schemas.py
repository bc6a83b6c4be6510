"""Explicit schemas for the input tables. Schema inference is never used."""

SCHEMAS = {
    "outlet_orders": "poc_id bigint, order_date int, sku bigint, total_volume double, unidades int",
    "promo_offers": (
        "poc_id bigint, sku bigint, uid_promo_design_id string, period_start_dt string, "
        "period_end_dt string, measurement_group string, discount double, min_qty int, max_qty int"
    ),
    "invoice_lines": (
        "row_index bigint, account_id bigint, sku_id bigint, invoice_date int, items_phys_cases double"
    ),
    "outlet_attributes": (
        "row_index bigint, poc bigint, business_segment string, total_volumen double, "
        "skus_per_order double, skus_total bigint, concentracion string, nse string, "
        "segmento_unico string, canal string"
    ),
    "coin_raw_data": "coin_id string, data_date date, price_usd decimal(20,10), full_json_response string",
    "coin_responses": (
        "fetch_id bigint, fetched_at timestamp, coin_id string, date_iso string, http_status int, body string"
    ),
    "holiday_calendar": "holiday_date date, country string, holiday_name string",
    "ad_users": "user_id bigint, gender string, age int, estimated_salary int, purchased int",
    "forum_posts": "post_id bigint, split string, label int, label_name string, text string",
    "book_files": "file_id bigint, file_name string, kind string, content string",
    "pair_lines": "line_no bigint, line string",
    "vector_lines": "line_no bigint, line string",
    "new_sentences": "sentence_id bigint, sentence string",
}
