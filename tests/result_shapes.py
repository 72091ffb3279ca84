"""Output contracts for the built-in queries: the unique key and schema of each result."""

from pyspark.sql import DataFrame, Row

RESULT_SCHEMAS = {
    "append_customers": (
        "row_no",
        "customer_state string, customer_city string, customer_zip_code_prefix bigint, customer_id string, "
        "row_no bigint, load_note string",
    ),
    "approx_hot_keys": (
        "column_name, key_value",
        "column_name string, key_value string, estimated_rows bigint, total_rows bigint",
    ),
    "approx_key_containment": (
        "child, parent",
        "child string, parent string, containment double",
    ),
    "approx_key_growth": (
        "column_name, export_month",
        "column_name string, export_month date, month_keys bigint, total_keys bigint",
    ),
    "approx_new_key_screen": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, maybe_loaded boolean",
    ),
    "approx_price_quantiles": (
        "category, percentile_no",
        "category string, percentile_no int, line_count bigint, price double",
    ),
    "backfill_daily_loads": (
        "source_name, row_no",
        "source_name string, row_no bigint, run_no int, customer_id bigint, order_id bigint, product_id bigint, "
        "seller_id bigint, review_id bigint",
    ),
    "city_spelling_groups": (
        "city",
        "city string, row_count bigint, standard_city string, group_size bigint",
    ),
    "clean_table": (
        "row_no",
        "row_no bigint, review_id string, order_id string, review_score bigint, review_comment string, "
        "reviewed_at string, reply_note string",
    ),
    "column_profile": (
        "source_name, column_name",
        "source_name string, column_name string, row_count bigint, missing_count bigint, distinct_count bigint, "
        "top_count bigint, min_value double, max_value double",
    ),
    "compact_warehouse": (
        "source_name",
        "source_name string, stored_rows bigint, id_sum bigint, files_before bigint, files_after bigint, "
        "bytes_after bigint",
    ),
    "conflicting_duplicates": (
        "order_id",
        "order_id string, copies bigint, versions bigint, first_row_no bigint, conflicts string, "
        "hides_complete boolean",
    ),
    "conform_customers": (
        "customer_id",
        "customer_id bigint, customer_zip_code_prefix bigint, customer_city string, customer_state string",
    ),
    "conform_geolocation": (
        "geolocation_zip_code_prefix",
        "geolocation_zip_code_prefix bigint, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string",
    ),
    "conform_order_items": (
        "order_id, order_item_id",
        "order_id bigint, order_item_id bigint, product_id bigint, seller_id bigint, ship_due_at timestamp_ntz, "
        "price double, freight_value double",
    ),
    "conform_order_payments": (
        "row_no",
        "row_no bigint, order_id bigint, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double",
    ),
    "conform_order_reviews": (
        "review_id",
        "review_id bigint, order_id bigint, review_score bigint, review_comment string, reviewed_at timestamp_ntz, "
        "reply_note string",
    ),
    "conform_orders": (
        "order_id, customer_id",
        "order_id bigint, customer_id bigint, order_status string, purchased_at timestamp_ntz, "
        "approved_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, promised_at timestamp_ntz",
    ),
    "conform_products": (
        "product_id",
        "product_id bigint, product_category_name string, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double",
    ),
    "conform_sellers": (
        "seller_id",
        "seller_id bigint, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    ),
    "conform_tables": (
        "source_name, row_no",
        "source_name string, row_no bigint, customer_id bigint, order_id bigint, product_id bigint, "
        "seller_id bigint, review_id bigint",
    ),
    "conform_tables_strict": (
        "source_name, row_no",
        "source_name string, row_no bigint, customer_id bigint, order_id bigint, product_id bigint, "
        "seller_id bigint, review_id bigint",
    ),
    "csv_faulty_records": (
        "file_no, record_no",
        "file_no bigint, record_no bigint, source_name string, fault string, column_name string",
    ),
    "csv_infer_types": (
        "source_name, column_name",
        "source_name string, column_name string, column_no int, data_type string, row_count bigint, "
        "null_count bigint",
    ),
    "csv_scan_reviews": (
        "file_no, record_no",
        "file_no bigint, record_no bigint, review_id string, order_id string, review_score bigint, "
        "review_comment string, reviewed_at string, reply_note string",
    ),
    "customer_change_set": (
        "customer_id",
        "customer_id string, change_kind string, changed_columns string, old_row_no bigint, new_row_no bigint",
    ),
    "customer_history": (
        "customer_id, version_no",
        "customer_id string, version_no int, customer_zip_code_prefix bigint, customer_city string, "
        "customer_state string, valid_from date, valid_to date",
    ),
    "customer_identity_groups": (
        "customer_id",
        "customer_id string, master_id string, group_size bigint",
    ),
    "dangling_references": (
        "source_name, column_name",
        "source_name string, column_name string, child_rows bigint, dangling_rows bigint, dangling_ids bigint",
    ),
    "date_vote": (
        "source_name, column_name",
        "source_name string, column_name string, row_count bigint, valid_count bigint, is_time boolean",
    ),
    "dedup_keep_first": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double",
    ),
    "dedup_rows": (
        "row_no",
        "row_no bigint, order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double, copies bigint",
    ),
    "delete_by_key": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double",
    ),
    "delivery_zones": (
        "geolocation_zip_code_prefix",
        "geolocation_zip_code_prefix bigint, lat double, lng double, zone_no int, zone_lat double, zone_lng double",
    ),
    "drop_orphans": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double",
    ),
    "evolve_warehouse_schema": (
        "source_name, column_name, run_no",
        "source_name string, column_name string, run_no int, data_type string, row_count bigint, null_count bigint, "
        "value_sum double",
    ),
    "extend_key_map": (
        "surrogate_id",
        "surrogate_id bigint, hashed_id string, run_no int",
    ),
    "fill_and_drop_incomplete": (
        "row_no",
        "row_no bigint, product_id string, product_category_name string, product_photos_qty bigint, "
        "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double",
    ),
    "identity_append_items": (
        "row_no",
        "row_no bigint, load_no int, order_index bigint, order_id string, order_item_id bigint, product_id string, "
        "seller_id string, ship_due_at string, price double, freight_value double",
    ),
    "identity_append_payments": (
        "row_no",
        "row_no bigint, load_no int, payment_id bigint, order_id string, payment_sequential bigint, "
        "payment_type string, payment_installments bigint, payment_value double",
    ),
    "impute_product_category": (
        "product_id",
        "product_id string, known_category string, predicted_category string",
    ),
    "impute_product_weight": (
        "product_id",
        "product_id string, known_weight_g double, predicted_weight_g double",
    ),
    "impute_review_score": (
        "review_id",
        "review_id string, known_score int, predicted_score int",
    ),
    "incremental_load": (
        "source_name, row_no",
        "source_name string, row_no bigint, run_no int, customer_id bigint, order_id bigint, product_id bigint, "
        "seller_id bigint, review_id bigint",
    ),
    "json_scan_products": (
        "file_no, record_no",
        "file_no bigint, record_no bigint, product_id string, product_category_name string, "
        "product_photos_qty bigint, product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double",
    ),
    "late_parent_release": (
        "row_no",
        "row_no bigint, export_date date, waiting_for string, release_date date, days_waited int",
    ),
    "match_indicator": (
        "row_no, row_no_final",
        "product_id string, row_no bigint, product_category_name string, product_photos_qty bigint, "
        "product_weight_g double, product_length_cm double, product_height_cm double, product_width_cm double, "
        "row_no_final bigint, product_category_name_final string, product_photos_qty_final bigint, "
        "product_weight_g_final double, product_length_cm_final double, product_height_cm_final double, "
        "product_width_cm_final double, match_state string",
    ),
    "matched_rows": (
        "row_no_final",
        "order_id string, row_no bigint, customer_id string, order_status string, delivered_at string, "
        "row_no_final bigint, customer_id_final string, order_status_final string, delivered_at_final string, "
        "changed boolean",
    ),
    "merge_product_copies": (
        "product_id",
        "product_id string, product_category_name string, product_photos_qty bigint, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double, copies bigint, "
        "filled_columns int",
    ),
    "new_rows": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double",
    ),
    "normalize_text": (
        "row_no",
        "row_no bigint, lowered string, squeezed string, cleaned string",
    ),
    "null_columns": (
        "source_name, column_name",
        "source_name string, column_name string, column_no int, missing_count bigint",
    ),
    "order_facts": (
        "order_id, customer_id",
        "order_id bigint, customer_id bigint, purchased_at timestamp_ntz, customer_state string, "
        "delivered_late boolean, line_count bigint, seller_count bigint, goods_cents bigint, freight_cents bigint, "
        "paid_cents bigint, review_count bigint, mean_score double",
    ),
    "order_timeline_check": (
        "order_id, rule_name",
        "order_id string, rule_name string, row_no bigint",
    ),
    "parse_timestamps": (
        "row_no",
        "row_no bigint, purchased_at timestamp_ntz, approved_at timestamp_ntz, shipped_at timestamp_ntz, "
        "delivered_at timestamp_ntz, promised_at timestamp_ntz",
    ),
    "payment_reconciliation": (
        "order_id",
        "order_id string, line_count bigint, payment_count bigint, due_cents bigint, paid_cents bigint, "
        "verdict string",
    ),
    "predict_late_delivery": (
        "order_id",
        "order_id string, was_late boolean, late_risk double",
    ),
    "preview_load": (
        "source_name",
        "source_name string, new_keys bigint, changed_keys bigint, unchanged_keys bigint, new_rows bigint, "
        "stale_rows bigint",
    ),
    "price_outliers": (
        "row_no",
        "row_no bigint, product_id string, price_cents bigint, median_cents bigint, direction string",
    ),
    "project_by_suffix": (
        "row_no_final",
        "product_id string, row_no_final bigint, product_category_name_final string, "
        "product_photos_qty_final bigint, product_weight_g_final double, product_length_cm_final double, "
        "product_height_cm_final double, product_width_cm_final double",
    ),
    "purge_canceled_orders": (
        "source_name, row_no",
        "source_name string, row_no bigint, order_id string",
    ),
    "refresh_sql_warehouse": (
        "source_name",
        "source_name string, stored_rows bigint, id_sum bigint, identity_values bigint",
    ),
    "refresh_warehouse": (
        "source_name",
        "source_name string, staged_rows bigint, first_inserted bigint, second_inserted bigint, stored_rows bigint, "
        "id_sum bigint",
    ),
    "refresh_with_inferred_types": (
        "source_name, column_name",
        "source_name string, column_name string, data_type string, row_count bigint",
    ),
    "rejected_rows": (
        "source_name, row_no",
        "source_name string, row_no bigint, reason string, column_name string",
    ),
    "remap_keys": (
        "row_no",
        "row_no bigint, order_id bigint, order_item_id bigint, product_id bigint, seller_id bigint, "
        "ship_due_at string, price double, freight_value double",
    ),
    "repair_references": (
        "id_column, unknown_id",
        "id_column string, unknown_id string, row_count bigint, candidates bigint, suggested_id string",
    ),
    "repair_times": (
        "source_name, row_no, column_name",
        "source_name string, row_no bigint, column_name string, raw_value string, suggested_time timestamp_ntz",
    ),
    "retract_delivery": (
        "source_name, row_no",
        "source_name string, row_no bigint, run_no int, restored boolean, customer_id bigint, order_id bigint, "
        "product_id bigint, seller_id bigint, review_id bigint",
    ),
    "revenue_rollup": (
        "group_depth, purchase_month, customer_state, category",
        "group_depth int, purchase_month date, customer_state string, category string, line_count bigint, "
        "order_count bigint, revenue_cents bigint",
    ),
    "sample_whole_orders": ("source_name, row_no", "source_name string, row_no bigint"),
    "seller_scorecard": (
        "seller_id",
        "seller_id string, line_count bigint, revenue_cents bigint, order_count bigint, late_orders bigint, "
        "review_count bigint, mean_score double, revenue_rank bigint",
    ),
    "shipping_distances": (
        "row_no",
        "row_no bigint, seller_zip_code_prefix bigint, customer_zip_code_prefix bigint, distance_km double",
    ),
    "sorted_distinct": ("sort_no", "sort_no bigint, order_id string"),
    "spelling_variants": (
        "column_name, cleaned_value",
        "column_name string, cleaned_value string, row_count bigint, spellings bigint, top_spelling string, "
        "top_count bigint",
    ),
    "sql_stage_sellers": (
        "row_no",
        "row_no bigint, seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    ),
    "sql_upsert_sellers": (
        "row_no",
        "row_no bigint, seller_id string, seller_zip_code_prefix bigint, seller_city string, seller_state string",
    ),
    "stage_sources": (
        "source_name, column_name",
        "source_name string, column_name string, data_type string, row_count bigint, null_count bigint, "
        "value_sum double",
    ),
    "stream_assign_keys": (
        "row_no",
        "row_no bigint, hashed_id string, surrogate_id bigint",
    ),
    "stream_category_revenue": (
        "due_date, category",
        "due_date date, category string, line_count bigint, revenue_cents bigint, late_lines bigint",
    ),
    "stream_hold_orphans": (
        "row_no",
        "row_no bigint, order_id string, outcome string, decided_on date",
    ),
    "stream_load_new_items": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double",
    ),
    "stream_match_payments": (
        "order_row_no, payment_row_no",
        "order_row_no bigint, payment_row_no bigint, order_id string, customer_id string, payment_value double, "
        "lag_days int",
    ),
    "stream_quality_windows": (
        "window_start",
        "window_start date, row_count bigint, incomplete_rows bigint, bad_time_rows bigint",
    ),
    "stream_refresh_warehouse": (
        "source_name",
        "source_name string, stored_rows bigint, id_sum bigint",
    ),
    "stream_stage_files": (
        "file_no",
        "file_no bigint, source_name string, staged_rows bigint, rejected_rows bigint, null_fields bigint",
    ),
    "stream_upsert_customers": (
        "customer_id",
        "customer_id string, row_no bigint, customer_zip_code_prefix bigint, customer_city string, "
        "customer_state string",
    ),
    "surrogate_keys": (
        "id_column, surrogate_id",
        "id_column string, surrogate_id bigint, hashed_id string",
    ),
    "type_drift": (
        "source_name, column_name, export_month",
        "source_name string, column_name string, export_month date, row_count bigint, valid_count bigint, "
        "is_time boolean, drifted boolean",
    ),
    "upsert_order_items": (
        "row_no",
        "row_no bigint, order_id string, order_item_id bigint, product_id string, seller_id string, "
        "ship_due_at string, price double, freight_value double, outcome string",
    ),
    "upsert_payment_groups": (
        "row_no",
        "row_no bigint, order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double",
    ),
    "upsert_warehouse": (
        "source_name, row_no",
        "source_name string, row_no bigint, run_no int, customer_id bigint, order_id bigint, product_id bigint, "
        "seller_id bigint, review_id bigint",
    ),
}


def validate_and_collect(
    query_name: str, df: DataFrame, schemas: dict[str, tuple[str, str]] = RESULT_SCHEMAS
) -> list[Row]:
    """Assert that the named query's result has the expected schema and unique keys, then return its rows."""
    unique_key, expected_schema = schemas[query_name]
    assert ", ".join(map(" ".join, df.dtypes)) == expected_schema
    rows = df.collect()
    assert len(
        {tuple(row[column] for column in unique_key.split(", ")) for row in rows}
    ) == len(rows)
    return rows
