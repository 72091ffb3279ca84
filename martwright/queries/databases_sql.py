"""DuckDB reference queries for the `databases` jobs that read from tables rather than files."""

from martwright.queries.common_sql import BEFORE_GO_LIVE, first

SQL_STAGE_SELLERS = "SELECT * EXCLUDE (export_date) FROM raw_sellers"

SQL_UPSERT_SELLERS = f"""
SELECT * EXCLUDE (export_date) FROM {first("raw_sellers", ["seller_id"], order=f"{BEFORE_GO_LIVE}, row_no")}
"""
