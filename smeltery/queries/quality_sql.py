"""The data-quality reports in DuckDB SQL."""

from smeltery.queries.products_sql import (
    FILLED_FEED,
    GOLD_PRODUCTS,
    to_decimal_sql,
    drop_null_rows_sql,
    trim_columns_sql,
)
from smeltery.tables import BRONZE_TABLES

TIDY_CONTACTS = f"""
    SELECT * REPLACE ({trim_columns_sql("name", "email", "phone", "stage", "notes")}) FROM ({drop_null_rows_sql("crm_contacts")})"""

BOTH_FEEDS = """
    SELECT 'phone_products' AS feed, product_id AS id, updated_at, landed_at FROM phone_products
    UNION ALL SELECT 'crm_contacts', id, updated_at, landed_at FROM crm_contacts"""


def _profile_sql(table: str) -> str:
    return f"""
        SELECT '{table}' AS table_name, column_name, ordinal::INTEGER AS ordinal,
               (SELECT count(*) FROM {table}) AS row_count,
               (SELECT count(*) FROM {table}) - count(cell) AS null_count,
               count(cell) FILTER (column_type = 'VARCHAR' AND trim(cell, ' ') = '') AS blank_count,
               count(cell) FILTER (column_type = 'VARCHAR' AND trim(cell, ' ') != cell) AS padded_count,
               count(cell) = 0 AS is_dropped,
               count(cell) > 0 AND regexp_matches(lower(column_name), '(^|_)id$') AS is_key
        FROM (SELECT column_name, column_type, row_number() OVER () AS ordinal FROM (DESCRIBE {table}))
        LEFT JOIN (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM {table}) ON COLUMNS(*) INTO NAME column_name VALUE cell)
             USING (column_name)
        GROUP BY column_name, ordinal"""


COLUMN_PROFILE = " UNION ALL ".join(map(_profile_sql, BRONZE_TABLES))

DEDUPE_CONFLICTS = f"""
    SELECT id, crm_id, count(*) AS row_count, count(DISTINCT [name, email, phone, stage]) AS version_count,
           concat_ws(',', if(count(DISTINCT [name]) > 1, 'name', NULL), if(count(DISTINCT [email]) > 1, 'email', NULL),
                     if(count(DISTINCT [phone]) > 1, 'phone', NULL), if(count(DISTINCT [stage]) > 1, 'stage', NULL)
           ) AS differing_columns
    FROM ({TIDY_CONTACTS}) GROUP BY id, crm_id HAVING version_count > 1"""

JOIN_MATCH_REPORT = f"""
    WITH contacts AS (
            SELECT crm_id, count(*) AS n FROM (SELECT DISTINCT id, crm_id FROM ({TIDY_CONTACTS})) GROUP BY crm_id),
         accounts AS (SELECT customer_id, count(*) AS n FROM db_accounts GROUP BY customer_id)
    SELECT coalesce(crm_id, customer_id) AS join_key,
           coalesce(contacts.n, 0) AS left_rows, coalesce(accounts.n, 0) AS right_rows,
           CASE WHEN join_key IS NULL THEN 'null_key' WHEN left_rows > 0 AND right_rows > 0 THEN 'matched'
                WHEN left_rows > 0 THEN 'left_only' ELSE 'right_only' END AS match_state,
           if(match_state = 'matched', left_rows * right_rows, left_rows) AS joined_rows
    FROM contacts FULL JOIN accounts ON crm_id IS NOT DISTINCT FROM customer_id"""

LAYER_RECONCILIATION = f"""
    WITH bronze AS (
            SELECT trim(brand, ' ') AS brand, count(*) AS n, sum({to_decimal_sql("selling_price")}) AS revenue
            FROM phone_products GROUP BY 1),
         filled AS (SELECT trim(brand, ' ') AS brand, count(*) AS n FROM ({FILLED_FEED}) GROUP BY 1),
         gold AS (SELECT brand, count(*) AS n, sum(selling_price) AS revenue FROM ({GOLD_PRODUCTS}) GROUP BY 1)
    SELECT bronze.brand, bronze.n AS bronze_rows, bronze.n - coalesce(filled.n, 0) AS blank_rows,
           coalesce(filled.n, 0) - coalesce(gold.n, 0) AS duplicate_rows, coalesce(gold.n, 0) AS gold_rows,
           bronze.revenue::DECIMAL(28,2) AS bronze_revenue, gold.revenue::DECIMAL(28,2) AS gold_revenue
    FROM bronze LEFT JOIN filled ON bronze.brand IS NOT DISTINCT FROM filled.brand
                LEFT JOIN gold ON bronze.brand IS NOT DISTINCT FROM gold.brand"""

FEED_GAPS = f"""
    WITH hours AS (
        SELECT feed, date_trunc('hour', landed_at) AS gap_end, count(*) AS rows_after
        FROM ({BOTH_FEEDS}) WHERE landed_at IS NOT NULL GROUP BY ALL)
    SELECT feed, lag(gap_end) OVER (PARTITION BY feed ORDER BY gap_end) + INTERVAL 1 HOUR AS gap_start,
           gap_end, date_diff('hour', gap_start, gap_end) AS missing_hours, rows_after
    FROM hours QUALIFY missing_hours > 0"""
