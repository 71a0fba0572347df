"""DuckDB reference queries for the lake-building reports."""

from smeltery.queries.products_sql import (
    FIGURES,
    FILLED_FEED,
    GOLD_PRODUCTS,
    OFFER,
    SILVER_PRODUCTS,
    TIDY_FEED,
    to_decimal_sql,
    trim_columns_sql,
    typed_products_sql,
)
from smeltery.queries.quality_sql import COLUMN_PROFILE, TIDY_CONTACTS

INGEST_DATE = "DATE '2025-04-01' AS ingest_date"
TIDY_ACCOUNTS = f"SELECT * REPLACE ({trim_columns_sql('name', 'plan_code', 'fax')}) FROM db_accounts"

SILVER_CONTACTS = f"""
    SELECT id, crm_id, name, email, phone, stage, updated_at, landed_at, address.city AS city, {INGEST_DATE}
    FROM ({TIDY_CONTACTS})
    QUALIFY row_number() OVER (
        PARTITION BY id, crm_id ORDER BY name, email, phone, stage, updated_at, landed_at, address.city) = 1"""

WRITE_JOINED = f"""
    WITH contact AS (
        SELECT * EXCLUDE (address, tags, extras) FROM ({TIDY_CONTACTS})
        QUALIFY row_number() OVER (
            PARTITION BY id, crm_id ORDER BY name, email, phone, stage, updated_at, landed_at, lead_score, notes) = 1)
    SELECT contact.*, account.* RENAME (name AS db_accounts_name, updated_at AS db_accounts_updated_at), {INGEST_DATE}
    FROM contact LEFT JOIN ({TIDY_ACCOUNTS}) account ON crm_id = customer_id"""

JOIN_BY_MAP = f"""
    SELECT id, crm_id, name, email, updated_at, account_id, customer_id, db_accounts_name, plan_code, balance,
           db_accounts_updated_at, ingest_date
    FROM ({WRITE_JOINED})"""

_SOURCE_SIZES = f"""
    SELECT table_name, max(row_count) AS rows_in, count(*) AS columns_in, count(*) FILTER (NOT is_dropped) AS kept,
           coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (is_key), '') AS key_columns,
           coalesce(string_agg(column_name, ',' ORDER BY ordinal) FILTER (is_dropped), '') AS dropped_columns,
           CASE table_name
               WHEN 'phone_products' THEN (SELECT count(*) FROM (SELECT DISTINCT product_id FROM ({FILLED_FEED})))
               WHEN 'crm_contacts' THEN (SELECT count(*) FROM ({SILVER_CONTACTS}))
               ELSE (SELECT count(*) FROM db_accounts) END AS rows_out
    FROM ({COLUMN_PROFILE}) GROUP BY table_name"""

BRONZE_TO_SILVER = f"""
    WITH sizes AS ({_SOURCE_SIZES})
    SELECT table_name, if(kept > 0, 'written', 'skipped') AS status, rows_in, rows_out, key_columns, dropped_columns
    FROM sizes
    UNION ALL SELECT 'missing', 'skipped', 0, 0, '', ''
    UNION ALL
    SELECT 'joined/crm_contacts_db_accounts', if(min(kept) > 0, 'written', 'skipped'),
           max(rows_out) FILTER (table_name = 'crm_contacts'),
           if(min(kept) > 0, (SELECT count(*) FROM ({WRITE_JOINED})), 0), '', ''
    FROM sizes WHERE table_name != 'phone_products'"""

REFRESH_LAKE = f"""
    WITH sizes AS ({_SOURCE_SIZES}), gold AS ({GOLD_PRODUCTS})
    SELECT database_name, table_name, row_count, column_count::INTEGER AS column_count
    FROM (SELECT 'datalake_dev', 'bronze_' || table_name, rows_in, columns_in FROM sizes
          UNION ALL SELECT 'silver_db', table_name, rows_out, kept + 1 FROM sizes WHERE kept > 0
          UNION ALL SELECT 'gold_db', 'gold', count(*), 10 FROM gold
          UNION ALL SELECT 'gold_db', 'brand_summary', count(*), 5 FROM (SELECT DISTINCT brand FROM gold)
         ) tables(database_name, table_name, row_count, column_count)
    WHERE (SELECT sum(rows_in) FROM sizes) > 0"""

SILVER_TO_GOLD = GOLD_PRODUCTS
PUBLISH_GOLD = GOLD_PRODUCTS

SPEC_CUBE = f"""
    SELECT concat_ws(',', if(grouping(brand) = 0, 'brand', NULL), if(grouping(memory) = 0, 'memory', NULL),
                     if(grouping("storage") = 0, 'storage', NULL)) AS grouped_by,
           brand, memory, "storage", {FIGURES}
    FROM ({GOLD_PRODUCTS}) GROUP BY CUBE (brand, memory, "storage") HAVING count(*) > 0"""

_DATED_STATES = f"""
    SELECT * FROM ({TIDY_FEED}) WHERE product_id IS NOT NULL AND updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY product_id, updated_at ORDER BY {OFFER}) = 1"""

PRODUCT_HISTORY = f"""
    WITH changes AS (
        SELECT * FROM (SELECT *, to_json(struct_pack({OFFER}))::VARCHAR AS offer FROM ({typed_products_sql(_DATED_STATES)}))
        QUALIFY offer IS DISTINCT FROM lag(offer) OVER (PARTITION BY product_id ORDER BY updated_at))
    SELECT product_id, row_number() OVER in_time AS version_no, updated_at AS valid_from,
           lead(updated_at) OVER in_time AS valid_to, {OFFER}, profit
    FROM changes WINDOW in_time AS (PARTITION BY product_id ORDER BY updated_at)"""

GOLD_VALIDATION = f"""
    WITH silver AS ({SILVER_PRODUCTS})
    SELECT product_id, column_name,
           CASE WHEN coalesce(raw_value, '') = '' THEN 'missing' WHEN number IS NULL THEN 'unreadable'
                WHEN column_name = 'rating' AND number NOT BETWEEN 1 AND 5 THEN 'off_scale' END AS problem,
           raw_value
    FROM (SELECT product_id, 'rating', rating, {to_decimal_sql("rating", 3)} FROM silver
          UNION ALL SELECT product_id, 'selling_price', selling_price, {to_decimal_sql("selling_price")} FROM silver
          UNION ALL SELECT product_id, 'original_price', original_price, {to_decimal_sql("original_price")} FROM silver
         ) measures(product_id, column_name, raw_value, number)
    WHERE problem IS NOT NULL"""

EXPORT_RESULT = f"""
    SELECT product_id, nullif(brand, '') AS brand, nullif(model, '') AS model, rating, selling_price, profit,
           nullif(remarks, '') AS remarks
    FROM ({typed_products_sql(SILVER_PRODUCTS)}) WHERE rating > 4.5"""
