"""DuckDB reference queries for the individual cleaning steps."""

from smeltery.queries.lake_sql import INGEST_DATE, TIDY_ACCOUNTS
from smeltery.queries.products_sql import FILLED_FEED, LEAST_VERSION

DROP_NULL_ROWS = FILLED_FEED
TRIM_STRINGS = TIDY_ACCOUNTS
STAMP_INGEST_DATE = f"SELECT *, {INGEST_DATE} FROM db_accounts"
DEDUPE_FULL_ROW = "SELECT DISTINCT * FROM phone_products"

DEDUPE_BY_KEY = f"""
    SELECT * FROM phone_products QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {LEAST_VERSION}) = 1"""

LEFT_JOIN = """
    SELECT id, crm_id, contact.name, account_id, customer_id, account.name AS db_accounts_name
    FROM crm_contacts contact LEFT JOIN db_accounts account ON crm_id = customer_id"""
