"""The product reports in DuckDB SQL."""

LABELS = 'brand, model, color, memory, "storage"'
OFFER = f"{LABELS}, rating, selling_price, original_price"
LEAST_VERSION = f"{OFFER}, updated_at, landed_at, remarks, legacy_code"
NEWEST_VERSION = f"updated_at DESC, {LEAST_VERSION}"
FIGURES = """
    count(*) AS products, sum(selling_price)::DECIMAL(28,2) AS revenue,
    sum(profit)::DOUBLE / count(profit) AS avg_profit, sum(rating)::DOUBLE / count(rating) AS avg_rating"""


def trim_columns_sql(*columns: str) -> str:
    """Return a select list that trims spaces, but no other whitespace, from ``columns``."""
    return ", ".join(f"""trim("{name}", ' ') AS "{name}\"""" for name in columns)


def to_decimal_sql(text: str, precision: int = 18) -> str:
    """Return SQL that casts a numeric string to a decimal with scale 2, or null if it is invalid."""
    return rf"""
        CASE WHEN regexp_full_match({text}, '\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
        THEN try_cast(try_cast({text} AS DECIMAL(38,2)) AS DECIMAL({precision},2)) END"""


def drop_null_rows_sql(table: str) -> str:
    """Return a query over ``table`` that drops rows in which every column is null."""
    return f"SELECT * FROM {table} WHERE list_count([UNPACK(COLUMNS(*)::VARCHAR)]) > 0"


FILLED_FEED = drop_null_rows_sql("phone_products")
TIDY_FEED = f"""
    SELECT * REPLACE ({trim_columns_sql("brand", "model", "color", "memory", "storage", "rating")},
                      {trim_columns_sql("selling_price", "original_price", "remarks", "legacy_code")})
    FROM ({FILLED_FEED})"""


def dedupe_products_sql(order_by: str = LEAST_VERSION, predicate: str = "true") -> str:
    """Return a query that filters by ``predicate`` and keeps the first row per product by ``order_by``."""
    return f"""
        SELECT * FROM ({TIDY_FEED}) WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY {order_by}) = 1"""


def typed_products_sql(source_sql: str) -> str:
    """Return a query that casts the rating and prices to decimals and adds a profit column."""
    return f"""
        SELECT *, try_cast(selling_price::DECIMAL(20,2) - original_price AS DECIMAL(18,2)) AS profit
        FROM (SELECT * REPLACE ({to_decimal_sql("rating", 3)} AS rating,
                                {to_decimal_sql("selling_price")} AS selling_price,
                                {to_decimal_sql("original_price")} AS original_price) FROM ({source_sql}))"""


def _top_five_sql(measure: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY {measure} DESC, product_id)::INTEGER AS place, *
        FROM ({GOLD_PRODUCTS}) QUALIFY place <= 5"""


SILVER_PRODUCTS = dedupe_products_sql()
GOLD_PRODUCTS = (
    f"SELECT product_id, {OFFER}, profit FROM ({typed_products_sql(SILVER_PRODUCTS)})"
)
NEWEST_PRODUCTS = f"SELECT product_id, {OFFER}, profit, updated_at FROM ({typed_products_sql(dedupe_products_sql(NEWEST_VERSION))})"
CONFORM_PRODUCTS = f"SELECT product_id, {OFFER}, updated_at FROM ({typed_products_sql('FROM phone_products')})"

FILTER_BY_RATING = f"SELECT * FROM ({GOLD_PRODUCTS}) WHERE rating > 4.5"
FILTER_BY_SPEC = f"""SELECT * FROM ({GOLD_PRODUCTS}) WHERE memory = '8 GB' AND "storage" = '256 GB'"""

BRAND_SUMMARY = f"SELECT brand, {FIGURES} FROM ({GOLD_PRODUCTS}) GROUP BY brand"
REVENUE_BY_BRAND = f"SELECT brand, revenue FROM ({BRAND_SUMMARY})"
AVG_PROFIT_BY_BRAND = f"SELECT brand, avg_profit FROM ({BRAND_SUMMARY})"
AVG_RATING_BY_BRAND = f"SELECT brand, avg_rating FROM ({BRAND_SUMMARY})"

TOP_BY_PROFIT = _top_five_sql("profit")
TOP_BY_PRICE = _top_five_sql("selling_price")
TOP_BY_RATING = _top_five_sql("rating")

TOP_BY_PROFIT_PER_BRAND = f"""
    WITH variants AS (
        SELECT * FROM ({GOLD_PRODUCTS}) WHERE profit IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY brand, model, profit ORDER BY product_id) = 1)
    SELECT brand, row_number() OVER (PARTITION BY brand ORDER BY profit DESC, product_id)::INTEGER AS place,
           product_id, model, color, profit
    FROM variants QUALIFY place <= 5"""

DEDUPE_KEEP_FIRST = f"""
    WITH kept AS (
        SELECT * FROM ({GOLD_PRODUCTS})
        QUALIFY row_number() OVER (PARTITION BY coalesce(brand, ''), coalesce(model, ''), profit
                                   ORDER BY rating DESC, product_id) = 1)
    SELECT row_number() OVER (ORDER BY rating DESC, product_id) AS result_no,
           product_id, brand, model, color, rating, profit
    FROM kept"""

STRINGIFY_RESULT = f"SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({GOLD_PRODUCTS})"

RESULT_TO_JSON = f"""
    SELECT try_cast(product_id AS BIGINT) AS product_id,
           to_json(struct_pack({OFFER}, profit))::VARCHAR AS row_json
    FROM ({STRINGIFY_RESULT})"""
