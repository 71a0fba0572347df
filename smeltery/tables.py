"""The lake's input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "phone_products": """
        product_id bigint, brand string, model string, color string, memory string, storage string,
        rating string, selling_price string, original_price string,
        updated_at timestamp_ntz, landed_at timestamp_ntz, remarks string, legacy_code string""",
    "crm_contacts": """
        id bigint, crm_id bigint, name string, email string, phone string, stage string,
        updated_at timestamp_ntz, landed_at timestamp_ntz, lead_score double, notes string,
        address struct<city: string, postcode: string>, tags array<string>, extras map<string, string>""",
    "db_accounts": """
        account_id bigint, customer_id bigint, name string, plan_code string, balance decimal(12,2),
        is_active boolean, opened_on date, updated_at timestamp_ntz, fax string""",
    "chat_requests": """
        request_id bigint, received_at timestamp_ntz, action string, user_message string,
        embedding array<float>""",
    "model_outputs": """
        call_id bigint, request_id bigint, returned_at timestamp_ntz,
        output_text string, error_text string""",
    "prompt_examples": """
        example_id bigint, example_input_question string, brand string, model string, profit string,
        embedding array<float>""",
    "run_log": """
        job_run_id string, job_name string, table_name string, status string, logged_at timestamp_ntz,
        lake string, row_count bigint""",
}

CONTACT_KEY = ("id", "crm_id")
HOURLY_FEEDS = ("phone_products", "crm_contacts")
BRONZE_TABLES = (*HOURLY_FEEDS, "db_accounts")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of input table ``name`` under ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, avoiding a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
