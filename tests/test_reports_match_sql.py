"""Compare every report that has a SQL equivalent against DuckDB on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from smeltery.cli import REPORTS
from smeltery.queries import (
    cleaning_sql,
    lake_sql,
    products_sql,
    quality_sql,
    questions_sql,
    runs_sql,
)
from tests.comparing import assert_matches_sql

# Each report's reference SQL is the constant with the same name in uppercase.
REFERENCE_SQL = {
    name: getattr(module, name.upper())
    for module in (
        cleaning_sql,
        lake_sql,
        products_sql,
        quality_sql,
        questions_sql,
        runs_sql,
    )
    for name in REPORTS
    if hasattr(module, name.upper())
}
_SHARED_CATALOG_REPORTS = {
    "product_history",
    "publish_gold",
    "refresh_lake",
    "silver_to_gold",
    "spec_cube",
}


@pytest.fixture(
    scope="module", params=["small_tables", "awkward_tables", "empty_tables"]
)
def comparisons(spark, request):
    """Yield a comparison future per report, run concurrently because small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(name):
        assert_matches_sql(
            REPORTS[name](spark, data_dir), REFERENCE_SQL[name], data_dir
        )

    with ThreadPoolExecutor(3) as parallel_pool, ThreadPoolExecutor(1) as serial_pool:
        pools = {
            name: serial_pool if name in _SHARED_CATALOG_REPORTS else parallel_pool
            for name in REFERENCE_SQL
        }
        yield {name: pool.submit(compare, name) for name, pool in pools.items()}


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_report_matches_sql(comparisons, name):
    comparisons[name].result()
