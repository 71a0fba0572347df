"""Tests for the physical plan properties needed to scale to large tables."""

import re
from datetime import date

import pytest

from smeltery.cli import REPORTS
from smeltery.operators import analytics, results
from smeltery.sources.scans import scan_csv
from smeltery.sources.sinks import write_snapshot
from smeltery.workspace import materialize

_PYTHON_UDF_PATTERN = re.compile("EvalPython|InArrow|InPandas")
_CROSS_JOIN_PATTERN = re.compile("CartesianProduct|NestedLoopJoin")


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def _count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("extract_responses", 0),
        ("filter_by_rating", 1),
        ("top_by_profit", 1),
        ("result_to_json", 1),
        ("classify_requests", 1),
        ("run_status", 1),
        ("brand_summary", 2),
        ("feed_gaps", 2),
        ("join_match_report", 2),
        ("top_by_profit_per_brand", 3),
    ],
)
def test_reports_have_expected_shuffles_and_no_python_udfs_or_cross_joins(
    spark, small_tables, plan_of, name, shuffles
):
    plan = plan_of(REPORTS[name](spark, small_tables))
    assert _count_shuffles(plan) == shuffles
    assert not _PYTHON_UDF_PATTERN.search(plan) and not _CROSS_JOIN_PATTERN.search(plan)


def test_gold_products_uses_partial_aggregation_and_column_pruning(
    spark, small_tables, plan_of
):
    plan = plan_of(REPORTS["gold_products"](spark, small_tables))
    assert "partial_min" in plan
    assert "remarks" not in plan and "updated_at" not in plan


def test_filter_does_not_reparse_model_outputs(spark, small_tables, plan_of):
    responses = REPORTS["extract_responses"](spark, small_tables)
    assert plan_of(responses.filter("runs_sql")).count("from_json") == plan_of(
        responses
    ).count("from_json")


def test_top_k_limits_are_applied_per_partition(spark, small_tables, plan_of):
    gold = REPORTS["gold_products"](spark, small_tables)
    assert "TakeOrderedAndProject" in plan_of(analytics.top_by_price(gold))
    assert "row_number(), 5, Partial" in plan_of(
        analytics.top_by_profit_per_brand(gold)
    )
    assert "row_number(), 1, Partial" in plan_of(
        results.dedupe_keep_first(gold, ["product_id"])
    )


def test_materialized_gold_supports_predicate_pushdown_and_column_pruning(
    spark, small_tables, plan_of
):
    gold = materialize(REPORTS["gold_products"](spark, small_tables), "gold")
    assert "GreaterThan(rating,4.50)" in plan_of(analytics.filter_by_rating(gold))
    assert "EqualTo(memory,8 GB)" in plan_of(
        analytics.filter_by_spec(gold, memory="8 GB")
    )
    assert "ReadSchema: struct<brand:string,selling_price:decimal(18,2)>" in plan_of(
        analytics.revenue_by_brand(gold)
    )


@pytest.mark.parametrize("name", ["cosine_scores", "top_k_similar", "build_prompts"])
def test_retrieval_shuffles_only_to_deduplicate_requests(
    spark, small_tables, plan_of, name
):
    plan = plan_of(REPORTS[name](spark, small_tables))
    assert _count_shuffles(plan) == 1 and not _CROSS_JOIN_PATTERN.search(plan)


def test_snapshot_read_prunes_other_date_partitions(spark, tmp_path, plan_of):
    stored = write_snapshot(
        spark.range(1), str(tmp_path), date(2025, 4, 1), keep_history=True
    )
    assert re.search(r"PartitionFilters: .*= 2025-04-01", plan_of(stored))


def test_partition_column_filter_prunes_files(spark, write_files):
    # The second file has a .gz extension but is not valid gzip, so reading it would fail.
    root = write_files({"area=north/a": "id\n1\n", "area=south/b.gz": "not gzip"})
    assert (
        scan_csv(spark, root, "id string", folder_schema="area string")
        .filter("area = 'north'")
        .count()
        == 1
    )
