"""All questions, models and model outputs in these tests are synthetic."""

import json
from datetime import timedelta
from functools import cache
from pathlib import Path

import duckdb
import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from smeltery.operators.analytics import brand_summary
from smeltery.operators.generation import generate_responses
from smeltery.operators.products import to_gold
from smeltery.operators.prompts import FIGURES_LABEL, QUESTION_LABEL, starter_examples
from smeltery.plans.answers import answer_questions, live_model
from smeltery.plans.gold import publish, publish_brand_insights
from smeltery.plans.outbox import Outbox
from smeltery.plans.preparation import prepare_questions
from smeltery.plans.statements import (
    DisallowedStatementError,
    as_cells,
    run_sql,
    run_statements,
)
from smeltery.queries import questions as reports
from smeltery.queries.products_sql import GOLD_PRODUCTS
from smeltery.queries.questions_sql import EXTRACT_RESPONSES, QUESTIONS
from tests.comparing import to_multiset, connect_duckdb

_NON_QUERY_STATEMENTS = [
    "DROP TABLE gold",
    "INSERT INTO gold SELECT * FROM gold",
    "WITH g AS (SELECT * FROM gold) INSERT INTO gold SELECT * FROM g",
    "FROM gold INSERT INTO gold SELECT *",
    "SELECT 1; DROP TABLE gold",
    "BEGIN DROP TABLE gold; END",
    "EXECUTE IMMEDIATE 'DROP TABLE gold'",
    "SET spark.sql.ansi.enabled=false",
    "SELECT 1) UNION (SELECT 2",
    "SELECT TRANSFORM(brand) USING 'cat' FROM gold",
    "SELECT (SELECT IDENTIFIER('ref' || 'lect')('java.lang.System', 'nanoTime'))",
    "RESET",
    " ",
]


@pytest.fixture
def gold(frame, lake):
    rows = [
        (1, "A", "X", "RED", 9, 1),
        (2, "A", "X", "BLUE", 9, 1),
        (3, None, "Y", "RED", 5, 1),
        (4, "", "Y", "RED", 5, 1),
    ]
    schema = "product_id int, brand string, model string, color string, selling_price int, original_price int"
    return publish(to_gold(frame(schema, *rows)), lake, "gold")


def test_query_uses_given_database_without_changing_session(spark, gold, lake):
    result = run_sql(
        spark,
        "SELECT count(*) FROM gold WHERE model != 'drop; it'; -- done",
        lake.gold_database,
    )
    assert result.collect() == [(4,)]
    assert spark.catalog.currentDatabase() == "default"


def test_rejects_direct_file_access_and_java_methods(spark, gold, lake):
    with pytest.raises(AnalysisException):
        run_sql(
            spark, f"SELECT * FROM parquet.`{gold.inputFiles()[0]}`", lake.gold_database
        )
    with pytest.raises(DisallowedStatementError):
        run_sql(
            spark,
            "SELECT java_method('java.lang.System', 'nanoTime')",
            lake.gold_database,
        )


_LONG_VALUE_LIST = ", ".join(map(str, range(2000)))


@pytest.mark.parametrize(
    "call",
    [
        *(
            f"SELECT {name}('java.lang.Math', 'abs', -7)"
            for name in ("java_method", "REFLECT", "`try_reflect`")
        ),
        "SELECT IDENTIFIER('java_' || 'method')('java.lang.Math', 'abs', -7)",
        f"SELECT concat({_LONG_VALUE_LIST}, reflect('java.lang.Math', 'abs', -7))",
        "SELECT TRANSFORM(1) USING 'cat' AS (a)",
    ],
)
def test_rejects_external_code_in_queries_subqueries_and_ctes(spark, call):
    for sql in (
        call,
        f"SELECT {_LONG_VALUE_LIST}, ({call})",
        f"WITH a AS (SELECT 1 WHERE EXISTS ({call})) SELECT * FROM a",
    ):
        with pytest.raises(DisallowedStatementError):
            run_sql(spark, sql, "default")


def test_equivalent_plans_run_once_on_cached_gold_table(
    spark, frame, gold, lake, new_folder
):
    used_cache = []

    def render(result):
        if "n" in result.columns:
            used_cache.append(
                "InMemoryRelation"
                in result._jdf.queryExecution().optimizedPlan().toString()
            )
        return as_cells(result)

    cells = {
        "SELECT max(profit) AS n FROM gold": "8.00",
        "select MAX(g.profit) n from gold g;": "8.00",
    }
    cells["SELECT min(profit) AS n FROM gold"] = "4.00"
    results = run_statements(
        frame("sql_text string", *zip(cells)), render, new_folder, lake.gold_database
    )
    assert to_multiset(results.listing().select("sql_text", "cells")) == to_multiset(
        list(cells.items())
    )
    assert used_cache == [True, True] and not spark.catalog.isCached(
        f"{lake.gold_database}.gold"
    )


def test_failed_statements_are_isolated_and_have_no_side_effects(
    spark, frame, gold, lake, tmp_path
):
    failing = [*_NON_QUERY_STATEMENTS, "SELECT int(model) FROM gold"]
    repeated = (
        "SELECT NULL AS a, profit AS a, '${env:HOME}' FROM gold WHERE model = 'X'"
    )
    empty = "TABLE gold LIMIT 0"
    statements = frame(
        "sql_text string", *zip([*failing, repeated, repeated, empty, None])
    )
    results = run_statements(
        statements, as_cells, str(tmp_path / "results"), lake.gold_database
    )

    expected = [(repeated, "SUCCEEDED", "|8.00|${env:HOME}")] * 2 + [
        (empty, "SUCCEEDED", None)
    ]
    assert to_multiset(
        results.listing().select("sql_text", "status", "cells")
    ) == to_multiset(expected + [(sql, "FAILED", None) for sql in failing])
    assert results.statements.filter("error != ''").count() == len(failing)
    assert to_multiset(spark.table(f"{lake.gold_database}.gold")) == to_multiset(gold)


def test_statement_is_cancelled_on_timeout(frame, gold, lake, new_folder):
    slow_sql = "SELECT max(xxhash64(id)) FROM range(0, 9000000000000000000, 1, 1)"
    statements = frame("sql_text string", (slow_sql,), ("SELECT 1",))
    results = run_statements(
        statements, as_cells, new_folder, lake.gold_database, timedelta(seconds=8)
    )
    assert to_multiset(results.statements.select("sql_text", "status")) == to_multiset(
        [(slow_sql, "FAILED"), ("SELECT 1", "SUCCEEDED")]
    )


def _connect_duckdb_with_gold(data_dir):
    connection = connect_duckdb(data_dir)
    connection.execute("CREATE SCHEMA gold_db")
    for name in ("gold", "gold_db.gold"):
        connection.execute(f"CREATE TABLE {name} AS {GOLD_PRODUCTS}")
    return connection


@cache
def _run_duckdb_query(connection, sql):
    """Return rows as dicts of column name to string value, or ``None`` if ``sql`` fails or is not a single query."""
    try:
        result = connection.sql(
            f"SELECT coalesce(COLUMNS(*)::VARCHAR, '') FROM ({sql.rstrip(';')})"
        )
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
    except duckdb.Error:
        return None


def test_recorded_statement_results_match_duckdb(spark, small_tables):
    connection = _connect_duckdb_with_gold(small_tables)
    expected = []
    for (sql,) in connection.sql(
        f"SELECT DISTINCT sql_text FROM ({EXTRACT_RESPONSES}) WHERE runs_sql"
    ).fetchall():
        rows = _run_duckdb_query(connection, sql)
        cells = ["|".join(row.values()) for row in rows or []]
        expected += [
            (sql, "FAILED" if rows is None else "SUCCEEDED", text)
            for text in cells or [None]
        ]
    assert to_multiset(reports.run_sql(spark, small_tables)) == to_multiset(expected)


def test_recorded_answers_match_sequential_reference(spark, small_tables):
    connection = _connect_duckdb_with_gold(small_tables)
    expected = []
    latest_calls_sql = f"""
        SELECT request_id, reply, if(runs_sql, sql_text, NULL)
        FROM ({QUESTIONS}) JOIN ({EXTRACT_RESPONSES}) USING (request_id)
        QUALIFY call_id = max(call_id) OVER (PARTITION BY request_id)"""
    for request_id, reply, sql in connection.sql(latest_calls_sql).fetchall():
        rows = _run_duckdb_query(connection, sql) if sql else None
        outcome = "chat" if sql is None else "failed" if rows is None else "answered"
        if rows and rows[0].keys() >= {"brand", "model", "profit"}:
            rows = {(row["brand"], row["model"], row["profit"]) for row in rows}
        expected.append((request_id, 200, outcome, reply, len(rows or [])))
    replies = reports.answer_questions(spark, small_tables)
    assert to_multiset(
        replies.filter("outcome IN ('chat', 'failed', 'answered')")
    ) == to_multiset(expected)


def test_recorded_outputs_produce_replies_for_all_request_types(spark, awkward_tables):
    assert to_multiset(reports.answer_questions(spark, awkward_tables)) == to_multiset(
        [
            (1, 200, "answered", "Here.", 8),
            (2, 200, "chat", "café", 0),
            (
                3,
                200,
                "chat",
                '{"action": "query", "sql": "SELECT 1", "reply": "Here."} thanks',
                0,
            ),
            (4, 200, "chat", "Error calling LLM: timed out", 0),
            (5, 200, "chat", "", 0),
            (6, 200, "chat", "", 0),
            (7, 200, "answered", "", 0),
            (8, 200, "unanswered", None, 0),
            (9, 200, "etl", None, 0),
            *(
                (
                    request_id,
                    400,
                    "invalid",
                    "Invalid action or missing user_message",
                    0,
                )
                for request_id in (10, 11, 12, 13)
            ),
            (14, 200, "failed", "Here.", 0),
        ]
    )


def test_empty_input_returns_no_answers(spark, empty_tables):
    assert reports.answer_questions(spark, empty_tables).isEmpty()
    assert reports.run_sql(spark, empty_tables).isEmpty()
    assert reports.answers_with_rows(spark, empty_tables).isEmpty()


def test_live_model_results_are_ordered_and_deduplicated(
    spark, frame, gold, lake, new_folder
):
    def echo_model(prompt, **settings):
        return json.dumps(
            {
                "action": "query",
                "sql": prompt.partition(QUESTION_LABEL)[2].partition("\n")[0],
            }
        )

    requests = frame(
        "request_id bigint, action string, user_message string",
        (
            1,
            "query",
            "SELECT brand, model, profit, color FROM gold ORDER BY product_id DESC",
        ),
        (2, "query", "SELECT color FROM gold ORDER BY 1"),
        (3, "query", "SELECT quantity FROM gold"),
    )
    answers = answer_questions(
        requests,
        starter_examples(spark),
        live_model(echo_model),
        new_folder,
        database=lake.gold_database,
    )
    assert [json.loads(row.row_json) for row in answers.data_of(1).collect()] == [
        {"brand": "", "model": "Y", "profit": "4.00", "color": "RED"},
        {"brand": "A", "model": "X", "profit": "8.00", "color": "BLUE"},
    ]
    assert [row.row_json for row in answers.data_of(2).collect()] == [
        '{"color":"BLUE"}'
    ] + ['{"color":"RED"}'] * 3
    assert (
        "quantity"
        in answers.replies.filter("request_id = 3 AND outcome = 'failed'").first().error
    )
    assert answers.prompts.count() == 3


def test_identical_answers_share_one_response_with_numbered_rows(
    spark, frame, gold, lake, tmp_path
):
    def echo_model(prompt, **settings):
        sql = prompt.partition(QUESTION_LABEL)[2].partition("\n")[0]
        return json.dumps(
            {"action": "chat" if sql == "hi" else "query", "sql": sql, "reply": "Here."}
        )

    ordered_sql = "SELECT brand, model, profit FROM gold ORDER BY product_id DESC"
    no_rows_sql = "TABLE gold LIMIT 0"
    messages = [
        ordered_sql,
        ordered_sql,
        f"{ordered_sql};",
        no_rows_sql,
        "DROP TABLE gold",
        "hi",
        "",
        None,
    ]
    rows = [
        (request_id, "query", message) for request_id, message in enumerate(messages, 1)
    ] + [(9, "etl", None)]
    requests = frame(
        "request_id bigint, action string, user_message string", *rows, *rows
    )
    model = live_model(echo_model)
    output_dir = str(tmp_path / "answers")
    outbox = Outbox(spark, str(tmp_path / "outbox"))
    outbox.fill(
        answer_questions(
            requests,
            starter_examples(spark),
            model,
            output_dir,
            database=lake.gold_database,
        )
    )

    data = [
        (1, '{"brand":"","model":"Y","profit":"4.00"}'),
        (2, '{"brand":"A","model":"X","profit":"8.00"}'),
    ]
    shared_response = [(1, 2, "answered", "Here.", ordered_sql, *row) for row in data]
    assert to_multiset(outbox.responses()) == to_multiset(
        [
            *shared_response,
            *((3, 1, "answered", "Here.", f"{ordered_sql};", *row) for row in data),
            (4, 1, "answered", "Here.", no_rows_sql, None, None),
            (5, 1, "failed", "Here.", "DROP TABLE gold", None, None),
            (6, 1, "chat", "Here.", None, None, None),
            (
                7,
                2,
                "invalid",
                "Invalid action or missing user_message",
                None,
                None,
                None,
            ),
        ]
    )
    assert to_multiset(outbox.recipients()) == to_multiset(
        list(enumerate([1, 1, 3, 4, 5, 6, 7, 7], 1))
    )
    assert (
        outbox.response_to(2).collect() == shared_response
        and outbox.response_to(9).isEmpty()
    )
    assert to_multiset(outbox.export(2, str(tmp_path / "export"))) == to_multiset(
        shared_response
    )


def test_only_accepted_questions_get_examples_and_a_prompt(spark, frame, new_folder):
    def embedder(texts):
        if "refused" in texts:
            raise ValueError("too long")
        return [[1.0, len(text)] for text in texts]

    rows = [
        (request_id, "query", message)
        for request_id, message in enumerate([" ", "refused", "", None])
    ] + [(4, "etl", "")]
    requests = frame(
        "request_id bigint, action string, user_message string", *rows, *rows
    )
    examples = (
        starter_examples(spark)
        .filter("example_id = 3")
        .selectExpr("*", "array(1.0F, 1.0F) AS embedding")
    )
    prepared = prepare_questions(requests, examples, embedder, new_folder)
    assert to_multiset(prepared.statuses()) == to_multiset(
        [
            (0, 200, "success", None, 3, None),
            (1, 500, "error", "too long", None, None),
            *(
                (request_id, 400, "error", "Missing 'user_message'", None, None)
                for request_id in (2, 3)
            ),
        ]
    )
    assert prepared.prompts.select("request_id").collect() == [(0,)]


def test_model_failures_are_isolated_and_each_distinct_prompt_runs_once(
    frame, tmp_path
):
    call_log_path = tmp_path / "calls.txt"

    def model(prompt, *, temperature, max_tokens):
        with Path(call_log_path).open("a") as log:
            log.write(prompt)
        if prompt == "b":
            raise TimeoutError("too slow")
        return f"{prompt} {temperature} {max_tokens}"

    prompts = frame("id int, prompt string", *enumerate("abab"))
    outputs = generate_responses(
        prompts, model, str(tmp_path / "outputs"), prompts_per_task=1
    )
    expected = [
        (0, "a 0 512", None),
        (1, None, "too slow"),
        (2, "a 0 512", None),
        (3, None, "too slow"),
    ]
    assert to_multiset(outputs) == to_multiset(outputs) == to_multiset(expected)
    assert sorted(call_log_path.read_text()) == ["a", "b"]


def test_model_task_count_scales_with_prompt_count(spark, new_folder):
    def model(prompt, **settings):
        return str(TaskContext.get().partitionId())

    prompts = spark.range(400).selectExpr("string(id) AS prompt")
    assert (
        generate_responses(prompts, model, new_folder, prompts_per_task=20)
        .distinct()
        .count()
        == 20
    )


def test_embedding_error_fails_only_the_affected_request(
    spark, frame, gold, lake, new_folder
):
    def embedder(texts):
        if "refused" in texts:
            raise ValueError("too long")
        return [[1.0, len(text)] for text in texts]

    schema = "request_id bigint, action string, user_message string"
    requests = frame(schema, (1, "query", "hi"), (2, "query", "refused"))
    model = live_model(lambda prompt, **settings: "Hello.")
    options = {"database": lake.gold_database}
    answers = answer_questions(
        requests,
        starter_examples(spark),
        model,
        new_folder,
        embedder=embedder,
        **options,
    )
    assert to_multiset(
        answers.replies.select("request_id", "status_code", "outcome", "error")
    ) == to_multiset([(1, 200, "chat", None), (2, 500, "failed", "too long")])


def test_insight_prompts_include_brand_metrics_and_cross_brand_averages(
    spark, gold, lake
):
    publish_brand_insights(
        brand_summary(gold),
        lambda prompt, **settings: prompt.partition(FIGURES_LABEL)[2],
        lake,
    )
    insight = (
        spark.table(f"{lake.gold_database}.brand_insights")
        .filter("brand = 'A'")
        .first()
        .insight
    )
    assert json.loads(insight) == {
        "brand": "A",
        "products": 2,
        "revenue": 18,
        "avg_profit": 8,
        "avg_rating": None,
        "average_brand": {"revenue": 9.33, "avg_profit": 5.33, "avg_rating": None},
    }
