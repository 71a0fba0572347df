"""Run LLM-generated SQL in a restricted session.

Only a single query is allowed, and it cannot read files by path or call external code. It can still
read every table in the catalog, so run it as a user with no more access than the end users have.
"""

from __future__ import annotations

import hashlib
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta
from itertools import batched
from threading import Event, Thread

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery import filesystem
from smeltery.errors import SPARK_ERRORS, error_message
from smeltery.operators.joins import look_up
from smeltery.operators.results import cell_sql
from smeltery.operators.runs import FAILED, SUCCEEDED
from smeltery.plans.lake import GOLD_DATABASE
from smeltery.session import create_isolated_session
from smeltery.workspace import (
    CONCURRENT_JOBS,
    read_parquet_or_empty,
    run_concurrently,
    scratch_folder,
    create_local_df,
    write_parquet,
)

_RESTRICTED_SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.scripting.enabled": "false",
    "spark.sql.variable.substitute": "false",
}
_JAVA_REFLECTION_FUNCTIONS = ("java_method", "reflect", "try_reflect")
_EXTERNAL_CODE_ERROR = "Queries may not run scripts or call Java methods."
_STATEMENTS_PER_BATCH = 1000
_OUTCOME_SCHEMA = "statement_id string, sql_text string, status string, error string"


class DisallowedStatementError(ValueError):
    """Raised when a statement is not a single query or would run code outside Spark SQL."""


@dataclass(frozen=True)
class StatementResults:
    """Each statement's status, error, ``row_count`` and result rows. Equivalent plans share a ``statement_id``."""

    statements: DataFrame
    rows: DataFrame

    def listing(self) -> DataFrame:
        """Join each result row to its statement. A statement with no rows appears once, with null result columns."""
        joined_df = look_up(self.rows, self.statements, "statement_id")
        return joined_df.unionByName(
            self.statements.filter("row_count = 0"), allowMissingColumns=True
        )


def run_sql(spark: SparkSession, sql: str, database: str = GOLD_DATABASE) -> DataFrame:
    """Run a single query against ``database``. Any other statement raises without being executed."""
    return _plan_query(_create_restricted_session(spark, database), sql)


def run_statements(
    statements_df: DataFrame,
    render: Callable[[DataFrame], DataFrame],
    output_dir: str,
    database: str = GOLD_DATABASE,
    timeout: timedelta | None = None,
    *,
    cached_tables: Sequence[str] = ("gold",),
    max_concurrency: int = CONCURRENT_JOBS,
) -> StatementResults:
    """Run the ``sql_text`` queries, once per distinct plan, and write the results to a new ``output_dir``.

    ``render`` converts each result to a common schema. A statement that fails or is cancelled after ``timeout``
    records its error without affecting the others. Up to ``max_concurrency`` statements run concurrently and
    share one scan of ``cached_tables``. Only the SQL text is collected to the driver, in batches, sorted so that
    case and whitespace variants are adjacent. Result rows are never collected.
    """
    spark = statements_df.sparkSession
    if filesystem.exists(spark, output_dir):
        raise FileExistsError(
            f"Results need a folder of their own, but {output_dir} exists."
        )
    session = _create_restricted_session(spark, database)
    row_schema = (
        f"{render(spark.range(0)).schema.toNullable().toDDL()}, statement_id string"
    )

    def run_batch(sql_texts: Sequence[str]) -> None:
        staging_dir = scratch_folder(spark, "statement-rows")

        def execute(statement: _Statement) -> None:
            with statement.keeping_errors(), _job_timeout(session, timeout):
                render(statement.result).write.parquet(
                    f"{staging_dir}/statement_id={statement.id}"
                )

        planned = run_concurrently(
            spark, lambda sql: _Statement(session, sql), sql_texts, max_concurrency
        )
        canonical = list(_canonical_statements(planned))
        run_concurrently(
            spark,
            execute,
            (stmt for stmt in dict.fromkeys(canonical) if not stmt.error),
            max_concurrency,
        )
        outcomes = [
            (stmt.id, sql, FAILED if stmt.error else SUCCEEDED, stmt.error)
            for sql, stmt in zip(sql_texts, canonical)
        ]
        create_local_df(spark, outcomes, _OUTCOME_SCHEMA).coalesce(1).write.parquet(
            f"{output_dir}/outcomes", "append"
        )
        # Spark reads many small files in one task, so copying the rows also compacts the files.
        read_parquet_or_empty(spark, staging_dir, row_schema).write.parquet(
            f"{output_dir}/rows", "append"
        )

    normalized_sql = F.lower(F.regexp_replace("sql_text", r"[\s;]", ""))
    distinct_df = statements_df.select("sql_text").dropna().distinct()
    sorted_df = distinct_df.repartition(normalized_sql).sortWithinPartitions(
        normalized_sql, "sql_text"
    )
    with _cache_tables(session, cached_tables):
        for batch in batched(sorted_df.toLocalIterator(), _STATEMENTS_PER_BATCH):
            run_batch([row.sql_text for row in batch])

    rows_df = read_parquet_or_empty(spark, f"{output_dir}/rows", row_schema)
    outcomes_df = read_parquet_or_empty(
        spark, f"{output_dir}/outcomes", _OUTCOME_SCHEMA
    )
    counts_df = rows_df.groupBy("statement_id").agg(F.count("*").alias("row_count"))
    summary_df = outcomes_df.join(counts_df, "statement_id", "left").fillna(
        {"row_count": 0}
    )
    return StatementResults(
        write_parquet(summary_df, f"{output_dir}/statements"), rows_df
    )


class _Statement:
    """A SQL statement with its analyzed ``result``, or the ``error`` raised during planning or execution."""

    def __init__(self, session: SparkSession, sql: str):
        self.id = hashlib.sha256(sql.encode()).hexdigest()
        self.error: str | None = None
        with self.keeping_errors():
            self.result = _plan_query(session, sql)
            self.outline = self.result.semanticHash(), *self.result.columns

    @contextmanager
    def keeping_errors(self) -> Iterator[None]:
        try:
            yield
        except (DisallowedStatementError, *SPARK_ERRORS) as error:
            self.error = error_message(error)


def _canonical_statements(statements: Sequence[_Statement]) -> Iterator[_Statement]:
    """For each statement, yield the first one with an equivalent plan and the same column names."""
    seen = defaultdict(list)
    for statement in statements:
        candidates = [] if statement.error else seen[statement.outline]
        canonical = next(
            (
                other
                for other in candidates
                if other.result.sameSemantics(statement.result)
            ),
            statement,
        )
        if canonical is statement:
            candidates.append(statement)
        yield canonical


def as_cells(df: DataFrame) -> DataFrame:
    """Render each row as a single pipe-delimited string in the ``cells`` column."""
    column_names = [f"c{position}" for position in range(len(df.columns))]
    return df.toDF(*column_names).selectExpr(
        f"concat_ws('|', {', '.join(map(cell_sql, column_names))}) AS cells"
    )


def _create_restricted_session(spark: SparkSession, database: str) -> SparkSession:
    session = create_isolated_session(spark, _RESTRICTED_SETTINGS)
    session.catalog.setCurrentDatabase(database)
    # Unregistering a function blocks it however the query references it, even during analysis.
    registry = session._jsparkSession.sessionState().functionRegistry()
    for name in _JAVA_REFLECTION_FUNCTIONS:
        registry.dropFunction(
            getattr(session._jvm, "org.apache.spark.sql.catalyst.FunctionIdentifier")(
                name
            )
        )
    return session


@contextmanager
def _cache_tables(session: SparkSession, tables: Sequence[str]) -> Iterator[None]:
    uncached_tables = [
        name
        for name in tables
        if session.catalog.tableExists(name) and not session.catalog.isCached(name)
    ]
    cached_dfs = [session.table(name).persist() for name in uncached_tables]
    try:
        yield
    finally:
        for df in cached_dfs:
            df.unpersist()


@contextmanager
def _job_timeout(session: SparkSession, timeout: timedelta | None) -> Iterator[None]:
    """Cancel the Spark jobs started in the enclosed block if it runs longer than ``timeout``."""
    if timeout is None:
        yield
        return
    sc = session.sparkContext
    tag = uuid.uuid4().hex
    finished = Event()

    def cancel_on_timeout() -> None:
        finished.wait(timeout.total_seconds())
        # A query runs as a series of jobs, so keep cancelling in case an attempt falls between two of them.
        while not finished.is_set():
            sc.cancelJobsWithTag(tag)
            finished.wait(1)

    sc.addJobTag(tag)
    Thread(target=cancel_on_timeout, daemon=True).start()
    try:
        yield
    finally:
        finished.set()
        sc.removeJobTag(tag)


def _plan_query(session: SparkSession, sql: str) -> DataFrame:
    try:
        # spark.sql() runs commands eagerly, so validate first. The DESCRIBE QUERY grammar only accepts a single query.
        parsed_plan = (
            session._jsparkSession.sessionState()
            .sqlParser()
            .parsePlan(f"DESCRIBE QUERY {sql}")
        )
    except ParseException as error:
        raise DisallowedStatementError(
            f"Not a single query: {error_message(error).partition(' SQLSTATE')[0]}"
        ) from error
    if parsed_plan.nodeName() != "DescribeQueryCommand":
        raise DisallowedStatementError("Not a single query.")
    try:
        result_df = session.sql(sql)
    except AnalysisException as error:
        routine_name = (error.getMessageParameters() or {}).get("routineName", "")
        if (
            routine_name.rpartition(".")[2].strip("`").lower()
            in _JAVA_REFLECTION_FUNCTIONS
        ):
            raise DisallowedStatementError(_EXTERNAL_CODE_ERROR) from error
        raise
    if _has_script_transform(result_df):
        raise DisallowedStatementError(_EXTERNAL_CODE_ERROR)
    return result_df


def _has_script_transform(df: DataFrame) -> bool:
    """Return whether the analyzed plan contains a ``TRANSFORM``, including in views, CTEs and subqueries."""
    plans = [df._jdf.queryExecution().analyzed()]
    while plans:
        plan = plans.pop()
        if plan.nodeName() == "ScriptTransformation":
            return True
        for subplans in (plan.children(), plan.subqueries()):
            plans += map(subplans.apply, range(subplans.size()))
    return False
