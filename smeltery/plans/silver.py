"""Bronze-to-silver job: clean each source, then write the configured joins."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from smeltery.errors import SPARK_ERRORS, is_bad_file_error, error_message
from smeltery.functions.sql_text import literal
from smeltery.operators.cleaning import clean, take_census
from smeltery.operators.dedupe import infer_key
from smeltery.operators.joins import JoinRule, left_join, parse_join_map
from smeltery.operators.runs import SILVER_TABLE
from smeltery.plans.lake import Lake
from smeltery.sources.layouts import Layout
from smeltery.sources.lines import CORRUPT_RECORD, OBJECT_KEY
from smeltery.sources.scans import Scan, scan_auto
from smeltery.sources.sinks import write_joined, write_snapshot
from smeltery.workspace import (
    materialized_briefly,
    run_concurrently,
    create_local_df,
    write_parquet,
    union_all,
)

logger = logging.getLogger(__name__)

_LOAD_REPORT = """
    table_name string, status string, rows_in bigint, rows_out bigint, key_columns string, dropped_columns string"""


@dataclass(frozen=True)
class Source:
    """A bronze source directory, with optional overrides for settings that are otherwise inferred."""

    path: str
    # Deduplication key columns. Inferred from ID-like column names by default.
    keys: Sequence[str] | None = None
    # Columns to sort by first when choosing which duplicate to keep. The rest follow in table order.
    prefer: Sequence[str] = ()
    # File format and schema. Setting this avoids an inference pass over the files.
    layout: Layout | None = None
    # Whether to map CSV fields by position, even in files with a different header.
    by_position: bool = False

    def scan(self, spark: SparkSession, memory: str | None = None) -> Scan:
        """Read the source. If no layout is set, infer it, inspecting only files not yet recorded in ``memory``."""
        return scan_auto(
            spark, self.path, self.layout, memory=memory, by_position=self.by_position
        )


@dataclass(frozen=True)
class LoadResult:
    """The result of loading a table. ``stored`` is None if it was skipped; ``error`` is set if it was unreadable."""

    table_name: str
    rows_in: int = 0
    stored: DataFrame | None = None
    key_columns: Sequence[str] = ()
    dropped_columns: Sequence[StructField] = ()
    error: str | None = None

    def rows(self, spark: SparkSession) -> DataFrame:
        """Return the stored rows, or an empty DataFrame with no columns if the table was skipped."""
        return spark.range(0).select() if self.stored is None else self.stored


def as_sources(sources: Mapping[str, Source | str]) -> dict[str, Source]:
    """Convert plain paths to ``Source`` objects and validate that each name is usable as a silver directory."""
    for name in sources:
        if name in ("", "joined") or name.startswith(".") or "/" in name:
            raise ValueError(f"A source cannot be named {name!r}.")
    return {
        name: source if isinstance(source, Source) else Source(str(source))
        for name, source in sources.items()
    }


def bronze_to_silver(
    spark: SparkSession,
    sources: Mapping[str, Source | str],
    lake: Lake,
    ingest_date: date,
    join_map: str | Mapping | None = None,
    *,
    keep_history: bool = False,
    run_id: str | None = None,
) -> dict[str, LoadResult]:
    """Load the sources into silver tables concurrently, then write the joins defined in ``join_map``.

    Empty and unreadable sources are skipped and reported. If ``run_id`` is set, each load is recorded in
    the lake's run log. The job is idempotent.
    """
    sources = as_sources(sources)
    rules = parse_join_map(join_map, sources)

    def run_with_logging(name: str, load_fn: Callable[[], LoadResult]) -> LoadResult:
        if run_id is None:
            return load_fn()
        with lake.log(spark).run(f"to-silver/{name}", run_id, SILVER_TABLE) as run:
            load = load_fn()
            if load.error is None:
                run.row_count = load.rows(spark).count()
            run.error = load.error
        return load

    def load_source(name: str) -> LoadResult:
        return run_with_logging(
            name,
            lambda: load_silver(
                spark, name, sources[name], lake, ingest_date, keep_history
            ),
        )

    def load_join(rule: JoinRule) -> LoadResult:
        run_join = partial(_load_join, rule, loads, lake, ingest_date)
        sides = loads[rule.left], loads[rule.right]
        # A join skipped because of an empty input neither succeeded nor failed, so omit it from the run log.
        should_log = any(side.error for side in sides) or all(
            side.stored is not None for side in sides
        )
        return (
            run_with_logging(f"joined/{rule.name}", run_join)
            if should_log
            else run_join()
        )

    loads = {
        load.table_name: load for load in run_concurrently(spark, load_source, sources)
    }
    return loads | {
        load.table_name: load for load in run_concurrently(spark, load_join, rules)
    }


def load_silver(
    spark: SparkSession,
    name: str,
    source: Source,
    lake: Lake,
    ingest_date: date,
    keep_history: bool = False,
) -> LoadResult:
    """Clean a source and write its silver table. Malformed JSON lines are written to the lake's rejects table."""
    scan = source.scan(spark)
    if scan.rows is None:
        return LoadResult(name, error=scan.error)
    if scan.layout.file_format != "json":
        return _load_rows(scan.rows, name, source, lake, ingest_date, keep_history)
    # Materialize so the files are parsed only once for both the rejects table and the cleaning steps.
    with materialized_briefly(scan.rows) as parsed_df:
        is_malformed = F.col(CORRUPT_RECORD).isNotNull()
        write_parquet(
            parsed_df.filter(is_malformed).select(OBJECT_KEY, CORRUPT_RECORD),
            lake.rejects(name),
            "overwrite",
        )
        valid_df = parsed_df.filter(~is_malformed).drop(CORRUPT_RECORD)
        return _load_rows(valid_df, name, source, lake, ingest_date, keep_history)


def _load_rows(
    df: DataFrame,
    name: str,
    source: Source,
    lake: Lake,
    ingest_date: date,
    keep_history: bool,
) -> LoadResult:
    df = df.drop(OBJECT_KEY)
    try:
        profile = take_census(df)
    except SPARK_ERRORS as error:
        if not is_bad_file_error(error):
            raise
        logger.warning(
            "Skipping the unreadable source %s: %s", name, error_message(error)
        )
        return LoadResult(name, error=error_message(error))

    dropped_fields = [df.schema[column] for column in profile.null_columns]
    output_columns = [
        column for column in df.columns if column not in profile.null_columns
    ]
    if not output_columns:
        logger.warning("Skipping the source %s: it holds no values", name)
        return LoadResult(name, profile.rows, dropped_columns=dropped_fields)

    keys = infer_key(output_columns) if source.keys is None else source.keys
    logger.info(
        "Cleaning %s with the key %s, dropping the columns %s",
        name,
        keys,
        profile.null_columns,
    )
    unused_columns = (column for column in profile.null_columns if column not in keys)
    cleaned_df = clean(
        df.drop(*unused_columns), keys, prefer=source.prefer, columns=output_columns
    )
    stored_df = write_snapshot(cleaned_df, lake.silver(name), ingest_date, keep_history)
    return LoadResult(name, profile.rows, stored_df, keys, dropped_fields)


def load_report(spark: SparkSession, loads: Iterable[LoadResult]) -> DataFrame:
    """Return one summary row per load, with ``rows_out`` counted from the stored table."""

    def summarize_load(load: LoadResult) -> DataFrame:
        keys = ",".join(load.key_columns)
        dropped_columns = ",".join(field.name for field in load.dropped_columns)
        if load.stored is None:
            return create_local_df(
                spark,
                [(load.table_name, "skipped", load.rows_in, 0, keys, dropped_columns)],
                _LOAD_REPORT,
            )
        return load.stored.selectExpr(
            literal(load.table_name),
            "'written'",
            f"{load.rows_in}L",
            "count(*)",
            literal(keys),
            literal(dropped_columns),
        )

    return union_all(spark, map(summarize_load, loads), _LOAD_REPORT)


def _load_join(
    rule: JoinRule, loads: Mapping[str, LoadResult], lake: Lake, ingest_date: date
) -> LoadResult:
    left, right = loads[rule.left], loads[rule.right]
    name = f"joined/{rule.name}"
    rows_in = 0 if left.stored is None else left.stored.count()
    if left.stored is None or right.stored is None:
        logger.warning("Skipping %s: one of its tables was skipped", name)
        read_errors = [
            f"{side.table_name} is unreadable" for side in (left, right) if side.error
        ]
        return LoadResult(name, rows_in, error="; ".join(read_errors) or None)
    joined_df = left_join(
        _ensure_join_key(left, rule.left_key),
        _ensure_join_key(right, rule.right_key),
        rule.left_key,
        rule.right_key,
        rule.right,
    )
    return LoadResult(
        name,
        rows_in,
        write_joined(joined_df, lake.silver_root, rule.left, rule.right, ingest_date),
    )


def _ensure_join_key(load: LoadResult, key: str) -> DataFrame:
    """Restore a join key that was dropped as all-null. The join map is still valid; the key just matches no rows."""
    dropped_keys = (
        field for field in load.dropped_columns if field.name.lower() == key.lower()
    )
    return load.stored.select(
        "*",
        *(F.lit(None).cast(field.dataType).alias(field.name) for field in dropped_keys),
    )
