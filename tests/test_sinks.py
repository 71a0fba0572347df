import csv
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from smeltery import filesystem
from smeltery.errors import SPARK_ERRORS
from smeltery.operators.dedupe import dedupe_by_key
from smeltery.sources.run_log import audited_write
from smeltery.sources.sinks import (
    export_result,
    read_snapshots,
    write_joined,
    write_snapshot,
)
from smeltery.sources.versioned import MergedTable, VersionedTable, open_table
from tests.awkward import march_datetime
from tests.comparing import to_multiset

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
# Synthetic values that a naive CSV writer or reader would corrupt.
_EDGE_CASE_TEXTS = [
    'a,"b"',
    '"',
    '""',
    " padded\t",
    "one\ntwo",
    "one\r\ntwo",
    "cr\r",
    "\\",
    '\\"',
    "#",
    "\0",
    "é\U0001f4f1",
    "x" * 50_000,
]


def _inject_failure(df):
    return df.filter("raise_error('made to fail: ' || id) IS NULL")


@pytest.mark.parametrize(
    ("keep_history", "expected"),
    [(False, [(3, TUESDAY)]), (True, [(1, MONDAY), (3, TUESDAY)])],
)
def test_snapshot_overwrites_table_or_only_its_date_partition(
    spark, frame, tmp_path, keep_history, expected
):
    for value, ingest_date in ((1, MONDAY), (2, TUESDAY), (3, TUESDAY)):
        stored = write_snapshot(
            frame("id int", (value,)), str(tmp_path), ingest_date, keep_history
        )
        assert stored.collect() == [(value, ingest_date)]
    assert to_multiset(read_snapshots(spark, str(tmp_path))) == to_multiset(expected)


def test_empty_snapshot_clears_its_date_partition(frame, tmp_path):
    write_snapshot(frame("id int", (1,)), str(tmp_path), MONDAY, keep_history=True)
    assert write_snapshot(
        frame("id int"), str(tmp_path), MONDAY, keep_history=True
    ).isEmpty()


def test_joined_table_is_not_partitioned(frame, tmp_path):
    stored = write_joined(
        frame("ingest_date date, id int", (MONDAY, 1)), str(tmp_path), "a", "b", TUESDAY
    )
    assert stored.collect() == [(1, TUESDAY)]
    assert list((tmp_path / "joined" / "a_b").glob("*.parquet"))


def test_csv_export_round_trips_in_spark_and_python(frame, new_folder):
    rows = list(enumerate(_EDGE_CASE_TEXTS))
    exported = export_result(
        frame("id int, text string", *rows, (-1, ""), (-2, None)), new_folder
    )
    assert to_multiset(exported) == to_multiset([*rows, (-1, None), (-2, None)])
    records = []
    for path in Path(new_folder).glob("*.csv"):
        with path.open(encoding="utf-8", newline="") as file:
            records += [
                (int(record["id"]), record["text"]) for record in csv.DictReader(file)
            ]
    assert to_multiset(records) == to_multiset([*rows, (-1, ""), (-2, "")])


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_export_preserves_decimal_and_timestamp_precision(
    frame, new_folder, file_format
):
    row = (Decimal("9999999999999999.99"), march_datetime(9, 2, 30, 123456))
    assert export_result(
        frame("a decimal(18,2), b timestamp_ntz", row), new_folder, file_format
    ).collect() == [row]


def test_export_does_not_overwrite_existing_directory(spark, write_files):
    root = write_files({"keep.txt": "mine"})
    with pytest.raises(SPARK_ERRORS):
        export_result(spark.range(1), root)
    assert Path(root, "keep.txt").exists()


def test_audited_write_logs_runs_and_propagates_failures(spark, lake):
    log = lake.log(spark)
    assert log.read().isEmpty()
    audited_write(spark.range(3), lake.bronze("a"), log, "load", "r1", "a")
    with pytest.raises(SPARK_ERRORS):
        audited_write(
            _inject_failure(spark.range(3)), lake.bronze("b"), log, "load", "r2"
        )
    records = log.read().orderBy("logged_at").collect()
    assert [(r.job_run_id, r.table_name, r.status, r.row_count) for r in records] == [
        ("r1", "a", "STARTED", None),
        ("r1", "a", "SUCCEEDED", 3),
        ("r2", "NA", "STARTED", None),
        ("r2", "NA", "FAILED", None),
    ]
    assert "made to fail" in records[-1].error


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    assert not table.exists()
    first_version = table.replace(spark.range(2))
    with pytest.raises(SPARK_ERRORS):
        table.replace(_inject_failure(spark.range(5)))
    assert VersionedTable(spark, str(tmp_path)).read().count() == 2
    assert table.replace(spark.range(3)).count() == 3
    assert first_version.count() == 2
    assert [Path(version_dir).name for version_dir in table.superseded()] == [
        "v00000001",
        "v00000002",
    ]


@pytest.mark.parametrize(
    "write",
    [
        lambda df, root: write_snapshot(df, f"{root}/joined/a_b", MONDAY),
        lambda df, root: write_snapshot(
            df, f"{root}/joined/a_b", MONDAY, keep_history=True
        ),
        lambda df, root: write_joined(df, root, "a", "b", MONDAY),
    ],
)
def test_failed_write_preserves_existing_table(spark, new_folder, write):
    write(spark.range(2), new_folder)
    with pytest.raises(SPARK_ERRORS):
        write(_inject_failure(spark.range(5)), new_folder)
    assert to_multiset(spark.read.parquet(f"{new_folder}/joined/a_b")) == to_multiset(
        [(0, MONDAY), (1, MONDAY)]
    )


def test_merge_rewrites_only_affected_buckets_and_stays_readable_as_parquet(
    spark, frame, tmp_path
):
    batches = [
        [],
        [(key, 5) for key in [*range(50), None]],
        [(1, 4)],
        [(None, 4)],
        [(1, 6)],
        [],
    ]
    seen_files, rewritten_counts = set(), []
    for batch_number, batch in enumerate(batches, 1):
        # The first non-empty write fixes the bucket count; later values are ignored.
        table = MergedTable(
            spark, str(tmp_path), ["id"], dedupe_by_key, buckets=2 + batch_number
        )
        table.merge(frame("id int, price int", *batch))
        cumulative_df = frame(
            "id int, price int",
            *(row for rows in batches[:batch_number] for row in rows),
        )
        parquet_df = spark.read.parquet(str(tmp_path), recursiveFileLookup=True)
        assert (
            to_multiset(table.read())
            == to_multiset(parquet_df)
            == to_multiset(dedupe_by_key(cumulative_df))
        )
        rewritten_counts.append(
            len(
                {
                    file.parent
                    for file in set(tmp_path.glob("bucket*/*.parquet")) - seen_files
                }
            )
        )
        seen_files.update(tmp_path.glob("bucket*/*.parquet"))
    assert rewritten_counts == [0, 4, 1, 1, 1, 0]


def test_interrupted_swap_is_completed_on_next_read(spark, tmp_path, monkeypatch):
    def archive_then_fail(spark, source, target, archive):
        filesystem.move(spark, target, f"{archive}/stopped")
        raise OSError("made to fail")

    table = MergedTable(spark, str(tmp_path), ["id"], dedupe_by_key)
    table.merge(spark.range(30))
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(filesystem, "swap_in", archive_then_fail)
        table.merge(spark.range(20, 60))
    assert to_multiset(open_table(spark, str(tmp_path)).read()) == to_multiset(
        spark.range(60)
    )
