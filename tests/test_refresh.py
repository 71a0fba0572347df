"""Tests for the lake refresh. Input files are synthetic, and some are intentionally corrupt."""

from datetime import date
from pathlib import Path

import pytest

from smeltery.errors import SPARK_ERRORS
from smeltery.operators.quality import snapshot_diff
from smeltery.operators.runs import run_status, stale_gold_runs
from smeltery.plans import silver
from smeltery.plans.refresh import NO_DATA_REPLY, Refresh, RefreshFailed, refresh_lake
from smeltery.plans.silver import Source, bronze_to_silver, load_report, load_silver
from smeltery.sources.catalog import table_sizes
from smeltery.sources.inventory import list_sources
from tests.comparing import to_multiset

TODAY = date(2025, 4, 1)
TOMORROW = date(2025, 4, 2)
_PHONES_CSV_HEADER = "Brand,Selling Price,Original Price\n"
_SOURCE_FILES = {
    "contacts/a": '{"id":1,"crm_id":10,"name":" Ada ","notes":null}\n{"id":1,"crm_id":10,"name":"Ada"}\n{}\n{"id":\n',
    "accounts/a": "customer_id,name\n10,Main\n",
    "phones/a": f"{_PHONES_CSV_HEADER}A,10,12\n A,10,12\nB,N/A,5\n",
}
_JOIN_MAP = {
    "contacts": {
        "join_with": "accounts",
        "left_key": "crm_id",
        "right_key": "customer_id",
    }
}


def test_first_run_loads_and_joins_all_formats_in_silver(spark, write_files, lake):
    sources = list_sources(
        spark,
        write_files(
            _SOURCE_FILES | {"broken/a": "PAR1", "hollow/a": "a,b\n,\n", "bare/a": "{}"}
        ),
    )
    loads = bronze_to_silver(spark, sources, lake, TODAY, _JOIN_MAP)
    assert to_multiset(load_report(spark, loads.values())) == to_multiset(
        [
            ("accounts", "written", 1, 1, "customer_id", ""),
            ("bare", "skipped", 1, 0, "", ""),
            ("broken", "skipped", 0, 0, "", ""),
            ("contacts", "written", 3, 1, "crm_id,id", "notes"),
            ("hollow", "skipped", 1, 0, "", "a,b"),
            ("phones", "written", 3, 2, "", ""),
            ("joined/contacts_accounts", "written", 1, 1, "", ""),
        ]
    )
    assert spark.read.parquet(lake.silver("joined/contacts_accounts")).collect() == [
        (10, 1, "Ada", "10", "Main", TODAY)
    ]
    assert spark.read.parquet(lake.rejects("contacts")).collect() == [("a", '{"id":')]
    assert Path(lake.silver("phones"), f"ingest_date={TODAY}").is_dir()


def test_all_null_join_key_preserves_rows(spark, write_files, lake):
    root = write_files(
        {"contacts/a": "id,crm_id\n1,\n", "accounts/a": _SOURCE_FILES["accounts/a"]}
    )
    loads = bronze_to_silver(spark, list_sources(spark, root), lake, TODAY, _JOIN_MAP)
    assert loads["joined/contacts_accounts"].stored.select("id", "name").collect() == [
        ("1", None)
    ]


def test_explicit_keys_override_inferred_keys(spark, write_files, lake):
    source = Source(
        write_files({"a": "chat_id,turn,unused\n1,1,\n1,2,\n1,2,\n"}),
        keys=["chat_id", "turn", "unused"],
    )
    assert to_multiset(
        load_silver(spark, "chats", source, lake, TODAY).stored
    ) == to_multiset([("1", "1", TODAY), ("1", "2", TODAY)])


@pytest.mark.parametrize("name", ["", "..", "a/b", "joined"])
def test_rejects_unsafe_or_reserved_source_names(spark, lake, name):
    with pytest.raises(ValueError, match="cannot be named"):
        bronze_to_silver(spark, {name: "anywhere"}, lake, TODAY)


def test_refresh_writes_nothing_when_bronze_is_empty(spark, write_files, lake):
    sources = list_sources(
        spark,
        write_files({"phones/header-only": _PHONES_CSV_HEADER, "other/empty": ""}),
    )
    assert refresh_lake(spark, sources, lake, TODAY, "phones") == Refresh(NO_DATA_REPLY)
    assert not Path(lake.root).exists()


def test_refresh_registers_and_logs_every_layer_and_is_rerunnable(
    spark, write_files, lake
):
    sources = list_sources(spark, write_files(_SOURCE_FILES))
    for ingest_date in (TODAY, TOMORROW):
        result = refresh_lake(spark, sources, lake, ingest_date, "phones", _JOIN_MAP)
        assert {
            row.table_name: row.row_count
            for row in table_sizes(spark, result.tables).collect()
        } == {
            **{"bronze_accounts": 1, "bronze_contacts": 3, "bronze_phones": 3},
            **{
                "accounts": 1,
                "contacts": 1,
                "phones": 2,
                "joined_contacts_accounts": 1,
            },
            **{"gold": 2, "brand_summary": 2},
        }
        assert spark.sql(
            f"SHOW PARTITIONS {lake.silver_database}.phones"
        ).collect() == [(f"ingest_date={ingest_date}",)]

    log = lake.log(spark).read()
    last_runs = run_status(log).filter(
        f"job_run_id IN {tuple(result.run_ids.values())} AND status = 'SUCCEEDED'"
    )
    assert dict(last_runs.select("job_name", "row_count").collect()) == {
        "to-silver/accounts": 1,
        "to-silver/contacts": 1,
        "to-silver/phones": 2,
        "to-silver/joined/contacts_accounts": 1,
        "to-gold": 2,
    }
    assert stale_gold_runs(log).isEmpty()


def test_failed_refresh_preserves_published_gold(spark, write_files, lake):
    def refresh(**options):
        refresh_lake(
            spark, {"phones": write_files({})}, lake, TODAY, "phones", **options
        )

    def get_published_brands():
        return [
            sorted(
                row.brand
                for row in spark.table(f"{lake.gold_database}.{name}").collect()
            )
            for name in ("gold", "brand_summary")
        ]

    write_files({"a": f"{_PHONES_CSV_HEADER}A,1,1\n"})
    refresh()
    write_files({"b": f"{_PHONES_CSV_HEADER}B,-1,1\n"})
    with pytest.raises(SPARK_ERRORS):
        refresh(
            check_gold=lambda gold: gold.filter(
                "assert_true(selling_price > 0) IS NULL"
            )
        )
    assert get_published_brands() == [["A"], ["A"]]
    refresh()
    assert get_published_brands() == [["A", "B"], ["A", "B"]]

    write_files({"a": "PAR1", "b": "PAR1"})
    with pytest.raises(RuntimeError, match="unreadable"):
        refresh()
    assert get_published_brands() == [["A", "B"], ["A", "B"]]
    runs = run_status(lake.log(spark).read()).orderBy("started_at").collect()
    assert [run.status for run in runs if run.job_name == "to-gold"] == [
        "SUCCEEDED",
        "FAILED",
        "SUCCEEDED",
    ]
    assert [run.status for run in runs if run.job_name == "to-silver/phones"] == [
        "SUCCEEDED"
    ] * 3 + ["FAILED"]


def test_unreadable_source_aborts_refresh_before_gold_and_preserves_tables(
    spark, write_files, lake
):
    sources = list_sources(spark, write_files(_SOURCE_FILES))
    tables = refresh_lake(spark, sources, lake, TODAY, "phones", _JOIN_MAP).tables[
        len(sources) :
    ]
    sizes = to_multiset(table_sizes(spark, tables))
    write_files({"accounts/a": "PAR1 cut off"})
    with pytest.raises(RefreshFailed, match="accounts"):
        refresh_lake(spark, sources, lake, TOMORROW, "phones", _JOIN_MAP)
    assert to_multiset(table_sizes(spark, tables)) == sizes
    runs = (
        run_status(lake.log(spark).read())
        .filter("job_name RLIKE 'gold|joined'")
        .select("job_name", "status")
    )
    join_job = "to-silver/joined/contacts_accounts"
    assert to_multiset(runs) == to_multiset(
        [("to-gold", "SUCCEEDED"), (join_job, "SUCCEEDED"), (join_job, "FAILED")]
    )


def test_cluster_failure_is_not_treated_as_unreadable_source(
    spark, write_files, lake, monkeypatch
):
    monkeypatch.setattr(
        silver,
        "take_census",
        lambda df: df.selectExpr("raise_error('executor lost')").first(),
    )
    with pytest.raises(SPARK_ERRORS, match="executor lost"):
        load_silver(spark, "phones", Source(write_files({"a": "id\n1\n"})), lake, TODAY)


def test_duplicate_nested_json_key_preserves_other_fields_in_silver(
    spark, write_files, lake
):
    root = write_files(
        {"a": '{"id":1}\n{"id":2,"subject":"kept?","device":{"m":1,"m":2}}\n'}
    )
    stored = load_silver(spark, "tickets", Source(root), lake, TODAY).stored
    assert to_multiset(stored.select("id", "subject", "device.m")) == to_multiset(
        [(1, None, None), (2, "kept?", 2)]
    )


def test_snapshot_diff_finds_added_changed_and_removed_keys(frame):
    schema = "id int, a string, b string"
    old = frame(
        schema, (None, "x", None), (1, None, None), (2, "x", "y"), (3, None, None)
    )
    new = frame(
        schema, (None, "X", ""), (1, None, None), (2, "x", None), (4, None, None)
    )
    assert to_multiset(
        snapshot_diff(old, new, ["id"], ["a", "b"]).drop("old", "new")
    ) == to_multiset(
        [
            (None, "changed", "a,b"),
            (2, "changed", "b"),
            (3, "removed", ""),
            (4, "added", ""),
        ]
    )
