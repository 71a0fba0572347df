"""Tests for source scans. Input files are synthetic, and some are intentionally corrupt."""

import gzip
import json
from datetime import date
from decimal import Decimal

import pytest

from smeltery.sources.inventory import file_inventory, has_data, list_sources
from smeltery.sources.layouts import UnreadableSource, detect_layout, text_layout
from smeltery.sources.scans import (
    folder_report,
    scan_auto,
    scan_csv,
    scan_json,
    scan_parquet,
    source_report,
)
from tests.awkward import write_table
from tests.comparing import assert_same_rows, to_multiset


def test_inventory_lists_only_data_files(spark, write_files):
    ignored_files = {
        "a/_receipt": "x",
        "a/.partial": "x",
        "_tmp/x": "x",
        "a/_try=1/x": "x",
        "b/empty": "",
    }
    root = write_files(ignored_files)
    assert not has_data(spark, root) and file_inventory(spark, root).isEmpty()
    assert (
        not has_data(spark, f"{root}/missing")
        and file_inventory(spark, f"{root}/missing").isEmpty()
    )

    write_files({"a/k=v/one two+100%é.csv": "é\n"})
    assert to_multiset(file_inventory(spark, root).drop("modified_at")) == to_multiset(
        [("a/k=v/one two+100%é.csv", "a", 3)]
    )
    assert list(list_sources(spark, root)) == ["a", "b"]


def test_root_path_allows_special_characters(spark, write_files):
    root = write_files({"_my lake [é]/a/x": "1\n"}) + "/_my lake [é]"
    assert file_inventory(spark, root).first().object_key == "a/x"


def test_parquet_scan_is_recursive_and_merges_schemas(spark, tmp_path):
    write_table(tmp_path / "day=1" / "pm" / "a", "id int", [(1,)])
    write_table(tmp_path / "b.parquet", "id int, note string", [(2, "new")])
    df = scan_parquet(spark, str(tmp_path))
    assert to_multiset(df) == to_multiset(
        [("day=1/pm/a", 1, None), ("b.parquet", 2, "new")]
    )
    assert to_multiset(folder_report(df)) == to_multiset(
        [("day=1/pm", 1, 2), ("", 1, 2)]
    )


def test_json_scan_with_explicit_schema(spark, write_files):
    lines = [
        '{"id":1,"price":1.005}\r',
        '{"id":"x","price":" 2.5"}',
        '{"price":"1,2"}',
        " \t",
        '{"id":4',
        '{"id":5} x',
        '[{"id":6}]',
    ]
    df = scan_json(
        spark, write_files({"a": "\n".join(lines)}), "id bigint, price decimal(18,2)"
    ).drop("_object_key")
    records = [
        (1, Decimal("1.01"), None),
        (None, Decimal("2.50"), None),
        (None, None, None),
    ]
    assert to_multiset(df) == to_multiset(
        records + [(None, None, line) for line in lines[4:]]
    )


def test_json_schema_is_inferred_from_all_files(spark, write_files):
    root = write_files(
        {
            "a": '{"whole":1,"wide":1,"mixed":1,"never":null,"o":{"a":1},"list":[],"a.b":true,"bare":{}}\n{"cut":1',
            "b": '{"whole":null,"wide":1.0,"mixed":"x","o":{"OBJECT<":2.5},"list":[1]}\n{"twice":1,"twice":2}',
            "c": "no objects here",
        }
    )
    assert {
        field.name: field.dataType.simpleString()
        for field in detect_layout(spark, root).schema
    } == {
        "a.b": "boolean",
        "bare": "struct<_empty:string>",
        "list": "array<bigint>",
        "mixed": "string",
        "never": "string",
        "o": "struct<OBJECT<:double,a:bigint>",
        "twice": "bigint",
        "whole": "bigint",
        "wide": "double",
    }


def test_ids_exceeding_bigint_range_preserve_precision(spark, write_files):
    root = write_files(
        {
            "a": '{"id":18446744073709551615,"n":2.0}\n{"id":1,"n":1}',
            "b": '{"id":2,"n":3}',
        }
    )
    assert_same_rows(
        scan_json(spark, root).select("id", "n"),
        [(Decimal(2**64 - 1), 2.0), (Decimal(1), 1.0), (Decimal(2), 3.0)],
    )


def test_json_scan_supports_arbitrary_field_names(spark, write_files):
    names = ["select", "null", "1st", "é", "a`b", "value", "record", "it's"]
    df = scan_json(spark, write_files({"a": json.dumps(dict.fromkeys(names, 1))}))
    assert df.first().asDict() == {
        "_object_key": "a",
        **dict.fromkeys(names, 1),
        "_corrupt_record": None,
    }


def test_json_scan_preserves_fields_differing_only_in_case(spark, write_files):
    df = scan_json(spark, write_files({"a": '{"Name":"x","name":"y"}'}))
    assert df.select("Name", "name_1").collect() == [("x", "y")]


def test_csv_scan_reads_strings_and_adds_partition_columns(spark, write_files):
    root = write_files(
        {
            "day=2025-03-01/area=a%2Fb/x.dat": 'net.amount,paid by\r\n007," a, ""b"""\r\n\r\n""\r\n1,2,3\r\n',
            "day=2025-03-02/y": "net.amount,paid by\n\\,#\n",
            "day=2025-03-02/header-only": "net.amount,paid by\n",
        }
    )
    df = scan_csv(spark, root).drop("_object_key")
    partition_1 = (date(2025, 3, 1), "a/b")
    partition_2 = (date(2025, 3, 2), None)
    assert df.columns == ["net.amount", "paid by", "day", "area"]
    assert to_multiset(df) == to_multiset(
        [
            ("007", ' a, "b"', *partition_1),
            (None, None, *partition_1),
            ("1", "2", *partition_1),
            ("\\", "#", *partition_2),
        ]
    )


def test_only_line_feed_terminates_csv_record(spark, write_files):
    root = write_files({"a": 'id,memo\n1,a\rb\n2,"c\rd"\r\n3\r\n\0,\uffff\n'})
    df = scan_csv(spark, root, "id int, memo string").drop("_object_key")
    assert to_multiset(df) == to_multiset(
        [(1, "a\rb"), (2, "c\rd"), (3, None), (None, "\uffff")]
    )


@pytest.mark.parametrize(
    ("headers", "names"),
    [
        (["a,b", "a,b", "0,1,2"], ["a", "b"]),
        (["a,b", "a,b", "a,b,c"], ["a", "b", "c"]),
        (["a,,A"], ["a", "_c1", "A_2"]),
    ],
)
def test_csv_column_names_are_based_on_most_common_header(
    spark, write_files, headers, names
):
    root = write_files(
        {str(index): f"{header}\nx\n" for index, header in enumerate(headers)}
    )
    assert detect_layout(spark, root).schema.names == names


def test_file_format_is_detected_from_content(spark, write_files, tmp_path):
    root = write_files(
        {
            "json/a.csv": "prose\n",
            "json/b.csv": "{}\n\n",
            "csv/a.json": "a\n[1]\n",
            "broken/a": "PAR1 cut off",
        }
    )
    write_table(tmp_path / "files" / "parquet" / "a.txt", "id int", [(1,)])
    (tmp_path / "files" / "json" / "c.gz").write_bytes(gzip.compress(b'{"a":1}\n'))
    report = source_report(
        spark, list_sources(spark, root) | {"missing": f"{root}/missing"}
    )
    assert to_multiset(report) == to_multiset(
        [
            ("json", "json", 3),
            ("csv", "csv", 1),
            ("parquet", "parquet", 1),
            ("broken", "skipped", 0),
            ("missing", "skipped", 0),
        ]
    )
    assert scan_auto(spark, f"{root}/broken").error


def test_mixed_parquet_and_text_source_is_unreadable_regardless_of_file_order(
    spark, write_files, tmp_path
):
    root = write_files({"notes.txt": "a\n1\n"})
    write_table(tmp_path / "files" / "rows", "id int", [(1,)])
    assert scan_auto(spark, root).error
    with pytest.raises(UnreadableSource):
        text_layout(spark, root)


def test_plain_text_with_compression_extension_is_readable(
    spark, write_files, tmp_path
):
    root = write_files(
        {"csv/a": "id\n1\n", "csv/b c.gz": "x,id\n0,2\n", "json/a.bz2": '{"id":3}\n'}
    )
    (tmp_path / "files" / "json" / "b.gz").write_bytes(gzip.compress(b'{"id":4}\n'))
    assert to_multiset(
        scan_auto(spark, f"{root}/csv").rows.select("id")
    ) == to_multiset([("1",), ("2",)])
    assert to_multiset(
        scan_csv(spark, f"{root}/csv", "id int").select("id")
    ) == to_multiset([(1,), (0,)])
    assert to_multiset(
        scan_auto(spark, f"{root}/json").rows.select("id")
    ) == to_multiset([(3,), (4,)])


def test_compressed_file_among_misnamed_files_is_not_read_as_text(
    spark, write_files, tmp_path
):
    root = write_files({"a.gz": "id\n" + "1\n" * 100})
    (tmp_path / "files" / "b.gz").write_bytes(gzip.compress(b"id\n2\n"))
    assert scan_auto(spark, root).error
