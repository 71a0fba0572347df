"""End-to-end CLI tests, from raw file ingestion to question answering, using a stub model and synthetic questions."""

import json

import pytest

from smeltery import cli
from smeltery.tables import SCHEMAS
from tests.awkward import EDGE_CASE_ROWS, query_output, write_table


def _make_counting_model():
    output = query_output("SELECT count(*) AS phones FROM gold")
    return lambda prompt, **settings: output


counting_model = _make_counting_model()


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_command(*args):
        cli.main(list(map(str, args)))
        return capsys.readouterr().out

    return run_command


def test_end_to_end_from_ingestion_to_answer(spark, run, write_files, tmp_path):
    lake = tmp_path / "lake"
    landing_dir = write_files({"a.csv": "Brand,Price\nACME,10\nACME ,10\nZEN,7\n"})
    run(
        "ingest",
        landing_dir,
        lake,
        "--name=phones",
        "--schema=brand string, selling_price string",
        "--file-format=csv",
    )
    assert "phones/" in run("inventory", lake / "bronze")
    assert "bronze_phones" in run("crawl", lake / "bronze")
    assert set(
        json.loads(run("refresh", lake / "bronze", lake, "--gold-source=phones"))[
            "run_ids"
        ]
    ) == {"silver", "gold"}
    assert "SUCCEEDED" in run("runs", lake)

    # A new process without a metastore starts with an empty catalog.
    spark.sql("DROP TABLE gold_db.gold")
    run(
        "--output",
        tmp_path / "export",
        "sql",
        lake,
        "SELECT sum(selling_price) AS revenue FROM gold",
    )
    assert [file.read_text() for file in (tmp_path / "export").glob("*.csv")] == [
        "revenue\n17.00\n"
    ]

    with pytest.raises(SystemExit, match="Not a single query"):
        run("sql", lake, "DROP TABLE gold")

    requests_path = tmp_path / "requests.parquet"
    schema = "request_id bigint, action string, user_message string"
    write_table(requests_path, schema, [(1, "query", "How many phones?")])
    assert "answered" in run(
        "ask",
        lake,
        requests_path,
        tmp_path / "answers",
        f"--model={__name__}:counting_model",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/answers/results/rows").first().row_json
        == '{"phones":"2"}'
    )

    write_table(requests_path, schema, [(1, "query", "?"), (2, "etl", None)])
    ask_args = (
        "ask",
        lake,
        requests_path,
        tmp_path / "again",
        f"--model={__name__}:counting_model",
        "--with-rows",
    )
    refresh_args = (
        f"--refresh-from={lake}/bronze",
        "--gold-source=phones",
        "--ingest-date=2025-01-01",
        "--keep-history",
    )
    run(
        "--output",
        tmp_path / "replies",
        "--format=parquet",
        *ask_args,
        *refresh_args,
        "--remember",
    )
    assert (lake / "silver" / "reusable_outputs").exists()
    question, etl = sorted(spark.read.parquet(f"{tmp_path}/replies").collect())
    assert (question.row_json, question.gold_run_id) == ('{"phones":"2"}', None)
    assert etl.reply == "The lake is up to date." and etl.gold_run_id in run(
        "runs", lake
    )
    assert len(list((lake / "silver" / "phones").glob("ingest_date=*"))) == 2

    assert '{"phones":"2"}' in run("response", tmp_path / "again", 1)
    assert "ETL triggered" in run(
        "serve-etl", lake / "bronze", lake, requests_path, "--gold-source=phones"
    )
    assert "No Bronze data" in run(
        "serve-etl", tmp_path / "nothing", lake, requests_path, "--gold-source=phones"
    )


def test_runs_streaming_job_by_name(run, tmp_path):
    write_table(
        tmp_path / "landing" / "run_log" / "a",
        SCHEMAS["run_log"],
        EDGE_CASE_ROWS["run_log"],
    )
    assert "s4" in run(
        "stream", "overdue-runs", tmp_path / "landing", tmp_path / "lake"
    )


def test_lists_and_runs_reports(run, small_tables, capsys):
    with pytest.raises(SystemExit):
        run("report", "--help")
    assert "The five best-rated products." in capsys.readouterr().out
    assert "place" in run("report", "top_by_rating", small_tables)
