"""End-to-end tests for the CLI."""

import shutil

import pytest

from tests.support import assert_matches_sql, assert_rows_equal
from tillwork.cli import main
from tillwork.jobs import JOBS
from tillwork.sources.stored import StoredTable
from tillwork.streaming.order_totals import OrderTotals, stream_order_totals


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("tillwork.cli.build_session", lambda master: spark)


def test_list_prints_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


def test_run_accepts_job_options(spark, small_shop, store):
    main(["run", "top_products", "--data", small_shop, "--k", "3", "--out", store])
    assert spark.read.parquet(store).count() == 3


def test_run_prints_rows_when_no_output_path_is_given(small_shop, capsys):
    main(
        ["run", "late_event_audit", "--data", small_shop, "--allowances", "5", "12345"]
    )
    assert "12345" in capsys.readouterr().out


def test_compact_prints_retired_folders(spark, store, capsys):
    table = StoredTable(spark, store, "id BIGINT")
    for _ in range(2):
        table.append(spark.range(1))
    main(["compact", store])
    assert capsys.readouterr().out.splitlines() == table.retired_folders() != []
    assert_rows_equal(table.read(), [(0,), (0,)])


def test_stream_processes_each_file_once(spark, small_shop, store, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    shutil.copy(f"{small_shop}/order_changes.parquet", inbox)
    path_args = ["--data", small_shop, "--inbox", str(inbox), "--store", store]
    for _ in range(2):
        main(["stream", "stream_order_totals", *path_args])
    result = OrderTotals(spark, store, small_shop).result()
    assert_matches_sql(result, stream_order_totals, small_shop)
