"""Tests for the corpus operator CLI."""

import pytest

from tillwork.llm.__main__ import JOBS, main


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert {job.__name__ for job in JOBS} <= set(capsys.readouterr().out.split())


def test_job_writes_output(spark, small_corpus, store, monkeypatch):
    monkeypatch.setattr("tillwork.llm.__main__.build_session", lambda master: spark)
    main(["training_chats", "--data", small_corpus, "--out", store])
    assert spark.read.parquet(store).filter("text LIKE '### %'").count() == 20
