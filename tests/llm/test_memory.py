"""Tests for memory retention and input batch sizes in the operators' Python workers."""

import mmap
from pathlib import Path

import numpy as np
import pyarrow as pa

from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows_equal, make_df
from tillwork.llm.decontamination import find_leaks
from tillwork.llm.memory import releasing


def get_rss_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 2**20


def test_task_releases_freed_memory_to_os():
    def allocate_buffers(batches):
        arrow_arrays = [pa.repeat(value, 1 << 17) for value in range(100)]
        numpy_arrays = [np.ones(1 << 12) for _ in range(3200)]
        yield pa.record_batch(
            {"held": [len(arrow_arrays)], "pinned": numpy_arrays[-1][:1]}
        )

    list(releasing(iter)([pa.record_batch({"warm": [1]})]))
    baseline_rss_mb = get_rss_mb()
    results = list(releasing(allocate_buffers)([]))
    assert results[0].to_pylist() == [{"held": 100, "pinned": 1.0}]
    assert get_rss_mb() - baseline_rss_mb < 50


def test_leak_detection_reads_corpus_only_in_small_batches(spark, monkeypatch, capsys):
    docs = make_documents_df(spark, [generate_text(1, 30), generate_text(2, 30)])
    to_arrow = type(docs).toArrow

    def to_arrow_with_explain(df):
        df.explain()
        return to_arrow(df)

    monkeypatch.setattr(type(docs), "toArrow", to_arrow_with_explain)
    leaks_df = find_leaks(
        docs, make_df(spark, [(1, generate_text(1, 30))], "item_id BIGINT, text STRING")
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "contaminated"), [(0, True), (1, False)]
    )
    plans = capsys.readouterr().out
    assert "Physical Plan" in plans and "MapInArrow" not in plans
