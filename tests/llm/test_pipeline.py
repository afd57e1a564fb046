"""End-to-end tests for the corpus pipeline."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.support import CONFLICTING_COLUMNS, apply_random_edits, generate_text
from tests.support import make_arrow_table
from tillwork.llm.bpe import default_tokenizer
from tillwork.llm.kneser_ney import train

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)


@pytest.fixture
def run(spark, tmp_path):
    """Provide a helper that runs the pipeline and returns each stage's rows keyed by `doc_id`."""

    def run_pipeline(**tables):
        schemas = {
            "documents": ", ".join(
                [DOCUMENTS_SCHEMA, *(f"{name} STRING" for name in CONFLICTING_COLUMNS)]
            ),
            "labels": "doc_id BIGINT, quality INT, toxic INT",
            "benchmark": "item_id BIGINT, text STRING",
        }
        for name, schema in schemas.items():
            pq.write_table(
                make_arrow_table(tables.get(name, []), schema),
                tmp_path / f"{name}.parquet",
            )
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
        results = [
            pq.read_table(tmp_path / "out" / name) for name, _ in corpus_pipeline.STAGES
        ]
        input_schema = pq.read_schema(tmp_path / "documents.parquet")
        for result in results[:-1]:
            assert (result.schema.names, result.schema.types) == (
                input_schema.names,
                input_schema.types,
            )
        rows_by_id = [
            {row["doc_id"]: row for row in result.to_pylist()} for result in results
        ]
        assert list(map(len, rows_by_id)) == list(map(len, results))
        return rows_by_id

    return run_pipeline


def test_each_stage_removes_only_expected_content(run):
    texts = {doc_id: generate_text(doc_id, 300) for doc_id in range(150)}
    passage = generate_text(900, 55)
    item = generate_text(901, 30)
    texts |= {200: " ".join(f"%{n}%" for n in range(99)), 201: None, 202: ""}
    texts |= {210: texts[0], 211: apply_random_edits(texts[1], 1, 2)}
    texts |= {
        220: f"{generate_text(902, 200)} <{passage}",
        221: f"{passage}> {generate_text(903, 200)}",
    }
    texts |= {
        230: f"{generate_text(904, 100)} {item} {generate_text(905, 100)}",
        240: generate_text(906, 100_000),
    }
    documents = [*texts.items(), (5, texts[5]), (None, texts[6])]
    labels = [(doc_id, 1, 0) for doc_id in range(140)] + [
        (200, None, None),
        (None, 1, 0),
    ]
    filtered, deduped, trimmed, decontaminated, encoded = run(
        documents=documents, labels=labels, benchmark=[(1, item), (2, None)]
    )

    assert texts.keys() - filtered.keys() == {200, 201, 202}
    assert filtered.keys() - deduped.keys() == {210, 211}
    assert {doc_id for doc_id in deduped if deduped[doc_id] != trimmed[doc_id]} == {
        220,
        221,
    }
    assert trimmed[221]["text"] == f"> {generate_text(903, 200)}"
    assert trimmed[221]["n_chars"] == len(trimmed[221]["text"])
    assert (
        trimmed.keys() - decontaminated.keys() == {230}
        and encoded.keys() == decontaminated.keys()
    )
    tokenizer = Tokenizer.from_file(default_tokenizer())
    for doc_id, row in encoded.items():
        assert row["text"] == decontaminated[doc_id]["text"]
        assert row["ids"] == tokenizer.encode(row["text"]).ids and row[
            "n_tokens"
        ] == len(row["ids"])


def test_quality_stage_trains_on_all_non_holdout_documents(
    spark, tmp_path, monkeypatch
):
    training_row_counts = []

    def train_spy(texts_df, *args):
        training_row_counts.append(texts_df.count())
        return train(texts_df, *args)

    monkeypatch.setattr("tillwork.llm.quality.train", train_spy)
    docs = spark.range(9000).selectExpr(
        "id AS doc_id", "'text ' || id AS text", "'xx' AS lang"
    )
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    corpus_pipeline.filter_quality(spark, docs, str(tmp_path))
    assert training_row_counts == [9000]


def test_empty_tables(run):
    assert run() == [{}] * 5
