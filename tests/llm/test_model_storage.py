"""Tests that the language model is stored compactly and its results do not depend on sharding."""

from itertools import count

import numpy as np

from tests.llm.support import generate_text
from tests.support import make_df
from tillwork.llm.kneser_ney import compute_perplexities, train
from tillwork.llm.parcels import pack_by_key, concat_by_kind, unpack_blocks
from tillwork.sources.scratch import workspace


def make_texts_df(spark, texts):
    return make_df(spark, list(enumerate(texts)), "doc_id BIGINT, text STRING")


def test_stored_model_is_smaller_than_training_data(spark, tmp_path):
    texts = [generate_text(seed, 1000, vocabulary=10**5) for seed in range(300)]
    counter = count()

    def materialize(df):
        df.write.parquet(path := str(tmp_path / str(next(counter))))
        return spark.read.parquet(path)

    train(make_texts_df(spark, texts), 3, materialize)
    assert sum(file.stat().st_size for file in tmp_path.glob("*/*")) < sum(
        map(len, texts)
    )


def test_perplexity_is_independent_of_sharding_and_broadcast_settings(
    spark, monkeypatch
):
    texts_df = make_texts_df(
        spark, [generate_text(seed, 100, vocabulary=200) for seed in range(40)]
    )

    def train_and_score(num_partitions, **options):
        with workspace(spark, "test") as materialize:
            model = train(
                texts_df.filter("doc_id < 30").repartition(num_partitions),
                3,
                materialize,
                3,
            )
            return sorted(
                compute_perplexities(texts_df, model, materialize, **options).collect()
            )

    baseline = train_and_score(1)
    monkeypatch.setattr("tillwork.llm.kneser_ney.SHARD_BYTES", 2000)
    monkeypatch.setattr("tillwork.llm.parcels._MIN_SHIFT_SHARDS", 2)
    assert train_and_score(3, busy_grams=20) == baseline
    assert [row.doc_id for row in baseline if row.held_out_perplexity] == list(
        range(30)
    )


def test_packing_round_trips_unsigned_integers_of_all_widths():
    values = np.append(
        np.arange(1 << 20, dtype=np.uint64), np.uint64([2**32, 2**63, 2**64 - 1])
    )
    blocks = pack_by_key("numbers", [values, np.arange(len(values))], values, shards=5)
    unpacked, indices = concat_by_kind(unpack_blocks(blocks))["numbers"]
    assert np.array_equal(unpacked[np.argsort(indices)], values)
