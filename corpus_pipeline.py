"""Filter, deduplicate, decontaminate and tokenize a corpus of raw documents.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUT_DIR

The data directory contains the `documents`, `labels` and `benchmark` tables. Each stage reads the
output of the previous one. All stages except the last preserve their input schema. Rows with a null
`doc_id` are dropped, and the rest are deduplicated by `doc_id`. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.bpe import decode, default_tokenizer, encode
from tillwork.llm.corpus import load
from tillwork.llm.decontamination import drop_contaminated
from tillwork.llm.near_duplicates import drop_near_duplicates
from tillwork.llm.quality import drop_low_quality, trusted_ids
from tillwork.llm.repeats import strip_repeats
from tillwork.llm.vocabulary import Vocabulary
from tillwork.session import build_session
from tillwork.sources.scratch import materialize, create_scratch_folder

# Low enough to catch any passage over 50 words, unless the average word is under three letters.
MIN_DUPLICATE_BYTES = 200


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are blank or far less fluent than those labelled as high quality."""
    return drop_low_quality(docs, trusted_ids(load(spark, sf_dir, "labels")))


def merge_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (80% Jaccard on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, percent=80)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all long duplicated passages, then drop any documents left blank."""
    return strip_repeats(docs, MIN_DUPLICATE_BYTES)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a verbatim or paraphrased benchmark item."""
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token `ids`, `text` decoded from the stored ids, and `n_tokens` for each `doc_id`."""
    vocabulary = Vocabulary.read(default_tokenizer())
    encoded_df = materialize(encode(docs, vocabulary), "token-ids")
    return decode(encoded_df, vocabulary).withColumn(
        "n_tokens", F.size("ids").cast("long")
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", merge_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", decontaminate),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents` and return the output of the final stage.

    Each stage is written as Parquet to a new subdirectory of `out_dir` (default: scratch space).
    """
    out_dir = out_dir or create_scratch_folder(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="folder of the input tables")
    parser.add_argument("out_dir", help="folder for the result of every stage")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, arguments.out_dir)
