"""Byte-pair encode a corpus using a lookup table of its distinct words, and decode it."""

import os

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.arrays import Batches, to_list_array, split_batches, totals
from tillwork.llm.corpus import (
    get_hot_key_threshold,
    process_in_passes,
    load,
    select_texts,
)
from tillwork.llm.memory import releasing
from tillwork.llm.merges import Merges
from tillwork.llm.splitter import PreTokenizer, WordRanks
from tillwork.llm.vocabulary import Vocabulary
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import Materializer, materialize, workspace

# Approximate sample size for finding frequent words. It only affects each word's join strategy.
SAMPLED_DOCS = 20_000
# Longer words are never broadcast, which bounds the size of the frequent-word table.
MAX_FREQUENT_WORD_BYTES = 32
_TEXT_BYTES_PER_BATCH = 1 << 20
_IDS_PER_BATCH = 1 << 18


def default_tokenizer() -> str:
    """Return the path to the 50,000-token byte-level vocabulary in `TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, and report digests of the token ids and decoded text."""
    vocabulary = Vocabulary.read(default_tokenizer())
    decoded = decode(encode(load(spark, data_dir, "documents"), vocabulary), vocabulary)
    ids_csv = F.btrim(F.to_json("ids"), F.lit("[]"))
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids_csv, 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_frequent_words: int = 1 << 18,
    n_passes: int = 2,
) -> DataFrame:
    """Return each document's `doc_id` and token `ids`, matching the `tokenizers` library.

    Each distinct word is encoded once, and its ids are joined back to its occurrences. Frequent
    words account for most occurrences and would dominate a shuffle, so up to `max_frequent_words`
    of them are broadcast. The rest are joined on `word`, with the documents split across
    `n_passes` passes (see `process_in_passes`).

    Null or empty text produces no tokens. Document ids are handled as described in `corpus`.
    Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    pre_tokenizer = vocabulary.splitter()
    with workspace(spark, "bpe") as checkpoint:
        frequent_words = checkpoint(
            word_table(
                _find_frequent_words(
                    texts, pre_tokenizer, max_frequent_words, checkpoint
                ),
                vocabulary,
            )
        )
        ranked = frequent_words.toArrow().sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        frequent_bc = spark.sparkContext.broadcast(
            (ranked["word"].combine_chunks(), ranked["ids"].combine_chunks())
        )

        rare_words = checkpoint(_extract_rare_words(texts, pre_tokenizer, frequent_bc))
        rare_word_table = checkpoint(
            word_table(rare_words.select("word").distinct(), vocabulary)
        )
        ordered_ids = F.sort_array(F.collect_list(F.struct("place", "ids")))[
            "ids"
        ].alias("rare_ids")

        def lookup_rare_ids(occurrences: DataFrame) -> DataFrame:
            joined = lookup(occurrences, rare_word_table, "word", how="inner")
            return materialize(joined.groupBy("doc_id").agg(ordered_ids), "rare-words")

        rare_ids = process_in_passes(rare_words, n_passes, lookup_rare_ids)
    return _assemble_token_ids(
        _encode_word_ranks(texts, pre_tokenizer, frequent_bc).join(
            rare_ids, "doc_id", "left"
        ),
        frequent_bc,
    )


def word_table(words: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add an `ids` column with the token ids of each `word`."""
    merges_bc = words.sparkSession.sparkContext.broadcast(vars(vocabulary.merges))

    @releasing
    def encode_words(batches: Batches) -> Batches:
        merges = Merges(**merges_bc.value)
        for chunk in split_batches(batches, "word", _IDS_PER_BATCH):
            yield chunk.append_column("ids", merges.encode(chunk["word"]))

    schema = words.withColumn("ids", F.lit(None).cast("array<int>")).schema
    return words.mapInArrow(encode_words, schema)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's `doc_id`, `ids` and decoded `text`, including special tokens.

    Null and unknown ids are skipped, a null array is treated as empty, and invalid UTF-8 is
    replaced with U+FFFD. Rows are decoded independently, regardless of `doc_id`.

    The vocabulary is broadcast and indexed by token id to avoid a shuffle.
    """
    unknown_id = max(vocabulary.pieces) + 1
    pieces = pa.array(
        [vocabulary.pieces.get(i, b"") for i in range(unknown_id + 1)], pa.binary()
    )
    pieces_bc = encoded.sparkSession.sparkContext.broadcast(pieces)

    @releasing
    def decode_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "ids", _IDS_PER_BATCH):
            token_ids = (
                chunk["ids"].flatten().fill_null(unknown_id).to_numpy().view(np.uint32)
            )
            token_bytes = pieces_bc.value.take(np.minimum(token_ids, unknown_id))
            tokens_per_row = to_list_array(
                token_bytes, chunk["ids"].value_lengths().to_numpy()
            )
            texts = pc.binary_join(tokens_per_row, b"").to_pylist()
            yield chunk.append_column(
                "text", [text.decode(errors="replace") for text in texts]
            )

    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array()).alias("ids")
    return encoded.select(F.col("doc_id").cast("long"), ids).mapInArrow(
        decode_batches, "doc_id LONG, ids ARRAY<INT>, text STRING"
    )


def _find_frequent_words(
    texts: DataFrame,
    pre_tokenizer: PreTokenizer,
    max_words: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Return up to `max_words` frequent short words from a sample, with their sample `count`."""

    @releasing
    def count_words(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            counts = pre_tokenizer.split(chunk["text"]).flatten().value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])

    sample = texts.sample(min(SAMPLED_DOCS / max(texts.count(), 1), 1.0), seed=0)
    partial_counts = sample.mapInArrow(count_words, "word STRING, count LONG")
    word_counts = checkpoint(
        partial_counts.groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
    )
    short_words = word_counts.filter(F.octet_length("word") <= MAX_FREQUENT_WORD_BYTES)
    return short_words.filter(
        F.col("count") >= get_hot_key_threshold(short_words, "count", max_words)
    )


def _extract_rare_words(
    texts: DataFrame, pre_tokenizer: PreTokenizer, frequent_bc: Broadcast
) -> DataFrame:
    """Return the `doc_id` and position (`place`) of every `word` not in the frequent-word table."""

    @releasing
    def extract_words(batches: Batches) -> Batches:
        word_ranks = WordRanks(frequent_bc.value[0])
        for chunk in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words_per_doc = pre_tokenizer.split(chunk["text"])
            words = words_per_doc.flatten()
            bounds = words_per_doc.offsets.to_numpy()
            rare_idx = np.flatnonzero(word_ranks.of(words) == 0)
            doc_idx = np.searchsorted(bounds, rare_idx, side="right") - 1
            columns = [
                chunk["doc_id"].take(doc_idx),
                rare_idx - bounds[doc_idx],
                words.take(rare_idx),
            ]
            yield pa.record_batch(columns, ["doc_id", "place", "word"])

    rare_words = texts.mapInArrow(extract_words, "doc_id LONG, place LONG, word STRING")
    return rare_words.withColumn("place", F.col("place").cast("int"))


def _encode_word_ranks(
    texts: DataFrame, pre_tokenizer: PreTokenizer, frequent_bc: Broadcast
) -> DataFrame:
    """Encode each document as word ranks (`outline`): 1-based for frequent words, 0 for rare ones.

    The ranks are split into byte planes and compressed to less than half the size of the text,
    then shuffled in its place.
    """

    @releasing
    def encode_ranks(batches: Batches) -> Batches:
        word_ranks = WordRanks(frequent_bc.value[0])
        compress = zstandard.ZstdCompressor(level=1).compress
        for chunk in split_batches(batches, "text", _TEXT_BYTES_PER_BATCH):
            words_per_doc = pre_tokenizer.split(chunk["text"])
            ranks = (
                word_ranks.of(words_per_doc.flatten())
                .astype("<u4")
                .view(np.uint8)
                .reshape(-1, 4)
            )
            ranks_per_doc = np.split(ranks, words_per_doc.offsets.to_numpy()[1:-1])
            compressed = [
                compress(doc_ranks.T.tobytes()) for doc_ranks in ranks_per_doc
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "outline": compressed})

    return texts.mapInArrow(encode_ranks, "doc_id LONG, outline BINARY")


def _assemble_token_ids(encoded_ranks: DataFrame, frequent_bc: Broadcast) -> DataFrame:
    """Expand word ranks to token ids, using the frequent-word table or, for rank 0, `rare_ids`."""

    @releasing
    def assemble(batches: Batches) -> Batches:
        frequent_ids = frequent_bc.value[1]
        decompress = zstandard.ZstdDecompressor().decompress
        for chunk in split_batches(batches, "outline", _IDS_PER_BATCH):
            planes = [
                np.frombuffer(decompress(compressed), np.uint8).reshape(4, -1)
                for compressed in chunk["outline"].to_pylist()
            ]
            ranks = (
                np.ascontiguousarray(np.concatenate(planes, axis=1).T)
                .view("<i4")
                .ravel()
            )
            indices = (
                np.where(ranks > 0, ranks, len(frequent_ids) + np.cumsum(ranks == 0))
                - 1
            )
            rare_ids = chunk["rare_ids"].flatten().cast(frequent_ids.type)
            ids_per_word = pa.concat_arrays([frequent_ids, rare_ids]).take(indices)
            sizes = totals(
                ids_per_word.value_lengths().to_numpy(),
                [doc.shape[1] for doc in planes],
            )
            ids = to_list_array(ids_per_word.flatten(), sizes)
            yield pa.record_batch({"doc_id": chunk["doc_id"], "ids": ids})

    return encoded_ranks.mapInArrow(assemble, "doc_id LONG, ids ARRAY<INT>")
