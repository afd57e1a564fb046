"""An interpolated modified Kneser-Ney language model, trained and applied using Spark shuffles.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling" (1998).

A full n-gram table is several times larger than its source texts, because nearly all n-grams have
a rare context. Only the counts for frequent contexts are therefore materialized. The rest are
recomputed on demand from the stored texts, one subset of the contexts per pass.

Scoring a word takes two joins. The first is keyed by context and covers the orders at which the
context is rare. The second is keyed by word and covers the lower orders. Log probabilities are
summed as fixed-point integer weights, so the sum is exact regardless of row order or shard count.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial, reduce
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import Batches, split_batches, run_starts, totals
from tillwork.llm.memory import releasing
from tillwork.llm.ngrams import (
    CHUNK_BYTES,
    FrequentContexts,
    find_frequent_contexts,
    factorize_keys,
    hash_columns,
    hash_padded_words,
    select_most_frequent,
    build_word_codes,
)
from tillwork.llm.parcels import (
    PACKED_BLOCK_SCHEMA,
    Columns,
    KeyedParts,
    Parts,
    partition_and_sort_by_kind,
    map_shards,
    pack_by_key,
    map_to_packed_blocks,
    concat_by_kind,
    pack_single_block,
    unpack_blocks,
    get_num_passes,
)
from tillwork.llm.smoothing import (
    FrequentContextTable,
    RareContextTable,
    SmoothingParams,
    count_frequent_ngrams,
    count_rare_ngrams,
    discounts_for,
    compute_count_stats,
)
from tillwork.session import with_default_settings
from tillwork.sources.scratch import Materializer, workspace

# Log weights are stored in millionths of a nat.
_FIXED_POINT_SCALE = 1e6
# An n-gram is a local repeat if it also ends at most this many words earlier. Longer cycles are
# considered repeated passages instead.
REPETITION_WINDOW_WORDS = 32
# Each shard holds the n-grams of about this many bytes of text.
SHARD_BYTES = 1 << 22
# Number of words scored at a time.
_BLOCK_ROWS = 1 << 16
# Metrics summed per document.
_SUM_COLUMNS = ("weight", "held_out_weight", "n_scored", "n_held_out", "echoes")
_PARQUET_COMPRESSION_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram language model.

    `texts` holds the training texts as packed blocks with each word's code (from `codes`), `doc_id`
    and fold. `counts` holds packed blocks of counts for the n-grams with a frequent context.
    `shards` is the number of shards needed for all n-grams.
    """

    order: int
    codes: Broadcast
    texts: DataFrame
    counts: DataFrame
    smoothing: SmoothingParams
    shards: int


@dataclass(frozen=True)
class _FrequentCounts:
    """Counts of the most frequent n-grams, broadcast as packed blocks and unpacked on first use."""

    parcels: list[pa.RecordBatch]
    smoothing: SmoothingParams

    @cached_property
    def table(self) -> FrequentContextTable:
        return FrequentContextTable(
            concat_by_kind(unpack_blocks(self.parcels)).get("counts"), self.smoothing
        )


@dataclass(frozen=True)
class _NgramPass:
    """The subset of n-grams processed in one pass, partitioned by the last word of the context."""

    order: int
    contexts: FrequentContexts
    number: int = 0
    of: int = 1

    def has(self, last_words: np.ndarray) -> np.ndarray:
        return last_words.astype(np.uint16) % self.of == self.number

    def grams(
        self, kind: str, words: np.ndarray, doc_ids: np.ndarray, *extra_cols: np.ndarray
    ) -> KeyedParts:
        """Emit this pass's n-grams from complete texts, keyed to colocate each rare context."""
        # Start-of-text markers are never predicted. They only provide context for the first word.
        positions = np.flatnonzero(self.has(words[:-1]) & (words[1:] > 0)) + 1
        context = [words.take(positions - lag) for lag in range(self.order - 1, 0, -1)]
        payload = [column.take(positions) for column in (words, doc_ids, *extra_cols)]
        yield kind, context + payload, self.contexts.shortest_rare(
            context, otherwise=payload[1]
        )


def train(
    texts: DataFrame, order: int, checkpoint: Materializer, folds: int = 0
) -> LanguageModel:
    """Train an n-gram model of the given `order` on a non-empty DataFrame of `doc_id` and `text`.

    Texts are tokenized on whitespace, preserving case and punctuation. Every n-gram of every text
    is counted, with no pruning. `checkpoint` materializes the model.

    If `folds` is set, texts are assigned to that many folds by hash. For each fold, a model of all
    the other folds is trained alongside the full model, in the same shuffles.
    """
    if order < 2:
        raise ValueError("Kneser-Ney smoothing needs an order of 2 or more")

    @releasing
    def encode_texts(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", CHUNK_BYTES):
            words, n_words = hash_padded_words(chunk["text"], order)
            doc_columns = (
                chunk[name].to_numpy().repeat(n_words + order)
                for name in ("doc_id", "fold")
            )
            yield pack_single_block(
                "texts", [codes_broadcast.value.of(words), *doc_columns]
            )

    spark, models = texts.sparkSession, folds + 1
    fold = F.pmod(F.xxhash64("text"), F.lit(folds)) + 1 if folds else F.lit(0)
    with with_default_settings(spark, _PARQUET_COMPRESSION_CONF):
        with workspace(spark, "texts") as checkpoint_texts:
            texts = checkpoint_texts(texts.select("doc_id", "text", fold.alias("fold")))
            shards = _estimate_num_shards(texts)
            codes, word_counts = build_word_codes(texts, shards // 4 + 1)
            codes_broadcast = spark.sparkContext.broadcast(codes)
            encoded = checkpoint(texts.mapInArrow(encode_texts, PACKED_BLOCK_SCHEMA))
        contexts = find_frequent_contexts(encoded, codes, word_counts, order)
        with workspace(spark, "n-gram-counts") as checkpoint_partials:
            word_shards = shards // 2 + 1
            ngrams = map_to_packed_blocks(
                encoded,
                partial(_emit_training_ngrams, _NgramPass(order, contexts), []),
                shards,
            )
            count_shard = partial(_count_rare_shard, contexts, models, word_shards)
            partial_counts = checkpoint_partials(
                map_shards(ngrams, shards, count_shard)
            )
            count_shard = partial(_count_frequent_shard, contexts, models)
            counts = checkpoint(
                map_shards(
                    partial_counts.where("kind = 'parts'"), word_shards, count_shard
                )
            )
            histograms = partial_counts.where("kind = 'spectra'").toArrow().to_batches()
    smoothing = _estimate_smoothing(
        contexts,
        _aggregate_context_stats(counts, len(contexts), models),
        histograms,
        order,
    )
    return LanguageModel(order, codes_broadcast, encoded, counts, smoothing, shards)


def compute_perplexities(
    texts: DataFrame,
    model: LanguageModel,
    checkpoint: Materializer,
    busy_grams: int = 1 << 19,
    num_passes: int = 6,
) -> DataFrame:
    """Compute `n_words` and `perplexity` per `doc_id`. The end-of-text marker is also scored.

    The model has no context beyond its order, so a looping text scores as well as its first cycle.
    `echo_share`, the fraction of words that end a locally repeated n-gram, detects this case.

    `held_out_perplexity` scores the training text with the same `doc_id` under the model that
    excludes its fold. It is null if there is no such text, or if all other folds are empty.

    Up to `busy_grams` of the most frequent n-grams are broadcast and skip the second join, where
    they would skew the word shards. The joins run in up to `num_passes` passes. Each pass releases
    its shuffle files, so more passes reduce peak disk usage. `checkpoint` materializes the scores.
    """
    spark = texts.sparkSession
    smoothing = model.smoothing
    # Query texts are streamed, so each shard can handle more of them.
    total_shards = max(model.shards, _estimate_num_shards(texts) // 2)
    num_passes = get_num_passes(total_shards, num_passes)
    shards = -(-total_shards // num_passes)
    word_shards = shards // 2 + 1
    text_shards = shards // 4 + 1
    frequent = spark.sparkContext.broadcast(
        _FrequentCounts(select_most_frequent(model.counts, busy_grams), smoothing)
    )
    held_out = [
        fold for fold, stats in enumerate(smoothing.tallies) if fold and stats.any()
    ]

    def score_pass(pass_index: int) -> DataFrame:
        ngram_pass = _NgramPass(model.order, smoothing.contexts, pass_index, num_passes)
        training_ngrams = map_to_packed_blocks(
            model.texts, partial(_emit_training_ngrams, ngram_pass, held_out), shards
        )
        queries = map_to_packed_blocks(
            texts.select("doc_id", "text"),
            partial(_emit_query_ngrams, ngram_pass, model.codes),
            shards,
        )
        score_shard = partial(_score_rare_contexts, frequent)
        queries = map_to_packed_blocks(
            partition_and_sort_by_kind(training_ngrams.union(queries), shards),
            score_shard,
            word_shards,
        )
        counts = map_to_packed_blocks(
            model.counts, partial(_emit_stored_counts, ngram_pass), word_shards
        )
        score_shard = partial(_score_frequent_contexts, smoothing)
        partial_sums = map_to_packed_blocks(
            partition_and_sort_by_kind(counts.union(queries), word_shards),
            score_shard,
            text_shards,
        )
        schema = ", ".join(f"{name} LONG" for name in ("doc_id", *_SUM_COLUMNS))
        return map_shards(partial_sums, text_shards, _emit_document_totals, schema)

    def perplexity(weight_col: str, count_col: str) -> Column:
        return F.exp(-F.try_divide(weight_col, count_col) / _FIXED_POINT_SCALE)

    with workspace(spark, "n-gram-sums") as checkpoint_sums:
        pass_totals = reduce(
            DataFrame.union, (checkpoint_sums(score_pass(i)) for i in range(num_passes))
        )
        doc_totals = pass_totals.groupBy("doc_id").agg(
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS)
        )
        n_words = F.col("n_scored") - 1
        scores = doc_totals.where("n_scored > 0").select(
            "doc_id",
            n_words.alias("n_words"),
            perplexity("weight", "n_scored").alias("perplexity"),
            F.try_divide("echoes", n_words).alias("echo_share"),
            perplexity("held_out_weight", "n_held_out").alias("held_out_perplexity"),
        )
        return checkpoint(scores)


def _estimate_num_shards(texts: DataFrame) -> int:
    return (
        texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // SHARD_BYTES + 1


def _emit_training_ngrams(
    shift: _NgramPass, held_out: list[int], batches: Batches
) -> KeyedParts:
    """Emit training n-grams and, on the first pass, per-document counts for the `held_out` folds."""
    for _, (words, doc_ids, fold) in unpack_blocks(batches):
        yield from shift.grams("learned", words, doc_ids, fold)
        if held_out and not shift.number:
            yield from _emit_partial_sums(
                doc_ids, "n_held_out", (words > 0) & np.isin(fold, held_out)
            )


def _count_rare_shard(
    contexts: FrequentContexts, models: int, shards: int, learned: Columns
) -> Batches:
    """Emit count histograms for n-grams with a rare context, and partial counts for the rest."""
    *words, _, fold = learned
    counts_by_order, (*ngram, occurrences) = count_rare_ngrams(
        words, fold, contexts, models
    )
    for words, counts in counts_by_order:
        histograms = np.array(
            [np.bincount(np.minimum(count, 5), minlength=6) for count in counts]
        )
        yield from pack_by_key(
            "spectra",
            [np.full(models, len(words) - 1), np.arange(models), *histograms.T],
        )
    group_ids, unique_rows = factorize_keys(hash_columns(ngram))
    partial_counts = [
        *(column[unique_rows] for column in ngram),
        np.bincount(group_ids, occurrences),
        np.bincount(group_ids),
    ]
    yield from pack_by_key(
        "parts",
        [column.astype(np.uint64) for column in partial_counts],
        partial_counts[1],
        shards,
    )


def _count_frequent_shard(
    contexts: FrequentContexts, models: int, parts: Columns
) -> Batches:
    counts = count_frequent_ngrams(
        [column.view(np.int64) for column in parts], contexts, models
    )
    return pack_by_key("counts", [column.view(np.uint64) for column in counts])


def _aggregate_context_stats(
    counts: DataFrame, n_contexts: int, models: int
) -> np.ndarray:
    """Sum `compute_count_stats` for the frequent contexts across all shards, per model."""

    @releasing
    def emit_partial_stats(batches: Batches) -> Batches:
        for _, columns in unpack_blocks(batches):
            _, context, _, *per_model = (column.view(np.int64) for column in columns)
            flat_stats = np.ravel(
                [compute_count_stats(context, n_contexts, count) for count in per_model]
            )
            yield pa.record_batch(
                {"cell": np.flatnonzero(flat_stats), "n": flat_stats[flat_stats > 0]}
            )

    sums = (
        counts.mapInArrow(emit_partial_stats, "cell LONG, n LONG")
        .groupBy("cell")
        .sum("n")
        .toArrow()
    )
    context_stats = np.zeros((models, 6, n_contexts), np.int64)
    context_stats.put(*(column.to_numpy() for column in sums.columns))
    return context_stats


def _estimate_smoothing(
    contexts: FrequentContexts,
    context_stats: np.ndarray,
    rare_histograms: Batches,
    order: int,
) -> SmoothingParams:
    """Estimate each order's discounts from the count histograms of rare and frequent contexts."""
    histograms = np.zeros((order, *context_stats.shape[:2]), np.int64)
    context_lengths, model_ids, *rare_bins = concat_by_kind(
        unpack_blocks(rare_histograms)
    )["spectra"]
    np.add.at(histograms, (context_lengths, model_ids), np.stack(rare_bins, axis=1))
    np.add.at(histograms, contexts.lengths, context_stats.transpose(2, 0, 1))
    return SmoothingParams(
        contexts,
        np.apply_along_axis(discounts_for, 2, histograms[..., 1:5]),
        context_stats,
    )


def _emit_query_ngrams(
    shift: _NgramPass, codes: Broadcast, batches: Batches
) -> KeyedParts:
    """Emit the n-grams to score and, on the first pass, the model-independent document metrics."""
    for chunk in split_batches(batches, "text", CHUNK_BYTES):
        words, n_words = hash_padded_words(chunk["text"], shift.order)
        doc_ids = chunk["doc_id"].to_numpy().astype(np.int64)
        text_lengths = n_words + shift.order
        yield from shift.grams(
            "questions", codes.value.of(words), doc_ids.repeat(text_lengths)
        )
        if not shift.number:
            keys = hash_columns([np.roll(words, lag) for lag in range(shift.order)])
            yield from _emit_partial_sums(
                doc_ids, "echoes", _count_local_repeats(keys, text_lengths)
            )
            yield from _emit_partial_sums(doc_ids, "n_scored", n_words + 1)


def _emit_stored_counts(shift: _NgramPass, batches: Batches) -> KeyedParts:
    """Emit the stored counts that this pass may need, keyed by word."""
    is_needed = shift.has(shift.contexts.last_words) | (shift.contexts.lengths == 0)
    for kind, columns in unpack_blocks(batches):
        rows = np.flatnonzero(is_needed[columns[1]])
        yield kind, [column.take(rows) for column in columns], columns[2].take(rows)


def _score_rare_contexts(frequent: Broadcast, batches: Batches) -> KeyedParts:
    """Build lookup tables from a shard's training n-grams and stream any number of queries through.

    Each training n-gram is also scored as a query, under the model that excludes its fold.
    """
    smoothing = frequent.value.smoothing
    frequent_table = frequent.value.table
    rare_tables = []
    contexts = smoothing.contexts
    models = len(smoothing.tallies)

    def score_block(
        words: Columns, doc_ids: np.ndarray, model_ids: np.ndarray, metric: str
    ) -> KeyedParts:
        context_ids = contexts.longest(words[:-1])
        weight, rare_mass = _combine_rare_contexts(
            rare_tables, words, contexts.lengths.take(context_ids), model_ids
        )
        ngram_indices = frequent_table.grams.get_indexer(
            hash_columns([context_ids, words[-1]])
        )
        matched = np.flatnonzero(ngram_indices >= 0)
        unmatched = np.flatnonzero(ngram_indices < 0)
        weight[matched] += _to_log_weight(
            rare_mass[matched]
            + frequent_table.p[model_ids[matched], ngram_indices[matched]]
        )
        yield from _emit_partial_sums(doc_ids, metric, weight)
        pending = [
            column[unmatched]
            for column in (
                context_ids.view(np.uint64),
                words[-1],
                doc_ids,
                model_ids,
                rare_mass,
            )
        ]
        yield metric, pending, pending[1]

    for kind, parts in groupby(unpack_blocks(batches), itemgetter(0)):
        if kind == "learned":
            training_ngrams = concat_by_kind(parts)
            *words, _, fold = training_ngrams[kind]
            counts_by_order = count_rare_ngrams(words, fold, contexts, models)[0]
            while counts_by_order:
                rare_tables.append(RareContextTable(*counts_by_order.pop(0), smoothing))
            for *words, doc_ids, fold in _iter_blocks(
                training_ngrams.items() if models > 1 else []
            ):
                yield from score_block(words, doc_ids, fold, "held_out_weight")
        elif kind == "questions":
            for *words, doc_ids in _iter_blocks(parts):
                yield from score_block(
                    words, doc_ids, np.zeros(len(doc_ids), np.int64), "weight"
                )
        else:
            yield from _merge_partial_sums(parts)


def _combine_rare_contexts(
    tables: list[RareContextTable],
    words: Columns,
    frequent_lengths: np.ndarray,
    model_ids: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's log backoff weight and scaled probability mass over all its rare contexts."""
    weight = np.zeros(len(model_ids), np.int64)
    rare_mass = np.zeros(len(model_ids))
    for table in tables:
        rows = np.flatnonzero(frequent_lengths < table.length)
        keys = hash_columns(words[-table.length - 1 : -1])
        context_indices = table.contexts.get_indexer(keys[rows])
        matched = np.flatnonzero(context_indices >= 0)
        rows = rows[matched]
        ngram_indices = table.grams.get_indexer(
            hash_columns([keys[rows], words[-1][rows]])
        )
        row_models = model_ids[rows]
        backoff = table.backoffs[row_models, context_indices[matched]]
        weight[rows] += _to_log_weight(backoff)
        rare_mass[rows] = (
            rare_mass[rows] / backoff + table.shares[row_models, ngram_indices]
        )
    return weight, rare_mass


def _score_frequent_contexts(
    smoothing: SmoothingParams, batches: Batches
) -> KeyedParts:
    """Build a lookup table from a word shard's counts and stream the remaining queries through it."""
    table = FrequentContextTable(None, smoothing)
    for kind, parts in groupby(unpack_blocks(batches), itemgetter(0)):
        if kind == "counts":
            table = FrequentContextTable(concat_by_kind(parts)[kind], smoothing)
        elif kind == "sums":
            yield from _merge_partial_sums(parts)
        else:
            for context_ids, word, doc_ids, model_ids, rare_mass in _iter_blocks(parts):
                probability = table.probability(
                    context_ids.view(np.int64), word, model_ids.astype(np.int64)
                )
                yield from _emit_partial_sums(
                    doc_ids, kind, _to_log_weight(rare_mass + probability)
                )


def _iter_blocks(parts: Parts) -> Iterator[Columns]:
    for _, columns in parts:
        for start in range(0, len(columns[0]), _BLOCK_ROWS):
            yield [column[start : start + _BLOCK_ROWS] for column in columns]


def _emit_partial_sums(
    doc_ids: np.ndarray, metric: str, values: np.ndarray
) -> KeyedParts:
    """Emit a partial sum of `metric`, one of `_SUM_COLUMNS`, for each run of equal `doc_ids`."""
    starts = run_starts(doc_ids)
    doc_ids = doc_ids[starts].astype(np.int64)
    sums = np.add.reduceat(values, starts, dtype=np.int64)
    yield "sums", [
        doc_ids,
        np.full(len(doc_ids), _SUM_COLUMNS.index(metric)),
        sums,
    ], doc_ids


def _merge_partial_sums(parts: Parts) -> KeyedParts:
    for _, columns in parts:
        doc_ids, *sums = _sum_by_document(*columns)
        for metric, values in zip(_SUM_COLUMNS, sums):
            yield from _emit_partial_sums(
                doc_ids[values != 0], metric, values[values != 0]
            )


def _sum_by_document(
    doc_ids: np.ndarray, metric_indices: np.ndarray, values: np.ndarray
) -> Columns:
    group_ids, doc_ids = pd.factorize(doc_ids)
    sums = np.zeros((len(_SUM_COLUMNS), len(doc_ids)), np.int64)
    np.add.at(
        sums.ravel(),
        metric_indices.astype(np.int64) * len(doc_ids) + group_ids,
        values.astype(np.int64),
    )
    return [doc_ids, *sums]


def _emit_document_totals(sums: Columns) -> Batches:
    yield pa.record_batch(_sum_by_document(*sums), ["doc_id", *_SUM_COLUMNS])


def _to_log_weight(factor: np.ndarray) -> np.ndarray:
    return np.rint(np.log(factor) * _FIXED_POINT_SCALE).astype(np.int64)


def _count_local_repeats(keys: np.ndarray, text_lengths: np.ndarray) -> np.ndarray:
    """Count the keys in each text that repeat one of its previous `REPETITION_WINDOW_WORDS` keys."""
    salted_keys = keys ^ np.repeat(
        np.arange(len(text_lengths), dtype=np.uint64), text_lengths
    )
    is_repeat = np.zeros(len(salted_keys), bool)
    for lag in range(1, REPETITION_WINDOW_WORDS + 1):
        is_repeat[lag:] |= salted_keys[lag:] == salted_keys[:-lag]
    return totals(is_repeat, text_lengths)
