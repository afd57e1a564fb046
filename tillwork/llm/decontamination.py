"""Detect documents that contain a benchmark item, either verbatim or paraphrased."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.arrays import Batches, split_batches, distinct, offsets
from tillwork.llm.corpus import load, select_texts, exclude_documents
from tillwork.llm.latent import (
    CHUNK_WORDS,
    iter_passages,
    compute_term_vectors,
    decode_term_ids,
)
from tillwork.llm.memory import releasing
from tillwork.llm.words import extract_normalized_words
from tillwork.sources.scratch import Materializer, materialize, workspace
from tillwork.sources.tables import empty_dataframe

# Items longer than this many words are also searched for as overlapping excerpts of this length.
EXCERPT_WORDS = 64

_LEAKS_SCHEMA = (
    "doc_id LONG, item_id LONG, lcs_share DOUBLE, answer_share DOUBLE, cosine DOUBLE"
)
_ITEM_PASSAGES_PER_BATCH = 1024


@dataclass(frozen=True)
class LeakThresholds:
    """Thresholds for classifying a document span as a leak of a benchmark item.

    A span is a candidate if one of its passages has a latent cosine similarity of at least `cosine`
    with an item passage. Its longest common subsequence (LCS) with the item must then have at least
    `words` words. The span is a copy if the LCS covers at least the fraction `copy` of the item.
    It is a paraphrase if the LCS covers at least the fraction `rewording` and the span also
    contains at least the fraction `answer` of the answer's words, weighted by IDF.
    """

    cosine: float = 0.5
    words: int = 6
    copy: float = 0.8
    rewording: float = 0.4
    answer: float = 0.65

    def convicts(
        self, match_counts: np.ndarray, item_length: int, answer_share: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the spans that are leaks, given how many item words each one matches."""
        lcs_share = match_counts / item_length
        is_paraphrase = (lcs_share >= self.rewording) & (answer_share >= self.answer)
        return (match_counts >= self.words) & ((lcs_share >= self.copy) | is_paraphrase)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document in `data_dir` contains a benchmark item."""
    return find_leaks(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove the documents that `find_leaks` flags as contaminated."""
    return exclude_documents(
        docs, find_leaks(docs, benchmark, **options).filter("contaminated")
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    answer: str | None = None,
    thresholds: LeakThresholds = LeakThresholds(),
    rank: int = 240,
    block_bytes: int = 1 << 17,
) -> DataFrame:
    """Return each document's `contaminated` flag, leaked item count `n_items` and strongest leak.

    The strongest leak is reported as `item_id`, `lcs_share`, `answer_share` and `cosine` (see
    `LeakThresholds`), with ties broken by lowest id. `benchmark` must have `item_id` and `text`
    columns, and `answer` optionally names its answer column. Items without an answer fall back to
    their own text. A long item also counts as leaked if any of its excerpts matches, in which case
    the shares are relative to that excerpt.

    Passages are matched by cosine similarity in a `rank`-dimensional latent space that weights the
    corpus and the benchmark equally. Candidates are then verified at the word level, ignoring case
    and punctuation. The benchmark is broadcast in blocks of about `block_bytes`, and each block is
    compared with all documents in its own latent space.

    Null and empty texts never match, on either side. Duplicate items count once, and items with a
    null id are ignored. Document ids are handled as described in `corpus`. An empty corpus returns
    no rows, and an empty benchmark marks every document as uncontaminated.
    """
    spark = docs.sparkSession
    texts = select_texts(docs)
    answers = (
        F.coalesce(F.col(answer).cast("string"), F.lit("")) if answer else F.lit("")
    )
    items = benchmark.select(
        F.col("item_id").cast("long"), "text", answers.alias("answer")
    )
    items = items.filter(
        F.col("item_id").isNotNull() & F.col("text").rlike(r"[\pL\pN]")
    ).distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat("text", "answer")))).first()[0] or 0
    )
    n_blocks = -(-total_bytes // block_bytes)
    block_index = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    block_leaks = (
        _find_leaks_for_items(
            texts, items.filter(block_index == i).toArrow(), thresholds, rank
        )
        for i in range(n_blocks)
    )
    leaks = reduce(DataFrame.union, block_leaks, empty_dataframe(spark, _LEAKS_SCHEMA))
    sort_key = F.struct("lcs_share", "answer_share", F.bitwise_not("item_id"), "cosine")
    per_doc = leaks.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max_by(F.struct(*leaks.columns[1:]), sort_key).alias("strongest"),
    )
    return (
        texts.select("doc_id")
        .join(per_doc, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_items").isNotNull().alias("contaminated"),
            F.coalesce("n_items", F.lit(0)).alias("n_items"),
            "strongest.*",
        )
    )


def longest_common_subsequence(left: list[int], right: list[int]) -> int:
    """Return the LCS length, using the bit-parallel algorithm of Crochemore et al. (2001)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(left):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(left)) - 1
    for word in filter(position_masks.__contains__, right):
        matches = unmatched & position_masks[word]
        unmatched = (unmatched + matches | unmatched - matches) & full_mask
    return len(left) - unmatched.bit_count()


def _find_leaks_for_items(
    texts: DataFrame, items: pa.Table, thresholds: LeakThresholds, rank: int
) -> DataFrame:
    """Find all leaks of `items`. Only their words can affect a match, so they form the vocabulary."""
    spark = texts.sparkSession
    items = items.sort_by([(name, "ascending") for name in items.column_names])
    questions, answers = (
        items["text"].combine_chunks(),
        items["answer"].combine_chunks(),
    )
    vocabulary = extract_normalized_words(
        pa.concat_arrays([questions, answers])
    ).vocabulary
    questions, answers = _encode_term_ids(questions, vocabulary), _encode_term_ids(
        answers, vocabulary
    )
    n_item_words = sum(map(len, questions))
    if not n_item_words:
        return empty_dataframe(spark, _LEAKS_SCHEMA)

    @releasing
    def encode_texts(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", 1 << 20):
            packed = [
                term_ids.tobytes()
                for term_ids in _encode_term_ids(chunk["text"], vocabulary)
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "terms": packed})

    with workspace(spark, "leaks") as checkpoint:
        corpus = checkpoint(texts.mapInArrow(encode_texts, "doc_id LONG, terms BINARY"))
        n_docs, n_words, doc_freqs = _document_frequencies(
            corpus, len(vocabulary) + 1, checkpoint
        )
        idf = np.log((n_docs + 1) / (doc_freqs + 0.5))
        idf[0] = 0
        questions_df = spark.createDataFrame(
            pa.table({"terms": [term_ids.tobytes() for term_ids in questions]})
        )
        weighted_texts = corpus.select(
            "terms", F.lit(n_item_words / max(n_words, 1)).alias("weight")
        ).union(questions_df.coalesce(1).withColumn("weight", F.lit(1.0)))
        term_vectors = compute_term_vectors(weighted_texts, idf, rank)
        search_items = _iter_items_with_excerpts(
            items["item_id"].to_pylist(), questions, answers
        )
        block = _BenchmarkBlock(*zip(*search_items), idf, term_vectors)
        return materialize(_search_corpus(corpus, block, thresholds), "leaks")


def _iter_items_with_excerpts(
    item_ids: list[int], questions: list, answers: list
) -> Iterator[tuple]:
    """Yield (id, question, answer) for each item and excerpt. An excerpt is used as its own answer."""
    for item_id, question, answer in zip(item_ids, questions, answers):
        yield item_id, question, answer if len(answer) else question
        if len(question) > EXCERPT_WORDS:
            for start in _overlapping_window_starts(len(question), EXCERPT_WORDS):
                excerpt = question[start : start + EXCERPT_WORDS]
                yield item_id, excerpt, excerpt


def _overlapping_window_starts(n_words: int, window_size: int) -> np.ndarray:
    """Return the start offsets of full-size windows that cover `n_words` with at least 50% overlap."""
    last_start = max(n_words - window_size, 0)
    return np.linspace(0, last_start, -(-2 * last_start // window_size) + 1).astype(int)


def _encode_term_ids(texts: pa.Array, vocabulary: pa.Array) -> list[np.ndarray]:
    """Encode each text as 1-based indices into `vocabulary`, with 0 for out-of-vocabulary words."""
    words = extract_normalized_words(texts)
    code_to_term_id = (
        pc.index_in(words.vocabulary, vocabulary).fill_null(-1).to_numpy() + 1
    )
    term_ids = code_to_term_id.astype("<i4")[words.codes]
    return [term_ids[start:stop] for start, stop in pairwise(offsets(words.per_text))]


def _document_frequencies(
    corpus: DataFrame, n_terms: int, checkpoint: Materializer
) -> tuple[int, int, np.ndarray]:
    """Return the document count, the total word count and each term's document frequency."""

    @releasing
    def count_terms(batches: Batches) -> Batches:
        # The last two slots hold the document count and the word count.
        counts = np.zeros(n_terms + 2, np.int64)
        for chunk in split_batches(batches, "terms"):
            for term_ids in decode_term_ids(chunk["terms"]):
                counts[term_ids] += 1
                counts[-2:] += 1, len(term_ids)
        yield pa.record_batch({"slot": np.arange(len(counts)), "count": counts})

    summed = (
        corpus.mapInArrow(count_terms, "slot LONG, count LONG")
        .groupBy("slot")
        .sum("count")
    )
    # Materialize first: unlike a direct collect, this reads the corpus in small batches.
    slots, sums = (column.to_numpy() for column in checkpoint(summed).toArrow().columns)
    counts = np.zeros(n_terms + 2, np.int64)
    counts[slots] = sums
    return int(counts[-2]), int(counts[-1]), counts[:-2]


@dataclass
class _BenchmarkBlock:
    """A block of benchmark items and the latent space used to search for them."""

    ids: Sequence[int]
    questions: Sequence[np.ndarray]
    answers: Sequence[np.ndarray]
    idf: np.ndarray
    vectors: np.ndarray

    def passages(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Split items into full-length passages and return item indices, offsets and unit vectors."""
        item_indices, starts, vectors = [], [], []
        for item_index, term_ids in enumerate(self.questions):
            for start in _overlapping_window_starts(len(term_ids), 2 * CHUNK_WORDS):
                item_indices.append(item_index)
                starts.append(start)
                vectors.append(
                    self.vectors[term_ids[start : start + 2 * CHUNK_WORDS]].sum(axis=0)
                )
        return (
            np.array(item_indices),
            np.array(starts),
            _l2_normalize(np.array(vectors)),
        )

    def check(
        self, item_index: int, spans: np.ndarray, thresholds: LeakThresholds
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a mask of the rows of `spans` that leak the item, and their LCS and answer shares."""
        question = self.questions[item_index]
        answer = self.answers[item_index]
        item_terms = distinct(np.concatenate([question, answer]))
        slots = np.zeros(len(self.idf), np.int32)
        slots[item_terms] = np.arange(len(item_terms)) + 1
        present = np.zeros((len(spans), len(item_terms) + 1), bool)
        np.put_along_axis(present, slots[spans], True, axis=1)
        weights = self.idf[answer]
        answer_share = (present[:, slots[answer]] @ weights / weights.sum()).round(6)
        # Word overlap is an upper bound on LCS length, so few spans need the exact computation.
        match_counts = present[:, slots[question]].sum(axis=1)
        for row in np.flatnonzero(
            thresholds.convicts(match_counts, len(question), answer_share)
        ):
            match_counts[row] = longest_common_subsequence(
                question.tolist(), spans[row].tolist()
            )
        is_leak = thresholds.convicts(match_counts, len(question), answer_share)
        return is_leak, match_counts[is_leak] / len(question), answer_share[is_leak]


def _search_corpus(
    corpus: DataFrame, block: _BenchmarkBlock, thresholds: LeakThresholds
) -> DataFrame:
    block_broadcast = corpus.sparkSession.sparkContext.broadcast(
        (vars(block), block.passages())
    )

    def find_candidates(
        texts: list[np.ndarray], term_vectors: np.ndarray
    ) -> Iterator[tuple]:
        """Yield item indices, text indices, estimated item offsets and cosines of similar passages."""
        item_indices, item_starts, item_vectors = block_broadcast.value[1]
        for passages in iter_passages(texts):
            passage_vectors = _l2_normalize(passages.times(term_vectors))
            for start in range(0, len(item_indices), _ITEM_PASSAGES_PER_BATCH):
                cosines = (
                    passage_vectors
                    @ item_vectors[start : start + _ITEM_PASSAGES_PER_BATCH].T
                )
                hits = np.flatnonzero(cosines >= thresholds.cosine)
                rows, cols = np.divmod(hits, cosines.shape[1])
                match_starts = passages.start[rows] - item_starts[start + cols]
                yield item_indices[start + cols], passages.owner[
                    rows
                ], match_starts, cosines.flat[hits]

    @releasing
    def search(batches: Batches) -> Batches:
        block = _BenchmarkBlock(**block_broadcast.value[0])
        for chunk in split_batches(batches, "terms", 1 << 23):
            texts = decode_term_ids(chunk["terms"])
            term_ids = np.concatenate([*texts, [0]])
            bounds = offsets(list(map(len, texts)))
            candidates = zip(*find_candidates(texts, block.vectors))
            item_indices, text_indices, match_starts, cosines = map(
                np.concatenate, candidates
            )
            for item_index in distinct(item_indices):
                item_length = len(block.questions[item_index])
                margin = 2 * CHUNK_WORDS + item_length // 4
                window = np.arange(-margin, item_length + margin)
                hits = np.flatnonzero(item_indices == item_index)
                for hit_batch in np.array_split(
                    hits, 1 + (len(hits) * len(window) >> 20)
                ):
                    start = bounds[text_indices[hit_batch], None]
                    stop = bounds[text_indices[hit_batch] + 1, None]
                    positions = start + match_starts[hit_batch, None] + window
                    spans = term_ids[
                        np.where(
                            (positions >= start) & (positions < stop), positions, -1
                        )
                    ]
                    is_leak, lcs_share, answer_share = block.check(
                        item_index, spans, thresholds
                    )
                    if is_leak.any():
                        yield pa.record_batch(
                            {
                                "doc_id": chunk["doc_id"].take(
                                    text_indices[hit_batch[is_leak]]
                                ),
                                "item_id": np.full(
                                    is_leak.sum(), block.ids[item_index]
                                ),
                                "lcs_share": lcs_share,
                                "answer_share": answer_share,
                                "cosine": cosines[hit_batch[is_leak]]
                                .astype(float)
                                .round(3),
                            }
                        )

    return corpus.mapInArrow(search, _LEAKS_SCHEMA)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.sqrt(np.einsum("ij,ij->i", vectors, vectors))
    vectors /= np.maximum(norms, 1e-20)[:, None]
    return vectors
