"""Latent semantic analysis using a truncated SVD of the TF-IDF passage matrix.

Uses the single-pass Nyström variant of the randomized SVD from Halko, Martinsson and Tropp,
"Finding Structure with Randomness" (2011). Each task multiplies its own passages by a thin random
matrix, and only the sum of those products is collected to the driver.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillwork.llm.arrays import (
    Batches,
    list_array_to_matrix,
    matrix_to_list_array,
    split_batches,
    offsets,
    concat_ranges,
    run_starts,
)
from tillwork.llm.memory import releasing
from tillwork.sources.scratch import workspace

# A passage is two consecutive chunks of this many words, so passages overlap by half.
CHUNK_WORDS = 16
_CHUNKS_PER_BATCH = 1 << 13
_ROWS_IN_CACHE = 128
_OVERSAMPLING = 16


class Passages(NamedTuple):
    """A batch of passages. `strips` has one chunk of term ids per row, where 0 means no term.

    Passage p consists of chunks p and p + 1, and begins at word `start[p]` of text `owner[p]`.
    An empty chunk follows each text, so its first and last chunks also form passages on their own.
    """

    strips: np.ndarray
    owner: np.ndarray
    start: np.ndarray

    def times(self, term_vectors: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by `term_vectors`, summing each passage's words."""
        chunk_vectors = np.zeros((len(self.strips), term_vectors.shape[1]), np.float32)
        for offset in range(0, len(chunk_vectors), _ROWS_IN_CACHE):
            block = chunk_vectors[offset : offset + _ROWS_IN_CACHE]
            for term_ids in self.strips[offset : offset + _ROWS_IN_CACHE].T:
                block += term_vectors.take(term_ids, axis=0)
        return chunk_vectors[:-1] + chunk_vectors[1:]

    def spread(self, passage_vectors: np.ndarray, term_vectors: np.ndarray) -> None:
        """Apply the transpose of `times`: add each passage vector to its words' vectors in place."""
        chunk_vectors = np.zeros(
            (len(self.strips), passage_vectors.shape[1]), np.float32
        )
        chunk_vectors[:-1] = passage_vectors
        chunk_vectors[1:] += passage_vectors
        positions = np.flatnonzero(self.strips)
        postings = np.sort(
            self.strips.ravel()[positions] << 32 | positions // CHUNK_WORDS
        )
        term_ids = postings >> 32
        chunk_indices = postings & 0xFFFFFFFF
        term_starts = run_starts(term_ids)
        term_counts = np.diff(term_starts, append=len(term_ids))
        # Terms with the same occurrence count are summed in one vectorized operation.
        for count in np.unique(term_counts):
            group_starts = term_starts[term_counts == count]
            rows = chunk_vectors.take(
                chunk_indices[group_starts + np.arange(count)[:, None]], axis=0
            )
            term_vectors[term_ids[group_starts]] += rows.sum(axis=0)


def iter_passages(texts: list[np.ndarray]) -> Iterator[Passages]:
    """Yield all passages of `texts`, given as arrays of term ids, in batches of bounded size."""
    text_lengths = np.array([len(text) for text in texts])
    chunks_per_text = -(-text_lengths // CHUNK_WORDS) + 1
    chunk_offsets = offsets(chunks_per_text)[:-1] + 1
    chunks = np.zeros((chunks_per_text.sum() + 1, CHUNK_WORDS), np.int64)
    chunks.ravel()[concat_ranges(chunk_offsets * CHUNK_WORDS, text_lengths)] = (
        np.concatenate(texts)
    )
    text_indices = np.repeat(np.arange(len(texts)), chunks_per_text)
    word_offsets = (
        np.arange(len(text_indices)) - chunk_offsets[text_indices]
    ) * CHUNK_WORDS
    for start in range(0, len(text_indices), _CHUNKS_PER_BATCH):
        stop = start + _CHUNKS_PER_BATCH
        yield Passages(
            chunks[start : stop + 1], text_indices[start:stop], word_offsets[start:stop]
        )


def decode_term_ids(encoded_texts: pa.Array) -> list[np.ndarray]:
    """Decode each binary value into an array of 32-bit term ids."""
    return [np.frombuffer(text, "<i4") for text in encoded_texts.to_pylist()]


def compute_term_vectors(
    texts: DataFrame, idf: np.ndarray, rank: int, passes: int = 1
) -> np.ndarray:
    """Compute one vector per term. A passage's latent vector is the sum of its words' vectors.

    `texts` has each text's encoded `terms` and the `weight` given to its passages in the fit.
    Each of the `passes` after the first is a power iteration, which improves accuracy.
    """
    random_matrix = np.random.default_rng(0).standard_normal(
        (len(idf), rank + _OVERSAMPLING)
    )
    product, scale = random_matrix, idf[:, None]
    for _ in range(passes):
        basis = np.linalg.qr(product).Q
        product = scale * _multiply_gram_matrix(
            texts, (scale * basis).astype(np.float32)
        )
    core = basis.T @ product
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    is_significant = eigenvalues > eigenvalues[-1] * 1e-6
    factor = product @ (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    return (scale * np.linalg.svd(factor, full_matrices=False).U[:, :rank]).astype(
        np.float32
    )


def _multiply_gram_matrix(texts: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute `A.T @ W @ A @ basis`, where A holds the passages' term counts and W their weights."""
    basis_broadcast = texts.sparkSession.sparkContext.broadcast(basis)

    @releasing
    def multiply(batches: Batches) -> Batches:
        product = np.zeros_like(basis_broadcast.value)
        for batch in split_batches(batches, "terms"):
            weights = batch["weight"].to_numpy().astype(np.float32)
            for passages in iter_passages(decode_term_ids(batch["terms"])):
                passage_vectors = passages.times(basis_broadcast.value)
                passage_vectors *= weights[passages.owner, None]
                passages.spread(passage_vectors, product)
        yield _nonzero_rows_to_batch(product)

    @releasing
    def sum_products(batches: Batches) -> Batches:
        product = np.zeros(shape)
        for batch in batches:
            np.add.at(
                product,
                batch["term"].to_numpy(),
                list_array_to_matrix(batch["row"]).astype(float),
            )
        yield _nonzero_rows_to_batch(product)

    shape = basis.shape
    schema = "term LONG, row ARRAY<FLOAT>"
    partial_products = texts.select("terms", "weight").mapInArrow(multiply, schema)
    # Materialize first: unlike a direct collect, this reads the texts in small batches.
    with workspace(texts.sparkSession, "latent") as checkpoint:
        summed = checkpoint(
            partial_products.repartition("term").mapInArrow(sum_products, schema)
        ).toArrow()
    product = np.zeros(shape)
    if len(summed):
        product[summed["term"].to_numpy()] = list_array_to_matrix(summed["row"])
    return product


def _nonzero_rows_to_batch(matrix: np.ndarray) -> pa.RecordBatch:
    nonzero_rows = np.flatnonzero(matrix.any(axis=1))
    return pa.record_batch(
        {
            "term": nonzero_rows,
            "row": matrix_to_list_array(matrix[nonzero_rows].astype(np.float32)),
        }
    )
