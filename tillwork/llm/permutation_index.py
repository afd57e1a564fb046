"""Approximate maximum inner product search using a permutation index.

Based on Amato and Savino, "Approximate similarity search in metric spaces using inverted files"
(2008). Each vector is represented by the order of its nearest pivots and added to the posting
lists of the first few. A query probes the lists of its own nearest pivots, ranks the candidates by
the footrule distance between pivot orders, and computes exact scores only for the top candidates.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Batches,
    list_array_to_matrix,
    matrix_to_list_array,
    split_batches,
)
from tillwork.llm.corpus import sample_by_hash, load, deduplicate_by_key
from tillwork.operators.lookup import lookup
from tillwork.operators.ranking import top_k
from tillwork.session import shuffle_partitions
from tillwork.sources.scratch import materialize
from tillwork.sources.tables import empty_dataframe

# The pivot count is roughly the square root of the vector count, clamped to these bounds.
MIN_PIVOTS, MAX_PIVOTS = 256, 4096
SAMPLES_PER_PIVOT = 4
# Number of nearest pivots that represent a vector, and number of posting lists it is added to.
PREFIX, POSTED = 64, 4
# Each task compares roughly this many postings from one list with roughly this many queries.
TILE_SIDE = 4096
# Number of queries answered by brute force to calibrate how many posting lists to probe.
TRIAL_QUERIES = 100
# Footrule differences below this fraction of the distance between random orders count as noise.
FOOTRULE_NOISE = 0.1

_MATCHES_SCHEMA = "query_id LONG, vec_id LONG, score DOUBLE"
_NEIGHBOURS_SCHEMA = "query_id LONG, rank INT, vec_id LONG, score DOUBLE"


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth embedding."""
    embeddings = load(spark, data_dir, "embeddings")
    return PermutationIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


@dataclass(frozen=True)
class PermutationIndex:
    """An index of unit-norm `pivots` and `entries` with `vec_id`, `embedding` and pivot `order`.

    Both the indexed vectors and the queries have a `vec_id` and an `embedding`. A vector is ignored
    if it is null, empty or zero, contains a null or non-finite value, or does not have the most
    common indexed dimension. Ids are handled as described in `corpus`; empty inputs return no rows.
    """

    pivots: np.ndarray
    entries: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame) -> "PermutationIndex":
        """Build the index, choosing pivots from a hash-based sample by farthest point sampling."""
        vectors = _filter_valid_vectors(vectors)
        dim_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        dim, count = dim_counts.orderBy(F.desc("count"), "length").first() or (0, 0)
        vectors = vectors.filter(F.size("embedding") == dim)
        if not count:
            return cls(np.zeros((0, 0)), vectors)
        n_pivots = min(max(math.isqrt(count), MIN_PIVOTS), MAX_PIVOTS)
        sample = sample_by_hash(
            vectors, F.xxhash64("vec_id"), SAMPLES_PER_PIVOT * n_pivots
        ).toArrow()
        pivots = _sample_farthest_points(
            _l2_normalize(list_array_to_matrix(sample["embedding"])), n_pivots
        )
        return cls(
            pivots,
            materialize(_with_pivot_order(vectors, pivots, PREFIX), "pivot-index"),
        )

    def search(
        self,
        queries: DataFrame,
        k: int,
        target_recall: float = 0.98,
        rerank_fraction: float = 0.25,
    ) -> DataFrame:
        """Return the `rank`, `vec_id` and exact `score` of the top `k` matches per `query_id`.

        A query never matches its own id, ties go to the smaller id, and a query returns fewer than
        `k` rows only if the index has fewer. The number of posting lists probed is calibrated on a
        query sample to reach `target_recall`: few for clustered vectors, many for scattered ones.
        In each list, the nearest `rerank_fraction` by footrule distance is scored, along with any
        candidates the footrule cannot distinguish from the top `k`, such as near-duplicates.
        """
        if not len(self.pivots):
            return empty_dataframe(queries.sparkSession, _NEIGHBOURS_SCHEMA)
        queries = self._fitting(queries)
        neighbours = self._visit(
            queries, self._files_to_visit(queries, k, target_recall), k, rerank_fraction
        )
        neighbours = materialize(neighbours, "neighbours")
        complete_ids = neighbours.filter(F.col("rank") == k).select("query_id")
        incomplete_queries = queries.join(
            complete_ids.toDF("vec_id"), "vec_id", "left_anti"
        )
        if not incomplete_queries.count():
            return neighbours
        fallback_neighbours = self._visit(
            incomplete_queries, len(self.pivots), k, rerank_fraction
        )
        return neighbours.join(complete_ids, "query_id", "left_semi").union(
            fallback_neighbours
        )

    def exact_search(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top `k` for a small set of queries by scanning the whole index."""
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = list_array_to_matrix(queries["embedding"])

        def scan(batches: Batches) -> Batches:
            for chunk in split_batches(batches, "embedding", 1 << 20):
                ids, vectors = chunk["vec_id"].to_numpy(), list_array_to_matrix(
                    chunk["embedding"]
                )
                scores = query_vectors @ vectors.T
                matches = [
                    _select_top_k(query_id, ids, row, k)
                    for query_id, row in zip(query_ids, scores)
                ]
                yield from _to_matches_table(matches).to_batches()

        return _rank_neighbours(
            self.entries.drop("order").mapInArrow(scan, _MATCHES_SCHEMA), k
        )

    def _fitting(self, queries: DataFrame) -> DataFrame:
        return _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.pivots.shape[1]
        )

    def _files_to_visit(self, queries: DataFrame, k: int, target_recall: float) -> int:
        sample = sample_by_hash(
            queries, F.xxhash64("vec_id", F.lit("trial")), TRIAL_QUERIES
        ).toArrow()
        if not len(sample):
            return 1
        sample = sample.sort_by("vec_id")
        ground_truth = self.entries.join(
            F.broadcast(self.exact_search(sample, k)), "vec_id"
        )
        ground_truth = ground_truth.select(
            "query_id", F.slice("order", 1, POSTED).alias("files")
        ).toArrow()
        if not len(ground_truth):
            return 1
        pivot_ranks = np.argsort(
            _compute_pivot_orders(
                list_array_to_matrix(sample["embedding"]), self.pivots
            ),
            axis=1,
        )
        query_idx = np.searchsorted(
            sample["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        first_hit_ranks = pivot_ranks[
            query_idx[:, None], list_array_to_matrix(ground_truth["files"])
        ].min(axis=1)
        return max(
            int(np.quantile(first_hit_ranks, target_recall, method="higher")) + 1,
            POSTED,
        )

    def _visit(
        self, queries: DataFrame, n_probes: int, k: int, rerank_fraction: float
    ) -> DataFrame:
        """Probe each query's first `n_probes` lists, tiling those with many postings or queries."""
        postings = _build_postings(self.entries, POSTED, is_query=False)
        probes = _build_postings(
            _with_pivot_order(queries, self.pivots, max(n_probes, PREFIX)),
            n_probes,
            True,
        )
        combined = postings.union(probes)
        is_query = F.col("is_query")
        grid_shapes = combined.groupBy("pivot").agg(
            F.ceil(F.count_if(is_query) / TILE_SIDE).alias("rows"),
            F.ceil(F.count_if(~is_query) / TILE_SIDE).alias("columns"),
        )
        grid_shapes = F.broadcast(grid_shapes.filter("rows > 0 AND columns > 0"))
        rows, columns = F.col("rows"), F.col("columns")
        bucket = F.pmod(F.xxhash64("vec_id"), F.when(is_query, rows).otherwise(columns))
        n_replicas = F.when(is_query, columns).otherwise(rows)
        replicated = (
            lookup(combined, grid_shapes, "pivot", how="inner")
            .withColumn("facing", F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .withColumn("row", F.when(is_query, bucket).otherwise(F.col("facing")))
            .withColumn("column", F.when(is_query, F.col("facing")).otherwise(bucket))
            .drop("rows", "columns", "facing")
        )
        tile_keys = ("pivot", "row", "column")
        n_pivots = len(self.pivots)

        def search_tile(tile: pa.Table) -> pa.Table:
            return _search_tile(tile, n_pivots, k, rerank_fraction)

        tiles = replicated.repartition(
            shuffle_partitions(queries.sparkSession), *tile_keys
        ).groupBy(*tile_keys)
        return _rank_neighbours(
            tiles.applyInArrow(search_tile, _MATCHES_SCHEMA).distinct(), k
        )


def closeness_table(orders: np.ndarray, n_pivots: int) -> np.ndarray:
    """Return one row per pivot with its reverse rank in each order, or 0 where it is absent."""
    table = np.zeros((n_pivots, len(orders)), np.uint8)
    table[orders, np.arange(len(orders))[:, None]] = np.arange(orders.shape[1], 0, -1)
    return table


def footrule_distance(order: np.ndarray, table: np.ndarray) -> np.ndarray:
    """Compute Spearman's footrule distance from `order` to each order in a `closeness_table`.

    A pivot missing from an order is ranked just past its end. Since all orders have the same
    length, the distance can be computed from the pivots of `order` alone.
    """
    closeness = np.arange(len(order), 0, -1, dtype=np.uint8)
    overlap = np.minimum(table[order], closeness[:, None]).sum(axis=0, dtype=np.uint16)
    return len(order) * (len(order) + 1) - 2 * overlap


def _search_tile(
    tile: pa.Table, n_pivots: int, k: int, rerank_fraction: float
) -> pa.Table:
    is_query = tile["is_query"].to_numpy()
    ids = tile["vec_id"].to_numpy()
    orders = list_array_to_matrix(tile["order"])
    vectors = list_array_to_matrix(tile["embedding"])
    candidate_ids = ids[~is_query]
    candidates = vectors[~is_query]
    if not len(candidates):
        return _to_matches_table([])
    table = closeness_table(orders[~is_query], n_pivots)
    # Pivot orders capture direction but not magnitude, so scale the difference from the expected
    # random distance by the vector norm, just as an inner product scales the cosine.
    prefix_len = orders.shape[1]
    expected_distance = (
        prefix_len * (prefix_len + 1) * (1 - (2 * prefix_len + 1) / (3 * n_pivots))
    )
    norms = np.hypot.reduce(candidates, axis=1)
    noise = FOOTRULE_NOISE * expected_distance * norms
    cutoff_ranks = np.minimum(
        [k, max(int(rerank_fraction * len(candidates)), 2 * k)], len(candidates) - 1
    )
    matches = []
    for query_id, order, vector in zip(
        ids[is_query], orders[is_query], vectors[is_query]
    ):
        distances = (footrule_distance(order, table) - expected_distance) * norms
        top_k_cutoff, rerank_cutoff = np.partition(distances, cutoff_ranks)[
            cutoff_ranks
        ]
        rerank_idx = np.flatnonzero(
            distances <= np.maximum(top_k_cutoff + noise, rerank_cutoff)
        )
        # Sum sequentially so identical vectors get identical scores in every task.
        scores = np.cumsum(candidates[rerank_idx] * vector, axis=1)[:, -1]
        matches.append(_select_top_k(query_id, candidate_ids[rerank_idx], scores, k))
    return _to_matches_table(matches)


def _select_top_k(
    query_id: int, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    if len(ids) > k + 1:
        is_candidate = scores >= np.partition(scores, -k - 1)[-k - 1]
        ids = ids[is_candidate]
        scores = scores[is_candidate]
    top_idx = np.lexsort((ids, -scores))
    top_idx = top_idx[ids[top_idx] != query_id][:k]
    return np.full(len(top_idx), query_id), ids[top_idx], scores[top_idx]


def _to_matches_table(matches: list[tuple[np.ndarray, ...]]) -> pa.Table:
    empty = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return pa.table(
        list(map(np.concatenate, zip(empty, *matches))), ["query_id", "vec_id", "score"]
    )


def _rank_neighbours(matches: DataFrame, k: int) -> DataFrame:
    ranked = top_k(matches, ["query_id"], [F.desc("score"), F.col("vec_id")], k)
    return ranked.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    # Spark orders NaN above infinity.
    is_finite = F.forall(
        "embedding", lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    is_nonzero = F.exists("embedding", lambda x: x != 0)
    return deduplicate_by_key(typed, "vec_id", "embedding").filter(
        is_finite & is_nonzero
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.hypot.reduce(vectors, axis=1, keepdims=True)


def _sample_farthest_points(unit_vectors: np.ndarray, max_points: int) -> np.ndarray:
    """Greedily select the vector farthest from those selected, so a tight cluster gets one pivot."""
    selected = []
    max_similarity = np.full(len(unit_vectors), -np.inf)
    while len(selected) < max_points and not np.isclose(max_similarity.min(), 1):
        selected.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[selected[-1]]
        )
    return unit_vectors[selected]


def _compute_pivot_orders(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argsort(-(vectors @ pivots.T), axis=1).astype(np.int16)


def _with_pivot_order(
    vectors: DataFrame, pivots: np.ndarray, prefix_len: int
) -> DataFrame:
    broadcast_pivots = vectors.sparkSession.sparkContext.broadcast(pivots)

    def append_order(batches: Batches) -> Batches:
        for chunk in split_batches(
            batches, "embedding", 512 * broadcast_pivots.value.shape[1]
        ):
            orders = _compute_pivot_orders(
                list_array_to_matrix(chunk["embedding"]), broadcast_pivots.value
            )
            yield chunk.append_column(
                "order", matrix_to_list_array(orders[:, :prefix_len])
            )

    return vectors.mapInArrow(
        append_order, "vec_id LONG, embedding ARRAY<DOUBLE>, order ARRAY<SHORT>"
    )


def _build_postings(entries: DataFrame, n_lists: int, is_query: bool) -> DataFrame:
    return entries.select(
        F.explode(F.slice("order", 1, n_lists)).alias("pivot"),
        F.lit(is_query).alias("is_query"),
        "vec_id",
        "embedding",
        F.slice("order", 1, PREFIX).alias("order"),
    )
