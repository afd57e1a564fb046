"""Group near-duplicate documents using b-bit MinHash, verified by exact Jaccard similarity."""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Batches,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    split_batches,
)
from tillwork.llm.bucket_tiles import (
    CandidateFilter,
    find_tile_edges,
    tiles_of,
    filter_members_with_candidates,
    prune_bucket_members,
)
from tillwork.llm.corpus import load, select_texts, exclude_documents
from tillwork.llm.memory import releasing
from tillwork.llm.minhash import MinHash, shingle_sets
from tillwork.operators.components import connected_components
from tillwork.operators.lookup import broadcast_if_small, lookup
from tillwork.sources.scratch import materialize, workspace


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents at 80% similarity on four-word shingles and flag one per group to keep."""
    return near_duplicates(load(spark, data_dir, "documents"), shingle_words=4)


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Deduplicate `docs`, keeping the lowest ID per group. See `near_duplicates` for `options`."""
    return exclude_documents(
        docs, near_duplicates(docs, **options).filter(~F.col("kept"))
    )


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    minhash: MinHash = MinHash(),
) -> DataFrame:
    """Return each document's `n_shingles`, `component_id` (its group's lowest ID) and `kept` flag.

    Two documents share an edge if their shingle sets have a Jaccard similarity of at least
    `percent` percent, and groups are the connected components. Null or blank texts never match,
    and empty input returns no rows. See `corpus` for ID handling.

    Identical sets are deduplicated first, and the rest are assigned to LSH buckets with no size
    limit. Each member is compared with its bucket's representative, which connects large clusters
    of near-duplicates in linear time. After that, only members still in different components are
    compared (see `bucket_tiles`).
    """
    texts = select_texts(docs)
    min_estimate = minhash.lowest_estimate(percent / 100)

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return minhash.similarity(left, right) >= min_estimate

    with workspace(docs.sparkSession, "near-duplicates") as checkpoint:
        sketches = checkpoint(_compute_sketches(texts, shingle_words, minhash))
        unique_sketches = checkpoint(
            sketches.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(
                F.min(F.struct("doc_id", "n_shingles", "buckets", "signature")).alias(
                    "first"
                )
            )
            .select("digest", "first.*")
        )
        bucket_members = checkpoint(_find_shared_buckets(unique_sketches))

        def get_shingle_sets(df: DataFrame) -> DataFrame:
            return checkpoint(
                _compute_shingles(
                    texts, checkpoint(df.select("doc_id").distinct()), shingle_words
                )
            )

        candidate_pairs = checkpoint(
            _pair_with_representatives(bucket_members, unique_sketches, is_candidate)
        )
        shingles = get_shingle_sets(
            candidate_pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
        )
        components = checkpoint(
            _compute_component_ids(
                _filter_similar_pairs(candidate_pairs, shingles, percent)
            )
        )

        bucket_members = prune_bucket_members(
            checkpoint(_with_component_id(bucket_members, components)),
            get_shingle_sets,
            percent,
            checkpoint,
        )
        tiles = checkpoint(
            filter_members_with_candidates(
                tiles_of(bucket_members), unique_sketches, is_candidate
            )
        )
        shingles = get_shingle_sets(tiles).join(
            unique_sketches.select("doc_id", "buckets", "signature"), "doc_id"
        )
        new_edges = checkpoint(find_tile_edges(tiles, shingles, is_candidate, percent))
        if not new_edges.isEmpty():
            components = checkpoint(
                _compute_component_ids(components.toDF("a", "b").union(new_edges))
            )

        all_docs = sketches.select(
            F.col("doc_id").alias("copy"), "n_shingles", "digest"
        )
        all_docs = lookup(
            all_docs, unique_sketches.select("digest", "doc_id"), "digest"
        )
        all_docs = _with_component_id(
            all_docs.withColumn("doc_id", F.coalesce("doc_id", "copy")), components
        )
        is_kept = (F.col("copy") == F.col("component_id")).alias("kept")
        result = all_docs.select(
            F.col("copy").alias("doc_id"), "n_shingles", "component_id", is_kept
        )
        return materialize(result, "near-duplicates")


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: MinHash
) -> DataFrame:
    @releasing
    def sketch_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", 1 << 20):
            sets = shingle_sets(chunk["text"], shingle_words)
            minima = minhash.minima(sets)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_shingles": [len(shingles) for shingles in sets],
                    "digest": [xxhash.xxh3_128_digest(shingles) for shingles in sets],
                    "buckets": matrix_to_list_array(minhash.buckets(minima)),
                    "signature": matrix_to_list_array(minhash.signatures(minima)),
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id LONG, n_shingles LONG, digest BINARY, buckets ARRAY<LONG>, signature ARRAY<LONG>",
    )


def _find_shared_buckets(sketches: DataFrame) -> DataFrame:
    """Return one row per document and shared `bucket`, with the bucket size as `members`."""
    bucket_members = sketches.select(
        "doc_id", "n_shingles", F.explode("buckets").alias("bucket")
    )
    shared_buckets = (
        bucket_members.groupBy("bucket")
        .agg(F.count("*").alias("members"))
        .filter("members > 1")
    )
    return lookup(bucket_members, shared_buckets, "bucket", how="inner")


def _pair_with_representatives(
    bucket_members: DataFrame, sketches: DataFrame, is_candidate: CandidateFilter
) -> DataFrame:
    """Pair each member `a` with its bucket's representative `b`, filtered by `is_candidate`.

    The representative is the member whose shared buckets have the largest total size.
    """
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    representatives = (
        bucket_members.withColumn("company", total_bucket_size)
        .groupBy("bucket")
        .agg(F.max(F.struct("company", "doc_id"))["doc_id"].alias("b"))
    )
    pairs = lookup(bucket_members, representatives, "bucket").select(
        F.col("doc_id").alias("a"), "b"
    )
    pairs = pairs.filter("a != b").distinct()

    @releasing
    def filter_candidates(batches: Batches) -> Batches:
        for batch in batches:
            mask = is_candidate(
                list_array_to_matrix(batch["a_has"]),
                list_array_to_matrix(batch["b_has"]),
            )
            yield batch.select(["a", "b"]).filter(mask)

    pairs_with_signatures = _join_pair_values(
        pairs, sketches.select("doc_id", "signature")
    )
    return pairs_with_signatures.mapInArrow(filter_candidates, "a LONG, b LONG")


def _compute_shingles(
    texts: DataFrame, doc_ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the full set of `shingles` for each `doc_id` in `doc_ids`."""

    @releasing
    def shingle_batches(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text", 1 << 20):
            sets = shingle_sets(chunk["text"], shingle_words)
            shingles = to_list_array(
                np.concatenate(sets).view(np.int64), list(map(len, sets))
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingles})

    selected_texts = texts.join(broadcast_if_small(doc_ids), "doc_id", "left_semi")
    return selected_texts.mapInArrow(
        shingle_batches, "doc_id LONG, shingles ARRAY<LONG>"
    )


def _filter_similar_pairs(
    pairs: DataFrame, shingles: DataFrame, percent: int
) -> DataFrame:
    """Return the pairs whose exact Jaccard similarity meets the `percent` threshold."""
    intersection_size = F.size(F.array_intersect("a_has", "b_has")).cast("long")
    total_size = F.size("a_has").cast("long") + F.size("b_has")
    is_similar = (100 + percent) * intersection_size >= percent * total_size
    return _join_pair_values(pairs, shingles).filter(is_similar).select("a", "b")


def _join_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Join `values` to both sides of each pair as `a_has` and `b_has`."""
    for side in ("a", "b"):
        pairs = lookup(pairs, values.toDF(side, f"{side}_has"), side, how="inner")
    return pairs


def _compute_component_ids(edges: DataFrame) -> DataFrame:
    nodes = connected_components(edges, "a", "b")
    min_ids = nodes.groupBy("component").agg(F.min("node").alias("component_id"))
    return lookup(nodes, min_ids, "component").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _with_component_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = lookup(df, components, "doc_id")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))
