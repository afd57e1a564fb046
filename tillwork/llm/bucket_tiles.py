"""Search MinHash buckets for edges between documents in different connected components.

A large cluster of documents near the similarity threshold has too many candidate pairs to
materialize as rows. Instead, each bucket is partitioned into tiles of bounded size, and a task
compares all signatures in a tile at once. Only members of a candidate pair are joined to their
shingle sets. Each tile then emits one edge per pair of components it merges.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwork.llm.arrays import (
    Batches,
    list_array_to_matrix,
    split_batches,
    distinct,
    offsets,
    concat_ranges,
    totals,
)
from tillwork.llm.memory import releasing
from tillwork.operators.lookup import lookup
from tillwork.sources.scratch import Materializer

# Approximate number of documents per side of a tile. A long document counts as several.
TILE_SIDE = 256
SHINGLES_PER_MEMBER = 2048

CandidateFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

_TILE_COLUMNS = ["bucket", "row", "column"]
_MEMBER_COLUMNS = ["doc_id", "component_id", "block"]


def prune_bucket_members(
    bucket_members: DataFrame,
    get_shingle_sets: Callable[[DataFrame], DataFrame],
    threshold_pct: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Drop members of oversized buckets that cannot have an edge to another component.

    Shared boilerplate can put many mostly unique documents in one bucket. An edge requires at
    least `threshold_pct` percent of a document's shingles to match, so counting the shingles that
    occur in any other component prunes such a bucket in linear time.
    """
    oversized = checkpoint(
        _compute_bucket_layouts(bucket_members).filter("outer > 1").select("bucket")
    )
    if oversized.isEmpty():
        return bucket_members
    oversized_members = checkpoint(
        lookup(bucket_members, oversized, "bucket", how="left_semi")
    )
    members = oversized_members.select(
        "doc_id", "n_shingles", "component_id"
    ).distinct()
    doc_shingles = members.join(get_shingle_sets(members), "doc_id")
    doc_shingles = doc_shingles.select(
        *members.columns, F.explode("shingles").alias("shingle")
    )
    spans_components = (F.min("component_id") != F.max("component_id")).alias("across")
    shared_shingles = (
        doc_shingles.groupBy("shingle").agg(spans_components).filter("across")
    )
    candidates = (
        lookup(doc_shingles, shared_shingles, "shingle", how="left_semi")
        .groupBy("doc_id", "n_shingles")
        .count()
        .filter(100 * F.col("count") >= threshold_pct * F.col("n_shingles"))
    )
    other_members = lookup(bucket_members, oversized, "bucket", how="left_anti")
    return checkpoint(
        other_members.union(
            lookup(oversized_members, candidates, "doc_id", how="left_semi")
        )
    )


def tiles_of(bucket_members: DataFrame) -> DataFrame:
    """Hash-partition each bucket into blocks and replicate members to every tile of their `block`.

    A tile pairs a `row` block with a `column` block. Blocks of the bucket's largest component are
    never compared with each other, so a single-component bucket has no tiles.
    """
    in_largest = F.col("component_id") == F.col("largest")
    inner = F.col("inner")
    outer = F.col("outer")
    doc_hash = F.xxhash64("doc_id")
    block = F.when(in_largest, outer + F.pmod(doc_hash, inner)).otherwise(
        F.pmod(doc_hash, outer)
    )
    paired_blocks = F.sequence(
        F.lit(0), F.when(in_largest, outer).otherwise(outer + inner) - 1
    )
    members = lookup(
        bucket_members, _compute_bucket_layouts(bucket_members), "bucket", how="inner"
    )
    members = members.withColumn("facing", F.explode(paired_blocks))
    return members.withColumns(
        {
            "block": block,
            "row": F.least(block, "facing"),
            "column": F.greatest(block, "facing"),
        }
    ).select(*_TILE_COLUMNS, *_MEMBER_COLUMNS)


def filter_members_with_candidates(
    tiles: DataFrame, sketches: DataFrame, is_candidate: CandidateFilter
) -> DataFrame:
    """Return the rows of `tiles` whose signature forms a candidate pair within the same tile."""
    members = F.collect_list(
        F.struct(*_TILE_COLUMNS, *_MEMBER_COLUMNS, "buckets", "signature")
    ).alias("members")
    grouped = (
        lookup(tiles, sketches, "doc_id", how="inner")
        .groupBy(*_TILE_COLUMNS)
        .agg(members)
    )

    @releasing
    def filter_members(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "members", 1 << 14):
            rows = pa.RecordBatch.from_struct_array(chunk["members"].flatten())
            columns, has_candidate = _to_numpy_columns(rows), np.zeros(len(rows), bool)
            bounds = offsets(chunk["members"].value_lengths().to_numpy())
            for tile in map(slice, bounds, bounds[1:]):
                tile_data = {name: values[tile] for name, values in columns.items()}
                has_candidate[tile][
                    np.concatenate(_find_candidate_pairs(tile_data, is_candidate))
                ] = True
            yield rows.select([*_TILE_COLUMNS, *_MEMBER_COLUMNS]).filter(has_candidate)

    return grouped.select("members").mapInArrow(filter_members, tiles.schema)


def find_tile_edges(
    tiles: DataFrame,
    shingle_sets: DataFrame,
    is_candidate: CandidateFilter,
    threshold_pct: int,
) -> DataFrame:
    """Return edges (`a`, `b`) that form a spanning forest over the components in each tile.

    Edges are candidate pairs with a Jaccard similarity of at least `threshold_pct` percent.
    `shingle_sets` must have the `shingles`, `buckets` and `signature` of every `doc_id` in `tiles`.
    """

    def find_edges(members: pa.Table) -> pa.Table:
        columns = _to_numpy_columns(members)
        shingles = members["shingles"].combine_chunks()
        encoded = shingles.flatten().dictionary_encode()
        sizes = shingles.value_lengths().to_numpy()
        codes = encoded.indices.to_numpy()
        bounds = offsets(sizes)
        components = columns["component_id"].copy()
        last_seen_in = np.full(len(encoded.dictionary), -1)
        left, right = _find_candidate_pairs(columns, is_candidate)
        edges = []
        for src in distinct(left):
            candidates = right[(left == src) & (components[right] != components[src])]
            last_seen_in[codes[bounds[src] : bounds[src + 1]]] = src
            is_shared = (
                last_seen_in[
                    codes[concat_ranges(bounds[candidates], sizes[candidates])]
                ]
                == src
            )
            n_shared = totals(is_shared, sizes[candidates])
            is_similar = 100 * n_shared >= threshold_pct * (
                sizes[candidates] - n_shared + sizes[src]
            )
            for dst in candidates[is_similar]:
                if components[dst] != components[src]:
                    components[components == components[dst]] = components[src]
                    edges.append((src, dst))
        a, b = columns["doc_id"][np.array(edges, int).reshape(-1, 2).T]
        return pa.table({"a": a, "b": b})

    joined = lookup(tiles, shingle_sets, "doc_id", how="inner")
    return joined.groupBy(*_TILE_COLUMNS).applyInArrow(find_edges, "a LONG, b LONG")


def _compute_bucket_layouts(bucket_members: DataFrame) -> DataFrame:
    """Return the `largest` component and the block counts of each multi-component bucket.

    `inner` is the number of blocks for the largest component, and `outer` the number for the rest.
    """
    largest = F.max(F.struct("size", "component_id"))
    return (
        bucket_members.groupBy("bucket", "component_id")
        .agg(F.sum(F.ceil(F.col("n_shingles") / SHINGLES_PER_MEMBER)).alias("size"))
        .groupBy("bucket")
        .agg(
            largest["component_id"].alias("largest"),
            F.ceil(largest["size"] / TILE_SIDE).alias("inner"),
            F.ceil((F.sum("size") - largest["size"]) / TILE_SIDE).alias("outer"),
        )
        .filter("outer > 0")
    )


def _to_numpy_columns(members: pa.Table | pa.RecordBatch) -> dict[str, np.ndarray]:
    scalars = {
        name: members[name].to_numpy() for name in (*_TILE_COLUMNS, *_MEMBER_COLUMNS)
    }
    return scalars | {
        name: list_array_to_matrix(members[name]) for name in ("buckets", "signature")
    }


def _find_candidate_pairs(
    tile: dict[str, np.ndarray], is_candidate: CandidateFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return cross-component candidate pairs, excluding those that collide in an earlier band."""
    row = tile["row"][0]
    column = tile["column"][0]
    signatures = tile["signature"]
    left = np.flatnonzero(tile["block"] == row)
    right = np.flatnonzero(tile["block"] == column)
    a, b = np.nonzero(is_candidate(signatures[left, None], signatures[right]))
    a, b = left[a], right[b]
    is_eligible = (tile["component_id"][a] != tile["component_id"][b]) & (
        (a < b) | (row != column)
    )
    a = a[is_eligible]
    b = b[is_eligible]
    buckets = tile["buckets"]
    is_first_collision = (
        buckets[a, (buckets[a] == buckets[b]).argmax(axis=1)] == tile["bucket"][0]
    )
    return a[is_first_collision], b[is_first_collision]
