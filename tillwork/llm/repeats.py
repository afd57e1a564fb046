"""Exact substring deduplication: remove every long repeated string in a corpus by suffix sorting.

A corpus-wide suffix array is too large to build at once, and only suffixes that share their first
`min_bytes` bytes (their window) need to be colocated. Suffixes are therefore partitioned into
shards by their window's anchor (see `anchors`), and each shard is sorted bucket by bucket with a
difference cover (see `difference_cover`). Hashes are used only for partitioning; duplicates are
detected by comparing bytes.
"""

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwork.llm.anchors import Segmenter
from tillwork.llm.arrays import Batches, split_batches, offsets, concat_ranges
from tillwork.llm.corpus import load, deduplicate_by_key, quoted, select_texts
from tillwork.llm.difference_cover import repeated_starts
from tillwork.llm.memory import releasing
from tillwork.operators.lookup import broadcast_if_small, lookup
from tillwork.session import shuffle_partitions
from tillwork.sources.scratch import Materializer, materialize, workspace

# Anchors are long enough that boilerplate phrases and common lines rarely share one.
ANCHOR_BYTES = 100

_POSITION_SCHEMA = "doc_id LONG, start LONG"
_SPANS_TYPE = "ARRAY<STRUCT<start: LONG, stop: LONG>>"


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics after removing all repeated strings of at least 400 bytes."""
    return remove_repeats(load(spark, data_dir, "documents"), min_bytes=400).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def strip_repeats(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Remove repeated strings from `text` and update `n_chars` if present.

    Partially removed characters are dropped entirely, as are documents that lose all their words.
    """
    docs = deduplicate_by_key(docs, "doc_id", "text")
    other_columns = F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
    packed = docs.select("doc_id", "text", other_columns)
    stripped = _remove_spans(
        packed, repeated_spans(docs, min_bytes), whole_characters=True
    )
    has_repeats = F.size("spans") > 0
    text = F.when(has_repeats, F.col("kept").cast("string")).otherwise(F.col("text"))
    stripped = stripped.withColumn("text", text).filter(
        ~has_repeats | F.col("text").rlike(r"\S")
    )
    columns = {name: F.col("others")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(has_repeats, F.length("text")).otherwise(
            columns["n_chars"]
        )
    return stripped.select(*(value.alias(name) for name, value in columns.items()))


def remove_repeats(docs: DataFrame, min_bytes: int, **options) -> DataFrame:
    """Return each document's `n_bytes`, `repeated_spans` as `spans`, and remaining bytes as `kept`."""
    texts = select_texts(docs)
    stripped = _remove_spans(
        texts, repeated_spans(texts, min_bytes, **options), whole_characters=False
    )
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    return stripped.select("doc_id", n_bytes, "spans", "kept")


def repeated_spans(
    docs: DataFrame, min_bytes: int, shard_bytes: int = 1 << 21
) -> DataFrame:
    """Return `doc_id` and `spans` for documents with a repeated string of at least `min_bytes`.

    Spans are the maximal UTF-8 byte ranges [`start`, `stop`) covered by such strings. Every
    occurrence counts, in the same document or another, overlapping or not, but none crosses a
    document boundary. Null text is treated as empty. Ids are handled as described in `corpus`;
    empty input returns no rows. Each task sorts about `shard_bytes` of text at a time.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = select_texts(docs).select(
        "doc_id", F.col("text").cast("binary").alias("bytes")
    )
    texts = texts.filter(F.octet_length("bytes") >= min_bytes)
    anchor_bytes = min(ANCHOR_BYTES, (min_bytes + 1) // 2)
    with workspace(docs.sparkSession, "repeats") as checkpoint:
        candidates = checkpoint(
            _find_candidate_segments(
                checkpoint(_compute_segment_positions(texts, min_bytes, anchor_bytes))
            )
        )
        segment_text = F.substring(
            "bytes", F.col("start") + 1, F.col("windows") + (min_bytes - 1)
        )
        segments = (
            texts.join(candidates, "doc_id")
            .select("doc_id", "bytes", F.inline("suspects"))
            .select(
                "anchor",
                segment_text.alias("bytes"),
                F.lit(1).alias("copies"),
                "doc_id",
                "start",
            )
        )
        segments = _balanced(segments, min_bytes, anchor_bytes, shard_bytes, checkpoint)
        unique_windows = checkpoint(
            _find_unique_windows(segments, min_bytes, shard_bytes)
        )
        return materialize(
            _build_repeated_spans(candidates, unique_windows, min_bytes),
            "repeated-spans",
        )


def _compute_segment_positions(
    texts: DataFrame, window_bytes: int, anchor_bytes: int
) -> DataFrame:
    @releasing
    def compute_positions(batches: Batches) -> Batches:
        segmenter = Segmenter(window_bytes, anchor_bytes)
        for chunk in split_batches(batches, "bytes", 1 << 20):
            segments = segmenter.cut(chunk["bytes"].to_pylist())._asdict()
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"].take(segments.pop("owner"))} | segments
            )

    return texts.mapInArrow(
        compute_positions,
        f"{_POSITION_SCHEMA}, windows LONG, anchor LONG, recurs BOOLEAN",
    )


def _find_candidate_segments(positions: DataFrame) -> DataFrame:
    """Collect each document's segments with a repeated anchor. Only these can contain duplicates."""
    is_repeated = ((F.count("*") > 1) | F.max("recurs")).alias("again")
    repeated_anchors = (
        positions.groupBy("anchor").agg(is_repeated).filter("again").select("anchor")
    )
    return (
        lookup(positions, repeated_anchors, "anchor", how="left_semi")
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("suspects"))
    )


def _balanced(
    segments: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    shard_bytes: int,
    checkpoint: Materializer,
) -> DataFrame:
    """Deduplicate segments, counting their `copies`, and split skewed anchors to fit in a shard.

    An anchor is skewed when a passage shorter than a window occurs in many different contexts. Its
    segments are resegmented with wider anchors until those include the differing context.
    """
    balanced = None
    for iteration in count():
        # The position only matters for segments that occur once.
        position = (F.min(name).alias(name) for name in ("doc_id", "start"))
        copies = F.sum("copies").alias("copies")
        segments = checkpoint(
            segments.groupBy("anchor", "bytes").agg(copies, *position)
        )
        bytes_per_anchor = segments.groupBy("anchor").agg(
            F.sum(F.octet_length("bytes")).alias("weight")
        )
        skewed_anchors = checkpoint(
            bytes_per_anchor.filter(
                (F.col("weight") > shard_bytes) & F.lit(anchor_bytes < window_bytes)
            )
        )
        done = skewed_anchors.isEmpty()
        unskewed = (
            segments
            if done
            else lookup(segments, skewed_anchors, "anchor", how="left_anti")
        )
        balanced = balanced.unionByName(unskewed) if iteration else unskewed
        if done:
            return balanced
        anchor_bytes = (anchor_bytes + window_bytes + 1) // 2
        segments = _resegment(
            lookup(segments, skewed_anchors, "anchor", how="left_semi"),
            window_bytes,
            anchor_bytes,
        )


def _resegment(segments: DataFrame, window_bytes: int, anchor_bytes: int) -> DataFrame:
    @releasing
    def split_segments(batches: Batches) -> Batches:
        segmenter = Segmenter(window_bytes, anchor_bytes)
        for chunk in split_batches(batches, "bytes", 1 << 16):
            texts = chunk["bytes"].to_pylist()
            subsegments = segmenter.cut(texts)
            stops = subsegments.start + subsegments.windows + window_bytes - 1
            substrings = [
                texts[i][start:stop] for i, start, stop in zip(*subsegments[:2], stops)
            ]
            yield pa.record_batch(
                {
                    "anchor": subsegments.anchor,
                    "bytes": substrings,
                    "copies": chunk["copies"].take(subsegments.owner),
                    "doc_id": chunk["doc_id"].take(subsegments.owner),
                    "start": chunk["start"].to_numpy()[subsegments.owner]
                    + subsegments.start,
                }
            )

    return segments.mapInArrow(
        split_segments, f"anchor LONG, bytes BINARY, copies LONG, {_POSITION_SCHEMA}"
    )


def _find_unique_windows(
    segments: DataFrame, window_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the runs of consecutive `windows` within the segments that occur only once."""

    def find_unique_in_shard(shard: pa.Table) -> pa.Table:
        # Skip anchors whose segments are all duplicated: their windows are known to repeat.
        unresolved_anchors = shard["anchor"].filter(pc.equal(shard["copies"], 1))
        shard = shard.filter(pc.is_in(shard["anchor"], unresolved_anchors))
        if not len(shard):
            return pa.table(
                {name: shard["start"] for name in ("doc_id", "start", "windows")}
            )
        # UTF-8 never uses byte 255, so adding one reserves zero as the end-of-text sentinel.
        text = (
            np.minimum(
                np.frombuffer(b"".join(shard["bytes"].to_pylist()), np.uint8), 254
            )
            + 1
        )
        sizes = pc.binary_length(shard["bytes"]).to_numpy()
        segment_offsets = offsets(sizes)[:-1]
        n_windows = sizes - window_bytes + 1
        starts = concat_ranges(segment_offsets, n_windows)
        segment_idx = np.repeat(np.arange(len(shard)), n_windows)
        is_unique = ~repeated_starts(text, starts, window_bytes)[starts]
        is_unique &= shard["copies"].to_numpy()[segment_idx] == 1
        starts = starts[is_unique]
        segment_idx = segment_idx[is_unique]
        run_starts = np.flatnonzero(np.diff(starts + segment_idx, prepend=-2) != 1)
        segment_idx = segment_idx[run_starts]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(segment_idx),
                "start": shard["start"].to_numpy()[segment_idx]
                + starts[run_starts]
                - segment_offsets[segment_idx],
                "windows": np.diff(run_starts, append=len(starts)),
            }
        )

    total_bytes = segments.agg(F.sum(F.octet_length("bytes"))).first()[0] or 0
    shard_id = F.pmod(F.xxhash64("anchor"), F.lit(total_bytes // shard_bytes + 1))
    return (
        segments.withColumn("shard", shard_id)
        .repartition(shuffle_partitions(segments.sparkSession), "shard")
        .groupBy("shard")
        .applyInArrow(find_unique_in_shard, f"{_POSITION_SCHEMA}, windows LONG")
    )


def _build_repeated_spans(
    candidates: DataFrame, unique_windows: DataFrame, window_bytes: int
) -> DataFrame:
    """Return the byte spans covered by candidate windows that are not in `unique_windows`."""

    def get_run_bounds(runs: pa.ListScalar) -> tuple[np.ndarray, np.ndarray]:
        starts = runs.values.field("start").to_numpy()
        return starts, starts + runs.values.field("windows").to_numpy()

    def compute_spans(
        candidate_runs: pa.ListScalar, unique_runs: pa.ListScalar
    ) -> list[tuple[int, int]]:
        (starts, stops), (gap_starts, gap_stops) = get_run_bounds(
            candidate_runs
        ), get_run_bounds(unique_runs)
        starts = np.sort(np.append(starts, gap_stops))
        stops = np.sort(np.append(stops, gap_starts))
        starts, stops = starts[starts < stops], stops[starts < stops] + window_bytes - 1
        overlaps = np.flatnonzero(starts[1:] <= stops[:-1])
        return list(
            zip(
                np.delete(starts, overlaps + 1).tolist(),
                np.delete(stops, overlaps).tolist(),
            )
        )

    @releasing
    def build_span_batches(batches: Batches) -> Batches:
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "stop": pa.int64()}))
        for batch in batches:
            spans = pa.array(
                map(compute_spans, batch["suspects"], batch["cleared"]), spans_type
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    runs = unique_windows.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "windows")).alias("runs")
    )
    joined = candidates.join(runs, "doc_id", "left").select(
        "doc_id", "suspects", F.coalesce("runs", F.array()).alias("cleared")
    )
    return joined.mapInArrow(
        build_span_batches, f"doc_id LONG, spans {_SPANS_TYPE}"
    ).filter("size(spans) > 0")


def _remove_spans(
    docs: DataFrame, spans: DataFrame, whole_characters: bool
) -> DataFrame:
    """Add each document's `spans` and a `kept` column with the bytes of `text` outside them."""

    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        starts = [0, *(span["stop"] for span in spans)]
        stops = [*(span["start"] for span in spans), len(text)]
        substrings = (text[start:stop] for start, stop in zip(starts, stops))
        if whole_characters:
            substrings = (
                substring.decode(errors="ignore").encode() for substring in substrings
            )
        return b"".join(substrings)

    @releasing
    def append_kept_bytes(batches: Batches) -> Batches:
        for chunk in split_batches(batches, "text"):
            texts = chunk["text"].fill_null("").cast(pa.binary()).to_pylist()
            kept_bytes = pa.array(
                map(strip_spans, texts, chunk["spans"].to_pylist()), pa.binary()
            )
            yield chunk.append_column("kept", kept_bytes)

    joined = docs.join(broadcast_if_small(spans, "spans"), "doc_id", "left")
    joined = joined.withColumn("spans", F.coalesce("spans", F.array()))
    return joined.mapInArrow(
        append_kept_bytes, joined.withColumn("kept", F.lit(None).cast("binary")).schema
    )
