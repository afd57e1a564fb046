"""Shuffle large numbers of small numeric rows by packing them into blocks per target shard.

Spark's per-row overhead far outweighs the cost of a few numbers, so each task packs its rows for
a shard into columnar blocks and Spark shuffles those instead. A block's `kind` identifies the
table its rows belong to, which lets both sides of a join share one shuffle.

Signed integers are downcast to the smallest type that fits the column. Unsigned integers use a
variable-length encoding.
"""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwork.llm.arrays import Batches, to_list_array, run_starts
from tillwork.llm.memory import releasing

PACKED_BLOCK_SCHEMA = "shard INT, kind STRING, types STRING, columns ARRAY<BINARY>"

Columns = list[np.ndarray]
# Chunks of rows as (kind, columns) tuples.
Parts = Iterable[tuple[str, Columns]]
# Chunks of rows as (kind, columns, partition keys) tuples.
KeyedParts = Iterable[tuple[str, Columns, np.ndarray]]

_PACKED_BLOCK_ROWS = 1 << 13
# Rows to buffer before partitioning, to avoid tiny blocks when there are many shards.
_BUFFER_ROWS = 1 << 18
# Minimum number of shards that justifies a separate pass.
_MIN_SHIFT_SHARDS = 8
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# An unsigned integer is encoded as a head byte and an optional tail. Each tier lists the tail
# dtype, the minimum value that needs it, and the first and last head byte that indicate it.
_VARINT_TIERS = (
    ("u1", 176, 176, 239),
    ("u2", 64 << 8, 240, 254),
    ("u8", 15 << 16, 255, 255),
)


def pack_by_key(
    kind: str, columns: Columns, keys: np.ndarray | None = None, shards: int = 1
) -> Batches:
    """Pack the rows of `columns` into blocks, hash-partitioned into shards by 64-bit `keys`."""
    if not (n_rows := len(columns[0])):
        return
    columns, shard_ids = list(map(_downcast, columns)), np.zeros(n_rows, np.uint8)
    if shards > 1:
        shard_ids = (
            keys.astype(np.uint64, copy=False) * _GOLDEN_RATIO_64 >> 32
        ) * shards >> 32
        shard_ids = shard_ids.astype(np.min_scalar_type(shards))
        order = np.argsort(shard_ids, kind="stable")
        shard_ids, *columns = (column.take(order) for column in (shard_ids, *columns))
    starts = np.union1d(run_starts(shard_ids), np.arange(0, n_rows, _PACKED_BLOCK_ROWS))
    yield _pack_blocks(kind, columns, starts, shard_ids[starts])


def pack_single_block(kind: str, columns: Columns) -> pa.RecordBatch:
    """Pack one or more rows into a single block, preserving their order."""
    return _pack_blocks(
        kind, list(map(_downcast, columns)), np.zeros(1, int), np.zeros(1, int)
    )


def unpack_blocks(batches: Batches) -> Parts:
    """Decode blocks into (kind, columns) chunks. Signed integers may remain downcast."""
    for batch in batches:
        labels = pc.binary_join_element_wise(batch["kind"], batch["types"], " ")
        for label in labels.unique():
            kind, type_codes = label.as_py().split()
            matching_blocks = batch["columns"].filter(pc.equal(labels, label))
            buffers = (pc.list_element(matching_blocks, n) for n in count())
            yield kind, [_decode_column(buffers, dtype) for dtype in type_codes]


def concat_by_kind(parts: Parts) -> dict[str, Columns]:
    """Concatenate the columns of each kind, widening integers to 64 bits."""
    parts_by_kind = defaultdict(list)
    for kind, columns in parts:
        parts_by_kind[kind].append(columns)
    return {
        kind: _concat_columns(kind_parts) for kind, kind_parts in parts_by_kind.items()
    }


def map_to_packed_blocks(
    df: DataFrame, func: Callable[[Batches], KeyedParts], shards: int
) -> DataFrame:
    """Apply `func` to each partition of `df` and pack its output into blocks by shard."""

    def flush(kind: str, parts: list[Columns]) -> Batches:
        *columns, keys = _concat_columns(parts)
        return pack_by_key(kind, columns, keys, shards)

    @releasing
    def pack_partition(batches: Batches) -> Batches:
        buffered_parts = defaultdict(list)
        row_counts = Counter()
        for kind, columns, keys in func(batches):
            buffered_parts[kind].append([*columns, keys])
            row_counts[kind] += len(keys)
            if row_counts[kind] >= _BUFFER_ROWS:
                row_counts[kind] = 0
                yield from flush(kind, buffered_parts.pop(kind))
        for kind, parts in buffered_parts.items():
            yield from flush(kind, parts)

    return df.mapInArrow(pack_partition, PACKED_BLOCK_SCHEMA)


def map_shards(
    blocks: DataFrame, shards: int, func: Callable, schema: str = PACKED_BLOCK_SCHEMA
) -> DataFrame:
    """Call `func` on each non-empty shard, passing each kind's columns as a keyword argument."""

    @releasing
    def process_shard(batches: Batches) -> Batches:
        if tables := concat_by_kind(unpack_blocks(batches)):
            yield from func(**tables)

    return blocks.repartitionById(shards, "shard").mapInArrow(process_shard, schema)


def partition_and_sort_by_kind(blocks: DataFrame, shards: int) -> DataFrame:
    """Repartition by shard and sort each partition by kind, so that later kinds can be streamed."""
    return blocks.repartitionById(shards, "shard").sortWithinPartitions("kind")


def get_num_passes(shards: int, max_passes: int) -> int:
    """Return the number of passes used to process the shards, capped at `max_passes`."""
    return min(-(-shards // _MIN_SHIFT_SHARDS), max_passes)


def _concat_columns(parts: list[Columns]) -> Columns:
    return [
        np.concatenate(chunks, dtype=chunks[0].dtype.kind + "8")
        for chunks in zip(*parts)
    ]


def _downcast(column: np.ndarray) -> np.ndarray:
    if column.dtype.kind != "i":
        return column
    lower_bound = min(int(column.min()), ~int(column.max()), -1)
    return column.astype(np.min_scalar_type(lower_bound), copy=False)


def _pack_blocks(
    kind: str, columns: Columns, starts: np.ndarray, shard_ids: np.ndarray
) -> pa.RecordBatch:
    block_offsets = np.append(starts, len(columns[0]))
    buffers = [
        buffer for column in columns for buffer in _encode_column(column, block_offsets)
    ]
    payloads = pa.concat_arrays(buffers)
    payloads = payloads.take(
        np.arange(len(payloads)).reshape(len(buffers), -1).T.ravel()
    )
    return pa.record_batch(
        {
            "shard": shard_ids.astype(np.int32),
            "kind": pa.repeat(kind, len(starts)),
            "types": pa.repeat(
                "".join(column.dtype.char for column in columns), len(starts)
            ),
            "columns": to_list_array(payloads, np.full(len(starts), len(buffers))),
        }
    )


def _encode_column(column: np.ndarray, block_offsets: np.ndarray) -> list[pa.Array]:
    if column.dtype.kind != "u":
        return [_to_binary_array(column, block_offsets)]
    heads, tails = column.astype(np.uint8), []
    tiers = sum(
        (column >= min_value).view(np.uint8) for _, min_value, _, _ in _VARINT_TIERS
    )
    for tier, (tail_dtype, _, first_head, _) in enumerate(_VARINT_TIERS, 1):
        indices = np.flatnonzero(tiers == tier)
        values = column.take(indices)
        tail = values.astype(tail_dtype, copy=False)
        heads[indices] = (values >> 8 * tail.itemsize).astype(np.uint8) + first_head
        tails.append(_to_binary_array(tail, np.searchsorted(indices, block_offsets)))
    return [_to_binary_array(heads, block_offsets), *tails]


def _decode_column(buffers: Iterator[pa.Array], dtype: str) -> np.ndarray:
    if np.dtype(dtype).kind != "u":
        return _from_binary_array(next(buffers), dtype)
    heads = _from_binary_array(next(buffers), "u1")
    column = heads.astype(np.uint64)
    for tail_dtype, _, first_head, last_head in _VARINT_TIERS:
        tail = _from_binary_array(next(buffers), tail_dtype)
        indices = np.flatnonzero((heads >= first_head) & (heads <= last_head))
        column[indices] = (heads.take(indices) - first_head).astype(
            np.uint64
        ) << 8 * tail.itemsize | tail
    return column


def _to_binary_array(column: np.ndarray, block_offsets: np.ndarray) -> pa.Array:
    buffers = (block_offsets * column.itemsize).astype(np.int64), np.ascontiguousarray(
        column
    )
    buffers = [None, *map(pa.py_buffer, buffers)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(block_offsets) - 1, buffers
    ).cast(pa.binary())


def _from_binary_array(array: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(
        (array.buffers()[2] or b"")[: array.total_values_length], dtype
    )
