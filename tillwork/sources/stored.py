"""Parquet tables with atomic commits and idempotent batch writes.

Spark's overwrite mode deletes the old files before the new ones are complete, and its append
mode duplicates rows on a rerun. Instead, each batch is written to a new folder and committed
with a small manifest that lists the table's active folders:

    <table>/data/load=00000002-1f0c9a7e/event_day=2024-03-25/part-....parquet
    <table>/manifests/00000002.json

If a job fails mid-write, the previous manifest stays current. Already committed batches are
skipped. Only `purge` deletes data. Concurrent writers are not supported.
"""

import json
from collections import Counter
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import NamedTuple, Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StructType

from tillwork.operators.changes import get_latest_records
from tillwork.operators.lookup import lookup
from tillwork.sources.files import Folder
from tillwork.sources.formats import write_table
from tillwork.sources.tables import empty_dataframe

# `fold` merges a partition's folders once this many are at the same compaction level.
FOLD_AT = 16
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Idempotency key for a write. `number` increases per `writer` and is reused on retry."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _Manifest:
    schema: str
    partition_by: str | None
    key: list[str]
    sequence: str | None
    version: int = 0
    # Highest committed batch number per writer.
    progress: dict[str, int] = field(default_factory=dict)
    # Compaction level per folder: the number of times its rows have been compacted.
    folders: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A table at `path`, optionally partitioned by a date or a bucket number.

    Partitions are identified by their string value, as returned by `partitions_of`.

    If the table has a `key`, appends act as upserts: a row supersedes those with the same key and
    a lower `sequence`. Superseded rows are only dropped on read and compaction (merge-on-read), so
    an update writes only its own rows. A key must not move between partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        key: Sequence[str] = (),
        sequence: str | None = None,
    ):
        fields = StructType.fromDDL(schema)
        if partition_by and fields[partition_by].dataType not in (
            DateType(),
            IntegerType(),
        ):
            raise TypeError(f"partition column {partition_by} must be a DATE or an INT")
        self.spark = spark
        self.path = path
        self.schema = schema
        self.columns = fields.names
        self.partition_by = partition_by
        self.key = list(key)
        self.sequence = sequence
        self._folder = Folder(spark, path)
        self._newest_seen = _Manifest(
            " ".join(schema.split()), partition_by, self.key, sequence
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the existing table at `path` using its stored schema."""
        manifest = _Manifest(
            **json.loads(Folder(spark, path).read_text(_manifest_file(1)))
        )
        return cls(
            spark,
            path,
            manifest.schema,
            manifest.partition_by,
            manifest.key,
            manifest.sequence,
        )

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._manifest().version

    def writers(self) -> set[str]:
        """Return the writers that have committed a batch."""
        return set(self._manifest().progress)

    def has(self, batch: Batch | None) -> bool:
        """Return whether `batch`, or a later batch from the same writer, has been committed."""
        return (
            bool(batch)
            and self._manifest().progress.get(batch.writer, -1) >= batch.number
        )

    def partitions(self) -> set[str]:
        """Return the non-empty partitions."""
        return set(map(_parse_partition_value, self._manifest().folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, isolated from later writes."""
        return self._current(self._scan(self._folders_in(partitions)))

    def read_matching(self, df: DataFrame, column: str) -> DataFrame:
        """Read the stored rows in the partitions of `df` that match it on key column `column`."""
        stored_df = self._scan(self._folders_in(self._overlap(df)))
        keys_df = df.select(column).distinct()
        return self._current(lookup(stored_df, keys_df, column, how="left_semi"))

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values in `df`: at most one per calendar day or bucket."""
        partitions_df = df.select(self.partition_by).distinct()
        partitions_df = partitions_df.select(F.col(self.partition_by).cast("string"))
        return {value or NULL_PARTITION for (value,) in partitions_df.collect()}

    def append(
        self, df: DataFrame, batch: Batch | None = None, *, dealt: bool = False
    ) -> None:
        """Append `df`. Set `dealt` to skip rebalancing if it is already suitably partitioned."""
        if not self.has(batch):
            self._publish(df if dealt else self._balanced(df), batch, replaced=())

    def append_new(self, df: DataFrame, key: str, batch: Batch | None = None) -> None:
        """Append only the rows whose `key` does not already exist in their partition."""
        self.append(
            df.join(self.read_matching(df, key).select(key), key, "left_anti"), batch
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite the partitions affected by `df` with `combine(stored_df, df)`."""
        if not self.has(batch):
            affected_partitions = self._overlap(df)
            self.replace(
                combine(self.read(affected_partitions), df), batch, affected_partitions
            )

    def replace(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        partitions: Collection[str] | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with `df`."""
        if not self.has(batch):
            self._publish(self._balanced(df), batch, self._folders_in(partitions))

    def fold(self) -> None:
        """Run tiered compaction to limit the folder count with low write amplification."""
        while True:
            folders = self._manifest().folders
            folder_counts = Counter(
                (_parse_partition_value(name), level) for name, level in folders.items()
            )
            level_to_compact = min(
                (level for (_, level), n in folder_counts.items() if n >= FOLD_AT),
                default=None,
            )
            if level_to_compact is None:
                return
            candidates = (
                name for name, level in folders.items() if level == level_to_compact
            )
            self._merge_folders(
                [
                    name
                    for name in candidates
                    if folder_counts[_parse_partition_value(name), level_to_compact]
                    >= FOLD_AT
                ]
            )

    def compact(self) -> None:
        """Compact each partition that spans multiple folders into a single folder."""
        folder_counts = Counter(map(_parse_partition_value, self._manifest().folders))
        if fragmented_partitions := {
            name for name, count in folder_counts.items() if count > 1
        }:
            self._merge_folders(self._folders_in(fragmented_partitions))

    def retired_folders(self) -> list[str]:
        """List unreferenced folders from earlier loads for a retention job to delete."""
        manifest = self._manifest()
        next_load_prefix = f"load={manifest.version + 1:08d}"
        loads = {name for name in self._folder.names("data") if name < next_load_prefix}
        active_loads = {folder.partition("/")[0] for folder in manifest.folders}
        active_load_folders = {
            folder for load in active_loads for folder in self._folders_of(load)
        }
        unreferenced = (loads - active_loads) | (
            active_load_folders - set(manifest.folders)
        )
        return [f"{self.path}/data/{name}" for name in sorted(unreferenced)]

    def purge(self) -> list[str]:
        """Delete unreferenced folders written by this run, and return those from other runs."""
        return [
            path for path in self.retired_folders() if not self._folder.remove_own(path)
        ]

    def _folders_in(self, partitions: Collection[str] | None) -> list[str]:
        folders = self._manifest().folders
        return [
            name
            for name in folders
            if partitions is None or _parse_partition_value(name) in partitions
        ]

    def _scan(self, folders: Collection[str]) -> DataFrame:
        if not folders:
            return empty_dataframe(self.spark, self.schema)
        base_path = f"{self.path}/data"
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{folder}" for folder in folders)).select(
            *self.columns
        )

    def _current(self, df: DataFrame) -> DataFrame:
        return get_latest_records(df, self.key, self.sequence) if self.key else df

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance to avoid small files while splitting skewed partitions across tasks."""
        return df.select(*self.columns).hint(
            "rebalance", *filter(None, [self.partition_by])
        )

    def _merge_folders(self, folders: Collection[str]) -> None:
        level = 1 + max(map(self._manifest().folders.get, folders))
        self._publish(
            self._balanced(self._current(self._scan(folders))), None, folders, level
        )

    def _publish(
        self,
        df: DataFrame,
        batch: Batch | None,
        replaced: Collection[str],
        level: int = 0,
    ) -> None:
        manifest = self._manifest()
        version = manifest.version + 1
        load = f"load={version:08d}-{uuid4().hex[:8]}"
        target_path = self._folder.claim(f"data/{load}")
        partition_by = [self.partition_by] if self.partition_by else []
        write_table(df.select(*self.columns), target_path, "parquet", partition_by)
        folders = {
            name: manifest.folders[name] for name in manifest.folders.keys() - replaced
        }
        folders |= dict.fromkeys(self._folders_of(load), level)
        progress = manifest.progress | dict([batch] if batch else [])
        new_manifest = replace(
            manifest, version=version, progress=progress, folders=folders
        )
        manifest_json = json.dumps(asdict(new_manifest), indent=1, sort_keys=True)
        self._folder.publish_text(_manifest_file(version), manifest_json)

    def _folders_of(self, load: str) -> list[str]:
        if not self.partition_by:
            return [load]
        return [f"{load}/{name}" for name in self._folder.names(f"data/{load}")]

    def _overlap(self, df: DataFrame) -> set[str] | None:
        """Return the partitions to read for `df`, or None (all) when pruning would not help."""
        return self.partitions_of(df) if len(self.partitions()) > 1 else None

    def _manifest(self) -> _Manifest:
        """Return the latest manifest, using exponential search to avoid listing all versions."""
        version, step = self._newest_seen.version, 1
        while step:
            found = self._folder.has(_manifest_file(version + step))
            version, step = (
                (version + step, step * 2) if found else (version, step // 2)
            )
        if version != self._newest_seen.version:
            manifest_json = self._folder.read_text(_manifest_file(version))
            self._newest_seen = _Manifest(**json.loads(manifest_json))
        return self._newest_seen


def _manifest_file(version: int) -> str:
    return f"manifests/{version:08d}.json"


def _parse_partition_value(folder: str) -> str:
    """Extract the value from `load=.../column=value`, or an empty string if unpartitioned."""
    return folder.partition("/")[2].partition("=")[2]
