"""Shared scratch storage that lets intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillwork.session import with_default_settings, is_local
from tillwork.sources.files import Folder

# Defaults applied while writing an intermediate result, unless already set on the session.
_STEP_SETTINGS = {
    # Shuffle files are no longer needed once the result is in shared storage.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Arrow batches are held off-heap in both the JVM and the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

Materializer = Callable[[DataFrame], DataFrame]


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    return _get_scratch_root(spark).make_temporary(f"tillwork-{purpose}")


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write `rows` to scratch storage and read them back.

    This truncates the lineage, avoids recomputation on reuse, and gives the planner accurate size
    statistics for its broadcast decisions.
    """
    return _written(rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows")


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like `materialize` whose tables are deleted when the context exits."""
    table_ids = count()
    with _get_scratch_root(spark).borrowed(f"tillwork-{purpose}") as folder:
        yield lambda rows: _written(rows, f"{folder}/{next(table_ids)}")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` until the context exits. Partitions on a lost executor are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def _get_scratch_root(spark: SparkSession) -> Folder:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = tempfile.gettempdir()
    return Folder(spark, root)


def _written(rows: DataFrame, path: str) -> DataFrame:
    with with_default_settings(rows.sparkSession, _STEP_SETTINGS):
        rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
