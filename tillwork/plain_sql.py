"""Access to the DuckDB reference queries that define each job's expected output."""

import inspect
from collections.abc import Callable
from pathlib import Path


def plain_sql(job: Callable) -> str | None:
    """Read `<job name>.sql` from the directory of `job`'s module, or return None if missing."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
