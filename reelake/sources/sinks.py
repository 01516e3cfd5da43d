"""Writers for lake and star tables."""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by: Sequence[str] = ()) -> str:
    """Write `df` as Parquet at `path` (replacing it by default) and return the path."""
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def new_version_path(base: str) -> str:
    """A fresh folder under `base` for a new snapshot, ordered by time of creation."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{base.rstrip('/')}/v{stamp}-{uuid.uuid4().hex[:8]}"
