"""Named tables for SQL users."""

from __future__ import annotations

from pyspark.sql import DataFrame


def register_views(cache: bool = False, **tables: DataFrame) -> None:
    """Register each DataFrame as a temporary view under its keyword name.

    ``cache=True`` caches tables that several queries will read; the cache
    is only a speed-up, as a lost block is recomputed from the plan.
    """
    for name, df in tables.items():
        (df.cache() if cache else df).createOrReplaceTempView(name)
