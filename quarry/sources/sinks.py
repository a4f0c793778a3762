"""Sinks: ordered report lines and key-TAB-count part files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_ordered_lines(df: DataFrame, path: str, order_by: str = "rank", line: str = "line") -> None:
    """Write ``line`` as text part files in ``order_by`` order, replacing ``path``.

    A range-partitioned sort writes part files whose names follow the order,
    so reading the part files by name gives the lines in order.
    """
    df.orderBy(order_by).select(line).write.mode("overwrite").text(path)


def write_counts(df: DataFrame, path: str, *cols: str) -> None:
    """Write ``cols`` joined by TAB as text part files, replacing ``path``.

    Plain text keeps every token byte-for-byte (a CSV writer would quote).
    """
    df.select(F.concat_ws("\t", *[F.col(c).cast("string") for c in cols]).alias("value")) \
        .write.mode("overwrite").text(path)
