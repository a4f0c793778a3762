"""Session helpers: where jobs keep their outputs (the shared folder named by
``spark.checkpoint.dir``), broadcasts behind a row-count check, shipping this
package to executors, and plain paths for Python's own file functions."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Largest dimension table (rows) that is shipped to every task as a
# broadcast hash join; larger ones fall back to a shuffled join.
BROADCAST_MAX_ROWS = 1_000_000


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    When the session names none (a local run, a test), a fresh folder is
    made the session's checkpoint folder, so that ``DataFrame.checkpoint()``
    and job outputs land in the same place.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        if not re.match(r"local($|\[)", sc.master):
            raise ValueError(f"set {CHECKPOINT_CONF} to a folder that all executors share")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused output folder under :func:`shared_dir`."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that later steps neither
    repeat its work nor depend on the executors that did it."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` inside ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for a broadcast join only when its row count is proven small.

    The count is one cheap job over a dimension table. Above ``max_rows``
    the frame is returned unchanged and the optimizer plans a shuffled join.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


_SHIPPED: set[tuple[str, str]] = set()


def ship_package(spark: SparkSession, package=None) -> None:
    """Make a Python package importable on executors (once per application).

    Code that runs Python on executors (the archive reader, ``mapInPandas``)
    needs the package there; it is zipped and added with ``addPyFile``,
    which Spark distributes to every executor.
    """
    import importlib
    import zipfile

    package = package or importlib.import_module("quarry")
    pkg_dir = os.path.dirname(os.path.abspath(package.__file__))
    key = (spark.sparkContext.applicationId, pkg_dir)
    if key in _SHIPPED:
        return
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="pyfiles-"), os.path.basename(pkg_dir) + ".zip")
    with zipfile.ZipFile(target, "w") as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    path = os.path.join(folder, name)
                    zf.write(path, os.path.relpath(path, root))
    spark.sparkContext.addPyFile(target)
    _SHIPPED.add(key)


def local_path(path: str) -> str:
    """A ``file:`` URI (as Spark reports local folders) as a plain path for
    Python's own file functions; other paths are returned unchanged."""
    if path.startswith("file:"):
        rest = path[len("file:"):]
        return "/" + rest.lstrip("/") if rest.startswith("/") else rest
    return path
