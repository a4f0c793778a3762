"""End-to-end jobs. Each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns its result as a DataFrame.
Jobs that must leave outputs behind write them under ``out_dir`` (a fresh
folder under the session's checkpoint folder when not given) and return the
written table read back, so the result is computed once."""

import os as _os

SQL_DIR = _os.path.join(_os.path.dirname(__file__), "sql")


def reference_sql() -> dict[str, str]:
    """DuckDB SQL, per job name, stating what the job returns over the input
    tables registered as views under their table names. Jobs whose result
    SQL cannot state exactly (decoded page text, digests, fitted models,
    estimates) have none."""
    out = {}
    for name in sorted(_os.listdir(SQL_DIR)):
        if name.endswith(".sql"):
            with open(_os.path.join(SQL_DIR, name), encoding="utf-8") as f:
                out[name[:-4]] = f.read()
    return out
