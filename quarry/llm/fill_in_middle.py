"""Reorder documents so that a model learns to fill in a missing middle."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from quarry.llm.batches import SMALL_SLICE_BYTES, slices, with_package
from quarry.session import table_path

PREFIX, SUFFIX, MIDDLE = MARKS = "<P>", "<S>", "<M>"
# Percent of documents left as they are, and percent of the others that start with the suffix.
PLAIN, SUFFIX_FIRST = 10, 20
SEED = 1
# Every 16th node of a lane also stands in the express lane above it.
STEP = 16


class UnitList:
    """An indexable skip list over the units of a text: characters, words, lines, or what a pattern finds.

    The lowest lane links every unit to the next, and each lane above skips ``STEP`` links of the
    one below. A link carries how many units and how many code points it passes. Text between
    two finds belongs to the later one, and text after the last find is a unit of its own.
    """

    def __init__(self, text: str, unit: re.Pattern | None = None):
        if unit is None:  # every code point is a unit
            widths = np.ones(len(text), np.uint8)
        else:
            ends = np.fromiter((m.end() for m in unit.finditer(text) if m.end() > m.start()), np.int64)
            ends = np.append(ends, len(text)) if len(text) > (ends[-1] if len(ends) else 0) else ends
            widths = np.diff(ends, prepend=0)
        self.units = len(widths)
        self.lanes = [(np.ones(len(widths), np.uint8), widths)]
        while len(widths) > STEP:
            starts = np.arange(0, len(widths), STEP)
            units, widths = (np.add.reduceat(x, starts, dtype=np.int64) for x in self.lanes[-1])
            self.lanes.append((units, widths))

    def code_points(self, rank: int) -> int:
        """How many code points stand before unit number ``rank``."""
        node = points = 0
        for units, widths in reversed(self.lanes):
            node *= STEP
            for passed, width in zip(units[node : node + STEP].tolist(), widths[node : node + STEP].tolist()):
                if passed > rank:
                    break
                rank, points, node = rank - passed, points + width, node + 1
        return points


def _arranged(doc_id, text: str, unit, seed: int, plain: int, suffix_first: int) -> tuple:
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = UnitList(text, unit)
    if not text or any(m in text for m in MARKS) or h[2] % 100 >= 100 - plain:
        return units.units, "plain", None, None, text
    a, b = (units.code_points(rank) for rank in sorted(x % (units.units + 1) for x in h[:2]))
    prefix, middle, suffix = text[:a], text[a:b], text[b:]
    if h[3] % 100 < suffix_first:
        return units.units, "spm", a, b - a, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return units.units, "psm", a, b - a, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, unit: str | None = None, seed: int = SEED, plain: int = PLAIN, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """One row per document: doc_id, n_units, form, prefix_chars, middle_chars (code points) and output.

    A text is cut at two places between its units (code points, or finds of the pattern ``unit``)
    that follow from ``seed`` and doc_id. Form "psm" puts the middle last, "spm" also puts the suffix
    first; each part follows its mark. Texts that are null, empty or hold a mark keep their order
    and have form "plain", as do ``plain`` percent of the others; their two lengths are null, and
    null text comes out empty. Rows are treated one by one: repeated rows give equal results,
    rows without an id are cut at the places of an empty id, and an empty table gives no rows.
    """
    pattern = None if unit is None else re.compile(unit)
    rows = with_package(docs).select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("n_units", LongType()).add("form", StringType())
    schema = schema.add("prefix_chars", LongType()).add("middle_chars", LongType()).add("output", StringType())

    def arrange(batches):
        for batch in slices(batches, limit=SMALL_SLICE_BYTES):
            pairs = zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
            found = zip(*(_arranged(doc_id, text or "", pattern, seed, plain, suffix_first) for doc_id, text in pairs))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
            yield pa.record_batch([batch.column("doc_id"), *(pa.array(c, k) for c, k in zip(found, kinds))], schema.names)

    return rows.mapInArrow(arrange, schema)


def restored(output, form) -> F.Column:
    """The original text, rebuilt from the columns ``output`` and ``form``."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # nothing, two parts in the form's order, the middle
    first, second = F.when(F.col(form) == "psm", 1).otherwise(2), F.when(F.col(form) == "psm", 2).otherwise(1)
    return F.when(F.col(form) == "plain", F.col(output)).otherwise(F.concat(F.get(parts, first), F.get(parts, F.lit(3)), F.get(parts, second)))


def rearranged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How every document was cut at code points, with SHA-256 digests of the output and of the text rebuilt from it."""
    found = fill_in_middle(spark.read.parquet(table_path(tables_dir, "documents")))
    return found.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored("output", "form"), 256).alias("restored_sha256"),
    )
