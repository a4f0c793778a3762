"""Pack token sequences of fixed length by cutting-stock column generation."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_package
from quarry.llm.tokens import encoder, forget_words, read_tokenizer
from quarry.session import stored, table_path

SEQUENCE_TOKENS = 2048
END_ID = 1
# Lengths are rounded up to multiples of a 256th of a sequence when patterns are planned.
CLASSES = 256
# The linear program ends this close, in proportion, to the fewest sequences.
TOLERANCE = 5e-4

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def _pieces(batches, tokenizer, size, end_id):
    end = np.array([end_id], "<u4").tobytes()
    for batch in slices(batches):
        rows = []
        for doc, ids in zip(batch.column("doc_id").to_pylist(), encoder(tokenizer).encode([t or "" for t in batch.column("text").to_pylist()])):
            ids += end
            for at in range(0, len(ids), 4 * size):
                part = ids[at : at + 4 * size]
                rows.append((doc, at // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4, part))
        kinds = [pa.int64()] * 5 + [pa.binary()]
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
    forget_words()


def best_pattern(value: np.ndarray) -> tuple[float, np.ndarray]:
    """The multiset of length classes of the greatest total value that fits one sequence
    (unbounded knapsack by dynamic programming). ``value[k]`` is that of length class k + 1."""
    n = len(value)
    best, last = np.zeros(n + 1), np.zeros(n + 1, int)
    for room in range(1, n + 1):
        totals = value[:room] + best[room - 1 :: -1]
        last[room] = np.argmax(totals)
        best[room] = totals[last[room]]
    pattern, room = np.zeros(n, int), n
    while room > 0:
        pattern[last[room]] += 1
        room -= last[room] + 1
    return float(best[n]), pattern


def plan_patterns(demand: np.ndarray, max_turns: int = 20_000) -> list[tuple[np.ndarray, int]]:
    """Patterns and how often to use each, holding exactly ``demand[k]`` pieces of length class k + 1.

    Solves the linear program of the fewest sequences by column generation: the duals of the
    current basis price new patterns, until none improves it. Whole multiples are then taken,
    and the few pieces left over are filled in greedily, longest first.
    """
    classes = len(demand)
    left = demand.astype(np.int64).copy()
    sizes = np.flatnonzero(left)
    plan: list[tuple[np.ndarray, int]] = []
    if len(sizes):
        basis = np.zeros((len(sizes), classes), int)
        basis[np.arange(len(sizes)), sizes] = classes // (sizes + 1)
        inverse = np.diag(1.0 / basis[np.arange(len(sizes)), sizes])
        amount = inverse @ left[sizes].astype(float)
        value = np.zeros(classes)
        for _ in range(max_turns):
            value[sizes] = inverse.sum(0)
            gain, pattern = best_pattern(np.maximum(value, 0))
            pattern[value <= 0] = 0
            if gain <= 1 + TOLERANCE:  # the optimum is at least the current number over the gain
                break
            column = inverse @ pattern[sizes]
            ratio = np.where(column > 1e-9, amount / np.where(column > 1e-9, column, 1), np.inf)
            out = int(np.argmin(ratio))
            step = ratio[out]
            amount = np.maximum(amount - step * column, 0)
            amount[out] = step
            inverse[out] /= column[out]
            others = np.arange(len(sizes)) != out
            inverse[others] -= np.outer(column[others], inverse[out])
            basis[out] = pattern
        for pattern, times in sorted(zip(basis, amount), key=lambda x: -x[1]):
            used = np.flatnonzero(pattern)
            if (whole := min(int(times + 1e-6), *(left[used] // pattern[used]).tolist())) > 0:
                left -= whole * pattern
                plan.append((pattern.copy(), whole))
    while left.any():
        pattern, room = np.zeros(classes, int), classes
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(left[k], room // (k + 1))
            room -= pattern[k] * (k + 1)
        used = np.flatnonzero(pattern)
        whole = int((left[used] // pattern[used]).min())
        left -= whole * pattern
        plan.append((pattern, whole))
    return plan


def bundle_sizes(size: int, classes: int) -> np.ndarray:
    """For pieces of each length from 1 to ``size``, how many to round up together: of 1 to 8,
    the fewest that bring the most pieces into a sequence."""
    together = np.arange(1, 9)
    units = -(-np.arange(1, size + 1)[:, None] * together * classes // size)
    return together[np.argmax(together * (classes // units), axis=1)]


def plan_slots(counts: dict[int, int], size: int) -> list[tuple]:
    """Where the ``counts[length]`` pieces of each length go.

    Pieces of one length are ranked from 0. A slot is (length, low, high, together, skipped, each,
    first): the pieces with ranks from ``low`` up to ``high``, in bundles of ``together``, continue
    a row of bundles of which ``skipped`` came before; sequence ``first`` and those after it take
    ``each`` of the row. Bundling keeps rounding from padding sequences of very short pieces.
    """
    classes = min(CLASSES, size)
    bundles = bundle_sizes(size, classes)
    demand = np.zeros(classes, np.int64)
    waiting: list[list[list[int]]] = [[] for _ in range(classes)]
    for length, n in sorted(counts.items()):
        most = int(bundles[length - 1])
        for low, together, number in ((0, most, n // most), (n - n % most, 1, n % most)):
            if number:
                k = -(-together * length * classes // size) - 1
                demand[k] += number
                waiting[k].append([length, low, together, number])
    slots, first = [], 0
    for pattern, times in plan_patterns(demand):
        for k in np.flatnonzero(pattern).tolist():
            each, skipped = int(pattern[k]), 0
            while skipped < each * times:
                length, low, together, number = kind = waiting[k][-1]
                taken = min(number, each * times - skipped)
                high = low + taken * together
                slots.append((length, low, high, together, skipped, each, first))
                skipped += taken
                kind[1], kind[3] = high, number - taken
                if not kind[3]:
                    waiting[k].pop()
        first += times
    return slots


def place(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (doc_id, start, length, ids_crc32 and any others) with sequence_id and offset.

    Only the number of pieces of each length, at most ``size`` rows, comes to the driver. Pieces of
    one length are ranked in hashed buckets, so a very common length is ranked by many tasks; the
    rank then says which copy of which pattern a piece goes to. Pieces of documents that share an
    id are ranked by their contents, so a task that runs again ranks them the same.
    """
    spark = pieces.sparkSession
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = spark.createDataFrame(plan_slots(counts, size), "length long, low long, high long, together long, skipped long, each long, first long")

    key = ["doc_id", "start", "ids_crc32"]
    buckets = math.isqrt(max(counts.values(), default=0)) + 1
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    ahead = pieces.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "bucket").orderBy(*key))
    ranked = pieces.withColumn("within", within).join(ahead, ["length", "bucket"]).withColumn("rank", F.col("before") + F.col("within") - 1)
    matched = ranked.join(F.broadcast(slots), (ranked["length"] == slots["length"]) & F.col("rank").between(F.col("low"), F.col("high") - 1)).drop(slots["length"])
    placed = matched.withColumn("sequence_id", F.expr("first + ((rank - low) div together + skipped) div each"))
    earlier = Window.partitionBy("sequence_id").orderBy(F.desc("length"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    placed = placed.withColumn("offset", F.coalesce(F.sum("length").over(earlier), F.lit(0)))
    return placed.drop("bucket", "within", "before", "rank", "low", "high", "together", "skipped", "each", "first")


def pack_documents(docs: DataFrame, size: int = SEQUENCE_TOKENS, tokenizer_file: str | None = None, end_id: int = END_ID) -> DataFrame:
    """Cut the ids of every document, ``end_id`` last, into pieces and place each in a sequence of ``size``.

    Returns one row per piece: doc_id, start (its document's ids before it), length,
    ids_crc32, doc_tokens, ids (little-endian unsigned 32-bit), sequence_id and offset. Only
    documents longer than a sequence are cut, at multiples of ``size``. Null and empty texts
    are a piece of one id; an empty table gives no pieces.
    """
    tokenizer = read_tokenizer(docs.sparkSession, tokenizer_file)
    rows = with_package(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = rows.mapInArrow(lambda b: _pieces(b, tokenizer, size, end_id), PIECES)
    return place(stored(pieces, "pieces"), size)


def sequences(placed: DataFrame, size: int = SEQUENCE_TOKENS, pad_id: int = 0) -> DataFrame:
    """The packed sequences: sequence_id, ids (padded to ``size`` with ``pad_id``, unless their
    number is a power of two) and lengths, the pieces' sizes in order."""
    pad = np.array([pad_id], "<u4").tobytes()
    parts = F.array_sort(F.collect_list(F.struct("offset", "length", "ids")))
    rows = placed.groupBy("sequence_id").agg(parts.alias("parts"), F.sum("length").alias("n"))
    missing = F.when(F.bit_count("n") == 1, 0).otherwise(size - F.col("n")).cast("int")
    joined = F.aggregate("parts.ids", F.lit(b"").cast("binary"), lambda a, x: F.concat(a, x))
    padding = F.unhex(F.repeat(F.lit(pad.hex()), missing))
    return rows.select("sequence_id", F.concat(joined, padding).alias("ids"), F.col("parts.length").alias("lengths"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of every document lies among packed sequences of 2048 tokens."""
    placed = pack_documents(spark.read.parquet(table_path(tables_dir, "documents")))
    return placed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
