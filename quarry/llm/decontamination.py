"""Find and remove benchmark passages in training documents."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructType

from quarry.llm.batches import SMALL_SLICE_BYTES, joined, lowered, raw_texts, slices, span_hashes, with_package, word_bounds
from quarry.session import stored, table_path

WINDOW_WORDS = 10
# Benchmark text (bytes) whose windows are broadcast at once.
BROADCAST_BYTES = 8 << 20

# Words are runs of digits, letters and bytes beyond ASCII.
IS_WORD = np.zeros(256, bool)
IS_WORD[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _spelled(words: _Words | BenchmarkWindows, k: int, size: int) -> bytes:
    """The words of the window that starts with word ``k``, separated by spaces."""
    return b" ".join([words.data[a:b].tobytes() for a, b in zip(words.start[k : k + size], words.end[k : k + size])])


class _Words:
    """The words of several texts: lower-cased bytes, where each word lies, its text and its hash."""

    def __init__(self, texts: list[bytes]):
        data, starts = joined(texts)
        self.data = lowered(data)
        self.start, self.end = word_bounds(self.data, IS_WORD)
        self.text = np.searchsorted(starts, self.start, "right") - 1
        self.hash = span_hashes(self.data, self.start, self.end)
        self.count = np.bincount(self.text, minlength=len(texts))
        self.first = np.cumsum(self.count) - self.count

    def windows(self, size: int) -> np.ndarray:
        """A hash of the ``size`` words from each word on; windows past the last word are left out."""
        n = max(0, len(self.hash) - size + 1)
        total, step = np.zeros(n, np.uint64), np.uint64(0xC2B2AE3D27D4EB4F)
        for k in range(size):
            total = total * step + self.hash[k : k + n]
        return total

    def inside(self, size: int) -> np.ndarray:
        """Whether each window lies within one text."""
        n = max(0, len(self.hash) - size + 1)
        return self.text[:n] == self.text[size - 1 : size - 1 + n]

    spelled = _spelled


class BenchmarkWindows:
    """Hashes of the windows of benchmark items in order, and where each lies, to verify a hit by its words."""

    def __init__(self, items: list[tuple[str | None, str]], size: int):
        words = _Words([text.encode() for _, text in items])
        self.ids = [name for name, _ in items]
        self.data, self.start, self.end, self.text = words.data, *(x.astype(np.int32) for x in (words.start, words.end, words.text))
        self.by_size: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}
        sizes = np.minimum(words.count, size)
        for n in np.unique(sizes[sizes > 0]).tolist():
            at = np.flatnonzero(words.inside(n) & (sizes[words.text[: max(0, len(words.hash) - n + 1)]] == n))
            keys = words.windows(n)[at]
            order = np.lexsort((words.text[at], keys))
            keys, at = keys[order], at[order]
            new = (np.diff(keys, prepend=~keys[:1]) != 0) | (np.diff(words.text[at], prepend=-1) != 0)  # once for each item
            likely = np.zeros(1 << 20, bool)
            likely[keys >> np.uint64(44)] = True
            self.by_size[n] = keys[new], likely, at[new].astype(np.int32)

    spelled = _spelled

    def hits(self, words: _Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in a benchmark window, and the items found in each text."""
        edge, found = np.zeros(len(words.hash) + 1, np.int64), defaultdict(set)
        for n, (known, likely, places) in self.by_size.items():
            keys, verified = words.windows(n), {}
            at = np.flatnonzero(likely[keys >> np.uint64(44)])
            slot = np.minimum(np.searchsorted(known, keys[at]), len(known) - 1)
            same = (known[slot] == keys[at]) & words.inside(n)[at]
            for k, s in zip(at[same].tolist(), slot[same].tolist()):
                passage = words.spelled(k, n)
                if passage not in verified:
                    equal = places[s : np.searchsorted(known, known[s], "right")].tolist()
                    equal = [p for p in equal if self.spelled(p, n) == passage]
                    verified[passage] = equal and {self.ids[self.text[p]] for p in equal} - {None}
                if (items := verified[passage]) != []:
                    edge[k] += 1
                    edge[k + n] -= 1
                    found[int(words.text[k])] |= items
        return np.cumsum(edge[:-1]) > 0, found


def _scan(batches, windows, keep):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        words = _Words(raw_texts(batch))
        hit, found = windows.value.hits(words)
        places = [hit_words.tolist() for hit_words in _places(words, hit)]
        columns = {c: batch.column(c) for c in keep}
        if "hit_words" in batch.schema.names:  # found with an earlier part of the benchmark
            places = [sorted({*a, *b}) for a, b in zip(places, batch.column("hit_words").to_pylist())]
            for k, items in enumerate(batch.column("hit_items").to_pylist()):
                found[k] |= {*items}
        columns |= {"n_words": pa.array(words.count, pa.int64()), "hit_words": pa.array(places, pa.list_(pa.int32())), "hit_items": pa.array([sorted(found.get(k, ())) for k in range(batch.num_rows)], pa.list_(pa.string()))}
        yield pa.record_batch(list(columns.values()), list(columns))


def _places(words: _Words, hit: np.ndarray) -> list[np.ndarray]:
    """Per text, the numbers of its words that are hit."""
    at = np.flatnonzero(hit)
    cuts = np.searchsorted(words.text[at], np.arange(1, len(words.count)))
    return np.split(at - words.first[words.text[at]], cuts)


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with n_words, hit_words (numbers of the words inside a benchmark window) and
    hit_items (ids, as strings, of the items with a window in the document).

    A-Z is lower-cased; punctuation and white space only separate words. An item of fewer
    words than a window is one window. Null text and items without words give no hits; items
    without an id mark words as hit but can't be listed in hit_items;
    columns of ``docs`` named like the new ones are replaced. ``keep`` names the columns of
    ``docs`` to return (default: all).

    The windows of up to ``BROADCAST_BYTES`` of benchmark text are broadcast at once. A larger
    benchmark is cut into parts, each of which scans the documents in turn.
    """
    added = StructType().add("n_words", LongType()).add("hit_words", ArrayType(IntegerType())).add("hit_items", ArrayType(StringType()))
    docs = with_package(docs).drop(*added.names)
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).dropna(subset=["text"])
    parts = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BROADCAST_BYTES
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        windows = docs.sparkSession.sparkContext.broadcast(BenchmarkWindows([tuple(r) for r in rows], window))
        last = part == parts - 1
        names = [f.name for f in docs.schema if f.name not in added.names and (not last or keep is None or f.name in keep)]
        schema = StructType([docs.schema[c] for c in names] + added.fields)
        docs = docs.mapInArrow(lambda batches, w=windows, c=names: _scan(batches, w, c), schema)
        docs = docs if last else stored(docs, "benchmark-part")
    return docs


def _cut(batches):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        texts, out = raw_texts(batch), []
        words = _Words(texts)
        for k, (text, hit) in enumerate(zip(texts, batch.column("hit_words").to_pylist())):
            if hit:
                at = np.array(hit) + words.first[k]
                base = int(words.start[words.first[k]]) - _first_word(text)
                breaks = np.flatnonzero(np.diff(at) > 1)
                runs = zip(words.start[at[[0, *(breaks + 1)]]] - base, words.end[at[[*breaks, -1]]] - base)
                kept, done = [], 0
                for a, b in runs:
                    kept.append(text[done:a])
                    done = b
                text = b"".join([*kept, text[done:]])
            out.append(text.decode())
        column = pa.array(out, pa.string())
        column = pc.if_else(batch.column("text").is_valid(), column, None)
        yield batch.set_column(batch.schema.get_field_index("text"), "text", column)


def _first_word(text: bytes) -> int:
    return int(np.argmax(IS_WORD[lowered(np.frombuffer(text, np.uint8))]))


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, remove: str = "documents") -> DataFrame:
    """``docs`` without benchmark passages: ``remove`` whole "documents" that hold one, or only
    the "spans" from the first to the last word of each run of hit words."""
    columns = docs.columns
    found = find_benchmark(docs, benchmark, window)
    if remove == "documents":
        return found.where(F.size("hit_words") == 0).select(columns)
    return found.mapInArrow(_cut, found.schema).select(columns)


def benchmark_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark windows and which items they come from."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    found = find_benchmark(docs.select("doc_id", "text"), benchmark, keep=["doc_id"])
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("hit_items")).cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
