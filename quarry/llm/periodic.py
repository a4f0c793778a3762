"""Find and collapse text that repeats itself word for word, such as looping output or pasted lists.

A run is a longest stretch of words with a period: every word equals the one ``period`` places
earlier, and the stretch holds two periods at least.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from quarry.llm.batches import NOT_SPACE, SMALL_SLICE_BYTES, joined, mix, raw_texts, slices, span_hashes, with_package, word_bounds

MIN_WORDS = 12


def find_runs(words: list, min_words: int = MIN_WORDS) -> list[tuple[int, int, int]]:
    """All runs (start, period, length) of a sequence, in order.

    Words are appended one by one to a suffix automaton. Its suffix links form a tree whose path
    from the newest prefix to the root holds all suffixes; the tree is kept as a link-cut tree
    whose path segments are nodes that last occurred at the same place. Appending a word
    recolours the path. A segment of length L that last ended d words earlier, with d <= L,
    is a square of period d, and no shorter period fits, as its last occurrence would be nearer.
    The square's start is that of its run, and the last word at which it is met is the run's end.
    Takes time in proportion to n log n, whatever the repetitions, and about 70 bytes a word.
    """
    n = 2 * len(words) + 2
    size, link, one, to, left, right, up, seen = (array("i", bytes(4 * n)) for _ in range(8))
    more: dict[int, dict] = {}  # further transitions of states that have several
    numbers: dict = {}
    ends: dict[int, int] = {}
    last, states = 1, 1  # state 1 is the empty string, 0 stands for none
    for i, word in enumerate(words):
        word = numbers.setdefault(word, len(numbers) + 1)
        states += 1
        new, p, q = states, last, 0
        size[new] = i + 1
        while p:
            if one[p] == word:
                q = to[p]
                break
            if not one[p]:
                one[p], to[p] = word, new
            elif p in more:
                if q := more[p].get(word, 0):
                    break
                more[p][word] = new
            else:
                more[p] = {word: new}
            p = link[p]
        if not p:
            q = 1
        elif size[p] + 1 != size[q]:  # part of q's strings now occur once more: they become a state of their own
            states += 1
            part = states
            size[part], link[part], one[part], to[part] = size[p] + 1, link[q], one[q], to[q]
            if q in more:
                more[part] = more[q].copy()
            while p:
                if one[p] == word:
                    if to[p] != q:
                        break
                    to[p] = part
                elif p in more and more[p].get(word) == q:
                    more[p][word] = part
                else:
                    break
                p = link[p]
            link[q] = part
            left[part], left[q], up[part] = left[q], part, q  # just above q on its segment
            if left[part]:
                up[left[part]] = part
            q = part
        link[new] = up[new] = q
        last = below = new
        while q:
            while True:  # rotate q to the root of its segment's splay tree
                p = up[q]
                if left[p] != q and right[p] != q:
                    break
                g = up[p]
                inner = left[g] == p or right[g] == p
                for x in ((p, q) if (left[g] == p) == (left[p] == q) else (q, q)) if inner else (q,):
                    y = up[x]
                    z = up[y]
                    if left[y] == x:
                        child = left[y] = right[x]
                        right[x] = y
                    else:
                        child = right[y] = left[x]
                        left[x] = y
                    if child:
                        up[child] = y
                    if left[z] == y:
                        left[z] = x
                    elif right[z] == y:
                        right[z] = x
                    else:
                        seen[x] = seen[y]
                    up[y], up[x] = x, z
            distance = i - seen[q]
            if distance <= size[q]:
                ends[(i - distance - size[q] + 1) * n + distance] = i
            if right[q]:
                seen[right[q]] = seen[q]
            right[q] = below
            below, q = q, up[q]
        seen[below] = i
    found = ((*divmod(key, n), end) for key, end in ends.items())
    return sorted((start, period, end - start + 1) for start, period, end in found if end - start + 1 >= min_words)


def _repeating(hashes: np.ndarray, text: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Stretches of words outside which no run of ``min_words`` can lie, as (first word, end).

    In a run all but two at most of its three-word windows occur again in it, as a window either
    has a period before it or one after it, unless it lies across the middle of a bare square.
    """
    n = len(hashes) - 2
    if n < 1:
        return []
    inside = np.flatnonzero(text[:n] == text[2:])
    step = np.uint64(0xC2B2AE3D27D4EB4F)
    keys = mix((hashes[inside] * step + hashes[inside + 1]) * step + hashes[inside + 2]) + text[inside].astype(np.uint64) * step
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    at = inside[again]
    if not len(at):
        return []
    cuts = np.flatnonzero((np.diff(at) > 3) | (np.diff(text[at]) > 0)) + 1
    first, end = at[[0, *cuts]], at[[*(cuts - 1), -1]] + 3
    return [(a, b) for a, b in zip(first.tolist(), end.tolist()) if b - a >= min_words]


def _scan(batches, min_words):
    run = pa.struct([("start", pa.int64()), ("period", pa.int64()), ("length", pa.int64())])
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        data, starts = joined(raw_texts(batch), b"\n")
        first, end = word_bounds(data, NOT_SPACE)
        text = np.searchsorted(starts, first, "right") - 1
        counts = np.bincount(text, minlength=batch.num_rows)
        before = np.cumsum(counts) - counts
        kept, found = np.ones(len(first), bool), [[] for _ in range(batch.num_rows)]
        for a, b in _repeating(span_hashes(data, first, end), text, min_words):
            k = int(text[a])
            words = data[first[a] : end[b - 1]].tobytes().split()
            for start, period, length in find_runs(words, min_words):
                kept[a + start + period : a + start + length] = False
                found[k].append({"start": int(a - before[k]) + start, "period": period, "length": length})
        collapsed = _joined_words(data, first[kept], end[kept], text[kept], batch.num_rows)
        yield pa.record_batch([batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(found, pa.list_(run)), collapsed], ["doc_id", "n_words", "runs", "collapsed"])


def _joined_words(data: np.ndarray, first: np.ndarray, end: np.ndarray, text: np.ndarray, n: int) -> pa.Array:
    """The given words of each of ``n`` texts, with one space between them."""
    spaced = np.append(text[1:] == text[:-1], False)[: len(text)]
    data = data.copy()
    data[end[spaced]] = 0x20
    end = end + spaced
    edge = np.zeros(len(data) + 1, np.int8)
    edge[first] += 1
    edge[end] -= 1
    offsets = np.zeros(n + 1, np.int64)
    np.cumsum(np.bincount(text, end - first, n), out=offsets[1:])
    chars = data[np.cumsum(edge[:-1], dtype=np.int8) > 0]
    return pa.Array.from_buffers(pa.string(), n, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(chars)])


def periodic_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per document: doc_id, n_words, runs (start, period and length in words, in order)
    and collapsed (the words joined by one space, with each run cut down to its first period).

    Words are split at ASCII white space and compared exactly. Runs shorter than ``min_words``
    are left alone. Null and empty texts have no words, no runs and an empty collapsed text. Rows
    are treated one by one, so repeated or missing ids don't matter, and an empty table gives
    an empty result. Every document is searched whole. A task holds about 1 MB of text, or one
    longer document and, for the stretches of it that repeat, about 70 bytes a word.
    """
    run = StructType().add("start", LongType()).add("period", LongType()).add("length", LongType())
    rows = with_package(docs).select("doc_id", F.col("text").cast("string").alias("text"))
    schema = StructType([rows.schema["doc_id"]]).add("n_words", LongType()).add("runs", ArrayType(run)).add("collapsed", StringType())
    return rows.mapInArrow(lambda batches: _scan(batches, min_words), schema)


def run_digests(found: DataFrame) -> DataFrame:
    """From the rows of :func:`periodic_runs`: the number of runs, the longest one (of equals the
    first, then that of the shortest period) and SHA-256 digests of all runs and of the collapsed text."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    start, length, period = -longest["start"], longest["length"], -longest["period"]
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        start.alias("start"),
        length.alias("length"),
        period.alias("period"),
        (F.floor(1000 * length / period)).alias("exponent_milli"),
        F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
