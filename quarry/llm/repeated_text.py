"""Remove text that also stands in an earlier document, found with suffix arrays.

Any two equal passages of ``size`` bytes have the same smallest hash of a short piece inside
them. Text is therefore cut into segments by that hash, which send every occurrence of a passage to
the same shard, and each shard is small enough to be sorted in memory. Where very many different
segments share a hash, as around a common phrase, their passages are sent one by one instead, each
by the hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarry.llm.batches import STRIDE, joined, raw_texts, span_hashes, with_package
from quarry.llm.suffix_array import permuted_common_prefixes, suffix_array
from quarry.session import table_path

PASSAGE_BYTES = 50
PIECE_BYTES = 20
# Text of one block of documents, and text of which one shard takes the segments.
BLOCK_BYTES, SHARD_BYTES = 2 << 20, 8 << 20
# Segments that are sorted in one suffix array.
SORTED_BYTES = 1 << 20
# Text of different segments with the same smallest hash, above which their passages part ways.
CROWDED_BYTES = 1 << 20
# The place of documents without an id: after all others.
NO_ID = np.iinfo(np.int64).max


def _least_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """For each passage of ``size`` bytes the smallest hash of a piece inside it."""
    piece = min(PIECE_BYTES, size)
    at = np.arange(len(data) - piece + 1)
    least, width, wanted = span_hashes(data, at, at + piece), 1, size - piece + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


class _Segments:
    """The passages of a block's documents, in runs that share the smallest piece hash.

    For each segment: ``key`` (that hash), ``start`` and ``count`` of its passages in ``data``,
    and the ``doc`` it lies in. Passages never cross documents. ``least`` is the smallest piece hash
    also after ``part`` has given single passages a key of their own.
    """

    def __init__(self, table: pa.Table, size: int):
        self.texts = [t for b in table.to_batches() for t in raw_texts(b)]
        self.data, self.starts = joined(self.texts)
        self.ids = pc.fill_null(table.column("doc_id"), NO_ID).to_numpy()
        lengths = np.diff(self.starts) - 1
        whole = lengths >= size
        opens = self.starts[:-1][whole]
        closes = (self.starts[:-1] + lengths - size + 1)[whole]  # the first places too late for a passage
        starts, keys, before = [], [], np.uint64(0)
        for at in range(0, len(self.data) - size + 1, STRIDE):
            least = _least_hashes(self.data[at : at + STRIDE + size - 1], size)
            changed = np.diff(least, prepend=before) != 0
            (a, b), (c, d) = (np.searchsorted(x, (at, at + len(least))) for x in (opens, closes))
            changed[opens[a:b] - at] = True
            edge = np.zeros(len(least), np.int32)
            edge[opens[a:b] - at] += 1
            edge[closes[c:d] - at] -= 1
            inside = np.cumsum(edge) + a - c > 0
            new = np.flatnonzero(changed & inside)
            starts.append(new + at)
            keys.append(least[new])
            before = least[-1]
        self.start, self.key = (np.concatenate([np.zeros(0, t), *x]) for x, t in ((starts, np.int64), (keys, np.uint64)))
        self.least = self.key
        self.doc = np.searchsorted(self.starts, self.start, "right") - 1
        last = (self.starts[1:] - size)[self.doc]  # a segment reaches to the next one or to its document's last passage
        self.count = np.minimum(np.append(self.start[1:], len(self.data)), last) - self.start
        self.size = size

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.start, self.start + self.count + self.size - 1)

    def part(self, crowded: np.ndarray) -> None:
        """Make every passage with one of these keys a segment of its own, whose key is its hash."""
        if not len(crowded):
            return
        alone = np.isin(self.key, crowded)
        parts = np.where(alone, self.count, 1)
        within = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        self.count = np.repeat(np.where(alone, 1, self.count), parts)
        self.start, self.doc, self.least = np.repeat(self.start, parts) + within, np.repeat(self.doc, parts), np.repeat(self.key, parts)
        self.key = np.where(np.repeat(alone, parts), self.hashes(), self.least)


def _table(schema: str, **columns) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    named = [x.split() for x in schema.split(", ")]
    return pa.table({n: pa.array(columns[n], kinds[k]) for n, k in named})


def _by_shard(keys: np.ndarray, shards: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The shards that sorted distinct keys go to, and the places of each one's keys."""
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    used, first = np.unique(shard[order], return_index=True)
    return used, np.split(order, first[1:]) if len(used) else []


KEYS = "shard long, block long, keys binary, several binary, sizes binary"
SHARED = "block long, shard long, shared binary, crowded binary"
SEGMENTS = "shard long, block long, docs binary, several binary, counts binary, hashes binary, keys binary, bytes binary, crowded binary"
EARLIEST = "block long, hashes binary, first binary, last binary, earliest binary, crowded binary"


def _distinct_keys(segments: _Segments) -> tuple[np.ndarray, np.ndarray]:
    """The block's segment keys in order, and whether each is in more than one document."""
    order = np.lexsort((segments.doc, segments.key))
    keys, docs = segments.key[order], segments.doc[order]
    distinct, first = np.unique(keys, return_index=True)
    last = np.append(first[1:], len(keys)) - 1
    return distinct, docs[first] != docs[last] if len(keys) else np.zeros(0, bool)


def _send_keys(docs: pa.Table, size: int, shards: int) -> pa.Table:
    segments = _Segments(docs, size)
    keys, several = _distinct_keys(segments)
    _, one = np.unique(segments.hashes(), return_index=True)
    sizes = np.bincount(np.searchsorted(keys, segments.key[one]), segments.count[one] + size - 1, len(keys))
    sizes = np.ceil(sizes / (2 * size)).astype("<u4")  # nearly all are 1, which compresses well
    used, places = _by_shard(keys, shards)
    block = docs.column("block")[0].as_py()
    short = (keys >> np.uint64(32)).astype("<u4")
    return _table(KEYS, shard=used, block=[block] * len(used), keys=[short[p].tobytes() for p in places], several=[np.packbits(several[p]).tobytes() for p in places], sizes=[sizes[p].tobytes() for p in places])


def _find_shared(table: pa.Table, size: int, limit: int) -> pa.Table:
    """Which keys of each block are also in another document, and which have segments of over ``limit``
    bytes in all blocks. Both are told from half of a key's bits: a few keys too many go on, and none too few."""
    keys = [np.frombuffer(k, "<u4") for k in table.column("keys").to_pylist()]
    several = [np.unpackbits(np.frombuffer(s, np.uint8), count=len(k)).astype(bool) for s, k in zip(table.column("several").to_pylist(), keys)]
    every, place, count = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    sizes = np.concatenate([np.frombuffer(s, "<u4") for s in table.column("sizes").to_pylist()])
    crowded = np.bincount(place, sizes, len(every)) * 2 * size > limit
    cuts = np.cumsum([len(k) for k in keys])[:-1]
    told = {"shared": (count[place] > 1) | np.concatenate(several), "crowded": crowded[place]}
    return _table(SHARED, block=table.column("block"), shard=table.column("shard"), **{n: [np.packbits(x).tobytes() for x in np.split(v, cuts)] for n, v in told.items()})


def _send_segments(docs: pa.Table, replies: pa.Table, size: int, shards: int) -> pa.Table:
    empty = _table(SEGMENTS, **{n.split()[0]: [] for n in SEGMENTS.split(", ")})
    if not docs.num_rows or not replies.num_rows:
        return empty
    segments = _Segments(docs, size)
    keys, _ = _distinct_keys(segments)
    told = dict(zip(replies.column("shard").to_pylist(), zip(*(replies.column(c).to_pylist() for c in ("shared", "crowded")))))
    shared, crowded = np.zeros((2, len(keys)), bool)
    for shard, places in zip(*_by_shard(keys, shards)):
        shared[places], crowded[places] = (np.unpackbits(np.frombuffer(x, np.uint8), count=len(places)) for x in told[int(shard)])
    segments.part(keys[shared & crowded])
    chosen = np.flatnonzero(shared[np.searchsorted(keys, segments.least)])
    hashes, ids = segments.hashes()[chosen], segments.ids[segments.doc[chosen]]
    order = np.lexsort((ids, hashes))
    _, first = np.unique(hashes[order], return_index=True)
    last = np.append(first[1:], len(order)) - 1
    one, several = chosen[order[first]], ids[order[first]] != ids[order[last]]
    own_ids, own_hashes = ids[order[first]], hashes[order[first]]
    used, places = _by_shard(segments.key[one], shards)
    data = segments.data.tobytes()
    parted = lambda p: np.unique(segments.least[p][segments.least[p] != segments.key[p]])
    cut = lambda p: b"".join([data[a : a + n + size - 1] for a, n in zip(segments.start[one[p]].tolist(), segments.count[one[p]].tolist())])
    return _table(
        SEGMENTS, shard=used, block=[docs.column("block")[0].as_py()] * len(used),
        docs=[own_ids[p].astype("<i8").tobytes() for p in places], several=[several[p].tobytes() for p in places],
        counts=[segments.count[one[p]].astype("<u4").tobytes() for p in places], hashes=[own_hashes[p].tobytes() for p in places],
        keys=[segments.key[one[p]].tobytes() for p in places], bytes=[cut(p) for p in places],
        crowded=[parted(one[p]).tobytes() for p in places],
    )


def earliest_documents(parts: list[bytes], docs: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """The smallest document of a part that holds each passage of ``size`` bytes, as runs of passages
    for which it is the same: the part, the first passage in it, the end, and the document.

    The parts are sorted in one suffix array, where equal passages are neighbours with
    ``size`` bytes in common.
    """
    lengths = np.array([len(p) for p in parts])
    data = np.frombuffer(b"\0".join([*parts, b""]), np.uint8)
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = data.astype(np.int64) + 2
    text[starts + lengths] = 1
    counts = lengths - size + 1
    places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
    owner = np.zeros(len(data), np.int64)
    owner[places] = np.repeat(docs, counts)
    whole = np.zeros(len(data), bool)
    whole[places] = True
    order = suffix_array(text, size)
    order = order[whole[order]]
    common = permuted_common_prefixes(data, order, size)
    first = np.flatnonzero(common[order] < size)
    earliest = np.zeros(len(data), np.int64)
    earliest[order] = np.repeat(np.minimum.reduceat(owner[order], first), np.diff(np.append(first, len(order))))
    earliest = earliest[places]
    part, begin = np.repeat(np.arange(len(parts)), counts), np.cumsum(counts) - counts
    new = np.flatnonzero((np.diff(earliest, prepend=-1) != 0) | (np.diff(part, prepend=-1) != 0))
    end = np.append(new[1:], len(part))
    return part[new], new - begin[part[new]], end - begin[part[new]], earliest[new]


def _sort_shard(table: pa.Table, size: int) -> tuple:
    """The runs of each distinct segment of a shard (their number, first passages, ends, earliest documents),
    and for every segment sent: its distinct one, the number of its block, and what was sent with it."""
    read = lambda c, kind: [np.frombuffer(x, kind) for x in table.column(c).to_pylist()]
    docs, several, counts, hashes, keys = (read(c, k) for c, k in (("docs", "<i8"), ("several", bool), ("counts", "<u4"), ("hashes", "<u8"), ("keys", "<u8")))
    sizes = [len(d) for d in docs]
    source = np.repeat(np.arange(len(sizes)), sizes)
    docs, several, counts, hashes, keys = map(np.concatenate, (docs, several, counts, hashes, keys))
    known: dict[bytes, int] = {}
    part = np.zeros(len(docs), np.int64)
    k = 0
    for own, data in zip(np.split(counts, np.cumsum(sizes)[:-1]), table.column("bytes").to_pylist()):
        at = 0
        for n in (own.astype(np.int64) + size - 1).tolist():
            part[k] = known.setdefault(data[at : at + n], len(known))
            at += n
            k += 1
    parts = list(known)
    del known, table
    least = np.full(len(parts), np.iinfo(np.int64).max)
    np.minimum.at(least, part, docs)
    own_key = np.zeros(len(parts), np.uint64)
    own_key[part] = keys
    by_key = np.argsort(own_key, kind="stable")
    total = np.cumsum([len(parts[k]) for k in by_key])
    begins = np.flatnonzero(np.diff(own_key[by_key], prepend=own_key[by_key[0]] + np.uint64(1)))
    groups = total[begins] // SORTED_BYTES
    cuts = begins[np.flatnonzero(np.diff(groups, prepend=-1))]  # equal keys stay together
    found = []
    for own in np.split(by_key, cuts[1:]):
        of, *runs = earliest_documents([parts[k] for k in own.tolist()], least[own], size)
        found.append((own[of], *runs))
    of, first, last, earliest = map(np.concatenate, zip(*found))
    order = np.argsort(of, kind="stable")
    runs = np.bincount(of, minlength=len(parts)), first[order], last[order], earliest[order]
    return runs, part, source, docs, several, hashes


def _answer(table: pa.Table, size: int) -> pa.Table:
    """For each block, runs of passages with the smallest document that holds them, where that matters."""
    blocks, crowded = table.column("block").to_pylist(), table.column("crowded").to_pylist()
    rows: dict[str, list] = {n.split()[0]: [] for n in EARLIEST.split(", ")}
    (runs, first, last, earliest), part, source, docs, several, hashes = _sort_shard(table, size)
    begin = np.cumsum(runs) - runs
    own = runs[part]
    at = np.arange(own.sum()) + np.repeat(begin[part] - np.cumsum(own) + own, own)
    segment = np.repeat(np.arange(len(part)), own)
    matters = several[segment] | (earliest[at] < docs[segment])
    at, segment = at[matters], segment[matters]
    for k, places in enumerate(np.split(np.arange(len(at)), np.searchsorted(source[segment], np.arange(1, len(blocks))))):
        if len(places):
            values = (blocks[k], hashes[segment[places]], first[at[places]].astype("<u4"), last[at[places]].astype("<u4"), earliest[at[places]], crowded[k])
            for column, value in zip(rows.values(), values):
                column.append(value.tobytes() if isinstance(value, np.ndarray) else value)
    return _table(EARLIEST, **rows)


def _remove(docs: pa.Table, replies: pa.Table, size: int, whole_characters: bool) -> pa.Table:
    segments = _Segments(docs, size)
    covered = np.zeros(len(segments.data) + 1, np.int32)
    if replies.num_rows:
        hashes, first, last, earliest = (np.concatenate([np.frombuffer(x, k) for x in replies.column(c).to_pylist()]) for c, k in (("hashes", "<u8"), ("first", "<u4"), ("last", "<u4"), ("earliest", "<i8")))
        segments.part(np.unique(np.frombuffer(b"".join(replies.column("crowded").to_pylist()), "<u8")))
        order = np.argsort(hashes, kind="stable")
        own = segments.hashes()
        low, high = (np.searchsorted(hashes[order], own, side) for side in ("left", "right"))
        runs = high - low
        at = order[np.arange(runs.sum()) + np.repeat(low - np.cumsum(runs) + runs, runs)]
        segment = np.repeat(np.arange(len(own)), runs)
        later = segments.ids[segments.doc[segment]] > earliest[at]
        at, start = at[later], segments.start[segment[later]]
        np.add.at(covered, start + first[at], 1)
        np.add.at(covered, start + last[at] + size - 1, -1)
    gone = np.cumsum(covered, out=covered)[:-1] > 0
    kept, spans = [], []
    for text, at in zip(segments.texts, segments.starts.tolist()):
        own = gone[at : at + len(text)]
        edge = np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0))
        spans.append([{"start": int(a), "end": int(b)} for a, b in edge.reshape(-1, 2)])
        kept.append(np.frombuffer(text, np.uint8)[~own].tobytes() if len(edge) else text)
    if whole_characters:
        kept = [t.decode(errors="ignore").encode() for t in kept]
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    found = {"doc_id": docs.column("doc_id"), "n_bytes": pa.array([len(t) for t in segments.texts], pa.int64()), "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())}
    return pa.table(found | {c: docs.column(c) for c in docs.column_names if c.startswith("other_")})


def remove_repeats(docs: DataFrame, size: int = PASSAGE_BYTES, whole_characters: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes, spans, kept, and the columns of
    ``docs`` that ``keep`` names.

    A byte is removed if it lies in a passage of ``size`` bytes that also starts in a document
    with a smaller doc_id. Texts are judged as given, as UTF-8 bytes, and ``kept`` may therefore
    break within a character, unless ``whole_characters`` drops what is left of it. ``spans`` lists the removed runs. Null text is empty; rows with
    the same doc_id never remove text from each other. A null doc_id counts as the largest long.

    Documents are dealt into blocks. Blocks first exchange the hashes of their segments, then the text of
    only those segments whose hash is in several documents, each distinct one once per block. Segments of a
    hash with over ``CROWDED_BYTES`` of text go as single passages, which spread over all shards.
    Shards sort these and answer with the earliest document of each passage.
    """
    others = {f"other_{k}": c for k, c in enumerate(keep)}
    rows = with_package(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *(F.col(c).alias(n) for n, c in others.items()))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks, shards = 1 + total // BLOCK_BYTES, 1 + total // SHARD_BYTES
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks))).repartition("block")
    limit = CROWDED_BYTES
    keys = rows.groupBy("block").applyInArrow(lambda t: _send_keys(t, size, shards), KEYS)
    shared = keys.groupBy("shard").applyInArrow(lambda t: _find_shared(t, size, limit), SHARED)
    segments = rows.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(lambda a, b: _send_segments(a, b, size, shards), SEGMENTS)
    earliest = segments.groupBy("shard").applyInArrow(lambda t: _answer(t, size), EARLIEST)
    result = StructType.fromDDL("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
    result = StructType(result.fields + [rows.schema[n] for n in others])
    found = rows.groupBy("block").cogroup(earliest.groupBy("block")).applyInArrow(lambda a, b: _remove(a, b, size, whole_characters), result)
    return found.withColumnsRenamed(others)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document because an earlier one has it, and a digest of the rest."""
    found = remove_repeats(spark.read.parquet(table_path(tables_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
