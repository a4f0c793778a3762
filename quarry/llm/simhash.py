"""Near-duplicate documents by SimHash fingerprints within a Hamming distance."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from quarry.llm.batches import SMALL_SLICE_BYTES, raw_texts, slices, with_package
from quarry.llm.components import connected_components
from quarry.session import stored, table_path

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
# Distinct fingerprints in one block bucket up to which pairs are compared one by one.
PAIRWISE_BUCKET = 500


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text: a bit is set if over half the shingle hashes set it.

    Words are split at ASCII white space after lower-casing A-Z. A text of fewer words than
    a shingle has one shingle, its whole word sequence; a text without words has hash 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    digest = functools.partial(xxhash.xxh64_intdigest, seed=SEED)
    runs = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    hashes, counts, n = map(digest, map(b" ".join, runs)), np.zeros(64, np.int64), 0
    while len(part := np.fromiter(itertools.islice(hashes, 1 << 16), "<u8")):
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(batches, shingle):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        values = np.array([fingerprint(t, shingle) for t in raw_texts(batch)], np.uint64)
        names = batch.schema.names[:-1]
        yield pa.record_batch([*batch.columns[:-1], pa.array(values.view(np.int64))], [*names, "bits"])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``keep``, bits (the fingerprint as a signed long). Null text counts as empty."""
    rows = with_package(docs).select(F.col("doc_id").cast("long"), *keep, "text")
    schema = StructType(rows.schema.fields[:-1]).add("bits", LongType())
    return rows.mapInArrow(lambda batches: _fingerprints(batches, shingle), schema)


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def close_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Edges (a, b) that connect all distinct fingerprints within ``max_distance`` bits.

    The 64 bits are cut into ``max_distance + 2`` blocks, so close fingerprints agree on
    two blocks at least. They are joined on every pair of blocks and the distance is
    verified. A bucket of very many fingerprints isn't compared pair by pair: its members
    meet at the values half the distance away from each, which links exactly those within
    the distance and grows in proportion to the bucket.
    """
    blocks = max_distance + 2
    cuts = [64 * k // blocks for k in range(blocks + 1)]
    masks = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    pairs = [_signed(x | y) for x, y in itertools.combinations(masks, 2)]
    keyed = prints.select("bits", F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(m)) for m in pairs))).alias("blocks", "value"))
    sizes = keyed.groupBy("blocks", "value").count().where("count > 1")
    keyed = keyed.join(sizes, ["blocks", "value"])
    left = keyed.where(F.col("count") <= PAIRWISE_BUCKET)
    right = left.select("blocks", "value", F.col("bits").alias("other"))
    near = F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= max_distance
    compared = left.join(right, ["blocks", "value"]).where((F.col("bits") < F.col("other")) & near).select(F.col("bits").alias("a"), F.col("other").alias("b"))

    low, high = max_distance // 2, max_distance - max_distance // 2
    flips = [(_signed(sum(1 << k for k in ks)), r <= low) for r in range(high + 1) for ks in itertools.combinations(range(64), r)]
    around = F.explode(F.array(*(F.struct(F.lit(m).cast("long").alias("flip"), F.lit(inner).alias("inner")) for m, inner in flips)))
    crowded = keyed.where(F.col("count") > PAIRWISE_BUCKET).select("bits").distinct().select("bits", around.alias("x"))
    crowded = crowded.select("bits", F.col("bits").bitwiseXOR(F.col("x.flip")).alias("meet"), "x.inner")
    centre = crowded.where("inner").groupBy("meet").agg(F.min("bits").alias("b"))
    met = crowded.join(centre, "meet").where("bits != b").select(F.col("bits").alias("a"), "b")
    return compared.union(met)


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, keep: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``keep``, bits, component_id (the smallest doc_id reachable over
    links) and component_bits (a fingerprint that stands for the group, also where ids are missing).

    Documents link when their fingerprints differ in at most ``max_distance`` bits. Equal
    fingerprints are one node, so a large group of copies costs one row. Rows repeated in
    ``docs`` are repeated in the result; an empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle, keep), "fingerprints")
    distinct = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_doc")), "distinct-fingerprints")
    roots = connected_components(close_fingerprints(distinct.select("bits"), max_distance))
    grouped = distinct.join(roots, distinct.bits == roots.node, "left").select("bits", "first_doc", F.coalesce("root", "bits").alias("root"))
    grouped = stored(grouped, "components")
    smallest = grouped.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    members = stored(grouped.join(smallest, "root").select("bits", "component_id", F.col("root").alias("component_bits")), "members")
    return prints.join(members, "bits").select("doc_id", *keep, "bits", "component_id", "component_bits")


def simhash_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = near_duplicates(docs)
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")
