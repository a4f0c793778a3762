"""Token files: ids of every document, compressed one by one with a shared dictionary."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.batches import slices, with_package
from quarry.llm.tokens import encoder, forget_words, read_tokenizer
from quarry.session import fresh_dir, table_path

END_ID = 2
# The dictionary is trained on about so many documents, of each at most so many ids.
DICTIONARY_DOCUMENTS, DICTIONARY_IDS = 2_000, 4_096
DICTIONARY_BYTES = 64 << 10
BLOCKS = "shard int, first_in_shard long, doc_ids array<long>, n_tokens array<long>, ends array<long>, frames binary, dictionary_sha256 string"


def _texts(batch: pa.RecordBatch) -> list[str]:
    return [t or "" for t in batch.column("text").to_pylist()]


def _samples(batches, tokenizer):
    for batch in slices(batches):
        ids = encoder(tokenizer).encode(_texts(batch))
        yield pa.record_batch([pa.array([x[: 4 * DICTIONARY_IDS] for x in ids], pa.binary())], ["ids"])


def train_dictionary(docs: DataFrame, tokenizer) -> bytes:
    """A zstandard dictionary for id arrays, from a bounded sample of documents chosen by a hash of
    their ids. With too little text to train on, the sample itself is the dictionary."""
    n = max(1, docs.count())
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(n)) < DICTIONARY_DOCUMENTS).select("text")
    samples = sorted(r.ids for r in chosen.mapInArrow(lambda b: _samples(b, tokenizer), "ids binary").toLocalIterator())
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def _blocks(batches, tokenizer, dictionary, end_id):
    compress = zstandard.ZstdCompressor(level=1, dict_data=_dictionary(dictionary.value)).compress
    name, shard, first = hashlib.sha256(dictionary.value).hexdigest(), TaskContext.get().partitionId(), 0
    end = np.array([end_id], "<u4").tobytes()
    for batch in slices(batches):
        ids = [x + end for x in encoder(tokenizer).encode(_texts(batch))]
        frames = [compress(x) for x in ids]
        counts = [len(x) // 4 for x in ids]
        row = {"shard": shard, "first_in_shard": first, "doc_ids": batch.column("doc_id").to_pylist(), "n_tokens": counts, "ends": np.cumsum([len(x) for x in frames]), "frames": b"".join(frames), "dictionary_sha256": name}
        first += sum(counts)
        yield pa.record_batch([pa.array([v], t) for v, t in zip(row.values(), (pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.binary(), pa.string()))], list(row))
    forget_words()


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = END_ID) -> None:
    """Write the ids of every document, each with ``end_id`` at its end, in ascending order of doc_id.

    ``path`` gets two tables. ``dictionary`` holds the dictionary and its SHA-256. ``blocks``
    holds runs of documents of about 4 MB of text: the zstandard frames one after another,
    and the index to get at a single one (ids, token counts, and where each frame ends).
    Blocks are in order within a shard, and shards follow each other. Null text is empty; an
    empty table gives tables without blocks.
    """
    spark = docs.sparkSession
    tokenizer = read_tokenizer(spark, tokenizer_file)
    rows = with_package(docs).select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    content = train_dictionary(rows, tokenizer)
    spark.createDataFrame([(hashlib.sha256(content).hexdigest(), bytearray(content))], "sha256 string, content binary").coalesce(1).write.parquet(f"{path}/dictionary")
    dictionary = spark.sparkContext.broadcast(content)
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda b: _blocks(b, tokenizer, dictionary, end_id), BLOCKS).write.parquet(f"{path}/blocks")


def _read(batches, dictionaries):
    readers = {name: zstandard.ZstdDecompressor(dict_data=_dictionary(content)) for name, content in dictionaries.value.items()}
    for batch in batches:
        for row in batch.to_pylist():
            reader = readers[row["dictionary_sha256"]]
            ends, counts = row["ends"], row["n_tokens"]
            ids = [reader.decompress(row["frames"][a:b]) for a, b in zip([0, *ends], ends)]
            starts = row["first"] + np.cumsum([0, *counts[:-1]], dtype=np.int64)
            yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), pa.array(starts), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())], ["doc_id", "start", "n_tokens", "ids"])


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read token files back: doc_id, start (ids of all documents before it), n_tokens, and ids as
    little-endian unsigned 32-bit integers. Filters on doc_id don't reach the files; see
    :func:`read_documents` for single documents."""
    blocks = spark.read.parquet(f"{path}/blocks")
    sizes = blocks.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, n: a + n)).alias("size"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    shards = sizes.select("shard", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    placed = blocks.join(F.broadcast(shards), "shard").withColumn("first", F.col("before") + F.col("first_in_shard"))
    return _decoded(placed, path)


def read_documents(spark: SparkSession, path: str, doc_ids: list[int]) -> DataFrame:
    """The ids of a few documents: only blocks that hold them are read, and only their frames are
    decompressed. ``start`` counts from the start of the shard."""
    wanted = F.array(*(F.lit(int(x)).cast("long") for x in doc_ids))
    blocks = spark.read.parquet(f"{path}/blocks").where(F.arrays_overlap("doc_ids", wanted))
    cut = F.explode(F.arrays_zip("doc_ids", "n_tokens", "ends", F.concat(F.array(F.lit(0).cast("long")), "ends").alias("begins")))
    one = blocks.select("first_in_shard", "frames", "dictionary_sha256", cut.alias("x")).where(F.array_contains(wanted, F.col("x.doc_ids")))
    size = (F.col("x.ends") - F.col("x.begins")).cast("int")
    frame = F.expr("substring(frames, cast(x.begins as int) + 1, cast(x.ends - x.begins as int))")
    return _decoded(one.select(F.col("first_in_shard").alias("first"), F.array("x.doc_ids").alias("doc_ids"), F.array("x.n_tokens").alias("n_tokens"), F.array(size.cast("long")).alias("ends"), frame.alias("frames"), "dictionary_sha256"), path)


def _decoded(blocks: DataFrame, path: str) -> DataFrame:
    spark = blocks.sparkSession
    dictionaries = {r.sha256: bytes(r.content) for r in spark.read.parquet(f"{path}/dictionary").collect()}
    for name, content in dictionaries.items():
        if hashlib.sha256(content).hexdigest() != name:
            raise ValueError(f"{path}/dictionary doesn't match its hash {name}")
    shared = spark.sparkContext.broadcast(dictionaries)
    return blocks.select("first", "doc_ids", "n_tokens", "ends", "frames", "dictionary_sha256").mapInArrow(lambda b: _read(b, shared), "doc_id long, start long, n_tokens long, ids binary")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and return place and checksum of each."""
    path = fresh_dir(spark, "token-files")
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
