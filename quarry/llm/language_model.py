"""Score texts with a hashed maximum-entropy language model.

Words fall into 256 buckets by their hash: 16 classes of 16 members. The model gives the
probability of a word's class, then of its member in the class, each a softmax over features
of the words before it, and last that of the word in its bucket from exact corpus counts.
Over all words, including those never seen, the probabilities add up to 1.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import NOT_SPACE, held_out, joined, lowered, raw_texts, slices, span_hashes, with_package, word_bounds
from quarry.session import stored, table_path

CLASSES = MEMBERS = 16
CONTEXTS = 1024
# The features of a word: a constant, the word before it, and the word before that.
FEATURES = 1 + 2 * CONTEXTS
# Each turn learns from another part of the training texts; together they cover all.
TURNS = 3
BATCH_WORDS, RATE = 1 << 15, 0.5
END = np.uint64(0x5851F42D4C957F2D)
# So many of the most frequent words go to every task; all others are counted by a join.
FREQUENT_WORDS = 1 << 18


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, with an end mark after each text, and the number of tokens per text."""
    data, starts = joined(texts, b"\n")
    data = lowered(data)
    first, end = word_bounds(data, NOT_SPACE)
    counts = np.bincount(np.searchsorted(starts, first, "right") - 1, minlength=len(texts))
    return np.insert(span_hashes(data, first, end), np.cumsum(counts), END), counts + 1


def _contexts(words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each token the hashed word before it, and the one before that; before a text stand end marks."""
    context = ((words >> np.uint64(20)) % np.uint64(CONTEXTS)).astype(np.int16)
    start = np.cumsum(sizes) - sizes
    found = np.stack([np.roll(context, 1), np.roll(context, 2)])
    blank = int(END >> np.uint64(20)) % CONTEXTS
    found[:, start] = blank
    found[1, start[sizes > 1] + 1] = blank
    return found


def _features(contexts: np.ndarray) -> np.ndarray:
    """The numbers of the three features of each token."""
    before, skip = contexts.astype(np.int64)
    return np.stack([np.zeros(len(before), np.int64), 1 + before, 1 + CONTEXTS + skip])


def _softmax(logits: np.ndarray) -> np.ndarray:
    logits = np.exp(logits - logits.max(1, keepdims=True))
    return logits / logits.sum(1, keepdims=True)


def empty_model() -> tuple[np.ndarray, np.ndarray]:
    """Weights of the classes by feature, and of the members by feature and class."""
    return np.zeros((FEATURES, CLASSES), np.float32), np.zeros((FEATURES * CLASSES, MEMBERS), np.float32)


def _targets(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    bucket = (words >> np.uint64(56)).astype(np.int64)
    return bucket // MEMBERS, bucket % MEMBERS


def _levels(model, features: np.ndarray, words: np.ndarray):
    """For both levels of the model: weights, the rows that matter to each token, and the right column."""
    group, member = _targets(words)
    return (model[0], features, group), (model[1], features * CLASSES + group, member)


def bucket_log10(model, words: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The log10 probability of each token's bucket."""
    contexts, out = _contexts(words, sizes), np.zeros(len(words))
    for at in range(0, len(words), BATCH_WORDS):
        part = slice(at, at + BATCH_WORDS)
        for weights, rows, right in _levels(model, _features(contexts[:, part]), words[part]):
            logits = weights[rows[0]] + weights[rows[1]] + weights[rows[2]]
            top = logits.max(1)
            out[part] += logits[np.arange(len(right)), right] - top - np.log(np.exp(logits - top[:, None]).sum(1))
    return out / np.log(10)


def learn(model, squares, words: np.ndarray, sizes: np.ndarray) -> None:
    """Gradient steps on the tokens, in place, each scaled by the squares of earlier gradients."""
    contexts = _contexts(words, sizes)
    for at in range(0, len(words), BATCH_WORDS):
        part = slice(at, at + BATCH_WORDS)
        for (weights, rows, right), past in zip(_levels(model, _features(contexts[:, part]), words[part]), squares):
            slope = -_softmax(weights[rows[0]] + weights[rows[1]] + weights[rows[2]])
            slope[np.arange(len(right)), right] += 1
            for own in rows:
                order = np.argsort(own, kind="stable")
                first = np.flatnonzero(np.diff(own[order], prepend=-1))
                touched, step = own[order[first]], np.add.reduceat(slope[order], first)
                past[touched] += step * step
                weights[touched] += RATE * step / np.sqrt(past[touched] + 1)


def _learned(batches, model):
    """What a task's texts change in the model: a row for each slice of the weights, and the token count."""
    own, squares, seen = [w.copy() for w in model.value], [np.zeros_like(w) for w in model.value], 0
    for batch in slices(batches):
        words, sizes = tokens(raw_texts(batch))
        learn(own, squares, words, sizes)
        seen += len(words)
    if seen:
        change = np.concatenate([((a - b) * seen).ravel() for a, b in zip(own, model.value)])
        parts = [x.astype("<f8").tobytes() for x in np.array_split(change, 64)]
        yield pa.record_batch([pa.array(range(64), pa.int32()), pa.array(parts, pa.binary()), pa.array([seen] * 64, pa.int64())], ["part", "change", "seen"])


def _added(batches):
    """Sum the changes of each part that reach this task."""
    total: dict[int, list] = {}
    for batch in batches:
        for part, change, seen in zip(*(c.to_pylist() for c in batch.columns)):
            value = np.frombuffer(change, "<f8")
            known = total.setdefault(part, [np.zeros(len(value)), 0])
            known[0] += value
            known[1] += seen
    if total:
        yield pa.record_batch([pa.array([*total], pa.int32()), pa.array([v.tobytes() for v, _ in total.values()], pa.binary()), pa.array([n for _, n in total.values()], pa.int64())], ["part", "change", "seen"])


def train(texts: DataFrame, turns: int = TURNS):
    """Fit the model to ``texts`` (doc_id, text) by distributed gradient updates.

    In each turn every task starts from the shared weights and takes gradient steps through its
    texts; the changes, weighted by tokens, are averaged part by part in parallel.
    """
    model, shape = empty_model(), "part int, change binary, seen long"
    for turn in range(turns):
        shared = texts.sparkSession.sparkContext.broadcast(model)
        own = texts.where(F.pmod(F.xxhash64("doc_id"), F.lit(turns)) == turn).select("text")
        changes = own.mapInArrow(lambda b, m=shared: _learned(b, m), shape)
        rows = sorted(changes.repartition("part").mapInArrow(_added, shape).collect())
        if rows:
            change = np.concatenate([np.frombuffer(r.change, "<f8") / r.seen for r in rows]).astype(np.float32)
            cut = model[0].size
            model = model[0] + change[:cut].reshape(model[0].shape), model[1] + change[cut:].reshape(model[1].shape)
    return model


def _word_counts(batches):
    for batch in slices(batches):
        words, counts = np.unique(tokens(raw_texts(batch))[0], return_counts=True)
        yield pa.record_batch([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


def count_words(texts: DataFrame) -> DataFrame:
    """word (its hash) and n, over every text and its end mark."""
    rows = with_package(texts).select("text").mapInArrow(_word_counts, "word long, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _scored(batches, model, frequent):
    """Per text: tokens, log10 probability of its buckets, tokens per bucket, what the frequent words
    add to the count-based scores, and all its other words."""
    known, log_counts = frequent.value
    for batch in slices(batches):
        words, sizes = tokens(raw_texts(batch))
        first = np.cumsum(sizes) - sizes
        slot = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
        found = known[slot] == words if len(known) else np.zeros(len(words), bool)
        logs = np.where(found, log_counts[slot], 0.0) if len(known) else np.zeros(len(words))
        room = model.value[2][(words >> np.uint64(56)).astype(np.int64)]
        others = np.split(words[~found].view(np.int64), np.cumsum(np.add.reduceat(~found, first, dtype=np.int64))[:-1])
        columns = {
            "doc_id": batch.column("doc_id"),
            "n_tokens": pa.array(sizes),
            "n_known": pa.array(np.add.reduceat(found, first, dtype=np.int64)),
            "log_counts": pa.array(np.add.reduceat(logs, first)),
            "log_buckets": pa.array(np.add.reduceat(bucket_log10(model.value, words, sizes) - room, first)),
            "others": pa.array(others, pa.list_(pa.int64())),
        }
        yield pa.record_batch(list(columns.values()), list(columns))


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_known, train_tokens, base_score and score.

    Both take doc_id and text. Words are runs of anything but ASCII white space, with A-Z in
    lower case, and each text has one end token more; null text counts as empty. ``base_score`` is
    the log10 probability of the text by add-one word counts of ``training``, ``score`` that by
    the model. An empty training table leaves every word unknown.
    """
    spark = docs.sparkSession
    counts = stored(count_words(training), "word-counts")
    buckets = counts.groupBy(F.shiftrightunsigned("word", 56).alias("bucket")).agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()
    room = np.ones(CLASSES * MEMBERS)
    for bucket, n, v in buckets:
        room[bucket] += n + v
    total, distinct = sum(r.n for r in buckets), sum(r.v for r in buckets)
    least = counts.groupBy("n").count().orderBy(F.desc("n"))
    limit, held = 1, 0
    for n, words in least.toLocalIterator():  # at most as many different counts as the square root of the corpus
        held += words
        if held > FREQUENT_WORDS:
            limit = n + 1
            break
    top = counts.where(F.col("n") >= limit).toArrow()
    words = top.column("word").to_numpy().view(np.uint64)
    order = np.argsort(words)
    frequent = spark.sparkContext.broadcast((words[order], np.log10(top.column("n").to_numpy()[order] + 1.0)))
    model = spark.sparkContext.broadcast((*train(training), np.log10(room)))

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shape = "doc_id long, n_tokens long, n_known long, log_counts double, log_buckets double, others array<long>"
    found = stored(rows.mapInArrow(lambda b: _scored(b, model, frequent), shape).withColumn("row", F.monotonically_increasing_id()), "scored")
    rare = found.select("row", F.explode("others").alias("word")).groupBy("row", "word").count()
    rare = rare.join(counts.where(F.col("n") < limit), "word")
    rare = rare.groupBy("row").agg(F.sum("count").alias("more"), F.sum(F.col("count") * F.log10(F.col("n") + 1)).alias("more_logs"))
    log_counts = F.col("log_counts") + F.coalesce("more_logs", F.lit(0.0))
    return found.drop("others").join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (log_counts - F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))).alias("base_score"),
        (log_counts + F.col("log_buckets")).alias("score"),
    )


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of every document, learned from the six sevenths that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    found = score_texts(docs, docs.where(~held_out(7)))
    return found.select("doc_id", held_out(7).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
