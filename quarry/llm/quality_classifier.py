"""Quality scores by naive Bayes support vectors on n-gram indicators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import NOT_SPACE, SMALL_SLICE_BYTES, held_out, joined, mix, raw_texts, slices, span_hashes, with_package, word_bounds
from quarry.session import bounded_broadcast, table_path

BUCKETS = 1 << 16
# Text whose n-grams are listed at once; only a long document has more.
PART_BYTES = 2 * SMALL_SLICE_BYTES
# Labelled documents, chosen by a hash of their ids, that the linear model is fitted on (on average).
FITTED_DOCUMENTS = 8_000
PASSES, COST = 12, 1.0


def indicators(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram buckets of each text, one text after another, and how many each has.

    N-grams are those of three bytes, and pairs of words, where a pair of equal words counts
    as a repetition, whatever the word.
    """
    data, starts = joined(texts)

    def marked(owner: np.ndarray, codes: np.ndarray) -> np.ndarray:
        return owner.astype(np.uint64) * np.uint64(BUCKETS) + codes % np.uint64(BUCKETS)

    found, parts = [], range(0, len(data) - 2, PART_BYTES)
    for at in parts:
        wide = data[at : at + PART_BYTES + 2].astype(np.uint64)
        inside = np.flatnonzero((wide[1:-1] != 0) & (wide[2:] != 0) & (wide[:-2] != 0))
        codes = mix(wide[:-2] << np.uint64(16) | wide[1:-1] << np.uint64(8) | wide[2:])
        marks = marked(np.searchsorted(starts, inside + at, "right") - 1, codes[inside])
        found.append(marks if len(parts) == 1 else np.unique(marks))
    first, end = word_bounds(data, NOT_SPACE & (np.arange(256) > 0))
    words, owner = span_hashes(data, first, end), np.searchsorted(starts, first, "right") - 1
    near = owner[1:] == owner[:-1]
    pairs = np.where(words[1:] == words[:-1], np.uint64(1), mix(words[1:] * np.uint64(3) + words[:-1]))[near]
    found = np.unique(np.concatenate([*found, marked(owner[1:][near], pairs)]))
    return (found % np.uint64(BUCKETS)).astype(np.int64), np.bincount((found // np.uint64(BUCKETS)).astype(np.int64), minlength=len(texts))


def _class_counts(batches):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        good = np.array(batch.column("good").to_pylist(), bool)
        used, sizes = indicators(raw_texts(batch))
        marks = np.repeat(good, sizes)
        counts = [np.bincount(used[m], minlength=BUCKETS) for m in (marks, ~marks)]
        some = np.flatnonzero(counts[0] + counts[1])
        yield pa.record_batch([pa.array(some), pa.array(counts[0][some]), pa.array(counts[1][some])], ["bucket", "good", "bad"])


def _examples(batches):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        used, sizes = indicators(raw_texts(batch))
        rows = [x.astype("<i4").tobytes() for x in np.split(used, np.cumsum(sizes)[:-1])]
        yield pa.record_batch([batch.column("good"), pa.array(rows, pa.binary())], ["good", "used"])


def dual_coordinate_descent(rows: list[np.ndarray], scale: np.ndarray, signs: np.ndarray, passes: int = PASSES, cost: float = COST) -> np.ndarray:
    """Weights of a linear hinge-loss model on indicator rows whose entries are scaled by bucket and
    whose length is brought to 1. The last weight is the constant. Rows of the rarer class cost more."""
    weights, alpha = np.zeros(len(scale) + 1), np.zeros(len(rows))
    share = np.where(signs > 0, (signs > 0).mean(), (signs < 0).mean())
    limit = 0.5 * cost / np.maximum(share, 1e-9)
    values = [_unit(scale, r) for r in rows]
    rng = np.random.default_rng(7)
    for _ in range(passes):
        for k in rng.permutation(len(rows)):
            row, value, sign = rows[k], values[k], signs[k]
            slope = sign * (weights[row] @ value + weights[-1]) - 1
            new = min(max(alpha[k] - slope / (value @ value + 1), 0.0), limit[k])
            if step := (new - alpha[k]) * sign:
                weights[row] += step * value
                weights[-1] += step
                alpha[k] = new
    return weights


def _unit(scale: np.ndarray, row: np.ndarray) -> np.ndarray:
    value = scale[row]
    return value / (np.sqrt(value @ value) + 1e-12)


def margins(used: np.ndarray, sizes: np.ndarray, scale: np.ndarray, weights: np.ndarray) -> np.ndarray:
    owner = np.repeat(np.arange(len(sizes)), sizes)
    value = scale[used]
    total = np.bincount(owner, value * weights[used], len(sizes))
    return total / (np.sqrt(np.bincount(owner, value * value, len(sizes))) + 1e-12) + weights[-1]


def fit_logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and constant that turn margins into probabilities, with targets drawn in from 0 and 1."""
    n1, n0 = good.sum(), (~good).sum()
    target = np.where(good, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x, w = np.stack([margin, np.ones(len(margin))], 1), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 1e-3 * np.eye(2), x.T @ (p - target) + 1e-3 * w * [1, 0])
        w -= np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def fit_quality(labelled: DataFrame, fitted_documents: int = FITTED_DOCUMENTS):
    """A model from ``labelled`` (doc_id, text, good): bucket scales, weights and the logistic curve.

    The class counts behind the scales come from every labelled row. The weights are fitted on
    about ``fitted_documents`` of them, a fifth of which is set aside to fit the curve. With one
    class only, the score is that class's for every text; without labels it is 0.5.
    """
    rows = with_package(labelled).select(F.col("doc_id"), "text", F.col("good").cast("boolean").alias("good")).dropna(subset=["good"])
    counts = rows.select("text", "good").mapInArrow(_class_counts, "bucket long, good long, bad long").groupBy("bucket").agg(F.sum("good"), F.sum("bad")).collect()
    good, bad = np.ones(BUCKETS), np.ones(BUCKETS)
    for bucket, p, q in counts:
        good[bucket] += p
        bad[bucket] += q
    scale = np.log(good / good.sum()) - np.log(bad / bad.sum())
    total = max(1, rows.count())
    chosen = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(total)) < fitted_documents).select("text", "good")
    examples = sorted((bytes(r.used), r.good) for r in chosen.mapInArrow(_examples, "good boolean, used binary").toLocalIterator())
    used, marks = [np.frombuffer(u, "<i4") for u, _ in examples], np.array([g for _, g in examples], bool)
    if len(set(marks.tolist())) < 2:
        return scale, np.zeros(BUCKETS + 1), (0.0, 0.0 if not len(marks) else 5.0 if marks[0] else -5.0)
    aside = np.arange(len(used)) % 5 == 0 if min(marks.sum(), (~marks).sum()) >= 20 else np.zeros(len(used), bool)
    rest = np.flatnonzero(~aside)
    weights = dual_coordinate_descent([used[k] for k in rest], scale, np.where(marks[rest], 1, -1))
    curve = np.flatnonzero(aside) if aside.any() else rest
    margin = margins(np.concatenate([used[k] for k in curve]), np.array([len(used[k]) for k in curve]), scale, weights)
    return scale, weights, fit_logistic(margin, marks[curve])


def _score(batches, model):
    scale, weights, (slope, constant) = model.value
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        margin = margins(*indicators(raw_texts(batch)), scale, weights)
        yield pa.record_batch([batch.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(slope * margin + constant, -500, 500))))], ["doc_id", "score"])


def score_quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """doc_id and score, the probability that a text is good, for every row of ``docs``. Only the text
    is looked at; null text counts as empty."""
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(labelled))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(lambda b: _score(b, model), "doc_id long, score double")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learned from the labels that aren't held out."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    docs = docs.select("doc_id", "text")
    marks = labels.where(~held_out(4)).select("doc_id", (F.col("quality") == 1).alias("good")).dropna()
    found = score_quality(docs, docs.where(~held_out(4)).join(bounded_broadcast(marks), "doc_id"))
    return found.select("doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
