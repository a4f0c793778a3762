"""Which languages a text is written in, and in what proportions."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import SMALL_SLICE_BYTES, STRIDE, held_out, joined, lowered, mix, raw_texts, slices, with_package, word_bounds
from quarry.session import table_path

BUCKETS = 1 << 15
TURNS = 8
UNKNOWN = "und"

# Letters, as bytes: a-z and everything beyond ASCII. Other bytes only mark where a word ends.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All texts as bytes in lower case, where each word starts and ends, and its text."""
    data, starts = joined(texts)
    data = lowered(data)
    first, end = word_bounds(data, IS_LETTER)
    return data, first, end, np.searchsorted(starts, first, "right") - 1


def _grams(data: np.ndarray, first: np.ndarray, end: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one run of words after another, the bucket of the three bytes around each of their letters, and the
    place of each word's first letter."""
    cuts = [*np.flatnonzero(np.diff(first // STRIDE, prepend=-1)), len(first)]
    for a, b in zip(cuts, cuts[1:]):
        low, high = first[a], end[b - 1]
        part = np.full(high - low + 2, 0x20, np.uint64)
        part[1:-1] = np.where(IS_LETTER[data[low:high]], data[low:high], 0x20)
        at = np.flatnonzero(part != 0x20)
        codes = mix(part[at - 1] << np.uint64(16) | part[at] << np.uint64(8) | part[at + 1])
        sizes = end[a:b] - first[a:b]
        yield (codes % np.uint64(BUCKETS)).astype(np.int64), np.cumsum(sizes) - sizes


def _counts(batches):
    total: dict[str, np.ndarray] = {}
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        langs, texts = np.array(batch.column("lang").to_pylist(), object), raw_texts(batch)
        for lang in set(langs):
            counts = total.setdefault(lang, np.zeros(BUCKETS, np.int64))
            for codes, _ in _grams(*_words([texts[k] for k in np.flatnonzero(langs == lang)])[:3]):
                counts += np.bincount(codes, minlength=BUCKETS)
    for lang, grams in total.items():
        used = np.flatnonzero(grams)
        yield pa.record_batch([pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(grams[used])], ["lang", "bucket", "n"])


def learn_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names in order, and the log probability of each gram bucket in each language.

    Counts the grams of every row of ``docs`` that has text and lang. At most ``BUCKETS``
    numbers for each language reach the driver.
    """
    rows = with_package(docs).select("lang", "text").dropna()
    counts = rows.mapInArrow(_counts, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    found = counts.groupBy("lang").agg(F.collect_list(F.struct("bucket", "n")).alias("grams")).orderBy("lang").collect()
    table = np.full((BUCKETS, len(found)), 0.5)
    for k, row in enumerate(found):
        buckets, n = np.array(row.grams).T if row.grams else ([], [])
        table[buckets, k] += n
    return [r.lang for r in found], np.log(table / table.sum(0)).astype(np.float32)


def _mixtures(like: np.ndarray, first: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation for many texts at once. ``like`` is each word's likelihood by language, scaled so
    that the best is 1, ``first`` each text's first word, ``allowed`` the languages a text may use.
    Returns each text's proportions and log likelihood."""
    sizes = np.diff([*first, len(like)])
    owner = np.repeat(np.arange(len(sizes)), sizes)

    def summed(value: Callable[[np.ndarray], np.ndarray], share: np.ndarray) -> np.ndarray:
        total = 0
        for at in range(0, len(like), STRIDE):
            own = owner[at : at + STRIDE]
            cuts = np.flatnonzero(np.diff(own, prepend=-1))
            found = np.add.reduceat(value(like[at : at + STRIDE] * share[own]), cuts)
            total = total if at else np.zeros((len(sizes), *found.shape[1:]))
            total[own[cuts]] += found
        return total

    share = allowed / allowed.sum(1, keepdims=True)
    for _ in range(TURNS):
        share = summed(lambda joint: joint / (joint.sum(1, keepdims=True) + 1e-300), share) / sizes[:, None]
    return share, summed(lambda joint: np.log(joint.sum(1) + 1e-300), share)


def infer(texts: list[bytes], table: np.ndarray) -> np.ndarray:
    """Each text's proportion of each language; all zero for a text without letters.

    A word's likelihood is the product of those of its grams. A text first takes the single
    language that suits it best. More languages, in the order of their share in a free
    mixture, are taken as long as the log likelihood, less half the logarithm of the number of
    words for each further language, gains.
    """
    out = np.zeros((len(texts), table.shape[1]))
    data, begin, end, text = _words(texts)
    if not len(text) or not table.shape[1]:
        return out
    like = np.concatenate([np.add.reduceat(table[codes], letters, 0, dtype=np.float64) for codes, letters in _grams(data, begin, end)])
    like -= like.max(1, keepdims=True)
    np.exp(np.maximum(like, -500, out=like), out=like)
    counts = np.bincount(text, minlength=len(texts))
    used = np.flatnonzero(counts)
    sizes = counts[used]
    first = np.cumsum(sizes) - sizes
    single = np.add.reduceat(np.log(like), first)
    best, chosen = single.max(1), np.eye(table.shape[1])[single.argmax(1)]
    share, free = _mixtures(like, first, np.ones_like(chosen))
    rank = np.argsort(np.argsort(-share, 1, "stable"), 1)
    open_ = np.flatnonzero(free - 0.5 * np.log(sizes) > best)
    for size in range(2, table.shape[1] + 1):
        if not len(open_):
            break
        rows = np.isin(np.repeat(np.arange(len(used)), sizes), open_)
        own = sizes[open_]
        part, value = _mixtures(like if rows.all() else like[rows], np.cumsum(own) - own, (rank[open_] < size).astype(float))
        value -= 0.5 * (size - 1) * np.log(own)
        better = value > best[open_]
        best[open_[better]], chosen[open_[better]] = value[better], part[better]
        open_ = open_[free[open_] - 0.5 * size * np.log(own) > best[open_]]
    out[used] = chosen
    for k in used:  # a few texts have signs beyond ASCII but no letter
        if not texts[k].isascii() and not any(map(str.isalpha, texts[k].decode(errors="replace"))):
            out[k] = 0
    return out


def _infer(batches, model, names):
    for batch in slices(batches, limit=SMALL_SLICE_BYTES):
        share = infer(raw_texts(batch), model.value)
        top = share.argmax(1) if len(names) else np.zeros(len(share), int)
        known = share.sum(1) > 0
        pred = [names[k] if ok else UNKNOWN for k, ok in zip(top, known)]
        languages = [[(names[k], float(row[k])) for k in np.argsort(-row, kind="stable") if row[k] > 0] for row in share]
        columns = [pa.array(pred, pa.string()), pa.array(share.max(1, initial=0.0)), pa.array(languages, pa.map_(pa.string(), pa.float64()))]
        yield pa.record_batch([*batch.columns, *columns], [*batch.schema.names, "lang_pred", "score", "languages"])


def identify_languages(docs: DataFrame, training: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with lang_pred (the main language), score (its proportion) and languages (all proportions).

    Learns from the text and lang of ``training``. Predictions look at text only. Null text and
    text without a letter are ``und`` with score 0, as is everything when nothing was learned.
    Columns of ``docs`` named like the new ones are replaced; ``keep`` names those to return
    (default: all).
    """
    names, table = learn_languages(training)
    model = docs.sparkSession.sparkContext.broadcast(table)
    docs = docs.drop("lang_pred", "score", "languages")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    found = docs.mapInArrow(lambda b: _infer(b, model, names), f"{fields}, lang_pred string, score double, languages map<string,double>")
    return found.select(*(keep or docs.columns), "lang_pred", "score", "languages")


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the three quarters that aren't held out."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out(4)), keep=["doc_id"])
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score", "languages")
