"""Quality rules: text statistics and an n-gram likelihood ratio against trusted text.

Column expressions only: every document is judged inside generated or built-in code.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import bounded_broadcast, table_path

MIN_WORDS, MAX_REPEATED_PERCENT = 50, 50
BUCKETS = 1 << 14
# Each bucket is given so many n-grams of average kind, so that rare ones say little.
PRIOR = 50
# Mean log ratio per n-gram below which a document counts as unlike trusted text.
THRESHOLD = -0.05
SPACE = r"[\x20\x09-\x0D]+"


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def words_of(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs twice or more.

    Windows are compared by a 64-bit hash. Their hashes are sorted with their places, so that
    equal ones are neighbours; work grows as n log n with the length of a text.
    """
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.struct(window(i).alias("h"), i.alias("i")))

    def covered(found: Column) -> Column:
        twin = lambda w, k: w.h.eqNullSafe(F.get(found, k - 1).h) | w.h.eqNullSafe(F.get(found, k + 1).h)
        return F.size(F.array_distinct(F.flatten(F.transform(F.filter(found, twin), lambda w: F.array(w.i, w.i + 1, w.i + 2)))))

    return F.when(F.size(words) < 4, 0).otherwise(bound(F.sort_array(windows), covered))


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with its words and the counts that the rules look at. Null text has none of anything."""
    text = F.coalesce(F.col("text"), F.lit(""))
    counted = lambda c: c.cast("long")
    lines = F.filter(F.split(text, "\n", -1), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumn("words", words_of(F.col("text"))).withColumns({
        "n_words": counted(F.size("words")),
        "word_chars": counted(F.char_length(F.array_join("words", ""))),
        "n_symbols": counted(F.regexp_count(text, F.lit("[#*$%&|<>]"))),
        "n_dup_lines": counted(bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))),
        "n_repeat_words": counted(repeated_words(F.col("words"))),
    })


def _bucket(*words: Column) -> Column:
    return F.pmod(F.xxhash64(*words), F.lit(BUCKETS)).cast("int")


def _ngrams(docs: DataFrame, words: Column) -> DataFrame:
    """A row for each word of ``docs`` with the hash buckets of the word (``one``) and of the word
    with the next (``two``, null at the end). A document without words keeps one row of nulls."""
    pairs = F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b"))
    rows = docs.select(*(c for c in docs.columns if c not in ("text", "words")), F.explode_outer(pairs).alias("p"))
    known = lambda *c: F.when(F.col(c[-1]).isNotNull(), _bucket(*map(F.col, c)))
    return rows.withColumns({"one": known("p.a"), "two": known("p.a", "p.b")}).drop("p")


def ngram_ratios(docs: DataFrame) -> list[float]:
    """For each hash bucket of one- and two-word n-grams, the log of its share in trusted documents
    over its share in all. ``docs`` has text and trusted (boolean; null: false).

    Counts come from all of ``docs``; only the buckets reach the driver.
    """
    grams = _ngrams(docs.withColumn("words", words_of(F.col("text"))).select("trusted", "words"), F.col("words"))
    grams = grams.select("trusted", F.explode(F.array("one", "two")).alias("bucket")).where("bucket is not null")
    counts = grams.groupBy("bucket").agg(F.count("*").alias("n"), F.count_if("trusted").alias("t")).collect()
    share = (sum(r.t for r in counts) or 1) / (sum(r.n for r in counts) or 1)
    ratios = [0.0] * BUCKETS
    for r in counts:
        ratios[r.bucket] = log((r.t + PRIOR * share) / (r.n + PRIOR) / share)
    return ratios


def with_ratio(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``docs`` (with words, which are dropped) and ``ratio``, the mean log ratio of its n-grams; 0 without words."""
    table = F.split(F.lit(",".join(f"{r:.5f}" for r in ratios)), ",").cast("array<double>")
    docs = docs.withColumn("row", F.monotonically_increasing_id())
    grams = _ngrams(docs, F.col("words"))
    value = lambda c: F.coalesce(F.get(table, F.col(c)), F.lit(0.0))
    keys = [c for c in grams.columns if c not in ("one", "two")]
    total = F.sum(value("one") + value("two")) / F.greatest(F.count("one") + F.count("two"), F.lit(1))
    return grams.groupBy(keys).agg(total.alias("ratio")).drop("row")


def judge(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, statistics, ratio, base_failed and kept. ``trusted`` lists the doc_id of trusted documents.

    A document fails the base rules with under 50 words, or if over half of its words are in
    repeated three-word windows. Of the rest, those are kept whose mean log ratio reaches the
    threshold. Without any trusted document all ratios are equal, and the base rules decide.
    """
    marks = bounded_broadcast(trusted.select("doc_id", F.lit(True).alias("trusted")).distinct())
    ratios = ngram_ratios(docs.select("doc_id", "text").join(marks, "doc_id", "left"))
    found = with_ratio(with_statistics(docs.select("doc_id", "text")), ratios)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statistics and verdict for every document; trusted are those labelled as good."""
    docs, labels = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "labels"))
    found = judge(docs.select("doc_id", "text"), labels.where("quality = 1"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio")
