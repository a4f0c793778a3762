"""Text operators: tokens, word counts and keyword counts over lines of text.

Tokens are maximal runs of characters other than space, tab, LF, CR and FF.
Word counting explodes tokens and counts them with a partial (map-side) plus
final aggregate, so a very frequent word is summed inside each task before
any shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import first_keyword, tokens
from quarry.session import stored

DEFAULT_KEYWORDS = ("orlan", "mirela")


def tokenize(lines: DataFrame, text: str = "value") -> DataFrame:
    """``doc, line_no, pos, token``: one row per token, ``pos`` from 1 per line."""
    return lines.select("doc", "line_no", F.posexplode(tokens(text)).alias("pos", "token")) \
        .withColumn("pos", (F.col("pos") + 1).cast("int"))


def word_count(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, n``: occurrences of every token, case and punctuation kept."""
    return (lines.select(F.explode(tokens(text)).alias("word"))
            .groupBy("word").agg(F.count("*").alias("n")))


def word_index(lines: DataFrame, text: str = "value") -> DataFrame:
    """``word, doc, n, lines``: occurrences of each word in each document, and on which lines, ascending."""
    per_line = (lines.select("doc", "line_no", F.explode(tokens(text)).alias("word"))
                .groupBy("word", "doc", "line_no").agg(F.count("*").alias("n")))
    return per_line.groupBy("word", "doc").agg(
        F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines"))


def with_keyword(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                 text: str = "value") -> DataFrame:
    """Tokens with the first keyword they contain (ASCII case ignored), or NULL."""
    return tokenize(lines, text).withColumn("keyword", first_keyword("token", keywords))


def keyword_count(lines: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS,
                  text: str = "value") -> DataFrame:
    """``keyword, n``: tokens per first contained keyword, in one pass.

    Tokens without a keyword are dropped before the shuffle.
    """
    return (lines.select(F.explode(tokens(text)).alias("token"))
            .select(first_keyword("token", keywords).alias("keyword"))
            .where(F.col("keyword").isNotNull())
            .groupBy("keyword").agg(F.count("*").alias("n")))


def vocabulary_search(counts: DataFrame, term: str = "orlan") -> DataFrame:
    """Counted words whose lower-cased form contains the lower-cased term."""
    return counts.where(F.lower("word").contains(term.lower())).select("word", "n")


def variant_totals(counts: DataFrame, terms: Sequence[str] = DEFAULT_KEYWORDS) -> DataFrame:
    """``term, n``: summed counts of the words containing each term (any case).

    A word holding two terms adds to both. The terms are a short literal
    list, so each becomes one conditional sum in a single aggregate over the
    word counts; no join is needed and a term matching nothing gives 0.
    """
    lw = F.lower("word")
    sums = [F.coalesce(F.sum(F.when(lw.contains(t.lower()), F.col("n"))), F.lit(0)).alias(f"t{i}")
            for i, t in enumerate(terms)]
    totals = counts.agg(*sums)
    stack = F.explode(F.array(*[
        F.struct(F.lit(t).alias("term"), F.col(f"t{i}").cast("bigint").alias("n"))
        for i, t in enumerate(terms)]))
    return totals.select(stack.alias("s")).select("s.term", "s.n")


def collocations(lines: DataFrame, min_count: int = 5, text: str = "value") -> DataFrame:
    """``first, second, n, lift``: words that follow each other within a line more often than by chance.

    ``lift`` is how many times as often as if words were put in random order; pairs with a lift of 1
    or less, or found fewer than ``min_count`` times, are left out. Lines are read once: everything is
    computed from the counted pairs, which grow with the vocabulary and not with the text.
    """
    words = tokens(text)
    both = F.arrays_zip(F.slice("t", 1, F.size("t") - 1).alias("first"), F.slice("t", 2, F.size("t") - 1).alias("second"))
    pairs = lines.select(words.alias("t")).where(F.size("t") > 1).select(F.inline(both))
    pairs = stored(pairs.groupBy("first", "second").agg(F.count("*").alias("n")), "word-pairs")
    total = F.lit(float(pairs.agg(F.sum("n")).first()[0] or 0))
    by_first = pairs.groupBy("first").agg(F.sum("n").alias("a"))
    by_second = pairs.groupBy("second").agg(F.sum("n").alias("b"))
    lift = F.col("n") * total / (F.col("a").cast("double") * F.col("b"))
    return (pairs.where(F.col("n") >= min_count).join(by_first, "first").join(by_second, "second")
            .select("first", "second", "n", lift.alias("lift")).where("lift > 1"))
