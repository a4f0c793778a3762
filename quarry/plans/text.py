"""Text jobs over ``text_lines``, and over plain text files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import text
from quarry.session import fresh_dir
from quarry.sources.files import text_scan
from quarry.sources.sinks import write_counts
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_lines")


def word_count_files(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Token counts over a folder of text files, written as ``word TAB n`` parts."""
    counts = text.word_count(text_scan(spark, path))
    counts.write.mode("overwrite").parquet(f"{out_dir}/counts")
    written = spark.read.parquet(f"{out_dir}/counts")
    write_counts(written, f"{out_dir}/lines", "word", "n")
    return written


def word_count(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Token counts of every line, written as ``word TAB n`` part files."""
    out_dir = out_dir or fresh_dir(spark, "word_count")
    text.word_count(_lines(spark, tables_dir)).write.mode("overwrite").parquet(f"{out_dir}/counts")
    written = spark.read.parquet(f"{out_dir}/counts")
    write_counts(written, f"{out_dir}/lines", "word", "n")
    return written


def word_index(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """A search index: in which documents, and on which lines, each word occurs.

    ``out_dir/index`` is replaced. It is sorted by word, so looking up a word
    reads only the row groups around it.
    """
    out_dir = out_dir or fresh_dir(spark, "word_index")
    index = text.word_index(_lines(spark, tables_dir))
    index.repartitionByRange("word", "doc").sortWithinPartitions("word", "doc").write.mode("overwrite").parquet(f"{out_dir}/index")
    return spark.read.schema(index.schema).parquet(f"{out_dir}/index")


def keyword_count(spark: SparkSession, tables_dir: str,
                  keywords: Sequence[str] = text.DEFAULT_KEYWORDS,
                  out_dir: str | None = None) -> DataFrame:
    """Tokens per keyword in one pass, written as ``keyword TAB n`` part files."""
    out_dir = out_dir or fresh_dir(spark, "keyword_count")
    text.keyword_count(_lines(spark, tables_dir), keywords).write.mode("overwrite").parquet(
        f"{out_dir}/counts")
    written = spark.read.parquet(f"{out_dir}/counts")
    write_counts(written, f"{out_dir}/lines", "keyword", "n")
    return written


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token of every line, with its position."""
    return text.tokenize(_lines(spark, tables_dir))


def with_keyword(spark: SparkSession, tables_dir: str,
                 keywords: Sequence[str] = text.DEFAULT_KEYWORDS) -> DataFrame:
    """Every token with the first keyword it contains."""
    return text.with_keyword(_lines(spark, tables_dir), keywords)


def vocabulary_search(spark: SparkSession, tables_dir: str, term: str = "orlan") -> DataFrame:
    """Counted words containing ``term`` in any case."""
    return text.vocabulary_search(text.word_count(_lines(spark, tables_dir)), term)


def variant_totals(spark: SparkSession, tables_dir: str,
                   terms: Sequence[str] = text.DEFAULT_KEYWORDS) -> DataFrame:
    """Summed counts of the words containing each term."""
    return text.variant_totals(text.word_count(_lines(spark, tables_dir)), terms)


def collocations(spark: SparkSession, tables_dir: str, min_count: int = 5) -> DataFrame:
    """Fixed phrases: neighbouring words found together more often than by chance."""
    return text.collocations(_lines(spark, tables_dir), min_count)
