"""Plain file sources: CSV exports and folders of text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.sources.tables import ADDRESSES, ARTWORKS


def all_text(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | None = None,
             header: bool = True, sep: str = ",") -> DataFrame:
    """A CSV export with a header, read with a declared schema (all text by default).

    A quoted field may hold separators, and quotes written twice."""
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"')
    return reader.schema(schema).csv(path) if schema is not None else reader.csv(path)


def csv_scan_inferred(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """A CSV export with types inferred by an extra pass over the data (opt-in)."""
    return spark.read.option("header", header).option("escape", '"').option("inferSchema", True).csv(path)


# Every value in quotes, so that spaces, separators, quotes and line breaks are kept, and a mark for NULL.
_EXACT = {"header": True, "quoteAll": True, "escape": '"', "nullValue": "\x01NULL", "emptyValue": "", "multiLine": True, "lineSep": "\n",
          "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1}


def write_exact_csv(table: DataFrame, path: str) -> None:
    """Write CSV files with a header from which :func:`read_exact_csv` gets back every value as it was."""
    table.write.options(**_EXACT).csv(path)


def read_exact_csv(spark: SparkSession, path: str) -> DataFrame:
    """The files of :func:`write_exact_csv`, every column as text, named by the header.

    NULL and empty text stay apart, and values may hold line breaks; each file is therefore read by one task."""
    return spark.read.options(**_EXACT).csv(path)


def address_export(spark: SparkSession, path: str) -> DataFrame:
    """The address export as CSV, every column text, ``adres_id`` as a number."""
    return csv_scan(spark, path, all_text(ADDRESSES)).withColumn("adres_id", F.col("adres_id").cast("bigint"))


def artwork_export(spark: SparkSession, path: str) -> DataFrame:
    """The artwork export as CSV, every column text, ``kunstwerk_id`` as a number."""
    return csv_scan(spark, path, all_text(ARTWORKS)).withColumn("kunstwerk_id", F.col("kunstwerk_id").cast("bigint"))


def text_scan(spark: SparkSession, path: str) -> DataFrame:
    """A folder (or glob) of text files as ``doc, value`` lines."""
    return spark.read.text(path).select(F.input_file_name().alias("doc"), "value")
