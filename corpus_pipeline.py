"""Clean a table of documents and pack it for training, stage by stage.

Each stage takes (spark, docs, tables_dir), works on all that the stage before kept, and returns
the columns of the documents, whatever their names; the last returns packed pieces. Between stages
the rows are written as Parquet to the shared folder, so a lost executor costs no more than its own
tasks. Stages that drop whole documents send only texts to Python and mark the rows to drop, so
no text is shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import find_benchmark
from quarry.llm.language import UNKNOWN, identify_languages
from quarry.llm.packing import pack_documents
from quarry.llm.repeated_text import remove_repeats
from quarry.llm.simhash import near_duplicates
from quarry.session import stored, table_path
from quarry.sources.places import PLACE, with_places, without_rows


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without text or without a letter."""
    placed = with_places(docs)
    found = identify_languages(placed.select(*PLACE, "text"), docs, keep=PLACE)
    return without_rows(placed, found.where(F.col("lang_pred") == UNKNOWN).select(PLACE))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id, or without any id if
    none has one. Rows are told apart by their place, as ids may be repeated or missing."""
    placed = with_places(docs)
    groups = stored(near_duplicates(placed, keep=PLACE), "groups")
    first = groups.groupBy("component_bits").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", *PLACE)).alias("first"))
    return without_rows(placed, groups.join(first.select("first.*"), PLACE, "left_anti").select(PLACE))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages that an earlier document has, and drop documents of which nothing is left."""
    others = docs.drop("doc_id", "text", "n_chars").columns
    found = remove_repeats(docs, whole_characters=True, keep=others).where(F.octet_length("kept") > 0)
    found = found.withColumn("text", F.col("kept").cast("string"))
    return found.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    placed = with_places(docs)
    found = find_benchmark(placed.select(*PLACE, "text"), spark.read.parquet(table_path(tables_dir, "benchmark")), keep=PLACE)
    return without_rows(placed, found.where(F.size("hit_words") > 0).select(PLACE))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Place the token ids of all documents in sequences of 2048."""
    return pack_documents(docs).drop("ids")


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("repeated text", cut_repeated_text),
    ("benchmark passages", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
