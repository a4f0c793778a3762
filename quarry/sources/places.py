"""Drop single rows of stored tables by their place in the files.

Rows with long texts are costly to shuffle, and a set of the rows to drop can be
as large as the table. Here the rows are marked in bitmaps, which are
broadcast a bounded number at a time, so each row is read once where it lies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import fresh_dir, stored

# A row's place: a hash of its file's path, and its number in the file.
PLACE = ["_place_file", "_place_row"]
# Rows that one bitmap covers, and how many bitmaps (64 MB in all) are broadcast at once.
BITMAP_ROWS, MAX_BITMAPS = 1 << 15, 1 << 14


def with_places(rows: DataFrame) -> DataFrame:
    """``rows`` with the columns ``PLACE``; rows that don't come from files are stored first."""
    file, row = PLACE
    try:
        return rows.withColumns({file: F.xxhash64("_metadata.file_path"), row: F.col("_metadata.row_index")})
    except AnalysisException:
        return with_places(stored(rows, "placed"))


def without_rows(placed: DataFrame, dropped: DataFrame, max_bitmaps: int = MAX_BITMAPS) -> DataFrame:
    """``placed`` (from :func:`with_places`) without the rows at the places in ``dropped``, and without their places.

    A dropped row costs a bit where many are dropped, and 4 KB at most where few are. Of more than
    ``max_bitmaps``, each pass takes those of some of the files, reads only these files
    and writes their remaining rows to the shared folder.
    """
    file, row = PLACE
    spark, result = placed.sparkSession, placed.drop(*PLACE)
    block, bit = F.expr(f"{row} div {BITMAP_ROWS}"), F.col(row) % BITMAP_ROWS
    bitmaps = stored(dropped.groupBy(file, block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_bitmap")), "dropped-rows")
    byte = F.conv(F.hex(F.substring("_bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")

    def kept(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
        marked = rows.withColumn("_block", block).join(F.broadcast(bitmaps), [file, "_block"], "left").withColumn("_byte", byte)
        return marked.where(f"_byte IS NULL OR shiftright(_byte, cast({row} % 8 AS int)) % 2 = 0").select(result.columns)

    parts = -(-bitmaps.count() // max_bitmaps)
    if parts == 0:
        return result
    if parts == 1:
        return kept(placed, bitmaps)
    folder = fresh_dir(spark, "kept-rows")
    for i in range(parts):
        kept(placed.where(F.pmod(file, F.lit(parts)) == i), bitmaps.where(F.pmod(file, F.lit(parts)) == i)).write.parquet(f"{folder}/part={i}")
    return spark.read.schema(result.schema).parquet(*(f"{folder}/part={i}" for i in range(parts)))
