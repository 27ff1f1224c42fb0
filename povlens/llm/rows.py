"""Reading the columns an operator needs, whatever else its input holds."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from povlens.session import stored, written


def texts_of(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`doc_id` and `text` (NULL becomes empty); every other column is left behind."""
    return documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")
    )


def by_size(texts: Iterable[str], most: int) -> Iterator[list[str]]:
    """Consecutive texts in lists of about `most` characters; a longer text stands alone."""
    held: list[str] = []
    size = 0
    for text in texts:
        if held and size + len(text) > most:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def only_result(make: Callable[[], DataFrame]) -> DataFrame:
    """Stores what `make` returns and deletes the tables that `make` itself stored on the way. One at a time."""
    before = len(written)
    out = stored(make())
    spark = out.sparkSession
    for path in written[before:-1]:
        place = spark._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(spark._jsc.hadoopConfiguration()).delete(place, True)
    del written[before:-1]
    return out


def numbered_files(docs: DataFrame) -> DataFrame:
    """`doc`, each row as a struct, and `row`, a number that stays the same however a scan splits the files.

    A table that isn't read from files is stored first.
    """
    try:
        files = docs.select(F.col("_metadata.file_path").alias("__file")).distinct()
    except AnalysisException:
        return numbered_files(stored(docs))
    # One row for each file; 40 bits hold the place in a file.
    numbers = stored(files.select("__file", F.row_number().over(Window.orderBy("__file")).cast("long").alias("__nth")))
    placed = docs.select("*", F.col("_metadata.file_path").alias("__file"), F.col("_metadata.row_index").alias("__at"))
    row = F.shiftleft("__nth", 40) + F.col("__at")
    return placed.join(F.broadcast(numbers), "__file").select(F.struct(*docs.columns).alias("doc"), row.alias("row"))


def likely_in(rows: DataFrame, key: str, wanted: DataFrame, bits: int = 1 << 27) -> DataFrame:
    """All rows whose `key` is in the column of that name in `wanted`, and few others; NULL keys are dropped.

    Keys are looked up in a map of `bits` bits, 16 MB by default, that every executor gets. With very many
    wanted keys it lets more rows through, so an exact join must follow; that join then moves less.
    """
    at = F.pmod(F.xxhash64(key), F.lit(bits))
    maps = wanted.where(F.col(key).isNotNull()).groupBy(F.bitmap_bucket_number(at).alias("bucket"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("map"))
    bit = F.bitmap_bit_position(at)
    byte = F.conv(F.hex(F.substring("map", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = rows.join(F.broadcast(maps), F.bitmap_bucket_number(at) == F.col("bucket"))
    return found.where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*rows.columns)
