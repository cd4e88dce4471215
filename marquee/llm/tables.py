"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.session import stored

__all__ = ["document_key", "documents", "filled", "in_slices", "keyed_rows", "quoted", "stored", "with_possible"]

#: Bits of the bitmap that says which keys a table may hold (4 MB).
FILTER_BITS = 1 << 25


def documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The two columns that operators read, as ``id`` and ``text`` (never NULL)."""
    return docs.select(F.col(id_col).alias("id"), filled(F.col(text_col)).alias("text"))


def document_key(id_col: str, text_col: str) -> Column:
    """What tells documents apart when ids are NULL or repeated: the id with a hash of the
    text.  Keys sort by id, NULL ids last."""
    return F.struct(F.col(id_col).isNull().alias("unknown"), F.col(id_col).alias("id"),
                    F.unhex(F.sha2(filled(F.col(text_col)), 256)).alias("sha"))


def keyed_rows(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``key``, ``text`` and ``row``, which holds all columns of ``docs`` and so keeps their names
    apart from those that a join adds.  ``select("row.*")`` gives them back."""
    return docs.select(document_key(id_col, text_col).alias("key"), F.col(text_col).alias("text"),
                       F.struct(*map(quoted, docs.columns)).alias("row"))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """``batches`` in smaller ones, so that a task holds Python copies of few texts at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def filled(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def quoted(name: str) -> str:
    """A column name that may hold dots or backticks, for ``F.col``."""
    return "`" + name.replace("`", "``") + "`"


def with_possible(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows`` with a column ``possible``: false only if ``table`` has no such ``key``.

    One bit per key, in a bitmap of fixed size that every task gets, tells most rows that
    need no join from the others before anything is shuffled.  With far more keys than bits
    it is true for all rows."""
    place = F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)) + 1
    bucket, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    bitmaps = table.groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(bit).alias("__bitmap"))
    byte = F.conv(F.hex(F.substring("__bitmap", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (rows.withColumn("__bucket", bucket).join(F.broadcast(bitmaps), "__bucket", "left")
            .withColumn("possible", F.coalesce(F.getbit(byte, bit % 8) == 1, F.lit(False)))
            .drop("__bucket", "__bitmap"))
