"""Tell rows that a list of keys may name from those that it surely doesn't.

A join with a long list moves every row of the table, whole texts included. A
bitmap of the listed keys' hashes has a fixed size, so it can be broadcast whatever
the length of the list, and only rows that it marks need to move. If the list is so
long that all bits are set, every row is marked; that costs time, never a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24  # in at most BITS / 64 rows, 4 MB


def possibly_listed(table: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """Add ``_listed``, which is false only where no row of listed has the row's key."""
    slot = F.pmod(F.xxhash64(F.col(key).cast(table.schema[key].dataType)), F.lit(BITS))
    marks = listed.select(slot.alias("_slot")).groupBy(F.expr("_slot div 64").alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(_slot % 64)))").alias("_marks"))
    joined = table.withColumn("_slot", slot).withColumn("_word", F.expr("_slot div 64")).join(F.broadcast(marks), "_word", "left")
    return joined.withColumn("_listed", F.expr("coalesce(getbit(_marks, int(_slot % 64)) = 1, false)")).drop("_slot", "_word", "_marks")
