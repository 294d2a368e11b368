"""Keeping rows out of a shuffle when few of them have a partner on the other side.

The keys wanted are marked in a bitmap of fixed size that goes to every task. It lets through all
rows with a wanted key and few others, however many keys there are until it fills up; what
follows must join exactly.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: First bits of a hash that place it in the bitmap, which takes 8 MB.
MAP_BITS = 26


def _word(hashes: str) -> Column:
    """Which 64-bit word of the bitmap has a hash's bit."""
    return F.shiftrightunsigned(hashes, 64 - MAP_BITS + 6)


def _bit(hashes: str) -> Column:
    return F.expr(f"shiftleft(1L, cast(shiftrightunsigned({hashes}, {64 - MAP_BITS}) & 63 as int))")


def _words(hashes: DataFrame) -> DataFrame:
    """The words of the bitmap with any bit set, of which there are a million at most."""
    return hashes.toDF("hash").select(_word("hash").alias("word"), _bit("hash").alias("bit")).groupBy("word").agg(F.bit_or("bit").alias("bits"))


def map_of(hashes: DataFrame) -> np.ndarray:
    """Bitmap of the 64-bit hashes in the first column."""
    found = _words(hashes).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[found["word"].to_numpy()] = found["bits"].to_numpy()
    return bits.view(np.uint64)


def in_map(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes may be among those that the bitmap was made of."""
    place = hashes.view(np.uint64) >> np.uint64(64 - MAP_BITS)
    return (bits[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1


def likely_rows(table: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """All rows of `table` whose `key` is among those of `wanted`, and few others."""
    words = _words(wanted.select(F.xxhash64(key))).toDF("_word", "_bits")
    hashed = table.withColumn("_hash", F.xxhash64(key))
    found = hashed.join(F.broadcast(words), _word("_hash") == F.col("_word"))
    return found.filter(F.col("_bits").bitwiseAND(_bit("_hash")) != 0).select(table.columns)
