"""Fixed-size bitmaps of keys, to leave out rows early that no later join can match.

A bitmap takes the same few megabytes for any number of keys, so it can go to every task. It
never misses a key; rows that pass by chance are removed by the join that follows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelake.llm.common import free_name, written

BITS = 1 << 26
_BLOCK = 1 << 15  # bits of one value of bitmap_construct_agg


def _blocks(hashes: DataFrame) -> DataFrame:
    """(block, bits): the bitmap of a table with one column of 64-bit hashes, in rows of four kilobytes."""
    place = _place(F.col(hashes.columns[0]))
    blocks = hashes.groupBy(F.bitmap_bucket_number(place).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    return blocks.where("block IS NOT NULL")


def _place(hashes: Column) -> Column:
    return F.pmod(hashes, F.lit(BITS)) + 1


def key_bitmap(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a table with one column of 64-bit hashes."""
    out = np.zeros(BITS // 8, np.uint8)
    for r in _blocks(hashes).collect():
        at = (r.block - 1) * _BLOCK // 8
        out[at : at + _BLOCK // 8] = np.frombuffer(r.bits, np.uint8)
    return out


def may_hold(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which signed or unsigned 64-bit hashes may be among the bitmap's keys."""
    place = hashes.astype(np.uint64) % np.uint64(BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def rows_matching(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """The rows whose key may occur in the one column of `keys`."""
    return split_by_keys(rows, key, keys)[0]


def split_by_keys(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose key may occur in the one column of `keys`, and all others.

    The bitmap is broadcast in blocks, eight megabytes in all, and read without Python workers.
    """
    block, bits = free_name(rows, "_block"), free_name(rows, "_bits")
    blocks = written(_blocks(keys.select(F.xxhash64(F.col(keys.columns[0])))), "key-bitmap").toDF(block, bits)
    place = _place(F.xxhash64(key))
    bit = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring(F.col(bits), (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("long")
    known = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    marked = rows.join(F.broadcast(blocks), F.bitmap_bucket_number(place) == F.col(block), "left")
    return marked.where(known).drop(block, bits), marked.where(~known).drop(block, bits)
