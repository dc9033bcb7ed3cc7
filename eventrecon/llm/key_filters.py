"""Filters that spare tasks from sending keys that no table holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Usual size of a filter; a fuller one lets more keys through, but never drops one that the table holds.
FILTER_BITS = 1 << 25
PART = 1 << 15


def key_filter(keys: DataFrame, size: int = FILTER_BITS) -> np.ndarray:
    """``size`` bits, a power of two from PART on, over the 64-bit hashes in the column ``key``; built by the tasks."""
    bit = F.col("key").bitwiseAND(F.lit(size - 1))
    parts = keys.groupBy(F.shiftright(bit, 15).alias("part")).agg(F.bitmap_construct_agg(bit.bitwiseAND(F.lit(PART - 1))).alias("bits"))
    bits = np.zeros((size // PART, PART // 8), np.uint8)
    for row in parts.collect():
        bits[row.part] = np.frombuffer(row.bits, np.uint8)
    return bits.ravel()


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """False for keys that the filter's table surely lacks."""
    at = keys.view(np.uint64) & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
