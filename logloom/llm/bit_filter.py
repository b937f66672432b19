"""A bit map of fixed size that tells most rows outside a key set apart.

It is sent to every task, so its size never depends on the data.  A key that
was put in is always found; a large key set only lets more other rows pass,
and callers settle those with an exact join or count afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def filter_bits(keys: DataFrame, column: str, bits: int = BITS) -> np.ndarray:
    """Mark the top ``bits`` bits of every 64-bit hash in ``column``."""
    slots = keys.select(F.shiftrightunsigned(column, 64 - bits).alias("slot")).where("slot IS NOT NULL")
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(slot & 63 AS INT))")).alias("bits")).toArrow()
    out = np.zeros(1 << (bits - 6), dtype=np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return out.view(np.uint64)


def maybe_in(filter_words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes (uint64) may be among the marked ones."""
    slot = hashes >> np.uint64(64 - (len(filter_words) * 64).bit_length() + 1)
    return ((filter_words[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1)).astype(bool)
