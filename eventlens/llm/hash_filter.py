"""A bit table of fixed size that tells which 64-bit hashes may be in a set."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 8 MB of bits, whatever the size of the set: a fuller table lets more hashes pass, never fewer.
BITS = 1 << 26


def hash_filter(df: DataFrame, hashed: Column, bits: int = BITS) -> np.ndarray:
    """Bit table of the hashes in a column, as 64-bit words; nothing else of the rows reaches the driver.

    Hashes outside the set may pass, so an exact join or comparison has to follow.
    """
    words = (
        df.select(F.expr(f"{bits - 1}").cast("long").bitwiseAND(hashed).alias("bit"))
        .groupBy(F.shiftright("bit", 6).cast("int").alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 AS INT))")).alias("set"))
        .toArrow()
    )
    table = np.zeros(bits // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("set").to_numpy()
    return table.view(np.uint64)


def may_hold(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes & np.uint64(len(table) * 64 - 1)
    return (table[(bit >> np.uint64(6)).astype(np.int64)] >> (bit & np.uint64(63)) & np.uint64(1)).astype(bool)
