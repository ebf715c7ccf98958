"""A set of 64-bit hashes squeezed into a bit table of fixed size.

The table never misses a hash that was put in and now and then claims one that was not, more often
the fuller it is. It serves to pass over rows early inside tasks; what passes is settled exactly
afterwards. Its size does not grow with the data, so it can go to every executor.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 25  # 2 ** 25 bits are 4 MB


def no_bits() -> np.ndarray:
    """The table of the empty set."""
    return np.zeros(1 << (TABLE_BITS - 3), np.uint8)


def bits_of(df: DataFrame, column: str) -> np.ndarray:
    """The table of the hashes in a long `column`. Spark merges the bits; only the table is collected."""
    place = F.col(column).bitwiseAND(F.lit((1 << TABLE_BITS) - 1))
    words = (df.select(place.alias("place")).groupBy(F.expr("shiftright(place, 6)").alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow())
    table = np.zeros(1 << (TABLE_BITS - 6), np.int64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8)


def has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the table may hold each of `hashes` (unsigned)."""
    place = hashes & np.uint64((1 << TABLE_BITS) - 1)
    return (table[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
