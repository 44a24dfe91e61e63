"""A filter of fixed size that tells which hashes cannot be in a set.

The set lives in Spark; only the filter, three bitmaps of 2^24 bits (6 MB
whatever the size of the set), is gathered and sent to the executors. It never
misses a member. The fuller it is, the more other hashes pass, so whatever
passes must still meet the set itself in a join.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 24
_SHIFTS = (40, 20, 0)
_PAGE_BITS = 15  # Spark builds bitmaps in pages of 4 KB


def bitmap(cells: DataFrame, cell: Column, bits: int) -> np.ndarray:
    """A bitmap, as 64-bit words, in which the bits numbered by ``cell`` are set.

    Spark builds it in pages of 2^15 bits; only these reach the driver.
    """
    pages = (cells.select(cell.alias("cell")).groupBy(F.shiftright("cell", _PAGE_BITS).alias("page"))
             .agg(F.bitmap_construct_agg(F.col("cell").bitwiseAND((1 << _PAGE_BITS) - 1)).alias("bits")))
    out = np.zeros((max(bits >> _PAGE_BITS, 1), 1 << (_PAGE_BITS - 3)), np.uint8)
    for row in pages.collect():
        out[row["page"]] = np.frombuffer(row["bits"], np.uint8)
    return out.reshape(-1).view(np.uint64)


def member_filter(frame: DataFrame, hash_column: Column) -> np.ndarray:
    """The filter of the 64-bit hashes in a column; nulls are left out."""
    slots = F.explode(F.array(*[
        F.shiftrightunsigned("hash", s).bitwiseAND((1 << BITS) - 1) + (i << BITS) for i, s in enumerate(_SHIFTS)]))
    held = frame.select(hash_column.cast("long").alias("hash")).where("hash IS NOT NULL").select(slots.alias("slot"))
    return bitmap(held, F.col("slot"), len(_SHIFTS) << BITS)


def may_hold(members: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """False for hashes that are surely not in the set."""
    found = np.ones(len(hashes), bool)
    for i, shift in enumerate(_SHIFTS):
        at = np.flatnonzero(found)
        slot = ((hashes[at] >> np.uint64(shift)) & np.uint64((1 << BITS) - 1)) + np.uint64(i << BITS)
        found[at] = (members[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) > 0
    return found
