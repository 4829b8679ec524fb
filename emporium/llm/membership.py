"""A filter of fixed size that tells which hashes may belong to a set."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 2 MB, whatever the size of the set; a fuller filter lets more strangers pass, and drops no member.
BITS = 1 << 24


def passes(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the 64-bit ``hashes`` may be members."""
    hashes = hashes.view(np.uint64)
    low, high = hashes % np.uint64(BITS), (hashes >> np.uint64(32)) % np.uint64(BITS)
    return ((bits[low >> np.uint64(6)] >> (low & np.uint64(63))) & (bits[high >> np.uint64(6)] >> (high & np.uint64(63))) & np.uint64(1)).astype(bool)


def member_filter(members: DataFrame, column: str) -> Broadcast:
    """The filter for a column of 64-bit hashes.

    Executors combine the bits, so at most BITS / 64 rows reach the driver.
    """
    bit = F.explode(F.array(F.expr(f"pmod({column}, {BITS})"), F.expr(f"pmod(shiftrightunsigned({column}, 32), {BITS})")))
    words = members.select(bit.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word"))
    table = words.agg(F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toArrow()
    bits = np.zeros(BITS // 64, dtype=np.uint64)
    bits[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return members.sparkSession.sparkContext.broadcast(bits)


def may_be_in(hashes: str, members: Broadcast) -> Column:
    """``passes`` for a column, to thin out a large table before a join."""
    return F.arrow_udf(lambda x: pa.array(passes(members.value, x.to_numpy())), "boolean")(F.col(hashes))


def parted(rows: DataFrame, column: str, members: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows whose hash is surely not in ``members``, a table of one column, and the others.

    Only the others need a join to settle it, so most rows of a large table stay where they are.
    """
    inside = may_be_in(column, member_filter(members, members.columns[0]))
    return rows.where(~inside), rows.where(inside)
