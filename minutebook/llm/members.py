"""Telling most rows that a join won't find from the others, before texts move.

A join shuffles whole texts.  Where few of them have a partner, a bitmap of the
ids sought keeps the others at their place.  It has a fixed size and knows no
false negatives, so the join that follows is exact, whatever slips through.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the map: 8 MB, however many ids there are.
SLOTS = 1 << 26


def _slot(column: str) -> Column:
    return F.pmod(F.xxhash64(F.col(column).cast("long")), F.lit(SLOTS))


def bitmap(ids: DataFrame, column: str = "doc_id") -> np.ndarray:
    """The slots of all ``ids`` (a missing id has one too) as 64-bit words."""
    bits = (ids.select(_slot(column).alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
            .agg(F.bit_or(F.expr("shiftleft(1L, cast(slot & 63 AS int))")).alias("bits")).toArrow())
    out = np.zeros(SLOTS // 64, np.int64)
    out[bits.column("word").to_numpy()] = bits.column("bits").to_numpy()
    return out


def rows_in(table: DataFrame, bits: np.ndarray, inside: bool, column: str = "doc_id") -> DataFrame:
    """The rows of ``table`` whose id may be in ``bits``, or those whose id
    can't be.  Each row is in one of the two."""
    sent = table.sparkSession.sparkContext.broadcast(bits)
    names = [f"c{i}" for i in range(len(table.columns))]
    plain = table.select("*", _slot(column).alias("slot")).toDF(*names, "slot")

    def choose(batches):
        for batch in batches:
            slots = batch.column(len(names)).to_numpy()
            hit = (sent.value[slots >> 6] >> (slots & 63)) & 1 == int(inside)
            yield pa.RecordBatch.from_arrays(batch.columns[:-1], names).filter(pa.array(hit))

    return plain.mapInArrow(choose, plain.drop("slot").schema).toDF(*table.columns)
