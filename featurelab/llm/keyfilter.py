"""A filter of fixed size for rows whose key may be wanted."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

BITS = 23


class KeyFilter:
    """A bitmap of some bits of the hashes of all wanted keys: a megabyte, however many there are.

    It says yes for every wanted key and for a few others, more of them the more keys are wanted. It
    saves moving rows that a join would drop; the join itself must still follow.
    """

    def __init__(self, wanted: DataFrame, key: str):
        place = F.xxhash64(key).bitwiseAND(F.lit((1 << BITS) - 1)) + 1  # the SQL functions count from 1
        pieces = (wanted.groupBy(F.bitmap_bucket_number(place).alias("bucket"))
                  .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")))
        bitmap = np.zeros(((1 << BITS) // 32768, 4096), np.uint8)
        for row in pieces.collect():
            bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
        self._bitmap = bitmap.ravel()

    def maybe(self, key: str) -> Column:
        bitmap = self._bitmap

        @F.arrow_udf(BooleanType())
        def wanted(places: pa.Array) -> pa.Array:
            at = places.to_numpy(zero_copy_only=False)
            return pa.array(bitmap[at >> 3] >> (at & 7) & 1 == 1)

        return wanted(F.xxhash64(key).bitwiseAND(F.lit((1 << BITS) - 1)))
