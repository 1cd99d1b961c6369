"""Bit maps of fixed size that let a scan skip rows without a partner.

A bit map of hashed keys may let strangers pass but never drops a key, so an exact
join follows.  Its size doesn't depend on the number of keys, and every task can hold
it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 4 MB
FILTER_BITS = 1 << 25
HASH_FACTOR = 0x2545F4914F6CDD1D


def _slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * np.uint64(HASH_FACTOR)) >> np.uint64(39)


def key_bits(keys: DataFrame) -> np.ndarray:
    """Bit map of the only column of ``keys``, a bigint."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS // 64, np.uint64)
        for batch in batches:
            slots = _slots(batch.column(0).to_numpy(zero_copy_only=False))
            np.bitwise_or.at(bits, slots >> np.uint64(6), np.uint64(1) << (slots & np.uint64(63)))
        filled = np.flatnonzero(bits)
        yield pa.RecordBatch.from_pydict({"word": filled, "bits": bits[filled].view(np.int64)})

    filled = (keys.dropna().mapInArrow(words, "word bigint, bits bigint")
              .groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow())
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[filled.column(0).to_numpy()] = filled.column(1).to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be among those of the bit map."""
    slots = _slots(keys)
    return (bits[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


def is_among(key: Column, keys: DataFrame) -> Column:
    """Whether a bigint column may be among ``keys``; false for null."""
    bits = keys.sparkSession.sparkContext.broadcast(key_bits(keys))

    @F.arrow_udf("boolean")
    def test(values: pa.Array) -> pa.Array:
        found = may_hold(bits.value, values.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(found & values.is_valid().to_numpy(zero_copy_only=False))

    return test(key)
