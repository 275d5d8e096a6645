"""A size-bounded Bloom filter, built with Spark and queried with numpy."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecellar.runtime import ship_package

# Caps the filter at 32 MiB. Having more keys than words only raises the false positive rate.
_MAX_WORDS_LOG2 = 22

# Each key sets three bits in one word, selected by the key's six-bit fields at these offsets.
_HASH_BIT_OFFSETS = (8, 14, 20)


@dataclass(frozen=True)
class BloomFilter:
    words: np.ndarray
    shift: int

    @classmethod
    def of(cls, df: DataFrame, key: str, expected_keys: int) -> Self:
        """Build a filter from a bigint column whose values are already hashed."""
        log2_words = min((4 * expected_keys + 1).bit_length(), _MAX_WORDS_LOG2)
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {offset}) & 63))"
            for offset in _HASH_BIT_OFFSETS
        )
        word_index = F.shiftrightunsigned(key, 64 - log2_words).alias("place")
        nonzero_words = (
            df.groupBy(word_index)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        words = np.zeros(2**log2_words, np.int64)
        words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
        return cls(words, 64 - log2_words)

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned ``keys`` that match, including false positives."""
        words = self.words.take((keys >> self.shift).view(np.int64))
        candidates = np.flatnonzero(words)
        for offset in _HASH_BIT_OFFSETS:
            candidates = candidates[
                words[candidates] >> (keys[candidates] >> offset & 63).view(np.int64)
                & 1
                == 1
            ]
        return candidates

    def divide(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and non-matches on a non-null ``key``; no shuffle."""
        ship_package(df.sparkSession)
        broadcast_filter = df.sparkSession.sparkContext.broadcast(self)

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            mask = np.zeros(len(keys), bool)
            mask[broadcast_filter.value.may_hold(keys.to_numpy().view(np.uint64))] = (
                True
            )
            return pa.array(mask)

        return df.where(might_contain(key)), df.where(~might_contain(key))
