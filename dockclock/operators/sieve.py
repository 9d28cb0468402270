"""Bloom-style bitmap filters that drop most non-matching rows before a join shuffles them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockclock.sources.scratch import stage

# The key bitmap is capped at 2**27 bits (16 MB), regardless of data size.
ADDRESS_BITS = 27
# A job may hold several staged bitmaps at a time, so these have a lower cap.
MAX_STORED_BITS = 2**26


@dataclass(frozen=True)
class BitmapFilter:
    """A staged bitmap of key hashes. Allows false positives but no false negatives."""

    bitmap: DataFrame
    n_bits: int

    @classmethod
    def of(
        cls, build_df: DataFrame, key_hash: Column, bits_per_key: int = 12
    ) -> BitmapFilter:
        """Build a filter with a false positive rate of about 1 in ``bits_per_key``.

        The rate rises once the bitmap reaches ``MAX_STORED_BITS``. ``build_df`` is counted first,
        so it should be cheap to read twice.
        """
        n_bits = min(max(build_df.count(), 1) * bits_per_key, MAX_STORED_BITS)
        return cls(stage(_build_bitmap(build_df, _bit_index(key_hash, n_bits))), n_bits)

    def passing(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return self._join(df, key_hash, "left_semi")

    def held_back(self, df: DataFrame, key_hash: Column) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return self._join(df, key_hash, "left_anti")

    def _join(self, df: DataFrame, key_hash: Column, how: str) -> DataFrame:
        return df.join(
            F.broadcast(self.bitmap),
            _is_bit_set(_bit_index(key_hash, self.n_bits)),
            how,
        )


def prefilter_by_keys(df: DataFrame, build_df: DataFrame, keys: list[str]) -> DataFrame:
    """Keep all rows whose key occurs in ``build_df`` (null-safe), plus a few false positives.

    The false positive rate is about 1% per million keys in ``build_df``, so an exact join must
    follow.
    """
    bit_index = F.shiftrightunsigned(F.xxhash64(*keys), 64 - ADDRESS_BITS)
    bitmap = F.broadcast(_build_bitmap(build_df, bit_index))
    return (
        df.withColumn("_slot", bit_index)
        .join(bitmap, _is_bit_set(F.col("_slot")))
        .select(df.columns)
    )


def _bit_index(key_hash: Column, n_bits: int) -> Column:
    return F.shiftright(F.shiftrightunsigned(key_hash, 32) * n_bits, 32)


def _build_bitmap(build_df: DataFrame, bit_index: Column) -> DataFrame:
    return (
        build_df.select(bit_index.alias("_slot"))
        .groupBy(F.expr("_slot >> 6 AS _word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(_slot & 63))) AS _bits"))
    )


def _is_bit_set(bit_index: Column) -> Column:
    bit = F.getbit("_bits", bit_index.bitwiseAND(63).cast("int"))
    return (F.col("_word") == F.shiftright(bit_index, 6)) & (bit == 1)
