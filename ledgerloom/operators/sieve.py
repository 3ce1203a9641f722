"""Prefilter a large table at scan time to the candidate rows for a join or aggregation.

The lookup keys are hashed into a Bloom filter of at most `MAX_WORDS` 64-bit words, which is broadcast regardless of
the key count. It has no false negatives, and its false positive rate grows with the number of keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ledgerloom.execution import fits_broadcast, materialise

# Gives a false positive rate under 1 percent for 3 million keys, and about 10 percent for 13 million.
MAX_WORDS = 1 << 20
_WORD, _BITS = "_sieve_word", "_sieve_bits"


def split_by_bloom_filter(
    rows: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into those that may match ``keys_df`` on ``keys`` and those that cannot.

    Matching is null-safe, and rows with equal keys go to the same output. Each output rescans ``rows``.
    """
    word_index, mask = _bloom_word_and_mask(
        [col(key).try_cast(rows.schema[key].dataType) for key in keys]
    )
    bloom_filter = materialise(
        keys_df.groupBy(word_index.alias(_WORD)).agg(bit_or(mask).alias(_BITS)), "sieve"
    )
    word_index, mask = _bloom_word_and_mask(keys)
    probed_df = rows.join(broadcast(bloom_filter), word_index == col(_WORD), "left")
    may_match = coalesce(_BITS, lit(0)).bitwiseAND(mask) == mask
    return probed_df.filter(may_match).drop(_WORD, _BITS), probed_df.filter(
        ~may_match
    ).drop(_WORD, _BITS)


def prefilter_by_key(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return a superset of the ``rows`` whose ``key`` is in ``keys_df``. Broadcastable inputs are not filtered."""
    return (
        rows if fits_broadcast(rows) else split_by_bloom_filter(rows, keys_df, [key])[0]
    )


def _bloom_word_and_mask(keys: Sequence[Column | str]) -> tuple[Column, Column]:
    """Return a word index from the low bits of the key's hash and a mask of three bit positions from the high bits."""
    key_hash = xxhash64(*keys)
    first_bit, second_bit, third_bit = (
        call_function(
            "shiftleft",
            lit(1).cast("long"),
            shiftright(key_hash, shift).bitwiseAND(63).cast("int"),
        )
        for shift in (46, 52, 58)
    )
    return pmod(key_hash, MAX_WORDS), first_bit.bitwiseOR(second_bit).bitwiseOR(
        third_bit
    )
