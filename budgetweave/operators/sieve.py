"""Bloom filtering to avoid shuffling rows that a join or aggregation would leave unchanged.

The relevant keys are added to a Bloom filter of bounded size, which is broadcast. A false positive
only causes a row to be shuffled unnecessarily, so results are exact for any number of keys.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from budgetweave.sources.workspace import materialize

# With ten million keys, the false positive rate is about 5%.
_WORDS = 2**20
_BITS_PER_KEY = 3


def split_by_candidate_keys(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``keys`` may be in ``lookup`` and definite non-matches.

    Matching is null-safe. The keys must be integers or strings, with the same types on both sides.
    Each output rescans ``df``, so its data must not change between scans.
    """
    key_hash = xxhash64(*keys)
    one = lit(1).cast("long")
    word_index = pmod(shiftright(key_hash, 6 * _BITS_PER_KEY), lit(_WORDS))
    bit_positions = (
        shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (call_function("shiftleft", one, position) for position in bit_positions)
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)

    bloom_filter = materialize(
        lookup.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_marks"))
    )
    joined = df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    is_candidate = zeroifnull("_marks").bitwiseAND(mask) == mask
    return joined.filter(is_candidate).drop(*bloom_filter.columns), joined.filter(
        ~is_candidate
    ).drop(*bloom_filter.columns)


def combine_duplicates(
    df: DataFrame, key: str, combine: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``combine`` to rows whose key may be duplicated, and pass the rest through.

    ``combine`` must process each key independently and leave a row with a unique key unchanged.
    For such rows only the key is shuffled, apart from Bloom filter false positives.
    """
    duplicate_keys = df.groupBy(key).count().filter(col("count") > 1)
    candidates, unique_rows = split_by_candidate_keys(df, duplicate_keys, [key])
    return unique_rows.unionByName(materialize(combine(candidates)))
