"""Bloom filter joins that avoid shuffling most of a wide table when few of its rows match."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtally.functions.names import unique_column_names
from viewtally.operators.skew import fits_broadcast, salted_join
from viewtally.sources.scratch import materialize

# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a materialised lookup.

    Uses a Bloom filter on ``key``. Beyond about ten million keys the filter saturates and the
    false positive rate rises; there are never false negatives.
    """
    word_col, bits_col = unique_column_names(df, "filter_word", "filter_bits")
    num_words = min(lookup.count() // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(num_words))
    bit_positions = (
        F.shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    key_mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    bloom_filter = lookup.groupBy(word_index.alias(word_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    probed = df.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_match = F.col(bits_col).bitwiseAND(key_mask).eqNullSafe(key_mask)
    return probed.filter(might_match).drop(word_col, bits_col), probed.filter(
        ~might_match
    ).drop(word_col, bits_col)


def bloom_filter_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    spread: str | None = None,
) -> DataFrame:
    """Run an inner or left join, shuffling only the rows that are likely to match.

    The lookup is materialised, then broadcast if it fits. If the join key may be skewed, pass
    ``spread`` as the column to salt it by; see ``lookup_join``.
    """
    lookup = materialize(lookup)
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    candidates, unmatched = split_by_keys(df, lookup, key)
    if spread is None:
        joined = candidates.join(lookup.hint("merge"), key, how)
    else:
        joined = salted_join(materialize(candidates), lookup, [key], spread, how)
    return (
        joined.unionByName(unmatched, allowMissingColumns=True)
        if how == "left"
        else joined
    )
