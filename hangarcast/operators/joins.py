"""Join and union helpers for DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
)

# The prefilter is a bitmap of 64-bit words. Four keys per word gives a false positive rate of about 1/16.
KEYS_PER_WORD = 4
MAX_BITMAP_WORDS = 2**21


def lookup_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, whose join key may be heavily skewed, to a `lookup` table aggregated on that key.

    Adaptive query execution splits a hot key across tasks, but only when the join directly follows
    a shuffle on both sides. A plain join would reuse the partitioning of the lookup's aggregation,
    which prevents that optimization. Adding a hash of the key to the join keys forces new shuffles.
    The key columns must have the same types on both sides.
    """
    key_hash = xxhash64(*on)
    joined = df.withColumn("_digest", key_hash).join(
        lookup.withColumn("_digest", key_hash), ["_digest", *on], how
    )
    return joined.drop("_digest")


def prefilter_by_bitmap(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    max_words: int = MAX_BITMAP_WORDS,
) -> DataFrame:
    """Keep rows whose key is in `lookup`, plus a few false positives, to reduce the shuffle in a selective join.

    Each key sets one bit in a broadcast bitmap of at most `max_words` words. False positives rise as the bitmap fills,
    and with at least as many keys as bits `df` is returned unfiltered. `lookup` is read twice, so it should be
    materialized. The key columns must have the same types on both sides.
    """
    num_keys = lookup.count()
    if num_keys >= 64 * max_words:
        return df
    key_hash = xxhash64(*on)
    word_index = shiftrightunsigned(key_hash, 6) % min(
        num_keys // KEYS_PER_WORD + 1, max_words
    )
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = lookup.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    return df.join(
        broadcast(bitmap),
        (word_index == col("_word")) & (bit_mask.bitwiseAND(col("_bits")) != 0),
        "left_semi",
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
