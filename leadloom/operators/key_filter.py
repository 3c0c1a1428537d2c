"""Bloom filter joins that look up a batch's keys in a large stored table without shuffling the table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import lookup

FILTER_WORDS = 1 << 20
BITS_PER_KEY = 4


def bloom_split(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may be in `keys_df` and rows whose key definitely is not.

    The keys of `keys_df` are hashed into a Bloom filter of 64-bit words. Only non-zero words are broadcast, so its
    size grows with the number of keys, up to `num_words`. The default gives a 2% false positive rate at six million
    keys. The keys must have the same types on both sides.
    """
    bloom, might_contain = _build_bloom_filter(keys_df, keys, num_words)
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def bloom_flag(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    flag_col: str,
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Add `flag_col`, true for the rows that `bloom_split` returns as possible matches. Equal keys get equal flags.

    Prefer this for computed keys, whose expression Spark would repeat for every bit in the joins of `bloom_split`.
    """
    bloom, might_contain = _build_bloom_filter(keys_df, keys, num_words)
    return (
        df.join(bloom, might_contain, "left")
        .withColumn(flag_col, F.isnotnull("_word"))
        .drop("_word", "_bits")
    )


def bloom_lookup(df: DataFrame, lookup_df: DataFrame, keys: list[str]) -> DataFrame:
    """Run a left `lookup` that shuffles only the rows that may have a match. Both sides are read twice."""
    flagged = bloom_flag(df, lookup_df, keys, "_wanted")
    joined = lookup(flagged.filter("_wanted").drop("_wanted"), lookup_df, keys)
    return joined.unionByName(
        flagged.filter("not _wanted").drop("_wanted"), allowMissingColumns=True
    )


def bloom_anti_join(
    batch: DataFrame,
    existing: DataFrame,
    keys: Sequence[str],
    num_words: int = FILTER_WORDS,
) -> DataFrame:
    """Return exactly the rows of `batch` whose key is not in `existing`.

    Only existing keys that pass the batch's Bloom filter reach the anti-join. `batch` is read twice, so it should
    be materialized.
    """
    candidate_keys, _ = bloom_split(existing.select(*keys), batch, keys, num_words)
    return lookup(batch, candidate_keys.distinct(), list(keys), "left_anti").select(
        *batch.columns
    )


def _build_bloom_filter(
    keys_df: DataFrame, keys: Sequence[str], num_words: int
) -> tuple[DataFrame, Column]:
    """Return the Bloom filter's words and the join condition that tests a row's key for membership."""
    key_hash = F.xxhash64(*keys)
    # A non-nullable index stops Spark from adding a null filter to `keys_df`, which would prevent shuffle reuse.
    word_index = F.coalesce(
        F.shiftrightunsigned(key_hash, 6 * BITS_PER_KEY) % num_words, F.lit(0)
    )
    bit_positions = (
        F.shiftrightunsigned(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ),
    )
    bloom = F.broadcast(
        keys_df.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return bloom, (word_index == F.col("_word")) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
