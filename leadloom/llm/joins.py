"""Join helpers that broadcast tables based on measured size and otherwise salt hot keys to reduce skew."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.session import materialize

BROADCAST_BYTES = 32 << 20
HOT_KEY_PARTS = 4096


def skew_aware_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    spread: str | None = None,
) -> DataFrame:
    """Join `df` to `lookup_df` on `key`. Lookup columns overwrite columns with the same name.

    `lookup_df` is materialized first and broadcast if its size is at most `BROADCAST_BYTES`, which avoids shuffling
    wide rows. Otherwise both sides are shuffled. If `df` has duplicate keys, set `spread` to a column that
    distinguishes those rows; it is used to salt each hot key across tasks in proportion to its row count.
    """
    lookup_df = materialize(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    lookup_cols = (
        []
        if how in ("semi", "anti")
        else [name for name in lookup_df.columns if name != key]
    )
    left_df = df.drop(*lookup_cols).select(
        F.col(key).alias("key"), F.struct("*").alias("row")
    )
    right_df = lookup_df.select(F.col(key).alias("key"), F.struct("*").alias("details"))
    if size_bytes <= BROADCAST_BYTES:
        joined_df = left_df.join(F.broadcast(right_df), "key", how)
    elif spread is None:
        joined_df = left_df.join(right_df.hint("merge"), "key", how)
    else:
        joined_df = _salted_join(
            left_df, right_df, how, F.xxhash64(F.col("row")[spread])
        )
    return joined_df.select(
        "row.*", *(F.col("details")[name].alias(name) for name in lookup_cols)
    )


def _salted_join(
    left_df: DataFrame, right_df: DataFrame, how: str, spread: Column
) -> DataFrame:
    """Join, salting keys with over `1 / HOT_KEY_PARTS` of the left rows. Fewer than `HOT_KEY_PARTS` keys can qualify."""
    key_counts_df = materialize(left_df.groupBy("key").count())
    total_rows = key_counts_df.agg(F.sum("count")).first()[0] or 1
    buckets_per_key = F.ceil(F.col("count") / total_rows * HOT_KEY_PARTS).alias("parts")
    hot_keys_df = F.broadcast(
        key_counts_df.select("key", buckets_per_key).filter("parts > 1")
    )
    num_salts = F.coalesce("parts", F.lit(1))
    left_df = left_df.join(hot_keys_df, "key", "left").select(
        "key", "row", F.pmod(spread, num_salts).alias("salt")
    )
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
    right_df = right_df.join(hot_keys_df, "key", "left").select(
        "key", "details", exploded_salts
    )
    return left_df.join(right_df.hint("merge"), ["key", "salt"], how)


def iter_bounded_blocks(
    df: DataFrame, size: Column, max_size: int
) -> Iterator[pa.Table]:
    """Yield distinct rows in hash-partitioned blocks, each at most `max_size` excluding its largest row."""
    df, num_blocks = materialize(df.distinct()), 1
    while True:
        block_id = F.pmod(F.xxhash64(*df.columns), F.lit(num_blocks))
        block_sizes_df = df.groupBy(block_id).agg(
            (F.sum(size) - F.max(size)).alias("size")
        )
        largest_block_size = block_sizes_df.agg(F.max("size")).first()[0] or 0
        if largest_block_size <= max_size:
            break
        num_blocks = math.ceil(1.25 * num_blocks * largest_block_size / max_size)
    for idx in range(num_blocks):
        yield df.filter(block_id == idx).toArrow()
