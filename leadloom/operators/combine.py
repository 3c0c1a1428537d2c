"""Join, union and reshape helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join `df` many-to-one to `lookup_df`, tolerating skewed join keys.

    Adaptive query execution broadcasts `lookup_df` if it is small at runtime, and otherwise splits skewed partitions
    across tasks. Splitting requires both sides to come directly from a shuffle, which is not the case if
    `lookup_df` was just aggregated by the same keys. Also joining on the key hash forces that shuffle. The hash
    appears only in the join condition, since a column would add eight incompressible bytes to every shuffled row.
    """
    aliases = {key: f"_detail_{key}" for key in keys}
    condition = [
        *(F.col(key) == F.col(aliases[key]) for key in keys),
        F.xxhash64(*keys) == F.xxhash64(*aliases.values()),
    ]
    reordered = df.select(*keys, *df.drop(*keys).columns)
    return reordered.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def explode_rows(rows: Iterable[dict[str, Any]]) -> Column:
    """Return an expression that explodes each input row into `rows`, whose values are columns or literals."""
    return F.inline(_struct_array(rows))


def aggregate_to_rows(df: DataFrame, rows: Iterable[dict[str, Any]]) -> DataFrame:
    """Compute several rows of aggregates in a single scan, even when `df` is empty."""
    return df.agg(_struct_array(rows).alias("rows")).select(F.inline("rows"))


def _struct_array(rows: Iterable[dict[str, Any]]) -> Column:
    return F.array(
        *(
            F.struct(*(F.lit(value).alias(name) for name, value in row.items()))
            for row in rows
        )
    )
