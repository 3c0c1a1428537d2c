"""Deduplicating and ranking rows without sorting a whole group in one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.session import materialize


def asc_nulls_last(*columns: str) -> list[Column]:
    """Return sort expressions for ascending code point order with nulls last, the tie-breaker in every model."""
    return [F.asc_nulls_last(column) for column in columns]


def first_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Deduplicate by `keys`, keeping the first row according to `order`.

    Spark also applies the limit before the shuffle, so a hot key shuffles only one row per input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def top_ranked(
    df: DataFrame, order: list[Column], limit: int, rank_col: str
) -> DataFrame:
    """Return the top `limit` rows, ranked from 1. Only those rows reach the single-partition window."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
    )


def with_global_rank(df: DataFrame, order: list[Column], rank_col: str) -> DataFrame:
    """Add a global row number from 1 by numbering each range partition and adding the preceding partitions' counts.

    Range bounds come from sampling, so the partition assignment is materialized before it is counted. The offsets
    table has one row per shuffle partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    preceding_count = F.sum("count").over(Window.orderBy("_range")) - F.col("count")
    offsets = (
        partitioned.groupBy("_range")
        .count()
        .select("_range", preceding_count.alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    ranked = partitioned.withColumn(rank_col, row_number).join(
        F.broadcast(offsets), "_range"
    )
    return ranked.withColumn(rank_col, F.col(rank_col) + F.col("_offset")).drop(
        "_range", "_offset"
    )
