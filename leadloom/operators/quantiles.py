"""Exact order statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.combine import lookup


def exact_median(
    df: DataFrame,
    keys: list[str],
    value_col: str,
    output_col: str,
    accuracy: int = 10_000,
) -> DataFrame:
    """Compute the exact median of each key's non-null values without collecting them in a single task.

    A mergeable quantile sketch bounds the middle ranks with a margin of several times its rank error. Clamping
    all values to those bounds preserves the median, while out-of-range values are aggregated into two counts
    before the shuffle.
    """
    margin = min(4 / accuracy, 0.5)
    values = df.select(*keys, value_col).filter(F.col(value_col).isNotNull())
    bounds = values.groupBy(*keys).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias(
            "bracket"
        )
    )
    clamped = F.least(
        F.greatest(F.col(value_col), F.col("bracket")[0]), F.col("bracket")[1]
    )
    counts = (
        lookup(values, bounds, keys).groupBy(*keys, clamped.alias(value_col)).count()
    )
    key_window = Window.partitionBy(*keys)
    midpoint_offset = 2 * F.sum("count").over(key_window.orderBy(value_col)) - F.sum(
        "count"
    ).over(key_window)
    lower = F.min(F.when(F.col("past_middle") >= 0, F.col(value_col)))
    upper = F.min(F.when(F.col("past_middle") > 0, F.col(value_col)))
    return (
        counts.withColumn("past_middle", midpoint_offset)
        .groupBy(*keys)
        .agg(((lower + upper) / 2).alias(output_col))
    )


def exclusive_quartile(sorted_values: Column, quartile: int) -> Column:
    """Return the interpolated value at position quartile * (n + 1) / 4 of a sorted array. Requires n >= 4."""
    position = quartile * (F.size(sorted_values) + 1) / 4
    lower_rank = position.cast("int")
    lower = F.get(sorted_values, lower_rank - 1)
    upper = F.get(sorted_values, lower_rank)
    return lower + (position - lower_rank) * (upper - lower)
