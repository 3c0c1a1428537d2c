"""Column profiling for verifying data integrity after a load or export."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import aggregate_to_rows, union_all


def profile_text(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the non-null count and total character length per table and column."""
    return union_all(
        aggregate_to_rows(
            table,
            (
                {
                    "source_name": name,
                    "column_name": column,
                    "filled_cells": F.count(column),
                    "total_chars": F.coalesce(F.sum(F.length(column)), F.lit(0)),
                }
                for column in table.columns
            ),
        )
        for name, table in tables.items()
    )


def profile_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return row, non-null and exact distinct counts per dataset and column."""
    return union_all(
        _profile_values(name, dataset) for name, dataset in datasets.items()
    )


def _profile_values(name: str, dataset: DataFrame) -> DataFrame:
    exploded_values = F.posexplode(
        F.array(*(F.col(column).cast("string") for column in dataset.columns))
    )
    value_counts = (
        dataset.select(exploded_values.alias("position", "value"))
        .groupBy("position", "value")
        .count()
    )
    rows = []
    for position, column in enumerate(dataset.columns):
        in_column = F.col("position") == position
        has_value = in_column & F.col("value").isNotNull()
        rows.append(
            {
                "dataset_name": name,
                "column_name": column,
                "row_count": F.coalesce(
                    F.sum(F.when(in_column, F.col("count"))), F.lit(0)
                ),
                "non_null_values": F.coalesce(
                    F.sum(F.when(has_value, F.col("count"))), F.lit(0)
                ),
                "distinct_values": F.count_if(has_value),
            }
        )
    return aggregate_to_rows(value_counts, rows)
