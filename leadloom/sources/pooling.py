"""Compact small partitions into shared directories, so that late and replayed rows do not create many small files.

Partition values are compared as strings. Each directory is labelled with a single value, or with `first..last` for
a range of adjacent values. Readers prune directories by label alone, and reading a compacted directory scans at most
`POOL_ROWS` rows.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPACTION_THRESHOLD = 32
POOL_ROWS = 20_000
RANGE_SEPARATOR = ".."


def group_small_partitions(sizes: Mapping[str, int]) -> list[list[str]]:
    """Group adjacent partition values for compaction. Return no groups for `COMPACTION_THRESHOLD` or fewer values."""
    if len(sizes) <= COMPACTION_THRESHOLD:
        return []
    groups, row_count = [[]], 0
    for value, size in sorted(sizes.items()):
        if row_count + size > POOL_ROWS:
            groups.append([])
            row_count = 0
        groups[-1].append(value)
        row_count += size
    return [group for group in groups if len(group) > 1]


def relabel_partitions(
    df: DataFrame, column: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Replace each compacted value in `column` with its range label. One row per compacted value is broadcast."""
    labels = {
        value: f"{group[0]}{RANGE_SEPARATOR}{group[-1]}"
        for group in group_small_partitions(sizes)
        for value in group
    }
    if not labels:
        return df
    label_lookup = df.sparkSession.createDataFrame(
        pa.table({column: list(labels), "_pool": list(labels.values())})
    )
    joined = df.join(F.broadcast(label_lookup), column, "left")
    return joined.withColumn(column, F.coalesce("_pool", column)).select(*df.columns)


def prune_partitions(labels: Iterable[str], values: Sequence[str]) -> list[str]:
    """Return the labels of the directories that may contain any of `values`, which must be sorted."""

    def may_contain_values(label: str) -> bool:
        first, _, last = label.partition(RANGE_SEPARATOR)
        return bisect_left(values, first) < bisect_right(values, last or first)

    return sorted(filter(may_contain_values, labels))
