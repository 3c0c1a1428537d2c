"""Helpers for materializing an operator's expensive intermediate steps."""

import pyarrow as pa
from pyspark.sql import DataFrame

from leadloom.session import (
    SMALL_ARROW_BATCHES,
    materialize,
    new_scratch_path,
    temporary_defaults,
)

STEP_SETTINGS = {
    **SMALL_ARROW_BATCHES,
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# For reading multi-megabyte rows, which Spark would otherwise load in batches of 4,096.
SINGLE_ROW_READ_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "1"}
# For also writing such rows: Parquet would otherwise buffer 100 rows per page and compress the whole page off-heap.
LARGE_ROW_SETTINGS = {
    **SINGLE_ROW_READ_SETTINGS,
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}


def materialize_step(df: DataFrame) -> DataFrame:
    """Materialize a step that processes full texts, cleaning up shuffle files eagerly to free disk for the next step."""
    with temporary_defaults(df.sparkSession, STEP_SETTINGS):
        return materialize(df)


def materialize_partitioned_step(df: DataFrame, partition_col: str) -> DataFrame:
    """Like `materialize_step`, but partition the output by `partition_col` to enable partition pruning."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "table")
    with temporary_defaults(spark, STEP_SETTINGS):
        df.write.partitionBy(partition_col).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def release_freed_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the OS. Call this from within a task.

    Python workers outlive their tasks and would otherwise retain their peak memory through the executor's later steps.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()
