"""Exactly-once delivery of a stream into a stored table."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def start(
    stream_df: DataFrame,
    table_path: str,
    write_batch: Callable[[DataFrame, int], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `write_batch` to write each micro-batch, by batch ID, to the table at `table_path`.

    Replaying a committed batch after a restart is a no-op. The checkpoint is stored inside the table's folder
    so the two always move together. With a trigger interval `every`, such as '1 minute', the query runs until
    stopped; otherwise it processes all available data and terminates.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{table_path}/_progress"
    )
    return writer.foreachBatch(write_batch).trigger(**trigger).start()
