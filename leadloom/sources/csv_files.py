"""Parallel reader for multiline CSV files, whose quoted fields may contain line breaks.

Spark reads a multiline file in a single task because a line break may fall inside a quoted field. A line break ends
a row only if an even number of quotes precedes it. Large files are therefore read as plain text in blocks. Each block
counts its lines with an odd number of quotes, and a running sum over the blocks gives the quote parity at every line.
Only rows that span multiple lines are shuffled for reassembly.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadloom.functions.text import count_occurrences
from leadloom.session import materialize
from leadloom.sources import files

# RFC 4180: quotes are escaped by doubling, and fields keep their whitespace and line breaks.
CSV_DIALECT = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CELL_PATTERN = r'(?:(?:"[^"]*+")++|[^",]*+)'
VALID_ROW_PATTERN = rf"\A{CELL_PATTERN}(?:,{CELL_PATTERN})*+\z"
HEADER_PATTERN = re.compile(rb'((?:"[^"]*"|[^"\r\n])*+)(\r\n|\n|\r)')
HEADER_READ_BYTES = (4 << 10, 256 << 10, 16 << 20)
SPLIT_BYTES = 128 << 20


def read_csv_files(
    spark: SparkSession, parts: Iterable[str], split_bytes: int = SPLIT_BYTES
) -> Iterator[DataFrame]:
    """Yield one DataFrame of string columns per group of files with the same header, line separator and read strategy.

    The line separator is detected from each file's header. Files larger than `split_bytes` are split across tasks
    with identical results, unless they are compressed or their quoting violates RFC 4180. Empty files are skipped.
    """
    groups = defaultdict(list)
    for path in parts:
        header, row_end = read_header(spark, path)
        if header is not None:
            groups[
                header, row_end, files.splittable_bytes(spark, path) > split_bytes
            ].append(path)
    for (_, row_end, should_split), paths in groups.items():
        options = {**CSV_DIALECT, "lineSep": row_end, "mode": "FAILFAST"}
        schema = StructType(
            [
                StructField(name, StringType())
                for name in spark.read.csv(paths, **options).columns
            ]
        )
        if should_split and (rows := split_rows(spark, paths, row_end)) is not None:
            yield rows.select(
                F.inline(F.array(F.from_csv("row", schema.toDDL(), options)))
            )
        else:
            yield spark.read.csv(paths, schema, enforceSchema=False, **options)


def read_header(spark: SparkSession, path: str) -> tuple[bytes | None, str]:
    """Return a file's header row and line separator. The header is None for an empty file."""
    for size in HEADER_READ_BYTES:
        head = files.read_head(spark, path, size)
        if (match := HEADER_PATTERN.match(head)) and match.end() < size:
            return match[1], match[2].decode()
        if len(head) < size:
            return head or None, "\n"
    raise ValueError(
        f"The header of {path} does not end within {size} bytes; it may have an unclosed quote"
    )


def split_rows(spark: SparkSession, parts: list[str], row_end: str) -> DataFrame | None:
    """Return each data row's raw text in a `row` column, or None if malformed quoting makes quote parity unreliable."""
    lines = _read_lines_with_quote_parity(spark, parts, row_end)
    starts_in_quotes = F.col("flips_before") % 2 == 1
    ends_in_quotes = (F.col("flips_before") + F.col("flip")) % 2 == 1
    balanced_line = F.concat_ws(
        "", F.when(starts_in_quotes, '"'), "line", F.when(ends_in_quotes, '"')
    )
    if lines.filter(
        (F.col("file_flips") % 2 == 1)
        | (balanced_line.contains('"') & ~balanced_line.rlike(VALID_ROW_PATTERN))
    ).count():
        return None
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "place", "line")))
    multiline_rows = (
        lines.filter(starts_in_quotes | ends_in_quotes)
        .groupBy("file", F.expr("flips_before div 2"))
        .agg(
            F.array_join(sorted_lines.line, row_end).alias("line"),
            F.max("in_header").alias("in_header"),
        )
    )
    rows = (
        lines.filter(~starts_in_quotes & ~ends_in_quotes)
        .select("line", "in_header")
        .union(multiline_rows.select("line", "in_header"))
    )
    return rows.filter("not in_header and line != ''").select(
        F.col("line").alias("row")
    )


def _read_lines_with_quote_parity(
    spark: SparkSession, parts: list[str], row_end: str
) -> DataFrame:
    """Read lines with `flip` (1 for an odd quote count) and `flips_before` (its sum over the file's earlier lines).

    The lines are materialized because a second scan might split the files into different blocks. The broadcast
    offsets table has one row per block, so it scales like Spark's own task list.
    """

    def add_cumulative_flips(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in batches:
            flips = batch["flip"].to_numpy()
            yield batch.append_column(
                "task_flips", pa.array(running_total + np.cumsum(flips) - flips)
            )
            running_total += flips.sum()

    raw_lines = spark.read.text(parts, lineSep=row_end).select(
        F.xxhash64("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.col("value").alias("line"),
        (count_occurrences(F.col("value"), '"') % 2).cast("long").alias("flip"),
    )
    schema = (
        "file long, block long, place long, line string, flip long, task_flips long"
    )
    lines = materialize(raw_lines.mapInArrow(add_cumulative_flips, schema))
    blocks = lines.groupBy("file", "block").agg(
        F.sum("flip").alias("flips"),
        F.min("task_flips").alias("carried"),
        F.min("place").alias("first_place"),
    )
    file_window = Window.partitionBy("file")
    offset = (
        F.sum("flips").over(file_window.orderBy("block"))
        - F.col("flips")
        - F.col("carried")
    )
    offsets = materialize(
        blocks.withColumns(
            {"offset": offset, "file_flips": F.sum("flips").over(file_window)}
        )
    )
    return lines.join(F.broadcast(offsets), ["file", "block"]).selectExpr(
        "*",
        "offset + task_flips as flips_before",
        "block = 0 and place = first_place as in_header",
    )
