"""Readers for raw feeds: Parquet tables, CRM exports as CSV and polled events as JSON Lines."""

from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from leadloom.functions.logic import first_match
from leadloom.functions.parsing import parse_moment
from leadloom.functions.text import empty_to_null
from leadloom.operators.combine import union_all
from leadloom.sources import files
from leadloom.sources.csv_files import SPLIT_BYTES, read_csv_files
from leadloom.sources.schemas import CRM_COLUMNS, SCHEMAS, require_columns

CORRUPT_RECORD_COLUMN = "_corrupt_record"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the raw table `<folder>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_crm_export(
    spark: SparkSession, folder: str, name: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read the export `<folder>/<name>.csv`, a single file or a directory of part files, as string columns.

    Columns are matched by header name in any order, and extra columns are ignored. All line breaks within fields
    are preserved, and files larger than `split_bytes` are still split across tasks; see `csv_files`.
    """
    path = f"{folder}/{name}.csv"
    columns = CRM_COLUMNS[name]
    input_files = (
        spark.read.text(path).inputFiles() if files.exists(spark, path) else []
    )
    if not input_files:
        raise FileNotFoundError(f"CRM export is missing: {path}")
    dfs = list(read_csv_files(spark, map(unquote, input_files), split_bytes))
    for header in [df.columns for df in dfs] or [[]]:
        require_columns(name, header, columns)
    return union_all(
        df.select(*(empty_to_null(column).alias(column) for column in columns))
        for df in dfs
    )


def read_lead_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read all lead events under `path`; see `stream_feed` for timestamp and parse error handling."""
    return _parse_feed_lines(
        spark.read.json(path, _landing_schema("lead_events"), recursiveFileLookup=True),
        "lead_events",
    )


def stream_feed(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the JSON Lines files of feed `name` from `path` in arrival order.

    Timestamps may include a time zone and are converted to UTC. Missing fields are null. No records are dropped:
    `fault` is 'broken_line' for a corrupt record and 'unreadable_time' if an unparseable timestamp was set to null.
    """
    reader = spark.readStream.schema(_landing_schema(name)).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _parse_feed_lines(reader.json(path), name)


class ParseErrorCounter:
    """Counts input lines and parse errors during the first action on `lines`, without an extra scan."""

    def __init__(self, lines: DataFrame):
        self._observed = Observation()
        error_counts = (
            F.count_if(F.col("fault") == fault).alias(fault)
            for fault in ("broken_line", "unreadable_time")
        )
        self.lines = lines.observe(
            self._observed, F.count(F.lit(1)).alias("lines"), *error_counts
        )

    def describe(self) -> str:
        """Format the line and parse error counts for an audit row. Blocks until the first action completes."""
        counts = defaultdict(int, self._observed.get)
        return "{lines} lines, {broken_line} broken, {unreadable_time} with an unreadable time".format_map(
            counts
        )


def _timestamp_columns(name: str) -> list[str]:
    return [
        field.name
        for field in StructType.fromDDL(SCHEMAS[name])
        if field.dataType == TimestampNTZType()
    ]


def _landing_schema(name: str) -> str:
    return f"{SCHEMAS[name].replace('timestamp_ntz', 'string')}, {CORRUPT_RECORD_COLUMN} string"


def _parse_feed_lines(lines: DataFrame, name: str) -> DataFrame:
    timestamps = {column: parse_moment(column) for column in _timestamp_columns(name)}
    timestamp_errors = (
        (F.isnotnull(column) & ts.isNull(), "unreadable_time")
        for column, ts in timestamps.items()
    )
    fault = first_match(
        [(F.isnotnull(CORRUPT_RECORD_COLUMN), "broken_line"), *timestamp_errors]
    )
    return lines.withColumns({**timestamps, "fault": fault}).drop(CORRUPT_RECORD_COLUMN)
