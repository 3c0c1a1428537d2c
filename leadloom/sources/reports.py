"""Report folders: a small `summary.json` that points to JSON-lines sections of any size."""

import json
import uuid
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.outcome import Outcome
from leadloom.session import checkpoint, run_concurrently
from leadloom.sources import files

SUMMARY_FILE = "summary.json"
# Spark's default format would truncate timestamps to milliseconds.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreNullFields": False,
}
# Write options for large text outputs. Gzip files are not splittable, so cap the number of records per file.
GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": 500_000}
PLAIN_TEXT_ROWS = 100_000


def choose_compression_options(df: DataFrame) -> dict[str, Any]:
    """Return gzip options if `df` exceeds `PLAIN_TEXT_ROWS` rows. This triggers a count, so materialize `df` first."""
    return GZIP_OPTIONS if df.count() > PLAIN_TEXT_ROWS else {}


def append_json_lines(df: DataFrame, path: str, **options: Any) -> None:
    df.write.mode("append").options(**JSON_OPTIONS, **options).json(path)


def new_version_name() -> str:
    """Return a unique subdirectory name that sorts chronologically."""
    return f"edition-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def write_report(
    spark: SparkSession, folder: str, summary: dict[str, Any], **sections: DataFrame
) -> None:
    """Write the sections to a new version, then commit that version by writing the summary."""
    version = new_version_name()
    paths = {name: f"{version}/{name}" for name in sections}
    run_concurrently(
        spark,
        lambda name: append_json_lines(sections[name], f"{folder}/{paths[name]}"),
        sections,
    )
    summary_json = json.dumps(
        {**summary, "sections": paths}, indent=2, default=str, ensure_ascii=False
    )
    files.write_text(spark, f"{folder}/{SUMMARY_FILE}", summary_json + "\n")


def read_section(
    spark: SparkSession, folder: str, section: str, schema: StructType | str
) -> DataFrame | None:
    """Read a section of the current version. Return None if the report or section does not exist."""
    if not files.exists(spark, f"{folder}/{SUMMARY_FILE}"):
        return None
    path = json.loads(files.read_text(spark, f"{folder}/{SUMMARY_FILE}"))[
        "sections"
    ].get(section)
    return spark.read.json(f"{folder}/{path}", schema=schema) if path else None


def report_skipped(
    spark: SparkSession, folder: str, reason: str, strict: bool
) -> Outcome:
    """Write a summary-only report for a job that was skipped because it had no input."""
    outcome = Outcome.skipped(reason, strict)
    write_report(spark, folder, {"status": outcome.status, "reason": reason})
    return outcome


def publish(df: DataFrame, folder: str, section: str, **totals: Column) -> Outcome:
    """Checkpoint `df` and write it as a single-section report, with the row count and `totals` in the summary."""
    df = checkpoint(df)
    summary = df.agg(
        F.count("*").alias("row_count"),
        *(total.alias(name) for name, total in totals.items()),
    ).first()
    status = "ok" if summary.row_count else "no-data"
    write_report(
        df.sparkSession, folder, {"status": status, **summary.asDict()}, **{section: df}
    )
    return Outcome(df, status=status)
