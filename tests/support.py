"""Helpers for building small tables and comparing results."""

import json
import math
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from leadloom.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
}


def arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts; missing fields are null. `schema` is DDL or a raw table name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
            for row in rows
        ],
        arrow_schema,
    )


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), SCHEMAS.get(schema, schema))


def write_raw_tables(folder: Path, **rows_by_table) -> str:
    """Write every raw table to `folder` as Parquet and return its path. Unspecified tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            arrow_table(name, rows_by_table.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_order
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_report_summary(folder) -> dict:
    return json.loads((Path(folder) / "summary.json").read_text())


def read_report_section(report_dir: Path, name: str) -> list[dict]:
    part_files = sorted(
        (report_dir / read_report_summary(report_dir)["sections"][name]).glob("*.json")
    )
    return [
        json.loads(line)
        for path in part_files
        for line in path.read_text().splitlines()
    ]


def write_landing_file(folder: Path, name: str, rows: list[dict]) -> str:
    """Write rows to a single JSON Lines file and return the landing folder path."""
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.jsonl").write_text(
        "".join(json.dumps(row, default=str) + "\n" for row in rows)
    )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@dataclass
class JobMetrics:
    """Shuffle metrics, output row count and physical plans for a group of Spark jobs."""

    shuffled_rows: int = 0
    shuffled_bytes: int = 0
    written_rows: int = 0
    plans: list[str] = field(default_factory=list)

    def scans(self, file_format: str) -> int:
        trees = (
            plan.partition("== Initial Plan")[0].partition("\n\n")[0]
            for plan in self.plans
        )
        return sum(len(re.findall(rf"Scan {file_format}\b", tree)) for tree in trees)


@contextmanager
def measured(spark: SparkSession) -> Iterator[JobMetrics]:
    """Yield a `JobMetrics` for the jobs run in the block, populated from Spark's listeners after the block exits."""
    metrics = JobMetrics()
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group_id, group_id)
    try:
        yield metrics
    finally:
        sc._jsc.clearJobGroup()
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    attempts = [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled_rows = sum(attempt.shuffleWriteRecords() for attempt in attempts)
    metrics.shuffled_bytes = sum(attempt.shuffleWriteBytes() for attempt in attempts)
    metrics.written_rows = sum(attempt.outputRecords() for attempt in attempts)
    recent_executions = (
        spark._jsparkSession.sharedState().statusStore().executionsList().takeRight(100)
    )
    executions = map(recent_executions.apply, range(recent_executions.size()))
    metrics.plans = [
        execution.physicalPlanDescription()
        for execution in executions
        if execution.description() == group_id
    ]


def run_sql(statement: str, folder) -> pa.Table:
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    actual, expected = (
        result.toArrow() if isinstance(result, DataFrame) else result
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows, expected_rows = (
        sorted((tuple(row.values()) for row in result.to_pylist()), key=_order)
        for result in (actual, expected)
    )
    assert len(actual_rows) == len(expected_rows)
    mismatches = [
        (got, wanted)
        for got, wanted in zip(actual_rows, expected_rows)
        if not all(map(_close, got, wanted))
    ]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[0]}"


def _close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _order(row: tuple) -> list:
    return [
        (value is None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
