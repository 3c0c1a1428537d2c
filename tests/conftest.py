import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from leadloom.session import build_session
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("managed-tables")),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(data_dir, tmp_path_factory) -> str:
    """Return a folder containing the smallest sample tables with edge-case rows appended."""
    folder = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        sample = pq.read_table(data_dir / "sf0.001" / f"{name}.parquet")
        records = [
            row if isinstance(row, dict) else dict(zip(sample.column_names, row))
            for row in rows
        ]
        pq.write_table(
            pa.Table.from_pylist(sample.to_pylist() + records, sample.schema),
            folder / f"{name}.parquet",
        )
    return str(folder)
