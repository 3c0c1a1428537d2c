"""Tests for reading large CSV files with multiline fields. The malformed files are synthetic."""

import csv
import random

import pytest

from leadloom.sources import csv_files
from leadloom.sources.feeds import read_crm_export
from tests.support import settings, collect_sorted

HEADER = ["product", "an\nextra", "series", "sales_price"]
CELL_FRAGMENTS = [
    "plain",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\r",
    "\\",
    "é😀",
    "#",
    '",\n"',
]


@pytest.fixture
def read(spark, tmp_path):
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        yield lambda split_bytes=1: read_crm_export(
            spark, str(tmp_path), "crm_products", split_bytes
        )


@pytest.mark.parametrize("row_end, encoding", [("\n", "utf-8"), ("\r\n", "utf-8-sig")])
def test_split_read_uses_multiple_partitions_and_preserves_fields(
    read, tmp_path, row_end, encoding
):
    rng = random.Random(row_end)
    fields = [
        "".join(rng.choices(CELL_FRAGMENTS, k=rng.randrange(4))) for _ in range(4500)
    ]
    rows = [[f"{i:04}", *fields[3 * i : 3 * i + 3]] for i in range(1500)]
    rows[700][2] = f"a,cell,of,many{row_end}" * 1000
    with open(
        tmp_path / "crm_products.csv", "w", newline="", encoding=encoding
    ) as file:
        csv.writer(file, lineterminator=row_end).writerows(
            [HEADER, *rows[:900], [], *rows[900:]]
        )
    expected = [(row[0], row[2] or None, row[3] or None) for row in rows]
    split_df = read()
    assert (
        collect_sorted(split_df)
        == expected
        == collect_sorted(read(split_bytes=1 << 30))
    )
    assert split_df.selectExpr("spark_partition_id()").distinct().count() > 10


def test_unescaped_quote_falls_back_to_whole_file_read(read, tmp_path):
    (tmp_path / "crm_products.csv").write_text(
        'product,series,sales_price\n5" disk,a,1\nb,b,2\n3" disk,c,3\n'
    )
    assert collect_sorted(read(), "product") == [('3" disk',), ('5" disk',), ("b",)]


@pytest.mark.parametrize("split_bytes", [1, 1 << 30])
def test_rejects_row_with_too_few_fields(read, tmp_path, split_bytes):
    (tmp_path / "crm_products.csv").write_text("product,series,sales_price\na,b\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read(split_bytes).collect()


def test_reads_long_header_and_rejects_header_over_size_limit(
    read, tmp_path, monkeypatch
):
    (tmp_path / "crm_products.csv").write_bytes(
        b"x" * 100_000 + b",product,series,sales_price\r\n0,a,b,c\r\n"
    )
    assert collect_sorted(read(1 << 30)) == [("a", "b", "c")]
    monkeypatch.setattr(csv_files, "HEADER_READ_BYTES", (100, 1000))
    with pytest.raises(ValueError, match="does not end"):
        read()
