"""Reporting packs: saved query files with checksums, published as self-contained releases."""

import hashlib
import json
import re
from collections.abc import Mapping, Sequence
from datetime import date, datetime
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadloom.quality.saved_queries import as_read_only_query, dashboard_statements
from leadloom.session import checkpoint, run_concurrently
from leadloom.sources import files
from leadloom.sources.reports import write_report
from leadloom.sources.schemas import text_schema

FILE_METADATA_TYPE = pa.struct(
    {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "size_bytes": pa.int64(),
        "sha256": pa.string(),
        "sql_text": pa.string(),
    }
)
STATEMENT_SCHEMA = """
    package_name string, package_version string, asset_name string, audience string, statement_number int,
    sql_text string, sha256 string, result_rows bigint"""
# Matches quoted text, comments and semicolons. A semicolon inside quotes or a comment does not end a statement.
SQL_TOKEN_PATTERN = re.compile(
    r"""('(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/|;)""", re.DOTALL
)
FUNNEL_VIEW_SQL = """-- {title}: each office's months since {start}; ratios and days are rounded for display.
select regional_office, metric_month, total_opportunities, won_opportunities, lost_opportunities, leakage_points,
       round(avg_cycle_days, 2) as avg_cycle_days, round(avg_stage_age_days, 2) as avg_stage_age_days,
       round(win_rate, 4) as win_rate, round(leakage_ratio, 4) as leakage_ratio
from {mart}
where metric_month >= date '{start}'
order by metric_month desc, regional_office;
"""


class Asset(NamedTuple):
    """A saved query file, identified by its path relative to the pack folder."""

    file_name: str
    name: str
    audience: str


def create_assets_df(spark: SparkSession, assets: Sequence[Asset]) -> DataFrame:
    return spark.createDataFrame(
        [tuple(asset) for asset in assets], text_schema(Asset._fields)
    )


def save_dashboard_queries(
    spark: SparkSession, pack_folder: str, today: date
) -> list[Asset]:
    """Write the standard dashboard queries to SQL files and return them as assets."""
    start_date = date(today.year - 1, today.month, 1)
    statements = dashboard_statements(today)
    sql_by_asset = {
        Asset(f"{mart}.sql", title, audience): FUNNEL_VIEW_SQL.format(
            title=title, mart=mart, start=start_date
        )
        for title, audience, mart in (
            ("Executive Funnel View", "executive", "executive_overview"),
            ("Public-Sector Funnel View", "public-sector", "public_sector_overview"),
        )
    }
    sql_by_asset[Asset("templates.sql", "Safe Templates", "analytics-engineering")] = (
        "\n".join(
            f"-- {name}\n{statements[name]};\n"
            for name in ("prolonged_stage_age", "top_leakage", "win_rate_by_office")
        )
    )
    for asset, sql_text in sql_by_asset.items():
        files.write_text(spark, f"{pack_folder}/{asset.file_name}", sql_text)
    return list(sql_by_asset)


def add_file_metadata(assets: DataFrame, pack_folder: str) -> DataFrame:
    """Add path, modified_at, size_bytes, sha256 and sql_text columns for each asset's `file_name`.

    Executors open files directly by name, so empty, hidden and nested files are included. All added columns are
    null for a missing file.
    """
    folder = files.qualify_path(assets.sparkSession, pack_folder)
    metadata_type = FILE_METADATA_TYPE

    @F.arrow_udf(from_arrow_type(metadata_type))
    def read_files(file_names: pa.Array) -> pa.Array:
        fs, root = FileSystem.from_uri(quote(folder, safe=":/@"))

        def read_metadata(name: str | None) -> tuple | None:
            file_info = fs.get_file_info(f"{root}/{name or ''}")
            if not file_info.is_file:
                return None
            with fs.open_input_stream(file_info.path, compression=None) as file:
                content = file.read()
            digest = hashlib.sha256(content).hexdigest()
            return (
                f"{folder}/{name}",
                file_info.mtime,
                len(content),
                digest,
                content.decode(errors="replace"),
            )

        return pa.array(
            [read_metadata(name) for name in file_names.to_pylist()], metadata_type
        )

    return assets.withColumn("_file", read_files("file_name")).select(
        *assets.columns, "_file.*"
    )


def _find_existing_assets(
    assets: DataFrame, pack_folder: str, strict: bool
) -> tuple[DataFrame, int, int]:
    """Return the existing assets with their file metadata, plus the counts of found and missing files."""
    entries = checkpoint(add_file_metadata(assets, pack_folder))
    missing_file = F.when(F.col("path").isNull(), F.col("file_name"))
    found_count, missing_count, example = entries.agg(
        F.count("path"), F.count(missing_file), F.min(missing_file)
    ).first()
    if strict and missing_count:
        raise FileNotFoundError(
            f"{missing_count} files of the pack are missing, such as {example}"
        )
    return entries.where("path is not null"), found_count, missing_count


def write_manifest(
    assets: DataFrame,
    pack_folder: str,
    manifest_folder: str,
    name: str,
    version: str,
    strict: bool = False,
) -> DataFrame:
    """Write the manifest for a pack of any size and return its entries. Missing files raise an error in strict mode."""
    entries, found_count, missing_count = _find_existing_assets(
        assets, pack_folder, strict
    )
    summary = {
        "pack_name": name,
        "version": version,
        "asset_count": found_count,
        "missing_count": missing_count,
    }
    write_report(assets.sparkSession, manifest_folder, summary, assets=entries)
    return entries


def publish_pack(
    spark: SparkSession,
    assets: Sequence[Asset],
    pack_folder: str,
    path: str,
    name: str,
    version: str,
    now: datetime,
    strict: bool = False,
) -> None:
    """Write the assets and their SQL text to a single self-contained JSON file.

    Missing files are skipped, or raise an error in strict mode.
    """
    entries, found_count, _ = _find_existing_assets(
        create_assets_df(spark, assets), pack_folder, strict
    )
    records = [
        row.asDict()
        for row in entries.select(
            "name", "audience", "path", "sha256", "sql_text"
        ).collect()
    ]
    pack = {
        "package_name": name,
        "package_version": version,
        "generated_at": now.isoformat(),
        "asset_count": found_count,
    }
    files.write_text(
        spark,
        path,
        json.dumps({**pack, "assets": records}, indent=2, ensure_ascii=False) + "\n",
    )


def split_statements(sql_text: str) -> list[str]:
    """Split SQL text into statements, stripping comments."""
    statements = [""]
    for token in SQL_TOKEN_PATTERN.split(sql_text):
        if token == ";":
            statements.append("")
        else:
            statements[-1] += " " if token.startswith(("--", "/*")) else token
    return [statement.strip() for statement in statements if statement.strip()]


def run_pack(
    spark: SparkSession, path: str, marts: Mapping[str, DataFrame]
) -> DataFrame:
    """Run each statement in a published pack against the marts, as a consumer would, and return the row counts."""
    pack = json.loads(files.read_text(spark, path))
    for name, mart in marts.items():
        mart.createOrReplaceTempView(name)

    def run_statement(job: tuple[dict, int, str]) -> tuple:
        asset, statement_number, statement = job
        metadata = (
            pack["package_name"],
            pack["package_version"],
            asset["name"],
            asset["audience"],
            statement_number,
        )
        return (
            *metadata,
            asset["sql_text"],
            asset["sha256"],
            as_read_only_query(spark, statement).count(),
        )

    jobs = [
        (asset, statement_number, statement)
        for asset in pack["assets"]
        for statement_number, statement in enumerate(
            split_statements(asset["sql_text"]), 1
        )
    ]
    return spark.createDataFrame(
        run_concurrently(spark, run_statement, jobs), STATEMENT_SCHEMA
    )
