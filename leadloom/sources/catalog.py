"""Register stored datasets in the session catalog so that they can be queried with SQL.

All tables are external, so dropping one does not delete its files. Tables and views that this library did not
create are never replaced.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadloom.session import COMPACT_PARQUET

# Table properties: the key for the table definition hash, and the key prefix for partition locations.
DEFINITION = "leadloom.definition"
PARTITION = "leadloom.partition."


class NameInUseError(ValueError):
    """Raised when a name belongs to a table or view that this library did not create."""


def quote_identifier(*parts: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def sql_text(value: object) -> str:
    return (
        "null"
        if value is None
        else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
    )


def create_schema(spark: SparkSession, schema: str, folder: str) -> None:
    spark.sql(
        f"create schema if not exists {quote_identifier(schema)} location {sql_text(folder)}"
    )


def publish_view(spark: SparkSession, name: str, statement: str) -> None:
    _get_owned_table_properties(spark, name)
    spark.sql(
        f"create or replace view {name} tblproperties ({_format_properties({DEFINITION: 'view'})}) as {statement}"
    )


def publish_table(
    spark: SparkSession, name: str, schema: StructType, folder: str
) -> None:
    """Register `folder` as the Parquet table `name`. The switch is atomic for readers unless the schema changes."""
    _create_or_relocate_table(
        spark, name, f"({schema.toNullable().toDDL()}) using parquet", folder
    )
    spark.catalog.refreshTable(name)


def publish_partitions(
    spark: SparkSession,
    name: str,
    schema: StructType,
    root: str,
    partition_column: str,
    locations: Mapping[int | date | None, str],
) -> None:
    """Register a table with one location per value of `partition_column`. Only changed partitions are updated."""
    properties = _create_or_relocate_table(
        spark,
        name,
        f"({schema.toNullable().toDDL()}) using parquet partitioned by ({partition_column})",
        root,
    )
    current = {
        key.removeprefix(PARTITION): path
        for key, path in properties.items()
        if key.startswith(PARTITION)
    }
    target = {
        f"partition ({partition_column} = {sql_text(value)})": path
        for value, path in locations.items()
    }
    changed = {
        spec: target.get(spec, "")
        for spec in current | target
        if target.get(spec, "") != current.get(spec)
    }
    to_relocate = {spec for spec, path in changed.items() if path and current.get(spec)}
    for spec in to_relocate:
        spark.sql(f"alter table {name} {spec} set location {sql_text(target[spec])}")
    # Drop new partitions too, in case an interrupted run added them without updating the table properties.
    if to_drop := [spec for spec in changed if spec not in to_relocate]:
        spark.sql(f"alter table {name} drop if exists {', '.join(to_drop)}")
    if to_add := [
        f"{spec} location {sql_text(target[spec])}"
        for spec in to_drop
        if spec in target
    ]:
        spark.sql(f"alter table {name} add {' '.join(to_add)}")
    if property_updates := {PARTITION + spec: path for spec, path in changed.items()}:
        spark.sql(
            f"alter table {name} set tblproperties ({_format_properties(property_updates)})"
        )
    spark.catalog.refreshTable(name)


def write_buckets(
    df: DataFrame,
    folder: str,
    key: str,
    num_buckets: int,
    partition_columns: tuple[str, ...] = (),
) -> None:
    """Write `df` bucketed by `key`. Input that is already partitioned the same way produces one file per bucket."""
    with _temporary_table_name(df.sparkSession) as name:
        writer = (
            df.write.format("parquet")
            .partitionBy(*partition_columns)
            .bucketBy(num_buckets, key)
        )
        writer.options(path=folder, **COMPACT_PARQUET).saveAsTable(name)


def read_buckets(
    spark: SparkSession, folder: str, schema: str, key: str, num_buckets: int
) -> DataFrame:
    """Recursively read `write_buckets` output in `folder` as a bucketed table, so joins on `key` avoid a shuffle."""
    with _temporary_table_name(spark) as name:
        layout = f"options (recursiveFileLookup 'true') clustered by ({quote_identifier(key)}) into {num_buckets} buckets"
        spark.sql(
            f"create table {name} ({schema}) using parquet {layout} location {sql_text(folder)}"
        )
        return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark reads bucketing metadata only from the catalog, but no longer needs the entry once the plan is resolved.
    """
    name = f"leadloom_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"drop table if exists {name}")


def _create_or_relocate_table(
    spark: SparkSession, name: str, definition: str, folder: str
) -> dict[str, str]:
    """Point the table at `folder`, recreating it if its definition differs. Return the retained table properties."""
    properties = _get_owned_table_properties(spark, name)
    definition_hash = uuid.uuid5(uuid.NAMESPACE_OID, definition).hex
    if properties.get(DEFINITION) == definition_hash:
        spark.sql(f"alter table {name} set location {sql_text(folder)}")
        return properties
    spark.sql(f"drop table if exists {name}")
    properties_sql = _format_properties({DEFINITION: definition_hash})
    spark.sql(
        f"create table {name} {definition} location {sql_text(folder)} tblproperties ({properties_sql})"
    )
    return {}


def _get_owned_table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    if not spark.catalog.tableExists(name):
        return {}
    properties = dict(spark.sql(f"show tblproperties {name}").collect())
    if DEFINITION not in properties:
        raise NameInUseError(f"{name} exists and was not published by leadloom")
    return properties


def _format_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )
