"""Parquet tables with atomic, append-only writes.

Each write goes to a new subfolder, `write_number=N/attempt=ID`, and is committed only once Spark has written its
`_SUCCESS` marker there. Readers never see a partial write, a table can be rebuilt from itself, and nothing is
ever deleted. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadloom.operators.combine import union_all
from leadloom.operators.history import merge_snapshot, init_history
from leadloom.session import COMPACT_PARQUET
from leadloom.sources import catalog, files, pooling

WRITE_NUMBER_COLUMN = "write_number"
ATTEMPT = "attempt"


class StoredTable:
    """A sequence of numbered writes under one path. Subclasses define how the writes combine into a table.

    If `schema` is given, a table with no writes reads as empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partitions: tuple[str, ...] = (),
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._partitions = partitions

    def folders(self, write_number: int | str = "*") -> dict[int, str]:
        """Map each committed write number to its folder, optionally filtered to `write_number`."""
        committed = files.list_committed_folders(
            self.spark, f"{self.path}/{WRITE_NUMBER_COLUMN}={write_number}/{ATTEMPT}=*"
        )
        return {
            int(folder.split("/")[-2].partition("=")[2]): folder for folder in committed
        }

    def folder(self, write_number: int) -> str | None:
        return self.folders(write_number).get(write_number)

    def writes(self) -> list[int]:
        return sorted(self.folders())

    def exists(self) -> bool:
        return bool(self.folders())

    def next_number(self) -> int:
        return max(self.folders(), default=0) + 1

    def write(self, df: DataFrame, write_number: int | None = None) -> DataFrame:
        """Write `df` and return the stored rows. The write is skipped if `write_number` is already committed."""
        write_number = self.next_number() if write_number is None else write_number
        folder = self.folder(write_number)
        if folder is None:
            folder = f"{self.path}/{WRITE_NUMBER_COLUMN}={write_number}/{ATTEMPT}={uuid.uuid4()}"
            self._store(df, folder)
        self._schema = df.schema
        return self.read_folders([folder])

    def _store(self, df: DataFrame, folder: str) -> None:
        df.write.options(**COMPACT_PARQUET).partitionBy(*self._partitions).parquet(
            folder
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given write folders without listing the rest of the table."""
        return (
            self.spark.read.schema(self._schema) if self._schema else self.spark.read
        ).parquet(*folders)

    def read_writes(self, write_numbers: list[int]) -> DataFrame:
        """Read the given writes, including the `write_number` column."""
        if not write_numbers and self._schema:
            return self.spark.createDataFrame([], self._schema).withColumn(
                WRITE_NUMBER_COLUMN, F.lit(0)
            )
        if not write_numbers:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        reader = self.spark.read.option("basePath", self.path)
        if self._schema:
            reader = reader.schema(self._schema)
        return reader.parquet(*map(self.folders().get, write_numbers)).drop(ATTEMPT)


class ReplacedTable(StoredTable):
    """A full-refresh table: each write replaces all rows."""

    def read(self) -> DataFrame:
        return self.read_writes(self.writes()[-1:]).drop(WRITE_NUMBER_COLUMN)

    def publish(self, name: str) -> None:
        """Publish the latest write as the catalog table `name`."""
        _, folder = max(self.folders().items())
        catalog.publish_table(
            self.spark, name, self.read_folders([folder]).schema, folder
        )


class AppendedTable(StoredTable):
    """An append-only table. `numbered_by` names a column that holds each row's write number."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        numbered_by: str | None = None,
    ):
        super().__init__(spark, path, schema)
        self._numbered_by = numbered_by

    def read(self) -> DataFrame:
        return self.read_writes(self.writes()).drop(WRITE_NUMBER_COLUMN)

    def publish(self, name: str) -> None:
        """Publish each write as a partition of the catalog table `name`.

        Without a partition column, a compacted copy is published instead, which suits only small tables such as audits.
        """
        folders = self.folders()
        if self._numbered_by:
            schema = self.read_folders([folders[max(folders)]]).schema
            root = files.qualify_path(self.spark, self.path)
            catalog.publish_partitions(
                self.spark, name, schema, root, self._numbered_by, folders
            )
        else:
            compacted_table = ReplacedTable(self.spark, f"{self.path}/merged")
            compacted_table.write(
                self.read_folders(folders.values()).hint("rebalance"), len(folders)
            )
            compacted_table.publish(name)


class StreamTable:
    """A table of micro-batches with tiered compaction. Batch IDs must be consecutive, starting at 0.

    `combine` reduces the batches to the table's rows. Its result must not depend on how the input was previously
    grouped and reduced, as with sums or the top row per key. Every `FAN_IN` writes at one level are compacted into
    one write at the next. A reader therefore opens fewer than `FAN_IN` folders per level without listing the rest,
    and each row is rewritten once per level. With a `partition` expression, such as a date, each value gets its own
    subfolder so reads can prune partitions. Adjacent values share a subfolder only when a write has many small
    partitions; see `pooling`.
    """

    FAN_IN = 8
    LEVELS = 9
    PART = "part"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self._combine = combine
        self._partition = partition
        partition_cols = () if partition is None else (self.PART,)
        self._levels = [
            StoredTable(spark, f"{path}/level-{level}", partitions=partition_cols)
            for level in range(self.LEVELS)
        ]

    def exists(self) -> bool:
        return bool(self._levels[0].folder(0))

    def add(
        self,
        df: DataFrame,
        batch_id: int,
        partition_sizes: Mapping[str, int] | None = None,
    ) -> DataFrame:
        """Write a batch, compact any full levels and return the stored batch. Idempotent per `batch_id`.

        Pass `partition_sizes`, from `partitions_of` on `df` or a superset of it, to allow coalescing small partitions.
        """
        df = self._arranged(df, partition_sizes)
        if batch_id == 0 and self._partition is not None:
            # Save the schema, since an empty batch writes no partition to infer it from.
            files.write_text(self.spark, f"{self.path}/_schema.ddl", df.schema.toDDL())
        stored_df = self._levels[0].write(df, batch_id)
        for level, (source, target) in enumerate(pairwise(self._levels), 1):
            if (batch_id + 1) % self.FAN_IN**level:
                break
            target_write = batch_id // self.FAN_IN**level
            source_writes = range(
                target_write * self.FAN_IN, (target_write + 1) * self.FAN_IN
            )
            merged_df = self._scan(
                [source.folder(write_number) for write_number in source_writes]
            )
            target.write(
                self._arranged(
                    merged_df,
                    None if self._partition is None else self.partitions_of(merged_df),
                ),
                target_write,
            )
        return stored_df.drop(self.PART)

    def batches(self) -> int:
        """Return the number of committed batches."""
        return sum(batch_count for _, batch_count in self._current())

    def current_folders(self, through: int | None = None) -> list[str]:
        """Return the fewest folders that cover all committed batches, optionally up to and including `through`."""
        return [folder for folder, _ in self._current(through)]

    def partitions_of(self, df: DataFrame) -> dict[str, int]:
        """Return the row count for each non-null partition value in `df`."""
        return dict(
            df.groupBy(self._partition.cast("string").alias(self.PART))
            .count()
            .dropna()
            .collect()
        )

    def read(
        self, partitions: Collection | None = None, through: int | None = None
    ) -> DataFrame:
        """Read the table, optionally limited to `partitions` or as of batch `through`."""
        if not (folders := self.current_folders(through)):
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._combine(self._scan(folders, partitions))

    def _current(self, through: int | None = None) -> Iterable[tuple[str, int]]:
        covered = 0
        for level, table in reversed(list(enumerate(self._levels))):
            batch_count = self.FAN_IN**level
            while (through is None or covered + batch_count <= through + 1) and (
                folder := table.folder(covered // batch_count)
            ):
                yield folder, batch_count
                covered += batch_count

    def _scan(
        self, folders: list[str], partitions: Collection | None = None
    ) -> DataFrame:
        if self._partition is None:
            return self.spark.read.option("recursiveFileLookup", True).parquet(*folders)
        schema = files.read_text(self.spark, f"{self.path}/_schema.ddl")

        def scan_folder(folder: str) -> DataFrame:
            reader = self.spark.read.schema(schema)
            if partitions is None:
                return reader.parquet(folder)
            requested_values = sorted(map(str, partitions))
            prefix = f"{self.PART}="
            partition_dirs = (
                name
                for name in files.list_names(self.spark, folder)
                if name.startswith(prefix)
            )
            matching_labels = pooling.prune_partitions(
                (name.removeprefix(prefix) for name in partition_dirs), requested_values
            )
            df = reader.option("basePath", folder).parquet(
                *(f"{folder}/{prefix}{label}" for label in matching_labels)
            )
            return df.filter(
                F.col(self.PART).isin(matching_labels)
                & self._partition.cast("string").isin(requested_values)
            )

        return union_all(map(scan_folder, folders)).drop(self.PART)

    def _arranged(
        self, df: DataFrame, partition_sizes: Mapping[str, int] | None
    ) -> DataFrame:
        """Apply `combine` and, if partitioned, rebalance to limit small files and split skewed partitions."""
        df = self._combine(df)
        if self._partition is None:
            return df
        labelled_df = pooling.relabel_partitions(
            df.withColumn(self.PART, self._partition.cast("string")),
            self.PART,
            partition_sizes or {},
        )
        return labelled_df.hint("rebalance", self.PART)


class HistoryTable(StoredTable):
    """An SCD Type 2 table with `valid_from` and `valid_to`, maintained from full snapshots.

    Each write holds the open versions and, in a separate partition, the versions closed on its date. Closed
    history is therefore never rewritten, and readers take open versions from the latest write only. The write
    number is the snapshot date followed by a per-day sequence number.

    Versions are hash-bucketed by key, so a merge shuffles only the snapshot and each task reads and rewrites one
    bucket. The bucket count defaults to the session's shuffle partitions on the first write and is then reused.
    Passing a different `buckets` value takes effect with the next snapshot.
    """

    WRITES_PER_DAY = 10_000
    STATE = "version_state"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        tracked_cols: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, path, partitions=(self.STATE,))
        self.key = key
        self.watched = tracked_cols
        self.buckets = buckets

    def apply(self, snapshot_df: DataFrame, as_of: date) -> None:
        """Merge and commit the snapshot dated `as_of`, which must not predate the latest snapshot."""
        write_number = max(
            [
                int(f"{as_of:%Y%m%d}") * self.WRITES_PER_DAY,
                *(last + 1 for last in self.writes()[-1:]),
            ]
        )
        if self._date_of(write_number) > as_of:
            raise ValueError(
                f"The history at {self.path} already holds a snapshot later than {as_of}"
            )
        versions_df, buckets = self.merge(snapshot_df, as_of)
        versions_df = versions_df.withColumn(
            self.STATE, F.expr("if(valid_to is null, 'open', 'closed')")
        )
        write_path = files.qualify_path(
            self.spark, f"{self.path}/{WRITE_NUMBER_COLUMN}={write_number}"
        )
        # Save the schema, since an empty snapshot writes no data file to infer it from.
        layout = {
            "columns": versions_df.drop(self.STATE).schema.toNullable().toDDL(),
            "buckets": buckets,
        }
        files.write_text(self.spark, f"{write_path}/_layout.json", json.dumps(layout))
        catalog.write_buckets(
            versions_df,
            f"{write_path}/{ATTEMPT}={uuid.uuid4()}",
            self.key,
            buckets,
            self._partitions,
        )

    def merge(self, snapshot_df: DataFrame, as_of: date) -> tuple[DataFrame, int]:
        """Return the versions that are open after the snapshot or closed on `as_of`, and their bucket count."""
        latest_write = dict(sorted(self.folders().items())[-1:])
        layout = self._layout(*latest_write) if latest_write else {}
        paths = self._by_valid_to(latest_write)
        buckets = self._next_buckets()
        if None in paths:
            current_df = catalog.read_buckets(
                self.spark, paths[None], layout["columns"], self.key, layout["buckets"]
            )
            versions_df = merge_snapshot(
                current_df, snapshot_df, self.key, self.watched, as_of
            )
        else:
            versions_df = init_history(snapshot_df, as_of)
        if None not in paths or buckets != layout["buckets"]:
            versions_df = versions_df.repartition(buckets, self.key)
        if as_of in paths:
            versions_df = versions_df.unionByName(
                self.spark.read.schema(layout["columns"]).parquet(paths[as_of])
            )
        return versions_df, buckets

    def write_aligned(self, df: DataFrame, folder: str) -> None:
        """Write `df` bucketed to match the next merge. Its most recent shuffle must have been on the key."""
        buckets = self._next_buckets()
        if buckets != self._shuffle_partitions():
            df = df.repartition(buckets, self.key)
        catalog.write_buckets(
            df, files.qualify_path(self.spark, folder), self.key, buckets
        )

    def read_aligned(self, folder: str, schema: StructType) -> DataFrame:
        """Read what `write_aligned` just wrote in or below `folder`, as a snapshot that merges without a shuffle."""
        folder = files.qualify_path(self.spark, folder)
        return catalog.read_buckets(
            self.spark,
            folder,
            schema.toNullable().toDDL(),
            self.key,
            self._next_buckets(),
        )

    def dates(self) -> list[date]:
        """Return the distinct snapshot dates in ascending order."""
        return sorted(set(map(self._date_of, self.writes())))

    def read(self) -> DataFrame:
        if not (folders := self.folders()):
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        paths = self._by_valid_to(folders)
        leading_cols = [self.key, "valid_from", "valid_to"]
        reader = self.spark.read.schema(self._layout(max(folders))["columns"])
        open_paths = [paths.pop(None)] if None in paths else []
        versions_df = reader.parquet(*paths.values()).union(reader.parquet(*open_paths))
        return versions_df.select(
            *leading_cols, *versions_df.drop(*leading_cols).columns
        )

    def publish(self, name: str) -> None:
        """Publish the history as the catalog table `name`, partitioned by `valid_to`."""
        folders = self.folders()
        root = files.qualify_path(self.spark, self.path)
        schema = self.read().schema
        catalog.publish_partitions(
            self.spark, name, schema, root, "valid_to", self._by_valid_to(folders)
        )

    def _by_valid_to(self, folders: dict[int, str]) -> dict[date | None, str]:
        """Map each `valid_to` date in the given writes to its partition path, using None for open versions."""
        latest_by_date = {
            self._date_of(write_number): folder
            for write_number, folder in sorted(folders.items())
        }
        paths = {
            day: f"{folder}/{self.STATE}=closed"
            for day, folder in latest_by_date.items()
        }
        paths |= {
            None: f"{folder}/{self.STATE}=open"
            for folder in list(latest_by_date.values())[-1:]
        }
        return {
            day: path for day, path in paths.items() if files.exists(self.spark, path)
        }

    def _next_buckets(self) -> int:
        latest_write = self.writes()[-1:]
        return self.buckets or (
            self._layout(*latest_write)["buckets"]
            if latest_write
            else self._shuffle_partitions()
        )

    def _shuffle_partitions(self) -> int:
        return int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _layout(self, write_number: int) -> dict:
        return json.loads(
            files.read_text(
                self.spark,
                f"{self.path}/{WRITE_NUMBER_COLUMN}={write_number}/_layout.json",
            )
        )

    def _date_of(self, write_number: int) -> date:
        return date.fromisoformat(f"{write_number // self.WRITES_PER_DAY:08}")


class SnapshotTable(ReplacedTable):
    """A full-refresh table that feeds `history`. Writes return rows bucketed to match the history table."""

    def __init__(self, spark: SparkSession, path: str, history: HistoryTable):
        super().__init__(spark, path)
        self._history = history

    def write(self, df: DataFrame, write_number: int | None = None) -> DataFrame:
        write_number = self.next_number() if write_number is None else write_number
        # A previously committed write may have a different bucket count.
        existing_folder = self.folder(write_number)
        stored_df = super().write(df, write_number)
        return (
            stored_df
            if existing_folder
            else self._history.read_aligned(self.folder(write_number), stored_df.schema)
        )

    def _store(self, df: DataFrame, folder: str) -> None:
        self._history.write_aligned(df, folder)
