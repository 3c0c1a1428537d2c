"""The assistant's audit log: JSON Lines for people and tools, with a Parquet index for the jobs that append to it."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.functions.text import strip
from leadloom.operators.key_filter import bloom_anti_join
from leadloom.session import materialize
from leadloom.sources.reports import append_json_lines, choose_compression_options
from leadloom.sources.tables import StoredTable, StreamTable

ENTRY_SCHEMA = """
    request_id bigint, session_id string, timestamp_utc timestamp_ntz, data_source string, prompt string,
    template_key string, offices array<string>, routing_mode string, date_start date, date_end date,
    explanation string"""
INDEX_COLUMNS = (
    "request_id",
    "session_id",
    "timestamp_utc",
    "template_key",
    "routing_mode",
)


class AuditLog(StoredTable):
    """Audit log with one entry per `request_id`.

    Each append writes its entries first, then their index rows, under the same batch id.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._index = StreamTable(spark, f"{path}/_index")

    def read(self) -> DataFrame:
        return self.read_folders(self.folders().values())

    def index(self) -> DataFrame:
        """Return the `INDEX_COLUMNS` of all entries. JSON is only parsed to backfill after an interrupted append."""
        batch_id = self._index.batches()
        if folder := self.folder(batch_id):
            self._index.add(
                self.read_folders([folder]).select(*INDEX_COLUMNS), batch_id
            )
        return (
            self._index.read()
            if batch_id or folder
            else self.read_folders([]).select(*INDEX_COLUMNS)
        )

    def unlogged(self, requests: DataFrame) -> DataFrame:
        return (
            bloom_anti_join(requests, self.index(), ["request_id"])
            if self.folder(0)
            else requests
        )

    def append(self, routed: DataFrame) -> None:
        """Atomically append the routed requests that are not already logged."""
        entries = routed.select(
            "request_id",
            "session_id",
            F.col("requested_at").alias("timestamp_utc"),
            "data_source",
            strip("prompt").alias("prompt"),
            "template_key",
            "offices",
            "routing_mode",
            "date_start",
            "date_end",
            "explanation",
        )
        new_entries = materialize(entries)
        if self.folder(0):
            new_entries = materialize(self.unlogged(new_entries))
        batch_id = self._index.batches()
        self.write(new_entries, batch_id)
        self._index.add(new_entries.select(*INDEX_COLUMNS), batch_id)

    def _store(self, df: DataFrame, folder: str) -> None:
        append_json_lines(df, folder, **choose_compression_options(df))

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        return self.spark.read.json(list(folders), ENTRY_SCHEMA)
