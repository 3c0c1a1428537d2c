"""Sessionize redelivered lead events into bursts, which are finalized as the event-time watermark advances."""

import json
from datetime import timedelta
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.times import epoch_micros
from leadloom.operators.combine import union_all
from leadloom.operators.key_filter import bloom_split
from leadloom.plans.bronze import LEAD_KEY
from leadloom.session import materialize
from leadloom.sources import files
from leadloom.sources.tables import StoredTable, StreamTable

BURST_SCHEMA = """
    lead_id string, created_at timestamp_ntz, campaign_key string, first_ingested_at timestamp_ntz,
    last_ingested_at timestamp_ntz, deliveries bigint"""
MICROSECOND = timedelta(microseconds=1)
FINAL, OPEN, LATE = "final", "open", "late"


class BurstCompaction(NamedTuple):
    """Metadata for compaction `number`: the last batch included (`through`) and the watermark in epoch microseconds."""

    number: int = -1
    through: int = -1
    watermark: int = -(2**62)


class BurstTable:
    """One row per burst: a session window of deliveries of the same event, each within `gap` of the previous one.

    Each batch writes only its own partial bursts. The watermark trails the latest ingestion time by `lateness`.
    Whenever it advances by more than `seal_every`, a compaction merges the new partial bursts with the open ones.
    Bursts that ended more than `gap` before the watermark are written to `sealed` as final and evicted from state.

    No delivery is dropped. Deliveries behind the watermark or without a timestamp are marked late and merged with
    their key's bursts on read. Deliveries without a timestamp form one burst per key, with null timestamps.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        gap: timedelta = timedelta(hours=24),
        lateness: timedelta = timedelta(hours=1),
        seal_every: timedelta = timedelta(hours=1),
    ):
        self.spark, self.path = spark, path
        self.gap = gap
        self.lateness = lateness
        self.seal_every = seal_every
        self.sealed = StreamTable(spark, f"{path}/sealed", partition=F.col("state"))
        self._open = StoredTable(spark, f"{path}/open", BURST_SCHEMA)
        self._arrivals = StoredTable(spark, f"{path}/arrivals", BURST_SCHEMA)

    def exists(self) -> bool:
        return bool(self._arrivals.folder(0))

    def add(self, deliveries_df: DataFrame, batch_id: int) -> None:
        """Write a batch and compact if the watermark has advanced far enough. Idempotent per `batch_id`."""
        partial_df = self._arrivals.write(
            merge_bursts(deliveries_df, self.gap), batch_id
        )
        max_event_micros = partial_df.agg(
            epoch_micros(F.max("last_ingested_at"))
        ).first()[0]
        last_compaction = self._last_sealing()
        watermark = (
            last_compaction.watermark
            if max_event_micros is None
            else max_event_micros - self.lateness // MICROSECOND
        )
        if watermark > last_compaction.watermark + self.seal_every // MICROSECOND:
            self._seal(
                self._unsealed(last_compaction),
                BurstCompaction(last_compaction.number + 1, batch_id, watermark),
            )

    def read(self) -> DataFrame:
        """Read all bursts, including open ones. Final rows are re-merged only if their key may have a late delivery."""
        last_compaction = self._last_sealing()
        pending_df = self._unsealed(last_compaction)
        by_state = {
            state: pending_df.filter(F.col("state") == state)
            for state in (FINAL, OPEN, LATE)
        }
        for state in (FINAL, LATE) if last_compaction.number >= 0 else ():
            by_state[state] = by_state[state].unionByName(
                self.sealed.read([state], through=last_compaction.number)
            )
        affected_df, unaffected_df = bloom_split(
            by_state[FINAL], by_state[LATE], LEAD_KEY
        )
        return unaffected_df.drop("state").unionByName(
            merge_bursts(
                union_all([affected_df, by_state[OPEN], by_state[LATE]]), self.gap
            )
        )

    def open_bursts(self) -> DataFrame:
        """Return the bursts still held in the stream's state."""
        return merge_bursts(
            self._unsealed(self._last_sealing()).filter(F.col("state") == OPEN),
            self.gap,
        )

    def _last_sealing(self) -> BurstCompaction:
        if not (compaction_count := self.sealed.batches()):
            return BurstCompaction()
        return BurstCompaction(
            **json.loads(
                files.read_text(
                    self.spark, f"{self.path}/sealings/{compaction_count - 1}.json"
                )
            )
        )

    def _unsealed(self, compaction: BurstCompaction) -> DataFrame:
        """Return the bursts left open by `compaction` and all newer partial bursts, with `state` open or late."""
        new_df = self._arrivals.read_folders(
            takewhile(bool, map(self._arrivals.folder, count(compaction.through + 1)))
        )
        open_df = self._open.read_folders(
            filter(None, [self._open.folder(compaction.number)])
        )
        state = first_match(
            [(epoch_micros(F.col("first_ingested_at")) >= compaction.watermark, OPEN)],
            LATE,
        )
        return new_df.withColumn("state", state).unionByName(
            open_df.withColumn("state", F.lit(OPEN))
        )

    def _seal(self, pending_df: DataFrame, compaction: BurstCompaction) -> None:
        """Finalize expired bursts. The write to `sealed` comes last because it commits the compaction."""
        bursts_df = materialize(
            merge_bursts(pending_df.filter(F.col("state") == OPEN), self.gap)
        )
        is_expired = (
            epoch_micros(F.col("last_ingested_at"))
            < compaction.watermark - self.gap // MICROSECOND
        )
        self._open.write(bursts_df.filter(~is_expired), compaction.number)
        files.write_text(
            self.spark,
            f"{self.path}/sealings/{compaction.number}.json",
            json.dumps(compaction._asdict()),
        )
        final_df = bursts_df.filter(is_expired).withColumn("state", F.lit(FINAL))
        self.sealed.add(
            final_df.unionByName(pending_df.filter(F.col("state") == LATE)),
            compaction.number,
        )


def merge_bursts(pieces: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each key's partial bursts that are at most `gap` apart.

    Those starting in the same `gap`-wide time bucket always merge, so they are pre-aggregated before the sort.
    """
    start_time = F.col("first_ingested_at")
    end_time = F.col("last_ingested_at")
    aggregations = (
        F.min(start_time).alias("first_ingested_at"),
        F.max(end_time).alias("last_ingested_at"),
        F.sum("deliveries").alias("deliveries"),
    )
    start_micros = epoch_micros(start_time)
    time_bucket = (
        start_micros - F.pmod(start_micros, F.lit(max(1, gap // MICROSECOND)))
    ).alias("period")
    window = Window.partitionBy(*LEAD_KEY).orderBy(start_time)
    is_within_gap = start_time - F.max(end_time).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) <= F.lit(gap)
    return (
        pieces.groupBy(*LEAD_KEY, time_bucket)
        .agg(*aggregations)
        .withColumn("opens", F.when(is_within_gap, 0).otherwise(1))
        .withColumn("burst", F.sum("opens").over(window))
        .groupBy(*LEAD_KEY, "burst")
        .agg(*aggregations)
        .drop("burst")
    )
