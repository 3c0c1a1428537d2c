"""Streaming admission control for prompts, with rate limit state persisted across batches and runs."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.analytics import prompts
from leadloom.analytics.audit_log import AuditLog
from leadloom.functions.times import timestamp_lit
from leadloom.operators.key_filter import bloom_split, bloom_anti_join
from leadloom.operators.ranking import asc_nulls_last, first_per_key
from leadloom.session import materialize
from leadloom.sources.tables import StoredTable, StreamTable
from leadloom.streaming import sinks

DECISION_COLUMNS = (
    "request_id",
    "session_id",
    "requested_at",
    "accepted_in_window",
    "accepted",
    "template_key",
    "routing_mode",
)


class DecisionTable(StreamTable):
    """Admission decisions partitioned by request date, plus the rate limit state carried between batches."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, partition=F.col("requested_at").cast("date"))
        self._memory = StoredTable(
            spark, f"{path}/memory", "session_id string, requested_at timestamp_ntz"
        )

    def remembered(self, batch_id: int) -> DataFrame:
        """Load the accepted requests that still count towards the rate limit at the start of `batch_id`."""
        return self._memory.read_folders(
            [self._memory.folder(batch_id - 1)] if batch_id else []
        )

    def remember(
        self,
        decisions_df: DataFrame,
        batch_id: int,
        max_per_session: int,
        retention: timedelta,
    ) -> None:
        """Save each session's latest accepted requests within `retention` of the batch's newest request."""
        accepted_df = self.remembered(batch_id).union(
            decisions_df.filter("accepted").select("session_id", "requested_at")
        )
        if max_requested_at := decisions_df.agg(F.max("requested_at")).first()[0]:
            accepted_df = accepted_df.filter(
                F.col("requested_at")
                >= timestamp_lit(max_requested_at) - F.lit(retention)
            )
        recency_rank = F.row_number().over(
            Window.partitionBy("session_id").orderBy(F.desc("requested_at"))
        )
        latest_df = (
            accepted_df.withColumn("place", recency_rank)
            .filter(F.col("place") <= max_per_session)
            .drop("place")
        )
        self._memory.write(latest_df, batch_id)


def start_admission_stream(
    requests_df: DataFrame,
    sales_teams_df: DataFrame,
    decisions: DecisionTable,
    log: AuditLog,
    model: prompts.LanguageModel | DataFrame | None = None,
    per_minute: int = prompts.REQUESTS_PER_MINUTE,
    lateness: timedelta = timedelta(0),
    every: str | None = None,
) -> StreamingQuery:
    """Accept or reject each request once, then route and log the accepted ones. See `prompts.route` for `model`.

    Requests that arrive in event-time order get the same decisions regardless of batch and run boundaries. An
    out-of-order request is counted at the time of its session's later accepted request. A session's state expires
    once its accepted requests are more than a minute plus `lateness` older than the newest request. Duplicates and
    requests with a blank prompt or a null ID, session or timestamp are dropped.

    Each batch reads only the state saved by the previous batch and commits its decisions last. A replayed batch
    therefore makes the same decisions, consumes no extra quota and makes no model calls for requests already logged.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if decisions.batches() > batch_id:
            return
        valid_df = prompts.drop_blank_prompts(batch_df).dropna(
            subset=["request_id", "session_id", "requested_at"]
        )
        new_df = materialize(
            first_per_key(valid_df, ["request_id"], asc_nulls_last(*valid_df.columns))
        )
        if batch_id:
            new_df = materialize(
                bloom_anti_join(
                    new_df,
                    decisions.read(decisions.partitions_of(new_df)),
                    ["request_id"],
                )
            )
        decisions_df = materialize(
            prompts.apply_rate_limit(
                new_df, per_minute, prompts.FORM_COLUMNS, decisions.remembered(batch_id)
            )
        )
        log.append(
            prompts.route(
                materialize(log.unlogged(decisions_df.filter("accepted"))),
                sales_teams_df,
                model,
            )
        )
        decisions.remember(
            decisions_df, batch_id, per_minute, prompts.RATE_LIMIT_WINDOW + lateness
        )
        routes_df, _ = bloom_split(
            log.index().select("request_id", "template_key", "routing_mode"),
            new_df,
            ["request_id"],
        )
        decisions.add(
            decisions_df.join(routes_df, "request_id", "left").select(
                *DECISION_COLUMNS
            ),
            batch_id,
        )

    return sinks.start(requests_df, decisions.path, write_batch, every)
