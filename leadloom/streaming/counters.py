"""Running totals maintained in stored tables.

Each batch writes partial sums, which the table aggregates. The streams are therefore stateless and need no
watermark: a row counts towards its own minute or day however late it arrives. Null timestamps are grouped under null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadloom.analytics.prompts import REQUESTS_PER_MINUTE, drop_blank_prompts
from leadloom.cost.entries import clean_history
from leadloom.sources.tables import StreamTable
from leadloom.streaming import sinks

DAILY_BUDGET_CREDITS = 100.0


def prompt_rate_table(
    spark: SparkSession, path: str, per_minute: int = REQUESTS_PER_MINUTE
) -> StreamTable:
    """Return a table of prompt counts per session and clock minute, flagging minutes over the limit."""

    def aggregate_counts(counts_df: DataFrame) -> DataFrame:
        totals_df = counts_df.groupBy("session_id", "minute_start").agg(
            F.sum("prompts").alias("prompts")
        )
        return totals_df.withColumn("over_limit", F.col("prompts") > per_minute)

    return StreamTable(spark, path, aggregate_counts)


def start_prompt_rate_stream(
    requests_df: DataFrame, table: StreamTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates a `prompt_rate_table`."""
    minute_start = F.col("requested_at") - F.make_dt_interval(
        secs=F.extract(F.lit("second"), "requested_at")
    )
    counts_df = drop_blank_prompts(requests_df).select(
        "session_id", minute_start.alias("minute_start"), F.lit(1).alias("prompts")
    )
    return sinks.start(counts_df, table.path, table.add, every)


def daily_burn_table(
    spark: SparkSession, path: str, budget: float = DAILY_BUDGET_CREDITS
) -> StreamTable:
    """Return a table of credit usage per warehouse and query start date, compared with a daily budget."""

    def aggregate_usage(usage_df: DataFrame) -> DataFrame:
        measures = (
            F.sum(name).alias(name)
            for name in ("query_count", "credits_used", "elapsed_seconds")
        )
        return (
            usage_df.groupBy("warehouse_name", "burn_date")
            .agg(*measures)
            .withColumns(
                {
                    "budget_used_share": F.col("credits_used") / budget,
                    "over_budget": F.round("credits_used", 6) > budget,
                }
            )
        )

    return StreamTable(spark, path, aggregate_usage)


def start_daily_burn_stream(
    history_df: DataFrame, table: StreamTable, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates a `daily_burn_table`."""
    usage_df = clean_history(history_df).withColumns(
        {"burn_date": F.col("start_time").cast("date"), "query_count": F.lit(1)}
    )
    return sinks.start(usage_df, table.path, table.add, every)
