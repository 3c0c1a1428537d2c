"""Cost attribution by query tag, warehouse and transformation layer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.cost.entries import get_most_expensive_entries
from leadloom.functions.logic import first_match
from leadloom.functions.times import timestamp_lit
from leadloom.outcome import Outcome
from leadloom.session import checkpoint
from leadloom.sources.reports import read_section, write_report

# Maps each scope to its grouping column. The additional 'totals' scope has the single key 'all'.
SCOPES = {
    "query_tag": "query_tag",
    "warehouse": "warehouse_name",
    "transformation_layer": "transformation_layer",
}
ATTRIBUTION_SCHEMA = """
    scope string, scope_key string, query_count bigint, elapsed_seconds double, bytes_scanned bigint,
    credits_used double, credits_share double, avg_credits_per_query double"""
COST_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def sum_by_scope(entries_df: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate query counts and costs for all scopes, using grouping sets to scan and shuffle only once."""
    grouping_sets = [[*group_cols, column] for column in SCOPES.values()] + [
        list(group_cols)
    ]
    scope = first_match(
        ((F.grouping(column) == 0, name) for name, column in SCOPES.items()), "totals"
    )
    scope_key = F.coalesce(*SCOPES.values(), F.lit("all")).alias("scope_key")
    measures = ("elapsed_seconds", "bytes_scanned", "credits_used")
    return (
        entries_df.groupingSets(grouping_sets, *group_cols, *SCOPES.values())
        .agg(
            scope.alias("scope"),
            F.count("*").alias("query_count"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .select(*group_cols, "scope", scope_key, "query_count", *measures)
    )


def sum_by_period(
    entries_df: DataFrame, current_start: datetime
) -> tuple[DataFrame, DataFrame]:
    """Return per-scope sums for entries before `current_start` and for those at or after it, using a single scan."""
    periods_df = entries_df.withColumn(
        "is_current", F.col("start_time") >= timestamp_lit(current_start)
    )
    sums_df = checkpoint(sum_by_scope(periods_df, "is_current"))
    return sums_df.filter("not is_current").drop("is_current"), sums_df.filter(
        "is_current"
    ).drop("is_current")


def compute_attribution(entries_df: DataFrame) -> DataFrame:
    """Return per-scope sums with their share of total credits and average credits per query."""
    sums_df = checkpoint(sum_by_scope(entries_df))
    total_credits = sums_df.filter("scope = 'totals'").select("credits_used").scalar()
    return sums_df.withColumns(
        {
            "credits_share": F.coalesce(
                F.try_divide("credits_used", total_credits), F.lit(0.0)
            ),
            "avg_credits_per_query": F.try_divide("credits_used", "query_count"),
        }
    )


def report_attribution(entries_df: DataFrame, folder: str) -> Outcome:
    """Write the attribution report with totals and the most expensive queries. Later runs use it as a baseline."""
    attribution_df = compute_attribution(entries_df)
    totals = (
        attribution_df.filter("scope = 'totals'").drop("scope", "scope_key").first()
    )
    status = "ok" if totals else "no-data"
    summary = {"status": status, "totals": totals.asDict() if totals else None}
    write_report(
        entries_df.sparkSession,
        folder,
        summary,
        attribution=attribution_df,
        dearest_queries=get_most_expensive_entries(entries_df),
    )
    return Outcome(attribution_df, status=status)


def read_attribution(spark: SparkSession, folder: str) -> DataFrame | None:
    """Read a stored attribution, returning None if the report is missing, incomplete or empty."""
    attribution_df = read_section(spark, folder, "attribution", ATTRIBUTION_SCHEMA)
    return (
        None if attribution_df is None or attribution_df.isEmpty() else attribution_df
    )


def compute_cost_percentiles(
    entries_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate p50, p95 and p99 elapsed time and credits per warehouse and layer."""
    aggs = [
        F.percentile_approx(measure, list(COST_QUANTILES.values()), accuracy)[
            index
        ].alias(f"{name}_{unit}")
        for measure, unit in (
            ("elapsed_seconds", "seconds"),
            ("credits_used", "credits"),
        )
        for index, name in enumerate(COST_QUANTILES)
    ]
    return entries_df.groupBy("warehouse_name", "transformation_layer").agg(
        F.count("*").alias("query_count"), *aggs
    )
