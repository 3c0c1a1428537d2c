"""Anomaly detection that compares each query tag's latest daily spend with its own history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.logic import round_for_comparison, first_match
from leadloom.operators.quantiles import exclusive_quartile

MIN_DAYS_FOR_QUARTILES = 4


def latest_day_anomalies(
    entries_df: DataFrame, z_threshold: float = 3.0, iqr_multiplier: float = 1.5
) -> DataFrame:
    """Flag outliers in each tag's latest daily spend using z-scores and interquartile range (IQR) bounds.

    Entries are aggregated by day first, which limits each tag's collected history to one value per calendar day.
    """
    daily_df = entries_df.groupBy(
        "query_tag", F.col("start_time").cast("date").alias("day")
    ).agg(round_for_comparison(F.sum("credits_used")).alias("credits"))
    prior_credits = F.when(F.col("day") < F.col("current_day"), F.col("credits"))
    tag_stats_df = (
        daily_df.withColumn(
            "current_day", F.max("day").over(Window.partitionBy("query_tag"))
        )
        .groupBy("query_tag", "current_day")
        .agg(
            F.max_by("credits", "day").alias("current_credits"),
            F.sort_array(F.collect_list(prior_credits)).alias("history"),
            F.avg(prior_credits).alias("mean"),
            F.stddev_samp(prior_credits).alias("deviation"),
        )
    )
    history = F.col("history")
    current = F.col("current_credits")
    num_days = F.size(history)
    min_val = F.array_min(history)
    max_val = F.array_max(history)
    q1 = exclusive_quartile(history, 1)
    q3 = exclusive_quartile(history, 3)
    iqr_margin = iqr_multiplier * (q3 - q1)
    has_enough_history = num_days >= MIN_DAYS_FOR_QUARTILES
    is_outlier = (
        (round_for_comparison(F.abs("z_score")) > z_threshold)
        | (current < round_for_comparison("lower_bound"))
        | (current > round_for_comparison("upper_bound"))
    )
    status = first_match(
        [(F.col("history_days") == 0, "insufficient-history"), (is_outlier, "anomaly")],
        "ok",
    )
    return tag_stats_df.select(
        "query_tag",
        "current_day",
        current,
        num_days.alias("history_days"),
        F.when(min_val < max_val, (current - F.col("mean")) / F.col("deviation"))
        .otherwise(0.0)
        .alias("z_score"),
        F.when(has_enough_history, q1 - iqr_margin)
        .otherwise(min_val)
        .alias("lower_bound"),
        F.when(has_enough_history, q3 + iqr_margin)
        .otherwise(max_val)
        .alias("upper_bound"),
        (
            100
            * F.size(F.filter(history, lambda credits: credits < current))
            / (num_days + 1)
        ).alias("percentile_rank"),
    ).withColumn("status", status)
