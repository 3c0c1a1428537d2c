"""A forward as-of join on dates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.operators.key_filter import bloom_flag
from leadloom.operators.ranking import asc_nulls_last, first_per_key

# These only affect performance. Keys with more than `HOT_KEY_THRESHOLD` events are joined in date buckets.
BLOCK_DAYS = 32
HOT_KEY_THRESHOLD = 128


def join_next_within(
    rows: DataFrame,
    events: DataFrame,
    key: str,
    row_date: Column,
    event_date: str,
    days: int,
    tie_break: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Left join each row to its key's earliest event between `row_date` and `days` days later, inclusive.

    Each event covers the date interval since the previous event. The intervals do not overlap, so the join yields
    one row per input row without expanding to all candidate pairs. A hot key's events are first deduplicated to one
    per date, which bounds their count by the number of calendar days. Its intervals are then bucketed by date, which
    distributes the key across partitions and limits the comparisons per row. Other keys skip both steps, so their
    events are not replicated. Joining on the key's hash as well lets Spark split a key or bucket that is still
    skewed, as in `combine.lookup`.

    A row only matches events with the same values in the `scope` columns, which should have low cardinality per key.
    Rows that differ only in these columns stay adjacent in the shuffle, where they compress to about one row's size.
    """
    valid_events = events.dropna(subset=[key, event_date, *scope])
    hot_keys = (
        valid_events.groupBy(key)
        .agg(F.count("*").alias("_events"))
        .filter(F.col("_events") > HOT_KEY_THRESHOLD)
    )
    rows, valid_events = (
        bloom_flag(df, hot_keys, [key], "_crowded") for df in (rows, valid_events)
    )
    is_hot_key = F.col("_crowded")
    event_day = F.unix_date(event_date)
    row_day = F.unix_date(row_date)

    def to_bucket(day: Column) -> Column:
        return F.when(is_hot_key, F.floor(day / BLOCK_DAYS)).otherwise(0)

    event_window = Window.partitionBy(key).orderBy(
        *scope, event_date, *asc_nulls_last(tie_break)
    )
    previous_day = F.lag(event_day).over(event_window)
    for column in scope:
        previous_day = F.when(
            F.lag(column).over(event_window) == F.col(column), previous_day
        )
    event_aliases = {column: f"_event_{column}" for column in (key, *scope)}
    intervals = (
        first_per_key(
            valid_events.filter(is_hot_key),
            [key, event_date, *scope],
            asc_nulls_last(tie_break),
        )
        .unionByName(valid_events.filter(~is_hot_key))
        .withColumns(
            {
                "_first": F.greatest(previous_day + 1, event_day - days),
                "_last": event_day,
            }
        )
        .filter("_first <= _last")
        .withColumn(
            "_block",
            F.explode(
                F.sequence(to_bucket(F.col("_first")), to_bucket(F.col("_last")))
            ),
        )
        .withColumnsRenamed(event_aliases)
        .drop("_crowded")
    )
    join_conditions = [
        F.col(key) == F.col(event_aliases[key]),
        F.xxhash64(key) == F.xxhash64(event_aliases[key]),
        F.col("_row_block") == F.col("_block"),
        row_day.between(F.col("_first"), F.col("_last")),
        # Use `between` instead of `==` so that Spark does not add the scope columns to the shuffle key.
        *(
            F.col(column).between(
                F.col(event_aliases[column]), F.col(event_aliases[column])
            )
            for column in scope
        ),
    ]
    # Rows with a null key never match, so distribute them by day to avoid skew.
    bucketed = rows.withColumn(
        "_row_block", F.when(F.isnull(key), row_day).otherwise(to_bucket(row_day))
    ).drop("_crowded")
    return bucketed.join(intervals, join_conditions, "left").drop(
        *event_aliases.values(), "_row_block", "_block", "_first", "_last"
    )
