"""Slowly changing dimension (SCD Type 2) history built from full snapshots."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def init_history(snapshot: DataFrame, as_of: date) -> DataFrame:
    """Initialise a history from its first snapshot, with every row valid from `as_of`."""
    return snapshot.withColumns(
        {"valid_from": F.lit(as_of), "valid_to": F.lit(None).cast("date")}
    )


def merge_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: date,
) -> DataFrame:
    """Merge a snapshot into the current versions and return the newly closed versions plus all open ones.

    A version is closed when its key is missing or a tracked column changes, using null-safe comparison. A version
    opened on `as_of` itself would have an empty validity interval, so it is replaced rather than closed.
    """
    incoming = init_history(snapshot, as_of)
    version = F.struct(*incoming.columns)
    joined = current.select(key, version.alias("old")).join(
        incoming.select(key, version.alias("new")), key, "full"
    )
    old, new = F.col("old"), F.col("new")

    def select_tracked(record: Column) -> Column:
        return F.struct(*(record[column].alias(column) for column in tracked_cols))

    is_unchanged = (
        old.isNotNull()
        & new.isNotNull()
        & select_tracked(old).eqNullSafe(select_tracked(new))
    )
    closed_version = F.when(
        ~is_unchanged & (old.valid_from < F.lit(as_of)),
        old.withField("valid_to", F.lit(as_of)),
    )
    open_version = F.when(is_unchanged, old).otherwise(new)
    return joined.select(F.inline(F.array(closed_version, open_version))).filter(
        "valid_from is not null"
    )


def get_versions_as_of(history: DataFrame, dates: Iterable[date]) -> DataFrame:
    """Return the versions valid on each of `dates`, with that date as `snapshot_date`."""
    snapshot_dates = F.lit(sorted(set(dates))).cast("array<date>")
    valid_dates = F.filter(
        snapshot_dates,
        lambda day: (F.col("valid_from") <= day)
        & (day < F.coalesce("valid_to", day + 1)),
    )
    return history.withColumn("snapshot_date", F.explode(valid_dates))
