"""A sliding-window rate limiter in which rejected requests do not consume quota."""

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.times import MICROS_PER_SECOND, epoch_micros
from leadloom.operators.combine import lookup


def rate_limit(
    requests: DataFrame,
    key: str,
    time_col: str,
    tie_break_col: str,
    limit: int,
    window_seconds: int,
) -> DataFrame:
    """Add `requests_in_window`, `accepted_in_window` and `accepted` to each request.

    A request's window contains earlier requests with the same key that are at most `window_seconds` older. Each
    decision depends on previous ones, so the sequential work is kept small. Requests are counted per timestamp,
    timelines are split into independent bursts at every idle window, and only bursts that may exceed the limit are
    replayed. The replay skips ahead to when quota is next available, so it takes at most `limit` steps per window.
    """
    window_micros = window_seconds * MICROS_PER_SECOND
    slotted_requests = requests.withColumn(
        "_at", epoch_micros(F.col(time_col))
    ).withColumns(
        {
            "_offset": F.expr(f"pmod(_at, {window_micros})"),
            "_slot": F.expr(f"(_at - pmod(_at, {window_micros})) div {window_micros}"),
        }
    )
    request_counts = (
        slotted_requests.where("_at is not null")
        .groupBy(key, "_slot", "_at")
        .agg(F.count("*").alias("_arrivals"))
    )
    replayed = _replay_admissions(
        _find_over_limit_bursts(request_counts, key, limit), key, limit, window_micros
    )
    accepted_count = F.least(
        F.coalesce(F.col("_admitted") + F.col("_ties"), F.col("_earlier")), F.lit(limit)
    )
    return lookup(
        _with_window_counts(slotted_requests, key, tie_break_col),
        replayed,
        [key, "_at"],
    ).select(
        *requests.columns,
        F.col("_earlier").alias("requests_in_window"),
        accepted_count.cast("int").alias("accepted_in_window"),
        (accepted_count < limit).alias("accepted"),
    )


def resume_rate_limit(
    requests: DataFrame,
    accepted: DataFrame,
    key: str,
    time_col: str,
    tie_break_col: str,
    limit: int,
    window_seconds: int,
) -> DataFrame:
    """Add `accepted_in_window` and `accepted` as `rate_limit` does, resuming from previously accepted requests.

    Those are replayed by `key` and `time_col` ahead of all new requests. A late request, older than its key's latest
    accepted request, is counted at that request's time because earlier decisions cannot be revoked.
    """
    latest = accepted.groupBy(key).agg(F.max(time_col).alias("_latest"))
    pending = lookup(requests, latest, [key]).select(
        *requests.columns,
        F.greatest(time_col, "_latest").alias("_counted_at"),
        F.struct(time_col, tie_break_col).alias("_turn"),
    )
    combined = pending.unionByName(
        accepted.select(key, F.col(time_col).alias("_counted_at")),
        allowMissingColumns=True,
    )
    decisions = rate_limit(combined, key, "_counted_at", "_turn", limit, window_seconds)
    return decisions.where("_turn is not null").select(
        *requests.columns, "accepted_in_window", "accepted"
    )


def _with_window_counts(
    slotted_requests: DataFrame, key: str, tie_break_col: str
) -> DataFrame:
    """Count the preceding requests in each request's window and at its timestamp, partitioning by time slot.

    A slot is one window long, and every request emits a placeholder row (`_echo`) in the next slot. A request's
    window then consists of the preceding requests in its slot and the placeholders at or after its offset.
    """
    slot_window = Window.partitionBy(key, "_slot")
    offset_window = slot_window.orderBy("_offset", "_echo")
    running_window = slot_window.orderBy("_offset", "_echo", tie_break_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(running_window)
    preceding_placeholders = F.sum("_echo").over(running_window)
    exploded = slotted_requests.select(
        key,
        tie_break_col,
        "_slot",
        "_offset",
        F.posexplode(F.array(F.struct("*"), F.lit(None))).alias("_echo", "_request"),
    )
    return (
        exploded.withColumn("_slot", F.col("_slot") + F.col("_echo"))
        .select(
            "_request",
            (
                row_number
                - 1
                - 2 * preceding_placeholders
                + F.sum("_echo").over(slot_window)
            ).alias("_earlier"),
            (row_number - F.rank().over(offset_window)).alias("_ties"),
        )
        .where("_request is not null")
        .select("_request.*", "_earlier", "_ties")
    )


def _find_over_limit_bursts(
    request_counts: DataFrame, key: str, limit: int
) -> DataFrame:
    """Filter the counts to bursts (runs of consecutive non-empty slots) whose rolling two-slot total exceeds `limit`."""
    key_window = Window.partitionBy(key).orderBy("_slot")
    bursts = (
        request_counts.groupBy(key, "_slot")
        .agg(F.sum("_arrivals").alias("_total"))
        .withColumn("_burst", F.col("_slot") - F.row_number().over(key_window))
        .withColumn("_peak", F.sum("_total").over(key_window.rangeBetween(-1, 0)))
        .withColumn("_peak", F.max("_peak").over(Window.partitionBy(key, "_burst")))
        .where(F.col("_peak") > limit)
    )
    return request_counts.join(bursts, [key, "_slot"]).select(
        key, "_burst", "_at", "_arrivals"
    )


def _replay_admissions(
    request_counts: DataFrame, key: str, limit: int, window_micros: int
) -> DataFrame:
    """Count accepted requests in each timestamp's window, on a logical clock that separates keys by an idle window."""

    def count_accepted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        window_queue = deque()
        last_key = None
        last_timestamp = 0
        last_clock = 0
        for batch in batches:
            keys, timestamps, counts = (
                batch[name].to_numpy() for name in (key, "_at", "_arrivals")
            )
            same_key = np.append(keys[0] == last_key, keys[1:] == keys[:-1])
            clock = last_clock + np.cumsum(
                np.where(
                    same_key,
                    np.diff(timestamps, prepend=last_timestamp).clip(
                        max=window_micros + 1
                    ),
                    window_micros + 1,
                )
            )
            accepted_times, i = list(window_queue), 0
            while limit and i < len(clock):
                while window_queue and window_queue[0] < clock[i] - window_micros:
                    window_queue.popleft()
                newly_accepted = [clock[i]] * min(counts[i], limit - len(window_queue))
                window_queue.extend(newly_accepted)
                accepted_times.extend(newly_accepted)
                i = (
                    i + 1
                    if len(window_queue) < limit
                    else np.searchsorted(
                        clock, window_queue[0] + window_micros, "right"
                    )
                )
            accepted_in_window = np.searchsorted(
                accepted_times, clock
            ) - np.searchsorted(accepted_times, clock - window_micros)
            last_key = keys[-1]
            last_timestamp = timestamps[-1]
            last_clock = clock[-1]
            yield batch.assign(_arrivals=accepted_in_window)

    sorted_counts = (
        request_counts.repartition(key, "_burst")
        .sortWithinPartitions(key, "_at")
        .drop("_burst")
    )
    return sorted_counts.mapInPandas(
        count_accepted, sorted_counts.schema
    ).withColumnRenamed("_arrivals", "_admitted")
