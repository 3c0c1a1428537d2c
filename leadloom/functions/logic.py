"""Classification and comparison expressions."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

EPSILON = 1e-9


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the value for the first true condition, or `default` if none matches."""
    (condition, value), *rest = cases
    result = F.when(condition, value)
    for condition, value in rest:
        result = result.when(condition, value)
    return result.otherwise(default)


def all_matches(cases: Iterable[tuple[Column, Any]]) -> Column:
    """Return an array of the values for all true conditions, in input order."""
    return F.array_compact(
        F.array(*(F.when(condition, value) for condition, value in cases))
    )


def is_true(condition: Column) -> Column:
    """Return `condition`, treating null as false."""
    return F.coalesce(condition, F.lit(False))


def null_to_empty_array(column: Column | str) -> Column:
    """Replace null with an empty array of strings."""
    return F.coalesce(column, F.array().cast("array<string>"))


def round_for_comparison(number: Column | str) -> Column:
    """Round to nine decimal places so floating-point summation order does not affect threshold checks."""
    return F.round(number, 9)


def snap_to_zero(number: Column) -> Column:
    """Replace values within `EPSILON` of zero with 0.0 to remove floating-point error."""
    return F.when(F.abs(number) <= EPSILON, 0.0).otherwise(number)
