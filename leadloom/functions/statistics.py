"""Ratios and confidence intervals. Division by zero returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def fraction_where(condition: Column) -> Column:
    """Return an aggregate expression for the fraction of rows that satisfy `condition`."""
    return F.try_divide(F.count_if(condition), F.count("*"))


def percent_change(current: Column, baseline: Column) -> Column:
    return F.try_divide(100 * (current - baseline), baseline)


def wilson_interval(
    successes: Column, trials: Column, z: float = 1.96
) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson (1927) score interval, or nulls if there are no trials."""
    center = successes + z * z / 2
    margin = z * F.sqrt(
        successes * F.try_divide(trials - successes, trials) + z * z / 4
    )
    lower = F.when(successes == 0, 0.0).otherwise(
        F.greatest((center - margin) / (trials + z * z), F.lit(0.0))
    )
    upper = F.least((center + margin) / (trials + z * z), F.lit(1.0))
    return F.when(trials > 0, lower), F.when(trials > 0, upper)
