"""Declarative column tests that run on any table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import aggregate_to_rows, union_all
from leadloom.outcome import Outcome
from leadloom.session import checkpoint


@dataclass(frozen=True, eq=False)
class ColumnTest:
    """A test that counts rows matching the `suspect` predicate as failures.

    If `min_repeats` is set, it instead counts the distinct values that occur in at least that many matching rows.
    """

    model: str
    column: str
    test_type: str
    suspect: Column
    min_repeats: int | None = None

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the failing rows, or value counts if `min_repeats` is set, for debugging."""
        rows = df.filter(self.suspect)
        return (
            rows.groupBy(self.column).count().filter(F.col("count") >= self.min_repeats)
            if self.min_repeats
            else rows
        )


def not_null(model: str, column: str) -> ColumnTest:
    return ColumnTest(model, column, "not_null", F.col(column).isNull())


def unique(model: str, column: str) -> ColumnTest:
    return ColumnTest(model, column, "unique", F.col(column).isNotNull(), min_repeats=2)


def accepted_values(model: str, column: str, values: Sequence[str]) -> ColumnTest:
    return ColumnTest(
        model, column, "accepted_values", ~F.col(column).isin(*values), min_repeats=1
    )


def accepted_range(
    model: str, column: str, low: float, high: float = float("inf")
) -> ColumnTest:
    return ColumnTest(
        model, column, "accepted_range", ~F.col(column).between(low, high)
    )


def expression(model: str, column: str, condition: str) -> ColumnTest:
    """Build a test that fails rows where the SQL condition is false. A null result passes."""
    return ColumnTest(model, column, "expression", ~F.expr(condition))


def pass_status(failures: Column) -> Column:
    return F.when(failures == 0, "passed").otherwise("failed")


def evaluate_tests(
    tests: Sequence[ColumnTest], table_of: Callable[[str], DataFrame]
) -> DataFrame:
    """Return one result row per test, scanning each table only once."""
    models = dict.fromkeys(test.model for test in tests)
    results = union_all(
        _evaluate_table_tests(
            [test for test in tests if test.model == model], table_of(model)
        )
        for model in models
    )
    return results.withColumn("status", pass_status(F.col("failures")))


def _evaluate_table_tests(tests: list[ColumnTest], df: DataFrame) -> DataFrame:
    candidates, results = [], []
    for index, test in enumerate(tests):
        value = F.col(test.column) if test.min_repeats else F.lit(None)
        candidates.append(
            F.when(
                test.suspect,
                F.struct(
                    F.lit(index).alias("test"), value.cast("string").alias("value")
                ),
            )
        )
        failures = (
            (F.col("count") >= test.min_repeats).cast("long")
            if test.min_repeats
            else F.col("count")
        )
        total = F.coalesce(F.sum(F.when(F.col("test") == index, failures)), F.lit(0))
        results.append(
            {
                "model_name": test.model,
                "column_name": test.column,
                "test_type": test.test_type,
                "failures": total,
            }
        )
    counts = (
        df.select(F.inline(F.array(*candidates)))
        .filter("test is not null")
        .groupBy("test", "value")
        .count()
    )
    return aggregate_to_rows(counts, results)


def run_tests(
    tests: Sequence[ColumnTest], table_of: Callable[[str], DataFrame]
) -> Outcome:
    """Run all tests and return a failed outcome if any test fails."""
    results = checkpoint(evaluate_tests(tests, table_of))
    return Outcome.of_checks(
        results, "failures > 0", "model_name", "column_name", "test_type"
    )
