"""The result type returned by jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Outcome:
    """A job's output rows and status. `ok` determines the exit code; a skipped job has no rows."""

    rows: DataFrame | None
    ok: bool = True
    status: str = "ok"
    message: str = ""

    @classmethod
    def skipped(cls, reason: str, strict: bool) -> "Outcome":
        """Build the outcome of a job whose input is unavailable: failed in strict mode, skipped otherwise."""
        return cls(None, not strict, "failed" if strict else "skipped", reason)

    @classmethod
    def of_failures(cls, rows: DataFrame, failures: list[str]) -> "Outcome":
        """Build the outcome of a check job, which passes when `failures` is empty."""
        return cls(
            rows, not failures, "failed" if failures else "passed", "; ".join(failures)
        )

    @classmethod
    def of_checks(
        cls, results: DataFrame, failure_condition: str, *label_cols: str
    ) -> "Outcome":
        """Build an outcome from one row per declared check, reporting rows that match `failure_condition` by label."""
        check_names = F.sort_array(F.collect_set(F.concat_ws(".", *label_cols)))
        return cls.of_failures(
            results, results.filter(failure_condition).agg(check_names).first()[0]
        )
