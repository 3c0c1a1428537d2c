"""Governed report templates. Filters are column expressions, which prevents SQL injection through parameter values."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadloom.funnel import marts
from leadloom.funnel.models import FunnelModels
from leadloom.operators.ranking import asc_nulls_last
from leadloom.session import checkpoint, run_concurrently
from leadloom.sources.csv_files import CSV_DIALECT
from leadloom.sources.reports import (
    new_version_name,
    choose_compression_options,
    write_report,
)

DEFAULT_TEMPLATE = "Executive Monthly Overview"
ROW_CAP = 5000


@dataclass(frozen=True)
class Template:
    """A report query and the label and measure columns for its chart."""

    rows: Callable[[FunnelModels], DataFrame]
    label: str
    measure: str

    @property
    def order(self) -> tuple[str, str]:
        return self.label, "regional_office"

    def chart_points(self, df: DataFrame, *passthrough_cols: str) -> DataFrame:
        label = F.col(self.label).cast("string")
        value = F.col(self.measure).cast("double")
        return df.select(
            *passthrough_cols,
            "regional_office",
            label.alias("chart_label"),
            value.alias("chart_value"),
        )


TEMPLATES = {
    DEFAULT_TEMPLATE: Template(
        lambda models: models.executive_overview.drop("leakage_points"),
        "metric_month",
        "win_rate",
    ),
    "Public Sector Monthly Overview": Template(
        lambda models: models.public_sector_overview.drop("leakage_points"),
        "metric_month",
        "win_rate",
    ),
    "Sales Team Performance": Template(
        lambda models: models.sales_team_rollup, "sales_agent", "win_rate"
    ),
    "Leakage Reason Analysis": Template(
        lambda models: marts.aggregate_leakage_reasons(models.funnel_fact),
        "leakage_reason",
        "leakage_events",
    ),
    "Pipeline Velocity": Template(
        lambda models: marts.aggregate_stage_ages(models.funnel_fact),
        "stage_age_bucket",
        "opportunities",
    ),
}


def run_template(
    models: FunnelModels,
    name: str,
    offices: Sequence[str] = (),
    start: date | None = None,
    end: date | None = None,
    row_cap: int = ROW_CAP,
) -> DataFrame:
    """Return the first `row_cap` rows of a template.

    An empty `offices` selects all offices. Date filters apply only to monthly templates.
    """
    if name not in TEMPLATES:
        raise ValueError(
            f"Unknown template {name!r}; choose one of: {', '.join(TEMPLATES)}"
        )
    template = TEMPLATES[name]
    df = template.rows(models)
    if offices:
        df = df.filter(F.col("regional_office").isin(*offices))
    is_monthly = "metric_month" in df.columns
    if is_monthly and start:
        df = df.filter(F.col("metric_month") >= start)
    if is_monthly and end:
        df = df.filter(F.col("metric_month") <= end)
    return df.orderBy(*asc_nulls_last(*template.order)).limit(row_cap)


def write_csv_report(
    spark: SparkSession, folder: str, results: Mapping[str, DataFrame]
) -> None:
    """Write each template's result as CSV to a new report version, then commit the version by writing its summary.

    Large results are written as gzip part files; see `choose_compression_options`.
    """
    version = new_version_name()
    paths = {name: f"{version}/{name.lower().replace(' ', '_')}" for name in results}

    def write_result(name: str) -> None:
        results[name].write.options(
            **CSV_DIALECT, **choose_compression_options(results[name])
        ).csv(f"{folder}/{paths[name]}")

    run_concurrently(spark, write_result, results)
    write_report(spark, folder, {"status": "ok", "tables": paths})


def export_csv(name: str, df: DataFrame, folder: str) -> DataFrame:
    """Write the result of template `name` as a CSV report and return it, checkpointed to avoid recomputation."""
    df = checkpoint(df)
    write_csv_report(df.sparkSession, folder, {name: df})
    return df
