"""End-to-end prompt answering job: rate-limit, route and log requests, then run each request's template."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.analytics import prompts
from leadloom.analytics.audit_log import AuditLog
from leadloom.analytics.templates import TEMPLATES, write_csv_report
from leadloom.functions.logic import first_match
from leadloom.funnel.models import FunnelModels
from leadloom.operators.combine import lookup, union_all
from leadloom.operators.ranking import asc_nulls_last
from leadloom.session import materialize, run_concurrently

DEFAULT_RANGE_DAYS = 90
# Wildcard join key for all offices. Safe because no known office has an empty name.
ANY_OFFICE = ""
ROUTE_COLUMNS = ("template_key", "routing_mode")
FILTER_COLUMNS = ("offices", "requested_at", "date_start", "date_end")


def answer_prompts(
    requests: DataFrame,
    models: FunnelModels,
    log_path: str,
    folder: str,
    model: prompts.LanguageModel | DataFrame | None = None,
    per_minute: int = prompts.REQUESTS_PER_MINUTE,
    row_cap: int | None = None,
) -> DataFrame:
    """Answer requests that pass the rate limit and return one chart point per request and template row.

    `model` is a language model to call or a DataFrame of recorded replies; if omitted, keyword routing is used.
    Admitted requests are appended to the audit log at `log_path`. Answers are written to `folder` as one CSV table
    per template, with a `request_id` on each row. `row_cap` limits each answer to its first rows. A request with no
    results yields one row with `result_rows` set to 0.
    """
    audit_log = AuditLog(requests.sparkSession, log_path)
    admitted = prompts.get_admitted_requests(requests, audit_log, per_minute)
    routed = materialize(prompts.route(admitted, models.staged_sales_teams, model))
    audit_log.append(routed)

    def materialize_per_template(
        build_df: Callable[[str], DataFrame],
    ) -> dict[str, DataFrame]:
        dfs = run_concurrently(
            requests.sparkSession,
            lambda name: materialize(build_df(name), compact=True),
            TEMPLATES,
        )
        return dict(zip(TEMPLATES, dfs))

    reports = materialize_per_template(lambda name: TEMPLATES[name].rows(models))
    answers = materialize_per_template(
        lambda name: _join_template_rows(routed, reports[name], name, row_cap)
    )
    write_csv_report(requests.sparkSession, folder, answers)
    return _build_chart_points(routed, reports, answers, row_cap)


def _build_chart_points(
    routed: DataFrame,
    reports: dict[str, DataFrame],
    answers: dict[str, DataFrame],
    row_cap: int | None,
) -> DataFrame:
    """Build the chart points for each request.

    Result counts are joined to the requests before the template rows to avoid shuffling the points. Requests with
    the same id share their points, which are emitted once for each request's route.
    """
    row_counts = (
        union_all(df.select("request_id") for df in answers.values())
        .groupBy("request_id")
        .count()
    )
    routes = F.collect_list(F.struct(*ROUTE_COLUMNS)).over(
        Window.partitionBy("request_id")
    )
    requests = routed.select(
        "request_id", *ROUTE_COLUMNS, *FILTER_COLUMNS, routes.alias("routes")
    )
    with_counts = materialize(
        requests.join(
            row_counts.withColumnRenamed("count", "result_rows"), "request_id", "left"
        )
    )
    answered = with_counts.filter("result_rows is not null")
    extra_cols = ("routes", "result_rows")
    points = union_all(
        TEMPLATES[name].chart_points(
            _join_template_rows(answered, df, name, row_cap, *extra_cols),
            "request_id",
            *extra_cols
        )
        for name, df in reports.items()
    ).select(
        "request_id",
        F.inline("routes"),
        "result_rows",
        "regional_office",
        "chart_label",
        "chart_value",
    )
    no_results = with_counts.filter("result_rows is null").selectExpr(
        "request_id", *ROUTE_COLUMNS, "0L as result_rows"
    )
    return points.unionByName(no_results, allowMissingColumns=True)


def _join_template_rows(
    routed: DataFrame,
    report: DataFrame,
    name: str,
    row_cap: int | None,
    *extra_cols: str
) -> DataFrame:
    """Join requests to the template rows that match their office and date filters.

    Each template row is keyed by both its office and `ANY_OFFICE`, so a single equi-join handles all requests.
    """
    report_keys = F.array_compact(
        F.array(F.lit(ANY_OFFICE), F.nullif("regional_office", F.lit(ANY_OFFICE)))
    )
    request_keys = F.when(F.size("offices") > 0, F.array_distinct("offices")).otherwise(
        F.array(F.lit(ANY_OFFICE))
    )
    requests = routed.filter(F.col("template_key") == name)
    exploded = requests.select(
        "request_id",
        *extra_cols,
        F.explode(request_keys).alias("office"),
        *_resolve_date_range()
    )
    matched = lookup(
        exploded,
        report.withColumn("office", F.explode(report_keys)),
        ["office"],
        "inner",
    )
    if "metric_month" in report.columns:
        matched = matched.filter("metric_month between first_day and last_day")
    if row_cap is not None:
        row_num = F.row_number().over(
            Window.partitionBy("request_id").orderBy(
                *asc_nulls_last(*TEMPLATES[name].order)
            )
        )
        matched = matched.withColumn("place", row_num).filter(F.col("place") <= row_cap)
    return matched.select("request_id", *extra_cols, *report.columns)


def _resolve_date_range() -> tuple[Column, Column]:
    """Return the requested date range, or a `DEFAULT_RANGE_DAYS` lookback from the request if either bound is null."""
    has_range = F.isnotnull("date_start") & F.isnotnull("date_end")
    request_date = F.col("requested_at").cast("date")
    return (
        first_match(
            [(has_range, F.col("date_start"))], request_date - DEFAULT_RANGE_DAYS
        ).alias("first_day"),
        first_match([(has_range, F.col("date_end"))], request_date).alias("last_day"),
    )
