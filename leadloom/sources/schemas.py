"""Explicit schemas for the raw feeds and audit tables. Schema inference is never used."""

from collections.abc import Iterable


def text_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{column} string" for column in columns)


DEAL_COLUMNS = (
    "sales_agent",
    "product",
    "account",
    "deal_stage",
    "engage_date",
    "close_date",
    "close_value",
)

CRM_COLUMNS = {
    "crm_accounts": (
        "account",
        "sector",
        "year_established",
        "revenue",
        "employees",
        "office_location",
        "subsidiary_of",
    ),
    "crm_products": ("product", "series", "sales_price"),
    "crm_sales_teams": ("sales_agent", "manager", "regional_office"),
    "crm_opportunities": ("opportunity_id", *DEAL_COLUMNS),
}

SCHEMAS = {
    **{name: text_schema(columns) for name, columns in CRM_COLUMNS.items()},
    "crm_opportunity_extracts": f"opportunity_id string, extract_date date, {text_schema(DEAL_COLUMNS)}",
    "lead_events": """
        lead_id string, company_name string, email string, utm_source string, utm_campaign string,
        country string, created_at string, ingested_at timestamp_ntz""",
    "ingestion_audit": """
        source_name string, loaded_at timestamp_ntz, row_count bigint, status string, details string""",
    "query_history": """
        query_id string, query_text string, query_tag string, warehouse_name string, user_name string,
        model_path string, environment string, start_time timestamp_ntz, total_elapsed_time bigint,
        bytes_scanned bigint, rows_produced bigint, credits_used_compute double,
        credits_used_cloud_services double""",
    "service_runs": """
        run_id bigint, service string, observed_at timestamp_ntz, last_updated_utc string,
        duration_seconds double, cost_per_record double""",
    "service_dependencies": "service string, sli_name string, dependencies array<string>",
    "ops_reports": """
        report_id bigint, service string, reported_at timestamp_ntz,
        health_report struct<overall_status string>,
        dashboard_report struct<operational_status string, blast_radius string,
                                sli_metrics array<struct<name string, status string>>>,
        rollback_report struct<execution_mode string, execution_enabled boolean>,
        dispatch_report struct<dispatch_status string, incident_webhook_configured boolean>,
        escalation_report struct<escalation_status string, dead_letter_found boolean>,
        incident_timeline array<struct<timestamp_utc string, event_source string, event_type string,
                                       summary string>>""",
    "prompt_requests": """
        request_id bigint, session_id string, requested_at timestamp_ntz, prompt string,
        data_source string, date_start date, date_end date""",
    "prompt_model_replies": "request_id bigint, model_name string, call_status string, reply_text string",
}


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def require_columns(
    table_name: str, actual_columns: Iterable[str], required_columns: Iterable[str]
) -> None:
    missing = sorted(set(required_columns) - set(actual_columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks required columns: {', '.join(missing)}"
        )
