"""Prompt handling for the analytics assistant: rate limiting, template routing and audit logging."""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import timedelta

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.analytics.audit_log import AuditLog
from leadloom.analytics.templates import DEFAULT_TEMPLATE, TEMPLATES
from leadloom.functions.logic import first_match, null_to_empty_array
from leadloom.functions.text import contains_any, or_default, strip
from leadloom.operators.combine import lookup
from leadloom.operators.key_filter import bloom_split
from leadloom.operators.mentions import with_mentions
from leadloom.operators.rate_limit import rate_limit, resume_rate_limit
from leadloom.session import materialize
from leadloom.sources.schemas import text_schema

REQUESTS_PER_MINUTE = 10
RATE_LIMIT_WINDOW = timedelta(seconds=60)
FORM_COLUMNS = ("prompt", "data_source", "date_start", "date_end")
# Default explanations for keyword routing and for model replies that omit one.
KEYWORD_EXPLANATION = "Resolved using deterministic fallback keyword routing."
MODEL_EXPLANATION = "LLM intent routing completed."
# Routing keywords per template, in order of precedence.
ROUTING_KEYWORDS = {
    "Public Sector Monthly Overview": (
        "public sector",
        "government",
        "federal",
        "municipal",
    ),
    "Pipeline Velocity": ("velocity", "stage"),
    "Sales Team Performance": ("team", "agent", "manager"),
    "Leakage Reason Analysis": ("leak", "loss", "stalled"),
}

MODEL_INSTRUCTIONS = (
    "Choose the template that answers the prompt, and list the sales offices that it names, as proper names. "
    "Reply with one JSON object: template_key, offices, explanation."
)

# Takes a JSON request (task, prompt, templates) and returns the model's reply.
LanguageModel = Callable[[str], str]


def drop_blank_prompts(requests: DataFrame) -> DataFrame:
    """Drop requests with a blank prompt, excluding them from all downstream processing."""
    return requests.where(strip("prompt") != "")


def apply_rate_limit(
    requests: DataFrame,
    per_minute: int = REQUESTS_PER_MINUTE,
    extra_cols: Sequence[str] = (),
    history: DataFrame | None = None,
) -> DataFrame:
    """Flag which requests pass the per-session rate limit over a sliding one-minute window.

    `extra_cols` are passed through. `history` holds the `session_id` and `requested_at` of requests admitted by
    previous runs.
    """
    non_blank = drop_blank_prompts(requests).select(
        "request_id", "session_id", "requested_at", *extra_cols
    )
    limit_args = (
        "session_id",
        "requested_at",
        "request_id",
        per_minute,
        RATE_LIMIT_WINDOW.seconds,
    )
    return (
        rate_limit(non_blank, *limit_args)
        if history is None
        else resume_rate_limit(non_blank, history, *limit_args)
    )


def get_admitted_requests(
    requests: DataFrame, log: AuditLog, per_minute: int = REQUESTS_PER_MINUTE
) -> DataFrame:
    """Return the full rows of requests that pass the rate limit, as a materialized DataFrame.

    Entries in `log` from the minute before a session's first request also count, so a new run does not reset the quota.
    """
    flagged = apply_rate_limit(
        requests,
        per_minute,
        FORM_COLUMNS,
        _read_prior_requests(requests, log) if log.folder(0) else None,
    )
    return materialize(
        flagged.where("accepted").select(
            "request_id", "session_id", "requested_at", *FORM_COLUMNS
        )
    )


def _read_prior_requests(requests: DataFrame, log: AuditLog) -> DataFrame:
    session_starts = materialize(
        drop_blank_prompts(requests)
        .groupBy("session_id")
        .agg(F.min("requested_at").alias("start"))
    )
    logged, _ = bloom_split(log.index(), session_starts, ["session_id"])
    in_window = F.col("timestamp_utc").between(
        F.col("start") - F.lit(RATE_LIMIT_WINDOW), F.col("start")
    )
    history = (
        lookup(logged, session_starts, ["session_id"], "inner")
        .where(in_window)
        .join(requests, "request_id", "left_anti")
    )
    return materialize(
        history.select("session_id", F.col("timestamp_utc").alias("requested_at"))
    )


def get_known_offices(sales_teams: DataFrame) -> DataFrame:
    return (
        sales_teams.select(F.col("regional_office").alias("name"))
        .where("name != ''")
        .distinct()
    )


def match_template_by_keywords(prompt: Column) -> Column:
    cases = (
        (contains_any(F.lower(prompt), keywords), name)
        for name, keywords in ROUTING_KEYWORDS.items()
    )
    return first_match(cases, DEFAULT_TEMPLATE)


def route_by_keywords(requests: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Add the keyword-matched `template_key`, the `offices` mentioned in the prompt, and routing metadata."""
    routed = drop_blank_prompts(requests).withColumn(
        "template_key", match_template_by_keywords(F.col("prompt"))
    )
    return with_mentions(
        routed, "prompt", get_known_offices(sales_teams), "offices"
    ).withColumns(
        {"routing_mode": F.lit("heuristic"), "explanation": F.lit(KEYWORD_EXPLANATION)}
    )


def call_model(requests: DataFrame, model: LanguageModel) -> DataFrame:
    """Call the model and return `request_id`, `call_status`, `reply_text` and any `model_error` per request.

    The model is called on the executors, once per distinct prompt. Replies are materialized so that completed
    calls are not repeated after an executor failure.
    """
    payload = {"task": MODEL_INSTRUCTIONS, "templates": list(TEMPLATES)}
    columns = ["prompt", "call_status", "reply_text", "model_error"]

    def send_prompt(prompt: str) -> tuple:
        try:
            return (
                prompt,
                "ok",
                str(
                    model(json.dumps({**payload, "prompt": prompt}, ensure_ascii=False))
                ),
                None,
            )
        except Exception as error:
            return prompt, "error", None, repr(error)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(map(send_prompt, batch["prompt"]), columns=columns)

    non_blank = drop_blank_prompts(requests).select("request_id", "prompt")
    replies = materialize(
        non_blank.select("prompt")
        .distinct()
        .mapInPandas(process_batches, text_schema(columns))
    )
    return lookup(non_blank, replies, ["prompt"]).drop("prompt")


def parse_reply(text: Column | str) -> Column:
    """Parse a model reply into a struct of `usable`, `template_key`, `offices` and `explanation`.

    A reply is `usable` if it is a single, strictly valid JSON object; Spark's built-in parser would accept trailing
    text. An empty reply is parsed as an empty object, and fields of the wrong type are treated as missing.
    """

    def sanitize_string(value) -> str | None:
        return (
            value.encode(errors="replace").decode() if isinstance(value, str) else None
        )

    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    def parse_fields(reply: str | None) -> tuple:
        try:
            parsed = json.loads(
                reply or "{}", parse_int=float, parse_constant=reject_constant
            )
            offices = parsed.get("offices")
        except (AttributeError, RecursionError, ValueError):
            return False, None, [], None
        office_names = (
            list(map(sanitize_string, offices)) if isinstance(offices, list) else []
        )
        return (
            True,
            sanitize_string(parsed.get("template_key")),
            office_names,
            sanitize_string(parsed.get("explanation")),
        )

    @F.pandas_udf(
        "usable boolean, template_key string, offices array<string>, explanation string"
    )
    def reply_fields(replies: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(
            map(parse_fields, replies),
            columns=["usable", "template_key", "offices", "explanation"],
        )

    return reply_fields(text)


def route_by_replies(
    requests: DataFrame, sales_teams: DataFrame, replies: DataFrame
) -> DataFrame:
    """Route requests with a usable reply from an 'ok' call in 'llm' mode, falling back to `route_by_keywords`.

    Template keys are trimmed, and unknown keys fall back to the default template. Office order and duplicates are
    preserved, but names that do not exactly match a known office are dropped. Validation uses a join, so it scales
    to any number of offices.
    """
    ok_replies = replies.where("call_status = 'ok'").join(
        requests, "request_id", "left_semi"
    )
    usable = materialize(
        ok_replies.select("request_id", parse_reply("reply_text").alias("reply"))
    ).where("reply.usable")
    reply_offices = usable.select(
        "request_id", F.posexplode("reply.offices").alias("place", "name")
    )
    valid_offices = lookup(
        reply_offices, get_known_offices(sales_teams), ["name"], "left_semi"
    )
    ordered_names = F.sort_array(F.collect_list(F.struct("place", "name")))["name"]
    offices = valid_offices.groupBy("request_id").agg(
        ordered_names.alias("chosen_offices")
    )
    template_key = strip("reply.template_key")
    llm_cols = {
        "template_key": F.when(template_key.isin(*TEMPLATES), template_key).otherwise(
            DEFAULT_TEMPLATE
        ),
        "offices": null_to_empty_array("chosen_offices"),
        "routing_mode": F.lit("llm"),
        "explanation": or_default(strip("reply.explanation"), MODEL_EXPLANATION),
    }
    return (
        route_by_keywords(requests, sales_teams)
        .join(usable.join(offices, "request_id", "left"), "request_id", "left")
        .withColumns(
            {
                name: F.nvl2("reply", value, F.col(name))
                for name, value in llm_cols.items()
            }
        )
        .select(*requests.columns, *llm_cols)
    )


def route_by_model(
    requests: DataFrame, sales_teams: DataFrame, model: LanguageModel
) -> DataFrame:
    """Call `model` and route requests by its replies. `model_error` holds the exception from a failed call."""
    replies = call_model(requests, model)
    routed = route_by_replies(requests, sales_teams, replies)
    return routed.join(replies.select("request_id", "model_error"), "request_id")


def route(
    requests: DataFrame,
    sales_teams: DataFrame,
    model: LanguageModel | DataFrame | None = None,
) -> DataFrame:
    """Route requests using a language model or a DataFrame of recorded replies, or by keywords if `model` is None."""
    if model is None:
        return route_by_keywords(requests, sales_teams)
    replies = model if isinstance(model, DataFrame) else call_model(requests, model)
    return route_by_replies(requests, sales_teams, replies)


def log_prompts(
    requests: DataFrame,
    sales_teams: DataFrame,
    path: str,
    per_minute: int = REQUESTS_PER_MINUTE,
) -> DataFrame:
    """Rate-limit requests, route them by keywords and append them to the audit log. Return the full log."""
    log = AuditLog(requests.sparkSession, path)
    log.append(
        route_by_keywords(get_admitted_requests(requests, log, per_minute), sales_teams)
    )
    return log.read()
