"""Match leads to accounts by company name.

Two normalized names match if they start with the same character and one contains the other. To avoid pairwise
comparison, each distinct name is expanded into the substrings that could be a name on the other side, and an
equi-join on the substring finds the best account across all five match rules. Cost is linear in the combined size
of both inputs and in the lead name length. Names are deduplicated first, so even a heavily skewed company is
matched only once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import first_match
from leadloom.functions.text import normalize_name, bounded_join_key
from leadloom.operators.combine import lookup
from leadloom.operators.key_filter import bloom_flag, bloom_lookup
from leadloom.operators.ranking import asc_nulls_last, first_per_key
from leadloom.operators.substrings import extract_candidate_substrings

# Match types and their confidence, best first.
CONFIDENCE = {
    "exact_name_match": 1.0,
    "lead_prefix_account_match": 0.92,
    "account_prefix_lead_match": 0.9,
    "lead_contains_account_match": 0.82,
    "account_contains_lead_match": 0.8,
    "unmatched": 0.0,
}
EXACT_CONFIDENCE = CONFIDENCE["exact_name_match"]
# Minimum confidence for each band; anything lower is 'low'.
CONFIDENCE_BANDS = {"high": 0.95, "medium": 0.85}

LEAD_COLUMNS = ("lead_id", "company_name", "utm_source", "utm_campaign", "created_at")
ACCOUNT_COLUMNS = ("account", "sector", "office_location")
EVENT_ORDER = ("created_at", "utm_campaign", "utm_source", "company_name")


def confidence_band(confidence: Column) -> Column:
    return first_match(
        (
            (confidence >= threshold, band)
            for band, threshold in CONFIDENCE_BANDS.items()
        ),
        "low",
    )


def match_exactly(leads: DataFrame, accounts: DataFrame) -> DataFrame:
    """Left join lead events to accounts on normalized name, returning one row per match or one unmatched row."""
    joined = bloom_lookup(
        _with_normalized_name(leads), _normalize_account_names(accounts), ["name"]
    )
    return _format_matches(
        joined.withColumn(
            "match_confidence", F.when(F.col("account").isNotNull(), EXACT_CONFIDENCE)
        )
    )


def index_accounts(accounts: DataFrame) -> DataFrame:
    """Deduplicate accounts by normalized `name`, keeping the one that sorts first, as it always wins the tie-break."""
    deduplicated = first_per_key(
        _normalize_account_names(accounts), ["name"], asc_nulls_last("account")
    )
    return deduplicated.withColumn("account_length", F.length("name"))


def match_names(leads: DataFrame, account_index: DataFrame) -> DataFrame:
    """Return the best account from `index_accounts` for each matched company name, keyed by `name_key`."""
    lead_names = leads.select(normalize_name("company_name").alias("name")).distinct()
    account_cols = [*ACCOUNT_COLUMNS, "account_length"]

    def score_match(prefix_type: str, contains_type: str) -> Column:
        rules = [
            (F.col("is_whole"), EXACT_CONFIDENCE),
            (F.col("is_prefix"), CONFIDENCE[prefix_type]),
        ]
        return first_match(rules, CONFIDENCE[contains_type]).alias("match_confidence")

    lead_substrings = extract_candidate_substrings(
        lead_names.withColumn("name_key", bounded_join_key(F.col("name"))),
        "name",
        account_index,
        True,
    )
    account_lookup = account_index.withColumnRenamed("name", "part")
    candidates = bloom_flag(lead_substrings, account_lookup, ["part"], "likely").filter(
        "likely"
    )
    lead_contains_account = lookup(
        candidates, account_lookup, ["part"], "inner"
    ).select(
        "name_key",
        *account_cols,
        score_match("lead_prefix_account_match", "lead_contains_account_match"),
    )
    account_contains_lead = extract_candidate_substrings(
        account_index, "name", lead_names, True
    ).select(
        bounded_join_key(F.col("part")),
        *account_cols,
        score_match("account_prefix_lead_match", "account_contains_lead_match"),
    )
    return first_per_key(
        lead_contains_account.union(account_contains_lead),
        ["name_key"],
        _account_order(F.col("account_length")),
    )


def match_fuzzily(
    leads: DataFrame,
    name_matches: DataFrame,
    exact_matches: DataFrame | None = None,
    resolved_matches: DataFrame | None = None,
) -> DataFrame:
    """Return the best candidate for each matched lead, ranked by confidence and then by longest account name.

    The result equals the lead's resolved match unless the lead has exact matches on names of different lengths.
    If the persisted `exact_matches` and `resolved_matches` for these leads are given, only such leads are re-ranked.
    """
    account_length = F.col("account_length")

    def select_top_candidate(candidates: DataFrame) -> DataFrame:
        return _format_matches(
            first_per_key(
                candidates,
                ["lead_id"],
                _account_order(account_length) + asc_nulls_last(*EVENT_ORDER),
            )
        )

    if exact_matches is None or resolved_matches is None:
        return select_top_candidate(
            lookup(_with_name_key(leads), name_matches, ["name_key"], "inner")
        )
    exact_candidates, confidence = _exact_candidates(exact_matches), F.col(
        "match_confidence"
    )
    ambiguous_leads = (
        exact_candidates.groupBy("lead_id")
        .agg((F.min(account_length) < F.max(account_length)).alias("differ"))
        .filter("differ")
    )
    exact_candidates, resolved_matches = (
        bloom_flag(df, ambiguous_leads, ["lead_id"], "again")
        for df in (exact_candidates, resolved_matches)
    )
    reusable_matches = resolved_matches.filter(
        (confidence > 0) & ~(F.col("again") & (confidence == EXACT_CONFIDENCE))
    )
    return _format_matches(reusable_matches).unionByName(
        select_top_candidate(exact_candidates.filter("again"))
    )


def resolve_leads(
    leads: DataFrame, name_matches: DataFrame, exact_matches: DataFrame | None = None
) -> DataFrame:
    """Resolve each lead to one account, preferring exact over fuzzy matches and keeping unmatched leads.

    If the persisted `exact_matches` for these leads are given, only events without an exact match are looked up.
    """
    if exact_matches is None:
        candidates = lookup(_with_name_key(leads), name_matches, ["name_key"])
    else:
        fuzzy_candidates = bloom_lookup(
            _with_name_key(
                exact_matches.filter("account is null").select(*LEAD_COLUMNS)
            ),
            name_matches,
            ["name_key"],
        )
        candidates = _exact_candidates(exact_matches).unionByName(
            fuzzy_candidates.drop("name", "name_key")
        )
    best_matches = _format_matches(
        select_best_match(candidates, F.col("account_length"))
    )
    confidence = F.col("match_confidence")
    strategy = first_match(
        [(confidence == EXACT_CONFIDENCE, "deterministic"), (confidence > 0, "fuzzy")],
        "unmatched",
    )
    return best_matches.select(
        *LEAD_COLUMNS,
        *ACCOUNT_COLUMNS,
        "match_type",
        strategy.alias("match_strategy"),
        "match_confidence",
        confidence_band(confidence).alias("match_confidence_band"),
    )


def select_best_match(
    candidates: DataFrame, account_length: Column, *tiebreak_cols: str
) -> DataFrame:
    """Select the top-ranked candidate for each lead. Longer account names rank higher for fuzzy matches only."""
    fuzzy_length = F.when(F.col("match_confidence") < EXACT_CONFIDENCE, account_length)
    return first_per_key(
        candidates,
        ["lead_id"],
        _account_order(fuzzy_length) + asc_nulls_last(*EVENT_ORDER, *tiebreak_cols),
    )


def matched_account_length() -> Column:
    """Compute `account_length`, the normalized name length, from the `account` column."""
    return F.length(normalize_name("account"))


def _exact_candidates(exact_matches: DataFrame) -> DataFrame:
    return (
        exact_matches.filter("account is not null")
        .drop("match_type")
        .withColumn("account_length", matched_account_length())
    )


def _with_normalized_name(leads: DataFrame) -> DataFrame:
    return leads.withColumn("name", normalize_name("company_name"))


def _with_name_key(leads: DataFrame) -> DataFrame:
    return _with_normalized_name(leads).withColumn(
        "name_key", bounded_join_key(F.col("name"))
    )


def _account_order(account_length: Column) -> list[Column]:
    return [
        F.desc("match_confidence"),
        account_length.desc(),
        *asc_nulls_last("account"),
    ]


def _normalize_account_names(accounts: DataFrame) -> DataFrame:
    return accounts.select(
        *ACCOUNT_COLUMNS, normalize_name("account").alias("name")
    ).filter("name != ''")


def _format_matches(matches: DataFrame) -> DataFrame:
    confidence = F.coalesce("match_confidence", F.lit(CONFIDENCE["unmatched"]))
    match_type = first_match(
        (confidence == score, name) for name, score in CONFIDENCE.items()
    )
    return matches.select(
        *LEAD_COLUMNS,
        *ACCOUNT_COLUMNS,
        match_type.alias("match_type"),
        confidence.alias("match_confidence"),
    )
