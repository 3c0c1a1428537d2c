"""Sample a corpus to a target mix of sources, languages and topics using iterative proportional fitting."""

import warnings
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadloom.functions.text import null_to_empty
from leadloom.llm.joins import skew_aware_join
from leadloom.llm.learning import uniform
from leadloom.operators.combine import union_all
from leadloom.session import materialize, temporary_defaults

Target = Mapping[str | None, float] | float
TotalsFn = Callable[[DataFrame, str, dict[str, Column]], DataFrame]

SWEEPS_PER_CONVERGENCE_CHECK = 4
FEW_CELLS = 200_000
# Disable whole-stage codegen: a sweep has many small stages that would take longer to compile than to run.
SWEEP_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}


class MixtureWarning(UserWarning):
    """Issued when the mixture misses a target. The message reports the residual error for each column."""


def token_count(text: Column | str) -> Column:
    """Count whitespace-delimited tokens, returning 0 for null."""
    return F.regexp_count(null_to_empty(text), F.lit(r"\S+")).cast("long")


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    seed: int = 0,
    counted: str | None = None,
) -> DataFrame:
    """Add `n_tokens`, `probability` and `sampled` to documents with `doc_id`, `text` and the target columns.

    In expectation, the sampled documents hold `token_share` of all tokens, distributed over each column according to
    its target; see `rake`. Tokens are whitespace-delimited. Null is treated as a regular category. Null and empty
    texts have no tokens and probability 0, and long texts are counted and sampled in full. The random draw depends
    only on `doc_id` and `seed`, so duplicate rows are each counted and are sampled together. Other columns pass
    through, except that the three output columns replace any of the same name. Empty input gives an empty result.

    `counted` names a column of precomputed token counts, such as those from a tokenizer. When it is set, `text` is
    not required, and null and negative counts are treated as 0.
    """
    cell_key = F.struct(*(F.col(name).alias(f"by {name}") for name in targets))
    n_tokens = (
        F.greatest(F.col(counted).cast("long"), F.lit(0))
        if counted
        else token_count("text")
    )
    has_tokens = F.col("n_tokens") > 0 if counted else F.col("doc.text").rlike(r"\S")
    doc = F.struct("*").dropFields("n_tokens", "probability", "sampled")
    keyed_docs = docs.select(
        doc.alias("doc"), "doc_id", cell_key.alias("cell"), n_tokens.alias("n_tokens")
    )
    cells = (
        keyed_docs.groupBy("cell")
        .agg(F.sum("n_tokens").alias("tokens"))
        .select("cell", "cell.*", "tokens")
    )
    sampling_rates = rake(
        cells, {f"by {name}": target for name, target in targets.items()}, token_share
    )
    probability = F.when(has_tokens, F.coalesce("probability", F.lit(0.0))).otherwise(
        0.0
    )
    return skew_aware_join(
        keyed_docs,
        sampling_rates.select("cell", "probability"),
        "cell",
        spread="doc_id",
    ).select(
        "doc.*",
        "n_tokens",
        probability.alias("probability"),
        (uniform("doc_id", F.lit(seed)) < probability).alias("sampled"),
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    token_share: float,
    tolerance: float = 1e-4,
    max_sweeps: int = 64,
) -> DataFrame:
    """Add the sampling `probability` to a table of `tokens` per combination of categories.

    A target is either a mapping from category to relative weight, where missing categories have weight 0, or an
    exponent applied to each category's token count: 1 preserves their shares and 0 makes them equal. A category with
    too few tokens for its target is fully sampled, and the shortfall is redistributed to the others by weight.

    Each sweep scales the probabilities to each column's target marginals in turn, capping them at 1. Fitting converges
    when every probability changes by less than `tolerance` over `SWEEPS_PER_CONVERGENCE_CHECK` sweeps. If the targets
    conflict or `max_sweeps` is too low, the last column and the token budget take priority, and a `MixtureWarning`
    reports each column's error as a fraction of the budget. Cells without tokens are dropped. Up to `FEW_CELLS` cells
    are aggregated in a single partition and larger tables use joins; the sweeps and the result are the same.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "Mixing needs at least one target and a token share above 0 and at most 1"
        )
    cells = materialize(cells.filter("tokens > 0"))
    cell_count, total_tokens = cells.agg(F.count("*"), F.sum("tokens")).first()
    if not cell_count:
        return cells.withColumn("probability", F.lit(0.0))
    budget = token_share * total_tokens
    with_totals = (
        _totals_in_single_partition if cell_count <= FEW_CELLS else _totals_by_join
    )
    fitted = _with_token_targets(cells, targets, budget, with_totals)
    fitted = fitted.withColumn(
        "probability", F.when(F.col("_usable") > 0, token_share).otherwise(0.0)
    )
    fitted = _fit_probabilities(
        fitted, list(targets), with_totals, tolerance, max_sweeps
    )
    if max(_marginal_errors(fitted, list(targets), budget).values()) > 10 * tolerance:
        fitted = _fit_probabilities(
            fitted, list(targets)[-1:], with_totals, tolerance, max_sweeps
        )
        errors = (
            f"{name}: {error:.2%}"
            for name, error in _marginal_errors(fitted, list(targets), budget).items()
        )
        warnings.warn(
            f"Share of the token budget that is misplaced, {', '.join(errors)}",
            MixtureWarning,
            stacklevel=2,
        )
    return fitted.select(*cells.columns, "probability")


def _totals_in_single_partition(
    cells: DataFrame, category: str, values: dict[str, Column]
) -> DataFrame:
    """Add per-category sums of `values`. A single partition avoids a shuffle, so many sweeps fit in one job."""
    category_window = Window.partitionBy(category)
    return cells.coalesce(1).withColumns(
        {name: F.sum(value).over(category_window) for name, value in values.items()}
    )


def _totals_by_join(
    cells: DataFrame, category: str, values: dict[str, Column]
) -> DataFrame:
    """Add per-category sums of `values` at any scale. The join is skew-aware, as one language or topic may dominate."""
    key_columns = [name for name, dtype in cells.dtypes if dtype != "double"]
    keyed_cells = materialize(
        cells.withColumns(
            {"_category": F.struct(category), "_cell": F.xxhash64(*key_columns)}
        )
    )
    totals = keyed_cells.groupBy("_category").agg(
        *(F.sum(value).alias(name) for name, value in values.items())
    )
    return skew_aware_join(keyed_cells, totals, "_category", spread="_cell").drop(
        "_category", "_cell"
    )


def _with_token_targets(
    cells: DataFrame,
    targets: Mapping[str, Target],
    budget: float,
    with_totals: TotalsFn,
) -> DataFrame:
    """Add each cell's `_usable` tokens and, for every target column, the token target of its category.

    A cell is usable unless one of its categories has weight 0. A token target is the category's weight times a scale
    factor, capped at its available tokens. The scale factor is increased until the targets sum to the budget.
    """
    for name, target in targets.items():
        weight = _weight(F.col(name), F.col("_total"), target)
        cells = with_totals(cells, name, {"_total": F.col("tokens")}).withColumn(
            f"_weight {name}", weight
        )
    is_usable = reduce(
        Column.__and__, (F.col(f"_weight {name}") > 0 for name in targets)
    )
    cells = cells.withColumn("_usable", F.when(is_usable, F.col("tokens")).otherwise(0))
    for name in targets:
        cells = with_totals(cells, name, {f"_supply {name}": F.col("_usable")})
    cells, token_targets = materialize(cells), {}
    for name in targets:
        weight = F.col(f"_weight {name}")
        available_tokens = F.col(f"_supply {name}")
        scale = 0.0
        while True:
            is_capped = weight * scale >= available_tokens
            uncapped_weight_expr = F.sum(
                F.when(~is_capped, weight * F.col("_usable") / available_tokens)
            )
            capped_tokens, uncapped_weight = cells.agg(
                F.sum(F.when(is_capped, F.col("_usable")).otherwise(0)),
                uncapped_weight_expr,
            ).first()
            if not uncapped_weight or (
                budget - capped_tokens
            ) / uncapped_weight <= scale * (1 + 1e-12):
                break
            scale = (budget - capped_tokens) / uncapped_weight
        token_targets[f"_goal {name}"] = F.least(weight * scale, available_tokens)
    return cells.withColumns(token_targets)


def _weight(category: Column, tokens: Column, target: Target) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(tokens, target)
    weight_cases = (
        F.when(category.eqNullSafe(name), float(weight))
        for name, weight in target.items()
    )
    return F.coalesce(*weight_cases, F.lit(0.0))


def _fit_probabilities(
    cells: DataFrame,
    columns: list[str],
    with_totals: TotalsFn,
    tolerance: float,
    max_sweeps: int,
) -> DataFrame:
    """Run iterative proportional fitting. A category below target scales up only its uncapped cells to cover the shortfall."""
    probability = F.col("probability")
    expected = F.col("_drawn")
    capped = F.col("_full")
    totals = {
        "_drawn": F.expr("tokens * probability"),
        "_full": F.expr("if(probability = 1, tokens, 0D)"),
    }
    for completed_sweeps in range(0, max_sweeps, SWEEPS_PER_CONVERGENCE_CHECK):
        cells = cells.withColumn("_before", probability)
        for name in columns * min(
            SWEEPS_PER_CONVERGENCE_CHECK, max_sweeps - completed_sweeps
        ):
            target = F.col(f"_goal {name}")
            scale = (
                F.when(target < expected, target / expected)
                .when(expected > capped, (target - capped) / (expected - capped))
                .otherwise(1.0)
            )
            cells = with_totals(cells, name, totals).withColumn(
                "probability", F.least(probability * scale, F.lit(1.0))
            )
        with temporary_defaults(cells.sparkSession, SWEEP_SETTINGS):
            cells = materialize(cells)
        if cells.filter(F.abs(probability - F.col("_before")) >= tolerance).isEmpty():
            break
    return cells


def _marginal_errors(
    cells: DataFrame, columns: list[str], budget: float
) -> dict[str, float]:
    """Return, per column, the fraction of the token budget that is not allocated according to its category targets."""
    on_target_tokens = union_all(
        cells.groupBy(name)
        .agg(
            F.least(F.expr("sum(tokens * probability)"), F.max(f"_goal {name}")).alias(
                "tokens"
            )
        )
        .select(F.lit(name).alias("column"), F.sum("tokens").alias("tokens"))
        for name in columns
    )
    return {
        name: max(0.0, 1 - tokens / budget)
        for name, tokens in on_target_tokens.collect()
    }
