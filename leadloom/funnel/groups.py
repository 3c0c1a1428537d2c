"""Corporate groups: parent-subsidiary account hierarchies of any depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import lookup
from leadloom.operators.graph import find_roots


def find_ultimate_parents(accounts: DataFrame) -> DataFrame:
    """Find each account's ultimate parent. Unknown parents are ignored; a cycle's root is its minimum account key."""
    known_accounts = accounts.select(F.col("account").alias("parent"))
    edges = accounts.join(
        known_accounts, F.col("subsidiary_of") == F.col("parent"), "left"
    )
    roots = find_roots(edges.selectExpr("account as node", "parent"))
    return roots.selectExpr(
        "node as account", "root as ultimate_parent", "depth", "in_loop as ends_in_loop"
    )


def with_group_size(hierarchy: DataFrame) -> DataFrame:
    group_sizes = hierarchy.groupBy("ultimate_parent").agg(
        F.count("*").alias("group_size")
    )
    return lookup(hierarchy, group_sizes, ["ultimate_parent"]).select(
        *hierarchy.columns, "group_size"
    )


def aggregate_funnel_by_group(
    hierarchy: DataFrame, funnel_fact: DataFrame
) -> DataFrame:
    """Aggregate leads, leakage and wins per corporate group. A won deal shared by several leads counts once.

    Leads are pre-aggregated per deal and then per account before the join to the hierarchy.
    """
    count_cols = ("leads", "engaged_leads", "leakage_points")
    is_won = F.col("deal_stage") == "Won"
    per_deal = (
        funnel_fact.filter("account is not null")
        .groupBy("account", "opportunity_id", "deal_stage", "close_value")
        .agg(
            F.count("*").alias("leads"),
            F.count("opportunity_id").alias("engaged_leads"),
            F.count_if("is_leakage_point").alias("leakage_points"),
        )
    )
    per_account = per_deal.groupBy("account").agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.count_if(is_won).alias("won_deals"),
        F.sum(F.when(is_won, F.col("close_value"))).alias("won_value"),
    )

    def sum_or_zero(*columns: str):
        return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]

    return (
        hierarchy.join(per_account, "account", "left")
        .groupBy("ultimate_parent")
        .agg(
            F.count("*").alias("accounts"),
            F.max("depth").alias("max_depth"),
            *sum_or_zero(*count_cols),
            F.try_divide(F.sum("leakage_points"), F.sum("leads")).alias(
                "leakage_ratio"
            ),
            *sum_or_zero("won_deals", "won_value"),
        )
    )
