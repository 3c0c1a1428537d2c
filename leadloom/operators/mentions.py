"""Finding known names inside free text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.functions.logic import null_to_empty_array
from leadloom.functions.text import bounded_join_key
from leadloom.operators.combine import lookup
from leadloom.operators.substrings import extract_candidate_substrings


def with_mentions(
    df: DataFrame, text_col: str, names: DataFrame, output_col: str
) -> DataFrame:
    """Add a sorted array of the distinct `names.name` values that occur in `text_col`, ignoring case.

    Each distinct text is searched once, regardless of the number of names.
    """
    texts = (
        df.select(text_col)
        .distinct()
        .select(
            bounded_join_key(F.col(text_col)).alias("_text"),
            F.lower(text_col).alias("lowered"),
        )
    )
    candidates = extract_candidate_substrings(
        texts, "lowered", names.select(F.lower("name").alias("name"))
    )
    matches = lookup(
        candidates, names.withColumn("part", F.lower("name")), ["part"], "inner"
    )
    mentions = matches.groupBy("_text").agg(F.collect_set("name").alias(output_col))
    keyed = df.withColumn("_text", bounded_join_key(F.col(text_col)))
    return lookup(keyed, mentions, ["_text"]).select(
        *df.columns, F.sort_array(null_to_empty_array(output_col)).alias(output_col)
    )
