"""Finding substrings that may match a table of names, using only equi-joins."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.operators.combine import lookup
from leadloom.operators.key_filter import bloom_flag

# Affects only performance: any prefix length finds the same names.
PREFIX_BYTES = 8


def extract_candidate_substrings(
    df: DataFrame, text: str, names: DataFrame, same_initial: bool = False
) -> DataFrame:
    """Explode the `text` column into each substring (`part`) with the same prefix and length as some `names.name`.

    `is_prefix` and `is_whole` mark substrings that start or span the text. With `same_initial`, a substring must also
    have the same first byte as its text. Join `part` to the names to get the exact matches.

    A candidate carries no more text than the longest name, so the cost is linear in the text length.
    Only candidates that pass a Bloom filter of the name prefixes are shuffled. Besides that filter, the only broadcast
    has one row per first byte, so at most 256 rows.
    """
    passthrough_cols = df.drop(text).columns
    binary_names = names.select(F.col("name").cast("binary"))
    prefix = F.substring("name", 1, PREFIX_BYTES).alias("stem")
    lengths_by_prefix = binary_names.groupBy(prefix).agg(
        F.collect_set(F.length("name")).alias("lengths")
    )
    first_byte_index = binary_names.groupBy(
        F.substring("name", 1, 1).alias("initial")
    ).agg(
        F.collect_set(F.least(F.length("name"), F.lit(PREFIX_BYTES))).alias(
            "stem_lengths"
        ),
        F.max(F.length("name")).alias("longest"),
    )
    start_positions = (
        df.select(*passthrough_cols, F.col(text).cast("binary").alias("bytes"))
        .selectExpr("*", "explode(sequence(1, greatest(length(bytes), 1))) as start")
        .withColumn("initial", F.expr("substring(bytes, start, 1)"))
    )
    candidates = (
        (
            start_positions.filter("initial = substring(bytes, 1, 1)")
            if same_initial
            else start_positions
        )
        .join(F.broadcast(first_byte_index), "initial")
        .selectExpr(
            *passthrough_cols,
            "start",
            "length(bytes) as size",
            "substring(bytes, start, longest) as tail",
            "stem_lengths"
        )
        .selectExpr("*", "explode(stem_lengths) as length")
        .filter("length between 1 and length(tail)")
        .selectExpr(
            *passthrough_cols,
            "start",
            "size",
            "tail",
            "substring(tail, 1, length) as stem"
        )
    )
    prefiltered = (
        bloom_flag(candidates, binary_names.select(prefix), ["stem"], "_likely")
        .filter("_likely")
        .drop("_likely")
    )
    return (
        lookup(prefiltered, lengths_by_prefix, ["stem"], "inner")
        .selectExpr("*", "explode(lengths) as length")
        .filter("length <= length(tail)")
        .selectExpr(
            *passthrough_cols,
            "string(left(tail, length)) as part",
            "start = 1 as is_prefix",
            "length = size as is_whole"
        )
    )
