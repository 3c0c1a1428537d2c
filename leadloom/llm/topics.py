"""Topic clustering for unlabeled corpora by spherical k-means on hashed term vectors. Uses only DataFrame functions."""

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadloom.llm.joins import skew_aware_join
from leadloom.session import materialize

# Each bit of a term's 64-bit hash determines its sign along one axis.
NUM_DIMENSIONS = 64
TERM_PATTERN = r"\p{L}{4,}+"
SEED_CANDIDATES_PER_TOPIC = 32


def with_topics(
    docs: DataFrame, topics: int = 8, within: str | None = None, iterations: int = 4
) -> DataFrame:
    """Add a zero-based `topic` column to documents with `doc_id` and `text`.

    Each document is embedded as a sum of random sign vectors, one per distinct word of four or more letters in its full
    text. Vectors are mean-centered globally, or per value of the `within` column if given, so that topics do not simply
    reflect languages. Each iteration processes all documents.

    Texts with no such word, including null and empty texts, get a null topic. Ties go to the lower topic id. Duplicate
    rows are counted once and get the same topic. Other columns pass through, but an existing `topic` is replaced. Empty
    input returns an empty result.
    """
    group_key = F.xxhash64(within or F.lit(0))
    keyed_docs = docs.drop("topic").select(
        F.struct("*").alias("doc"),
        F.xxhash64(group_key, "doc_id", "text").alias("key"),
        group_key.alias("group"),
    )
    vectors = _centre_vectors(_embed_documents(keyed_docs))
    centroids = _init_centroids(vectors, topics)
    for _ in range(iterations):
        cluster_sums = _sum_vectors_by_group(
            vectors.select(_nearest_centroid(centroids).alias("group"), "vector")
        ).collect()
        centroids = [
            _l2_normalize(row.sums) for row in sorted(cluster_sums)
        ] or centroids
    return skew_aware_join(
        keyed_docs,
        vectors.select("key", _nearest_centroid(centroids).alias("topic")),
        "key",
    ).select("doc.*", "topic")


def _embed_documents(keyed_docs: DataFrame) -> DataFrame:
    """Embed documents as vectors with L2 norm 2**20. Integer components make sums independent of aggregation order."""
    terms = F.array_distinct(
        F.regexp_extract_all(F.lower("doc.text"), F.lit(TERM_PATTERN), 0)
    )
    term_hashes = keyed_docs.select(
        "key", "group", F.explode(terms).alias("term")
    ).withColumn("term", F.xxhash64("term"))
    # Pack two 32-bit counters into each sum to halve the additions per term.
    packed_sums = (
        f"sum(shiftrightunsigned(term, {bit}) & {1 << 32 | 1})"
        for bit in range(NUM_DIMENSIONS // 2)
    )
    counts = term_hashes.groupBy("key", "group").agg(
        F.expr("count(*) as terms"), F.expr(f"array({', '.join(packed_sums)}) pairs")
    )
    bit_counts_expr = f"concat(transform(pairs, x -> x & {2**32 - 1}), transform(pairs, x -> shiftright(x, 32)))"
    # If the sum of squares were a separate column, Spark would inline it and recompute it for every component.
    normalize_expr = f"""aggregate(signed, 1e-9D, (squares, x) -> squares + x * x,
                           squares -> transform(signed, x -> int({2**20} * x / sqrt(squares)))) as vector"""
    signed_sums = counts.selectExpr(
        "key", "group", f"transform({bit_counts_expr}, x -> 2D * x - terms) as signed"
    )
    return materialize(signed_sums.selectExpr("key", "group", normalize_expr))


def _sum_vectors_by_group(vectors: DataFrame) -> DataFrame:
    """Return the `size` and element-wise vector `sums` of each `group`."""
    components = vectors.select("group", F.posexplode("vector").alias("axis", "x"))
    totals = components.groupBy("group", "axis").agg(
        F.count("*").alias("size"), F.sum("x").alias("x")
    )
    ordered_sums = F.sort_array(F.collect_list(F.struct("axis", "x"))).x
    return totals.groupBy("group").agg(
        F.max("size").alias("size"), ordered_sums.alias("sums")
    )


def _centre_vectors(vectors: DataFrame) -> DataFrame:
    """Subtract the group mean from each `vector`. Store one column per axis, the fastest layout for comparisons."""
    centered_exprs = (
        f"double(vector[{axis}] - sums[{axis}] div size) as x{axis}"
        for axis in range(NUM_DIMENSIONS)
    )
    centered = materialize(
        skew_aware_join(
            vectors, _sum_vectors_by_group(vectors), "group", spread="key"
        ).selectExpr("key", *centered_exprs)
    )
    return centered.withColumn(
        "vector",
        F.expr(f"array({', '.join(centered.columns[1:])})").cast("array<long>"),
    )


def _init_centroids(vectors: DataFrame, topics: int) -> list[list[float]]:
    """Choose initial centroids by farthest-first traversal of a small hash-based sample of documents."""
    sample = vectors.orderBy("key").limit(SEED_CANDIDATES_PER_TOPIC * topics).collect()
    candidates = [_l2_normalize(row.vector) for row in sample] or [
        [0.0] * NUM_DIMENSIONS
    ]
    seeds = candidates[:1]
    while len(seeds) < topics:
        seeds.append(
            max(
                candidates,
                key=lambda candidate: min(math.dist(candidate, seed) for seed in seeds),
            )
        )
    return seeds


def _l2_normalize(vector: list[int]) -> list[float]:
    norm = math.hypot(*vector) or 1.0
    return [component / norm for component in vector]


def _nearest_centroid(centroids: list[list[float]]) -> Column:
    """Return the nearest centroid's index. Spark evaluates the unrolled dot product several times faster than a loop."""
    dot_product = " + ".join(
        f"x{axis} * centre[{axis}]" for axis in range(NUM_DIMENSIONS)
    )
    centroids_expr = f"from_json('{json.dumps(centroids)}', 'array<array<double>>')"
    return F.expr(
        f"array_min(transform({centroids_expr}, (centre, number) -> struct(-({dot_product}), number as n))).n"
    )
