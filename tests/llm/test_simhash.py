import random
import re
from contextlib import nullcontext

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from leadloom.llm import queries, simhash
from leadloom.llm.components import connected_components
from tests.llm.support import DOCS_SCHEMA, random_text, without_broadcasts
from tests.support import table, collect_sorted


def reference_fingerprint(text: str | None, width: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        frontier = [root]
        while frontier:
            if (doc_id := frontier.pop()) not in components:
                components[doc_id] = root
                frontier += [
                    other
                    for other in fingerprints
                    if (fingerprints[doc_id] ^ fingerprints[other]).bit_count()
                    <= max_distance
                ]
    return components


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_simhash_groups_query_matches_brute_force(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    fingerprints = {
        row.doc_id: reference_fingerprint(row.text)
        for row in queries.read(spark, folder, "documents").collect()
    }
    components = reference_components(fingerprints, 3)
    assert len(set(components.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted(queries.simhash_groups(spark, folder)) == expected


@pytest.mark.parametrize("width", [1, 3, 5])
def test_edge_case_fingerprints_match_reference(spark, width):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "a  B\x0bc",
        "É é\xa0x\x1cy z",
        "w x y z",
        "ab " * 70_000,
    ]
    texts.append(random_text(random.Random(0), 40_000))
    docs_df = table(spark, DOCS_SCHEMA, enumerate(texts))
    actual = collect_sorted(
        docs_df.select("doc_id", simhash.fingerprint("text", width))
    )
    assert actual == [
        (doc_id, to_signed_int64(reference_fingerprint(text, width)))
        for doc_id, text in enumerate(texts)
    ]


def test_single_shingle_fingerprint_equals_spark_xxhash64(spark):
    row = (
        spark.range(1)
        .select(
            simhash.fingerprint(F.lit("Über  Alles")), F.xxhash64(F.lit("Über alles"))
        )
        .first()
    )
    assert row[0] == row[1]


@pytest.mark.parametrize("divided_groups", [1, 3, 9])
def test_near_duplicates_share_grid_cell_and_embedding_lower_bounds_hamming_distance(
    divided_groups,
):
    rng = np.random.default_rng(0)
    grids = simhash.grid_axes(3, divided_groups)
    fingerprints = rng.integers(0, 2**64, 2000, np.uint64)
    flip_masks = np.bitwise_or.reduce(
        np.uint64(1) << rng.integers(0, 64, (3, 2000), np.uint64)
    )
    abs_diffs = np.abs(
        simhash.embed_fingerprints(fingerprints)
        - simhash.embed_fingerprints(fingerprints ^ flip_masks)
    )
    assert (abs_diffs.sum(axis=1) <= np.bitwise_count(flip_masks)).all()
    assert (abs_diffs @ grids.T == 0).any(axis=1).all()


@pytest.mark.parametrize(
    "distance, joins", [(3, without_broadcasts), (0, nullcontext), (5, nullcontext)]
)
def test_clustering_matches_brute_force_on_chains_and_skewed_cells(
    spark, distance, joins
):
    rng, fingerprints = random.Random(distance), [0, 2**64 - 1, 2**63, 2**63 - 1]
    for _ in range(120):
        fingerprints.append(
            fingerprints[-1]
            ^ sum(
                1 << bit for bit in rng.sample(range(64), rng.randint(1, distance + 1))
            )
        )
    fingerprints += [0xABCDEF0123456789 ^ rng.getrandbits(16) for _ in range(200)]
    rng.shuffle(fingerprints)
    df = table(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(bits)) for doc_id, bits in enumerate(fingerprints)],
    )
    with joins():
        clusters_df = simhash.cluster_fingerprints(df, distance, slice_points=4)
    assert dict(
        collect_sorted(clusters_df, "doc_id", "component_id")
    ) == reference_components(dict(enumerate(fingerprints)), distance)


def test_connected_components_resolves_long_path_to_single_root(spark):
    edges_df = table(
        spark, "node long, parent long", [(node + 1, node) for node in range(40)]
    )
    assert collect_sorted(connected_components(edges_df)) == [
        (node, 0) for node in range(1, 41)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text = random_text(random.Random(1), 2000)
    schema = f"{DOCS_SCHEMA}, fingerprint string, count string"
    rows = [
        (1, text),
        (1, text),
        (2, text.upper()),
        (3, text + " more"),
        (4, None),
        (5, ""),
        (6, "other"),
        (None, "x"),
    ]
    deduped_df = simhash.drop_near_duplicates(
        table(spark, schema, [(*row, "mine", "too") for row in rows])
    )
    assert collect_sorted(deduped_df, "doc_id", "fingerprint", "count") == [
        (doc_id, "mine", "too") for doc_id in (1, 4, 6)
    ]
    assert simhash.near_duplicate_groups(table(spark, DOCS_SCHEMA, [])).count() == 0
