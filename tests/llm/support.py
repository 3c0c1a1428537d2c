"""Synthetic text generation and query helpers for the corpus tests."""

import random
from contextlib import contextmanager
from unittest.mock import patch

import duckdb
import pyarrow as pa

from leadloom.llm import joins

DOCS_SCHEMA = "doc_id long, text string"
SYLLABLES = "ka lo mi ne ru sa ti vo ba de fu ga".split()


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def run_sql(statement: str, folder) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "embeddings", "benchmark"):
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(statement).to_arrow_table()


@contextmanager
def without_broadcasts():
    """Force size-aware joins to use their large-table strategy instead of broadcasting."""
    with patch.object(joins, "BROADCAST_BYTES", -1), patch.object(
        joins, "HOT_KEY_PARTS", 16
    ):
        yield
