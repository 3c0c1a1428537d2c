"""Tokenize Arrow batches of texts into dictionary-encoded words."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadloom.llm.arrays import sizes_to_offsets, slice_by_budget

BLOCK_BYTES = 4 << 20


def build_translation_table(separators: Iterable[int] = ()) -> bytes:
    """Build a byte translation table that lowercases A-Z and maps the given ASCII separators to spaces."""
    table = bytearray(range(256)).lower()
    for code in separators:
        table[code] = ord(" ")
    return bytes(table)


IDENTITY_TABLE = bytes(range(256))
LOWERCASE_TABLE = build_translation_table()
ALPHANUMERIC_TABLE = build_translation_table(
    code for code in range(128) if not chr(code).isalnum()
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the words of text `i` are `vocabulary[codes[offsets[i]:offsets[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())


def split_words(texts: pa.Array, table: bytes = LOWERCASE_TABLE) -> TokenizedTexts:
    """Normalize the texts with the byte translation `table` and split on ASCII whitespace. Nulls yield no words."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    normalized = (
        data[offsets[0] : offsets[-1]].to_pybytes().translate(table) if data else b""
    )
    tokens = pc.ascii_split_whitespace(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(normalized)
        )
    )
    non_empty = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        sizes_to_offsets(non_empty)[tokens.offsets.to_numpy()],
    )


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of about `block_bytes` each to limit task memory usage. Individual texts are never split."""
    return slice_by_budget(
        pc.fill_null(pc.binary_length(texts), 0).to_numpy(), block_bytes
    )


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, including per-row overhead, for choosing a job's shard count."""
    return (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 16)).first()[0]
        or 0
    )
