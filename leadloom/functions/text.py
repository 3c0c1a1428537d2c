"""String cleaning, matching and pseudonymization expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, WHITE_SPACE_CODES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` removes only ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def or_default(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with `default`."""
    return F.coalesce(empty_to_null(text), F.lit(default))


def normalize_name(name: Column | str) -> Column:
    """Normalize a company name to lowercase ASCII letters, digits and internal spaces."""
    return F.lower(F.trim(F.regexp_replace(null_to_empty(name), "[^a-zA-Z0-9 ]", "")))


def bounded_join_key(text: Column) -> Column:
    """Return a bounded-length join key: the string itself if under 64 bytes, otherwise its SHA-256 hex digest.

    Null maps to an empty string, so joins on the key add no null filter that would prevent shuffle reuse.
    """
    return null_to_empty(
        F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))
    )


def pseudonymize(text: Column | str) -> Column:
    """Return the SHA-256 hash of the stripped, lowercased string, or null for null or empty input."""
    return F.sha2(F.lower(strip(empty_to_null(text))), 256)


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(
        or_, (text.contains(substring) for substring in substrings), F.lit(False)
    )


def count_occurrences(text: Column, substring: str) -> Column:
    """Count non-overlapping literal occurrences of `substring`."""
    removed_bytes = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit(substring))
    )
    return (removed_bytes / len(substring.encode())).cast("int")
