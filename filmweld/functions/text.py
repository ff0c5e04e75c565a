"""Tokenization, set similarity and word boundary helpers for free text."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java matches an enumerated character class with one table lookup, several times faster than ranges.
ASCII_ALPHANUMERIC = string.ascii_lowercase + string.digits

_WORD_CHARACTERS = r"\p{L}\p{N}_"


def word_set(text: Column) -> Column:
    """Return the distinct ASCII alphanumeric tokens in the lowercased text."""
    return F.array_distinct(
        F.regexp_extract_all(F.lower(text), F.lit(f"[{ASCII_ALPHANUMERIC}]+"), 0)
    )


def trigram_set(text: Column) -> Column:
    """Return the distinct character trigrams in ``text``."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(...))"), 1))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the intersection size divided by the union size, or null if both sets are empty."""
    intersection_size = F.array_size(F.array_intersect(left, right))
    return F.try_divide(
        intersection_size, F.array_size(left) + F.array_size(right) - intersection_size
    )


def parity_bitmap(tokens: Column) -> Column:
    """Build a 64-bit bitmap in which each token's hash flips one bit (Sandes et al., "Bitmap Filter", 2017)."""

    def flip_bit(bitmap: Column, token: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function(
                "shiftleft", F.lit(1).cast("bigint"), F.hash(token).bitwiseAND(63)
            )
        )

    return F.aggregate(tokens, F.lit(0).cast("bigint"), flip_bit)


def token_difference_lower_bound(left_bitmap: Column, right_bitmap: Column) -> Column:
    """Return a lower bound on the symmetric difference size of two token sets, given their ``parity_bitmap``."""
    return F.bit_count(left_bitmap.bitwiseXOR(right_bitmap))


def split_on_word_boundaries(text: Column) -> Column:
    """Split ``text`` at every word boundary: ``Post-War`` becomes ``Post``, ``-`` and ``War``."""
    return F.regexp_extract_all(
        text, F.lit(f"[{_WORD_CHARACTERS}]+|[^{_WORD_CHARACTERS}]+"), 0
    )


def mark_boundaries(text: Column) -> Column:
    """Insert ``|`` at every word boundary, after escaping any existing ``|``.

    A term is a whole-word match if and only if ``mark_boundaries(text)`` contains
    ``mark_term(term)``. This allows searching for terms from a table without compiling a
    regex for every row.
    """
    escaped = F.replace(
        F.replace(text, F.lit("~"), F.lit("~~")), F.lit("|"), F.lit("~!")
    )
    return F.regexp_replace(escaped, f"[{_WORD_CHARACTERS}]+", "|$0|")


def mark_term(term: Column) -> Column:
    """Mark the word boundaries inside a search term and require a boundary at both ends."""
    return F.concat(F.lit("|"), F.btrim(mark_boundaries(term), F.lit("|")), F.lit("|"))
