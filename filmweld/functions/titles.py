"""Title normalization for join keys and exports."""

from __future__ import annotations

import unicodedata

import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from filmweld.functions.text import ASCII_ALPHANUMERIC

# Accented Latin letters from U+00E0 to U+017E and their base letters.
_ACCENTED = "".join(
    letter
    for letter in map(chr, range(0xE0, 0x17F))
    if not unicodedata.is_normalized("NFD", letter)
)
_UNACCENTED = "".join(unicodedata.normalize("NFD", letter)[0] for letter in _ACCENTED)
_ARTICLE = "(?:the|an?)"
_PADDING_PATTERN = r"[\s\p{P}]*+"


def null_if_empty(text: Column) -> Column:
    return F.nullif(text, F.lit(""))


def normalize_ascii_title(title: Column) -> Column:
    """Lowercase ``title``, keep only ASCII letters, digits and spaces, and trim it. The result may be empty."""
    return F.trim(F.regexp_replace(F.lower(title), f"[^{ASCII_ALPHANUMERIC} ]+", ""))


def title_key(title: Column) -> Column:
    """Build the title join key. Empty keys become null so unrelated non-Latin titles never match."""
    return null_if_empty(normalize_ascii_title(title))


def normalize_unicode_title(title: Column) -> Column:
    """Lowercase ``title`` and keep only Unicode letters and digits. Return null if none remain."""
    lowercased = F.replace(F.lower(title), F.lit("ς"), F.lit("σ"))
    return null_if_empty(F.regexp_replace(lowercased, r"[^\p{L}\p{Nd}]", ""))


def folded_key(title: Column) -> Column:
    """Build an accent-folded key that preserves non-Latin scripts: ``Amélie`` becomes ``amelie``.

    Spark has no built-in Unicode normalization, so this uses an Arrow UDF. Only non-ASCII titles are passed to it.
    """
    nfkd_udf = F.arrow_udf(
        lambda titles: pc.utf8_normalize(titles, form="NFKD"), "string"
    )
    return normalize_unicode_title(F.coalesce(nfkd_udf(_null_if_ascii(title)), title))


def search_key(title: Column) -> Column:
    """Build a candidate search key: ``The Café & Bar`` and ``Cafe and Bar, The`` both become ``cafeandbar``."""
    normalized = F.coalesce(
        F.translate(F.lower(_null_if_ascii(title)), _ACCENTED, _UNACCENTED),
        F.lower(title),
    )
    for pattern in (
        rf"\A{_PADDING_PATTERN}{_ARTICLE}\h++(?=\S)",
        rf",\h*+{_ARTICLE}{_PADDING_PATTERN}\z",
    ):
        normalized = F.regexp_replace(normalized, pattern, "")
    return normalize_unicode_title(F.replace(normalized, F.lit("&"), F.lit("and")))


def _null_if_ascii(text: Column) -> Column:
    return F.when(F.octet_length(text) > F.length(text), text)


def export_title(title: Column) -> Column:
    """Remove pairs of backslashes and replace double quotes with apostrophes."""
    return F.translate(F.replace(title, F.lit("\\" * 2)), '"', "'")
