"""Parse amounts, ratings, years and runtimes from untrusted text. Invalid input returns null and never raises."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MIN_RATING = 0.0
MAX_RATING = 5.0

# Accepted formats for source amounts, source ratings, and any number in an exported dataset.
AMOUNT_PATTERN = r"[0-9]++(?:\.[0-9]++)?+"
RATING_PATTERN = r" *+[0-9]++(?:[.,][0-9]++)?+ *+"
NUMBER_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_MAX_BIGINT = 2**63 - 1


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches all of ``text``. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_amount(text: Column) -> Column:
    """Parse an unsigned amount and truncate it to a bigint."""
    value = F.when(is_full_match(text, AMOUNT_PATTERN), text.cast("double"))
    # The cast saturates 2**63 to the max bigint. No in-range double truncates to that value, so it means overflow.
    return F.nullif(value.try_cast("bigint"), F.lit(_MAX_BIGINT))


def parse_rating(text: Column) -> Column:
    """Parse a rating from 0 to 5, accepting a point or a comma as the decimal separator."""
    value = F.when(
        is_full_match(text, RATING_PATTERN),
        F.replace(text, F.lit(","), F.lit(".")).cast("double"),
    )
    # Clamping references the value once; a conditional would evaluate the regex twice per row.
    sentinel = F.lit(math.nextafter(MAX_RATING, math.inf))
    return F.nullif(F.least(value, sentinel), sentinel)


def rating_status(text: Column) -> Column:
    """Return ``ok`` or the rejection reason: ``missing``, ``malformed`` or ``out_of_range``."""
    return (
        F.when(parse_rating(text).isNotNull(), "ok")
        .when(is_blank(text), "missing")
        .when(is_full_match(text, RATING_PATTERN), "out_of_range")
        .otherwise("malformed")
    )


def parse_number(text: Column) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces."""
    value = F.when(is_full_match(text, f" *+{NUMBER_PATTERN} *+"), text.cast("double"))
    return F.nullif(F.nullif(value, F.lit(math.inf)), F.lit(-math.inf))


def parse_year(text: Column) -> Column:
    """Parse the first four consecutive digits of a date in any format as a year from 0 to 9999."""
    return F.regexp_substr(text, F.lit("[0-9]{4}")).cast("int")


def likely_year(text: Column) -> Column:
    """Extract a year (1800-2099) that ends a digit sequence, or else starts the date: ``28121999`` returns 1999."""
    year_regex = "(?:18|19|20)[0-9]{2}"
    matches = (
        F.regexp_substr(text, F.lit(pattern))
        for pattern in (f"{year_regex}(?![0-9])", rf"\A{year_regex}")
    )
    return F.coalesce(*matches).cast("int")


def leading_digits(text: Column) -> Column:
    """Return the leading digits of ``text`` as a string, or null if there are none."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]+"))


def parse_minutes(text: Column) -> Column:
    """Parse a runtime such as ``97``, ``97.0`` or ``97 min``. Zero means unknown and becomes null."""
    return F.nullif(leading_digits(text).try_cast("int"), F.lit(0))


def decade(year: Column) -> Column:
    return year - year % 10


def decade_label(year: Column) -> Column:
    return F.coalesce(decade(year).cast("string"), F.lit("unknown"))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is null, empty or only spaces."""
    return text.isNull() | (F.trim(text) == "")


def value_shape(text: Column) -> Column:
    """Return a value's format mask, with ``9`` for each run of digits and ``a`` for each run of letters."""
    return F.regexp_replace(F.regexp_replace(text, "[0-9]+", "9"), "[A-Za-z]+", "a")
