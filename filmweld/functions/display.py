"""Number formatting for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_VALUE_LABEL = "N/A"


def two_decimals(figure: Column) -> Column:
    return F.when(figure.isNull(), MISSING_VALUE_LABEL).otherwise(
        F.format_string("%.2f", figure)
    )


def whole_with_commas(figure: Column) -> Column:
    """Truncate a double and add thousands separators: 1234567.9 becomes ``1,234,567``.

    Values beyond the 38-digit decimal limit show the double's significant digits padded with zeros.
    """
    # Casting a double to decimal keeps only 17 digits, so split it into high and low parts that convert exactly.
    base = 2**62
    high, low = (
        part.try_cast("bigint").cast("decimal(19,0)")
        for part in (figure / base, figure % base)
    )
    truncated = F.try_add(high * base, low)
    return F.coalesce(
        F.format_number(truncated, 0),
        F.format_number(figure, 0),
        F.lit(MISSING_VALUE_LABEL),
    )
