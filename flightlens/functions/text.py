"""Text clean-up of lookup files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional white space, '(' and four digits, then everything through the last ')'.
YEAR_SUFFIX_PATTERN = r"\s*\(\d{4}.*\)"


def strip_year_suffix(name: Column) -> Column:
    """Remove a year range such as `` (1990 - 1999)`` and everything up to the last ``)``.

    Text after the last ``)`` stays; a ``(`` with four digits but no later ``)`` is kept.
    """
    return F.regexp_replace(name, F.lit("(?s)" + YEAR_SUFFIX_PATTERN), F.lit(""))
