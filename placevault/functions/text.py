"""String predicates and normalisation. Only spaces (U+0020) are trimmed; tabs are preserved."""

from pyspark.sql import Column
from pyspark.sql.functions import isnotnull, lit, lower, rlike, trim, when

from placevault.functions import ColumnOrName


def non_blank(text: ColumnOrName) -> Column:
    """Check whether the string contains a non-space character. Never returns null."""
    return isnotnull(text) & (trim(text) != "")


def is_blank(text: ColumnOrName) -> Column:
    """Check whether the string is null, empty or only spaces. Never returns null."""
    return ~non_blank(text)


def null_if_blank(text: Column) -> Column:
    """Replace blank strings with null, leaving other values unchanged."""
    return when(non_blank(text), text)


def is_digits(text: ColumnOrName) -> Column:
    """Check whether the trimmed string is one or more ASCII digits. Never returns null."""
    return isnotnull(text) & rlike(trim(text), lit(r"\A[0-9]+\z"))


def parse_digits(text: ColumnOrName) -> Column:
    """Parse ASCII digits as a bigint, returning null for any other input or on overflow."""
    return when(is_digits(text), trim(text).try_cast("bigint"))


def match_form(text: ColumnOrName) -> Column:
    """Normalise a string for matching by trimming and lowercasing it. Returns null if blank."""
    return when(non_blank(text), lower(trim(text)))
