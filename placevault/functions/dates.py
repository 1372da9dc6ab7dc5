"""Strict parsers for dates and times of day that sources send as strings and numbers."""

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, floor, unix_date, when

from placevault.functions import ColumnOrName

MINUTES_PER_DAY = 24 * 60
_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_epoch_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date into days since the Unix epoch, or null if invalid."""
    return when(text.rlike(_ISO_DATE_PATTERN), unix_date(text.try_cast("date")))


def format_epoch_day(epoch_day: ColumnOrName) -> Column:
    """Format an epoch day as yyyy-MM-dd, the inverse of :func:`parse_epoch_day`."""
    return date_from_unix_date(epoch_day).cast("string")


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM time from 0 to 2400 into minutes since midnight, or null if invalid."""
    minutes = hhmm % 100
    is_valid = hhmm.between(0, 2400) & (minutes < 60)
    return when(is_valid, (floor(hhmm / 100) * 60 + minutes).cast("int"))
