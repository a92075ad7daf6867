"""Parsing and formatting of order timestamps.

Timestamps are timezone-naive. Spark's pattern-based datetime functions use the session time zone
and shift values that fall in a daylight saving gap, so this module converts with casts only.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesift.schemas import TIME

# The two accepted formats: YYYY-MM-DD HH:MM:SS and DD.MM.YYYY HH:MM.
# Anchor with \z because $ would allow a trailing newline.
ISO_PATTERN = r"\A(\d{4})-(\d{2})-(\d{2}) (\d{2}:\d{2}):\d{2}\z"
DMY_PATTERN = r"\A(\d{2})\.(\d{2})\.(\d{4}) (\d{2}:\d{2})\z"
_YEAR_ZERO = "0000"


def time_literal(moment: datetime) -> Column:
    """Build a timestamp literal that is independent of the system and session time zones."""
    return F.lit(moment.isoformat(sep=" ")).cast(TIME)


def detect_time_format(text: Column) -> Column:
    """Classify the format as ``iso``, ``dmy``, ``missing`` or ``other`` by pattern only."""
    return (
        F.when(text.isNull(), "missing")
        .when(text.rlike(ISO_PATTERN), "iso")
        .when(text.rlike(DMY_PATTERN), "dmy")
        .otherwise("other")
    )


def parse_time(text: Column) -> Column:
    """Parse an ISO or DMY timestamp, returning null for other formats and invalid dates."""
    is_iso = text.rlike(ISO_PATTERN) & ~text.startswith(_YEAR_ZERO)
    is_dmy = text.rlike(DMY_PATTERN) & (text.substr(7, 4) != _YEAR_ZERO)
    dmy_as_iso = F.regexp_replace(text, DMY_PATTERN, "$3-$2-$1 $4:00")
    return F.when(is_iso, text).when(is_dmy, dmy_as_iso).try_cast(TIME)


def format_iso(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM:SS, dropping fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def format_dmy(timestamp: Column) -> Column:
    """Format a timestamp as DD.MM.YYYY HH:MM."""
    return F.regexp_replace(format_iso(timestamp), ISO_PATTERN, "$3.$2.$1 $4")


def format_iso_minute(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DD HH:MM, the precision common to both input formats."""
    return F.substring_index(timestamp.cast("string"), ":", 2)


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")
