"""Strict parsing of month-first time text such as `3/7/2024 9:05`."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    regexp_extract,
    regexp_replace,
    timestamp_add,
    when,
    zeroifnull,
)

from martwright.functions.text import squeeze_whitespace

# Gregorian calendar patterns: month/day pairs that are valid in every year, and leap years for 29 February.
_MONTH_DAY_PATTERN = (
    r"(?:(?:0?[1-9]|1[0-2])/(?:0?[1-9]|1\d|2[0-8])"
    r"|(?:0?[13-9]|1[0-2])/(?:29|30)"
    r"|(?:0?[13578]|1[02])/31)"
)
_MULTIPLE_OF_FOUR_PATTERN = r"(?:0[48]|[2468][048]|[13579][26])"
_LEAP_YEAR_PATTERN = (
    rf"(?:\d\d{_MULTIPLE_OF_FOUR_PATTERN}|{_MULTIPLE_OF_FOUR_PATTERN}00)"
)
_HOUR_MINUTE_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_TIMESTAMP_PATTERN = rf"\A(?:{_MONTH_DAY_PATTERN}/(?!0000)\d{{4}}|0?2/29/{_LEAP_YEAR_PATTERN}) {_HOUR_MINUTE_PATTERN}\z"

_SECONDS_PATTERN = r"(:\d\d?):([0-5]\d)\z"
# Regex replacements that produce the strict format: strip seconds, reorder ISO dates, expand two-digit years.
_FORMAT_REWRITES = {
    _SECONDS_PATTERN: "$1",
    r"\A(\d{4})-(\d\d)-(\d\d)[ Tt]": "$2/$3/$1 ",
    r"\A(\d+/\d+)/(\d\d) ": "$1/20$2 ",
}


def is_time(text: Column) -> Column:
    """Check that the text is exactly month/day/year hour:minute with a valid date. Null input returns null.

    This is a single regex match, which is much cheaper than parsing when only validation is needed.
    """
    return text.rlike(_TIMESTAMP_PATTERN)


def is_invalid_timestamp(text: Column) -> Column:
    """Check whether the text is non-null but not a valid timestamp. Never returns null."""
    return text.isNotNull() & ~is_time(text)


def parse_time(text: Column) -> Column:
    """Parse the text as `timestamp_ntz`, returning null for anything that `is_time` rejects.

    The session time zone is ignored, so times in a daylight saving gap are preserved.
    """
    year_first = regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    return when(is_time(text), year_first.try_cast("timestamp_ntz"))


def parse_time_leniently(text: Column) -> Column:
    """Parse like `parse_time`, but also accept extra whitespace, seconds, ISO dates and two-digit years (20xx)."""
    text = squeeze_whitespace(text)
    seconds = zeroifnull(regexp_extract(text, _SECONDS_PATTERN, 2).try_cast("int"))
    for pattern, replacement in _FORMAT_REWRITES.items():
        text = regexp_replace(text, pattern, replacement)
    return timestamp_add("SECOND", seconds, parse_time(text))
