"""Parsers that convert raw JSON values to typed columns. None of them raises on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"\d{4}-\d{2}-\d{2}"
_MINUTES = r"[T ]\d{2}:\d{2}"
_SECONDS = r":\d{2}(?:\.\d+)?"
_OFFSET = r"Z|[+-]\d{2}(?::?\d{2})?"
_FULL_ISO_PATTERN = rf"^{_DATE}{_MINUTES}{_SECONDS}(?:{_OFFSET})\z"
_PARTIAL_ISO_PATTERN = rf"^({_DATE}(?:\z|{_MINUTES}(?:{_SECONDS})?))({_OFFSET})?\z"
_ZERO_TIME = "0000-00-00T00:00:00"

_MONTHS = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
_WEEKDAY = "(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun)"
_TWITTER_TIME_PATTERN = rf"^{_WEEKDAY} (?:{'|'.join(_MONTHS)}) (\d\d) (\d\d:\d\d:\d\d) ([+-]\d{{4}}) (\d{{4}})\z"


def parse_instant(raw: Column) -> Column:
    """Parse an ISO 8601 date or datetime as a timestamp, assuming UTC if it has no offset; null if invalid."""
    datetime_part = F.regexp_extract(raw, _PARTIAL_ISO_PATTERN, 1)
    offset = F.regexp_extract(raw, _PARTIAL_ISO_PATTERN, 2)
    padded = F.concat(
        datetime_part,
        F.substr(F.lit(_ZERO_TIME), F.length(datetime_part) + 1),
        F.when(offset == "", "Z").otherwise(offset),
    )
    return (
        F.when(raw.rlike(_FULL_ISO_PATTERN), raw)
        .when(raw.rlike(_PARTIAL_ISO_PATTERN), padded)
        .try_cast("timestamp")
    )


def twitter_time_to_iso(raw: Column) -> Column:
    """A time like ``Mon Mar 04 10:00:00 +0000 2024`` in ISO 8601, whatever its weekday; other text as it is."""
    month = F.array_position(F.lit(_MONTHS), F.substring(raw, 5, 3))
    return F.regexp_replace(
        raw, F.lit(_TWITTER_TIME_PATTERN), F.format_string("$4-%02d-$1T$2$3", month)
    )


def parse_flag(raw: Column) -> Column:
    """Parse a boolean: true for ``true`` (case-insensitive), null for null, and false otherwise."""
    return raw.rlike(r"(?i)^true\z")


def parse_count(raw: Column) -> Column:
    """Parse a 64-bit integer, returning null for anything else, such as ``3.1K``."""
    return F.when(raw.rlike(r"^[+-]?\d+\z"), raw).try_cast("long")
