"""Date parsing for untrusted strings, and UTC periods independent of the session time zone."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    expr,
    floor,
    isnotnull,
    lit,
    month,
    regexp_like,
    regexp_replace,
    substring,
    unix_seconds,
    when,
    year,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d\z"

# Other date formats found in orders, each mapped to a replacement that yields yyyy-MM-dd.
_ALTERNATE_DATE_FORMATS = {
    r"\A(\d{4})/(\d\d)/(\d\d)\z": "$1-$2-$3",
    r"\A(\d\d)\.(\d\d)\.(\d{4})\z": "$3-$2-$1",
    r"\A(\d{4}-\d\d-\d\d)T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d\z": "$1",
}


def iso_day(text: Column | str) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for invalid dates or other formats."""
    parsed_date = coalesce(text).try_cast("date")
    return when(regexp_like(text, lit(_ISO_DATE_PATTERN)), parsed_date)


def iso_month(text: Column | str) -> Column:
    """Return ``yyyy-MM`` for strings that ``iso_day`` accepts, otherwise null."""
    return when(isnotnull(iso_day(text)), substring(text, 1, 7))


def any_day(text: Column | str) -> Column:
    """Like ``iso_day``, but also accept ``yyyy/MM/dd``, ``dd.MM.yyyy`` and ``yyyy-MM-ddTHH:mm:ss``."""
    normalized = text
    for pattern, replacement in _ALTERNATE_DATE_FORMATS.items():
        normalized = regexp_replace(normalized, pattern, replacement)
    return coalesce(iso_day(text), iso_day(normalized))


def month_index(date_col: Column | str) -> Column:
    """Return the date's month as a sequential index, counted from January of year 0."""
    return year(date_col) * 12 + month(date_col) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month with the given ``month_index``."""
    return add_months(expr("DATE '0000-01-01'"), index)


def period_index(timestamp: Column | str, period_seconds: int) -> Column:
    """Return the number of whole periods between the Unix epoch and the timestamp."""
    return floor(unix_seconds(timestamp) / period_seconds)


def utc_day(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(period_index(timestamp, DAY).cast("int"))


def days_around(days: Iterable[date], margin_seconds: int) -> set[date]:
    """Return all dates that fall at least partly within ``margin_seconds`` of the given dates."""
    margin_days = math.ceil(margin_seconds / DAY)
    return {
        day + timedelta(offset)
        for day in days
        for offset in range(-margin_days, margin_days + 1)
    }
