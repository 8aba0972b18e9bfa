"""Timestamp and date helpers that always use UTC, regardless of the session time zone."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROCESSED_AT = "processed_at"

DAYS_PER_YEAR = 365.25
MICROS_PER_DAY = 86_400_000_000

# Accepted timestamp formats: an ISO date, optionally followed by a time and then an offset.
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(\.\d{1,6})?"
_OFFSET_PATTERN = r"(Z|[+-]\d\d:\d\d)"


def parse_timestamp(text: Column | str) -> Column:
    """Parse an ISO timestamp, returning null for unsupported formats and invalid dates.

    Surrounding spaces are ignored. The offset defaults to UTC and the time defaults to midnight.
    """
    text = F.trim(text)
    suffix = (
        F.when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), "Z")
        .when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), "")
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), "T00:00:00Z")
    )
    return F.concat(text, suffix).try_cast("timestamp_ltz")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp. A plain cast would use the session time zone."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, MICROS_PER_DAY)
    return F.date_from_unix_date(F.rint(midnight_micros / MICROS_PER_DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the UTC month of a timestamp as `yyyy-MM`."""
    return F.date_format(utc_date(timestamp), "yyyy-MM")


def utc_midnight(date_col: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(date_col).cast("bigint") * MICROS_PER_DAY)


def days_until(as_of: date, date_col: Column | str) -> Column:
    """Count calendar days from `date_col` to `as_of`; negative for dates after `as_of`."""
    return F.datediff(F.lit(as_of), date_col)


def age_in_years(as_of: date, birth_date: Column | str) -> Column:
    """Return the age in whole 365.25-day years, which may be off by one around a birthday."""
    return F.floor(days_until(as_of, birth_date) / DAYS_PER_YEAR).cast("int")


def stamped(rows: DataFrame) -> DataFrame:
    """Set `processed_at` to the write timestamp, replacing any value from an upstream layer."""
    return rows.drop(PROCESSED_AT).withColumn(PROCESSED_AT, F.current_timestamp())
