"""Calendar arithmetic that does not depend on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 24 * 60 * 60


def decade(years: Column) -> Column:
    """Round a year or an age down to a multiple of ten."""
    return years - F.pmod(years, F.lit(10))


def utc_day(timestamp: Column) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_month(timestamp: Column) -> Column:
    """Return the first day of the UTC month containing `timestamp`."""
    return F.trunc(utc_day(timestamp), "month")
