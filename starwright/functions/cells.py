"""Missing-value normalization and type parsing for exported data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel values that exports use for a missing number or note.
MISSING_MARKERS = ("\\N", "NULL")

PLAIN_DECIMAL = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"


def empty_to_null(text: Column) -> Column:
    """Convert empty strings to null. Other values are kept, because "NULL" can be a valid title."""
    return F.when(text != "", text)


def markers_to_null(text: Column) -> Column:
    """Convert empty strings and exact matches of the missing-value markers to null."""
    return F.when(is_present(text), text)


def nan_to_null(number: Column) -> Column:
    return F.when(~F.isnan(number), number)


def blank_to_null(column: Column, sql_type: str) -> Column:
    """Convert empty strings and NaN to null, leaving columns of other types unchanged."""
    if sql_type == "string":
        return empty_to_null(column)
    return nan_to_null(column) if sql_type in ("float", "double") else column


def is_present(text: Column) -> Column:
    """Return false for empty strings and missing-value markers, null for null, and true otherwise."""
    return ~text.isin("", *MISSING_MARKERS)


def is_plain_decimal(text: Column) -> Column:
    """Match digits with an optional sign, fraction and surrounding spaces, but no exponent, unit or digit grouping."""
    return text.rlike(PLAIN_DECIMAL)


def to_integer(text: Column, sql_type: str = "int") -> Column:
    """Parse a plain decimal, truncating toward zero. Returns null if the value is invalid or overflows `sql_type`."""
    return F.when(
        is_plain_decimal(text), F.substring_index(text, ".", 1).try_cast(sql_type)
    )


def to_double(text: Column) -> Column:
    """Parse a plain decimal as a double. Returns null if the value is invalid or overflows."""
    number = text.try_cast("double")
    return F.when(is_plain_decimal(text) & (F.abs(number) < float("inf")), number)


def to_boolean(text: Column) -> Column:
    """Parse `True` or a non-zero number as true, `False` or zero as false, and anything else as null."""
    return F.when(text.isin("True", "False"), text == "True").when(
        is_plain_decimal(text), text.rlike("[1-9]")
    )
