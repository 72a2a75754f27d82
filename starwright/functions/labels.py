"""Formatting for chart data labels."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType


def format_label(df: DataFrame, column: str) -> Column:
    """Format a column as a string, rounding fractional types to two decimal places (half to even)."""
    if isinstance(df.schema[column].dataType, FractionalType):
        return F.bround(column, 2).try_cast("decimal(38,2)").cast("string")
    return F.col(column).cast("string")
