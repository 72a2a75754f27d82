"""Small Python mappings as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def look_up(mapping: Mapping, key: Column, default: object = None) -> Column:
    """Return a column expression equivalent to `mapping.get(key, default)`."""
    if not mapping:
        return F.lit(default)
    lookup_map = F.create_map(
        *(F.lit(literal) for entry in mapping.items() for literal in entry)
    )
    return F.when(key.isin(*mapping), lookup_map[key]).otherwise(default)
