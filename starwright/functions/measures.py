"""Measures that support partial aggregation.

A measure is represented by two additive partial aggregates, a sum and a count, until it is finalized. These can be
pre-aggregated before a join, stored, rolled up to a coarser grain or subtracted without ever averaging averages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

AGGREGATES = ("count", "sum", "mean", "whole_mean")


@dataclass(frozen=True)
class Measure:
    """An aggregate of a fact column. Nulls are ignored, and a group with no values yields null.

    Attributes:
        name: The output column name.
        aggregate: `count` (of rows), `sum`, `mean`, or `whole_mean` (integer mean, truncated toward zero).
        column: The source fact column, if it differs from `name`.
        scale: For a mean, a factor that scales values to integers, such as 10 for one decimal place. Integer-valued
            doubles sum exactly, so the mean does not depend on how the rows are partitioned.
    """

    name: str
    aggregate: str
    column: str | None = None
    scale: int = 1

    def __post_init__(self) -> None:
        if self.aggregate not in AGGREGATES:
            raise ValueError(
                f"Unknown aggregate {self.aggregate!r}; choose from {', '.join(AGGREGATES)}"
            )
        if self.scale != 1 and self.aggregate != "mean":
            raise ValueError(
                f"Measure {self.name!r} has a scale, which only a mean can use"
            )

    @property
    def source(self) -> str:
        return self.column or self.name

    @property
    def count_part(self) -> str:
        return f"{self.name}__count"

    @property
    def total_part(self) -> str:
        return f"{self.name}__total"

    @property
    def part_names(self) -> tuple[str, ...]:
        return (
            (self.count_part,)
            if self.aggregate == "count"
            else (self.count_part, self.total_part)
        )

    def row_parts(self) -> list[Column]:
        """Return the partial aggregates for a single fact row."""
        if self.aggregate == "count":
            return [F.lit(1).alias(self.count_part)]
        value = F.col(self.source)
        scaled = value if self.scale == 1 else value * self.scale
        return [
            value.isNotNull().cast("int").alias(self.count_part),
            scaled.alias(self.total_part),
        ]

    def value(self) -> Column:
        """Compute the final value from the summed partial aggregates."""
        count = F.col(self.count_part)
        total = F.col(self.total_part)
        match self.aggregate:
            case "count":
                return F.coalesce(count, F.lit(0))
            case "sum":
                return F.when(count > 0, total)
            case "mean":
                return F.when(count > 0, total / (count * self.scale))
            case _:
                return F.when(count > 0, F.call_function("div", total, count))


def part_names(measures: Iterable[Measure]) -> list[str]:
    return [name for measure in measures for name in measure.part_names]


def row_parts(measures: Iterable[Measure]) -> list[Column]:
    return [part for measure in measures for part in measure.row_parts()]


def sum_partial_aggregates(measures: Iterable[Measure]) -> list[Column]:
    return [F.sum(name).alias(name) for name in part_names(measures)]


def values(measures: Sequence[Measure]) -> list[Column]:
    return [measure.value().alias(measure.name) for measure in measures]
