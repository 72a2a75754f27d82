"""Declarative table schemas: column domains, unique keys and foreign keys.

A domain accepts both string and already typed columns, so the same schema works for CSV and Parquet input.
Conversion never fails: an unparseable value becomes null, and `problem` reports the reason.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions import cells


class Domain(ABC):
    """The set of valid values for a column."""

    sql_type: str

    @abstractmethod
    def convert(self, col: Column, dtype: str) -> Column:
        """Convert the column to `sql_type`. Missing or unparseable values become null."""

    @abstractmethod
    def problem(self, col: Column, dtype: str) -> Column | None:
        """Return a column of validation error codes (null if valid), or None if every value of `dtype` is valid."""


@dataclass(frozen=True)
class Text(Domain):
    """A string of at most `max_length` code points. With `has_markers`, missing-value markers become null."""

    max_length: int = 255
    has_markers: bool = False
    sql_type = "string"

    def convert(self, col: Column, dtype: str) -> Column:
        text = (
            col if dtype == "string" else cells.blank_to_null(col, dtype).cast("string")
        )
        return (
            cells.markers_to_null(text)
            if self.has_markers
            else cells.empty_to_null(text)
        )

    def problem(self, col: Column, dtype: str) -> Column:
        return F.when(F.length(col) > self.max_length, "too_long")


@dataclass(frozen=True)
class WholeNumber(Domain):
    """An integer stored as `sql_type`. A load accepts only values within the range of the `must_fit` type."""

    sql_type: str = "int"
    must_fit: str = "int"

    def convert(self, col: Column, dtype: str) -> Column:
        if dtype == "string":
            return cells.to_integer(col, self.sql_type)
        return col if dtype == self.sql_type else col.try_cast(self.sql_type)

    def problem(self, col: Column, dtype: str) -> Column | None:
        if dtype == self.must_fit:
            return None
        if dtype != "string":
            return F.when(
                cells.nan_to_null(col).isNotNull()
                & col.try_cast(self.must_fit).isNull(),
                "out_of_range",
            )
        is_invalid = (
            cells.is_present(col) & cells.to_integer(col, self.must_fit).isNull()
        )
        return F.when(
            is_invalid,
            F.when(cells.is_plain_decimal(col), "out_of_range").otherwise(
                "not_a_number"
            ),
        )


@dataclass(frozen=True)
class RealNumber(Domain):
    """A double. NaN is treated as null."""

    sql_type = "double"

    def convert(self, col: Column, dtype: str) -> Column:
        return (
            cells.to_double(col)
            if dtype == "string"
            else cells.nan_to_null(col.cast("double"))
        )

    def problem(self, col: Column, dtype: str) -> Column | None:
        if dtype != "string":
            return None
        return F.when(
            cells.is_present(col) & (col != "NaN") & cells.to_double(col).isNull(),
            "not_a_number",
        )


@dataclass(frozen=True)
class Flag(Domain):
    """A boolean, exported as `True`, `False` or a number where zero means false."""

    sql_type = "boolean"

    def convert(self, col: Column, dtype: str) -> Column:
        return (
            cells.to_boolean(col)
            if dtype == "string"
            else cells.blank_to_null(col, dtype).cast("boolean")
        )

    def problem(self, col: Column, dtype: str) -> Column | None:
        if dtype != "string":
            return None
        return F.when(~col.isin("True", "False"), INTEGER.problem(col, dtype))


TEXT = Text()
NOTE = Text(has_markers=True)
INTEGER = WholeNumber()
ID = WholeNumber(sql_type="bigint", must_fit="bigint")
REAL = RealNumber()
FLAG = Flag()


@dataclass(frozen=True)
class ForeignKey:
    """A constraint that every non-null value of `column` is a primary key of `parent`. Violating rows get `status`."""

    column: str
    parent: "Table"
    status: str = "unknown_parent"

    @property
    def parent_column(self) -> str:
        (column,) = self.parent.key
        return column


@dataclass(frozen=True, eq=False)
class Table:
    """A table schema. The primary key `key` and each of `other_keys` must be unique and non-null.

    A `bucketed` table may be bucketed by its primary key to avoid shuffling it in joins on that key.
    """

    name: str
    columns: Mapping[str, Domain]
    key: tuple[str, ...]
    foreign_keys: tuple[ForeignKey, ...] = ()
    other_keys: tuple[tuple[str, ...], ...] = ()
    bucketed: bool = False

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        return (self.key, *self.other_keys)

    @property
    def parents(self) -> list["Table"]:
        return [foreign_key.parent for foreign_key in self.foreign_keys]

    @property
    def text_columns(self) -> list[str]:
        return [
            name for name, domain in self.columns.items() if isinstance(domain, Text)
        ]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {domain.sql_type}" for name, domain in self.columns.items()
        )

    def narrowed(self, columns: Collection[str]) -> "Table":
        """Return this schema projected to its primary key and `columns`, with all other constraints dropped."""
        selected = {
            name: domain
            for name, domain in self.columns.items()
            if name in self.key or name in columns
        }
        return Table(self.name, selected, self.key)

    def typed(self, df: DataFrame, column: str) -> Column:
        """Return one column of `df`, converted to its declared type."""
        return self.columns[column].convert(F.col(column), self._type_in(df, column))

    def conform(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """Select the `keep` columns unchanged, then this table's columns, resolved by name and type-converted."""
        return df.select(
            *keep, *(self.typed(df, column).alias(column) for column in self.columns)
        )

    def problems(self, df: DataFrame) -> dict[str, Column]:
        """Map each column of `df` that can hold invalid values to its validation error expression (null if valid)."""
        errors = {
            name: domain.problem(F.col(name), self._type_in(df, name))
            for name, domain in self.columns.items()
        }
        return {name: error for name, error in errors.items() if error is not None}

    def has_bad_value(self, df: DataFrame) -> Column:
        return F.coalesce(*self.problems(df).values(), F.lit(None)).isNotNull()

    def _type_in(self, df: DataFrame, column: str) -> str:
        if column not in df.columns:
            raise ValueError(
                f"{self.name} needs the column {column!r}; the input has {', '.join(df.columns)}"
            )
        return df.schema[column].dataType.simpleString()
