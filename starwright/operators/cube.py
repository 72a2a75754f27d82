"""Aggregate the measures of a star schema by any of its dimensions.

Only tables on the join path to the requested dimensions are joined. A bridge join fans out the fact rows, so its
output is pre-aggregated by the remaining join keys. This reduces a hot key, such as a person with a third of all
credits, to a single row before further joins, and keeps the fan-outs of two bridges from compounding.
"""

import re
import threading
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import blank_to_null
from starwright.functions.measures import (
    Measure,
    part_names,
    row_parts,
    sum_partial_aggregates,
    values,
)
from starwright.model import Dimension, Join, StarModel
from starwright.operators.joins import join_bucketed, splittable_join
from starwright.sources.scratch import materialize

# Temporary views are session-scoped, so only one query at a time may register and resolve them.
_VIEW_LOCK = threading.Lock()


@dataclass(frozen=True)
class Star:
    """A star schema model and its data. `table` returns the DataFrame for a model table or one of `other_tables`.

    Converting values on read blocks predicate pushdown. For such tables, `prefiltered` returns the table with a
    predicate applied to the raw values before conversion. `bucket_key` is the column that the fact table is bucketed
    by, if any.
    """

    model: StarModel
    table: Callable[[str], DataFrame]
    other_tables: tuple[str, ...] = ()
    prefiltered: Callable[[str, Column], DataFrame] | None = None
    bucket_key: str | None = None

    @classmethod
    def from_parquet(cls, spark: SparkSession, model: StarModel, folder: str) -> "Star":
        """Create a star from the `<table>.parquet` files in `folder`. Empty strings and NaN are read as null."""
        return cls(
            model,
            lambda name: _blanks_to_null(
                spark.read.parquet(f"{folder}/{name}.parquet")
            ),
        )

    def with_fact(self, fact: DataFrame) -> "Star":
        """Return a copy with the fact table replaced, for example by filtered or updated rows."""
        return replace(self.with_tables({self.model.fact: fact}), bucket_key=None)

    def with_tables(self, tables: Mapping[str, DataFrame]) -> "Star":
        """Return a copy with the given tables added or replaced."""

        def read_filtered(name: str, predicate: Column) -> DataFrame:
            return (
                tables[name].filter(predicate)
                if name in tables
                else self.table_where(name, predicate)
            )

        return replace(
            self,
            table=lambda name: tables.get(name) or self.table(name),
            prefiltered=read_filtered,
        )

    def within(self, key: str, lower_bound: object, upper_bound: object) -> "Star":
        """Return a copy limited to facts with `key` in an inclusive range, pruning all tables that share the key."""
        fact = self.model.fact
        joins_on_key = [
            join
            for join in self.model.joins
            if (join.parent, join.parent_column) == (fact, key)
        ]
        key_columns = {fact: key, **{join.table: join.key for join in joins_on_key}}

        def read_filtered(name: str, predicate: Column) -> DataFrame:
            in_range = (
                F.col(key_columns[name]).between(lower_bound, upper_bound)
                if name in key_columns
                else True
            )
            return self.table_where(name, predicate & in_range)

        return replace(
            self,
            table=lambda name: read_filtered(name, F.lit(True)),
            prefiltered=read_filtered,
        )

    def table_where(self, name: str, predicate: Column) -> DataFrame:
        """Read a table with `predicate` pushed down. It may be evaluated on the raw values before conversion."""
        return (
            self.prefiltered(name, predicate)
            if self.prefiltered
            else self.table(name).filter(predicate)
        )

    def sql(self, query: str) -> DataFrame:
        """Run a Spark SQL query, registering the star's tables that it references as session temporary views."""
        tokens = set(re.findall(r"\w+", query.lower()))
        table_names = {
            self.model.fact,
            *(join.table for join in self.model.joins),
            *self.other_tables,
        }
        views = {
            name: self.table(name) for name in table_names if name.lower() in tokens
        }
        with _VIEW_LOCK:
            for name, df in views.items():
                df.createOrReplaceTempView(name)
            return self.table(self.model.fact).sparkSession.sql(query)

    def cube(
        self,
        dimensions: Sequence[str | Dimension],
        measures: Sequence[str | Measure] | None = None,
    ) -> DataFrame:
        """Return one row per observed dimension combination, measure columns first, sorted by measures descending."""
        dimensions = self.model.pick_dimensions(dimensions)
        measures = self.model.pick_measures(measures)
        return _finalize_cube(self.cells(dimensions, measures), dimensions, measures)

    def cells(
        self, dimensions: Sequence[str | Dimension], measures: Sequence[Measure]
    ) -> DataFrame:
        """Return the cube with its measures as additive partial aggregates, for storage or for `roll_up`."""
        dimensions = self.model.pick_dimensions(dimensions)
        facts = self._select(self.model.fact, dimensions, row_parts(measures))
        joined = self._follow(
            facts, self.model.route_to(dimensions), dimensions, measures
        )
        return roll_up(joined, [dimension.name for dimension in dimensions], measures)

    def cube_per_dimension(self) -> dict[str, DataFrame]:
        """Build one cube of all measures per dimension. A first join shared by several cubes is computed only once."""
        measures = self.model.measures
        join_paths = {
            dimension: self.model.route_to([dimension])
            for dimension in self.model.dimensions
        }
        first_join_counts = Counter(
            join_path[0] for join_path in join_paths.values() if join_path
        )
        # Skip the not-null filters: a row with a null key for one cube may still contribute to another.
        unfiltered = replace(self, prefiltered=lambda name, _: self.table(name))
        shared_joins = {}
        for join in (join for join, count in first_join_counts.items() if count > 1):
            dimensions = [
                dimension
                for dimension, join_path in join_paths.items()
                if join in join_path
            ]
            df = unfiltered._join(
                unfiltered._select(self.model.fact, dimensions, row_parts(measures)),
                join,
                dimensions,
            )
            if join.kind == "bridge":
                df = _pre_aggregate(
                    df, self.model.route_to(dimensions)[1:], dimensions, measures
                )
            shared_joins[join] = materialize(df, join.table)

        def build_cube(dimension: Dimension, join_path: list[Join]) -> DataFrame:
            if not join_path or join_path[0] not in shared_joins:
                return self.cube([dimension])
            joined = self._follow(
                shared_joins[join_path[0]], join_path[1:], [dimension], measures
            )
            return _finalize_cube(
                roll_up(joined, [dimension.name], measures), [dimension], measures
            )

        return {
            dimension.name: build_cube(dimension, join_path)
            for dimension, join_path in join_paths.items()
        }

    def detail(
        self, fact_columns: Sequence[str], dimensions: Sequence[str | Dimension]
    ) -> DataFrame:
        """Return a cube's unaggregated detail rows: one per fact and combination of matching joined rows."""
        dimensions = self.model.pick_dimensions(dimensions)
        df = self._select(self.model.fact, dimensions, fact_columns)
        for join in self.model.route_to(dimensions):
            df = self._join(df, join, dimensions)
        return _drop_null_dimensions(df, dimensions).select(
            *fact_columns, *(dimension.name for dimension in dimensions)
        )

    def _follow(
        self,
        df: DataFrame,
        join_path: list[Join],
        dimensions: list[Dimension],
        measures: Sequence[Measure],
    ) -> DataFrame:
        has_fan_out = False
        for index, join in enumerate(join_path):
            if has_fan_out and join.kind != "lookup":
                df = _pre_aggregate(df, join_path[index:], dimensions, measures)
                has_fan_out = False
            df = self._join(df, join, dimensions)
            has_fan_out = has_fan_out or join.kind == "bridge"
        return _drop_null_dimensions(df, dimensions)

    def _join(
        self, df: DataFrame, join: Join, dimensions: list[Dimension]
    ) -> DataFrame:
        join_key = _join_key_name(join)
        right_df = self._select(
            join.table, dimensions, [F.col(join.key).alias(join_key)]
        )
        if join.kind != "bridge":
            return df.join(right_df, join_key)
        first_bridge = next(
            candidate
            for candidate in self.model.route_to(dimensions)
            if candidate.kind == "bridge"
        )
        if join == first_bridge and (join.parent, join.parent_column) == (
            self.model.fact,
            self.bucket_key,
        ):
            return join_bucketed(df, right_df, join_key)
        return splittable_join(df, right_df, join_key)

    def _select(
        self,
        table: str,
        dimensions: list[Dimension],
        extra_columns: Sequence[str | Column],
    ) -> DataFrame:
        """Project `table` to `extra_columns`, its own dimensions, and the join keys needed for the other dimensions."""
        join_path = self.model.route_to(dimensions)
        source_columns = {
            _join_key_name(join): join.parent_column
            for join in join_path
            if join.parent == table
        }
        source_columns |= {
            dimension.name: dimension.source
            for dimension in dimensions
            if dimension.table == table
        }
        required = [join.parent_column for join in join_path if join.parent == table]
        required += [join.key for join in join_path if join.table == table]
        required += [
            dimension.source
            for dimension in dimensions
            if dimension.table == table and dimension.required
        ]
        df = (
            self.table_where(table, reduce(and_, map(F.isnotnull, required)))
            if required
            else self.table(table)
        )
        return df.select(
            *extra_columns,
            *(F.col(source).alias(name) for name, source in source_columns.items()),
        )


def roll_up(
    cells: DataFrame, group_by: Sequence[str | Column], measures: Sequence[Measure]
) -> DataFrame:
    """Roll up additive partial aggregates to a coarser grain."""
    return cells.groupBy(*group_by).agg(*sum_partial_aggregates(measures))


def aggregate(
    df: DataFrame, group_by: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Compute the measures of a single table, grouped by the given columns."""
    return roll_up(
        df.select(*group_by, *row_parts(measures)), group_by, measures
    ).select(*group_by, *values(measures))


def apply_weight(
    cells: DataFrame, weight: Column, measures: Sequence[Measure]
) -> DataFrame:
    """Multiply each cell's partial aggregates by `weight`. A weight of -1 retracts the cell when rolled up."""
    return cells.withColumns(
        {name: F.col(name) * weight for name in part_names(measures)}
    )


def _finalize_cube(
    cells: DataFrame, dimensions: list[Dimension], measures: Sequence[Measure]
) -> DataFrame:
    names = [dimension.name for dimension in dimensions]
    sort_order = [F.desc_nulls_last(measure.name) for measure in measures] + [
        F.asc_nulls_last(name) for name in names
    ]
    return cells.select(*values(measures), *names).orderBy(*sort_order)


def _pre_aggregate(
    df: DataFrame,
    remaining_joins: list[Join],
    dimensions: list[Dimension],
    measures: Sequence[Measure],
) -> DataFrame:
    """Aggregate to the grain required by the remaining joins and the final grouping."""
    group_columns = {_join_key_name(join) for join in remaining_joins} | {
        dimension.name for dimension in dimensions
    }
    return roll_up(
        df, [column for column in df.columns if column in group_columns], measures
    )


def _join_key_name(join: Join) -> str:
    """Return a table-qualified alias for the join key, to avoid column name collisions between tables."""
    return f"_{join.parent}__{join.parent_column}"


def _drop_null_dimensions(df: DataFrame, dimensions: list[Dimension]) -> DataFrame:
    for dimension in dimensions:
        if dimension.required:
            df = df.filter(F.col(dimension.name).isNotNull())
    return df


def _blanks_to_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: blank_to_null(F.col(name), sql_type) for name, sql_type in df.dtypes}
    )
