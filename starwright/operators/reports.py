"""Predefined analyses of a star schema, each producing a result table and chart data."""

import logging
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.functions.labels import format_label
from starwright.functions.measures import values
from starwright.operators.cube import Star
from starwright.sources.csv import publish_csv, write_csv

logger = logging.getLogger(__name__)

# Averages that are equal to this many decimal places rank as a tie.
_RANKING_DECIMALS = 9


@dataclass(frozen=True)
class CubeQuery:
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]


@dataclass(frozen=True)
class Chart:
    """A chart's type, title and axis names, and the result columns to plot."""

    kind: str
    title: str
    x: str
    y: str
    x_name: str
    y_name: str
    label: str | None = None


@dataclass(frozen=True)
class Analysis:
    """A numbered analysis, defined by a cube query or a SQL string.

    The result has one row per `group`, and is meant to be small enough to read or plot. It is sorted by `rank_by`
    descending, if set, and then by the group.
    """

    number: int
    question: str
    query: CubeQuery | str
    group: str
    rank_by: str | None = None
    chart: Chart | None = None

    def result(self, star: Star, precomputed_df: DataFrame | None = None) -> DataFrame:
        """Return the sorted result, using `precomputed_df` instead of running the query if it is given."""
        return (
            self._answer(star) if precomputed_df is None else precomputed_df
        ).orderBy(*self._order())

    def ranked(self, star: Star) -> DataFrame:
        """Return the result with each row's `position`. The unpartitioned window covers only the aggregated rows."""
        position = F.row_number().over(Window.orderBy(*self._order()))
        return self._answer(star).withColumn("position", position).orderBy("position")

    def series(self, result_df: DataFrame) -> DataFrame:
        """Return the chart's data points in plotting order, each with the chart's type, title and axis names."""
        chart = self.chart
        chart_metadata = {
            "kind": chart.kind,
            "title": chart.title,
            "x_name": chart.x_name,
            "y_name": chart.y_name,
        }
        return result_df.orderBy(*self._order()).select(
            F.col(self.group).cast("string").alias("group_value"),
            F.col(chart.x).cast("string").alias("x"),
            F.col(chart.y).cast("double").alias("y"),
            (
                format_label(result_df, chart.label)
                if chart.label
                else F.lit(None).cast("string")
            ).alias("label"),
            *(F.lit(text).alias(name) for name, text in chart_metadata.items()),
        )

    def _answer(self, star: Star) -> DataFrame:
        if isinstance(self.query, str):
            return star.sql(self.query)
        measures = star.model.pick_measures(self.query.measures)
        return star.cells(self.query.dimensions, measures).select(
            *values(measures), *self.query.dimensions
        )

    def _order(self) -> list[Column]:
        ranking = (
            [F.round(self.rank_by, _RANKING_DECIMALS).desc_nulls_last()]
            if self.rank_by
            else []
        )
        return [*ranking, F.asc_nulls_last(self.group)]


def resolve_selection(
    selection: Iterable[int | str] | str, analyses: Mapping[int, Analysis]
) -> list[int]:
    """Return the selected analysis numbers in the order given. `all` or an empty selection means every analysis."""
    selection = [selection] if isinstance(selection, str) else list(selection)
    numbers = (
        list(analyses)
        if not selection or "all" in selection
        else [int(number) for number in selection]
    )
    for number in numbers:
        if number not in analyses:
            logger.warning(
                "Skipping analysis %s, which does not exist; there are %s",
                number,
                list(analyses),
            )
    return numbers


def write_report(
    star: Star,
    analysis: Analysis,
    output_dir: str,
    precomputed_df: DataFrame | None = None,
) -> DataFrame:
    """Write `<number>.csv` and the chart series, if there is a chart. Returns the result as read back from the CSV."""
    result_df = publish_csv(
        analysis.result(star, precomputed_df), f"{output_dir}/{analysis.number}.csv"
    )
    if analysis.chart is not None:
        write_csv(analysis.series(result_df), series_path(analysis, output_dir))
    return result_df


def series_path(analysis: Analysis, output_dir: str) -> str:
    return f"{output_dir}/{analysis.number}_chart.csv"
