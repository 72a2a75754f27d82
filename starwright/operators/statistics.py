"""Statistics computed from small aggregates of large tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def correlations_from_counts(
    counts: DataFrame, x_col: str, y_col: str, count_col: str
) -> DataFrame:
    """Return one row with the sum of `count_col` and the `pearson` and `spearman` coefficients of a frequency table.

    `counts` holds the number of observations per pair of values and must be small, as it goes through unpartitioned
    windows. Ties get their average rank. A coefficient is null unless both variables have nonzero variance.
    """
    weight = F.col(count_col).cast("double")
    global_window = Window.partitionBy()

    def average_rank(column: str) -> Column:
        return (
            F.sum(weight).over(Window.orderBy(column))
            - (F.sum(weight).over(Window.partitionBy(column)) - 1) / 2
        )

    def subtract_mean(column: str) -> Column:
        return F.col(column) - F.sum(weight * F.col(column)).over(
            global_window
        ) / F.sum(weight).over(global_window)

    def pearson(left: Column, right: Column) -> Column:
        has_variance = (F.min(left) < F.max(left)) & (F.min(right) < F.max(right))
        denominator = F.sqrt(
            F.sum(weight * left * left) * F.sum(weight * right * right)
        )
        return F.when(has_variance, F.sum(weight * left * right) / denominator)

    ranked = counts.withColumns(
        {"_x_rank": average_rank(x_col), "_y_rank": average_rank(y_col)}
    )
    return ranked.withColumns(
        {
            column: subtract_mean(column)
            for column in (x_col, y_col, "_x_rank", "_y_rank")
        }
    ).agg(
        F.coalesce(F.sum(count_col), F.lit(0)).alias(count_col),
        pearson(F.col(x_col), F.col(y_col)).alias("pearson"),
        pearson(F.col("_x_rank"), F.col("_y_rank")).alias("spearman"),
    )
