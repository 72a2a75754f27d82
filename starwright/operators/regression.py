"""Ridge regression in a single pass over the data.

Spark aggregates the Gram matrix, and only the normal equations are solved on the driver. The matrix size depends on
the number of features, not the number of rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.functions.literals import look_up

NUM_HASH_FEATURES = 2048


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one coefficient per numeric column and per tag."""

    intercept: float
    slopes: Mapping[str, float]
    tag_effects: Mapping[str, float]

    def predict(self, tags_col: str) -> Column:
        """Return the prediction for each row, given its array of tags in `tags_col`. Unseen tags are ignored."""
        base = sum(
            (F.col(column) * slope for column, slope in self.slopes.items()),
            F.lit(self.intercept),
        )
        return F.aggregate(
            tags_col,
            base,
            lambda acc, tag: acc + look_up(self.tag_effects, tag, default=0.0),
        )


def hash_feature_indices(tag: Column) -> Column:
    """Hash a tag to two indices in a fixed-size feature space, so tags that collide on one can differ on the other."""
    return F.array(
        *(
            F.pmod(F.xxhash64(F.lit(seed), tag), NUM_HASH_FEATURES).cast("string")
            for seed in (0, 1)
        )
    )


def fit_ridge(
    df: DataFrame,
    target_col: str,
    numeric_cols: Sequence[str],
    tags_col: str,
    penalty: float = 1.0,
) -> LinearModel | None:
    """Fit a model that minimises squared error plus `penalty` times the squared coefficients, excluding the intercept.

    `tags_col` is an array of distinct strings, each of which becomes a binary feature. Tags from an unbounded
    vocabulary should first go through `hash_feature_indices`. Values must not be null, and features are not scaled.
    Returns None if `df` is empty.
    """
    factors = [F.lit(1.0), *(F.col(column) for column in (*numeric_cols, target_col))]
    index_pairs = list(combinations_with_replacement(range(len(factors)), 2))
    products = {f"product_{i}_{j}": factors[i] * factors[j] for i, j in index_pairs}
    # Null acts as a wildcard tag, so one aggregation gives the sums over all rows, per tag, and per pair of tags.
    tags_with_wildcard = F.array_append(tags_col, F.lit(None).cast("string"))
    sums = (
        df.groupBy(tags_col)
        .agg(*(F.sum(product).alias(name) for name, product in products.items()))
        .withColumn("first_tag", F.explode(tags_with_wildcard))
        .withColumn("second_tag", F.explode(tags_with_wildcard))
        .groupBy("first_tag", "second_tag")
        .sum(*products)
        .collect()
    )
    if not sums:
        return None
    vocabulary = sorted({tag for row in sums for tag in row[:2] if tag is not None})

    # Matrix row and column order: intercept, numeric columns, target, then tags.
    tag_indices = {tag: len(factors) + index for index, tag in enumerate(vocabulary)}
    gram = np.zeros((len(factors) + len(vocabulary),) * 2)
    for first_tag, second_tag, *totals in sums:
        if first_tag is None and second_tag is None:
            gram[tuple(zip(*index_pairs))] = totals
        elif first_tag is None:
            gram[: len(factors), tag_indices[second_tag]] = totals[: len(factors)]
        elif second_tag is not None:
            gram[tag_indices[first_tag], tag_indices[second_tag]] = totals[0]
    gram = np.triu(gram) + np.triu(gram, 1).T

    feature_indices = np.delete(np.arange(len(gram)), len(factors) - 1)
    penalties = np.diag(np.where(feature_indices == 0, 0.0, penalty))
    solution = np.linalg.solve(
        gram[np.ix_(feature_indices, feature_indices)] + penalties,
        gram[feature_indices, len(factors) - 1],
    )
    intercept, *coefficients = solution.tolist()
    return LinearModel(
        intercept,
        dict(zip(numeric_cols, coefficients)),
        dict(zip(vocabulary, coefficients[len(numeric_cols) :])),
    )
