"""Dimensions derived from the star schema, which cubes can group by like any source dimension."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from starwright.model import Dimension, Join
from starwright.movies.characters import character_tables
from starwright.movies.network import community_tables
from starwright.movies.star import open_star
from starwright.movies.tables import (
    BRIDGE_PRINCIPAL_CHARACTERS,
    DIM_CHARACTER,
    DIM_COMMUNITY,
)
from starwright.operators.cube import Star
from starwright.schema import Table
from starwright.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DerivedDimension:
    """A dimension, its join path and the function that derives the tables on that path."""

    dimension: Dimension
    joins: dict[Table, Join]
    derive: Callable[[Star], dict[Table, DataFrame]]


DERIVED_DIMENSIONS = (
    DerivedDimension(
        Dimension("character_name", DIM_CHARACTER.name),
        {
            BRIDGE_PRINCIPAL_CHARACTERS: Join(
                BRIDGE_PRINCIPAL_CHARACTERS.name,
                parent="bridge_movie_principals",
                key="principal_id",
                kind="bridge",
            ),
            DIM_CHARACTER: Join(
                DIM_CHARACTER.name,
                parent=BRIDGE_PRINCIPAL_CHARACTERS.name,
                key="character_id",
            ),
        },
        character_tables,
    ),
    DerivedDimension(
        Dimension("community_id", DIM_COMMUNITY.name),
        {
            DIM_COMMUNITY: Join(
                DIM_COMMUNITY.name, parent="bridge_movie_principals", key="person_id"
            )
        },
        community_tables,
    ),
)


def open_star_with_dimensions(
    spark: SparkSession,
    input_dir: str | None,
    dimensions: Sequence[str],
    database: str | None,
    location: str | None,
) -> Star:
    """Open the star schema and add any derived dimensions listed in `dimensions`.

    Their tables are read from the warehouse if persisted there, and computed otherwise.
    """
    star = open_star(spark, input_dir, database, location)
    for derived_dim in (
        dim for dim in DERIVED_DIMENSIONS if dim.dimension.name in dimensions
    ):
        warehouse = Warehouse.existing(spark, database, location) if database else None
        if warehouse and all(map(warehouse.was_written, derived_dim.joins)):
            tables = {table: warehouse.read(table) for table in derived_dim.joins}
        else:
            tables = derived_dim.derive(star)
        model = replace(
            star.model,
            joins=(*star.model.joins, *derived_dim.joins.values()),
            dimensions=(*star.model.dimensions, derived_dim.dimension),
        )
        star = replace(
            star.with_tables({table.name: df for table, df in tables.items()}),
            model=model,
        )
    return star
