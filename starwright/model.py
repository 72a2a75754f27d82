"""Declarative star schema model: a fact table, its joins, and the available dimensions and measures."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import TypeVar

from starwright.functions.measures import Measure

JOIN_KINDS = ("dimension", "lookup", "bridge")


@dataclass(frozen=True)
class Join:
    """An inner join from `parent` to `table` on `parent.parent_key = table.key`.

    A `dimension` has one row per key. A `lookup` is a dimension too small to justify pre-aggregating the facts; Spark
    broadcasts either kind only after checking its size. A `bridge` has any number of rows per key, and a fact row is
    counted once per matching bridge row.
    """

    table: str
    parent: str
    key: str
    parent_key: str | None = None
    kind: str = "dimension"

    def __post_init__(self) -> None:
        if self.kind not in JOIN_KINDS:
            raise ValueError(
                f"Unknown kind of join {self.kind!r}; choose from {', '.join(JOIN_KINDS)}"
            )

    @property
    def parent_column(self) -> str:
        return self.parent_key or self.key


@dataclass(frozen=True)
class Dimension:
    """A column to group by. Nulls form their own group unless the dimension is `required`."""

    name: str
    table: str
    column: str | None = None
    required: bool = False

    @property
    def source(self) -> str:
        return self.column or self.name


Member = TypeVar("Member", Dimension, Measure)


@dataclass(frozen=True)
class StarModel:
    """A fact table and its join tree. Joins are listed in execution order, with parents before their children."""

    fact: str
    joins: tuple[Join, ...]
    dimensions: tuple[Dimension, ...]
    measures: tuple[Measure, ...]

    def __post_init__(self) -> None:
        joined_tables = {self.fact}
        for join in self.joins:
            if join.parent not in joined_tables or join.table in joined_tables:
                raise ValueError(
                    f"{join.table} must be joined exactly once, and after its parent {join.parent}"
                )
            joined_tables.add(join.table)
        for dimension in self.dimensions:
            if dimension.table not in joined_tables:
                raise ValueError(
                    f"No join leads to {dimension.table}, the table of dimension {dimension.name}"
                )
        names = [member.name for member in (*self.dimensions, *self.measures)]
        if len(set(names)) < len(names):
            raise ValueError("Every dimension and measure needs a name of its own")

    @classmethod
    def from_json(cls, text: str) -> "StarModel":
        """Parse a model from a JSON object whose keys match the dataclass field names."""
        spec = json.loads(text)
        return cls(
            fact=spec["fact"],
            joins=tuple(Join(**join) for join in spec.get("joins", ())),
            dimensions=tuple(
                Dimension(**dimension) for dimension in spec["dimensions"]
            ),
            measures=tuple(Measure(**measure) for measure in spec["measures"]),
        )

    def pick_dimensions(self, requested: Sequence[str | Dimension]) -> list[Dimension]:
        return _resolve_members(
            "dimension",
            requested,
            {dimension.name: dimension for dimension in self.dimensions},
        )

    def pick_measures(self, requested: Sequence[str | Measure] | None) -> list[Measure]:
        """Return the requested measures, or all declared measures if `requested` is None."""
        declared = {measure.name: measure for measure in self.measures}
        return _resolve_members(
            "measure", self.measures if requested is None else requested, declared
        )

    def route_to(self, dimensions: Iterable[Dimension]) -> list[Join]:
        """Return the distinct joins needed to reach these dimensions from the fact table."""
        required_tables = {dimension.table for dimension in dimensions}
        for join in reversed(self.joins):
            if join.table in required_tables:
                required_tables.add(join.parent)
        return [join for join in self.joins if join.table in required_tables]

    def fact_columns(
        self, dimensions: Sequence[str | Dimension], measures: Iterable[Measure]
    ) -> set[str]:
        """Return the fact table columns read by a cube over these dimensions and measures."""
        dimensions = self.pick_dimensions(dimensions)
        join_keys = {
            join.parent_column
            for join in self.route_to(dimensions)
            if join.parent == self.fact
        }
        group_columns = {
            dimension.source for dimension in dimensions if dimension.table == self.fact
        }
        return (
            join_keys
            | group_columns
            | {measure.source for measure in measures if measure.aggregate != "count"}
        )


def _resolve_members(
    kind: str, requested: Sequence[str | Member], declared: Mapping[str, Member]
) -> list[Member]:
    """Resolve names to declared members. `Dimension` and `Measure` instances pass through unchanged."""
    requested = [requested] if isinstance(requested, str) else requested
    choices = f"choose from {', '.join(declared)}"
    if not requested:
        raise ValueError(f"At least one {kind} is needed; {choices}")
    unknown = [
        member
        for member in requested
        if isinstance(member, str) and member not in declared
    ]
    if unknown:
        raise ValueError(f"Unknown {kind} {', '.join(unknown)}; {choices}")
    return list(
        dict.fromkeys(
            declared[member] if isinstance(member, str) else member
            for member in requested
        )
    )
