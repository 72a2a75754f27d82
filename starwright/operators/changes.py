"""Apply change logs in which each row holds the full new state of a key, using last-write-wins semantics."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.measures import Measure, values
from starwright.model import Dimension
from starwright.operators.cube import Star, roll_up, apply_weight
from starwright.operators.frames import union_all
from starwright.sources.scratch import materialize_with_metrics
from starwright.sources.versions import VersionedDirectory

# Changes to a key are ordered by event time, with the update ID as a tiebreaker. Arrival order never matters.
CHANGE_ORDER = ("changed_at", "update_id")

# Part of the storage layout of `LatestChangesTable`: existing tables cannot be read with a different value.
_VERSIONS_PER_SNAPSHOT = 16

_FACT_ROWS = Measure("fact_rows", "count")


def latest_per_key(
    changes: DataFrame, key: str | list[str], order: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest row for each key. Partial aggregation reduces hot keys within each task before the shuffle."""
    return _deduplicate_by_key(changes, key, order, F.max_by)


def earliest_per_key(changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    return _deduplicate_by_key(changes, key, order, F.min_by)


def upsert(base: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert `updates` into `base` by `key`. `updates` must have one row per key."""
    return base.join(updates.select(key), key, "left_anti").unionByName(
        updates.select(*base.columns)
    )


class LatestChangesTable:
    """A merge-on-read table that stores the latest change for each key.

    Each merge writes a delta containing only the keys in its batch, and reads deduplicate across versions.
    Periodically, a merge writes a full snapshot sorted by key instead, which bounds the number of deltas per read.
    Merges are idempotent: replaying a batch writes nothing.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        key: str | list[str],
        order: Sequence[str] = CHANGE_ORDER,
    ) -> None:
        self._spark = spark
        self._key = [key] if isinstance(key, str) else key
        self._order = order
        self._versions = VersionedDirectory(spark, folder)

    def was_written(self) -> bool:
        return self._versions.latest() is not None

    def merge(self, changes: DataFrame) -> None:
        version = self._versions.upcoming()
        latest = self._latest(changes)
        if version:
            latest, row_count = self.newer_than(latest, self._scan(version - 1))
            if not row_count:
                return
        self.write(latest, version)
        self._versions.publish(version)

    def newer_than(
        self, latest: DataFrame, applied: DataFrame
    ) -> tuple[DataFrame, int]:
        """Return the rows of `latest` that are not duplicated or superseded in `applied`, and their count."""
        key = F.struct(*self._key)
        order_key = F.struct(*self._order)
        applied_keys = applied.select(key.alias("_key"), order_key.alias("_applied"))
        newer = latest.join(
            applied_keys,
            [key == F.col("_key"), order_key <= F.col("_applied")],
            "left_anti",
        )
        newer, metrics = materialize_with_metrics(newer, "changes", rows=F.count("*"))
        return newer, metrics["rows"]

    def write(self, latest: DataFrame, version: int) -> None:
        """Write a batch with one row per key as `version`, for callers that publish it along with other data."""
        if version and version % _VERSIONS_PER_SNAPSHOT == 0:
            latest = self._latest(self._scan(version - 1).unionByName(latest)).orderBy(
                *self._key
            )
        latest.write.mode("overwrite").parquet(self._versions.path(version))

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of `version` (default: latest published). Key filters are pushed down to the scan."""
        version = self._versions.require_latest() if version is None else version
        rows = self._scan(version)
        return rows if version % _VERSIONS_PER_SNAPSHOT == 0 else self._latest(rows)

    def _latest(self, rows: DataFrame) -> DataFrame:
        return latest_per_key(rows, self._key, self._order)

    def _scan(self, version: int) -> DataFrame:
        snapshot_version = version - version % _VERSIONS_PER_SNAPSHOT
        return self._spark.read.parquet(
            *map(self._versions.path, range(snapshot_version, version + 1))
        )


class IncrementalCube:
    """A materialized cube that is updated incrementally as its facts change.

    Version 0 is built from the initial star. For each changed fact, `apply` retracts the old state from its cells
    and adds the new one. Applied changes are stored with the cells and published in the same commit, so duplicate
    and stale changes are detected and ignored.
    """

    def __init__(
        self,
        star: Star,
        folder: str,
        key: str,
        dimensions: Sequence[str],
        measures: Sequence[Measure],
    ) -> None:
        self._star = star
        self._facts = star.table(star.model.fact).select(
            *sorted({key} | star.model.fact_columns(dimensions, measures))
        )
        self._key = key
        self._dimensions = list(dimensions)
        self._measures = list(measures)
        self._stored_measures = [*measures, _FACT_ROWS]
        self._versions = VersionedDirectory(self._facts.sparkSession, f"{folder}/cells")
        self._applied = LatestChangesTable(
            self._facts.sparkSession, f"{folder}/applied", key
        )
        if self._versions.latest() is None:
            self._versions.write(star.cells(self._dimensions, self._stored_measures))

    def read(self) -> DataFrame:
        """Return a snapshot of the current dimensions and measures. Later changes do not affect the result."""
        return self._versions.read().select(*self._dimensions, *values(self._measures))

    def apply(self, changes: DataFrame) -> None:
        """Apply a batch of changes containing the fact columns and the `CHANGE_ORDER` columns.

        Scans of facts, links and previously applied changes are pruned to the batch's key range.
        """
        version = self._versions.latest()
        key = F.col(self._key)
        latest = latest_per_key(
            changes.select(*self._facts.columns, *CHANGE_ORDER), self._key
        )
        updates, metrics = materialize_with_metrics(
            latest, "changes", rows=F.count("*"), least=F.min(key), greatest=F.max(key)
        )
        in_range = key.between(metrics["least"], metrics["greatest"])
        row_count = metrics["rows"]
        star = self._star.within(self._key, metrics["least"], metrics["greatest"])
        old_facts = star.table(star.model.fact).select(*self._facts.columns)
        if version:
            applied = (
                self._applied.read(version - 1)
                .filter(in_range)
                .join(updates, self._key, "left_semi")
            )
            (updates, row_count), old_facts = self._applied.newer_than(
                updates, applied
            ), upsert(old_facts, applied, self._key)
        if not row_count:
            return

        old_facts = old_facts.join(updates.select(self._key), self._key, "left_semi")
        signed_facts = union_all(
            [
                updates.withColumn("sign", F.lit(1)),
                old_facts.withColumn("sign", F.lit(-1)),
            ]
        )
        dimensions_with_sign = [
            *self._dimensions,
            Dimension("sign", self._star.model.fact),
        ]
        signed_cells = star.with_fact(signed_facts).cells(
            dimensions_with_sign, self._stored_measures
        )
        delta = apply_weight(signed_cells, F.col("sign"), self._stored_measures).drop(
            "sign"
        )
        cells = roll_up(
            self._versions.read().unionByName(delta),
            self._dimensions,
            self._stored_measures,
        )
        self._applied.write(updates, version)
        self._versions.write(cells.filter(_FACT_ROWS.value() > 0))


def _deduplicate_by_key(
    changes: DataFrame,
    key: str | list[str],
    order: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    keys = [key] if isinstance(key, str) else key
    payload = F.struct(*(column for column in changes.columns if column not in keys))
    return (
        changes.groupBy(*keys)
        .agg(agg_func(payload, F.struct(*order)).alias("row"))
        .select(*keys, "row.*")
    )
