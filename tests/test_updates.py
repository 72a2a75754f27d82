import random
from datetime import timedelta
from itertools import groupby

import pytest

from starwright.functions.measures import values
from starwright.movies.exports import read_updates
from starwright.movies.maintenance import merge_titles, seed_titles
from starwright.movies.model import TITLE_MEASURES
from starwright.movies.star import star_from_exports, parse_title_updates
from starwright.movies.subsets import remove_titles
from starwright.movies.tables import DIM_DATE, DIM_MOVIE, FACT_MOVIE_DATA, TITLES
from starwright.operators import changes
from starwright.operators.changes import (
    LatestChangesTable,
    IncrementalCube,
    latest_per_key,
    upsert,
)
from starwright.operators.history import assign_range_slices, build_version_history
from starwright.plans import updates
from starwright.sources.versions import VersionedDirectory
from starwright.sources.warehouse import Warehouse
from tests.catalogs import NEW_YEAR, title, make_update, write_exports
from tests.comparing import assert_same_rows

MOVIES = [title("m2", 10, "2000", 5.0), title("m1", 20, "2001", 6.0)]
UPDATES = [
    make_update(1, "m1", hour=5, start_year="2000", average_rating=8.0),
    make_update(2, "z", hour=1, received_hour=9, start_year="2001", average_rating=1.0),
    *[make_update(3, "z", hour=2, start_year="2032", average_rating=2.0)] * 2,
    make_update(4, "a", hour=3, average_rating=3.0),
    make_update(5, "", hour=4),
]


@pytest.fixture
def input_dir(tmp_path):
    return write_exports(tmp_path / "in", movies=MOVIES, movie_updates=UPDATES)


def collect_facts(warehouse):
    return sorted(
        warehouse.read(FACT_MOVIE_DATA)
        .select("fact_id", "movie_id", "average_rating")
        .collect()
    )


def test_appends_new_titles_exactly_once_after_interruption(
    spark, input_dir, warehouse, stop_once
):
    def append():
        return updates.append_new_titles(
            spark, input_dir, warehouse.database, warehouse.location
        )

    stop_once(Warehouse, "append", lambda _, table, df: table is FACT_MOVIE_DATA)
    with pytest.raises(InterruptedError):
        append()
    assert append().count() == 2
    assert sorted(
        warehouse.quarantine(TITLES).select("update_id", "status", "copies").collect()
    ) == [
        (1, "known_title", 1),
        (2, "later_update", 1),
        (3, "repeated_delivery", 1),
        (5, "null_key", 1),
    ]
    assert append().count() == 0
    assert warehouse.quarantine(TITLES).count() == 4
    assert collect_facts(warehouse) == [
        (1, "m2", 5.0),
        (2, "m1", 6.0),
        (3, "z", 2.0),
        (4, "a", 3.0),
    ]
    assert warehouse.read(DIM_MOVIE).count() == 4
    assert sorted(row.year for row in warehouse.read(DIM_DATE).collect()) == list(
        range(1995, 2038)
    )


def test_deleted_title_is_reinserted_only_by_newer_change(
    spark, input_dir, warehouse, tmp_path
):
    seed_titles(warehouse, input_dir)
    merge_titles(warehouse, read_updates(spark, input_dir))
    remove_titles(warehouse, "movie_id IN ('m1', 'a')")
    next_batch_dir = write_exports(
        tmp_path / "later",
        movie_updates=[*UPDATES, make_update(6, "a", hour=8, average_rating=4.0)],
    )
    merge_titles(warehouse, read_updates(spark, next_batch_dir))
    assert collect_facts(warehouse) == [(1, "m2", 5.0), (4, "z", 2.0), (5, "a", 4.0)]
    assert sorted(row.movie_id for row in warehouse.read(DIM_MOVIE).collect()) == [
        "a",
        "m2",
        "z",
    ]


def test_rating_update_does_not_rewrite_title_dimension_files(
    spark, input_dir, warehouse, tmp_path
):
    seed_titles(warehouse, input_dir)
    merge_titles(warehouse, read_updates(spark, input_dir))
    title_files = set(warehouse.read(DIM_MOVIE).inputFiles())
    next_batch_dir = write_exports(
        tmp_path / "later",
        movie_updates=[make_update(6, "a", hour=8, average_rating=4.0)],
    )
    merge_titles(warehouse, read_updates(spark, next_batch_dir))
    assert collect_facts(warehouse) == [
        (1, "m2", 5.0),
        (2, "m1", 8.0),
        (3, "a", 4.0),
        (4, "z", 2.0),
    ]
    assert set(warehouse.read(DIM_MOVIE).inputFiles()) == title_files


@pytest.mark.parametrize(
    ("marker", "after"), [(0, False), (0, True), (1, False), (1, True)]
)
def test_interrupted_merge_is_atomic_across_tables(
    spark, input_dir, warehouse, stop_once, marker, after
):
    def get_row_counts():
        return [
            warehouse.read(table).count()
            for table in (DIM_DATE, DIM_MOVIE, FACT_MOVIE_DATA)
        ]

    seed_titles(warehouse, input_dir)
    stop_once(
        VersionedDirectory,
        "publish",
        lambda _, version, *args: version == marker,
        after,
    )
    with pytest.raises(InterruptedError):
        updates.upsert_titles(spark, input_dir, warehouse.database, warehouse.location)
    assert get_row_counts() == ([43, 4, 4] if marker and after else [12, 2, 2])
    updates.upsert_titles(spark, input_dir, warehouse.database, warehouse.location)
    assert get_row_counts() == [43, 4, 4]


def test_merge_preserves_fact_ids_and_skips_writes_for_duplicate_or_stale_changes(
    spark, input_dir, warehouse, tmp_path
):
    def merge(batch_dir):
        updates.upsert_titles(spark, batch_dir, warehouse.database, warehouse.location)
        return collect_facts(warehouse), sorted((tmp_path / "warehouse").rglob("*"))

    merged_facts, written_paths = merge(input_dir)
    assert merged_facts == [
        (1, "m2", 5.0),
        (2, "m1", 8.0),
        (3, "a", 3.0),
        (4, "z", 2.0),
    ]
    stale_updates = [make_update(9, "m1", hour=4, average_rating=1.0), *UPDATES]
    assert merge(
        write_exports(tmp_path / "later", movies=MOVIES, movie_updates=stale_updates)
    ) == (merged_facts, written_paths)
    assert warehouse.read(DIM_DATE).count() == 2038 - 1995


def test_seeding_preserves_existing_titles(spark, input_dir, warehouse):
    existing_df = (
        star_from_exports(spark, input_dir).table("dim_movie").replace("m1", "earlier")
    )
    warehouse.append(DIM_MOVIE, existing_df)
    seed_titles(warehouse, input_dir)
    assert sorted(row.movie_id for row in warehouse.read(DIM_MOVIE).collect()) == [
        "earlier",
        "m2",
    ]


def test_cube_refresh_is_idempotent(spark, input_dir, tmp_path):
    def refresh():
        rows = updates.refresh_year_cube(
            spark, input_dir, str(tmp_path / "cube")
        ).collect()
        return {
            row.start_year: (row.old_titles, row.new_titles, row.new_rating)
            for row in rows
        }

    assert refresh() == {
        2000: (1, 2, 6.5),
        2001: (1, 0, None),
        2032: (0, 1, 2.0),
        None: (0, 1, 3.0),
    }
    assert refresh() == {2000: (2, 2, 6.5), 2032: (1, 1, 2.0), None: (1, 1, 3.0)}


def test_incremental_cube_matches_full_rebuild_after_interruption(
    spark, awkward_dir, tmp_path, stop_once, monkeypatch
):
    monkeypatch.setattr(changes, "_VERSIONS_PER_SNAPSHOT", 2)
    star = star_from_exports(spark, awkward_dir)
    changes_df = parse_title_updates(read_updates(spark, awkward_dir))
    dimensions = ["year", "genre_name"]
    cube = IncrementalCube(star, str(tmp_path), "movie_id", dimensions, TITLE_MEASURES)
    cube.apply(changes_df.filter("update_id < 20"))
    stop_once(VersionedDirectory, "publish")
    with pytest.raises(InterruptedError):
        cube.apply(changes_df.filter("update_id >= 50"))
    for batch_filter in ("update_id < 35", "update_id < 50", "update_id >= 50"):
        cube.apply(changes_df.filter(batch_filter))

    current_df = upsert(
        star.table("titles"), latest_per_key(changes_df, "movie_id"), "movie_id"
    )
    rebuilt_df = (
        star.with_fact(current_df)
        .cells(dimensions, TITLE_MEASURES)
        .select(*dimensions, *values(TITLE_MEASURES))
    )
    assert set(cube.read().collect()) == set(rebuilt_df.collect())


def test_preserves_latest_changes_across_snapshots(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(changes, "_VERSIONS_PER_SNAPSHOT", 2)
    table = LatestChangesTable(spark, str(tmp_path), "key")
    for batch in (
        [("a", 5, 1), ("b", 1, 2)],
        [("b", 1, 3)],
        [("a", 4, 9), ("d", 1, 5)],
        [("c", 1, 4), ("b", 1, 2)],
    ):
        table.merge(
            spark.createDataFrame(batch, "key string, changed_at int, update_id int")
        )
    assert sorted(table.read().collect()) == [
        ("a", 5, 1),
        ("b", 1, 3),
        ("c", 1, 4),
        ("d", 1, 5),
    ]
    assert {path.split("/")[-2] for path in table.read().inputFiles()} == {"v2", "v3"}


def test_version_history_merges_across_slices_for_burst_within_one_hour(spark):
    rng = random.Random(3)
    start = NEW_YEAR.replace(tzinfo=None)
    states, expected = [], []
    for key, num_updates in {"busy": 400, "sparse": 40, "quiet": 5}.items():
        timestamps = [
            None,
            *(
                start + timedelta(seconds=offset)
                for offset in sorted(rng.sample(range(3_000), num_updates))
            ),
        ]
        ordered_values = [None]
        for _ in range(num_updates):
            ordered_values.append(
                rng.choice([1, 2, None]) if rng.random() < 0.3 else ordered_values[-1]
            )
        states += [(key, ts, value) for ts, value in zip(timestamps, ordered_values)]
        version_starts = [
            next(run)
            for _, run in groupby(
                zip(timestamps, ordered_values), key=lambda state: state[1]
            )
        ]
        end_times = [ts for ts, _ in version_starts[1:]] + [None]
        expected += [
            (key, n, ts, end, value)
            for n, ((ts, value), end) in enumerate(
                zip(version_starts, end_times), start=1
            )
        ]

    df = spark.createDataFrame(states, "key string, time timestamp, value int")
    slice_counts = (
        assign_range_slices(df.withColumnRenamed("time", "valid_from"), "key")
        .groupBy("slice")
        .count()
        .collect()
    )
    assert max(row_count for _, row_count in slice_counts) < 100
    assert_same_rows(
        build_version_history(df, "key", "time", ["value"]).collect(), expected
    )
