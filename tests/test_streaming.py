"""Test that streaming results are unaffected by incremental input and restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from starwright.movies.staged import open_batch
from starwright.movies.tables import BRIDGE_MOVIE_PRINCIPALS, DIM_MOVIE
from starwright.operators.loading import load_tables
from starwright.plain_sql import plain_sql
from starwright.sources.versions import VersionedDirectory
from starwright.sources.warehouse import Warehouse
from starwright.streaming import ingest, updates
from starwright.streaming.running import Pace
from tests.catalogs import (
    make_edge_case_rows,
    title,
    make_update,
    write_exports,
    write_files,
    write_table,
)
from tests.comparing import assert_matches_sql

ONE_FILE_AT_A_TIME = Pace(files_per_batch=1)


def run_with_restart(job, table, tmp_path):
    """Run a job on a table split into three files, adding the last between an injected failure and the restart."""
    rows = make_edge_case_rows(seed=11)
    first_batch, second_batch, third_batch = (
        rows[table][start::3] for start in range(3)
    )
    stream_input_dir = write_exports(
        tmp_path / "arriving", **{**rows, table: first_batch}
    )
    write_table(tmp_path / f"arriving/{table}_2.parquet", table, second_batch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job(stream_input_dir)
    write_table(
        tmp_path / f"arriving/{table}_3.parquet", table, third_batch + first_batch[:20]
    )
    return job(stream_input_dir), write_exports(tmp_path / "whole", **rows)


@pytest.mark.parametrize("after_publishing", [False, True])
@pytest.mark.parametrize(
    "job",
    [
        updates.stream_title_upsert,
        updates.stream_genre_cube,
        updates.stream_daily_updates,
    ],
)
def test_update_streams_resume(spark, tmp_path, stop_once, job, after_publishing):
    stop_once(
        VersionedDirectory,
        "publish",
        lambda _, version: version == 1,
        after=after_publishing,
    )
    result_df, full_input_dir = run_with_restart(
        lambda input_dir: job(
            spark, input_dir, str(tmp_path / "out"), ONE_FILE_AT_A_TIME
        ),
        "movie_updates",
        tmp_path,
    )
    assert_matches_sql(result_df, full_input_dir, plain_sql(job))


@pytest.mark.parametrize(
    ("step", "after"), [("append", False), ("append", True), ("set_aside", False)]
)
def test_credit_stream_resumes(spark, warehouse, tmp_path, stop_once, step, after):
    def load(input_dir):
        return ingest.stream_credit_load(
            spark, input_dir, warehouse.database, warehouse.location, ONE_FILE_AT_A_TIME
        )

    stop_once(Warehouse, step, after=after)
    result_df, full_input_dir = run_with_restart(load, "movie_principals", tmp_path)
    assert_matches_sql(result_df, full_input_dir, plain_sql(ingest.stream_credit_load))
    assert (
        warehouse.read(BRIDGE_MOVIE_PRINCIPALS).count()
        == result_df.filter("status = 'loaded'").count()
    )


def test_credit_statuses_use_selected_parent_tables_in_preloaded_warehouse(
    spark, tmp_path
):
    credits = [(1, "refused"), (2, "m1"), (3, "nowhere")]
    input_dir = write_exports(
        tmp_path,
        movies=[title("m1", 1), title("refused", 2, "19??")],
        movie_principals=credits,
    )
    batch = open_batch(spark, input_dir)
    for against_warehouse, expected_status in (
        (False, "loaded"),
        (True, "unknown_title"),
    ):
        warehouse = Warehouse.open(spark, None)
        load_tables(
            warehouse,
            {
                table: batch.tables[table]
                for table in (DIM_MOVIE, BRIDGE_MOVIE_PRINCIPALS)
            },
            "first",
        )
        warehouse_args = warehouse.database, warehouse.location
        status_df = ingest.stream_credit_load(
            spark, input_dir, *warehouse_args, against_warehouse=against_warehouse
        )
        assert [row.status for row in sorted(status_df.collect())] == [
            expected_status,
            "loaded",
            "unknown_title",
        ]


@pytest.fixture
def odd_credits_dir(tmp_path):
    """Write synthetic exports with duplicate, blank, orphaned and overlong IDs."""
    credits = [
        *[(1, "m1", 1, "p1", None, None, 7)] * 2,
        (2, None, 1, ""),
        *[(3, "p1", 1, "nobody")] * 2,
        (4, "m1", 2, "m1"),
        (5, "m3", 1, "p1", None, None, 1),
        (7, "m" * 256, 1, "p1"),
    ]
    movies = [
        title(tconst, i) for i, tconst in enumerate(["m1", "m2", "m2", "m3", "m3", ""])
    ]
    parent_tables = {
        "movies": movies,
        "person_names": [("p1",), ("",)],
        "professions": [(7, "actor")],
    }
    return write_exports(tmp_path / "in", **parent_tables, movie_principals=credits)


EDGE_CASE_CREDIT_STATUSES = [
    (1, "m1", "p1", "loaded"),
    (2, None, None, "loaded"),
    (3, "p1", "nobody", "unknown_title"),
    (4, "m1", "m1", "unknown_person"),
    (5, "m3", "p1", "unknown_profession"),
    (7, "m" * 256, "p1", "bad_value"),
]


def test_quarantine_does_not_recompute_credit_deduplication(
    spark, odd_credits_dir, monkeypatch, capsys
):
    original_set_aside = Warehouse.set_aside

    def explain_and_quarantine(self, table, rejected_df, load_id):
        rejected_df.explain()
        original_set_aside(self, table, rejected_df, load_id)

    monkeypatch.setattr(Warehouse, "set_aside", explain_and_quarantine)
    assert (
        sorted(ingest.stream_credit_load(spark, odd_credits_dir).collect())
        == EDGE_CASE_CREDIT_STATUSES
    )
    plan = capsys.readouterr().out
    assert "FileScan" in plan and "Aggregate" not in plan


def test_late_update_rewrites_only_affected_day(spark, tmp_path):
    input_dir = write_exports(
        tmp_path / "in",
        movie_updates=[make_update(day, "m1", hour=24 * day + 1) for day in range(5)],
    )
    updates.stream_daily_updates(spark, input_dir, str(tmp_path / "out"))
    write_table(
        tmp_path / "in/movie_updates_2.parquet",
        "movie_updates",
        [make_update(9, "m2", hour=2, received_hour=200)],
    )
    daily_stats_df = updates.stream_daily_updates(
        spark, input_dir, str(tmp_path / "out")
    )
    assert [row[2:] for row in sorted(daily_stats_df.collect())] == [(2, 2, 1)] + [
        (1, 1, 0)
    ] * 4
    assert spark.read.parquet(str(tmp_path / "out/table/v1")).count() == 1


def test_ingests_csv_files_incrementally(spark, tmp_path, stop_once):
    def run_ingest(csv_files):
        input_dir = write_files(tmp_path / "in", csv_files)
        return ingest.stream_csv_ingest(
            spark, input_dir, str(tmp_path / "out"), ONE_FILE_AT_A_TIME
        )

    stop_once(ingest, "_ingest_lines", after=True)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        # The third line is intentionally truncated.
        run_ingest(
            {"1.csv": "tconst,average_rating,num_votes\nm1,7.0,3\nm2\n\nm3,8.0,x\n"}
        )
    totals_df = run_ingest({"2.csv": "num_votes,tconst\n5,m4\n", "3.csv": "tconst\n"})

    assert sorted(totals_df.collect()) == [
        ("1.csv", 2, 1, 7.5, 3),
        ("2.csv", 1, 0, None, 5),
        ("3.csv", 0, 0, None, None),
    ]
    staged_df = spark.read.parquet(str(tmp_path / "out/staging")).select(
        "tconst", "line_no"
    )
    assert sorted(staged_df.collect()) == [("m1", 2), ("m3", 5), ("m4", 2)]
    assert spark.read.parquet(str(tmp_path / "out/quarantine")).drop(
        "batch"
    ).collect() == [("1.csv", 3, "m2")]
