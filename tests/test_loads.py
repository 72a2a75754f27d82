import pytest

from starwright.movies.star import star_from_warehouse
from starwright.movies.tables import (
    BRIDGE_MOVIE_GENRES,
    BRIDGE_MOVIE_PRINCIPALS,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_MOVIE_DATA,
    STAR_TABLES,
)
from starwright.operators import joins
from starwright.operators.loading import (
    load_rows,
    load_tables,
    load_tables_strictly,
    retry_orphans,
)
from starwright.plain_sql import plain_sql
from starwright.plans import cubes, loads, reports, staging
from starwright.sources.warehouse import Warehouse
from tests.catalogs import title, make_update, write_exports, write_files
from tests.comparing import assert_matches_sql, assert_same_rows, read_csv_output


def make_staged_rows(spark, table, *rows):
    """Build an all-string DataFrame for a table, padding short rows with nulls."""
    padded_rows = [(*row, *[None] * (len(table.columns) - len(row))) for row in rows]
    return spark.createDataFrame(
        padded_rows, ", ".join(f"{column} string" for column in table.columns)
    ).coalesce(1)


@pytest.fixture
def damaged_batch(spark):
    """Return a batch with a synthetic invalid row for each rejection reason."""
    bridge_rows = [("m1", "1")] * 3 + [
        ("m1", "1.0"),
        ("m2", "1"),
        ("m1", "99"),
        (None, "1"),
        (None, "99"),
        ("m1", "one"),
    ]
    return {
        BRIDGE_MOVIE_GENRES: make_staged_rows(spark, BRIDGE_MOVIE_GENRES, *bridge_rows),
        DIM_MOVIE: make_staged_rows(
            spark, DIM_MOVIE, ("m1", "b"), ("m1", "a"), ("m2", "x" * 256), ("", "a")
        ),
        DIM_GENRE: make_staged_rows(spark, DIM_GENRE, ("1", "Drama")),
    }


INVALID_BATCH_LOAD_RESULTS = [
    ("bridge_movie_genres", 9, 1, 3, 4, 1),
    ("dim_movie", 4, 1, 0, 2, 1),
    ("dim_genre", 1, 0, 0, 0, 1),
]


@pytest.mark.parametrize("broadcast_limit", [joins.MAX_BROADCAST_BYTES, 0])
def test_rows_are_rejected_by_first_failing_rule(
    warehouse, damaged_batch, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_limit)
    assert_same_rows(
        load_tables(warehouse, damaged_batch, "first").collect(),
        INVALID_BATCH_LOAD_RESULTS,
    )
    assert warehouse.read(BRIDGE_MOVIE_GENRES).collect() == [("m1", 1)]
    assert warehouse.read(DIM_MOVIE).select("movie_id", "title_type").collect() == [
        ("m1", "a")
    ]
    assert_same_rows(
        warehouse.quarantine(BRIDGE_MOVIE_GENRES)
        .select("movie_id", "genre_id", "status", "copies")
        .collect(),
        [
            ("m1", "1", "duplicate_key", 2),
            ("m1", "1.0", "duplicate_key", 1),
            ("m2", "1", "unknown_title", 1),
            ("m1", "99", "unknown_genre", 1),
            (None, "1", "null_key", 1),
            (None, "99", "unknown_genre", 1),
            ("m1", "one", "bad_value", 1),
        ],
    )


@pytest.mark.parametrize("after_append", [False, True])
def test_interrupted_load_resumes_without_duplicates(
    spark, warehouse, damaged_batch, stop_once, after_append
):
    stop_once(
        Warehouse, "append", lambda _, table, df: table is DIM_MOVIE, after=after_append
    )
    with pytest.raises(InterruptedError):
        load_tables(warehouse, damaged_batch, "first")

    # Simulate a restart: a new process would start with an empty catalog.
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    reopened = Warehouse(spark, warehouse.database, warehouse.location)
    assert_same_rows(
        load_tables(reopened, damaged_batch, "first").collect(),
        INVALID_BATCH_LOAD_RESULTS,
    )
    assert reopened.read(DIM_MOVIE).count() == reopened.read(DIM_GENRE).count() == 1
    assert reopened.quarantine(DIM_MOVIE).count() == 3


def test_load_scans_input_three_times(spark, warehouse, damaged_batch):
    bridge_df = damaged_batch[BRIDGE_MOVIE_GENRES]
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    batch = {
        **damaged_batch,
        BRIDGE_MOVIE_GENRES: bridge_df.mapInArrow(count_scans, bridge_df.schema),
    }
    assert_same_rows(
        load_tables(warehouse, batch, "first").collect(), INVALID_BATCH_LOAD_RESULTS
    )
    assert scan_count.value == 3


def test_load_does_not_read_back_appended_rows(spark, warehouse, stop_once):
    stop_once(Warehouse, "read", lambda _, table: warehouse.was_written(table))
    # The duplicate, null and unparseable keys are synthetic test data.
    genres_df = make_staged_rows(
        spark,
        DIM_GENRE,
        ("1", "Drama"),
        ("1", "Drama"),
        ("1", ""),
        ("2",),
        (None, "War"),
        ("x", "War"),
    )
    assert load_tables(warehouse, {DIM_GENRE: genres_df}, "first").collect() == [
        ("dim_genre", 6, 1, 0, 3, 2)
    ]
    assert spark.table(f"{warehouse.database}.dim_genre").count() == 2


def test_incremental_load_rejects_existing_keys(spark, warehouse):
    load_rows(
        warehouse,
        DIM_GENRE,
        make_staged_rows(spark, DIM_GENRE, ("1", "Drama")),
        "first",
    )
    load_stats = load_rows(
        warehouse,
        DIM_GENRE,
        make_staged_rows(spark, DIM_GENRE, ("1", "Other"), ("2", "Comedy")),
        "second",
    )
    assert (load_stats.rows_read, load_stats.bad_key, load_stats.rows_loaded) == (
        2,
        1,
        1,
    )
    assert sorted(spark.table(f"{warehouse.database}.dim_genre").collect()) == [
        (1, "Drama"),
        (2, "Comedy"),
    ]


def test_orphans_are_recovered_once_their_parent_arrives(
    spark, warehouse, damaged_batch
):
    load_tables(warehouse, damaged_batch, "first")
    warehouse.append(
        DIM_MOVIE, DIM_MOVIE.conform(make_staged_rows(spark, DIM_MOVIE, ("m2",)))
    )
    assert [retry_orphans(warehouse, BRIDGE_MOVIE_GENRES) for _ in range(2)] == [1, 0]
    assert sorted(warehouse.read(BRIDGE_MOVIE_GENRES).collect()) == [
        ("m1", 1),
        ("m2", 1),
    ]


def test_fact_table_enforces_unique_movie_id_and_fact_id(spark, warehouse):
    facts = [
        ("1", "m1"),
        ("2", "m1"),
        ("3", "m2"),
        ("3", "m3"),
        ("4", "m4", "1850"),
        (None, "m5"),
    ]
    batch = {
        DIM_MOVIE: make_staged_rows(
            spark, DIM_MOVIE, *[(f"m{number}",) for number in range(1, 6)]
        ),
        DIM_DATE: make_staged_rows(spark, DIM_DATE, ("2000", "2000")),
        FACT_MOVIE_DATA: make_staged_rows(spark, FACT_MOVIE_DATA, *facts),
    }
    assert ("fact_movie_data", 6, 0, 1, 3, 2) in load_tables(
        warehouse, batch, "first"
    ).collect()
    assert sorted(
        warehouse.read(FACT_MOVIE_DATA).select("fact_id", "movie_id").collect()
    ) == [(1, "m1"), (3, "m2")]


def test_strict_load_is_all_or_nothing_per_table_and_rejects_reloads(spark, warehouse):
    batch = {
        DIM_MOVIE: make_staged_rows(spark, DIM_MOVIE, ("m1",), ("m2",), ("m2",)),
        DIM_GENRE: make_staged_rows(spark, DIM_GENRE, ("1", "Drama")),
        BRIDGE_MOVIE_GENRES: make_staged_rows(spark, BRIDGE_MOVIE_GENRES, ("m1", "1")),
    }
    rejected = ("dim_movie", 3, 2, "refused", 0)
    blocked = ("bridge_movie_genres", 1, 0, "blocked", 0)
    assert load_tables_strictly(warehouse, batch).collect() == [
        rejected,
        ("dim_genre", 1, 0, "loaded", 1),
        blocked,
    ]
    assert load_tables_strictly(warehouse, batch).collect() == [
        rejected,
        ("dim_genre", 1, 1, "refused", 0),
        blocked,
    ]
    assert [warehouse.read(table).count() for table in batch] == [0, 1, 0]


def test_staging_with_keep_cells_matches_direct_load_rejections(
    spark, awkward_dir, tmp_path
):
    staging.build_star(spark, awkward_dir, str(tmp_path), keep_cells=True)
    assert_matches_sql(
        loads.load_warehouse(spark, str(tmp_path)),
        awkward_dir,
        plain_sql(loads.load_warehouse),
    )


def test_incomplete_staged_star_schema_is_rejected(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks dim_movie, dim_person"):
        loads.load_warehouse(
            spark, write_files(tmp_path, {"dim_genre.csv": "genre_id,genre_name\n"})
        )


def test_late_arriving_titles_must_pass_value_checks(spark, warehouse, tmp_path):
    input_dir = write_exports(
        tmp_path / "in",
        movies=[title("m1", 1), title("refused", 2, "19??")],
        genres=[(1, "Drama")],
        movie_genres=[
            (movie_id, 1) for movie_id in ("long", "votes", "refused", "mended")
        ],
        movie_updates=[
            make_update(1, "long", 1, primary_title="x" * 256),
            make_update(2, "votes", 1, num_votes=2**31),
            make_update(3, "refused", 1),
            make_update(4, "mended", 1, start_year="19??"),
            make_update(5, "mended", 2, start_year="2040"),
        ],
    )
    loads.load_late_titles(spark, input_dir, warehouse.database, warehouse.location)
    years_df = star_from_warehouse(warehouse).detail(["movie_id"], ["year"])
    assert sorted(years_df.collect()) == [("m1", 2000), ("mended", 2040)]
    assert warehouse.read(DIM_MOVIE).count() == 2
    assert warehouse.read(BRIDGE_MOVIE_GENRES).collect() == [("mended", 1)]


def test_database_is_rebuilt_only_on_request(spark, warehouse, tmp_path):
    def load_genres(dir_name, content, **options):
        input_dir = write_files(
            tmp_path / dir_name,
            {"DimGenre.csv": f"genreName,extra,genreId\n{content}\n"},
        )
        loads.load_warehouse(
            spark,
            input_dir,
            warehouse.database,
            warehouse.location,
            partial=True,
            **options,
        )
        return sorted(spark.table(f"{warehouse.database}.dim_genre").collect())

    assert load_genres("first", "Drama,x,1") == [(1, "Drama")]
    assert load_genres("second", "Comedy,x,2") == [(1, "Drama"), (2, "Comedy")]
    assert load_genres("third", "Western,x,1", rebuild=True) == [(1, "Western")]


def test_database_with_unrelated_table_is_not_dropped(spark, warehouse):
    warehouse.create(DIM_GENRE)
    spark.range(1).write.saveAsTable(f"{warehouse.database}.notes")
    with pytest.raises(ValueError, match="would delete notes"):
        warehouse.drop()
    assert spark.table(f"{warehouse.database}.notes").count() == 1


def test_incoming_files_are_appended_once(spark, tiny_csv_dir, warehouse, tmp_path):
    # The last line is intentionally truncated.
    landing_dir = write_files(
        tmp_path / "in", {"1.csv": "is_adult,tconst\nTrue,n1\nFalse,n1\n0,m1\n0\n"}
    )

    def load_files():
        statuses_df = loads.load_table(
            spark, tiny_csv_dir, warehouse.database, warehouse.location, landing_dir
        )
        return [row.status for row in statuses_df.orderBy("line_no").collect()]

    assert load_files() == ["loaded", "duplicate_key", "duplicate_key", "malformed"]
    assert sorted(
        row.line_text for row in warehouse.quarantine(DIM_MOVIE).collect()
    ) == ["0", "0,m1", "False,n1"]
    assert load_files() == [
        "duplicate_key",
        "duplicate_key",
        "duplicate_key",
        "malformed",
    ]
    movies_df = warehouse.read(DIM_MOVIE)
    assert movies_df.count() == 5
    assert movies_df.filter("movie_id = 'n1'").first().is_adult is True


def test_pipeline_resumes_after_interruption(
    spark, awkward_dir, warehouse, tmp_path, stop_once
):
    def run_pipeline():
        return loads.raw_to_reports(
            spark,
            awkward_dir,
            warehouse.database,
            str(tmp_path / "out"),
            warehouse.location,
        )

    stop_once(
        Warehouse, "append", lambda _, table, df: table is FACT_MOVIE_DATA, after=True
    )
    with pytest.raises(InterruptedError):
        run_pipeline()
    result_df = run_pipeline()
    assert_matches_sql(result_df, awkward_dir, plain_sql(loads.raw_to_reports))
    report_rows = [
        (year, float(rating) if rating else None)
        for year, rating in read_csv_output(tmp_path / "out/4.csv")[1]
    ]
    assert_same_rows(
        report_rows,
        result_df.filter("task = 4").select("group_value", "average_rating").collect(),
    )


def test_pipeline_joins_credits_once_for_reports_and_result(
    spark, awkward_dir, warehouse, tmp_path, monkeypatch
):
    original_read = Warehouse.read
    tables_read_after_load = []

    def read_spy(self, table):
        if self.was_written(table):
            tables_read_after_load.append(table)
        return original_read(self, table)

    monkeypatch.setattr(Warehouse, "read", read_spy)
    result_df = loads.raw_to_reports(
        spark,
        awkward_dir,
        warehouse.database,
        str(tmp_path / "run"),
        warehouse.location,
    )
    assert tables_read_after_load.count(BRIDGE_MOVIE_PRINCIPALS) == 1
    assert not any("/tables/" in path for path in result_df.inputFiles())
    assert_matches_sql(result_df, awkward_dir, plain_sql(loads.raw_to_reports))

    reports.report_batch(
        spark,
        None,
        ["all"],
        str(tmp_path / "apart"),
        warehouse.database,
        warehouse.location,
    )
    for name in (
        f"{number}{suffix}.csv" for number in range(1, 6) for suffix in ("", "_chart")
    ):
        assert read_csv_output(tmp_path / "run" / name) == read_csv_output(
            tmp_path / "apart" / name
        )


def test_query_on_uninitialized_warehouse_raises(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="no warehouse"):
        cubes.export_all_cubes(
            spark, None, database=warehouse.database, location=warehouse.location
        )


def test_names_with_sql_injection_or_path_traversal_are_rejected(spark, warehouse):
    with pytest.raises(ValueError, match="database name"):
        Warehouse(spark, "a`; b")
    with pytest.raises(ValueError, match="load id"):
        load_rows(warehouse, DIM_GENRE, make_staged_rows(spark, DIM_GENRE), "../up")
