import json

import pytest

from starwright.functions.measures import Measure
from starwright.model import Dimension, Join, StarModel
from starwright.movies.model import WAREHOUSE_MODEL
from starwright.movies.star import star_from_exports
from starwright.operators.cube import Star
from starwright.plans import cubes, summaries
from starwright.session import map_concurrently
from starwright.sources.scratch import materialize
from tests.comparing import assert_same_rows, query_rows, read_csv_output

BILLION = 1_000_000_000

# Expected rows for the tiny catalog, computed by hand and listed in output order.
TINY_CUBES = {
    "year": [(8.5, 4 * BILLION, 2000), (6.0, 30, 2002)],
    "start_year": [(8.5, 4 * BILLION, 2000), (7.0, 5, None), (6.0, 30, 2002)],
    "is_adult": [(9.0, 2 * BILLION, True), (7.0, 2 * BILLION + 35, False)],
    "primary_title": [
        (8.0, 2 * BILLION, "Salt, Sea"),
        (7.5, 2 * BILLION + 30, "Echo"),
        (7.0, 5, "1984"),
    ],
    "original_title": [
        (9.0, 2 * BILLION, "Echo"),
        (8.0, 2 * BILLION, "Sél"),
        (7.0, 5, "1984"),
        (6.0, 30, "NA"),
    ],
    "genre_name": [(8.5, 4 * BILLION, "Drama"), (7.5, 2 * BILLION + 30, "Comedy")],
    "name": [(8.5, 8 * BILLION, "Sam Roe"), (6.0, 30, "Kit Poe")],
    "profession": [(8.5, 8 * BILLION, "actor"), (25 / 3, 6 * BILLION, "writer")],
}


@pytest.mark.parametrize("dimension", TINY_CUBES)
def test_tiny_catalog_cube_matches_expected_rows(spark, tiny_csv_dir, dimension):
    assert (
        star_from_exports(spark, tiny_csv_dir).cube([dimension]).collect()
        == TINY_CUBES[dimension]
    )


def test_warehouse_star_schema_supports_every_dimension_and_measure(spark, awkward_dir):
    source_star = star_from_exports(spark, awkward_dir)
    materialized_tables = map_concurrently(
        spark,
        lambda name: materialize(source_star.table(name)),
        source_star.other_tables,
    )
    warehouse_star = Star(WAREHOUSE_MODEL, materialized_tables.__getitem__)

    def assert_cubes_match(dimension):
        expected = source_star.cube([dimension]).collect()
        assert warehouse_star.cube([dimension]).collect() == expected
        assert_same_rows(
            warehouse_star.cube([dimension], ["average_rating"]).collect(),
            [(row[0], row[2]) for row in expected],
        )
        assert_same_rows(
            warehouse_star.cube([dimension], ["num_votes"]).collect(),
            [row[1:] for row in expected],
        )

    assert (
        len(
            map_concurrently(
                spark,
                assert_cubes_match,
                (dimension.name for dimension in WAREHOUSE_MODEL.dimensions),
            )
        )
        == 13
    )


def test_cube_is_sorted_by_measures_with_nulls_last_then_by_dimensions(
    spark, awkward_dir
):
    rows = cubes.cube_type_by_adult_by_year(spark, awkward_dir).collect()

    def sort_key(row):
        measure_keys = [(value is None, -(value or 0)) for value in row[:2]]
        return measure_keys + [(value is None, value) for value in row[2:]]

    assert rows[-1].average_rating is None
    assert rows == sorted(rows, key=sort_key)


@pytest.mark.parametrize(
    ("dimensions", "measures", "message"),
    [
        ([], None, "At least one dimension.*genre_name"),
        (["colour"], None, "Unknown dimension colour.*year, title_type"),
        (["bridge_movie_genres"], None, "Unknown dimension"),
        (["year"], ["budget"], "Unknown measure budget.*average_rating, num_votes"),
        (["year"], [], "At least one measure"),
    ],
)
def test_invalid_request_errors_list_valid_choices(
    spark, sample_dir, dimensions, measures, message
):
    with pytest.raises(ValueError, match=message):
        star_from_exports(spark, sample_dir).cube(dimensions, measures)


@pytest.mark.parametrize(
    "declare",
    [
        lambda: StarModel("fact", (Join("b", parent="a", key="id"),), (), ()),
        lambda: StarModel(
            "fact", (Join("a", "fact", "id"), Join("a", "fact", "id")), (), ()
        ),
        lambda: StarModel("fact", (), (Dimension("colour", "elsewhere"),), ()),
        lambda: StarModel(
            "fact", (), (Dimension("size", "fact"),), (Measure("size", "sum"),)
        ),
        lambda: Join("a", "fact", "id", kind="outer"),
        lambda: Measure("size", "median"),
    ],
)
def test_invalid_model_definitions_are_rejected(declare):
    with pytest.raises(ValueError):
        declare()


def test_exported_cube_preserves_sort_order_across_part_files(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    output_dir = tmp_path / "new" / "cube"
    cubes.export_cube(spark, sample_dir, ["year"], output=str(output_dir))
    result = (
        cubes.export_votes_by_name(spark, sample_dir, str(output_dir))
        .orderBy("position")
        .collect()
    )

    header, rows = read_csv_output(output_dir)
    assert len(list(output_dir.glob("part-*"))) > 1
    assert header == ["num_votes", "name"]
    assert [name or None for _, name in rows] == [row.name for row in result]
    assert [row.position for row in result] == list(range(1, len(rows) + 1))
    assert result == sorted(
        result, key=lambda row: (row.num_votes is None, -(row.num_votes or 0))
    )


def test_all_cubes_are_written_sorted(spark, tiny_csv_dir, tmp_path):
    cubes.export_all_cubes(spark, tiny_csv_dir, str(tmp_path))
    assert len(list(tmp_path.iterdir())) == 13
    assert read_csv_output(tmp_path / "name.csv") == (
        ["average_rating", "num_votes", "name"],
        [["8.5", "8000000000", "Sam Roe"], ["6.0", "30", "Kit Poe"]],
    )


def test_builds_cube_from_json_model(spark, awkward_dir, tmp_path):
    model = {
        "fact": "lineitem",
        "joins": [
            {
                "table": "orders",
                "parent": "lineitem",
                "parent_key": "l_orderkey",
                "key": "o_orderkey",
            }
        ],
        "dimensions": [{"name": "customer", "table": "orders", "column": "o_custkey"}],
        "measures": [{"name": "lines", "aggregate": "count"}],
    }
    (tmp_path / "model.json").write_text(json.dumps(model))
    cube_df = cubes.cube_from_model(
        spark, awkward_dir, str(tmp_path / "model.json"), ["customer"]
    )
    reference_sql = "SELECT count(*), o_custkey FROM lineitem JOIN orders ON l_orderkey = o_orderkey GROUP BY ALL"
    assert_same_rows(cube_df.collect(), query_rows(awkward_dir, reference_sql))


def test_rollup_reads_only_the_materialized_summary(spark, tiny_csv_dir, tmp_path):
    cube_df = summaries.cube_from_summary(
        spark, tiny_csv_dir, str(tmp_path / "summary")
    )
    assert all(f"{tmp_path}/summary/" in path for path in cube_df.inputFiles())
    assert_same_rows(
        cube_df.collect(),
        [
            ("actor", 2000, 4, 8.5, 8 * BILLION),
            ("writer", 2000, 3, 25 / 3, 6 * BILLION),
        ],
    )
