import pytest

from starwright.movies.tables import (
    BRIDGE_MOVIE_PRINCIPALS,
    BRIDGE_PRINCIPAL_CHARACTERS,
    DIM_PERSON,
    FACT_MOVIE_DATA,
)
from starwright.plans import cubes, reports, reshaping
from starwright.sources.versions import VersionedDirectory
from tests.catalogs import title, write_exports

# All entries after the first three are intentionally malformed.
ROLE_LISTS = [
    r' [ "Zoë" , "", "A \"B\"", "Zoë"]',
    "[]",
    "\\N",
    "['A']",
    '["A",1]',
    '["A",]',
    '["A"] x',
    '["\t"]',
]


@pytest.fixture
def input_dir(tmp_path):
    credits = [(1, "adult", "only"), (2, "adult", "both"), (3, "kept", "both")]
    credits += [(4, "adult", "unknown"), (5, "odd", "far")]
    return write_exports(
        tmp_path / "in",
        movies=[
            title("adult", 1, is_adult=2),
            title("kept", 2, "1990", 7.0, is_adult=0),
            title("odd", 3, rating=1.0),
        ],
        person_names=[("only",), ("both",), ("idle",), ("far",)],
        movie_principals=[
            (principal_id, movie_id, 1, person_id, None, '["Hero"]')
            for principal_id, movie_id, person_id in credits
        ],
        name_professions=[
            ("only", 1),
            ("only", 1),
            ("unknown", 1),
            ("both", 1),
            ("both", 9),
        ],
        professions=[(1, "actor"), (2, "unused")],
        genres=[(1, "Drama")],
        movie_genres=[("kept", 1), ("kept", 1), ("adult", 1)],
    )


def test_explodes_role_lists_and_quarantines_malformed_rows(spark, warehouse, tmp_path):
    credits = [
        (principal_id, "m1", 1, "", None, roles)
        for principal_id, roles in enumerate(ROLE_LISTS)
    ] * 2
    input_dir = write_exports(tmp_path / "in", movie_principals=credits)
    for _ in range(2):
        roles_df = reshaping.build_character_dimension(
            spark, input_dir, warehouse.database, warehouse.location
        )
    assert sorted(roles_df.drop("principal_id", "movie_id").collect()) == [
        (1, None, 2, "Zoë"),
        (3, None, 1, 'A "B"'),
        (4, None, 2, "Zoë"),
    ]
    assert sorted(
        row.principal_id
        for row in warehouse.quarantine(BRIDGE_MOVIE_PRINCIPALS).collect()
    ) == list("34567")


def test_cube_groups_by_character_and_community(spark, input_dir):
    cube_df = cubes.export_cube(
        spark, input_dir, ["character_name", "community_id"], "average_rating"
    )
    assert sorted(cube_df.collect()) == [
        (1.0, "Hero", "far", 2),
        (pytest.approx(17 / 3), "Hero", "both", 1),
    ]


def test_delete_is_atomic_and_idempotent(spark, input_dir, warehouse, stop_once):
    def delete():
        counts_df = reshaping.delete_adult_titles(
            spark, input_dir, warehouse.database, warehouse.location
        )
        return [row.rows_deleted for row in counts_df.collect()]

    reshaping.build_character_dimension(
        spark, input_dir, warehouse.database, warehouse.location
    )
    stop_once(VersionedDirectory, "publish", lambda _, version, note: version == 2)
    with pytest.raises(InterruptedError):
        delete()
    assert delete() == [1, 1, 1, 3, 1, 2]
    assert delete() == [0] * 6
    assert sorted(
        warehouse.read(FACT_MOVIE_DATA).select("fact_id", "movie_id").collect()
    ) == [(2, "kept"), (3, "odd")]
    assert sorted(row.person_id for row in warehouse.read(DIM_PERSON).collect()) == [
        "both",
        "far",
        "idle",
    ]
    assert sorted(
        row.principal_id
        for row in warehouse.read(BRIDGE_PRINCIPAL_CHARACTERS).collect()
    ) == [3, 5]


def test_data_mart_overwrites_previous_extract_and_is_queryable_without_exports(
    spark, input_dir, warehouse
):
    warehouse_kwargs = {"database": warehouse.database, "location": warehouse.location}
    reshaping.extract_data_mart(spark, input_dir, "is_adult", **warehouse_kwargs)
    keys_df = reshaping.extract_data_mart(
        spark, input_dir, "start_year < 2000", **warehouse_kwargs
    )
    assert keys_df.count() == 8 + 11
    assert warehouse.read(FACT_MOVIE_DATA).first().fact_id == 2
    cube_df = cubes.warehouse_cube(
        spark,
        None,
        ["year", "genre_name", "profession"],
        ["average_rating"],
        **warehouse_kwargs
    )
    assert cube_df.collect() == [(7.0, 1990, "Drama", "actor")]
    assert all("/warehouse/" in path for path in cube_df.inputFiles())
    assert reports.report_batch(spark, None, ["1"], **warehouse_kwargs).collect() == [
        (1, "Drama", 7.0, None)
    ]
