"""Test jobs on small catalogs against expected rows computed by hand, independently of the SQL statements."""

from datetime import date
from math import sqrt

import pytest

from starwright.plans import genres, people, quality, summaries, updates
from tests.catalogs import title, make_update, write_exports
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def catalog(tmp_path_factory):
    # The duplicate links, orphaned foreign keys and invalid values are intentional test data.
    return write_exports(
        tmp_path_factory.mktemp("by_hand"),
        movies=[
            title(
                "a",
                1,
                "1999",
                8.0,
                title_type="film",
                runtime_minutes="100",
                num_votes=10,
            ),
            title(
                "b",
                2,
                "2001",
                5.0,
                title_type="film",
                runtime_minutes="130",
                num_votes=20,
            ),
            title("c", 3, "19??", None, end_year="4300000000"),
        ],
        genres=[(1, "Drama"), (2, "Comedy")],
        movie_genres=[("a", 1), ("a", 1), ("b", 1), ("b", 2), ("new", 2), (None, 9)],
        person_names=[("p", "Pat", "1950"), ("q", "Quinn", "1970")],
        professions=[(1, "actor"), (2, "x" * 256)],
        name_professions=[("q", 1)],
        movie_principals=[
            (1, "a", 1, "p"),
            (2, "b", 2, "p"),
            (3, "b", 1, "q"),
            (4, "b", 3, "q"),
            (5, "c", 1, "gone"),
        ],
        movie_updates=[
            make_update(1, "a", hour=1, average_rating=2.0),
            make_update(2, "new", hour=24 * 40, num_votes=7),
        ],
    )


EXPECTED = {
    quality.check_primary_key: [
        ("movie_genres", "a", "1", "duplicate_key", 2),
        ("movie_genres", None, "9", "null_key", 1),
    ],
    quality.check_foreign_key: [
        ("movie_genres", "tconst", "new", 1),
        ("movie_genres", "genre_id", "9", 1),
        ("movie_principals", "nconst", "gone", 1),
    ],
    quality.check_column_domain: [
        ("movies", "c", "start_year", "not_a_number"),
        ("movies", "c", "end_year", "out_of_range"),
        ("professions", "2", "profession", "too_long"),
    ],
    quality.cube_coverage: [
        ("year", 2, 1, 2, 30, 30),
        ("genre", 2, 1, 4, 30, 60),
        ("person", 2, 1, 4, 30, 70),
        ("profession", 1, 2, 2, 20, 40),
    ],
    genres.genre_pairs: [("Comedy", "Drama", 1, 1.0, 5.0)],
    genres.runtime_rating_correlation: [
        ("Drama", 3, -1.0, -0.1),
        ("Comedy", 1, None, None),
    ],
    people.birth_year_rating_correlation: [(4, -1 / sqrt(3), -1 / sqrt(3))],
    people.person_careers: [
        ("p", "Pat", 2, 1999, 2001, 6.5, 30, "a"),
        ("q", "Quinn", 1, 2001, 2001, 5.0, 20, "b"),
    ],
    summaries.title_wide_table: [
        ("a", None, 1999, 8.0, 10, "Drama", 1, "Pat"),
        ("b", None, 2001, 5.0, 20, "Comedy|Drama", 2, "Quinn"),
        ("c", None, None, None, None, None, 0, None),
    ],
    summaries.credit_wide_table: [
        (key, "b", "film", 2001, 5.0, 20, "q", "Quinn", 1970, "actor") for key in (3, 4)
    ],
    updates.genre_cube_by_month_end: [
        (date(2026, 1, 1), "Drama", 3, 3.0, 20),
        (date(2026, 1, 1), "Comedy", 1, 5.0, 20),
        (date(2026, 2, 1), "Drama", 3, 3.0, 20),
        (date(2026, 2, 1), "Comedy", 2, 5.0, 27),
    ],
}


@pytest.mark.parametrize("job", EXPECTED)
def test_job_returns_expected_rows(spark, catalog, job):
    assert_same_rows(job(spark, catalog).collect(), EXPECTED[job])


def test_subtotals_do_not_double_count_multi_genre_titles(spark, catalog):
    assert_same_rows(
        summaries.cube_with_subtotals(spark, catalog)
        .filter("rolled_up IN (3, 6, 7)")
        .drop("title_type")
        .collect(),
        [
            (3, "Drama", None, 2, 6.5, 30),
            (3, "Comedy", None, 1, 5.0, 20),
            (6, None, 1990, 1, 8.0, 10),
            (6, None, 2000, 1, 5.0, 20),
            (6, None, None, 1, None, None),
            (7, None, None, 3, 6.5, 30),
        ],
    )


def test_moving_rating_averages_genre_links_over_five_year_window(spark, catalog):
    drama_rows = (
        genres.genre_rating_trend(spark, catalog)
        .filter("genre_name = 'Drama'")
        .orderBy("year")
        .collect()
    )
    assert [row.year for row in drama_rows] == list(range(1994, 2007))
    assert [row.moving_rating for row in drama_rows] == [
        *[None] * 5,
        8.0,
        8.0,
        7.0,
        7.0,
        7.0,
        5.0,
        5.0,
        None,
    ]
