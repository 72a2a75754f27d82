"""Check that sketch-based estimates stay within their error bounds of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right

import pytest

from starwright.movies.exports import EXPORTS
from starwright.plans import genres, quality
from tests.catalogs import crews_as_exports, write_exports
from tests.comparing import assert_same_rows, connect, query_rows


@pytest.fixture(params=["larger_sample_dir", "awkward_dir", "empty_dir"])
def input_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_people_per_genre_year(spark, input_dir):
    exact = query_rows(
        input_dir,
        """
        SELECT genre_name, start_year, count(DISTINCT person_id)
        FROM title_genres JOIN credits USING (movie_id)
        WHERE start_year IS NOT NULL AND person_id IS NOT NULL
        GROUP BY genre_name, ROLLUP (start_year)
        """,
    )
    rows = genres.approx_people_per_genre_year(spark, input_dir).collect()
    estimates = {row[:2]: row.person_estimate for row in rows}
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.05, abs=2
    )


def test_approx_genre_quantiles(spark, input_dir):
    exact = query_rows(
        input_dir,
        """
        SELECT genre_name, name, list(value ORDER BY value)
        FROM (UNPIVOT title_genres ON runtime_minutes, average_rating, num_votes)
        GROUP BY ALL
        """,
    )
    estimates = {
        row[:2]: row
        for row in genres.approx_genre_quantiles(spark, input_dir).collect()
    }
    assert len(estimates) == len(exact)
    for genre, measure, sorted_values in exact:
        row, size = estimates[genre, measure], len(sorted_values)
        assert row.value_count == size
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = range(
                bisect_left(sorted_values, estimate) + 1,
                bisect_right(sorted_values, estimate) + 1,
            )
            assert any(abs(rank - quantile * size) <= size / 200 + 1 for rank in ranks)


def test_approx_busiest_people(spark, input_dir):
    exact_sql = """
        SELECT person_id, count(*) FROM credits WHERE person_id IS NOT NULL GROUP BY person_id
        QUALIFY 500 * count(*) >= sum(count(*)) OVER ()
    """
    assert_same_rows(
        quality.approx_busiest_people(spark, input_dir).collect(),
        query_rows(input_dir, exact_sql),
    )


def test_approx_busiest_people_when_cardinality_exceeds_sketch_capacity(
    spark, tmp_path
):
    credits = {
        "hub": 6000,
        "just_in": 1000,
        "well_below": 700,
        **{f"p{n}": 1 for n in range(12_300)},
    }
    crew = [person for person, count in credits.items() for _ in range(count)]
    random.Random(0).shuffle(crew)
    input_dir = write_exports(tmp_path, **crews_as_exports({"t": crew}))
    estimates = dict(
        quality.approx_busiest_people(spark, input_dir, one_in=20).collect()
    )
    assert estimates.keys() == {"hub", "just_in"}
    assert all(
        credits[person] <= estimate <= credits[person] + 250
        for person, estimate in estimates.items()
    )


def is_blank(value):
    return math.isnan(value) if isinstance(value, float) else value in (None, "")


def test_approx_input_profile(spark, input_dir):
    profile = {
        row[:2]: row[2:]
        for row in quality.approx_input_profile(spark, input_dir).collect()
    }
    assert profile.keys() == {
        (export.name, column) for export in EXPORTS for column in export.columns
    }
    connection = connect(input_dir)
    for (table, column), (*exact_stats, distinct_estimate) in profile.items():
        values = [
            row[0]
            for row in connection.execute(f"SELECT {column} FROM {table}").fetchall()
        ]
        non_blank = [value for value in values if not is_blank(value)]
        max_length = max(
            (len(value) for value in values if isinstance(value, str)), default=None
        )
        null_marker_count = values.count("\\N") + values.count("NULL")
        assert exact_stats == [
            len(values),
            len(values) - len(non_blank),
            null_marker_count,
            max_length,
        ]
        assert distinct_estimate == pytest.approx(len(set(non_blank)), rel=0.05, abs=2)
