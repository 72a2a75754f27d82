import re
from decimal import ROUND_HALF_EVEN, Decimal

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.functions.cells import to_integer
from starwright.functions.labels import format_label
from starwright.functions.measures import Measure
from starwright.movies.links import genre_sets
from starwright.movies.star import star_from_exports
from starwright.operators.cube import aggregate
from starwright.schema import FLAG, INTEGER, NOTE, REAL, TEXT, Table
from tests.catalogs import write_exports


def whole_number(text):
    if (
        re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text)
        and -(2**31) <= int(Decimal(text.strip())) < 2**31
    ):
        return int(Decimal(text.strip()))
    return None


@given(st.lists(st.text(" +-.019e\n", max_size=12), min_size=200, max_size=300))
@example(
    [
        "2147483647.9",
        "2147483648",
        "-2147483648.9",
        "-0.5",
        "0000000000001999",
        "1999\n",
        "１９９９",
    ]
)
def test_to_integer_parses_plain_decimals_and_truncates_toward_zero(spark, texts):
    df = spark.createDataFrame([(text,) for text in texts], "cell string")
    assert [row[0] for row in df.select(to_integer(F.col("cell"))).collect()] == list(
        map(whole_number, texts)
    )


@pytest.mark.parametrize(
    ("domain", "cell_type", "readings"),
    [
        (
            TEXT,
            "string",
            {"NULL": ("NULL", None), "": (None, None), "😀" * 255: ("😀" * 255, None)},
        ),
        (TEXT, "double", {1.5: ("1.5", None), float("nan"): (None, None)}),
        (
            NOTE,
            "string",
            {
                "\\N": (None, None),
                " \\N": (" \\N", None),
                "x" * 256: ("x" * 256, "too_long"),
            },
        ),
        (
            INTEGER,
            "string",
            {
                "NULL": (None, None),
                "19??": (None, "not_a_number"),
                "9" * 30: (None, "out_of_range"),
            },
        ),
        (
            INTEGER,
            "double",
            {
                95.75: (95, None),
                float("nan"): (None, None),
                3e9: (None, "out_of_range"),
            },
        ),
        (
            REAL,
            "string",
            {" 7.5 ": (7.5, None), "NaN": (None, None), "7,5": (None, "not_a_number")},
        ),
        (
            FLAG,
            "string",
            {
                "True": (True, None),
                "0.0": (False, None),
                "-2": (True, None),
                "y": (None, "not_a_number"),
            },
        ),
        (FLAG, "int", {2: (True, None), 0: (False, None), None: (None, None)}),
    ],
)
def test_domains_return_parsed_value_and_validation_error(
    spark, domain, cell_type, readings
):
    table = Table("cells", {"cell": domain}, key=("cell",))
    raw_df = spark.createDataFrame(
        [(raw_value,) for raw_value in readings], f"cell {cell_type}"
    )
    parsed_df = raw_df.select(
        table.typed(raw_df, "cell"), table.problems(raw_df).get("cell", F.lit(None))
    )
    assert parsed_df.collect() == list(readings.values())


def test_format_label_rounds_means_half_to_even(spark):
    means_df = spark.range(200, 2001).select((F.col("id") / 200).alias("mean"))
    expected = [
        str((Decimal(n) / 200).quantize(Decimal("0.01"), ROUND_HALF_EVEN))
        for n in range(200, 2001)
    ]
    assert [
        row[0] for row in means_df.select(format_label(means_df, "mean")).collect()
    ] == expected


def test_integer_mean_truncates_toward_zero(spark):
    df = spark.createDataFrame(
        [("a", 120), ("a", 121), ("b", -1), ("b", -2), ("c", None)], "key string, x int"
    )
    assert dict(aggregate(df, ["key"], [Measure("x", "whole_mean")]).collect()) == {
        "a": 120,
        "b": -1,
        "c": None,
    }


def test_scaled_mean_is_identical_under_any_partitioning(spark):
    ratings_df = spark.range(10_000).select(
        ((F.col("id") * 37 % 91 + 10) / 10).alias("x")
    )
    means = {
        aggregate(ratings_df.repartition(n), [], [Measure("x", "mean", scale=10)])
        .first()
        .x
        for n in (1, 3, 7)
    }
    assert means == {sum(n * 37 % 91 + 10 for n in range(10_000)) / 100_000}


def test_genre_sets_support_any_vocabulary_size(spark, tmp_path):
    genres = [(genre_id, f"genre {genre_id % 140:03}") for genre_id in range(150)]
    links = [("all", genre_id) for genre_id in range(150)] + [
        ("few", genre_id) for genre_id in (63, 64, 128, 141, 1)
    ]
    genres_by_title = dict(
        genre_sets(
            star_from_exports(
                spark, write_exports(tmp_path, genres=genres, movie_genres=links)
            )
        ).collect()
    )
    assert genres_by_title["all"] == [f"genre {genre_id:03}" for genre_id in range(140)]
    assert genres_by_title["few"] == [
        "genre 001",
        "genre 063",
        "genre 064",
        "genre 128",
    ]
