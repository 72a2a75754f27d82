"""Check physical plan properties that matter on a cluster."""

import re

import pytest
from pyspark.sql import functions as F

from starwright.movies import links
from starwright.movies.maintenance import seed_tables, seed_titles
from starwright.movies.star import star_from_exports, star_from_warehouse
from starwright.movies.tables import BRIDGE_MOVIE_GENRES, DIM_GENRE, FACT_MOVIE_DATA
from starwright.operators.joins import (
    broadcast_if_small,
    estimate_hot_keys,
    salted_join,
    splittable_join,
)
from starwright.plans import (
    cubes,
    drill,
    genres,
    listings,
    people,
    quality,
    staging,
    summaries,
    updates,
)
from starwright.sources.warehouse import BUCKETS_SETTING
from tests.catalogs import title, write_exports


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def cluster_like(configure):
    """Disable automatic broadcast joins and lower the AQE thresholds so the test data counts as skewed."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )


@pytest.mark.parametrize("key_type", ["bigint", "string"])
def test_hot_key_is_split_even_between_aggregations(
    spark, cluster_like, plan_of, key_type
):
    key = (
        F.when(F.col("id") % 3 == 0, 0)
        .when(F.col("id") % 1_000 > 0, F.col("id") % 1_000)
        .cast(key_type)
    )
    df = spark.range(0, 90_000, numPartitions=8).select(
        key.alias("key"), F.xxhash64("id").alias("value")
    )
    counts_df = df.groupBy("key").count()

    def summarize(joined_df):
        return joined_df.groupBy("key").agg(F.max("value"), F.max("count"))

    baseline_df = summarize(df.join(counts_df, "key", "left"))
    splittable_df = summarize(splittable_join(df, counts_df, "key", "left"))
    assert set(splittable_df.collect()) == set(baseline_df.collect())
    assert "skew=true" not in plan_of(baseline_df)
    assert "skew=true" in plan_of(splittable_df)


def test_salted_join_distributes_hot_key_and_preserves_rows(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    left_df = spark.range(30_000).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    right_df = spark.range(40_000).selectExpr("id % 20000 AS key", "id AS other")
    salted_df = salted_join(
        left_df, right_df, "key", estimate_hot_keys(left_df, "key"), spread_by="id"
    )

    assert sorted(salted_df.collect()) == sorted(
        left_df.join(right_df, "key").collect()
    )
    partition_sizes = [
        size for _, size in salted_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 5


@pytest.mark.parametrize(
    "job",
    [
        cubes.cube_genre_by_profession,
        genres.genre_pairs,
        genres.genre_rating_trend,
        people.birth_year_rating_correlation,
        quality.cube_coverage,
        staging.fact_movie_data,
        summaries.cube_with_subtotals,
        updates.genre_cube_by_month_end,
    ],
)
def test_plan_has_no_cross_joins_or_python_udfs(
    spark, sample_dir, cluster_like, plan_of, job
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow", plan_of(job(spark, sample_dir))
    )


@pytest.mark.parametrize(
    ("dimension", "columns"),
    [
        ("year", {"start_year"}),
        ("genre_name", {"tconst", "genre_id", "genre_name"}),
        ("profession", {"tconst", "nconst", "profession_id", "profession"}),
    ],
)
def test_cube_prunes_columns_outside_its_join_path(
    spark, sample_dir, plan_of, dimension, columns
):
    cube_df = star_from_exports(spark, sample_dir).cube([dimension], ["num_votes"])
    schemas = " ".join(re.findall(r"ReadSchema: struct<(.*)>", plan_of(cube_df)))
    assert set(re.findall(r"(\w+):", schemas)) == columns | {"num_votes"}
    assert not any("person_names" in path for path in cube_df.inputFiles())


def test_bucketed_fact_and_title_dimension_join_without_a_shuffle(
    spark, sample_dir, warehouse, cluster_like, configure, plan_of
):
    configure({BUCKETS_SETTING: "4"})
    seed_titles(warehouse, sample_dir)
    configure({BUCKETS_SETTING: "5"})
    spark.sql(f"DROP DATABASE {warehouse.database} CASCADE")
    appended_count = updates.append_new_titles(
        spark, sample_dir, warehouse.database, warehouse.location
    ).count()

    titles_df = star_from_warehouse(warehouse).table("titles")
    assert "Exchange" not in plan_of(titles_df)
    assert (
        titles_df.count()
        == staging.dim_movie(spark, sample_dir).count() + appended_count
    )


def test_unused_fact_key_adds_no_shuffle(spark, sample_dir, plan_of):
    assert "Exchange" not in plan_of(
        staging.fact_movie_data(spark, sample_dir).drop("fact_id")
    )


def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .*_lane.*Partial",
        plan_of(genres.top_titles_per_genre(spark, sample_dir)),
    )


@pytest.mark.parametrize(("width", "is_broadcast"), [(10, True), (1_000_000, False)])
def test_broadcast_respects_byte_limit_at_low_row_count(
    spark, cluster_like, plan_of, width, is_broadcast
):
    lookup_df = spark.range(20).selectExpr(
        "id", f"struct(repeat('x', {width})) AS note"
    )
    assert (
        "BroadcastExchange"
        in plan_of(spark.range(100).join(broadcast_if_small(lookup_df), "id"))
    ) == is_broadcast


def test_lookup_table_is_not_broadcast_unconditionally(
    spark, sample_dir, cluster_like, plan_of
):
    assert "Broadcast" not in plan_of(cubes.cube_by_genre(spark, sample_dir))


def test_large_lookup_is_joined_instead_of_collected(spark, awkward_dir, monkeypatch):
    bitmask_rows = links.genre_sets(star_from_exports(spark, awkward_dir)).collect()
    monkeypatch.setattr(links, "MAX_MASKED_MEMBERS", 3)
    assert dict(
        links.genre_sets(star_from_exports(spark, awkward_dir)).collect()
    ) == dict(bitmask_rows)


def test_key_filters_are_pushed_down_to_export_scans(spark, sample_dir, plan_of):
    def get_pushed_filters(df):
        return " ".join(re.findall(r"PushedFilters: \[(.*?)\]", plan_of(df)))

    star = star_from_exports(spark, sample_dir)
    filters = get_pushed_filters(star.cube(["year", "name"]))
    assert all(
        f"IsNotNull({column})" in filters
        for column in ("tconst", "nconst", "start_year")
    )
    assert (
        get_pushed_filters(
            star.within("movie_id", "t1", "t1").cube(["genre_name"])
        ).count("GreaterThanOrEqual(tconst,t1)")
        == 2
    )


def test_fact_bucketing_is_used_when_joining_skewed_bridge(
    spark, warehouse, tmp_path, cluster_like, configure, plan_of
):
    configure({BUCKETS_SETTING: "8"})
    movies = [title(f"m{n}", n, num_votes=1) for n in range(50)]
    genre_links = [("m7", 1)] * 20_000 + [(f"m{n}", 1) for n in range(50)]
    input_dir = write_exports(
        tmp_path / "in", movies=movies, genres=[(1, "Drama")], movie_genres=genre_links
    )
    seed_tables(warehouse, input_dir, [FACT_MOVIE_DATA, BRIDGE_MOVIE_GENRES, DIM_GENRE])
    cube_df = star_from_warehouse(warehouse).cube(["genre_name"])
    assert "Bucketed: true" in plan_of(
        cube_df
    ) and "Not(EqualTo(movie_id,m7))" in plan_of(cube_df)
    assert cube_df.collect() == [(5.0, 20_050, "Drama")]


@pytest.mark.parametrize(
    ("job", "joins"),
    [(drill.rows_behind_year_cube, 1), (drill.rows_behind_runtime_analysis, 3)],
)
def test_drill_downs_join_the_fact_to_its_direct_dimensions(
    spark, sample_dir, plan_of, job, joins
):
    assert len(re.findall(r"\w+Join ", plan_of(job(spark, sample_dir)))) == joins


@pytest.mark.parametrize("job", [listings.title_ranking, listings.title_index])
def test_rankings_are_sorted_across_partitions(spark, sample_dir, configure, job):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    positions = [row.position for row in job(spark, sample_dir).collect()]
    assert positions == list(range(1, len(positions) + 1))
