"""Pre-load data quality checks for export issues that would fail the load or distort the cubes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.cells import MISSING_MARKERS, blank_to_null
from starwright.movies.exports import EXPORTS, read_export
from starwright.movies.links import credited_pairs, join_by_person
from starwright.movies.star import star_from_exports
from starwright.operators.constraints import bad_cells, bad_keys, dangling_values
from starwright.operators.frames import union_all, union_labelled
from starwright.operators.joins import broadcast_if_small, splittable_join
from starwright.schema import Table

# 2^14 HyperLogLog registers give a standard error of about 0.8%.
_PROFILE_SKETCH_BITS = 14

_SKETCH_SALTS = 256


def check_primary_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the primary keys in each export that contain a null or are duplicated."""

    def find_violations(export: Table, df: DataFrame) -> DataFrame:
        key_cols = [
            F.col(column).cast("string").alias(f"key_{i}")
            for i, column in enumerate(export.key, start=1)
        ]
        return bad_keys(df, export).select(*key_cols, "problem", "row_count")

    violations = {
        export.name: find_violations(export, df)
        for export, df in _read_exports(spark, input_dir).items()
    }
    return union_labelled(violations, "table_name").select(
        "table_name", "key_1", "key_2", "problem", "row_count"
    )


def check_foreign_key(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return foreign keys in links and credits that reference a missing title, person, genre or profession."""
    export_dfs = _read_exports(spark, input_dir)
    return union_all(
        dangling_values(df, export, foreign_key, export_dfs[foreign_key.parent]).select(
            F.lit(export.name).alias("table_name"),
            F.lit(foreign_key.column).alias("column_name"),
            F.col(foreign_key.column).cast("string").alias("missing_value"),
            "row_count",
        )
        for export, df in export_dfs.items()
        for foreign_key in export.foreign_keys
    )


def check_column_domain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return values that are too long, non-numeric or out of range for their warehouse column."""
    violations = {
        export.name: bad_cells(df, export)
        for export, df in _read_exports(spark, input_dir).items()
    }
    return union_labelled(violations, "table_name")


def check_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return pairs of valid years that are out of order. These load successfully but distort the cubes by year."""
    star = star_from_exports(spark, input_dir)
    titles = star.table("titles")
    persons = star.table("dim_person")
    credits = join_by_person(star, star.table("bridge_movie_principals"), persons).join(
        titles, "movie_id"
    )

    def find_reversed_years(
        df: DataFrame, id_col: str, start_col: str, end_col: str
    ) -> DataFrame:
        invalid = df.filter(F.col(end_col) < F.col(start_col)).select(
            F.col(id_col).cast("string"), start_col, end_col
        )
        return invalid.toDF("row_id", "from_year", "to_year")

    violations = {
        "title_ends_before_start": find_reversed_years(
            titles, "movie_id", "start_year", "end_year"
        ),
        "death_before_birth": find_reversed_years(
            persons, "person_id", "birth_year", "death_year"
        ),
        "credit_before_birth": find_reversed_years(
            credits, "principal_id", "birth_year", "start_year"
        ).distinct(),
    }
    return union_labelled(violations, "problem")


def spelling_variants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return members of string dimensions that differ only in case or leading and trailing spaces.

    The cubes treat these members as distinct, whereas a case-insensitive database would group them together. Each
    variant is listed with its row count and the group's most frequent spelling as a suggested correction.
    """
    star = star_from_exports(spark, input_dir)
    members = {
        dimension.name: star.table(dimension.table)
        .select(F.col(dimension.source).alias("member"))
        .dropna()
        for dimension in star.model.dimensions
        if dict(star.table(dimension.table).dtypes)[dimension.source] == "string"
    }
    spellings = (
        union_labelled(members, "dimension")
        .groupBy("dimension", "member")
        .agg(F.count("*").alias("row_count"))
    )
    spellings = spellings.withColumn(
        "folded", F.struct("dimension", F.lower(F.trim("member")).alias("member"))
    )
    most_frequent = F.min_by("member", F.struct(-F.col("row_count"), "member")).alias(
        "commonest_spelling"
    )
    groups = (
        spellings.groupBy("folded")
        .agg(most_frequent, F.count("*").alias("spellings"))
        .filter("spellings > 1")
    )
    variants = splittable_join(spellings, groups, "folded")
    return variants.select(
        "dimension",
        F.col("member").alias("spelling"),
        "row_count",
        "commonest_spelling",
    )


def approx_input_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile every column in one pass: nulls, missing-value markers, maximum length and approximate distinct count."""
    profiles = {
        export.name: _profile_columns(df)
        for export, df in _read_exports(spark, input_dir).items()
    }
    return union_labelled(profiles, "table_name")


def approx_busiest_people(
    spark: SparkSession, input_dir: str, one_in: int = 500
) -> DataFrame:
    """Return the persons who account for at least 1/`one_in` of all credits and therefore skew the person cubes.

    A fixed-size frequent-items sketch needs one pass and avoids shuffling the long tail of persons. It never
    underestimates, so there are no false negatives, and it overestimates by well under a quarter of the threshold.
    Per-task sketches are first merged in salted groups, so that no single task has to merge them all.
    """
    credits = (
        star_from_exports(spark, input_dir)
        .table("bridge_movie_principals")
        .select("person_id")
        .dropna()
    )
    capacity = 20 * one_in
    return (
        credits.groupBy(F.spark_partition_id() % _SKETCH_SALTS)
        .agg(
            F.count("*").alias("credits"),
            F.expr(f"approx_top_k_accumulate(person_id, {capacity}) AS sketch"),
        )
        .groupBy(F.lit(True))
        .agg(
            F.sum("credits").alias("credits"),
            F.expr(f"approx_top_k_combine(sketch, {capacity}) AS sketch"),
        )
        .select(
            "credits", F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})"))
        )
        .filter(F.col("count") * one_in >= F.col("credits"))
        .select(
            F.col("item").alias("person_id"), F.col("count").alias("credit_estimate")
        )
    )


def cube_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how many titles each dimension's join path drops, and how much its fan-out inflates the remaining votes.

    Matches are counted per title and join path, without computing the full joins.
    """
    star = star_from_exports(spark, input_dir)

    def get_valid_links(
        bridge_table: str, lookup_table: str, join_key: str
    ) -> DataFrame:
        return star.table(bridge_table).join(
            broadcast_if_small(star.table(lookup_table)), join_key, "left_semi"
        )

    one = F.lit(1)
    professions = get_valid_links(
        "bridge_principal_professions", "dim_profession", "profession_id"
    )
    per_person = (
        union_all(
            [
                star.table("dim_person").withColumn("person", one),
                professions.withColumn("profession", one),
            ]
        )
        .groupBy("person_id")
        .agg(F.sum("person").alias("person"), F.sum("profession").alias("profession"))
    )
    titles = star.table("titles").withColumns(
        {"titles": one, "year": F.isnotnull("start_year").cast("int")}
    )
    genres = get_valid_links("bridge_movie_genres", "dim_genre", "genre_id").withColumn(
        "genre", one
    )
    routes = ("year", "genre", "person", "profession")
    per_title = (
        union_all(
            [titles, genres, join_by_person(star, credited_pairs(star), per_person)]
        )
        .groupBy("movie_id")
        .agg(
            *(
                _sum_or_zero(F.col(column)).alias(column)
                for column in ("titles", "num_votes", *routes)
            )
        )
        .filter(F.col("titles") > 0)
    )
    return per_title.agg(F.array(*map(_route_coverage, routes)).alias("routes")).select(
        F.inline("routes")
    )


def _route_coverage(route: str) -> Column:
    match_count = F.col(route)
    votes = F.col("num_votes")
    return F.struct(
        F.lit(route).alias("route"),
        F.count_if(match_count > 0).alias("titles_reached"),
        F.count_if(match_count == 0).alias("titles_lost"),
        _sum_or_zero(match_count).alias("joined_rows"),
        _sum_or_zero(F.when(match_count > 0, votes)).alias("reached_votes"),
        _sum_or_zero(match_count * votes).alias("joined_votes"),
    )


def _profile_columns(df: DataFrame) -> DataFrame:
    """Profile each column. Hashing in a separate projection uses codegen; inside a sketch it would be interpreted."""
    hashes, stats = {}, []
    for name, sql_type in df.dtypes:
        value, hash_col = F.col(name), f"{name}_hash"
        hashes[hash_col] = F.when(
            F.isnotnull(blank_to_null(value, sql_type)), F.xxhash64(value)
        )
        text = value if sql_type == "string" else F.expr("string(NULL)")
        sketch = F.hll_sketch_agg(hash_col, _PROFILE_SKETCH_BITS)
        counts = [
            F.expr("count(*)"),
            F.expr(f"count(*) - count({hash_col})"),
            F.count_if(text.isin(*MISSING_MARKERS)),
        ]
        stats.append(
            F.struct(
                F.lit(name),
                *counts,
                F.max(F.length(text)),
                F.hll_sketch_estimate(sketch),
            )
        )
    profile = (
        df.withColumns(hashes)
        .agg(F.array(*stats).alias("figures"))
        .select(F.inline("figures"))
    )
    return profile.toDF(
        "column_name",
        "row_count",
        "null_count",
        "marker_count",
        "max_length",
        "distinct_estimate",
    )


def _sum_or_zero(value: Column) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def _read_exports(spark: SparkSession, input_dir: str) -> dict[Table, DataFrame]:
    return {export: read_export(spark, input_dir, export) for export in EXPORTS}
