"""Bridge table join helpers for non-cube jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.functions.literals import look_up
from starwright.operators.cube import Star
from starwright.operators.joins import (
    min_row_per_group,
    estimate_hot_keys,
    salted_join,
    splittable_join,
)

MAX_MASKED_MEMBERS = 256

# Maximum number of credits per person in a task that Spark cannot split.
MAX_UNSPLIT_CREDITS = 50_000

_NAMES_PER_MASK = 64


def genre_sets(star: Star) -> DataFrame:
    """Return the sorted, distinct, non-null `genres` per `movie_id`, omitting titles that have none."""
    return _collect_name_sets(
        star.table("bridge_movie_genres"), star.table("dim_genre"), "genres"
    )


def profession_sets(star: Star) -> DataFrame:
    """Return the sorted, distinct, non-null `professions` per `person_id`, omitting persons who have none."""
    return _collect_name_sets(
        star.table("bridge_principal_professions"),
        star.table("dim_profession"),
        "professions",
    )


def titles_with_genres(star: Star) -> DataFrame:
    """Return every title with its `genres` array, which may be empty."""
    joined = star.table("titles").join(genre_sets(star), "movie_id", "left")
    return joined.withColumn("genres", F.coalesce("genres", F.array()))


def titles_by_genre(star: Star) -> DataFrame:
    """Return one row per title and genre, exploding `genres` into `genre_name`."""
    return (
        star.table("titles")
        .join(genre_sets(star), "movie_id")
        .withColumn("genre_name", F.explode("genres"))
    )


def credited_pairs(star: Star) -> DataFrame:
    """Return the `movie_id` and `person_id` of every credit where both are non-null, including duplicates."""
    pairs = star.table("bridge_movie_principals").select("movie_id", "person_id")
    return pairs.filter(F.col("movie_id").isNotNull() & F.col("person_id").isNotNull())


def join_by_person(
    star: Star,
    credits: DataFrame,
    persons: DataFrame,
    spread_by: str = "movie_id",
    distinct: bool = False,
    least: bool = False,
) -> DataFrame:
    """Join rows derived from the credits to `persons` on `person_id`, salting hot keys to reduce skew.

    With `least`, only the minimum row per person and `spread_by` value is joined. This deduplication reuses the
    join's shuffle; only rows that would overload a task are pre-aggregated in a separate shuffle.
    """
    hot_keys = estimate_hot_keys(
        star.table("bridge_movie_principals"), "person_id", spread_by if least else None
    )
    group_keys = [spread_by, "person_id"]
    if least and hot_keys.runner_up > MAX_UNSPLIT_CREDITS:
        # Not every skewed key gets salted, so deduplicate first to keep the join splittable by Spark.
        credits = min_row_per_group(credits, group_keys)
        least = False
    elif least and hot_keys.largest_group > MAX_UNSPLIT_CREDITS:
        is_hot_key = F.col("person_id").isin(hot_keys)
        credits = credits.filter(~is_hot_key).unionByName(
            min_row_per_group(credits.filter(is_hot_key), group_keys)
        )
    return salted_join(
        credits, persons, "person_id", hot_keys, spread_by, distinct, least=least
    )


def _collect_name_sets(
    bridge_df: DataFrame, lookup_df: DataFrame, column: str
) -> DataFrame:
    """Collect the sorted, distinct names per entity from `bridge_df` (entity, id) and `lookup_df` (id, name).

    For small lookup tables, sets are encoded as bitmasks, which aggregate much faster than `collect_set`.
    """
    entity_key, join_key = bridge_df.columns
    lookup_rows = lookup_df.take(MAX_MASKED_MEMBERS + 1)
    if len(lookup_rows) > MAX_MASKED_MEMBERS:
        joined = splittable_join(
            bridge_df, lookup_df.toDF(join_key, "name").dropna(), join_key
        )
        return joined.groupBy(entity_key).agg(
            F.sort_array(F.collect_set("name")).alias(column)
        )
    name_by_id = {
        member_id: name for member_id, name in lookup_rows if name is not None
    }
    names = sorted(set(name_by_id.values()))
    mask_aggs, decoded_arrays = [], []
    for start in range(0, len(names) or 1, _NAMES_PER_MASK):
        chunk, mask_col = names[start : start + _NAMES_PER_MASK], f"mask_{start}"
        positions = {
            member_id: chunk.index(name)
            for member_id, name in name_by_id.items()
            if name in chunk
        }
        bit = F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            look_up(positions, F.col(join_key)).cast("int"),
        )
        mask_aggs.append(F.bit_or(bit).alias(mask_col))
        decoded_arrays.append(
            F.filter(
                F.lit(chunk).cast("array<string>"),
                lambda _, i: F.getbit(mask_col, i) == 1,
            )
        )
    masks_df = (
        bridge_df.filter(F.col(join_key).isin(list(name_by_id)))
        .groupBy(entity_key)
        .agg(*mask_aggs)
    )
    return masks_df.select(entity_key, F.concat(*decoded_arrays).alias(column))
