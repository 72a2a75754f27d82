import pytest
from pyspark.sql import functions as F

from starwright.operators import joins, overlap, sizing
from starwright.plans import network
from starwright.session import shuffle_partitions
from tests.catalogs import crews_as_exports, write_exports
from tests.comparing import assert_same_rows


@pytest.mark.parametrize("tile_size", [overlap.TILE_SIZE, 8])
def test_task_count_scales_with_pair_count_in_large_crews(
    spark, tmp_path, monkeypatch, widest_stage, tile_size
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 120)
    monkeypatch.setattr(overlap, "TILE_SIZE", tile_size)
    crews = {
        f"t{title_index}": [f"p{person_index}" for person_index in range(40)]
        for title_index in range(5)
    }
    input_dir = write_exports(tmp_path, **crews_as_exports(crews))
    pairs = []
    assert (
        widest_stage(
            lambda: pairs.extend(
                network.frequent_collaborators(spark, input_dir).collect()
            )
        )
        >= 20
    )
    assert [row.shared_titles for row in pairs] == [5] * 780


@pytest.fixture
def shuffle_joins(spark, configure, monkeypatch):
    """Disable auto-broadcast and partition coalescing to mimic large tables, and record each join's result."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    dataframe_cls = type(spark.range(0))
    original_join, joined_dfs = dataframe_cls.join, []

    def join_spy(*args, **kwargs):
        joined_dfs.append(original_join(*args, **kwargs))
        return joined_dfs[-1]

    monkeypatch.setattr(dataframe_cls, "join", join_spy)
    return joined_dfs


def rows_by_task(rows):
    return [
        row["count"] for row in rows.groupBy(F.spark_partition_id()).count().collect()
    ]


def test_joins_avoid_partition_skew_on_hot_key(
    spark, tmp_path, monkeypatch, shuffle_joins
):
    monkeypatch.setattr(joins, "_HOT_KEY_SAMPLE", 1.0)
    monkeypatch.setattr(overlap, "COMMON_FREQUENCY", 1)
    partners = [f"p{person_index}" for person_index in range(200)]
    crews = {
        f"{partner}-{title_index}": ["hub", partner]
        for partner in partners
        for title_index in range(3)
    }
    pairs_df = network.frequent_collaborators(
        spark, write_exports(tmp_path, **crews_as_exports(crews))
    )
    assert_same_rows(
        pairs_df.drop("average_rating").collect(),
        [("hub", partner, 3) for partner in partners],
    )
    assert (
        max(
            max(partition_sizes) / sum(partition_sizes)
            for partition_sizes in map(rows_by_task, shuffle_joins)
            if partition_sizes
        )
        < 0.4
    )


def test_person_lookup_task_count_scales_with_pair_count(
    spark, tmp_path, monkeypatch, configure, shuffle_joins
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 40)
    configure({"spark.sql.files.maxPartitionBytes": "1m"})
    input_dir = write_exports(
        tmp_path,
        **crews_as_exports(
            {"gala": [f"p{person_index}" for person_index in range(40)]}
        ),
    )
    partition_sizes = rows_by_task(
        network.frequent_collaborators(spark, input_dir, min_titles=1)
    )
    assert sum(partition_sizes) == 780
    assert len(partition_sizes) > shuffle_partitions(spark)
