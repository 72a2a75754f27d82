from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starwright.operators.numbering import number_by_position, number_in_order
from starwright.operators.ranking import top_per_group

POSITIONS = st.integers(-(2**63), 2**63 - 1) | st.integers(-200_000, 200_000)


@given(st.lists(POSITIONS, min_size=50, unique=True), st.integers(1, 5))
def test_row_numbers_are_consecutive_for_any_partitioning(
    spark, positions, num_partitions
):
    df = spark.createDataFrame(
        [(position,) for position in positions], "position bigint"
    ).repartition(num_partitions)
    numbered_rows = number_by_position(df, "position", "number").collect()
    assert sorted(numbered_rows) == [
        (position, number) for number, position in enumerate(sorted(positions), start=1)
    ]


def test_row_numbers_follow_sort_order_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(1_000).withColumn("tied", F.col("id") % 3)
    numbered_rows = number_in_order(
        df, [F.desc("tied"), "id"], "number", after=2**31
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.tied, row.id))
    assert [row.number for row in sorted_rows] == list(range(2**31 + 1, 2**31 + 1_001))


def test_top_per_group_ranks_across_partitions(spark):
    df = spark.range(0, 1_000, numPartitions=70).withColumn(
        "group", F.when(F.col("id") > 1, F.col("id") % 2)
    )
    top_rows = top_per_group(df, "group", [F.desc("id")], 3).collect()
    assert {(row.group, row.position): row.id for row in top_rows} == {
        **{
            (0, 1): 998,
            (0, 2): 996,
            (0, 3): 994,
            (1, 1): 999,
            (1, 2): 997,
            (1, 3): 995,
        },
        **{(None, 1): 1, (None, 2): 0},
    }
