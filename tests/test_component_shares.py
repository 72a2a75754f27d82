import pytest

from starwright.operators import components


@pytest.mark.parametrize("batch_size", ["0", "70", "10000"])
def test_edge_chunk_size_is_bounded_for_any_arrow_batch_size(
    spark, configure, monkeypatch, batch_size
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
    monkeypatch.setattr(components, "EDGES_AT_ONCE", 100)
    original_materialize = components.materialize
    materialized_dfs = []

    def materialize_spy(df, label):
        materialized_dfs.append(original_materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(components, "materialize", materialize_spy)
    labels_df = components.connected_components(
        spark.range(450).selectExpr("id AS group", "0L AS member")
    )

    assert [row.member for row in labels_df.collect()] == [0]
    # Every edge contains member 0, so it appears once per edge chunk.
    assert materialized_dfs[0].filter("node = 0").count() == 5
