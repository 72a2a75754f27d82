import random

import pytest
from pyspark.sql import functions as F

from starwright.operators import influence


def test_page_rank_iteration_shuffles_far_fewer_values_than_edges(spark, monkeypatch):
    rng = random.Random(6)
    edges = [
        (group, group % 1_000 * 10 + offset)
        for group in range(20_000)
        for offset in rng.sample(range(10), 5)
    ]
    original_deliver = influence._deliver
    payload_sizes = []

    def deliver_spy(messages_df, layouts, num_blocks):
        assert num_blocks > 1
        payload_sizes.append(
            messages_df.agg(F.sum(F.octet_length("shares"))).first()[0]
        )
        return original_deliver(messages_df, layouts, num_blocks)

    monkeypatch.setattr(influence, "_deliver", deliver_spy)
    scores_df = influence.page_rank(
        spark.createDataFrame(edges, "group long, member long"), 1, 0.85
    )

    assert scores_df.agg(F.sum("score")).first()[0] == pytest.approx(1)
    assert len(payload_sizes) == 2
    assert max(payload_sizes) / 8 < len(edges) / 5


def test_initial_scores_are_uniform(spark):
    edges_df = spark.createDataFrame([(0, 0), (0, 1), (1, 1)], "group int, member int")
    assert dict(influence.page_rank(edges_df, 0, 0.85).collect()) == {0: 0.5, 1: 0.5}
