"""Check that incremental label propagation matches a full vote recount on every iteration."""

import random
from collections import Counter, defaultdict
from math import ceil

import pytest
from pyspark.sql import functions as F

from starwright.operators import graph


def reference_label_propagation(edges, tie_breakers):
    """Return the converged labels and the number of nodes that changed label at each step."""
    groups_by_member = defaultdict(list)
    members_by_group = defaultdict(list)
    for group, member in edges:
        groups_by_member[member].append(group)
        members_by_group[group].append(member)

    def select_labels(voters_by_node, targets_by_voter, labels, weight_fn):
        new_labels = {}
        for node, voters in voters_by_node.items():
            votes = Counter()
            for voter in voters:
                votes[labels[voter]] += weight_fn(len(targets_by_voter[voter]))
            new_labels[node] = max(
                (count, tie_breakers[label], label) for label, count in votes.items()
            )[-1]
        return new_labels

    def make_weight_fn(damping_threshold):
        return lambda degree: ceil(10_000 * min(1.0, damping_threshold / degree))

    seeds = {member: member for member in groups_by_member}
    history = [
        {},
        select_labels(
            members_by_group,
            groups_by_member,
            seeds,
            lambda degree: degree if degree <= 100 else 0,
        ),
    ]
    phases = [
        (groups_by_member, members_by_group, 16),
        (members_by_group, groups_by_member, 100),
    ]
    change_counts = [len(members_by_group)]
    while change_counts[-1]:
        voters_by_node, targets_by_voter, damping_threshold = phases[len(history) % 2]
        history.append(
            select_labels(
                voters_by_node,
                targets_by_voter,
                history[-1],
                make_weight_fn(damping_threshold),
            )
        )
        change_counts.append(len(history[-1].items() - history[-3].items()))
    return history[::2][-1], change_counts[:-1]


@pytest.mark.parametrize("many_voters", [graph.MANY_VOTERS, 30])
@pytest.mark.parametrize("links_per_partition", [graph.MIN_LINKS_PER_PARTITION, 4])
def test_only_changed_nodes_resend_votes(
    spark, monkeypatch, links_per_partition, many_voters
):
    monkeypatch.setattr(graph, "MANY_VOTERS", many_voters)
    monkeypatch.setattr(graph, "MIN_LINKS_PER_PARTITION", links_per_partition)
    rng = random.Random(3)
    edges = [
        (group, member)
        for group in range(110)
        for member in (0, *rng.sample(range(1, 150), 3))
    ]
    edges += [(110, member) for member in range(60)]
    expected, change_counts = reference_label_propagation(
        edges, dict(spark.range(150).select("id", F.xxhash64("id")).collect())
    )
    original_send = graph.PartitionedEdges.send
    sender_counts = []

    def send_spy(partitioned_edges, values):
        sender_counts.append(values.count())
        return original_send(partitioned_edges, values)

    monkeypatch.setattr(graph.PartitionedEdges, "send", send_spy)
    seeds_df = spark.range(150).selectExpr("id AS member", "id AS label")
    labels_df = graph.propagate_labels(
        spark.createDataFrame(edges, "group long, member long"), seeds_df
    )

    assert dict(labels_df.collect()) == expected
    assert len(change_counts) > 3
    assert sender_counts[1:] == change_counts
