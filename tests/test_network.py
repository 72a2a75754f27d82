"""Compare the network jobs with brute-force implementations on the same graph."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from starwright.operators import graph, overlap
from starwright.operators.components import connected_components
from starwright.plain_sql import plain_sql
from starwright.plans import network
from tests.catalogs import make_edge_case_rows, crews_as_exports, write_exports
from tests.comparing import assert_matches_sql, assert_same_rows, query_rows


@pytest.fixture(scope="module")
def network_dir(tmp_path_factory):
    """Write the edge-case data plus a chain from its main hub, a disconnected component and an isolated person."""
    chain = ["p0", *(f"c{number}" for number in (3, 1, 4, 2))]
    crews = {f"chain{step}": chain[step : step + 2] for step in range(4)}
    extra_rows = crews_as_exports(
        {**crews, "island1": ["i2", "i3"], "island2": ["i3", "i1"], "solo": ["loner"]}
    )
    tables = make_edge_case_rows(seed=5)
    tables["movies"] += [
        {**movie, "src_pos": 2**40 + movie["src_pos"]} for movie in extra_rows["movies"]
    ]
    tables["person_names"] += [
        person for person in extra_rows["person_names"] if person != ("p0",)
    ] + [("uncredited",)]
    tables["movie_principals"] += [
        (10_000 + key, *values) for key, *values in extra_rows["movie_principals"]
    ]
    return write_exports(tmp_path_factory.mktemp("network"), **tables)


def build_adjacency(input_dir):
    titles_by_person = defaultdict(set)
    crew_by_title = defaultdict(set)
    for person, title in query_rows(
        input_dir, "SELECT person_id, movie_id FROM person_titles"
    ):
        titles_by_person[person].add(title)
        crew_by_title[title].add(person)
    return titles_by_person, crew_by_title


def compute_hop_distances(source, titles_by_person, crew_by_title):
    hops, queue, visited_titles = {source: 0}, [source], set()
    for person in queue:
        for title in titles_by_person[person] - visited_titles:
            visited_titles.add(title)
            unvisited = [
                neighbor for neighbor in crew_by_title[title] if neighbor not in hops
            ]
            hops |= dict.fromkeys(unvisited, hops[person] + 1)
            queue += unvisited
    return hops


def test_connected_components(spark, network_dir):
    titles_by_person, crew_by_title = build_adjacency(network_dir)
    reachable = {
        person: compute_hop_distances(person, titles_by_person, crew_by_title)
        for person in titles_by_person
    }
    expected = [
        (person, min(component), len(component))
        for person, component in reachable.items()
    ]
    assert_same_rows(
        network.collaboration_components(spark, network_dir).collect(), expected
    )


def test_long_chains_are_merged_across_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "40"})
    edges = [
        (group, member)
        for group in range(600)
        if group % 200 != 199
        for member in (group, group + 1)
    ]
    random.Random(1).shuffle(edges)
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "group long, member long"), 1
        ).collect()
    )
    assert len(labels) == 600
    assert (
        len({(member // 200, label) for member, label in labels.items()})
        == len(set(labels.values()))
        == 3
    )


def test_degrees_of_separation(spark, network_dir):
    titles_by_person, crew_by_title = build_adjacency(network_dir)
    hops = compute_hop_distances(
        min(
            titles_by_person,
            key=lambda person: (-len(titles_by_person[person]), person),
        ),
        titles_by_person,
        crew_by_title,
    )
    assert max(hops.values()) == 4
    expected = [(person, hops.get(person)) for person in titles_by_person]
    assert_same_rows(
        network.degrees_of_separation(spark, network_dir).collect(), expected
    )


@pytest.mark.parametrize(
    ("iterations", "links_per_partition"), [(20, graph.MIN_LINKS_PER_PARTITION), (3, 4)]
)
def test_influence_with_and_without_hub_splitting(
    spark, network_dir, monkeypatch, iterations, links_per_partition
):
    monkeypatch.setattr(graph, "MIN_LINKS_PER_PARTITION", links_per_partition)
    titles_by_person, crew_by_title = build_adjacency(network_dir)
    scores = dict.fromkeys(titles_by_person, 1 / len(titles_by_person))
    for _ in range(iterations):
        contribs = {
            title: sum(scores[p] / len(titles_by_person[p]) for p in crew) / len(crew)
            for title, crew in crew_by_title.items()
        }
        scores = {
            p: 0.15 / len(scores) + 0.85 * sum(map(contribs.get, titles))
            for p, titles in titles_by_person.items()
        }
    assert sum(scores.values()) == pytest.approx(1)
    assert_same_rows(
        network.person_influence(spark, network_dir, iterations).collect(),
        scores.items(),
    )


def test_detects_planted_communities_despite_high_degree_nodes(spark, tmp_path):
    rng = random.Random(2)
    communities = [
        [f"{community:02}-{index}" for index in range(12)] for community in range(20)
    ]
    all_people = [person for community in communities for person in community]
    crews = {
        f"t{number}": rng.sample(communities[number % 20], 5)
        + ["hub"]
        + rng.sample(all_people, number % 7 == 0)
        for number in range(600)
    }
    input_dir = write_exports(
        tmp_path, **crews_as_exports({**crews, "gala": all_people})
    )
    rows = network.collaboration_communities(spark, input_dir).collect()

    community_by_person = {row.person_id: row.community_id for row in rows}
    detected = [
        {community_by_person[person] for person in community}
        for community in communities
    ]
    assert all(len(community_ids) == 1 for community_ids in detected)
    assert len(set().union(*detected)) == len(communities)
    assert {row.community_id: row.community_size for row in rows} == Counter(
        community_by_person.values()
    )


def test_label_propagation_runs_until_convergence(spark):
    # Every vote in a chain is tied, so the label that wins the tie-break advances one member per iteration.
    edges_df = spark.createDataFrame(
        [(n, n + step) for n in range(9) for step in (0, 1)], "group long, member long"
    )
    labels = [
        row.id for row in spark.range(10).orderBy(F.xxhash64("id").desc()).collect()
    ]
    seeds_df = spark.createDataFrame(
        list(zip([1, 0, *range(2, 10)], labels)), "member long, label long"
    )
    assert {
        row.label for row in graph.propagate_labels(edges_df, seeds_df).collect()
    } == {labels[0]}


@pytest.mark.parametrize(("common_frequency", "tile_size"), [(1, 1_000), (6, 8)])
@pytest.mark.parametrize(
    "job", [network.frequent_collaborators, network.titles_with_shared_crew]
)
def test_pairs_are_exact_across_thresholds_and_tile_sizes(
    spark, tmp_path, monkeypatch, job, common_frequency, tile_size
):
    monkeypatch.setattr(overlap, "COMMON_FREQUENCY", common_frequency)
    monkeypatch.setattr(overlap, "TILE_SIZE", tile_size)
    rng = random.Random(4)
    people = [f"p{number}" for number in range(60)]
    weights = [1 / (rank + 1) for rank in range(60)]
    crews = {
        f"t{number}": rng.choices(people, weights, k=rng.randint(1, 16))
        for number in range(150)
    }
    input_dir = write_exports(
        tmp_path, **crews_as_exports({**crews, "gala": people, "encore": people[10:]})
    )
    result_df = job(spark, input_dir)
    assert result_df.count() > 20
    assert_matches_sql(result_df, input_dir, plain_sql(job))


@pytest.mark.parametrize(
    "job",
    [
        network.collaboration_components,
        network.collaboration_communities,
        network.degrees_of_separation,
        network.person_influence,
    ],
)
def test_empty_network(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []
