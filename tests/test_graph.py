"""Tests for graph algorithms against in-memory reference implementations, using synthetic and sample data."""

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from tagtide.graph import centrality
from tagtide.plans import graphs
from tagtide.plans.sql_views import POSTS_CTES
from tests.builders import post, write_dataset
from tests.comparison import assert_rows_equal, collect_rows, run_sql


def make_edge_case_graph():
    """Build two bridged cliques, a hub with a path attached, a cycle and an isolated edge, with shuffled vertex names."""
    rng = random.Random(3)
    names = [f"v{i:02d}" for i in rng.sample(range(70), 70)]
    cliques = [*combinations(range(5), 2), *combinations(range(5, 11), 2), (4, 5)]
    hub = [(11, leaf) for leaf in range(12, 50)] + [
        (12, 13),
        (10, 11),
        *pairwise(range(49, 55)),
    ]
    cycle = [*pairwise(range(60, 68)), (67, 60)]
    return [
        (names[a], names[b], rng.randint(1, 9))
        for a, b in [*cliques, *hub, *cycle, (68, 69)]
    ]


EDGES = make_edge_case_graph()


@pytest.fixture(scope="module")
def sample_links(sample_dir):
    return run_sql(sample_dir, f"{POSTS_CTES} FROM link")


def build_adjacency(edges):
    adjacency = defaultdict(dict)
    for a, b, weight in edges:
        adjacency[a][b] = adjacency[b][a] = weight
    return adjacency


def reference_distances(adjacency, seed):
    distances, queue = {seed: 0}, [seed]
    for vertex in queue:
        for neighbour in adjacency[vertex].keys() - distances.keys():
            distances[neighbour] = distances[vertex] + 1
            queue.append(neighbour)
    return distances


def reference_k_cores(edges):
    adjacency = build_adjacency(edges)
    remaining_degrees = {
        name: len(neighbours) for name, neighbours in adjacency.items()
    }
    core_number = 0
    rows = []
    while remaining_degrees:
        vertex = min(remaining_degrees, key=remaining_degrees.get)
        core_number = max(core_number, remaining_degrees.pop(vertex))
        rows.append((vertex, len(adjacency[vertex]), core_number))
        for neighbour in adjacency[vertex].keys() & remaining_degrees.keys():
            remaining_degrees[neighbour] -= 1
    return rows


def reference_pagerank(edges, damping, seed=None):
    adjacency = build_adjacency(edges)
    index = {name: i for i, name in enumerate(adjacency)}
    directed_edges = [
        (index[a], index[b], weight)
        for a, neighbours in adjacency.items()
        for b, weight in neighbours.items()
    ]
    src, dst, weight = np.array(directed_edges).T
    restart = np.array(
        [1 / len(index) if seed is None else float(name == seed) for name in index]
    )
    scores = restart
    transition_probs = weight / np.bincount(src, weight)[src]
    for _ in range(200):
        scores = (1 - damping) * restart + damping * np.bincount(
            dst, scores[src] * transition_probs
        )
    return dict(zip(index, scores))


def assert_pagerank(df, edges):
    scores = dict(collect_rows(df))
    assert scores == pytest.approx(reference_pagerank(edges, 0.85), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1)


def assert_communities(rows, edges, min_modularity):
    community_by_vertex = {name: community for name, community, _, _ in rows}
    adjacency = build_adjacency(edges)
    sizes = Counter(community_by_vertex.values())
    assert (
        len(rows) == len(adjacency) and community_by_vertex.keys() == adjacency.keys()
    )
    internal_edges = [
        edge
        for edge in edges
        if community_by_vertex[edge[0]] == community_by_vertex[edge[1]]
    ]
    internal_adjacency = build_adjacency(internal_edges)
    for community, size in sizes.items():
        reachable = reference_distances(internal_adjacency, community)
        assert len(reachable) == size and min(reachable) == community
    total_weight = sum(weight for _, _, weight in edges)
    strengths = Counter()
    for name, neighbours in adjacency.items():
        strengths[community_by_vertex[name]] += sum(neighbours.values())
    modularity = sum(weight for _, _, weight in internal_edges) / total_weight - sum(
        (s / total_weight / 2) ** 2 for s in strengths.values()
    )
    assert modularity >= min_modularity
    assert all(
        size == sizes[community] and reported_modularity == pytest.approx(modularity)
        for _, community, size, reported_modularity in rows
    )


def test_core_numbers_on_sample_data(spark, sample_dir, sample_links):
    assert_rows_equal(
        graphs.tag_core_numbers(spark, sample_dir), reference_k_cores(sample_links)
    )


def test_pagerank_on_sample_data(spark, sample_dir, sample_links):
    assert_pagerank(graphs.tag_pagerank(spark, sample_dir), sample_links)


def test_communities_on_sample_data(spark, sample_dir, sample_links):
    assert_communities(
        collect_rows(graphs.tag_communities(spark, sample_dir)), sample_links, 0.5
    )


def load_account_tag_edges(data_dir):
    account_tags = run_sql(
        data_dir,
        f"{POSTS_CTES} SELECT DISTINCT screen_name, tag FROM post_tag WHERE screen_name NOT NULL",
    )
    return [(("account", name), ("tag", tag), 1) for name, tag in account_tags]


def total_error(df, expected):
    scores = {(kind, name): score for kind, name, score in collect_rows(df)}
    assert scores.keys() == expected.keys() and min(scores.values()) >= 0
    return sum(abs(scores[vertex] - expected[vertex]) for vertex in expected)


def reference_authority_scores(edges):
    index = {vertex: i for i, vertex in enumerate(build_adjacency(edges))}
    account_idx, tag_idx = np.array([(index[a], index[b]) for a, b, _ in edges]).T
    account_scores = np.ones(len(index))
    for _ in range(1000):
        tag_scores = np.bincount(tag_idx, account_scores[account_idx], len(index))
        account_scores = np.bincount(account_idx, tag_scores[tag_idx], len(index))
        tag_scores = tag_scores / tag_scores.sum()
        account_scores = account_scores / account_scores.sum()
    return dict(zip(index, tag_scores + account_scores))


@pytest.fixture
def rival_groups(tmp_path, no_broadcast):
    """Write a large star graph that scores highest in early iterations and a small dense subgraph that overtakes it."""
    star_posts = [post("#Vote", f"fan {i}") for i in range(20)]
    dense_posts = [
        post("#a #b #c #d #e #f", name) for name in ("", "a", "b", "c", "d", "e")
    ]
    return write_dataset(
        tmp_path,
        posts=[*star_posts, *dense_posts, post("#Vote #g", "fan 0"), post("#h", None)],
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "rival_groups"])
def test_authority_matches_reference(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert (
        total_error(
            graphs.account_tag_authority(spark, data_dir),
            reference_authority_scores(load_account_tag_edges(data_dir)),
        )
        < 1e-4
    )


@pytest.mark.parametrize("dataset", ["sample_dir", "rival_groups"])
def test_affinity_matches_personalized_pagerank(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = reference_pagerank(
        load_account_tag_edges(data_dir), 0.7, ("tag", "Vote")
    )
    assert total_error(graphs.seed_tag_affinity(spark, data_dir), expected) < 1e-4


def test_affinity_is_empty_when_seed_is_not_in_graph(spark, tmp_path):
    assert graphs.seed_tag_affinity(
        spark, write_dataset(tmp_path, posts=[post("#a"), post("#Vote", None)])
    ).isEmpty()


@pytest.fixture
def crowd(tmp_path):
    """Write a synthetic dataset in which many accounts share four tags."""
    texts = ["#Vote #a", "#a #b", "#b #c #Vote", "#c"]
    return write_dataset(
        tmp_path, posts=[post(texts[i % 7 % 4], f"u{i}") for i in range(200)]
    )


@pytest.fixture
def state_sizes(monkeypatch):
    """Record the row count of each materialized scores DataFrame."""
    row_counts = []
    original_materialize = centrality.materialize_with

    def materialize_and_count(df, *aggregates):
        materialized_df, *values = original_materialize(df, *aggregates)
        row_counts.append(materialized_df.count())
        return materialized_df, *values

    monkeypatch.setattr(centrality, "materialize_with", materialize_and_count)
    return row_counts


def test_affinity_materializes_account_scores_only_in_final_step(
    spark, crowd, state_sizes
):
    expected = reference_pagerank(load_account_tag_edges(crowd), 0.7, ("tag", "Vote"))
    assert total_error(graphs.seed_tag_affinity(spark, crowd), expected) < 1e-4
    assert set(state_sizes[:-1]) == {4}


def test_authority_materializes_account_scores_only_in_final_step(
    spark, crowd, state_sizes
):
    assert (
        total_error(
            graphs.account_tag_authority(spark, crowd),
            reference_authority_scores(load_account_tag_edges(crowd)),
        )
        < 1e-4
    )
    assert set(state_sizes[:-1]) == {4}
