"""Tests comparing PageRank, connected components, communities and peers with dense or brute-force references."""

import re
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest

from tallyweek.network import communities, components, expertise, peers
from tallyweek.operators.frames import create_small_df
from tallyweek.plans import network
from tallyweek.runtime import scratch
from tallyweek.sources.tables import SiteData
from tests import brute_force as brute
from tests.support import assert_rows_equal, read_report, collect_rows


def make_edges_df(spark, pairs):
    rows = [(*pair, weight) for pair, weight in Counter(pairs).items()]
    return create_small_df(spark, rows, "source bigint, target bigint, weight bigint")


def assert_matches_exact_pagerank(scores_df, edges) -> None:
    users = sorted({user for edge in edges for user in edge})
    adjacency = np.zeros((len(users), len(users)))
    np.add.at(adjacency, tuple(np.searchsorted(users, edges).T), 1)
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transitions = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / len(users)
    )
    expected = np.linalg.solve(
        np.eye(len(users)) - 0.85 * transitions.T,
        np.full(len(users), 0.15 / len(users)),
    )
    actual = sorted(collect_rows(scores_df))
    assert [row[:3] for row in actual] == list(
        zip(users, adjacency.sum(axis=0), adjacency.sum(axis=1), strict=True)
    )
    np.testing.assert_allclose(
        [row.expertise for row in actual], expected, rtol=2 * expertise.TOLERANCE
    )


def compute_modularity(edges, community_by_user: dict) -> float:
    internal_edge_count = sum(
        community_by_user[asker] == community_by_user[answerer]
        for asker, answerer in edges
    )
    volumes = Counter(community_by_user[user] for edge in edges for user in edge)
    return internal_edge_count / len(edges) - sum(
        (volume / 2 / len(edges)) ** 2 for volume in volumes.values()
    )


def compute_sequential_louvain_modularity(edges) -> float:
    """Return the modularity Louvain reaches by moving one node at a time, with no limit on sweeps or levels."""
    node_by_user = {user: user for edge in edges for user in edge}
    while True:
        adjacency = defaultdict(list)
        for endpoints in edges:
            for source, target in (endpoints, endpoints[::-1]):
                adjacency[node_by_user[source]].append(node_by_user[target])
        labels = {node: node for node in adjacency}
        volumes, previous_labels = {
            node: len(neighbours) for node, neighbours in adjacency.items()
        }, None
        while labels != previous_labels:
            previous_labels = dict(labels)
            for node, neighbours in sorted(adjacency.items()):
                weights = Counter(
                    labels[neighbour] for neighbour in neighbours if neighbour != node
                )
                volumes[labels[node]] -= len(neighbours)
                gains = {
                    c: 2 * len(edges) * weights[c] - len(neighbours) * volumes[c]
                    for c in (labels[node], *weights)
                }
                labels[node] = max(gains, key=gains.get)
                volumes[labels[node]] += len(neighbours)
        if len(set(labels.values())) == len(labels):
            return compute_modularity(edges, node_by_user)
        node_by_user = {user: labels[node] for user, node in node_by_user.items()}


def test_expertise_matches_exact_pagerank(spark, site):
    assert_matches_exact_pagerank(
        network.expertise_rank(spark, site.path), brute.build_answer_edges(site)
    )


def test_expertise_converges_on_path_ending_in_cycle(spark):
    edges = [*pairwise(range(30)), (29, 27)]
    assert_matches_exact_pagerank(
        expertise.expertise_scores(make_edges_df(spark, edges)), edges
    )


def test_connected_components_match_union_find(spark, site):
    component_by_user = {}
    for edge in brute.build_answer_edges(site):
        smaller, larger = sorted(
            (component_by_user.setdefault(user, {user}) for user in edge), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_user |= dict.fromkeys(smaller, larger)
    expected = [
        (user, min(component), len(component))
        for user, component in component_by_user.items()
    ]
    assert_rows_equal(network.answer_network_components(spark, site.path), expected)


def test_long_path_is_one_connected_component(spark, monkeypatch):
    monkeypatch.setattr(scratch, "GATHERED_ROWS", 100)
    actual_df = components.connected_components(
        make_edges_df(spark, pairwise(range(200)))
    )
    assert_rows_equal(actual_df, [(user, 0, 200) for user in range(200)])


def test_communities_cover_all_users_and_report_correct_modularity(
    spark, site, out_dir
):
    edges = brute.build_answer_edges(site)
    members = collect_rows(
        network.answer_network_communities(spark, site.path, out_dir)
    )
    assert sorted(member.user_id for member in members) == sorted(
        {user for edge in edges for user in edge}
    )
    users_by_community = defaultdict(list)
    for member in members:
        users_by_community[member.community_id, member.community_size].append(
            member.user_id
        )
    assert all(
        key == (min(users), len(users)) for key, users in users_by_community.items()
    )
    modularity = compute_modularity(
        edges, {member.user_id: member.community_id for member in members}
    )
    assert read_report(out_dir, "communities")["modularity"] == pytest.approx(
        modularity
    )
    assert modularity >= 0.95 * compute_sequential_louvain_modularity(edges)


def test_large_graph_modularity_is_close_to_sequential_louvain(spark, large_site):
    edges = brute.build_answer_edges(large_site)
    members = collect_rows(network.answer_network_communities(spark, large_site.path))
    assert len(members) > 1_000
    modularity = compute_modularity(
        edges, {member.user_id: member.community_id for member in members}
    )
    assert modularity >= 0.95 * compute_sequential_louvain_modularity(edges)


def test_detects_planted_communities(spark):
    cliques = [range(start, start + 8) for start in range(0, 48, 8)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)] + list(
        pairwise(range(0, 48, 8))
    )
    members_df, _ = communities.find_communities(make_edges_df(spark, edges))
    assert_rows_equal(
        members_df, [(user, clique[0], 8) for clique in cliques for user in clique]
    )


def assert_peers_near_optimal(peers_df, site) -> None:
    posts = site.rows("site_posts")
    users = brute.established(site)
    tags = {
        post.post_id: set(re.findall("<([^<>]+)>", post.tags or ""))
        for post in posts
        if post.post_type_id == 1
    }
    answers = [
        post for post in posts if post.post_type_id == 2 and post.owner_user_id in users
    ]
    counts = Counter(
        (post.owner_user_id, tag)
        for post in answers
        for tag in tags.get(post.parent_id, ())
    )
    profiles = pd.Series(counts).unstack(fill_value=0)
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    cosine_similarities = (profiles @ profiles.T) * (1 - np.eye(len(profiles)))

    peers_by_user = defaultdict(list)
    for pair in sorted(collect_rows(peers_df), key=lambda pair: pair.peer_rank):
        assert (
            0
            < pair.similarity
            == pytest.approx(cosine_similarities.at[pair.user_id, pair.peer_id])
        )
        peers_by_user[pair.user_id].append(pair)
    for pairs in peers_by_user.values():
        assert [pair.peer_rank for pair in pairs] == [1, 2, 3, 4, 5][
            : len({pair.peer_id for pair in pairs})
        ]
        assert all(
            previous.similarity >= current.similarity
            for previous, current in pairwise(pairs)
        )
    total_similarity = sum(
        pair.similarity for pairs in peers_by_user.values() for pair in pairs
    )
    assert (
        total_similarity
        >= 0.95 * np.sort(cosine_similarities.to_numpy(), axis=1)[:, -5:].sum()
    )


def test_quality_lower_bound_subtracts_margin_of_error_unless_all_users_are_sampled():
    optimal = dict.fromkeys(range(100), 2.0)
    achieved = dict.fromkeys(range(90), 2.0)
    assert peers.quality_lower_bound(achieved, optimal, 100, 100) == pytest.approx(0.9)
    assert peers.quality_lower_bound(achieved, optimal, 100, 10**9) == pytest.approx(
        0.9 - 3.09 * 0.0302, abs=0.001
    )


def test_peers_are_near_optimal(spark, site):
    assert_peers_near_optimal(network.similar_answerers(spark, site.path), site)


def test_peers_are_near_optimal_with_small_blocks_and_audit_sample(
    spark, large_site, monkeypatch
):
    monkeypatch.setattr(peers, "AUDIT_ERROR", 0.15)
    data = SiteData(spark, large_site.path)
    profiles_df = peers.tag_profiles(data.established(1_000), data.posts())
    assert_peers_near_optimal(
        peers.find_nearest_peers(profiles_df, block_size=8), large_site
    )
