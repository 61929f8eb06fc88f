from collections import Counter, defaultdict
from itertools import permutations
from unittest.mock import patch

import numpy as np
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from tagtide.network.centrality import hashtag_centrality
from tagtide.network.communities import hashtag_communities
from tagtide.network.groups import hashtag_groups
from tagtide.plans.checkpoints import BROADCAST_LIMIT_SETTING
from tagtide.queries import networks
from tagtide.queries.inputs import table
from tests.building import posts_with_tags
from tests.comparing import assert_rows, rows_of


def _edge_weights(posts_df) -> Counter:
    tag_sets = (
        set(tags or ()) - {None} for (tags,) in rows_of(posts_df.select("hashtags"))
    )
    return Counter(pair for tags in tag_sets for pair in permutations(tags, 2))


def test_long_path_forms_single_connected_component(spark):
    edges = [[f"t{i:03}", f"t{i + 1:03}"] for i in range(100)]
    components_df = hashtag_groups(
        posts_with_tags(
            spark, [*edges, *edges, ["x", "y"], ["y", "x", "x"], ["y", "t000"]]
        )
    )
    assert_rows(
        components_df,
        [(f"t{i:03}", "t000", 101) for i in range(101)]
        + [("x", "x", 2), ("y", "x", 2)],
    )


def test_centrality_matches_exact_pagerank(spark, odd_dir):
    star_df = posts_with_tags(spark, [["hub", f"leaf{i}"] for i in range(30)])
    posts_df = table(spark, odd_dir, "posts").union(star_df)
    weights = _edge_weights(posts_df)
    tags = sorted({tag for tag, _ in weights})
    adjacency = np.array([[weights[a, b] for a in tags] for b in tags])
    strengths = adjacency.sum(axis=0)
    expected = np.linalg.solve(
        np.eye(len(tags)) - 0.85 * adjacency / strengths,
        np.full(len(tags), 0.15 / len(tags)),
    )

    actual = sorted(rows_of(hashtag_centrality(posts_df)))
    assert [row[:2] for row in actual] == list(zip(tags, strengths, strict=True))
    np.testing.assert_allclose([score for *_, score in actual], expected, rtol=0.01)


def test_centrality_scores_are_unchanged_without_per_iteration_broadcast(spark):
    tag_lists = [["hub", f"leaf{i}"] for i in range(30)]
    expected = rows_of(hashtag_centrality(posts_with_tags(spark, tag_lists)))
    session = spark.newSession()
    session.conf.set(BROADCAST_LIMIT_SETTING, 5000)
    with patch.object(F, "broadcast", wraps=broadcast) as broadcast_spy:
        assert_rows(hashtag_centrality(posts_with_tags(session, tag_lists)), expected)
    assert broadcast_spy.call_count <= 4


def test_communities_separate_cliques_joined_by_weak_edges(spark):
    cliques = [[f"{prefix}{i}" for i in range(4)] for prefix in "abc"]
    tag_lists = (
        cliques * 5
        + [["a0", "b0"], ["b0", "c0"]] * 2
        + [["a1", "newcomer", None], ["x", "y"], ["alone"], None]
    )
    members = defaultdict(list)
    for tag, community, size, _ in sorted(
        rows_of(hashtag_communities(posts_with_tags(spark, tag_lists)))
    ):
        members[community, size].append(tag)
    assert members == {
        ("a0", 5): [*cliques[0], "newcomer"],
        ("b0", 4): cliques[1],
        ("c0", 4): cliques[2],
        ("x", 2): ["x", "y"],
    }


def test_communities_cover_all_nodes_with_high_modularity(spark, data_dir):
    weights = _edge_weights(table(spark, data_dir, "posts"))
    actual = rows_of(networks.hashtag_communities(spark, data_dir))
    labels = {tag: community for tag, community, *_ in actual}
    assert sorted(tag for tag, *_ in actual) == sorted({tag for tag, _ in weights})

    volumes, strengths = Counter(), Counter()
    for (tag, _), weight in weights.items():
        volumes[labels[tag]] += weight
        strengths[tag] += weight
    assert {tag: strength for tag, *_, strength in actual} == strengths
    internal_fraction = (
        sum(weight for (a, b), weight in weights.items() if labels[a] == labels[b])
        / weights.total()
    )
    assert (
        internal_fraction
        - sum(volume**2 for volume in volumes.values()) / weights.total() ** 2
        > 0.65
    )
