"""Test the graph jobs against single-machine reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import length, lit, xxhash64

from pagetrail.operators.graph import (
    communities,
    components,
    link_model,
    related,
    suggestions,
    walks,
    waves,
)
from pagetrail.operators.graph.blocks import MESSAGE_SCHEMA, link_blocks
from pagetrail.operators.graph.links import pinned_links
from pagetrail.operators.joins import HotKeys
from pagetrail.queries import graph
from pagetrail.queries.inputs import load_silver_edges
from tests import graph_search
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    as_rows,
    assert_rows,
    reference_cleaned_rows,
    data_dir,
    edge_frame,
    frame,
    labels_by_page,
    get_physical_plan,
    write_tables,
)


@pytest.fixture(scope="module")
def odd_graph_dir(spark, tmp_path_factory):
    """Write the edge-case tables plus a long chain, a separate component, a cycle and a page with only self-links."""
    tables = generate_edge_case_tables()
    links = [
        *pairwise([5, *range(200, 212)]),
        (300, 301),
        (301, 302),
        (302, 300),
        (303, 300),
        (400, 400),
        (500, 5),
    ]
    edges = tables["clickstream"] + [
        (str(a), str(b), "3", "A", "B", "link") for a, b in links
    ]
    graph_tables = {"clickstream": edges, "article_labels": tables["article_labels"]}
    return write_tables(spark, graph_tables, tmp_path_factory.mktemp("graph"))


@pytest.fixture(params=["odd rows, salted", "sf0.01"])
def folder(request):
    if request.param == "sf0.01":
        return data_dir("sf0.01")
    request.getfixturevalue("salted")
    return request.getfixturevalue("odd_graph_dir")


def read_edges(folder: str, table: str = "edges") -> list[tuple]:
    return reference_cleaned_rows(folder, table, "prev_id, curr_id")


def read_click_counts(folder: str) -> Counter:
    clicks = Counter()
    for source, target, count in reference_cleaned_rows(
        folder, "counted", "prev_id, curr_id, clicks"
    ):
        clicks[source, target] += count
    return clicks


def test_page_rank(spark, folder):
    assert_rows(
        graph.page_rank(spark, folder),
        graph_search.page_rank(read_click_counts(folder)),
        tolerance=5e-7,
    )


def test_page_rank_on_graph_that_converges_immediately(spark):
    clicks = Counter({("1", "2"): 3, ("1", "3"): 1})
    edges = edge_frame(spark, [(*pair, count) for pair, count in clicks.items()])
    assert_rows(
        walks.page_rank(edges, damping=0.5), graph_search.page_rank(clicks, damping=0.5)
    )


def test_messages_are_combined_into_one_value_per_block_and_target(spark):
    links = spark.range(3000).selectExpr(
        "id DIV 3 AS source", "id % 3 AS target", "0.25D AS chance"
    )
    with link_blocks(links) as blocks:
        messages_df = blocks.each(
            lambda block: block.send(np.ones(len(block.pages))), MESSAGE_SCHEMA
        )
        values = np.frombuffer(b"".join(row.numbers for row in messages_df.collect()))
        assert len(values) == 3 * blocks.rows.count() and values.sum() == 750


def test_hub_links_are_balanced_across_blocks(spark, salted):
    star = spark.range(1, 2001).selectExpr(
        "stack(2, -5L, id, id, -5L) AS (source, target)", "1D AS chance"
    )

    def sum_messages_by_page(block, messages):
        return pa.table({"page": block.pages, "sum": block.received(messages)}).filter(
            block.is_own
        )

    with link_blocks(star) as blocks:
        sizes = [size for (size,) in as_rows(blocks.rows.select(length("chances")))]
        assert max(sizes) < 1.2 * min(sizes)
        sent = blocks.each(
            lambda block: block.send(np.ones(len(block.pages))), MESSAGE_SCHEMA
        )
        sent = blocks.given(
            sent,
            lambda block, messages: block.send(block.received(messages)),
            MESSAGE_SCHEMA,
        )
        sums = blocks.given(sent, sum_messages_by_page, "page bigint, sum double")
        assert_rows(sums, [(page, 2000.0) for page in (-5, *range(1, 2001))])


def test_components(spark, folder):
    assert_rows(
        graph.page_components(spark, folder),
        graph_search.components(read_edges(folder)),
    )


def test_long_chain_is_one_component(spark):
    result = components.find_page_components(
        edge_frame(spark, list(pairwise(range(1, 3001))))
    )
    assert_rows(
        result.groupBy("component_id", "component_size").count(), [("1", 3000, 3000)]
    )


def test_click_depth(spark, folder):
    assert_rows(
        graph.click_depth(spark, folder), graph_search.click_depths(read_edges(folder))
    )


def test_bfs_frontiers_of_long_chain_are_compacted(spark):
    chain = list(pairwise(map(str, range(1, 19))))
    depths = waves.click_depth(edge_frame(spark, chain))
    assert_rows(depths, graph_search.click_depths(chain))
    assert len({path.rpartition("/")[0] for path in depths.inputFiles()}) <= 6


def test_most_probable_paths(spark, folder):
    start = graph_search.busiest_source(read_edges(folder, "counted"))
    assert_rows(
        graph.likeliest_routes(spark, folder),
        graph_search.find_most_probable_paths(read_click_counts(folder), start),
    )


def test_label_propagation(spark, folder):
    expected = graph_search.propagate_labels(
        read_click_counts(folder), labels_by_page(folder, "NOT held_out")
    )
    assert_rows(graph.label_spreading(spark, folder), expected)


def test_communities_are_connected_and_have_higher_modularity_than_labels(
    spark, folder
):
    links = {
        (min(edge), max(edge)) for edge in read_edges(folder) if edge[0] != edge[1]
    }
    pages = graph_search.distinct_pages(links)
    labels = labels_by_page(folder)
    result = graph.page_communities(spark, folder)
    community = dict(result.select("page_id", "community_id").collect())

    intra_links = [
        link for link in links if community[link[0]] == community[link[1]]
    ] + list(zip(pages, pages))
    assert_rows(
        result,
        [
            (page, labels.get(page), *group)
            for page, *group in graph_search.components(intra_links)
        ],
    )
    by_label = {page: labels.get(page, (page,)) for page in pages}
    assert graph_search.modularity(links, community) > graph_search.modularity(
        links, by_label
    )


def test_ring_of_cliques_has_one_community_per_clique(spark):
    cliques = [range(start, start + 6) for start in range(10, 70, 10)]
    bridges = [(left[0], right[1]) for left, right in pairwise([*cliques, cliques[0]])]
    edges = edge_frame(
        spark,
        [pair for clique in cliques for pair in combinations(clique, 2)]
        + bridges
        + [(1, 2)],
    )
    expected = [
        (str(page), str(clique[0]), len(clique))
        for clique in [*cliques, (1, 2)]
        for page in clique
    ]
    assert_rows(communities.detect_page_communities(edges), expected)


def test_selects_best_community_for_hub_with_minimal_shuffles(spark, either_join):
    rows = [(1, 0, 12, 1, 12)] + [
        (1, 1, 12, group, 5) for group in [*range(2, 12), 7, 7]
    ]
    candidates = frame(
        spark,
        rows,
        "target bigint, weight bigint, degree bigint, group bigint, volume bigint",
    )
    hot_keys = HotKeys(candidates, "target")
    best_groups = [
        communities._select_best_groups(candidates, hot_keys, 100, iteration)
        for iteration in (1, 2)
    ]
    assert (1, 7, 12, pytest.approx(-0.0144), True) in as_rows(
        best_groups[0].union(best_groups[1])
    )
    assert get_physical_plan(best_groups[0]).count("hashpartitioning") == 1 + bool(
        hot_keys.salts
    )


def test_star_graph_is_one_community(spark):
    result = communities.detect_page_communities(
        edge_frame(spark, [(1, leaf) for leaf in range(2, 30)])
    )
    assert_rows(result.select("community_id", "community_size").distinct(), [("1", 29)])


@pytest.mark.parametrize("min_shared, min_similarity", [(3, 0.5), (1, 0.2), (2, 1)])
def test_related_pages_match_brute_force_jaccard(spark, min_shared, min_similarity):
    rng = random.Random(5)
    sources = {
        page: {99, *rng.sample(range(1, 9), rng.randint(0, 6))}
        for page in range(10, 60)
    }
    edges = edge_frame(
        spark, [(source, page) for page in sources for source in [*sources[page], page]]
    )
    pairs = [
        (a, b, len(sources[a] & sources[b]), len(sources[a] | sources[b]))
        for a, b in combinations(sources, 2)
    ]
    expected = [
        (str(a), str(b), shared, shared / union)
        for a, b, shared, union in pairs
        if shared >= min_shared and shared / union >= min_similarity
    ]
    assert expected
    assert_rows(related.find_related_pages(edges, min_shared, min_similarity), expected)


def test_suggestions_match_brute_force_path_scoring(spark, odd_graph_dir, salted):
    roles = ("first_leg", "second_leg", "returned")
    random_scores = {
        role: xxhash64(lit(role), "source", "target") / 2.0**63 for role in roles
    }
    pairs = link_model.build_neighbour_pairs(
        load_silver_edges(spark, odd_graph_dir)
    ).withColumns(random_scores)
    adjacency = defaultdict(list)
    for pair in pairs.collect():
        adjacency[pair.source].append(pair)

    expected = []
    for source, source_pairs in adjacency.items():
        paths = [(pair.returned, pair.target, pair.target) for pair in source_pairs] + [
            (
                first_hop.first_leg + second_hop.second_leg,
                second_hop.target,
                first_hop.target,
            )
            for first_hop in source_pairs
            for second_hop in adjacency[first_hop.target]
        ]
        linked = {source} | {pair.target for pair in source_pairs if pair.sent}
        best_paths = {
            target: (score, target, via)
            for score, target, via in sorted(paths)
            if target not in linked
        }
        top_paths = sorted(best_paths.values(), reverse=True)[:3]
        expected += [
            (source, target, via, score, rank)
            for rank, (score, target, via) in enumerate(top_paths, 1)
        ]
    assert_rows(suggestions.top_k_missing_links(pairs, 3), expected)


def test_low_scoring_paths_are_pruned_before_shuffle(spark, monkeypatch):
    rng = random.Random(3)
    original_best_missing = suggestions._best_missing
    path_counts = []
    edges = edge_frame(
        spark,
        [
            (page, target)
            for page in range(1, 301)
            for target in rng.sample(range(1, 301), 15)
        ],
    )
    roles = ("first_leg", "second_leg", "returned")
    random_scores = {
        role: xxhash64(lit(role), "source", "target") / 2.0**63 for role in roles
    }
    pairs = link_model.build_neighbour_pairs(edges).withColumns(random_scores)

    def spy_best_missing(paths, *args):
        path_counts.append(paths.count())
        return original_best_missing(paths, *args)

    monkeypatch.setattr(suggestions, "_best_missing", spy_best_missing)
    assert suggestions.top_k_missing_links(pairs, 3).count() == 900
    assert sum(path_counts) < 3 * pairs.count()


def test_suggestions_outperform_popularity_baseline_on_held_out_links(spark):
    clicks = read_click_counts(data_dir("sf0.01"))
    rng = random.Random(2)
    held_out = {
        pair for pair in sorted(clicks) if pair[0] != pair[1] and rng.random() < 0.1
    }
    train = {
        pair: min(count, 10**9)
        for pair, count in clicks.items()
        if pair not in held_out
    }
    rows = as_rows(
        suggestions.suggest_links(
            edge_frame(spark, [(*pair, count) for pair, count in train.items()])
        )
    )
    suggested = {(page, target) for page, _, target, *_ in rows}
    assert len(suggested) == len(rows) and not suggested & set(train)
    assert all(
        page != target and 1 <= rank <= 5 and 0 < probability < 1
        for page, rank, target, _, probability in rows
    )

    popular = [
        page for page, _ in Counter(target for _, target in train).most_common(50)
    ]
    baseline_hits = sum(
        b in [page for page in popular if (a, page) not in train][:5]
        for a, b in held_out
    )
    assert len(suggested & held_out) > 1.5 * baseline_hits

    hits_by_probability = [
        (page, target) in held_out
        for page, _, target, *_ in sorted(rows, key=lambda row: row[-1])
    ]
    assert sum(hits_by_probability[len(rows) // 2 :]) > 2 * sum(
        hits_by_probability[: len(rows) // 2]
    )


def test_link_label_does_not_leak_into_features(spark):
    def collect_reciprocal_examples(links: list[tuple]) -> set[tuple]:
        examples = link_model._build_training_examples(
            link_model.build_neighbour_pairs(edge_frame(spark, links)), routes_per_tie=1
        )
        return {(tuple(features), label) for features, label in as_rows(examples)}

    ((features, label),) = collect_reciprocal_examples([(2, 1)])
    assert not label and collect_reciprocal_examples([(2, 1), (1, 2)]) == {
        (features, True)
    }


def test_pinned_links_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    with pinned_links(
        spark.range(3).selectExpr("id AS source", "id + 1 AS target")
    ) as get_outgoing_links:
        assert spark.conf.getAll == original_conf
        assert_rows(get_outgoing_links(spark.range(1).toDF("page")), [(0, 1)])


def test_suggestions_without_training_signal(spark):
    assert_rows(
        suggestions.suggest_links(edge_frame(spark, [(2, 1)])),
        [("1", 1, "2", None, 0.5)],
    )
