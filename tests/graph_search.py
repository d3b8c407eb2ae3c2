"""In-memory reference implementations of the graph algorithms, over ``(source, target)`` edges and click counts."""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np

Pair = tuple[str, str]


def distinct_pages(edges: Iterable[Pair]) -> list[str]:
    return sorted({page for edge in edges for page in edge})


def busiest_source(edges: list[Pair]) -> str:
    counts = Counter(source for source, _ in edges)
    return min(counts, key=lambda page: (-counts[page], page))


def transition_probabilities(clicks: Counter) -> dict[str, dict[str, float]]:
    outgoing_clicks = Counter()
    transitions = defaultdict(dict)
    for (source, _), count in clicks.items():
        outgoing_clicks[source] += count
    for (source, target), count in clicks.items():
        transitions[source][target] = count / outgoing_clicks[source]
    return transitions


def page_rank(clicks: Counter, damping: float = 0.85) -> list[tuple]:
    pages = distinct_pages(clicks)
    transitions = transition_probabilities(clicks)
    page_index = {page: index for index, page in enumerate(pages)}
    transition_matrix = np.full((len(pages), len(pages)), 1 / len(pages))
    for source, targets in transitions.items():
        transition_matrix[:, page_index[source]] *= 1 - damping
        for target, probability in targets.items():
            transition_matrix[page_index[target], page_index[source]] += (
                damping * probability
            )
    # Solve for the stationary distribution: the scores are unchanged by a transition and sum to 1.
    scores = np.linalg.solve(
        np.eye(len(pages)) - transition_matrix + 1, np.ones(len(pages))
    )
    return list(zip(pages, scores.tolist()))


def components(edges: list[Pair]) -> list[tuple]:
    component_by_page = {page: {page} for page in distinct_pages(edges)}
    for source, target in edges:
        smaller, larger = sorted(
            (component_by_page[source], component_by_page[target]), key=len
        )
        if smaller is not larger:
            larger |= smaller
            component_by_page.update(dict.fromkeys(smaller, larger))
    return [
        (page, min(members), len(members))
        for page, members in component_by_page.items()
    ]


def click_depths(edges: list[Pair]) -> list[tuple]:
    visited = frontier = {busiest_source(edges): (0, None)}
    sorted_edges = sorted(set(edges), reverse=True)
    while frontier:
        frontier = {
            b: (frontier[a][0] + 1, a)
            for a, b in sorted_edges
            if a in frontier and b not in visited
        }
        visited = visited | frontier
    return [(page, *visited.get(page, (None, None))) for page in distinct_pages(edges)]


def find_most_probable_paths(clicks: Counter, start: str) -> list[tuple]:
    transitions = transition_probabilities(clicks)
    best_probabilities = {}
    queue = [(-1.0, start)]
    while queue:
        neg_probability, page = heapq.heappop(queue)
        if page not in best_probabilities:
            best_probabilities[page] = -neg_probability
            for target, probability in transitions[page].items():
                heapq.heappush(queue, (neg_probability * probability, target))
    return list(best_probabilities.items())


def propagate_labels(clicks: Counter, seed_labels: dict[str, str]) -> list[tuple]:
    pages = distinct_pages(clicks)
    labelled = {page: (seed_labels[page], 0) for page in pages if page in seed_labels}
    for iteration in range(1, len(pages)):
        votes = defaultdict(Counter)
        for edge, count in clicks.items():
            for neighbour, page in (edge, edge[::-1]):
                if neighbour in labelled and page not in labelled:
                    votes[page][labelled[neighbour][0]] += count
        if not votes:
            break
        for page, topic_votes in votes.items():
            labelled[page] = (max(sorted(topic_votes), key=topic_votes.get), iteration)
    return [(page, *labelled.get(page, (None, None))) for page in pages]


def modularity(edges: set[Pair], community_by_page: dict[str, object]) -> float:
    community_degrees = Counter(
        community_by_page[page] for edge in edges for page in edge
    )
    num_internal_edges = sum(
        community_by_page[source] == community_by_page[target]
        for source, target in edges
    )
    return num_internal_edges / len(edges) - sum(
        (degree / (2 * len(edges))) ** 2 for degree in community_degrees.values()
    )
