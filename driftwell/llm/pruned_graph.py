"""Nearest-neighbour graph for one shard of vectors, built and searched in batches within a single task.

Implements the Vamana graph (Subramanya et al., "DiskANN", 2019). A greedy search finds each point's candidate
neighbours. Pruning repeatedly selects the nearest candidate and drops every candidate that is `alpha` times closer to
the selected one than to the point, which leaves edges in diverse directions.
"""

from typing import NamedTuple

import numpy as np

NO_EDGE = -1

_ENTRY_POINTS = 16
_POINTS_PER_BATCH = 256
_EXPANSIONS_PER_STEP = 4
_MAX_COORDINATE = 1e15


class GraphSettings(NamedTuple):
    """Graph parameters: edges per node, the pruning factor, and the beam widths for building and searching."""

    degree: int = 32
    alpha: float = 1.2
    build_beam: int = 48
    search_beam: int = 128


def rescale_points(points: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Centre and scale points so that distances within `reference` suit float32. Distance ordering is preserved."""
    centre = np.median(reference, axis=0)
    scale = np.median(np.abs(reference - centre).max(axis=1)) or 1.0
    return (
        ((points - centre) / scale)
        .clip(-_MAX_COORDINATE, _MAX_COORDINATE)
        .astype(np.float32)
    )


def build_graph(points: np.ndarray, settings: GraphSettings) -> np.ndarray:
    """Build each point's adjacency list, padded with NO_EDGE. The points should be distinct and in random order.

    Points are inserted in batches of increasing size. The last column links all nodes in a ring to keep them reachable.
    """
    graph = np.full((len(points), 2 * settings.degree), NO_EDGE, np.int32)
    num_inserted = 1
    while num_inserted < len(points):
        batch = np.arange(
            num_inserted,
            min(2 * num_inserted, num_inserted + _POINTS_PER_BATCH, len(points)),
        )
        candidates = beam_search(
            points[:num_inserted],
            graph[:num_inserted],
            points[batch],
            settings.build_beam,
        )
        graph[batch, : settings.degree] = robust_prune(
            points, batch, candidates, settings
        )
        _add_reverse_edges(points, graph, batch, settings)
        num_inserted += len(batch)
    nodes = np.arange(len(points), dtype=np.int32)
    return np.column_stack(
        [robust_prune(points, nodes, graph, settings), np.roll(nodes, -1)]
    )


def beam_search(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the `beam_width` nearest nodes found by best-first search for each query, padded with NO_EDGE."""
    batches = np.array_split(queries, -(-len(queries) // _POINTS_PER_BATCH))
    return np.concatenate(
        [_search_batch(points, graph, batch, beam_width) for batch in batches]
    )


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Select up to `degree` diverse neighbours for each node from its distinct candidates."""
    batches = np.array_split(np.arange(len(nodes)), -(-len(nodes) // _POINTS_PER_BATCH))
    return np.concatenate(
        [
            _prune_batch(points, nodes[rows], candidates[rows], settings)
            for rows in batches
        ]
    )


def _search_batch(
    points: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    # The extra column is a sentinel for NO_EDGE.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_EDGE] = True
    beam = np.full((len(queries), beam_width), NO_EDGE, np.int32)
    distances = np.full(beam.shape, np.inf, np.float32)
    in_frontier = np.zeros(beam.shape, bool)

    def visit_nodes(query_ids: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Mark nodes as visited and return their squared distances, or infinity for those a query already visited."""
        rows, columns = np.nonzero(~visited[query_ids[:, None], nodes])
        visited[query_ids[:, None], nodes] = True
        deltas = points[nodes[rows, columns]] - queries[query_ids[rows]]
        squared_distances = np.full(nodes.shape, np.inf, np.float32)
        squared_distances[rows, columns] = np.einsum("nd,nd->n", deltas, deltas)
        return squared_distances

    active = np.arange(len(queries))
    candidates = [
        np.tile(np.arange(min(_ENTRY_POINTS, len(points))), (len(queries), 1))
    ]
    while len(active):
        candidate_distances = np.hstack(
            [visit_nodes(active, nodes) for nodes in candidates]
        )
        merged_distances = np.hstack([distances[active], candidate_distances])
        nearest_idx = np.argsort(merged_distances, axis=1)[:, :beam_width]
        distances[active] = np.take_along_axis(merged_distances, nearest_idx, 1)
        beam[active] = np.take_along_axis(
            np.hstack([beam[active], *candidates]), nearest_idx, 1
        )
        in_frontier[active] = np.take_along_axis(
            np.hstack([in_frontier[active], candidate_distances < np.inf]),
            nearest_idx,
            1,
        )

        active = active[in_frontier[active].any(axis=1)]
        expand_idx = np.argsort(~in_frontier[active], axis=1, kind="stable")[
            :, :_EXPANSIONS_PER_STEP
        ]
        in_frontier[active[:, None], expand_idx] = False
        candidates = [graph[beam[active, beam_idx]] for beam_idx in expand_idx.T]
    return np.where(distances < np.inf, beam, NO_EDGE)


def _prune_batch(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    settings: GraphSettings,
) -> np.ndarray:
    """Prune one batch of nodes. The first pass uses alpha = 1 so that a tight cluster cannot use up a node's edges."""
    deltas = points[candidates] - points[nodes, None]
    node_distances = np.einsum("ncd,ncd->nc", deltas, deltas)
    pairwise_distances = (
        node_distances[:, :, None]
        + node_distances[:, None, :]
        - 2 * deltas @ deltas.transpose(0, 2, 1)
    )
    neighbours = np.full((len(nodes), settings.degree), NO_EDGE, np.int32)
    degrees = np.zeros(len(nodes), int)
    distance_to_selected = np.where(candidates == NO_EDGE, -np.inf, np.inf)
    for alpha_squared in (1.0, settings.alpha**2):
        rows = np.arange(len(nodes))
        while len(rows):
            is_eligible = (
                alpha_squared * distance_to_selected[rows] > node_distances[rows]
            ) & (degrees[rows, None] < settings.degree)
            has_eligible = is_eligible.any(axis=1)
            rows, selected = (
                rows[has_eligible],
                np.where(is_eligible, node_distances[rows], np.inf).argmin(axis=1)[
                    has_eligible
                ],
            )
            neighbours[rows, degrees[rows]] = candidates[rows, selected]
            degrees[rows] += 1
            distance_to_selected[rows] = np.minimum(
                distance_to_selected[rows], pairwise_distances[rows, selected]
            )
            distance_to_selected[rows, selected] = -np.inf
    return neighbours


def _add_reverse_edges(
    points: np.ndarray, graph: np.ndarray, batch: np.ndarray, settings: GraphSettings
) -> None:
    """Add edges from the new nodes' neighbours back to them. Overflowing adjacency lists are pruned to `degree`."""
    rows, columns = np.nonzero(graph[batch] != NO_EDGE)
    order = np.argsort(graph[batch[rows], columns], kind="stable")
    sources = graph[batch[rows], columns][order]
    targets = batch[rows][order]
    while len(sources):
        slots = (
            (graph[sources] != NO_EDGE).sum(axis=1)
            + np.arange(len(sources))
            - sources.searchsorted(sources)
        )
        fits = slots < graph.shape[1]
        graph[sources[fits], slots[fits]] = targets[fits]
        sources, targets = sources[~fits], targets[~fits]
        if len(full_nodes := np.unique(sources)):
            graph[full_nodes, : settings.degree] = robust_prune(
                points, full_nodes, graph[full_nodes], settings
            )
            graph[full_nodes, settings.degree :] = NO_EDGE
