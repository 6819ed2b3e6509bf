"""Connected components of a graph or of adjacent grid cells. A single component may span most of the data."""

import itertools
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from driftwell.functions.numbers import floor_double
from driftwell.operators.frames import named_columns
from driftwell.operators.skew import join_salted
from driftwell.session import materialize


def grid_components(cells_df: DataFrame, tile_sizes: Mapping[str, int]) -> DataFrame:
    """Label distinct grid cells so that cells connected through adjacent cells share a `component`.

    `tile_sizes` maps each integer axis to its tile size. Cells are adjacent if they differ by at most one on each axis.
    Tiles overlap by one cell and are labelled independently, so the graph only contains edges between tiles.
    """
    axes = list(tile_sizes)
    sizes = list(tile_sizes.values())
    tiled_df = cells_df.select(*axes)
    for axis, size in tile_sizes.items():
        offset = f"int(pmod({axis}, {size}))"
        replicated_df = tiled_df.selectExpr(
            "*", f"explode(IF({offset} = 0, array(0, 1), array(0))) AS back_{axis}"
        )
        tiled_df = replicated_df.selectExpr(
            "*",
            f"{floor_double(f'({axis} / {size})')} - back_{axis} AS tile_{axis}",
            f"{offset} + back_{axis} * {size} AS at_{axis}",
        )
    tile_cols = [f"tile_{axis}" for axis in axes]
    offset_cols = [f"at_{axis}" for axis in axes]

    def label_tile(pdf: pd.DataFrame) -> pd.DataFrame:
        return pdf.assign(label=_label_cells(pdf[offset_cols].to_numpy(), sizes))

    labelled_df = tiled_df.groupBy(*tile_cols).applyInPandas(
        label_tile, tiled_df.selectExpr("*", "0L AS label").schema
    )
    local_components_df = materialize(
        labelled_df.selectExpr(
            *axes,
            f"concat_ws('/', {', '.join(tile_cols)}, label) AS node",
            f"{' + '.join(f'back_{axis}' for axis in axes)} = 0 AS is_home",
        )
    )
    primary_df = local_components_df.where("is_home")
    overlaps_df = primary_df.join(
        local_components_df.where("NOT is_home").selectExpr(*axes, "node AS target"),
        axes,
    )
    components_df = connected_components(
        overlaps_df.selectExpr("node AS source", "target")
    )
    return primary_df.join(components_df, "node", "left").selectExpr(
        *axes, "coalesce(component, node) AS component"
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` connected by undirected (source, target) edges to a representative node, its `component`.

    Each iteration contracts every partition's edges to stars centred on the lowest-hash nodes, then merges each node
    into its lowest-hash centre. The hash changes on each iteration, so the graph shrinks by a constant factor
    regardless of its diameter (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    mappings = []
    edges_df = _deduplicate_edges(edges_df)
    while not edges_df.isEmpty():
        rank_expr = f"xxhash64({len(mappings)}, {{}})".format
        ranked_df = edges_df.select(
            "*",
            *named_columns(
                source_rank=rank_expr("source"), target_rank=rank_expr("target")
            ),
        )
        stars_df = materialize(
            ranked_df.mapInPandas(_contract_to_stars, edges_df.schema)
        )
        aggregates = named_columns(
            component=f"min(struct({rank_expr('target')}, target)).target"
        )
        mapping_df = materialize(
            stars_df.groupBy(col("source").alias("node")).agg(*aggregates)
        )
        # Salt the join on target: a node is the source of at most one edge per partition, but a centre can be a hot key.
        merged_df = join_salted(
            stars_df,
            mapping_df.toDF("target", "merged_target"),
            ["target"],
            spread_by="source",
        )
        merged_df = merged_df.join(mapping_df.toDF("source", "merged_source"), "source")
        edges_df = _deduplicate_edges(
            merged_df.selectExpr("merged_source AS source", "merged_target AS target")
        )
        mappings.append(mapping_df)
    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "component")
    for mapping_df in reversed(mappings):
        joined_df = join_salted(
            mapping_df,
            labels_df.toDF("component", "later"),
            ["component"],
            spread_by="node",
            how="left",
        )
        labels_df = materialize(
            joined_df.selectExpr("node", "coalesce(later, component) AS component")
        )
    return labels_df


def _deduplicate_edges(edges_df: DataFrame) -> DataFrame:
    canonical_df = edges_df.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    )
    return materialize(canonical_df.where("source != target").distinct())


def _contract_to_stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace a partition's edges with one edge from each node to the lowest-ranked node in its local component."""
    if pdfs := list(batches):
        edges_pdf = pd.concat(pdfs)
        endpoints = edges_pdf[["source", "target"]].to_numpy().ravel()
        rank_order = np.argsort(
            edges_pdf[["source_rank", "target_rank"]].to_numpy().ravel()
        )
        codes = np.empty_like(rank_order)
        codes[rank_order], nodes = pd.factorize(endpoints[rank_order])
        yield pd.DataFrame(
            {
                "source": nodes,
                "target": nodes[
                    _min_component_labels(len(nodes), codes[0::2], codes[1::2])
                ],
            }
        )


def _label_cells(offsets: np.ndarray, sizes: list[int]) -> np.ndarray:
    """Label each cell in a tile with the lowest cell ID in its component, independent of row order."""
    strides = np.cumprod([1, *(size + 2 for size in sizes[:-1])])
    cell_ids, inverse = np.unique(offsets @ strides, return_inverse=True)
    deltas = np.array(list(itertools.product((-1, 0, 1), repeat=len(sizes)))) @ strides
    neighbours = cell_ids[:, None] + deltas[deltas > 0]
    indices = np.searchsorted(cell_ids, neighbours).clip(max=len(cell_ids) - 1)
    is_adjacent = cell_ids[indices] == neighbours
    return cell_ids[
        _min_component_labels(
            len(cell_ids), is_adjacent.nonzero()[0], indices[is_adjacent]
        )
    ][inverse]


def _min_component_labels(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to num_nodes - 1 with the lowest node in their component, given the edges (left, right)."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root
