"""Reduce the verified tiles of a similarity join to one row per item, without materializing pairs.

A tile compares two bounded sets of items. For each item with an edge, it emits the edge count and
the minimum id reachable within the tile. These rows give the same connected components as the full
edge list, and never outnumber the input items.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from flagfall.llm.batches import Columns
from flagfall.operators.graphs import connected_components

EDGE_SUMMARY_SCHEMA = "id long, root long, n_links long"


def summarize_tile(adjacency: np.ndarray, rows: pa.Table, columns: pa.Table) -> Columns:
    """Return `EDGE_SUMMARY_SCHEMA` rows for an adjacency matrix that contains each edge once.

    `rows` and `columns` hold each item's `id` and the number of `copies` it represents.
    """
    row_mask = adjacency.any(axis=1)
    column_mask = adjacency.any(axis=0)
    adjacency = adjacency[row_mask][:, column_mask]
    row_ids, row_copies = (rows[name].to_numpy()[row_mask] for name in ("id", "copies"))
    column_ids, column_copies = (
        columns[name].to_numpy()[column_mask] for name in ("id", "copies")
    )

    ids = np.concatenate([row_ids, column_ids])
    roots = ids.copy()
    unvisited = np.ones(len(ids), bool)
    unvisited_rows = unvisited[: len(row_ids)]
    unvisited_columns = unvisited[len(row_ids) :]
    for start_row in range(len(row_ids)):
        if unvisited_rows[start_row]:
            members, frontier_rows = [], np.array([start_row])
            while len(frontier_rows):
                unvisited_rows[frontier_rows] = False
                frontier_columns = np.flatnonzero(
                    adjacency[frontier_rows].any(axis=0) & unvisited_columns
                )
                unvisited_columns[frontier_columns] = False
                members += [frontier_rows, frontier_columns + len(row_ids)]
                frontier_rows = np.flatnonzero(
                    adjacency[:, frontier_columns].any(axis=1) & unvisited_rows
                )
            component = np.concatenate(members)
            roots[component] = ids[component].min()
    counts = np.einsum("ij,j->i", adjacency, column_copies), np.einsum(
        "ij,i->j", adjacency, row_copies
    )
    return {"id": ids, "root": roots, "n_links": np.concatenate(counts)}


def components_from_summaries(summaries: DataFrame) -> DataFrame:
    """Aggregate materialized tile summaries to one row per `id`, with `n_links` and `component_id`."""
    edges = summaries.select(col("id").alias("source"), col("root").alias("target"))
    components = connected_components(edges).toDF("id", "component_id")
    return (
        summaries.groupBy("id")
        .agg(F.sum("n_links").alias("n_links"))
        .join(components, "id")
    )
