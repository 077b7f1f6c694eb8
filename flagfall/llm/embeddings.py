"""Find near-duplicate embeddings with an inverted multi-index and exact cosine verification.

Identical vectors are deduplicated first. Each distinct vector is indexed in its nearest grid cell
and also probes the next nearest cells. Adjacent cells are grouped into regions, so a vector is
shuffled once per region rather than once per probe. Large regions are split into tiles of bounded
size to handle skew.
"""

import math
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_union,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count_if,
    exists,
    explode,
    first,
    floor,
    forall,
    inline,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.llm.batches import Columns, to_list_array, map_groups
from flagfall.llm.corpus import deduplicate_by_id, count_chunks
from flagfall.llm.links import (
    EDGE_SUMMARY_SCHEMA,
    components_from_summaries,
    summarize_tile,
)
from flagfall.llm.multi_index import MultiIndex
from flagfall.operators.joins import lookup_join
from flagfall.sources.workspace import materialize, materialize_with_metrics

_QUERIES_PER_INDEXED_VECTOR = 4
_TRAVERSAL_ROWS = 1024


@dataclass(frozen=True)
class IndexSettings:
    """Target `recall` and vector counts for the training sample, each cell and each tile side.

    Another `trial_size` vectors are held out of training to tune the number of cells to probe.
    """

    recall: float = 0.99
    sample_size: int = 16_000
    cell_size: int = 32
    tile_size: int = 1500
    trial_size: int = 4000


def embedding_components(
    embeddings: DataFrame,
    threshold: float = 0.95,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links` (its degree), `component_id` (the minimum ID in its
    component) and `kept` (true for the row with that ID).

    Two rows share an edge if the index makes them a candidate pair and the double-precision cosine
    similarity of their `embedding` is at least `threshold`. There are no false positives; use
    `measure_edge_recall` to estimate the fraction of edges missed.

    Vectors that are null, empty or all zero, or contain a null or non-finite value, have no edges.
    Only vectors of the same dimension are compared. Null and duplicate IDs are handled by
    `deduplicate_by_id`; other columns are ignored.
    """
    if not 0 < threshold < 1:
        raise ValueError("threshold must lie between 0 and 1.")
    spark = embeddings.sparkSession
    df = deduplicate_by_id(embeddings.select("vec_id", "embedding"), "vec_id")
    digest = struct(*(xxhash64(lit(seed), "embedding").alias(seed) for seed in "ab"))
    df = df.withColumn("digest", when(_is_valid_embedding(), digest))
    distinct_df = materialize(
        df.filter(col("digest").isNotNull())
        .groupBy("digest", size("embedding").alias("dimension"))
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            first("embedding").alias("embedding"),
        )
    )
    edge_dfs = (
        _find_edges(
            distinct_df.filter(col("dimension") == dimension),
            count,
            threshold,
            settings,
        )
        for dimension, count in distinct_df.groupBy("dimension").count().collect()
    )
    edges_df = reduce(
        DataFrame.unionByName,
        edge_dfs,
        spark.createDataFrame([], EDGE_SUMMARY_SCHEMA).limit(0),
    )
    components_df = distinct_df.join(
        components_from_summaries(materialize(edges_df)), "id", "left"
    ).select(
        "digest",
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
        coalesce("component_id", "id").alias("component_id"),
    )
    digests_df = materialize(df.select("vec_id", "digest"))
    component_id = coalesce("component_id", "vec_id")
    return lookup_join(
        digests_df, components_df.filter("n_links > 0"), ["digest"], "left"
    ).select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("vec_id")).alias("kept"),
    )


def measure_edge_recall(
    embeddings: DataFrame,
    components: DataFrame,
    threshold: float = 0.95,
    query_step: int = 20,
    block_size: int = 2000,
) -> float:
    """Return the fraction of true edges found by `embedding_components`, or 1 if there are none.

    Rows whose ID is divisible by `query_step` serve as queries. The ground truth comes from a
    blockwise brute-force comparison of these queries against all rows.
    """
    df = deduplicate_by_id(embeddings.select("vec_id", "embedding"), "vec_id").filter(
        _is_valid_embedding()
    )
    is_query = col("vec_id") % query_step == 0
    df, counts = materialize_with_metrics(
        df, rows_in=F.count("*"), queries=count_if(is_query)
    )

    def get_block_id(num_rows: int, hash_partition: bool) -> Column:
        num_blocks = count_chunks(num_rows, block_size)
        block_id = pmod(xxhash64("vec_id"), lit(num_blocks))
        return (
            block_id
            if hash_partition
            else explode(sequence(lit(0), lit(num_blocks - 1)))
        )

    def assign_blocks(side_df: DataFrame, is_query_side: bool) -> DataFrame:
        side_df = side_df.withColumns(
            {"asks": lit(is_query_side), "dimension": size("embedding")}
        )
        side_df = side_df.withColumn(
            "query_block", get_block_id(counts["queries"], is_query_side)
        )
        return side_df.withColumn(
            "row_block", get_block_id(counts["rows_in"], not is_query_side)
        )

    tiles_df = assign_blocks(df.filter(is_query), True).unionByName(
        assign_blocks(df, False)
    )
    keys = ["dimension", "query_block", "row_block"]
    exact_df = map_groups(
        tiles_df, keys, partial(_count_exact_edges, threshold), "n_links long"
    )
    num_true_edges = exact_df.agg(F.sum("n_links")).first()[0]
    num_found_edges = components.filter(is_query).agg(F.sum("n_links")).first()[0]
    return num_found_edges / num_true_edges if num_true_edges else 1.0


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    return is_finite & exists("embedding", lambda x: x != 0)


def _find_edges(
    vectors: DataFrame, count: int, threshold: float, settings: IndexSettings
) -> DataFrame:
    """Return per-tile edge summaries for `count` distinct vectors of the same dimension."""
    num_samples = settings.sample_size + settings.trial_size
    sample_df = vectors.orderBy("digest").limit(num_samples).select("id", "embedding")
    grid_side = math.isqrt(count // settings.cell_size)
    samples = _l2_normalize(sample_df.toArrow().sort_by("id")["embedding"])
    index = MultiIndex.fit(
        samples,
        grid_side,
        threshold,
        settings.recall,
        settings.trial_size / num_samples,
    )
    assigned_df = materialize(
        vectors.select("id", "copies", "embedding", _probe_cells(index))
    )

    cells_per_region = max(1, settings.tile_size * index.side**2 // (2 * count))
    regions = array_distinct(
        transform("cells", lambda cell: floor(cell / cells_per_region))
    )
    probes_df = assigned_df.select("*", posexplode(regions).alias("turn", "region"))
    is_indexed = col("turn") == 0
    tile_counts_df = probes_df.groupBy("region").agg(
        ceil(count_if(is_indexed) / settings.tile_size).alias("columns"),
        ceil(F.count("*") / (_QUERIES_PER_INDEXED_VECTOR * settings.tile_size)).alias(
            "rows"
        ),
    )

    # Replicate each query vector across one row of the region's tile grid. Vectors indexed in the
    # region are also replicated down one column.
    def make_tile_key(row: Column, column: Column) -> Column:
        return struct(row.alias("row"), column.alias("column"))

    def make_range(count_col: str) -> Column:
        return sequence(lit(0), col(count_col) - 1)

    row_id, column_id = (
        pmod(xxhash64("id"), count_col) for count_col in ("rows", "columns")
    )
    row_tiles = transform(
        make_range("columns"), lambda column: make_tile_key(row_id, column)
    )
    column_tiles = transform(
        make_range("rows"), lambda row: make_tile_key(row, column_id)
    )
    tiles_df = lookup_join(
        probes_df, tile_counts_df.filter("columns > 0"), ["region"]
    ).select(
        "*",
        inline(
            when(is_indexed, array_union(row_tiles, column_tiles)).otherwise(row_tiles)
        ),
    )
    tiles_df = tiles_df.select(
        *assigned_df.columns,
        "region",
        "row",
        "column",
        (col("row") == row_id).alias("visits"),
        (is_indexed & (col("column") == column_id)).alias("resides"),
    )
    keys = ["region", "row", "column"]
    return map_groups(
        tiles_df, keys, partial(_verify_tile, threshold), EDGE_SUMMARY_SCHEMA
    )


def _probe_cells(index: MultiIndex) -> Column:
    """Return the `cells` each vector probes, starting with the cell it is indexed in."""

    @arrow_udf("array<int>")
    def traverse(embeddings: pa.Array) -> pa.Array:
        vectors = _l2_normalize(embeddings)
        blocks = np.array_split(vectors, len(vectors) // _TRAVERSAL_ROWS + 1)
        cells = np.concatenate(
            [np.column_stack(list(index.traverse(block))) for block in blocks]
        )
        return to_list_array(
            cells.ravel().astype(np.int32), np.arange(len(cells) + 1) * index.probes
        )

    return traverse("embedding").alias("cells")


def _verify_tile(threshold: float, tile: pa.Table) -> Columns:
    vectors = _l2_normalize(tile["embedding"])
    cells = _to_matrix(tile["cells"])
    ids = tile["id"]
    ids = ids.to_numpy()
    query_rows, indexed_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("visits", "resides")
    )
    indexed_cells = cells[indexed_rows, 0]
    probed_cells = cells[query_rows]
    adjacency = np.zeros((len(query_rows), len(indexed_rows)), bool)
    for cell in np.unique(indexed_cells):
        columns = np.flatnonzero(indexed_cells == cell)
        probing_rows = np.nonzero(probed_cells == cell)[0]
        candidates = indexed_rows[columns]
        for rows in np.array_split(
            probing_rows, len(probing_rows) // _TRAVERSAL_ROWS + 1
        ):
            queries = query_rows[rows]
            is_similar = vectors[queries] @ vectors[candidates].T >= threshold
            # If two vectors probe each other's cell, count the pair only for the lower query ID.
            query_cells, inverse = np.unique(cells[queries, 0], return_inverse=True)
            is_mutual = (cells[candidates] == query_cells[:, None, None]).any(axis=2)[
                inverse
            ]
            should_count = ~is_mutual | (ids[queries, None] < ids[candidates])
            adjacency[np.ix_(rows, columns)] = is_similar & should_count
    nodes = tile.select(["id", "copies"])
    return summarize_tile(adjacency, nodes.take(query_rows), nodes.take(indexed_rows))


def _count_exact_edges(threshold: float, tile: pa.Table) -> Columns:
    vectors = _l2_normalize(tile["embedding"])
    ids = tile["vec_id"].to_numpy()
    is_query = tile["asks"].to_numpy()
    is_similar = vectors[is_query] @ vectors[~is_query].T >= threshold
    return {"n_links": [np.sum(is_similar & (ids[is_query, None] != ids[~is_query]))]}


def _to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _l2_normalize(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    vectors = _to_matrix(embeddings).astype(np.float64)
    # Scale by the largest absolute value first so that squaring does not overflow or underflow.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
