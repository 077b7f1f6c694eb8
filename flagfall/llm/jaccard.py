"""Exact Jaccard similarity join over word shingles, using grouped prefix filtering.

Based on GroupJoin from Bouros et al., "Spatio-Textual Similarity Joins" (2012):

1. Sort each set in a global order, rarest shingle first, and deduplicate identical sets into a
   single member.
2. Group members by size and prefix, so that the filters run on groups instead of members.
3. Bucket groups by their most frequent prefix shingle (`home`). A join on prefix shingles, with
   size and positional filters, finds the buckets that may contain a match for each group.
4. Compare pairs of buckets in tiles of bounded size. Each tile filters its group pairs, expands
   the remaining ones to member pairs, and verifies those by exact set intersection.

A cluster of near-duplicates falls into one bucket, which is split into chunks. The first chunk is
compared with all the others, and members connected by that pass are not compared again.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    first,
    floor,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.llm.arrays import concat_ranges
from flagfall.llm.batches import Columns, map_groups, unpack_rows
from flagfall.llm.corpus import deduplicate_by_id, wrap_rows_in_struct
from flagfall.llm.links import (
    EDGE_SUMMARY_SCHEMA,
    components_from_summaries,
    summarize_tile,
)
from flagfall.llm.shingles import build_ordered_shingle_sets
from flagfall.operators.joins import adaptive_join
from flagfall.sources.workspace import materialize

# Target members per chunk. Chunks hold fewer when sets exceed `_TYPICAL_SET_SIZE` shingles.
_MEMBERS_PER_CHUNK = 1000
_TYPICAL_SET_SIZE = 500
_SHINGLES_PER_PRODUCT = 4096


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    min_percent: int = 80,
    count_links: bool = False,
    block_bytes: int = 1 << 21,
    chunk_members: int = _MEMBERS_PER_CHUNK,
) -> DataFrame:
    """Cluster documents into connected components by Jaccard similarity.

    Returns one row per document with `doc_id`, `n_shingles` and `component_id`, the minimum
    document ID in its component.

    Each document is represented by the 64-bit hashes of its distinct `width`-word shingles, after
    ASCII lowercasing. A shorter text yields a single shingle. Two documents are linked if their
    Jaccard similarity is at least `min_percent` / 100. `count_links` adds `n_links`, the number of
    directly linked documents, at the cost of comparing all pairs in a near-duplicate cluster.
    `block_bytes` and `chunk_members` limit task memory and do not affect the result.

    Null or blank texts have no shingles and no links. IDs are handled by `deduplicate_by_id`;
    other columns are ignored.
    """
    if width < 1 or not 0 < min_percent <= 100:
        raise ValueError("width must be at least 1, and min_percent from 1 to 100.")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    sets = build_ordered_shingle_sets(docs, width, min_percent, block_bytes)
    sets = materialize(sets.withColumn("group", xxhash64("size", "prefix")))
    candidate_sets = sets.where("n_shared > 0")
    distinct_sets = materialize(
        candidate_sets.groupBy("group", "digest").agg(
            F.min("id").alias("id"),
            F.count("*").alias("copies"),
            F.max("size").alias("size"),
        )
    )
    buckets, candidate_pairs = _assign_buckets_and_pairs(
        candidate_sets.join(distinct_sets, "id", "left_semi"), min_percent
    )
    members = distinct_sets.join(buckets, "group").select(
        "id",
        "group",
        "home",
        "copies",
        (greatest(col("size") / _TYPICAL_SET_SIZE, lit(1)) / chunk_members).alias(
            "load"
        ),
    )
    verify = partial(_verify_candidates, candidate_sets, candidate_pairs, min_percent)
    components = _find_components(materialize(members), verify, count_links)

    set_components = distinct_sets.join(components, "id", "left").select(
        "group",
        "digest",
        coalesce("component_id", "id").alias("component_id"),
        (zeroifnull("n_links") + col("copies") - 1).alias("n_links"),
    )
    all_sets = sets.select("id", "size", "group", "digest")
    result = adaptive_join(
        all_sets, set_components, ["group", "digest"], "left"
    ).select(
        col("id").alias("doc_id"),
        col("size").alias("n_shingles"),
        coalesce("component_id", "id").alias("component_id"),
        zeroifnull("n_links").alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, min_percent: int = 80
) -> DataFrame:
    """Keep the lowest-ID document in each `jaccard_components` cluster, with all its columns."""
    docs = deduplicate_by_id(docs)
    components = jaccard_components(docs, width, min_percent)
    duplicate_ids = materialize(
        components.where("doc_id <> component_id").select("doc_id")
    )
    return (
        wrap_rows_in_struct(docs)
        .join(duplicate_ids, "doc_id", "left_anti")
        .select("row.*")
    )


def _assign_buckets_and_pairs(
    members: DataFrame, percent: int
) -> tuple[DataFrame, DataFrame]:
    """Return each candidate group's bucket (`home`) and the buckets it must probe (`partner`)."""
    group_aggs = [first(name).alias(name) for name in ("size", "n_shared", "prefix")]
    groups = members.groupBy("group").agg(F.count("*").alias("members"), *group_aggs)
    # Positional filter: at the first common shingle, the suffix length bounds the other set's size.
    suffix_length = col("n_shared") - col("position")
    max_match_size = floor(suffix_length * (100 + percent) / percent) - col("size")
    postings = groups.select("*", posexplode("prefix").alias("position", "shingle"))
    postings = materialize(
        postings.select(
            "shingle", "group", "members", "size", max_match_size.alias("reach")
        )
    )
    shingle_counts = postings.groupBy("shingle").agg(F.sum("members").alias("holders"))
    postings = materialize(
        adaptive_join(postings, shingle_counts.where("holders > 1"), ["shingle"])
    )

    bucket_key = max_by("shingle", struct("holders", "shingle")).alias("home")
    buckets = materialize(postings.groupBy("group").agg(bucket_key))
    bucket_bounds = (
        postings.join(buckets, "group")
        .groupBy("shingle", col("home").alias("partner"))
        .agg(F.min("size").alias("least_size"), F.max("reach").alias("greatest_reach"))
    )
    candidates = adaptive_join(postings, bucket_bounds, ["shingle"])
    candidates = candidates.where("least_size <= reach AND size <= greatest_reach")
    return buckets, materialize(candidates.select("group", "partner").distinct())


def _find_components(
    members: DataFrame,
    verify: Callable[[DataFrame, Column], DataFrame],
    count_links: bool,
) -> DataFrame:
    """Find connected components, skipping some redundant pairs unless `count_links` is set."""
    chunked = _assign_chunks(members.withColumn("settled", lit(None).cast("long")))
    probe_all_chunks = lit(count_links) | (col("chunk") == 0)
    components = materialize(
        components_from_summaries(verify(chunked, probe_all_chunks))
    )
    pending = chunked.where("chunk > 0").select(members.columns)
    if count_links or pending.isEmpty():
        return components

    # Small components don't justify dedicated chunks, so they are pooled with a null `settled`.
    pending = materialize(pending.join(components.drop("n_links"), "id", "left"))
    component_loads = pending.groupBy("home", "component_id").agg(
        F.sum("load").alias("total")
    )
    large_components = component_loads.where("total >= 0.25").selectExpr(
        "home", "component_id", "component_id AS settled"
    )
    pending = adaptive_join(
        pending, large_components, ["home", "component_id"], "left"
    ).drop("component_id")
    new_summaries = verify(_assign_chunks(pending), lit(True))
    return components_from_summaries(
        new_summaries.unionByName(components.withColumnRenamed("component_id", "root"))
    )


def _assign_chunks(members: DataFrame) -> DataFrame:
    """Group members into cells by (`home`, `settled`) and hash-partition each cell into chunks."""
    members = members.withColumn("cell", struct("home", "settled"))
    chunk_counts = members.groupBy("cell").agg(ceil(F.sum("load")).alias("chunks"))
    oversized_cells = chunk_counts.where("chunks > 1")
    with_chunk_counts = adaptive_join(
        members, oversized_cells, ["cell"], "left"
    ).fillna({"chunks": 1})
    return materialize(
        with_chunk_counts.withColumn("chunk", pmod(xxhash64("id", "chunks"), "chunks"))
    )


def _verify_candidates(
    sets: DataFrame,
    meetings: DataFrame,
    percent: int,
    members: DataFrame,
    meets_all: Column,
) -> DataFrame:
    """Verify candidate pairs tile by tile and return the materialized edge summaries.

    `meetings` maps each group to its candidate buckets. Members probe the first chunk of each cell
    in those buckets, or every chunk where `meets_all` is true.
    """
    cells = members.selectExpr(
        "home AS partner", "cell AS other", "chunks AS other_chunks"
    )
    last_chunk = when(meets_all, col("other_chunks") - 1).otherwise(0)
    probes = (
        adaptive_join(members.join(meetings, "group"), cells.distinct(), ["partner"])
        .where(coalesce(col("cell.settled") != col("other.settled"), lit(True)))
        .withColumn("other_chunk", explode(sequence(lit(0), last_chunk)))
    )
    source = struct("cell", "chunk")
    target = struct(col("other").alias("cell"), col("other_chunk").alias("chunk"))
    tiles = probes.select(
        "id",
        "copies",
        xxhash64(to_json(array(least(source, target), greatest(source, target)))).alias(
            "tile"
        ),
        (source <= target).alias("is_row"),
        (source >= target).alias("is_column"),
    )
    set_data = sets.select(
        "id", "group", "size", size("prefix").alias("n_prefix"), "shared"
    )
    tiles = set_data.join(tiles.hint("shuffle_hash"), "id")
    return materialize(
        map_groups(tiles, ["tile"], partial(_verify_tile, percent), EDGE_SUMMARY_SCHEMA)
    )


def _verify_tile(percent: int, tile: pa.Table) -> Columns:
    hashes, offsets = unpack_rows(tile["shared"], 8)
    count_overlaps = partial(_intersection_sizes, pd.factorize(hashes)[0], offsets)
    ids, groups, sizes = (tile[name].to_numpy() for name in ("id", "group", "size"))
    rows, columns = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_row", "is_column")
    )

    def get_group_representatives(members: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        _, first_indices, group_indices = np.unique(
            groups[members], return_index=True, return_inverse=True
        )
        return members[first_indices], group_indices

    (row_reps, row_groups), (column_reps, column_groups) = get_group_representatives(
        rows
    ), get_group_representatives(columns)
    row_sizes = sizes[row_reps, None]
    column_sizes = sizes[column_reps]
    group_mask = 100 * np.minimum(row_sizes, column_sizes) >= percent * np.maximum(
        row_sizes, column_sizes
    )
    group_mask &= count_overlaps(tile["n_prefix"].to_numpy(), row_reps, column_reps) > 0

    candidates = group_mask[row_groups][:, column_groups]
    if len(rows) == len(columns) == len(tile):
        candidates &= ids[:, None] < ids
    row_mask = candidates.any(axis=1)
    column_mask = candidates.any(axis=0)
    rows = rows[row_mask]
    columns = columns[column_mask]
    overlaps = count_overlaps(np.diff(offsets), rows, columns)
    is_similar = 100 * overlaps >= percent * (
        sizes[rows, None] + sizes[columns] - overlaps
    )
    nodes = tile.select(["id", "copies"])
    adjacency = is_similar & candidates[row_mask][:, column_mask]
    return summarize_tile(adjacency, nodes.take(rows), nodes.take(columns))


def _intersection_sizes(
    shingles: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Count pairwise overlaps of each set's first `lengths` shingles by matrix multiplication."""
    shingles_by_side = [
        shingles[concat_ranges(offsets[side], lengths[side])]
        for side in (rows, columns)
    ]
    set_indices_by_side = [
        np.repeat(np.arange(len(side)), lengths[side]) for side in (rows, columns)
    ]
    counts = [np.bincount(side, minlength=len(shingles)) for side in shingles_by_side]
    on_both_sides = (counts[0] > 0) & (counts[1] > 0)
    shared_ids = np.where(on_both_sides, np.cumsum(on_both_sides) - 1, -1)
    n_shared = on_both_sides.sum()
    shingles_by_side = [shared_ids[side] for side in shingles_by_side]

    overlaps = np.zeros((len(rows), len(columns)), np.int64)
    for start in range(0, n_shared, _SHINGLES_PER_PRODUCT):
        batch_size = min(_SHINGLES_PER_PRODUCT, n_shared - start)
        matrices = [
            np.zeros((count, batch_size), np.float32) for count in overlaps.shape
        ]
        for matrix, shingle_ids, set_indices in zip(
            matrices, shingles_by_side, set_indices_by_side
        ):
            in_batch = np.flatnonzero(
                (shingle_ids >= start) & (shingle_ids < start + batch_size)
            )
            matrix[set_indices[in_batch], shingle_ids[in_batch] - start] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps
