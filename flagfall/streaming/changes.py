"""Convert versioned records to a change stream by keeping each key's latest version in state."""

import json
import sys
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    from_json,
    lit,
    lpad,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Pickle this module by value so that it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Gives about 3,000 keys per group at 100 million keys.
STATE_GROUPS = 2**15


def deduplicate_by_version(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column],
    state_columns: Sequence[str],
    num_groups: int = STATE_GROUPS,
) -> DataFrame:
    """Emit each micro-batch's latest row per string `key` if it supersedes all earlier versions.

    Versions are ordered by the integer columns `order_by`, with nulls lowest. A tie keeps the first
    version. The `replaced` struct holds the previous version's `state_columns`, or null for a new
    key. Rows are never dropped for arriving late.

    Spark calls Python once per state entry, which costs far more than comparing a row. Keys are
    therefore hashed into `num_groups` groups with one entry each, and a batch touches only the
    groups containing its keys. `num_groups` must not change for the lifetime of a checkpoint.
    """
    rank = concat_ws(",", *map(_to_sortable_string, order_by))
    serialized_df = df.select(
        pmod(xxhash64(key), lit(num_groups)).alias("group"),
        col(key).alias("key"),
        rank.alias("rank"),
        to_json(struct("*")).alias("row"),
        to_json(struct(*state_columns)).alias("memo"),
    )
    changes = serialized_df.mapInPandas(
        _deduplicate_chunks, serialized_df.schema
    ).groupBy("group")
    changes = changes.applyInPandasWithState(
        _update_group_state,
        "row string, replaced string",
        "winners string",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    parsed_df = changes.select(
        from_json("row", df.schema).alias("row"),
        from_json("replaced", df.select(*state_columns).schema).alias("replaced"),
    )
    return parsed_df.select("row.*", "replaced")


def _to_sortable_string(number: Column) -> Column:
    """Encode an integer as a string whose lexicographic order matches numeric order."""
    unsigned = number.cast("long").bitwiseXOR(lit(-(2**63)))
    return coalesce(lpad(F.hex(unsigned), 16, "0"), lit(""))


def _deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Keep each chunk's latest row per key before the shuffle, to limit skew from hot keys."""
    for chunk in chunks:
        yield chunk.sort_values("rank").drop_duplicates("key", keep="last")


def _update_group_state(
    group: tuple, chunks: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Update a group's state (a JSON map of key to rank and state columns) and emit the changes."""
    latest_in_state = json.loads(state.get[0]) if state.exists else {}
    latest_in_batch = {}
    for chunk in chunks:
        for _, key, *version in chunk.to_numpy().tolist():
            latest_in_batch[key] = max(version, latest_in_batch.get(key, version))
    changes = []
    for key, (rank, row, state_values) in latest_in_batch.items():
        previous_rank, previous_values = latest_in_state.get(key, ("", None))
        if rank > previous_rank:
            latest_in_state[key] = rank, state_values
            changes.append((row, previous_values))
    if changes:
        state.update((json.dumps(latest_in_state),))
        yield pd.DataFrame(changes, columns=["row", "replaced"])
