"""Mix sources into a single training order with time-varying weights.

A source's schedule is a piecewise linear function, given as weights at evenly spaced points from
the start of training to the end. The total area under it determines the source's word count, and
the cumulative area how many of those words are consumed by a given time. Each source's documents
are randomly ordered and assigned a training time through the inverse CDF of its schedule. A
range-partitioned sort on that time then interleaves the sources.

Sources are never collected to the driver, so there can be any number of them. Running totals are
computed in slices, so a single source can be of any size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from flagfall.llm.corpus import (
    bind_once,
    deduplicate_by_id,
    wrap_rows_in_struct,
    word_count,
)
from flagfall.operators.joins import lookup_join
from flagfall.operators.scans import add_row_numbers, add_window_aggregates
from flagfall.sources.workspace import materialize

# Anneal from a uniform mixture to a skewed one. The time-averaged weights are 3, 1 and 2.
ANNEALED_SCHEDULES = ((2.0, 3.25, 3.5), (2.0, 0.75, 0.5), (2.0, 2.0, 2.0))


def cycle_schedules(
    docs: DataFrame, schedules: Sequence[Sequence[float]] = ANNEALED_SCHEDULES
) -> DataFrame:
    """Assign a schedule to each `source` round-robin, in code point order with nulls last."""
    sources = add_row_numbers(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    )
    schedule_array = array(
        *(lit([float(weight) for weight in weights]) for weights in schedules)
    )
    index = ((col("row_no") - 1) % len(schedules)).cast("int")
    return sources.select("source", schedule_array[index].alias("schedule"))


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document, with its zero-based `positions` in the training order.

    `schedules` has one row per `source` with a `schedule` of non-negative weights. A total of
    `budget` times the corpus word count is allocated to sources by mean weight. Each source is
    capped at `max_epochs` times its own word count, and the excess is redistributed by weight.

    `size` is the document's word count, `source_size` and `target` are its source's available and
    target word counts, and `taken` is the number of words the document contributes. Documents are
    sampled whole, epoch by epoch, so a source misses its target by at most half a document. The plan
    is deterministic given the rows and the seed; ties in time are broken by id.

    Null is treated as a regular source. Sources without a schedule and null or blank texts
    contribute nothing. Ids are handled by `deduplicate_by_id`; other columns are ignored.
    """
    docs = deduplicate_by_id(docs.select("doc_id", "source", "text"))
    doc_stats = _add_sizes_and_targets(docs, schedules, budget, max_epochs)
    samples_by_doc = _schedule_samples(doc_stats, seed).groupBy("doc_id")
    doc_positions = samples_by_doc.agg(
        sort_array(collect_list("position")).alias("positions")
    )
    positions = coalesce("positions", array())
    return doc_stats.join(doc_positions, "doc_id", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size(positions)).alias("taken"),
        "key.source",
        positions.alias("positions"),
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with all their columns in training order, one row per sample.

    See `plan_curriculum`. When the result is written, file name order matches the training order.
    """
    docs = deduplicate_by_id(docs)
    samples = _schedule_samples(
        _add_sizes_and_targets(docs, schedules, budget, max_epochs), seed
    )
    # Positions are contiguous, so balanced range partitions need no sampling of the joined texts.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = floor(col("position") * num_partitions / col("readings")).cast("int")
    joined = wrap_rows_in_struct(docs).join(samples.hint("shuffle_hash"), "doc_id")
    return (
        joined.repartitionById(num_partitions, partition_id)
        .sortWithinPartitions("position")
        .select("row.*")
    )


def _add_sizes_and_targets(
    docs: DataFrame, schedules: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Return each document's `size` joined with the size, schedule and target of its source."""
    # Wrap the source in a struct to make the join key null-safe.
    key = struct("source").alias("key")
    sizes = materialize(docs.select("doc_id", key, word_count("text").alias("size")))

    weights = col("schedule").cast("array<double>")
    knots = when(size(weights) == 1, concat(weights, weights)).otherwise(weights)
    sources = sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = sources.join(
        schedules.select(key, knots.alias("schedule")), "key", "left"
    )
    area = element_at(_cumulative_areas(col("schedule")), -1)
    sources = materialize(
        sources.withColumn("weight", zeroifnull(try_divide(area, size("schedule") - 1)))
    )
    targets = sources.withColumn(
        "target", _source_word_target(sources, budget, max_epochs)
    )
    return lookup_join(sizes, targets.drop("weight"), ["key"])


def _source_word_target(sources: DataFrame, budget: float, max_epochs: int) -> Column:
    """Compute word targets by water-filling: uncapped sources split the remaining budget by weight."""
    cap = (max_epochs * col("source_size")).cast("double")
    # Use decimals so that the sum does not depend on row order.
    weight = col("weight").cast("decimal(28,12)")
    words_per_weight = 0.0
    while True:
        is_capped = cap <= words_per_weight * col("weight")
        remaining_budget, uncapped_weight = sources.agg(
            budget * F.sum("source_size") - zeroifnull(F.sum(when(is_capped, cap))),
            F.sum(when(~is_capped, weight)).cast("double"),
        ).first()
        if (
            not uncapped_weight
            or remaining_budget / uncapped_weight <= words_per_weight
        ):
            return least(cap, words_per_weight * col("weight"))
        words_per_weight = remaining_budget / uncapped_weight


def _schedule_samples(doc_stats: DataFrame, seed: int) -> DataFrame:
    """Return one row per sample: `doc_id`, `position` and the total sample count (`readings`)."""
    epochs = ceil(try_divide("target", "source_size")).cast("int")
    candidates = doc_stats.filter("size > 0 AND target > 0").withColumn(
        "epoch", explode(sequence(lit(0), epochs - 1))
    )
    slice_bits = (
        4 * int(doc_stats.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ).bit_length()
    with_offsets = add_window_aggregates(
        candidates.withColumn("lot", xxhash64("doc_id", "epoch", lit(seed))),
        by=["key", "epoch"],
        order_by=["lot", "doc_id"],
        slice_by=shiftright("lot", 64 - slice_bits),
        sum_before={"words_before": "size"},
    )
    midpoint = col("epoch") * col("source_size") + col("words_before") + col("size") / 2
    sample_time = _inverse_cdf(col("schedule"), midpoint / col("target")).alias(
        "moment"
    )
    samples = materialize(
        with_offsets.filter(midpoint <= col("target")).select(
            "doc_id", "epoch", sample_time
        )
    )
    return add_row_numbers(samples, ["moment", "doc_id", "epoch"]).select(
        "doc_id",
        (col("row_no") - 1).alias("position"),
        col("group_rows").alias("readings"),
    )


def _cumulative_areas(schedule: Column) -> Column:
    """Return the cumulative area under a schedule at each knot, assuming unit spacing."""
    segment_areas = array_compact(
        transform(schedule, lambda w, i: (w + get(schedule, i + 1)) / 2)
    )
    return aggregate(
        segment_areas,
        array(lit(0.0)),
        lambda acc, area: array_append(acc, element_at(acc, -1) + area),
    )


def _inverse_cdf(schedule: Column, fraction: Column) -> Column:
    """Return the time in [0, 1] at which a schedule reaches `fraction` of its total area."""

    def invert(areas: Column) -> Column:
        target_area = fraction * element_at(areas, -1)

        def solve_segment(index: Column) -> Column:
            # Solve weight * x + slope * x * x / 2 = residual, in a form that handles a zero slope.
            residual = target_area - areas[index]
            weight = schedule[index]
            slope = schedule[index + 1] - weight
            weight_at_root = sqrt(
                greatest(weight * weight + 2 * slope * residual, lit(0.0))
            )
            return (index + 2 * residual / (weight + weight_at_root)) / (
                size(schedule) - 1
            )

        return bind_once(
            size(F.filter(areas, lambda area: area < target_area)) - 1, solve_segment
        )

    return bind_once(_cumulative_areas(schedule), invert)
