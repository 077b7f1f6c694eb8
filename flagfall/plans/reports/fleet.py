"""Fleet activity reports: shifts, idle time, overlapping trips, peak concurrency and suspect meters.

Unregistered meters share one taxi id, so the data is heavily skewed on that key. These reports
avoid sorting all of a taxi's trips in a single task or self-joining them.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    unix_seconds,
    when,
)

from flagfall.functions.columns import ColumnOrName
from flagfall.functions.numbers import to_number
from flagfall.functions.text import is_filled
from flagfall.functions.times import HOUR_SECONDS, to_time, utc_date
from flagfall.operators.projections import (
    has_required_ids,
    select_with_pushdown_barrier,
)
from flagfall.operators.scans import add_window_aggregates, add_range_buckets
from flagfall.schemas import SHORT_TRIP_SECONDS
from flagfall.sources.datasets import load
from flagfall.sources.workspace import materialize

# A taxi that is idle for longer than this is considered off duty rather than waiting.
SHIFT_GAP_SECONDS = 2 * HOUR_SECONDS


def suspect_meters(
    bronze: DataFrame, places: int = 3, min_timed_rows: int = 20
) -> DataFrame:
    """Return the top `places` taxis per company, ranked by share of short trips."""
    seconds = to_number("trip_seconds")
    valid_rows = bronze.filter(is_filled("company") & is_filled("taxi_id"))
    taxi_counts = valid_rows.groupBy("company", "taxi_id").agg(
        count(seconds).alias("timed_rows"),
        count_if(seconds < SHORT_TRIP_SECONDS).alias("short_rows"),
    )
    candidates = taxi_counts.filter(
        (col("timed_rows") >= min_timed_rows) & (col("short_rows") > 0)
    )
    with_share = candidates.withColumn(
        "short_share", col("short_rows") / col("timed_rows")
    )
    # Spark applies the per-company top-N limit within each task before shuffling for this window.
    rank_window = Window.partitionBy("company").orderBy(
        desc("short_share"), desc("timed_rows"), "taxi_id"
    )
    ranked = with_share.withColumn("place", row_number().over(rank_window))
    return ranked.filter(col("place") <= places).select(
        "company", "place", *with_share.columns[1:]
    )


def shifts(bronze: DataFrame, break_seconds: int = SHIFT_GAP_SECONDS) -> DataFrame:
    """Sessionize each taxi's trips into shifts, with the trip count and busy time per shift."""
    trips = _select_valid_intervals(
        bronze.filter(has_required_ids()), "taxi_id", "trip_id"
    ).distinct()
    # Pre-aggregate to at most one row per taxi and second, so any taxi-day fits in a single task.
    departures = trips.groupBy("taxi_id", "started_at").agg(
        F.max("ended_at").alias("ended_at"), count("*").alias("trips")
    )
    with_busy_until = add_window_aggregates(
        materialize(departures.withColumn("day", utc_date("started_at"))),
        by=["taxi_id"],
        order_by=["started_at"],
        slice_by="day",
        max_before={"busy_until": "ended_at"},
    )
    is_new_shift = coalesce(
        _seconds_between("busy_until", "started_at") > break_seconds, lit(True)
    )
    added_busy_seconds = _seconds_between(
        greatest("busy_until", "started_at"), "ended_at"
    )
    segments = with_busy_until.withColumns(
        {
            "shift_start": when(is_new_shift, col("started_at")),
            "shift_end": col("ended_at"),
            "busy_seconds": greatest(added_busy_seconds, lit(0)),
        }
    )
    # Merge within each day first, leaving only a few rows per day to merge across midnight.
    daily_segments = _merge_segments_into_shifts(segments, ["taxi_id", "day"])
    return _merge_segments_into_shifts(daily_segments, ["taxi_id"]).drop("started_at")


def overlapping_trips(bronze: DataFrame) -> DataFrame:
    """Return trips that overlap other trips of the same taxi, with their overlap count.

    The count is the number of trips started before this trip ends, minus those ended by its start,
    minus the trip itself. A sweep line over each taxi's start and end events avoids a self-join.
    """
    intervals = _select_valid_intervals(
        bronze.filter(has_required_ids()), "taxi_id", "trip_id"
    )
    trips = intervals.filter(col("ended_at") > col("started_at")).distinct()
    is_start = col("is_start")
    events = trips.withColumn("is_start", explode(lit([True, False])))
    event_time = when(is_start, col("started_at")).otherwise(col("ended_at"))
    # End events sort first on equal timestamps, so back-to-back trips do not count as overlapping.
    running_counts = add_window_aggregates(
        add_range_buckets(
            events,
            ["taxi_id", event_time, is_start, "trip_id", "started_at", "ended_at"],
        ),
        by=["taxi_id"],
        order_by=["position"],
        slice_by="slice_no",
        sum_before={"started": is_start.cast("int"), "ended": (~is_start).cast("int")},
    )
    overlap_count = F.sum(when(is_start, -col("ended")).otherwise(col("started"))) - 1
    overlaps = running_counts.groupBy(*trips.columns).agg(
        overlap_count.alias("overlap_count")
    )
    return overlaps.filter(col("overlap_count") > 0)


def waits_by_area(
    trips: DataFrame, max_wait_seconds: int = SHIFT_GAP_SECONDS
) -> DataFrame:
    """Aggregate waits between trips by drop-off area, including how many ended in another area."""
    area_cols = ["pickup_community_area", "dropoff_community_area"]
    intervals = _select_valid_intervals(
        trips.filter(is_filled("taxi_id")), "taxi_id", "trip_id", *area_cols
    ).distinct()
    dropoff = struct(
        "position", "ended_at", col("dropoff_community_area").alias("area")
    )
    with_previous = add_window_aggregates(
        add_range_buckets(
            intervals, ["taxi_id", "started_at", "ended_at", "trip_id", *area_cols]
        ),
        by=["taxi_id"],
        order_by=["position"],
        slice_by="slice_no",
        max_before={"previous": dropoff},
    )
    waits = with_previous.withColumn(
        "wait", _seconds_between("previous.ended_at", "started_at")
    )
    valid_waits = waits.filter(col("wait").between(0, max_wait_seconds))
    return valid_waits.groupBy(col("previous.area").alias("dropoff_area")).agg(
        count("*").alias("waits"),
        avg("wait").alias("mean_wait_seconds"),
        count_if(col("previous.area") != col("pickup_community_area")).alias(
            "moved_away"
        ),
    )


def peak_concurrency(bronze: DataFrame) -> DataFrame:
    """Return each day's number of trips started, peak concurrency and earliest peak time.

    Trips in progress at midnight add a constant offset to the day's counts. Each day's peak is
    therefore computed independently, then offset by a running total over one row per day.
    """
    intervals = _select_valid_intervals(bronze.filter(is_filled("trip_id")), "trip_id")
    trips = intervals.filter(col("ended_at") > col("started_at")).distinct()
    events = _count_start_end_events(trips).withColumn("trip_date", utc_date("at"))
    net_change = col("starts") - col("ends")
    change_since_midnight = F.sum(net_change).over(
        Window.partitionBy("trip_date").orderBy("at")
    )
    running_totals = events.withColumn("rise", change_since_midnight)
    peak_sort_key = struct(-col("rise"), "at", "rise")
    daily_stats = running_totals.groupBy("trip_date").agg(
        F.sum("starts").alias("trips_started"),
        F.sum(net_change).alias("balance"),
        F.min(when(col("starts") > 0, peak_sort_key)).alias("peak"),
    )
    active_at_midnight = F.sum("balance").over(Window.orderBy("trip_date")) - col(
        "balance"
    )
    return daily_stats.select(
        "trip_date",
        "trips_started",
        (active_at_midnight + col("peak.rise")).alias("peak_trips"),
        col("peak.at").alias("peak_at"),
    ).filter(col("trips_started") > 0)


def short_trip_suspect_taxis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three taxis per company with the highest share of short trips."""
    return suspect_meters(load(spark, data_dir, "bronze_trips"))


def taxi_shift_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shifts of every taxi in the bronze table."""
    return shifts(load(spark, data_dir, "bronze_trips"))


def taxi_overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping bronze trips per taxi, which suggest shared ids or faulty meters."""
    return overlapping_trips(load(spark, data_dir, "bronze_trips"))


def taxi_idle_between_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize idle time between trips by drop-off area, using the typed trips."""
    return waits_by_area(load(spark, data_dir, "trip_telemetry"))


def daily_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily peak trip concurrency from the bronze table."""
    return peak_concurrency(load(spark, data_dir, "bronze_trips"))


def _select_valid_intervals(df: DataFrame, *keep: str) -> DataFrame:
    """Select `keep`, `started_at` and `ended_at` where both timestamps parse and end >= start."""
    return select_with_pushdown_barrier(
        df,
        *keep,
        to_time("trip_start_timestamp").alias("started_at"),
        to_time("trip_end_timestamp").alias("ended_at"),
    ).filter(col("ended_at") >= col("started_at"))


def _count_start_end_events(trips: DataFrame) -> DataFrame:
    """Count trip `starts` and `ends` per event timestamp."""
    events = trips.unpivot([], ["started_at", "ended_at"], "event", "at")
    is_start = col("event") == "started_at"
    return events.groupBy("at").agg(
        count_if(is_start).alias("starts"), count_if(~is_start).alias("ends")
    )


def _merge_segments_into_shifts(
    segments: DataFrame, partition_cols: list[str]
) -> DataFrame:
    """Forward-fill `shift_start` within each partition and aggregate the segments by shift."""
    shift_start = F.max("shift_start").over(
        Window.partitionBy(*partition_cols).orderBy("started_at")
    )
    grouped = segments.withColumn("shift_start", shift_start).groupBy(
        *partition_cols, "shift_start"
    )
    return grouped.agg(
        F.min("started_at").alias("started_at"),
        F.max("shift_end").alias("shift_end"),
        F.sum("trips").alias("trips"),
        F.sum("busy_seconds").alias("busy_seconds"),
    )


def _seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return unix_seconds(end) - unix_seconds(start)
