"""Subcommands that compute a result to show or save: reports, forecasts and predictions."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame

from flagfall.cli.job import (
    BRONZE_TABLE_OPTION,
    CSV_OPTION,
    RESULT_OPTIONS,
    TOPIC_OPTIONS,
    Command,
    CommandRegistry,
    Job,
    Option,
    required_option,
)
from flagfall.operators.projections import typed_trips
from flagfall.plans.bronze import backfill, browsing
from flagfall.plans.exports import audit, headers
from flagfall.plans.models import behaviour, durations, tariffs, tips
from flagfall.plans.models.forecast import backtest_forecast
from flagfall.plans.networks import hotspots, rides, tracts
from flagfall.plans.quality import delivery, profile
from flagfall.plans.reports import demand, fleet, revenue, sketches
from flagfall.plans.silver import history, repairs
from flagfall.plans.topic import log, payloads
from flagfall.sources.csv_records import read_csv_records

commands = CommandRegistry()

_TRIPS_OPTION = required_option(
    "--trips", "path of a table of typed trips, such as the silver table"
)
_AREAS_OPTION = required_option("--areas", "Parquet lookup of the city's areas")
_SUMMARY_OPTION = required_option("--summary", "folder that the summary was saved to")
_MODEL_OPTION = required_option("--model", "folder of the saved model")

# Maps each input kind to its CLI options and reader function.
_INPUTS: dict[str, tuple[list[Option], Callable[[Job], DataFrame]]] = {
    "exports": (
        [required_option("--input", "a raw CSV export, or a folder of them")],
        lambda job: read_csv_records(job.spark, job.options.input),
    ),
    "csv": ([CSV_OPTION], Job.csv),
    "records": ([*TOPIC_OPTIONS], lambda job: job.topic().read()),
    "bronze": ([BRONZE_TABLE_OPTION], lambda job: job.bronze().read()),
    "trips": ([_TRIPS_OPTION], lambda job: job.table(job.options.trips).read()),
    "areas": ([_AREAS_OPTION], lambda job: job.spark.read.parquet(job.options.areas)),
    "summary": (
        [_SUMMARY_OPTION],
        lambda job: job.spark.read.parquet(job.options.summary),
    ),
}

# Maps each report name to its function, followed by its input kinds in argument order.
REPORTS = {
    "headers": (headers.header_report, "exports"),
    "record-shapes": (audit.record_shapes, "exports"),
    "column-types": (audit.column_types, "exports"),
    "record-count": (log.count_records, "records"),
    "partition-balance": (log.partition_balance, "records"),
    "progress-marks": (log.progress_marks, "records"),
    "offset-gaps": (log.offset_gaps, "records"),
    "positions": (log.audit_positions, "records", "bronze"),
    "payload-keys": (payloads.key_types, "records"),
    "uncleaned-trips": (payloads.recover_uncleaned, "records"),
    "partitions": (browsing.partition_inventory, "bronze"),
    "reconciliation": (backfill.reconcile, "csv", "bronze"),
    "columns": (profile.column_profile, "bronze"),
    "blank-drift": (profile.blank_value_drift, "bronze"),
    "centroids": (profile.centroid_agreement, "bronze"),
    "duplicates": (delivery.duplicate_trips, "bronze"),
    "ingest-lag": (delivery.ingest_lag, "bronze"),
    "completeness": (delivery.arrival_completeness, "bronze"),
    "typed-trips": (typed_trips, "bronze"),
    "repaired-values": (repairs.repair_formatting, "bronze"),
    "company-names": (repairs.company_spellings, "bronze"),
    "nearest-areas": (repairs.nearest_areas, "trips", "areas"),
    "trip-changes": (history.field_changes, "bronze"),
    "taxi-companies": (history.company_periods, "bronze"),
    "revenue": (revenue.company_revenue, "bronze"),
    "tipping": (revenue.tipping, "trips", "areas"),
    "fare-outliers": (revenue.fare_outliers, "bronze"),
    "hourly-demand": (demand.hourly_profile, "trips", "areas"),
    "area-flows": (demand.flow_matrix, "trips"),
    "daily-demand": (demand.daily_trend, "trips", "areas"),
    "suspect-meters": (fleet.suspect_meters, "bronze"),
    "shifts": (fleet.shifts, "bronze"),
    "overlaps": (fleet.overlapping_trips, "bronze"),
    "waits": (fleet.waits_by_area, "trips"),
    "peaks": (fleet.peak_concurrency, "bronze"),
    "id-sketches": (sketches.daily_id_sketches, "bronze"),
    "distinct-ids": (sketches.distinct_id_estimates, "summary"),
    "durations": (sketches.duration_quantiles, "bronze"),
    "heavy-routes": (sketches.heavy_routes, "trips"),
    "id-filter": (sketches.trip_id_filter, "bronze"),
    "known-ids": (sketches.screen_trip_ids, "csv", "summary"),
    "rides": (rides.ride_groups, "bronze"),
    "tract-ranks": (tracts.flow_ranks, "trips"),
    "travel-times": (tracts.fastest_times, "trips"),
    "hotspots": (hotspots.hotspot_regions, "trips"),
    "tariffs": (tariffs.fit_tariffs, "trips"),
    "taxi-clusters": (behaviour.behaviour_clusters, "trips"),
}

# Maps each prediction target to its training and prediction functions.
_MODELS = {
    "duration": (durations.train_duration_model, durations.predict_durations),
    "tip": (tips.train_tip_model, tips.predict_tips),
}
_TARGET_ARGUMENT = ("target", {"choices": _MODELS, "help": "what the model predicts"})


@commands.add(_TARGET_ARGUMENT, _TRIPS_OPTION, _MODEL_OPTION)
def train(job: Job) -> None:
    """Train a trip duration or tip model and save it to a new directory."""
    train_fn, _ = _MODELS[job.options.target]
    train_fn(_read_input(job, "trips"), job.options.model)


@commands.add(_TARGET_ARGUMENT, _TRIPS_OPTION, _MODEL_OPTION, *RESULT_OPTIONS)
def predict(job: Job) -> None:
    """Score typed trips with a saved model."""
    _, predict_fn = _MODELS[job.options.target]
    job.show(predict_fn(_read_input(job, "trips"), job.options.model))


@commands.add(
    _TRIPS_OPTION,
    _AREAS_OPTION,
    required_option("--first", "first day to forecast", type=date.fromisoformat),
    *RESULT_OPTIONS,
)
def forecast(job: Job) -> None:
    """Backtest a two-week forecast of daily pickups per area against a baseline and actuals."""
    forecast_df = backtest_forecast(
        _read_input(job, "trips"), _read_input(job, "areas"), job.options.first
    )
    job.show(forecast_df.orderBy("area_id", "trip_date"))


def _read_input(job: Job, kind: str) -> DataFrame:
    _, read_fn = _INPUTS[kind]
    return read_fn(job)


def _build_report_command(
    name: str, report_fn: Callable[..., DataFrame], *input_kinds: str
) -> Command:
    def run_report(job: Job) -> None:
        job.show(report_fn(*(_read_input(job, kind) for kind in input_kinds)))

    options = [option for kind in input_kinds for option in _INPUTS[kind][0]]
    return Command(
        f"report-{name}", report_fn.__doc__, [*options, *RESULT_OPTIONS], run_report
    )


commands.extend(
    _build_report_command(name, *report) for name, report in REPORTS.items()
)
