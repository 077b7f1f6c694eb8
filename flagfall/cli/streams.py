"""Streaming subcommands that maintain additional tables from the topic."""

from flagfall.cli.job import (
    BRONZE_TABLE_OPTION,
    STREAM_OPTIONS,
    CommandRegistry,
    Job,
    optional_option,
    required_option,
)
from flagfall.streaming import monitors, resends, routing, silver, taxis

commands = CommandRegistry()

_OUTPUT_OPTION = required_option("--output", "path of the table to keep")
_BUCKETS_OPTION = optional_option(
    "--buckets", "parts per day for a new checkpoint; one per core if unset", type=int
)


@commands.add(
    BRONZE_TABLE_OPTION,
    required_option("--quarantine", "path of the quarantine table"),
    *STREAM_OPTIONS,
)
def stream_quarantine(job: Job) -> None:
    """Ingest valid messages into bronze; quarantine the rest with their raw bytes and a reason."""
    job.stream(
        routing.start_quarantined_ingest,
        job.bronze(),
        job.table(job.options.quarantine),
    )


@commands.add(
    BRONZE_TABLE_OPTION,
    required_option("--late", "path of the table for late records"),
    *STREAM_OPTIONS,
)
def stream_late(job: Job) -> None:
    """Ingest into bronze, routing records over six hours late in event time to a separate table."""
    high_water_marks_table = job.table(f"{job.options.checkpoint}/high_water_marks")
    job.stream(
        routing.start_late_routing,
        job.bronze(),
        job.table(job.options.late),
        high_water_marks_table,
    )


@commands.add(_OUTPUT_OPTION, _BUCKETS_OPTION, *STREAM_OPTIONS)
def stream_silver(job: Job) -> None:
    """Upsert typed trips into a table, applying corrections as they arrive."""
    trips_table = job.table(job.options.output, silver.SILVER_STREAM_PARTITION)
    job.stream(silver.start_silver_merge, trips_table, buckets=job.options.buckets)


@commands.add(
    _OUTPUT_OPTION,
    optional_option("--forget-after", "how long to remember a version, e.g. '30 days'"),
    *STREAM_OPTIONS,
)
def stream_dedup(job: Job) -> None:
    """Deduplicate retried and replayed messages, storing each trip version once."""
    versions_table = job.table(job.options.output)
    job.stream(
        resends.start_resend_dedup,
        versions_table,
        forget_after=job.options.forget_after,
    )


@commands.add(BRONZE_TABLE_OPTION, _OUTPUT_OPTION, *STREAM_OPTIONS)
def stream_known(job: Job) -> None:
    """Label each message as new, resent or changed against a bronze snapshot from the first run."""
    job.stream(
        resends.start_known_trip_check,
        job.bronze().read(),
        job.table(job.options.output),
    )


@commands.add(_OUTPUT_OPTION, *STREAM_OPTIONS)
def stream_revenue(job: Job) -> None:
    """Aggregate daily revenue per company, with corrections replacing earlier amounts."""
    exact_sums_table = job.table(
        f"{job.options.checkpoint}/exact_sums", resends.REVENUE_PARTITION
    )
    summary_table = job.table(job.options.output, resends.REVENUE_PARTITION)
    job.stream(resends.start_corrected_revenue, exact_sums_table, summary_table)


@commands.add(_OUTPUT_OPTION, *STREAM_OPTIONS)
def stream_health(job: Job) -> None:
    """Track the topic's hourly counts of messages, bytes and invalid messages."""
    job.stream(monitors.start_health_monitor, job.table(job.options.output))


@commands.add(_OUTPUT_OPTION, *STREAM_OPTIONS)
def stream_demand(job: Job) -> None:
    """Aggregate pickups and fares per area over one-hour sliding event-time windows."""
    demand_table = job.table(job.options.output, monitors.DEMAND_PARTITION)
    job.stream(monitors.start_demand_windows, demand_table)


@commands.add(_OUTPUT_OPTION, _BUCKETS_OPTION, *STREAM_OPTIONS)
def stream_sessions(job: Job) -> None:
    """Sessionize each taxi's messages using a one-hour inactivity gap."""
    sessions_table = job.table(job.options.output, taxis.SESSION_PARTITION)
    job.stream(taxis.start_taxi_sessions, sessions_table, buckets=job.options.buckets)


@commands.add(_OUTPUT_OPTION, *STREAM_OPTIONS)
def stream_positions(job: Job) -> None:
    """Track each taxi's last known drop-off location."""
    job.stream(taxis.start_taxi_positions, job.table(job.options.output))
