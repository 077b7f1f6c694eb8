"""Subcommands for the main pipeline, from cleaning raw exports to querying the bronze table."""

from datetime import datetime

from flagfall.cli.job import (
    BRONZE_TABLE_OPTION,
    CHECKPOINT_OPTION,
    CSV_OPTION,
    RESULT_OPTIONS,
    STREAM_OPTIONS,
    TOPIC_OPTIONS,
    CommandRegistry,
    Job,
    optional_option,
    required_option,
    stop_on_signal,
    flag_option,
)
from flagfall.plans.bronze import browsing
from flagfall.plans.exports.cleaning import (
    by_name_reader,
    clean_exports,
    is_cleaned_folder,
)
from flagfall.plans.exports.loading import load_exports
from flagfall.schemas import SHORT_TRIP_SECONDS
from flagfall.sources.csv_files import read_csv_inferred, shared_header_reader
from flagfall.streaming.ingest import start_ingest
from flagfall.streaming.replay import FILES_PER_BATCH, replay_csv
from flagfall.streaming.running import StreamRun

commands = CommandRegistry()

_INPUT_OPTION = required_option("--input", "a raw CSV export, or a folder of them")
_MAX_SECONDS_OPTION = optional_option(
    "--max-seconds", "the bound on duration", type=float, default=SHORT_TRIP_SECONDS
)
_PAGE_OPTION = optional_option("--page", "number of the page", type=int, default=1)


@commands.add(
    _INPUT_OPTION, required_option("--output", "folder for the cleaned files")
)
def clean(job: Job) -> None:
    """Rewrite raw CSV exports with snake_case headers, leaving the values unchanged."""
    clean_exports(job.spark, job.options.input, job.options.output)


@commands.add(
    CSV_OPTION,
    *TOPIC_OPTIONS,
    CHECKPOINT_OPTION,
    optional_option(
        "--files-per-batch",
        "most files to take up at once",
        type=int,
        default=FILES_PER_BATCH,
    ),
    optional_option(
        "--lines-per-step", "lines to send between two saved positions", type=int
    ),
    optional_option(
        "--interval", "keep running, with this time between batches, e.g. '5 seconds'"
    ),
)
def replay(job: Job) -> None:
    """Publish each row of cleaned CSV files to a topic as a timestamped JSON message.

    Ctrl-C stops after the current step. Rerun with the same checkpoint to resume.
    """
    options = job.options
    is_cleaned = is_cleaned_folder(job.spark, options.csv)
    with stop_on_signal() as stop_event:
        replay_csv(
            options.csv,
            job.topic(),
            StreamRun(options.checkpoint, options.interval),
            reader=by_name_reader if is_cleaned else shared_header_reader,
            files_per_batch=options.files_per_batch,
            lines_per_step=options.lines_per_step,
            stop=stop_event,
        ).wait()


@commands.add(
    BRONZE_TABLE_OPTION,
    *STREAM_OPTIONS,
    optional_option(
        "--from-time",
        "start a new checkpoint at this UTC time",
        type=datetime.fromisoformat,
    ),
    optional_option(
        "--extra-field", "a further message key to store", action="append", default=[]
    ),
    flag_option("--keep-position", "store each record's partition and offset"),
    flag_option("--strict", "stop at a malformed stamp"),
    optional_option("--metrics", "path of a table that gets one row for each batch"),
)
def ingest(job: Job) -> None:
    """Stream a topic into the bronze table, partitioned by ingestion date."""
    job.stream(
        start_ingest,
        job.bronze(),
        start_time=job.options.from_time,
        extra_fields=job.options.extra_field,
        keep_position=job.options.keep_position,
        strict=job.options.strict,
        metrics=job.table(job.options.metrics) if job.options.metrics else None,
    )


@commands.add(
    _INPUT_OPTION,
    required_option(
        "--state", "folder for the cleaned files and checkpoints of this load"
    ),
    BRONZE_TABLE_OPTION,
    *TOPIC_OPTIONS,
    _MAX_SECONDS_OPTION,
    *RESULT_OPTIONS,
)
def load(job: Job) -> None:
    """Run clean, replay, ingest and short-trips as a single job."""
    load_exports(job.options.input, job.topic(), job.bronze(), job.options.state)
    short_trips(job)


@commands.add(BRONZE_TABLE_OPTION, _MAX_SECONDS_OPTION, *RESULT_OPTIONS)
def short_trips(job: Job) -> None:
    """Show the distance of bronze trips whose duration is below a threshold."""
    job.show(browsing.short_trips(job.bronze().read(), job.options.max_seconds))


@commands.add(
    ("statement", {"help": "Spark SQL"}), BRONZE_TABLE_OPTION, *RESULT_OPTIONS
)
def sql(job: Job) -> None:
    """Run a SQL statement with the bronze table available as bronze_trips."""
    job.show(browsing.run_bronze_sql(job.bronze().read(), job.options.statement))


@commands.add(BRONZE_TABLE_OPTION, _PAGE_OPTION, *RESULT_OPTIONS)
def preview(job: Job) -> None:
    """Show one page of the bronze table, newest records first."""
    page_df = browsing.preview_latest_rows(
        job.bronze().read(), job.options.page, job.options.rows
    )
    job.show(page_df.orderBy("row_no"))


@commands.add(
    CSV_OPTION,
    _PAGE_OPTION,
    flag_option("--infer-types", "read cells as typed values"),
    *RESULT_OPTIONS,
)
def preview_csv(job: Job) -> None:
    """Show one page of CSV rows, sorted by their columns."""
    options = job.options
    csv_df = (
        read_csv_inferred(job.spark, options.csv) if options.infer_types else job.csv()
    )
    job.show(
        browsing.paginate_rows(csv_df, options.page, options.rows).orderBy("row_no")
    )
