"""End-to-end load job: clean raw exports, publish them to a topic and ingest into bronze."""

from datetime import datetime

from flagfall.plans.exports.cleaning import (
    by_name_reader,
    clean_exports,
    is_cleaned_folder,
)
from flagfall.sources.files import HadoopPath
from flagfall.sources.tables import MicroBatch, Table
from flagfall.sources.topics import Topic
from flagfall.streaming.ingest import start_ingest
from flagfall.streaming.replay import FILES_PER_BATCH, replay_csv
from flagfall.streaming.running import StreamRun, start_foreach_file_batch


def load_exports(
    input_path: str,
    topic: Topic,
    bronze: Table,
    state_path: str,
    clock: datetime | None = None,
) -> int:
    """Clean the exports under a path, publish their records and ingest the topic into bronze.

    Cleaned files and all checkpoints are stored under `state_path`. Rerunning with the same path
    resumes an interrupted load and picks up new exports without reprocessing earlier ones.
    Returns the number of messages sent.
    """
    spark = topic.spark
    cleaned_path = f"{state_path}/cleaned"

    def build_run_once_config(step: str) -> StreamRun:
        return StreamRun(f"{state_path}/{step}", interval=None)

    def clean_batch(paths: list[str], batch: MicroBatch) -> None:
        if not is_cleaned_folder(
            spark, batch_path := f"{cleaned_path}/delivery-{batch.number}"
        ):
            clean_exports(spark, input_path, batch_path, paths)

    HadoopPath(spark, cleaned_path).make_folder()
    start_foreach_file_batch(
        spark, input_path, clean_batch, build_run_once_config("clean"), FILES_PER_BATCH
    ).awaitTermination()
    sent_count = replay_csv(
        cleaned_path,
        topic,
        build_run_once_config("replay"),
        clock,
        reader=by_name_reader,
    ).wait()
    start_ingest(topic, bronze, build_run_once_config("ingest")).awaitTermination()
    return sent_count
