"""Ingestion jobs that route each record to one of two tables, by validity or by lateness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    json_object_keys,
    lit,
    octet_length,
    unix_seconds,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from flagfall.functions.times import HOUR_SECONDS, stamp_instant, to_time
from flagfall.operators.messages import (
    bronze_rows,
    add_date_partitions,
    ingestion_date,
    extract_payload_fields,
)
from flagfall.operators.projections import has_required_ids
from flagfall.operators.scans import add_window_aggregates, bucket_by_offset
from flagfall.schemas import (
    BRONZE_COLUMNS,
    PARTITION_COLUMNS,
    POSITION_COLUMNS,
    RECORD_TIME,
    INGESTION_TIMESTAMP,
    TRIP_COLUMNS,
)
from flagfall.sources.datasets import trip_topic
from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.tables import MicroBatch, Table
from flagfall.sources.topics import Topic
from flagfall.sources.workspace import materialize, materialize_with_metrics
from flagfall.streaming.running import (
    StreamRun,
    create_temp_run_config,
    validate_checkpoint_for_table,
    start_foreach_materialized_batch,
)


def start_quarantined_ingest(
    topic: Topic, bronze: Table, quarantine: Table, run: StreamRun
) -> StreamingQuery:
    """Ingest valid messages into bronze, and quarantine the rest with their raw bytes and a reason.

    Appends are idempotent per batch, so a restart between the two writes completes the batch.
    """
    parsed_df = extract_payload_fields(
        topic.read_stream(), keep=[*POSITION_COLUMNS, "record_value"]
    )
    is_accepted = col("verdict") == "accepted"
    validated_df = parsed_df.withColumn("verdict", _validation_status()).withColumn(
        "record_value", when(~is_accepted, col("record_value"))
    )

    def select_accepted(df: DataFrame) -> DataFrame:
        accepted_df = add_date_partitions(ingestion_date(df.filter(is_accepted)))
        return accepted_df.select(*BRONZE_COLUMNS, *POSITION_COLUMNS)

    def select_rejected(df: DataFrame) -> DataFrame:
        columns = [*POSITION_COLUMNS, RECORD_TIME, "verdict", "trip_id", "record_value"]
        return df.filter(~is_accepted).select(columns)

    def route_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        bronze.append(select_accepted(batch_df), batch)
        quarantine.append(quarantine.clustered(select_rejected(batch_df)), batch)

    bronze.add_columns(select_accepted(validated_df).schema)
    quarantine.add_columns(select_rejected(validated_df).schema)
    return start_foreach_materialized_batch(validated_df, route_batch, run)


def start_late_routing(
    topic: Topic,
    on_time: Table,
    late: Table,
    marks: Table,
    run: StreamRun,
    allowed_seconds: int = 6 * HOUR_SECONDS,
) -> StreamingQuery:
    """Ingest a topic, routing records over `allowed_seconds` behind the high-water mark to `late`.

    A record's high-water mark is the latest trip end time at a lower offset in its partition.
    Unlike a Spark watermark, it does not depend on batch boundaries. `marks` persists it between
    batches, along with the last offset seen. If a later batch contains a lower offset, the stream
    fails rather than misclassify it. This never happens with Kafka, but can with a folder topic
    whose file modification times are out of offset order.
    """
    bronze_df = bronze_rows(topic.read_stream(), keep=POSITION_COLUMNS)
    timestamped_df = bronze_df.withColumn("ended_at", to_time("trip_end_timestamp"))
    lag_seconds = unix_seconds("high_water") - unix_seconds("ended_at")
    is_late = coalesce(col("seconds_behind") > allowed_seconds, lit(False))

    def batch_no_column(batch_no: int) -> Column:
        return lit(batch_no).cast("long").alias("batch_no")

    def route_batch(batch_df: DataFrame, batch: MicroBatch) -> None:
        # A high-water mark row has an earlier record's offset, so it sorts first in its partition.
        with_marks_df = batch_df.unionByName(marks.read(), allowMissingColumns=True)
        is_mark = col("batch_no").isNotNull()
        offset = col("record_offset")
        is_out_of_order = F.min(when(~is_mark, offset)) <= F.max(when(is_mark, offset))
        new_marks_df, metrics = materialize_with_metrics(
            with_marks_df.groupBy("record_partition").agg(
                *(
                    F.max(name).alias(name)
                    for name in ("record_offset", "ended_at", "batch_no")
                ),
                is_out_of_order.alias("goes_back"),
            ),
            last_batch=F.max("batch_no"),
            disordered=F.min(when(col("goes_back"), col("record_partition"))),
        )
        if metrics["last_batch"] == batch.number:
            return
        if metrics["disordered"] is not None:
            raise ValueError(
                f"Partition {metrics['disordered']} of {topic.name} did not arrive in offset order."
            )
        windowed_df = add_window_aggregates(
            with_marks_df,
            by=["record_partition"],
            order_by=["record_offset"],
            slice_by=bucket_by_offset(),
            max_before={"high_water": "ended_at"},
        )
        lateness_df = materialize(windowed_df.filter(~is_mark).drop("batch_no"))
        lateness_df = lateness_df.withColumn("seconds_behind", lag_seconds)
        late.append(late.clustered(lateness_df.filter(is_late)), batch)
        on_time.append(lateness_df.filter(~is_late).select(bronze_df.columns), batch)
        # Update the high-water marks last, so that a retried batch is compared with the same ones.
        marks.overwrite(
            new_marks_df.drop("goes_back").withColumn(
                "batch_no", batch_no_column(batch.number)
            ),
            batch,
        )

    validate_checkpoint_for_table(marks, run)
    on_time.add_columns(bronze_df.schema)
    late_template_df = timestamped_df.withColumn("high_water", col("ended_at"))
    late.add_columns(late_template_df.withColumn("seconds_behind", lag_seconds).schema)
    marks.add_columns(
        timestamped_df.select(*POSITION_COLUMNS, "ended_at", batch_no_column(0)).schema
    )
    return start_foreach_materialized_batch(timestamped_df, route_batch, run)


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the trip topic and return the validation status of all bronze and quarantined rows."""
    bronze = create_work_table(spark, "bronze", PARTITION_COLUMNS)
    quarantine = create_work_table(spark, "quarantine")
    topic = trip_topic(spark, data_dir)
    start_quarantined_ingest(
        topic, bronze, quarantine, create_temp_run_config(spark)
    ).awaitTermination()
    accepted_status = lit("accepted").alias("verdict")
    accepted_df = bronze.read().select(*POSITION_COLUMNS, accepted_status, "trip_id")
    payload_size = (
        octet_length("record_value").cast("bigint").alias("quarantined_bytes")
    )
    rejected_df = quarantine.read().select(*accepted_df.columns, payload_size)
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def stream_late_record_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trip topic records more than six hours behind their partition's high-water mark."""
    on_time = create_work_table(spark, "on-time", PARTITION_COLUMNS)
    late = create_work_table(spark, "late")
    marks = create_work_table(spark, "marks")
    topic = trip_topic(spark, data_dir)
    start_late_routing(
        topic, on_time, late, marks, create_temp_run_config(spark)
    ).awaitTermination()
    return late.read().select(
        *POSITION_COLUMNS, "trip_id", "ended_at", "high_water", "seconds_behind"
    )


def _validation_status() -> Column:
    # A key with a null value still counts as present, so check the JSON keys of all-null payloads.
    payload_keys = json_object_keys(col("record_value").cast("string"))
    has_trip_field = arrays_overlap(payload_keys, lit(list(TRIP_COLUMNS)))
    return (
        when(zeroifnull(octet_length("record_value")) == 0, "empty")
        .when(~col("has_payload"), "not_object")
        .when(coalesce(*TRIP_COLUMNS).isNull() & ~has_trip_field, "no_trip_fields")
        .when(~has_required_ids(), "missing_id")
        .when(stamp_instant(INGESTION_TIMESTAMP).isNull(), "bad_stamp")
        .otherwise("accepted")
    )
