"""Tests for writes where every task fails partway and is retried, simulating executor loss."""

import pytest
from pyspark import TaskContext

from flagfall.sources.parquet_table import create_work_table
from flagfall.sources.topics import FolderTopic
from flagfall.sources.workspace import materialize_with_count
from tests.support import to_multiset

TASKS, ROWS_PER_TASK = 2, 25_000
ROWS = TASKS * ROWS_PER_TASK


@pytest.fixture
def unreliable_ids(spark, tmp_path):
    """Yield a DataFrame of IDs below `ROWS` whose tasks each fail once after emitting some rows."""

    def fail_first_attempt(batches):
        task_context = TaskContext.get()
        for batch_index, batch in enumerate(batches):
            if batch_index == 2 and task_context.attemptNumber() == 0:
                (tmp_path / f"failed-{task_context.partitionId()}").touch()
                raise RuntimeError("executor lost")
            yield batch

    yield spark.range(0, ROWS, 1, TASKS).mapInArrow(fail_first_attempt, "id long")
    assert len(list(tmp_path.glob("failed-*"))) == TASKS


def test_append_writes_each_row_exactly_once(spark, unreliable_ids):
    table = create_work_table(spark, "retried")
    table.append(unreliable_ids)
    assert to_multiset(table.read()) == to_multiset((row_id,) for row_id in range(ROWS))


def test_materialized_rows_are_counted_exactly_once(unreliable_ids):
    materialized_df, row_count = materialize_with_count(unreliable_ids)
    assert row_count == materialized_df.count() == ROWS


def test_publish_writes_each_message_exactly_once_with_contiguous_offsets(
    spark, tmp_path, unreliable_ids
):
    topic = FolderTopic(spark, tmp_path / "log")
    assert (
        topic.publish(unreliable_ids.selectExpr("binary(string(id)) AS record_value"))
        == ROWS
    )
    published_df = topic.read().select(
        "record_partition", "record_offset", "record_value"
    )
    assert to_multiset(published_df) == to_multiset(
        (*divmod(n, ROWS_PER_TASK), b"%d" % n) for n in range(ROWS)
    )
