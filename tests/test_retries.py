"""Tests that results and metrics stay exact when tasks fail midway and are retried, as on executor loss."""

from __future__ import annotations

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc

from tallyhouse.operators.ordering import with_row_number
from tallyhouse.sources.scratch import materialize_with_metrics
from tallyhouse.tables import RAW
from tests.support import values


@pytest.fixture(autouse=True)
def quiet_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 10})
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


def fail_first_attempt(df: DataFrame) -> DataFrame:
    """Pass rows through unchanged, but fail each task's first attempt after it has emitted one batch."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost here")

    return df.mapInArrow(inject_failure, df.schema)


def test_metrics_count_only_successful_attempts(spark):
    materialized_df, metrics = materialize_with_metrics(
        fail_first_attempt(spark.range(300, numPartitions=3)), rows=count("*")
    )
    assert metrics["rows"] == 300 and values(materialized_df, "id") == list(range(300))


def test_row_numbers_have_no_gaps_or_duplicates(spark, many_partitions):
    numbered_df = with_row_number(
        fail_first_attempt(spark.range(300, numPartitions=3)), [desc("id")], "number"
    )
    assert values(numbered_df) == [(i, 300 - i) for i in range(300)]
