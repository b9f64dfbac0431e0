"""Helpers for inspecting Spark query execution and injecting failures."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from wardledger.storage.folders import generate_unique_token

INJECTED_FAILURE_MESSAGE = "crash staged by the test"


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Yield a list that captures the physical plan of every DataFrame written as Parquet inside the block."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_and_write(
        writer: DataFrameWriter, *args: object, **kwargs: object
    ) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest output partition."""
    partition_ids = df.select(F.spark_partition_id().alias("task"))
    sizes = [row["count"] for row in partition_ids.groupBy("task").count().collect()]
    return max(sizes) / sum(sizes)


@contextmanager
def stage_sizes(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage of the jobs run inside the block."""
    sc = spark.sparkContext
    job_group = generate_unique_token()
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    for job in map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)):
        task_counts.extend(
            stage.numTasks for stage in map(tracker.getStageInfo, job.stageIds) if stage
        )


def inject_task_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame with a valid plan whose tasks fail at execution time."""
    return df.repartition(2).filter(
        F.assert_true(F.rand() < 0, INJECTED_FAILURE_MESSAGE).isNull()
    )


def crash(*_arguments: object, **_options: object) -> None:
    """Raise a RuntimeError. Patch this over a step to simulate a job crashing at that point."""
    raise RuntimeError(INJECTED_FAILURE_MESSAGE)
