"""Scratch space shared by all executors, so that intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from wardledger.storage.folders import Folder, generate_unique_token

_SCOPED_SCRATCH_FOLDER: ContextVar[Folder | None] = ContextVar(
    "short_lived", default=None
)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="wardledger-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create an empty scratch folder that is deleted when the Spark application ends."""
    return Folder(spark, get_scratch_root(spark)).temporary(f"wardledger-{label}")


@contextmanager
def scratch_database(spark: SparkSession) -> Iterator[str]:
    """Create a catalog database in the scratch space, yield its name and drop it on exit."""
    name = f"wardledger_{generate_unique_token()}"
    spark.sql(
        f"CREATE DATABASE {name} LOCATION :path",
        {"path": create_scratch_folder(spark, "database").path},
    )
    try:
        yield name
    finally:
        spark.sql(f"DROP DATABASE {name} CASCADE")


@contextmanager
def short_lived_copies(folder: Folder) -> Iterator[None]:
    """Redirect :func:`materialize` output to a staging subfolder of ``folder`` that is deleted on exit."""
    with folder.draft() as staging_dir:
        token = _SCOPED_SCRATCH_FOLDER.set(folder / staging_dir)
        try:
            yield
        finally:
            _SCOPED_SCRATCH_FOLDER.reset(token)


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the scratch space and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``, but the copy is columnar and gives Spark accurate size
    statistics for choosing downstream join strategies.
    """
    return _write_and_read_back(df, _get_working_folder(df.sparkSession))


def materialize_and_count(
    df: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """:func:`materialize` a DataFrame and count its rows, or those matching ``condition``, in the same job."""
    observation = Observation()
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    materialized_df = materialize(df.observe(observation, count_expr.alias("rows")))
    return materialized_df, observation.get["rows"]


def storing_only_result[**P](job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to :func:`materialize` its result and then delete its materialized intermediates."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        folder = _get_working_folder(SparkSession.active())
        with short_lived_copies(folder):
            return _write_and_read_back(job(*args, **kwargs), folder)

    return wrapper


def _get_working_folder(spark: SparkSession) -> Folder:
    return _SCOPED_SCRATCH_FOLDER.get() or create_scratch_folder(spark, "step")


def _write_and_read_back(df: DataFrame, folder: Folder) -> DataFrame:
    path = folder.path_of(f"rows-{generate_unique_token()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
