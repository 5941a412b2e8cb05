"""Materialize intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from cauris.sources.folders import Folder

_scoped_stages: ContextVar[list["_Stage"] | None] = ContextVar(
    "made_in_block", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cauris-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for this application under the shared checkpoint directory."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/cauris-{app_id}/{prefix}-{uuid.uuid4().hex}"


class _Stage(Folder):
    """A scratch directory owned by this run. Only directories this run creates are ever deleted."""

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "stage"))

    def remove(self) -> None:
        self._files.delete(self._at(), True)


def materialize(rows: DataFrame, by: str | None = None) -> DataFrame:
    """Write the DataFrame to the shared scratch directory and read it back, computing it once.

    Parquet is preferred to `checkpoint()` because it allows column pruning and gives the optimizer
    an accurate size. `by` partitions the output, so filters on that column get partition pruning.
    """
    stage = _Stage(rows.sparkSession)
    if (stages := _scoped_stages.get()) is not None:
        stages.append(stage)
    (rows.write.partitionBy(by) if by else rows.write).parquet(stage.path)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(stage.path)
    return materialized_df.select(*rows.columns) if by else materialized_df


@contextmanager
def temporary_results() -> Iterator[None]:
    """On exit, delete everything `materialize` wrote inside the block or decorated function.

    DataFrames that depend on those results must not be used afterwards.
    """
    stages: list[_Stage] = []
    token = _scoped_stages.set(stages)
    try:
        yield
    finally:
        _scoped_stages.reset(token)
        for stage in stages:
            stage.remove()


def stored_result(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to materialize its output and delete its intermediate results."""

    @wraps(build)
    def wrapper(*args, **kwargs) -> DataFrame:
        caller_context = copy_context()
        with temporary_results():
            return caller_context.run(materialize, build(*args, **kwargs))

    return wrapper


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the source files, without running a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of the plan's sources, which joins do not inflate. Runs no job."""
    leaves = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )
