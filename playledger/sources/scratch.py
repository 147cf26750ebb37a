"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_persisted_dfs: ContextVar[list[DataFrame] | None] = ContextVar(
    "work_sets", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="playledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Checkpoint `df` eagerly, truncating its lineage so every later use sees the same rows."""
    _get_checkpoint_dir(df.sparkSession)
    checkpointed_df = df.checkpoint()
    if (tracked_dfs := _persisted_dfs.get()) is not None:
        tracked_dfs.append(checkpointed_df)
    return checkpointed_df


@contextmanager
def work_sets() -> Iterator[None]:
    """Delete the checkpoints that `stage` creates in this block on exit, even after an error.

    Other checkpoints are unaffected. The staged DataFrames must not be read after the block exits.
    """
    tracked_dfs = []
    token = _persisted_dfs.set(tracked_dfs)
    try:
        yield
    finally:
        _persisted_dfs.reset(token)
        for df in tracked_dfs:
            spark = df.sparkSession
            checkpoint_dir = (
                df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
            )
            path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(checkpoint_dir)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
