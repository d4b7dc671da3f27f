"""Materialization of intermediate results on shared storage, so they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from patronscope.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_scope: ContextVar[list[TemporaryFolder]] = ContextVar("scratch_scope")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary one.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = TemporaryFolder(
            spark, tempfile.gettempdir(), "patronscope"
        ).path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty scratch directory under the checkpoint directory and return its path.

    It is released when the enclosing scratch scope or the application ends.
    """
    scratch_dir = TemporaryFolder(spark, get_checkpoint_dir(spark), purpose)
    _scratch_scope.get([]).append(scratch_dir)
    return scratch_dir.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Release the scratch directories created inside the block on exit.

    DataFrames used after the block must not read from them.
    """
    scratch_dirs = []
    token = _scratch_scope.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.release()


def materialize(
    df: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to Parquet in a scratch directory and return a DataFrame that reads it back.

    This truncates the lineage. Unlike caching, it survives executor loss, allows column pruning
    downstream and gives the planner size statistics for the table.
    """
    return _materialize_to_parquet(
        df, create_scratch_dir(df.sparkSession, purpose), partition_by
    )


def materialize_steps(
    spark: SparkSession, build_df: Callable[[], DataFrame], purpose: str
) -> DataFrame:
    """:func:`materialize` the result of ``build_df`` and release its intermediate tables."""
    scratch_dir = create_scratch_dir(spark, purpose)
    with scratch_scope():
        return _materialize_to_parquet(build_df(), scratch_dir)


def _materialize_to_parquet(
    df: DataFrame, scratch_dir: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    df.write.partitionBy(*partition_by).parquet(f"{scratch_dir}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{scratch_dir}/rows")


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in argument order."""
    targets = (inheritable_thread_target(spark)(action) for action in actions)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
