"""Intermediate tables stored in the cluster's shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from dotmend.sources.paths import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory.

    If none is set, local mode falls back to a temporary directory, since no other machine needs
    access to it. On a cluster, a missing setting is an error.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="dotmend-"))
    return sc.getCheckpointDir()


def new_scratch_uri(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch URI under the checkpoint directory."""
    return Folder(spark, shared_folder(spark)).child(_unique_name(purpose))


def materialize(
    frame: DataFrame, spark: SparkSession | None = None, compression: str | None = None
) -> DataFrame:
    """Write a DataFrame to a Parquet table in the checkpoint directory and read it back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the table
    gives downstream plans column pruning, predicate pushdown and accurate size statistics. It is
    deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.

    Args:
        spark: The session used to read the table. Defaults to the DataFrame's session.
        compression: The compression codec. Defaults to the session's codec.
    """
    spark = spark or frame.sparkSession
    checkpoint_dir = Folder(spark, shared_folder(spark))
    name = _unique_name("stage")
    frame.write.parquet(checkpoint_dir.child(name), compression=compression)
    if scope := _scope.get():
        scope.callback(checkpoint_dir.remove, name)
    else:
        checkpoint_dir.remove_at_exit(name)
    return spark.read.schema(frame.schema).parquet(checkpoint_dir.child(name))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete tables materialized inside the block on exit. Intended for long-running applications."""
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def _unique_name(purpose: str) -> str:
    return f"dotmend-{purpose}-{uuid.uuid4().hex}"
