"""Scratch space for intermediate data, kept on shared storage to survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources import filesystem
from wardlens.sources.parquet import write_parquet

_scoped_scratch_dirs: ContextVar[list[tuple[SparkSession, str]]] = ContextVar(
    "scratch folders"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir``, also setting it on the SparkContext if that has none.

    Only a local-mode session may leave both unset, in which case a temporary directory is used.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="wardlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    path = f"{get_checkpoint_dir(spark)}/wardlens-{purpose}-{uuid.uuid4().hex}"
    _scoped_scratch_dirs.get([]).append((spark, path))
    return path


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute ``rows`` once by writing them to a scratch Parquet table, and return that table.

    This truncates the lineage and, unlike a checkpoint, lets downstream steps prune columns and
    plan joins with accurate size statistics.
    """
    return write_parquet(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch directories on exit; lazy results must be consumed before then.

    Jobs that return only a report use it as a decorator.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for spark, path in scratch_dirs:
            filesystem.remove_folder(spark, path)
