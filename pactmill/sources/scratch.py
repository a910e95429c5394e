"""Working space in the folder that ``spark.checkpoint.dir`` names, which outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pactmill.sources.folders import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It may be unset only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="pactmill-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_folder(spark)}/pactmill-{uuid.uuid4().hex}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_folder(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame) -> DataFrame:
    """Materialize ``frame`` as Parquet. Unlike ``checkpoint``, the planner gets its actual size.

    Use this for a join side that is usually small: under the broadcast threshold, Spark broadcasts
    it without first shuffling the large side. Above the threshold, Spark shuffles both sides.
    The files are deleted when the application exits.
    """
    folder = Folder(frame.sparkSession, get_shared_folder(frame.sparkSession))
    try:
        return _written_to(folder.new_child("pactmill"), frame)
    finally:
        folder.discard_own_at_exit()


class IterationState:
    """State of an iterative job: ``advance`` stages the next state and deletes the previous one."""

    def __init__(self, spark: SparkSession):
        self._folder = Folder(spark, get_shared_folder(spark))

    def advance(self, frame: DataFrame) -> DataFrame:
        """Stage ``frame``. DataFrames returned by earlier calls can no longer be read."""
        path = self._folder.new_child("pactmill")
        staged_df = _written_to(path, frame)
        self._folder.discard_own(keep=[path])
        self._folder.discard_own_at_exit()
        return staged_df


@contextmanager
def staged(frame: DataFrame) -> Iterator[DataFrame]:
    """Stage ``frame`` for a ``with`` block, so micro-batches do not accumulate scratch files."""
    folder = Folder(frame.sparkSession, get_shared_folder(frame.sparkSession))
    try:
        yield _written_to(folder.new_child("pactmill"), frame)
    finally:
        folder.discard_own()


def _written_to(path: str, frame: DataFrame) -> DataFrame:
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
