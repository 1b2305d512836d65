"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from dunlake.sources import storage
from dunlake.sources.parquet import overwrite_table

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder that the cluster names in `spark.checkpoint.dir`.

    Only a session that runs on one machine may go without; it gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        folder = tempfile.mkdtemp(prefix="dunlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch root."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage, truncating its lineage."""
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame) -> DataFrame:
    """Truncate lineage like `checkpoint`, but via Parquet so Spark has accurate size statistics for join planning.

    Iterative jobs need this: a checkpoint inherits its plan's size estimate, which is squared by every self-join.
    """
    return overwrite_table(df, new_scratch_path(df.sparkSession, "table"))


class Workspace:
    """Context manager that provides a scratch folder for one job's intermediate results and deletes it on exit.

    DataFrames returned by the job must not read from it. The folder is created under `parent`, or the scratch root by default.
    With `keep_on_error`, it is retained if the block raises, so that a later run can recover from it.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str | None = None,
        keep_on_error: bool = False,
    ) -> None:
        self._spark = spark
        self._folder = f"{parent or get_scratch_root(spark)}/work-{uuid.uuid4().hex}"
        self._keep_on_error = keep_on_error
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Workspace:
        return self

    def __exit__(
        self, exc_type: type[BaseException] | None, *exc_details: object
    ) -> None:
        if not (exc_type and self._keep_on_error):
            self._remove(self._folder)

    def new_path(self, name: str | None = None) -> str:
        return f"{self._folder}/{name or uuid.uuid4().hex}"

    def table(self, df: DataFrame, superseding: DataFrame | None = None) -> DataFrame:
        """Like `materialize_to_parquet`. `superseding` is an earlier table in this workspace to delete after the write."""
        path = self.new_path()
        materialized_df = overwrite_table(df, path)
        self._paths[materialized_df] = path
        if superseding is not None:
            self._remove(self._paths.pop(superseding))
        return materialized_df

    def _remove(self, workspace_path: str) -> None:
        fs, fs_path = storage.hadoop_path(self._spark, workspace_path)
        fs.delete(fs_path, True)
