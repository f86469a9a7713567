"""Folder utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import tempfile
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


@dataclass(frozen=True)
class Folder:
    """File system operations that DataFrame readers and writers do not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._file_system.globStatus(self._hadoop_path(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, content: str) -> None:
        """Create a small file atomically by writing to a temporary path and renaming it."""
        temp_path = self._hadoop_path(f"_draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        if not self._file_system.rename(temp_path, self._hadoop_path(name)):
            raise OSError(f"Could not create {self.path}/{name}")

    def new_child(self, name: str) -> "Folder":
        """Create a subfolder, raising ``FileExistsError`` if it already exists."""
        if self._file_system.exists(self._hadoop_path(name)):
            raise FileExistsError(f"{self.path}/{name}")
        self._file_system.mkdirs(self._hadoop_path(name))
        return self / name

    def new_temporary_child(self, prefix: str) -> "Folder":
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        child = self.new_child(name)
        self._file_system.deleteOnExit(self._hadoop_path(name))
        return child

    @cached_property
    def _path_class(self):
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._path_class(self.path).getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _hadoop_path(self, name: str):
        return self._path_class((self / name).path)


def create_scratch_folder(spark: SparkSession, label: str) -> Folder:
    """Create a folder that is accessible to all executors and deleted when the application exits.

    The folder is created under ``spark.checkpoint.dir``, which may be unset only in local mode.
    """
    shared_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not shared_dir:
        if spark.sparkContext.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        shared_dir = tempfile.gettempdir()
    return Folder(spark, shared_dir).new_temporary_child(f"quotemill-{label}")


def write_parquet(
    df: DataFrame,
    target: Folder,
    partition_by: Sequence[str] = (),
    compression: str = "zstd",
) -> None:
    """Append ``df`` to a folder as Parquet. Doubles rarely repeat, so skip dictionary encoding them to save time."""
    encoding_options = {
        f"parquet.enable.dictionary#{name}": "false"
        for name, dtype in df.dtypes
        if dtype == "double"
    }
    df.write.options(**encoding_options).parquet(
        target.path, "append", list(partition_by), compression
    )


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a shared scratch folder and read it back.

    This truncates lineage in a way that survives executor loss, and lets later scans read only the columns
    they need.
    """
    spark = df.sparkSession
    target = create_scratch_folder(spark, label)
    write_parquet(df, target)
    return spark.read.schema(df.schema).parquet(target.path)
