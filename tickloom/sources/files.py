"""File utilities for any Hadoop-compatible file system."""

import re
import uuid
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def escape_glob(path: str) -> str:
    """Escape the characters that Spark and Hadoop treat as glob metacharacters."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer with dictionary encoding off for doubles and timestamps, which rarely repeat."""
    plain_encoded_columns = [
        name for name, dtype in df.dtypes if dtype in ("double", "timestamp_ntz")
    ]
    return df.write.options(
        **{f"parquet.enable.dictionary#{name}": False for name in plain_encoded_columns}
    )


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(path)
        self._files = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``, relative to this directory."""
        statuses = self._files.globStatus(
            self._path_of(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Fetch all paths as a single "{a,b,c}" string to avoid one Py4J call per path.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return sorted(f",{joined_paths[1:-1]}".split(f",{self.path}/")[1:])

    def create(self, name: str, text: str = "") -> None:
        """Write a small text file; fail if it already exists."""
        with closing(
            self._files.create(self._path_of(f"{self.path}/{name}"), False)
        ) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> None:
        """Rename a directory in a single operation, without overwriting an existing target's contents."""
        self._files.rename(
            *(self._path_of(f"{self.path}/{name}") for name in (source, target))
        )

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        with closing(self._files.open(self._path_of(f"{self.path}/{name}"))) as stream:
            return stream.readAllBytes().decode()


class TemporaryFolder(Folder):
    """A new, uniquely named directory under ``parent`` that is deleted on application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/tickloom-scratch-{uuid.uuid4().hex}")
        self._location = self._path_of(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def remove(self) -> None:
        """Delete the directory immediately."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
