"""Path and file utilities backed by Spark's configured Hadoop file systems."""

import re
import uuid
from contextlib import ExitStack
from typing import NamedTuple
from urllib.parse import unquote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

MEGABYTE = 1 << 20


def reader_path(uri: str) -> str:
    """URL-decode a file URI reported by a scan and escape it with `escape_glob`."""
    return escape_glob(unquote(uri))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a URI. Used in tasks, which cannot access Spark's file system."""
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


class StorageUsage(NamedTuple):
    """Data file count and total size in bytes."""

    files: int
    size: int


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for `root`: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._system = self._path(root).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's direct children, or an empty list if it does not exist."""
        statuses = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, path: str) -> int:
        return self._system.getFileStatus(self._path(path)).getLen()

    def rows_per_row_group(self, parquet_file: str) -> list[int]:
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self._settings, self._path(parquet_file))
        return [row_group.getRowCount() for row_group in footer.getBlocks().toArray()]

    def usage(self, path: str) -> StorageUsage:
        """Return the count and total size of the data files at or under a path."""
        summary = self._system.getContentSummary(self._path(path))
        return StorageUsage(
            summary.getFileCount() - self.exists(f"{path}/_SUCCESS"),
            summary.getLength(),
        )

    def data_files(self, path: str) -> dict[str, int]:
        """Return the size of each data file at or under `path`, keyed by file path with that prefix removed."""
        root, sizes = self.qualified(path), {}
        statuses = self._system.listFiles(self._path(path), True)
        while statuses.hasNext():
            status = statuses.next()
            sizes[status.getPath().toString().removeprefix(root)] = status.getLen()
        return {
            name: size
            for name, size in sorted(sizes.items())
            if not re.search(r"/[_.][^/=]*(/|$)", name)
        }

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory. The contents of a non-empty target directory are not overwritten."""
        self._system.rename(self._path(source), self._path(target))

    def temporary_folder(
        self, parent: str, prefix: str, exit_stack: ExitStack | None
    ) -> str:
        """Create a unique temp directory, deleted when `exit_stack` closes or, if it is None, on application exit."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        hadoop_path = self._path(temp_dir)
        self._system.mkdirs(hadoop_path)
        if exit_stack:
            exit_stack.callback(lambda: self._system.delete(hadoop_path, True))
        else:
            self._system.deleteOnExit(hadoop_path)
        return temp_dir
