"""Direct file I/O from Spark tasks, on any file system that PyArrow can access from every executor."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import SparkSession

from driftwell.files import HadoopFileSystem, get_arrow_file_system


def new_folder(spark: SparkSession, folder: str) -> str:
    """Create a job's output directory and return its URI. Raises FileExistsError if it exists and is not empty."""
    fs = HadoopFileSystem(spark, folder)
    if fs.names(folder):
        raise FileExistsError(f"{folder} is not empty")
    fs.make_folder(folder)
    return folder_uri(spark, folder)


def folder_uri(spark: SparkSession, folder: str) -> str:
    return quote(HadoopFileSystem(spark, folder).qualified(folder), safe=":/@")


def open_random_access(uri: str) -> pa.NativeFile:
    fs, path = get_arrow_file_system(uri)
    return fs.open_input_file(path)


@contextmanager
def published(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to `name` once the write is complete.

    Attempts of the same task write equivalent files, and the first to finish is committed. Later attempts leave a
    hidden temporary file behind.
    """
    fs, path = get_arrow_file_system(folder)
    temp_path = f"{path}/_draft-{uuid.uuid4().hex}"
    target_path = f"{path}/{name}"
    with fs.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
        yield stream
    if fs.get_file_info(target_path).type == FileType.NotFound:
        fs.move(temp_path, target_path)
