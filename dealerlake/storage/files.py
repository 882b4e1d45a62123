"""File utilities for table storage on any file system that Spark supports."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

_PART_FILE_PATTERN = re.compile(r".*/part-\d+-([0-9a-f-]{36})[^/]*")
_GLOB_METACHAR_PATTERN = re.compile(r"[][{}*?\\]")


class StoragePath:
    """A path on cluster storage, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def full_path(self) -> str:
        """Return the fully qualified path, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for other file system clients."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        statuses = self._system.listStatus(self._path)
        return sorted(
            statuses[index].getPath().getName() for index in range(len(statuses))
        )

    def data_files(self) -> dict[str, int]:
        """Return a name-to-size mapping of the files Spark would read in this directory."""
        status_array = self._system.listStatus(self._path)
        statuses = (status_array[index] for index in range(len(status_array)))
        sizes = {status.getPath().getName(): status.getLen() for status in statuses}
        return {
            name: sizes[name]
            for name in sorted(sizes)
            if not name.startswith(("_", "."))
        }

    def first_data_file(self) -> str | None:
        """Return the name of the first data file in this directory, or ``None``."""
        statuses = self._system.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def move_to(self, target: str) -> None:
        if not self._system.rename(self._path, StoragePath(self.spark, target)._path):
            raise OSError(f"cannot move {self.path} to {target}")

    def read_note(self) -> str:
        """Read a small marker file, returning an empty string if it does not exist."""
        if not self.exists():
            return ""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_note(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


def count_input_files(df: DataFrame) -> int:
    """Count the input files of ``df`` without fetching their names from the JVM."""
    return len(df._jdf.inputFiles())


def sample_file_per_write(df: DataFrame) -> list[str]:
    """Return one input file of ``df`` per Spark write, identified by the UUID in its name."""
    # Join the names in the JVM to fetch them in one Py4J call instead of one per file.
    input_files = df.sparkSession._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    )
    uris = sorted(filter(None, input_files.mkString("\n").split("\n")))
    uri_by_write = {_PART_FILE_PATTERN.sub(r"\1", uri): uri for uri in uris}
    return [
        _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", unquote(uri))
        for uri in uri_by_write.values()
    ]


def _create_unique_dir(spark: SparkSession, parent: str, prefix: str) -> StoragePath:
    directory = StoragePath(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
    directory.make_folder()
    return directory


def create_application_dir(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique directory under ``parent`` that is deleted when the application exits."""
    directory = _create_unique_dir(spark, parent, prefix)
    directory._system.deleteOnExit(directory._path)
    return directory.path


@contextmanager
def staging_folder(
    spark: SparkSession, parent: str, prefix: str = "staging"
) -> Iterator[str]:
    """Yield a unique directory under ``parent`` that is deleted if the block succeeds.

    The directory is kept on failure, since a later run may need its contents for recovery.
    """
    directory = _create_unique_dir(spark, parent, prefix)
    yield directory.path
    directory._system.delete(directory._path, True)
