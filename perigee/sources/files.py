"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

_PARALLEL_MOVES = 16
# Path lists are exchanged with the JVM as one delimited string, to avoid a Py4J call per element.
_PATH_SEPARATOR = "\0"


def list_input_files(df: DataFrame) -> list[str]:
    """Return the URIs of a DataFrame's input files."""
    uris = df.sparkSession._jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles())
    return [uri for uri in uris.mkString(_PATH_SEPARATOR).split(_PATH_SEPARATOR) if uri]


def read_parquet_files(reader: DataFrameReader, uris: Sequence[str]) -> DataFrame:
    """Read only the given Parquet files. `uris` must not be empty."""
    separator = reader._spark._jvm.java.util.regex.Pattern.compile(_PATH_SEPARATOR)
    paths = separator.split(_PATH_SEPARATOR.join(map(unquote, uris)))
    return DataFrame(reader._jreader.parquet(paths), reader._spark)


class StagingFolder(NamedTuple):
    """A newly created staging directory. The library never deletes anything else."""

    name: str
    path: str
    discard: Callable[[], object]


class FileSystem:
    """A wrapper around the Hadoop file system for a given path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def modified_at(self, path: str) -> datetime:
        millis = self._fs.getFileStatus(self._path(path)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def bytes_below(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def names(self, folder: str) -> list[str]:
        """Return a directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._fs.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def visible_names(self, folder: str) -> list[str]:
        """Return a directory's entry names, excluding hidden entries that Spark ignores."""
        return [name for name in self.names(folder) if not name.startswith(("_", "."))]

    def touch(self, path: str) -> None:
        self._fs.createNewFile(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path}.draft"
        stream = self._fs.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)

    def move(self, source: str, destination: str) -> None:
        """Idempotently move a file into an existing directory.

        A move counts as already done only if the source is missing and the destination exists.
        """
        cause = None
        try:
            if self._fs.rename(self._path(source), self._path(destination)):
                return
        except Py4JJavaError as error:
            cause = error
        if self.exists(source) or not self.exists(destination):
            raise OSError(f"Could not move {source} to {destination}") from cause

    def move_all(self, moves: Sequence[tuple[str, str]]) -> None:
        """Create missing directories and move files concurrently, since moves are I/O-bound."""
        folders = {destination.rpartition("/")[0] for _, destination in moves}
        with ThreadPoolExecutor(_PARALLEL_MOVES) as pool:
            list(pool.map(lambda folder: self._fs.mkdirs(self._path(folder)), folders))
            list(pool.map(lambda move: self.move(*move), moves))

    def new_draft_folder(self, parent: str) -> StagingFolder:
        """Create an empty, uniquely named staging directory under `parent`."""
        name = uuid.uuid4().hex
        folder = self._path(f"{parent}/{name}")
        self._fs.mkdirs(folder)
        return StagingFolder(
            name, f"{parent}/{name}", lambda: self._fs.delete(folder, True)
        )
