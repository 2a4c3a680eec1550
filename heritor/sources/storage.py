"""Folder operations for any file system that Spark can access."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

GLOB_CHARACTERS = frozenset("*?[{")
SCHEME_AND_HOST = re.compile(r"[a-zA-Z][\w+.-]*:(//[^/]*)?")
# Remote storage calls are I/O-bound, so many can run concurrently.
MAX_PARALLEL_CALLS = 16


def map_in_parallel(func: Callable, items: Iterable) -> list:
    """Apply a file system call to each item in a thread pool and return the results in order."""
    with ThreadPoolExecutor(MAX_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def make_path_qualifier(spark: SparkSession) -> Callable[[str], str]:
    """Return a function that qualifies paths with Spark's default file system and directory."""
    working_dir = _get_file_system(spark, ".").getWorkingDirectory().toString()
    root_uri = SCHEME_AND_HOST.match(working_dir).group()

    def qualify_path(path: str) -> str:
        if SCHEME_AND_HOST.match(path):
            return path
        return root_uri + path if path.startswith("/") else f"{working_dir}/{path}"

    return qualify_path


def read_parquet_fields(spark: SparkSession, path: str) -> str:
    """Return the field names and types from a Parquet file's footer, as a string."""
    reader = getattr(spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
    footer = reader.readFooter(
        spark._jsc.hadoopConfiguration(), _to_hadoop_path(spark, path)
    )
    return footer.getFileMetaData().getSchema().getFields().toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    return _get_file_system(spark, path).exists(_to_hadoop_path(spark, path))


def expand_globs(spark: SparkSession, paths: str | Sequence[str]) -> list[str]:
    """Expand any glob patterns in ``paths``. Raise ``ValueError`` if a pattern has no matches."""
    expanded_paths = []
    for path in [paths] if isinstance(paths, str) else paths:
        if not GLOB_CHARACTERS.intersection(path):
            expanded_paths.append(path)
            continue
        matches = _get_file_system(spark, path).globStatus(_to_hadoop_path(spark, path))
        if not matches:
            raise ValueError(f"Nothing matches {path}")
        expanded_paths += [match.getPath().toString() for match in matches]
    return expanded_paths


class Folder:
    """A handle to a folder that may not exist yet. It exposes no delete operations."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = _to_hadoop_path(spark, path)
        self._files = _get_file_system(spark, path)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, which resolves the same way on every node."""
        return (
            self._files.makeQualified(self._location)
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def path_of(self, name: str) -> str:
        """Return the path of an entry in this folder."""
        return f"{self.path}/{name}"

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return exists(self.spark, self.path_of(name))

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.isDirectory(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def files_below(self) -> list[str]:
        """List file paths recursively, with the folder's path stripped from the start of each.

        Return an empty list if the folder does not exist.
        """
        if not self._files.exists(self._location):
            return []
        root = self._files.makeQualified(self._location).toString()
        relative_paths = []
        file_iterator = self._files.listFiles(self._location, True)
        while file_iterator.hasNext():
            relative_paths.append(
                file_iterator.next().getPath().toString().removeprefix(root)
            )
        return relative_paths

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self._files.mkdirs(self._location):
            raise OSError(f"Could not create {self.path}")

    def move(self, destinations: Mapping[str, str]) -> None:
        """Rename entries in parallel. The destination paths must not already exist."""
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")

        def rename(name: str) -> None:
            if not self._files.rename(
                hadoop_path(self.path_of(name)), hadoop_path(destinations[name])
            ):
                raise OSError(
                    f"Could not move {self.path_of(name)} to {destinations[name]}"
                )

        map_in_parallel(rename, destinations)

    def copy(self, name: str, new_name: str) -> None:
        """Copy an entry to ``new_name``, which must not already exist."""
        source, destination = (
            _to_hadoop_path(self.spark, self.path_of(entry))
            for entry in (name, new_name)
        )
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        if not file_util.copy(
            self._files, source, self._files, destination, False, self._files.getConf()
        ):
            raise OSError(f"Could not copy {self.path_of(name)} to {new_name}")

    def make_own(self, label: str) -> "OwnFolder":
        """Create a uniquely named subfolder prefixed with ``label``."""
        return OwnFolder(self, label)


class OwnFolder(Folder):
    """A folder created with a unique random name, so its creator can safely delete it."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, parent.path_of(f"{label}-{uuid.uuid4().hex}"))
        self.create()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._location, True)

    def remove_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._files.deleteOnExit(self._location)


def _to_hadoop_path(spark: SparkSession, path: str) -> JavaObject:
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _get_file_system(spark: SparkSession, path: str) -> JavaObject:
    """Return the JVM's Hadoop FileSystem, as PySpark has no public API to list or rename files."""
    return _to_hadoop_path(spark, path).getFileSystem(spark._jsc.hadoopConfiguration())
