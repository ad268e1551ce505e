"""File metadata operations on any file system that Spark can access, such as HDFS or an object store."""

import posixpath
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from functools import cache
from typing import TypeVar

from pyspark.sql import SparkSession

_PARALLEL_CALLS = 16
_SCHEME_AND_AUTHORITY = re.compile(r"(?:[^/:]+:)?(?://[^/]*)?")

Item = TypeVar("Item")
Result = TypeVar("Result")


def parallel_map(func: Callable[[Item], Result], items: Iterable[Item]) -> list[Result]:
    """Apply ``func`` to each item in a thread pool, since file system calls mostly wait on network I/O."""
    items = list(items)
    if len(items) <= 1:
        return [func(item) for item in items]
    with ThreadPoolExecutor(_PARALLEL_CALLS) as pool:
        return list(pool.map(func, items))


def literal_path(path: str) -> str:
    """Escape a path for Spark's readers, which treat every path as a glob pattern."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def is_hidden(path: str) -> bool:
    """Return whether Spark's readers skip a file because of its name."""
    return posixpath.basename(path).startswith(("_", "."))


class FileEntry:
    """A file or directory with its fully qualified path. Other metadata is fetched lazily from the listing."""

    def __init__(self, path: str, listing, index: int):
        self.path = path
        self._listing, self._index = listing, index

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def is_dir(self) -> bool:
        return self._listing[self._index].isDirectory()

    @property
    def size_bytes(self) -> int:
        return self._listing[self._index].getLen()


class FileSystem:
    """A wrapper around a Spark session's Hadoop file systems, resolved from each path's scheme."""

    def __init__(self, spark: SparkSession):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_util = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil")
        self._scala = getattr(spark._jvm, "scala.runtime.ScalaRunTime")
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._systems = {}

    def qualify(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, as it appears in listings."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def qualify_all(self, files: Iterable[str]) -> list[str]:
        """Qualify multiple file paths with one ``qualify`` call per directory."""
        qualify_directory = cache(lambda directory: self.qualify(directory or "."))
        return [
            posixpath.join(qualify_directory(directory), name)
            for directory, name in map(posixpath.split, files)
        ]

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def version(self, path: str) -> tuple[int, int]:
        """Return a file's size and modification time, used to detect rewrites."""
        fs, hadoop_path = self._locate(path)
        status = fs.getFileStatus(hadoop_path)
        return status.getLen(), status.getModificationTime()

    def children(self, directory: str) -> list[FileEntry]:
        """List a directory's immediate children, or return an empty list if it does not exist."""
        fs, hadoop_path = self._locate(directory)
        return (
            self._entries(fs.listStatus(hadoop_path))
            if fs.isDirectory(hadoop_path)
            else []
        )

    def glob(self, root: str, pattern: str) -> list[FileEntry]:
        """List the entries matching a glob under ``root``, or return an empty list if the root does not exist."""
        fs, hadoop_path = self._locate(f"{literal_path(root)}/{pattern}")
        return self._entries(fs.globStatus(hadoop_path))

    def make_folder(self, directory: str) -> None:
        fs, hadoop_path = self._locate(directory)
        if not fs.isDirectory(hadoop_path) and not fs.mkdirs(hadoop_path):
            raise OSError(f"could not create {directory}")

    def move(self, source: str, target: str) -> None:
        """Move a file or directory. The target must not exist."""
        if self.exists(target):
            raise FileExistsError(target)
        self.make_folder(posixpath.dirname(target))
        self.rename(source, target)

    def rename(self, source: str, target: str) -> None:
        """Rename a path. This is the step of ``move`` that is atomic on most file systems."""
        fs, hadoop_path = self._locate(source)
        if not fs.rename(hadoop_path, self._hadoop_path(target)):
            raise OSError(f"could not move {source} to {target}")

    def copy(self, source: str, target: str) -> None:
        """Copy a file. The target must not exist."""
        self._file_util.copy(
            *self._locate(source), *self._locate(target), False, False, self._settings
        )

    def touch(self, path: str) -> None:
        """Create an empty file unless the path already exists."""
        fs, hadoop_path = self._locate(path)
        fs.createNewFile(hadoop_path)

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write ``content`` to a new file. The path must not exist."""
        fs, hadoop_path = self._locate(path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)

    def read_bytes(self, path: str) -> bytes:
        fs, hadoop_path = self._locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes())

    def _locate(self, path: str):
        hadoop_path = self._hadoop_path(path)
        authority = _SCHEME_AND_AUTHORITY.match(path)[0]
        if authority not in self._systems:
            self._systems[authority] = hadoop_path.getFileSystem(self._settings)
        return self._systems[authority], hadoop_path

    def _entries(self, listing) -> list[FileEntry]:
        """Convert a listing to entries, fetching all paths from the JVM as a single string."""
        if not listing:
            return []
        paths = (
            self._scala.genericWrapArray(self._file_util.stat2Paths(listing))
            .mkString("\0")
            .split("\0")
        )
        return [FileEntry(path, listing, index) for index, path in enumerate(paths)]


class TemporaryFolder:
    """A temporary directory with a unique random name. This library never deletes anything else."""

    def __init__(self, fs: FileSystem, parent: str, prefix: str):
        self._fs = fs
        self._path = f"{parent}/{prefix}-{uuid.uuid4().hex}"

    @property
    def path(self) -> str:
        return self._path

    def remove(self) -> None:
        fs, hadoop_path = self._fs._locate(self._path)
        fs.delete(hadoop_path, True)
