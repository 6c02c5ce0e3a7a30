"""Minimal file system clients for table metadata. Table data is never read or written through this module."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Protocol

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


class FileSystemClient(Protocol):
    """Interface to a file system that supports atomic directory renames."""

    def exists(self, path: str) -> bool: ...

    def read_text(self, path: str) -> str: ...

    def write_text(self, path: str, text: str) -> None: ...

    def rename(self, source: str, target: str) -> bool: ...


class HadoopFileSystemClient:
    """Client for the file system at ``location``, using the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualify(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        return self._fs.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> bool:
        return self._fs.rename(self._path(source), self._path(target))

    def remove(self, folder: str) -> None:
        """Delete ``folder`` recursively. Only use this on folders that the caller named and created in this run."""
        self._fs.delete(self._path(folder), True)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique temporary folder path under ``parent``. Only that folder is deleted on exit."""
        folder = f"{parent}/scratch-{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            self.remove(folder)


class ArrowFileSystemClient:
    """PyArrow client for the file system at ``location``, for Python workers, which have no JVM access."""

    def __init__(self, location: str):
        scheme, _, rest = location.partition(":")
        if scheme == "file":
            self.fs = arrow_fs.LocalFileSystem()
            self.root = "/" + rest.strip("/")
        else:
            self.fs, self.root = arrow_fs.FileSystem.from_uri(
                f"s3:{rest}" if scheme == "s3a" else location
            )

    def exists(self, path: str) -> bool:
        return self.fs.get_file_info(path).type != arrow_fs.FileType.NotFound

    def data_files(self, path: str) -> list[arrow_fs.FileInfo]:
        """List ``path`` if it is a file, else the Parquet files under it, sorted by path. Like Spark, skip hidden files."""
        if (info := self.fs.get_file_info(path)).is_file:
            return [info]
        file_infos = self.fs.get_file_info(arrow_fs.FileSelector(path, recursive=True))
        parquet_files = [
            info
            for info in file_infos
            if info.extension == "parquet" and info.base_name[0] not in "._"
        ]
        return sorted(parquet_files, key=lambda info: info.path)

    def read_text(self, path: str) -> str:
        with self.fs.open_input_stream(path) as stream:
            return stream.read().decode()

    def write_text(self, path: str, text: str) -> None:
        self.fs.create_dir(posixpath.dirname(path))
        with self.fs.open_output_stream(path) as stream:
            stream.write(text.encode())

    def rename(self, source: str, target: str) -> bool:
        try:
            self.fs.move(source, target)
        except OSError:
            if not self.exists(target):
                raise
            return False
        return True
