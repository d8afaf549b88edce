"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._settings = spark._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._settings)

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted non-hidden names in a folder, or an empty list if it doesn't exist."""
        if not self.exists(folder):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(folder))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def matching(self, folder: str, pattern: str) -> list[str]:
        """Return the paths under a folder that match a glob pattern."""
        escaped_folder = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", folder)
        entries = self._system.globStatus(self._path(f"{escaped_folder}/{pattern}"))
        return [entry.getPath().toString() for entry in entries]

    def size(self, folder: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._system.getContentSummary(self._path(folder)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def overwrite(self, target: str, source: str) -> None:
        """Atomically replace ``target`` by renaming the fully written ``source`` file."""
        self._rename(source, target, self._hadoop.Options.Rename.OVERWRITE)

    def can_concatenate(self, path: str) -> bool:
        return self._unchecked().hasPathCapability(
            self._path(path), "fs.capability.paths.concat"
        )

    def concatenate(self, parts: Sequence[str], target: str) -> None:
        """Merge part files created in this run into a new file. This is zero-copy on HDFS."""
        raw_fs = self._unchecked()
        # HDFS requires the parts to be in the target's folder and deletes them on concat.
        # The local file system leaves them behind, so delete them explicitly.
        temp_paths = [self._path(f"{target}.{index}") for index in range(len(parts))]
        for part, temp_path in zip(parts, temp_paths):
            raw_fs.rename(self._path(part), temp_path)
        raw_fs.create(self._path(target), False).close()
        raw_fs.concat(self._path(target), self._array(self._path, temp_paths))
        for temp_path in temp_paths:
            raw_fs.delete(temp_path, False)

    def remove(self, path: str) -> None:
        """Recursively delete a file or folder. Only pass paths created in the current run."""
        self._system.delete(self._path(path), True)

    def remove_on_exit(self, path: str) -> None:
        """Like ``remove``, but deferred until the application exits."""
        self._system.deleteOnExit(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a text file. Raise FileExistsError if the path already exists."""
        temp_path = f"{path.rpartition('/')[0]}/_{uuid4().hex}"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            self._rename(temp_path, path)
        except Py4JJavaError as error:
            self.remove(temp_path)
            if self.exists(path):
                raise FileExistsError(path) from error
            raise

    def _rename(self, source: str, target: str, *options: Any) -> None:
        # Unlike FileSystem, FileContext handles an existing target the same on all file systems.
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._settings
        )
        rename_options = self._array(self._hadoop.Options.Rename, options)
        context.rename(self._path(source), self._path(target), rename_options)

    def _unchecked(self) -> Any:
        """Return the raw file system, bypassing the checksum files Hadoop keeps on local disks."""
        checksummed = is_instance_of(
            self._gateway, self._system, self._hadoop.ChecksumFileSystem
        )
        return self._system.getRawFileSystem() if checksummed else self._system

    def _array(self, element_type: Any, values: Sequence[Any]) -> Any:
        array = self._gateway.new_array(element_type, len(values))
        for index, value in enumerate(values):
            array[index] = value
        return array
