"""File system operations that Spark's readers and writers do not cover."""

from __future__ import annotations

import os
import uuid
from contextlib import suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# On object stores, a file becomes visible only once closed, and folders have no modification time.
_OBJECT_STORE_SCHEMES = ("s3", "s3a", "s3n", "gs")


class Folder:
    """A folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(root).toString()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._child(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of the immediate subfolders of `name`, or [] if it is missing."""
        if not self.exists(name):
            return []
        entries = self._files.listStatus(self._child(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_if_absent(self, name: str, text: str) -> bool:
        """Atomically create a file unless it exists. Only one concurrent writer gets True."""
        if self._scheme() in _OBJECT_STORE_SCHEMES:
            try:
                self._create(name, text)
            except Py4JJavaError:
                if not self.exists(name):
                    raise
                return False
            return True
        temp_name = f"_draft-{uuid.uuid4().hex}"
        self._create(temp_name, text)
        try:
            return self._claim(temp_name, name)
        finally:
            self._files.delete(self._child(temp_name), False)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subfolder. The destination must not already exist."""
        self._files.mkdirs(self._child(new_name).getParent())
        if self.exists(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(f"{self.path}/{name} cannot become {new_name}.")

    def modified_s(self, name: str) -> float | None:
        """Return a file's or folder's modification time in epoch seconds, or None if unknown."""
        if self._scheme() not in ("file", "hdfs", "viewfs") or not self.exists(name):
            return None
        return self._files.getFileStatus(self._child(name)).getModificationTime() / 1000

    def size(self, name: str = "") -> tuple[int, int]:
        """Return the file count and total size in bytes of `name`, including subfolders."""
        if not self.exists(name):
            return 0, 0
        summary = self._files.getContentSummary(self._child(name))
        return summary.getFileCount(), summary.getLength()

    def new_subfolder(self, prefix: str) -> OwnedFolder:
        """Return a uniquely named subfolder owned by this run."""
        return OwnedFolder(self, f"{prefix}-{uuid.uuid4().hex}")

    def _create(self, name: str, text: str) -> None:
        stream = self._files.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _claim(self, temp_name: str, name: str) -> bool:
        """Publish a temp file as `name` without overwriting, and return whether it succeeded.

        An HDFS rename fails if the target exists. A local rename overwrites, so use a hard link.
        """
        if self._scheme() != "file":
            return not self.exists(name) and self._files.rename(
                *map(self._child, (temp_name, name))
            )
        with suppress(FileExistsError):
            os.link(
                *(
                    self._child(file_name).toUri().getPath()
                    for file_name in (temp_name, name)
                )
            )
            return True
        return False

    def _scheme(self) -> str:
        return self.path.partition(":")[0]

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


class OwnedFolder(Folder):
    """A folder created by this run. Only owned folders support deletion."""

    def __init__(self, parent: Folder, name: str) -> None:
        self._hadoop_path = parent._hadoop_path
        self._files = parent._files
        self.name = name
        self.path = f"{parent.path}/{name}"

    def remove(self, name: str = "") -> None:
        self._files.delete(self._child(name), True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._files.mkdirs(self._child(""))
        self._files.deleteOnExit(self._child(""))
