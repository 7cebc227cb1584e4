"""File operations that Spark's readers and writers do not provide, for any file system available to the session."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property
from pathlib import Path
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# Set to true to declare that a warehouse never has concurrent writers, in which case any file system is safe.
SINGLE_WRITER = "spark.stakeline.singleWriter"

# The file systems on which a rename is atomic and fails if its destination exists.
_ATOMIC_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss")
# Hadoop option and path capability for uploads that succeed only if the object does not exist. Supported by S3A.
_CONDITIONAL_UPLOAD_OPTION = "fs.option.create.conditional.overwrite"


class UnsafeStorageError(RuntimeError):
    """Raised when a file system cannot guarantee exclusive file creation among concurrent writers."""


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Storage:
    """A folder on shared storage, accessed by relative paths. An instance can delete only the paths it created."""

    def __init__(self, spark: SparkSession, root: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        self._hadoop_settings = spark._jsc.hadoopConfiguration()
        root_path = self._path_type(str(root))
        self._fs = root_path.getFileSystem(self._hadoop_settings)
        self._settings = spark.conf
        self._created: set[str] = set()
        self.root: str = self._fs.makeQualified(root_path).toString()

    def locate(self, path: str) -> str:
        """Return the fully qualified path for Spark to read or write."""
        return path if ":/" in path else f"{self.root}/{path}"

    def new_folder(self, prefix: str) -> str:
        """Generate a unique path and track it as created by this instance."""
        path = prefix + uuid4().hex
        self._created.add(path)
        return path

    def discard(self, path: str) -> None:
        """Delete a file or folder created by this instance; ignore any other path."""
        if path in self._created:
            self._fs.delete(self._at(path), True)
            self._created.remove(path)

    def exists(self, path: str = ".") -> bool:
        return self._fs.exists(self._at(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.getFileStatus(self._at(path)).isDirectory()

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's entries, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._at(folder))
        )

    def hidden_files(self) -> Iterator[str]:
        """Yield the files that Spark's readers skip because a file or folder name starts with ``_`` or ``.``."""
        parent_glob = escape_glob(self.root)
        while self._fs.globStatus(self._path_type(f"{parent_glob}/*")):
            for entry in self._fs.globStatus(self._path_type(f"{parent_glob}/[._]*")):
                files = self._fs.listFiles(entry.getPath(), True)
                while files.hasNext():
                    yield files.next().getPath().toString().removeprefix(
                        f"{self.root}/"
                    )
            parent_glob += "/*"

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs.rename(self._at(path), self._at(new_path)):
            raise OSError(f"could not rename {self.locate(path)}")

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a file if it does not exist. All but one concurrent writer get a ``FileExistsError``."""
        self.require_exclusive_creation()
        if not self._create_if_absent(path, text):
            raise FileExistsError(
                f"another writer has already created {self.locate(path)}"
            )
        self._created.add(path)

    def require_exclusive_creation(self) -> None:
        """Raise :class:`UnsafeStorageError` unless the file system supports the guarantees of :meth:`create_text`."""
        if self._create_if_absent is None:
            raise UnsafeStorageError(
                f"{self.root} cannot tell writers apart; for a lone one, set {SINGLE_WRITER}"
            )

    @cached_property
    def _create_if_absent(self) -> Callable[[str, str], bool] | None:
        root = self._at(self.root)
        if (scheme := root.toUri().getScheme()) == "viewfs" and self._fs.mkdirs(root):
            scheme = self._fs.resolvePath(root).toUri().getScheme()
        if (
            scheme in _ATOMIC_RENAME_SCHEMES
            or self._settings.get(SINGLE_WRITER, "false").lower() == "true"
        ):
            return self._create_by_rename
        if scheme == "file":
            return self._create_by_link
        return (
            self._create_by_upload
            if self._fs.hasPathCapability(root, _CONDITIONAL_UPLOAD_OPTION)
            else None
        )

    def _create_by_link(self, path: str, text: str) -> bool:
        """Create the file with a hard link, since a rename on a local or mounted disk would overwrite the target."""
        with self._draft(path, text) as temp_path:
            local_temp_path = Path(self._fs.resolvePath(temp_path).toUri().getPath())
            try:
                os.link(
                    local_temp_path, local_temp_path.with_name(self._at(path).getName())
                )
            except FileExistsError:
                return False
            return True

    def _create_by_rename(self, path: str, text: str) -> bool:
        with self._draft(path, text) as temp_path:
            return not self.exists(path) and self._fs.rename(temp_path, self._at(path))

    def _create_by_upload(self, path: str, text: str) -> bool:
        try:
            self._fill(
                self._fs.createFile(self._at(path))
                .recursive()
                .must(_CONDITIONAL_UPLOAD_OPTION, True)
                .build(),
                text,
            )
        except Py4JJavaError:
            if not self.exists(path):
                raise
            return False
        return True

    @contextmanager
    def _draft(self, path: str, text: str) -> Iterator[JavaObject]:
        temp_path = self.new_folder(f"{path}.draft-")
        try:
            self._fill(self._fs.create(self._at(temp_path), False), text)
            yield self._at(temp_path)
        finally:
            self.discard(temp_path)

    @staticmethod
    def _fill(stream: JavaObject, text: str) -> None:
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _at(self, path: str) -> JavaObject:
        return self._path_type(self.locate(path))
