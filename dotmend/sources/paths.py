"""File utilities for any file system accessible to the Spark session."""

import uuid

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the Hadoop FileSystem API, using Spark's schemes and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def child(self, name: str) -> str:
        """Return the URI of a child path."""
        return f"{self.uri}/{name}"

    def has(self, name: str) -> bool:
        """Return whether a child file or folder with this name exists."""
        return self._fs.exists(self._path(name))

    def is_file(self) -> bool:
        """Return whether the path points to a file rather than a folder."""
        return self._fs.isFile(self._new_path(self.uri))

    def is_same(self, other: "Folder") -> bool:
        """Return whether both paths resolve to the same folder."""
        return self._real_uri() == other._real_uri()

    def overlaps(self, other: "Folder") -> bool:
        """Return whether the folders are the same or one contains the other."""
        self_uri = self._real_uri() + "/"
        other_uri = other._real_uri() + "/"
        return self_uri.startswith(other_uri) or other_uri.startswith(self_uri)

    def names(self, pattern: str) -> list[str]:
        """Return the basename of every path under the folder that matches a glob."""
        return [match.getPath().getName() for match in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the basename of the last glob match in sort order, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def stamp(self, name: str) -> list:
        """Return a child's URI, modification time, file count and size for cheap change detection."""
        path = self._path(name)
        summary = self._fs.getContentSummary(path)
        status = self._fs.getFileStatus(path)
        uri = f"{self._real_uri()}/{name}"
        return [
            uri,
            status.getModificationTime(),
            summary.getFileCount(),
            summary.getLength(),
        ]

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(name).decode()

    def read_bytes(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._fs.open(self._path(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def make(self, name: str) -> None:
        """Create a subfolder."""
        self._fs.mkdirs(self._path(name))

    def create_text(self, name: str, text: str) -> None:
        """Like ``create_bytes``, for UTF-8 text."""
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raises ``FileExistsError`` if it already exists."""
        jvm = self._gateway.jvm
        target_path = self._path(name)
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        # FileContext never overwrites on rename by default, whereas FileSystem does on local disks.
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            target_path.toUri(), self._fs.getConf()
        )
        no_options = self._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:
            context.rename(temp_path, target_path, no_options)
        except Py4JJavaError as error:
            self._fs.delete(temp_path, False)
            already_exists_class = "org.apache.hadoop.fs.FileAlreadyExistsException"
            if is_instance_of(
                self._gateway, error.java_exception, already_exists_class
            ):
                raise FileExistsError(self.child(name)) from error
            raise

    def remove(self, name: str) -> None:
        """Recursively delete a child path created by this run."""
        self._fs.delete(self._path(name), True)

    def remove_at_exit(self, name: str) -> None:
        """Mark a child path created by this run for deletion when the application exits."""
        self._fs.deleteOnExit(self._path(name))

    def _path(self, name: str):
        return self._new_path(self.child(name))

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []

    def _real_uri(self) -> str:
        if not self.uri.startswith("file:"):
            return self.uri
        local_file = self._gateway.jvm.java.io.File(
            self.uri.removeprefix("file:") or "/"
        )
        return "file:" + local_file.getCanonicalPath().rstrip("/")
