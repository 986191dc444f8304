"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import functools
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from keyloom.errors import UnsafeOutputError
from keyloom.sources.numbered_batches import COMMIT_LOG


class Folder:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._location.toString()

    def __truediv__(self, name: str) -> Folder:
        return Folder(self._spark, posixpath.join(self.path, name))

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._location).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        # Concatenate the paths in the JVM to avoid several Py4J calls per name.
        jvm = self._spark._jvm
        statuses = self._system.listStatus(self._location)
        children = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        paths = getattr(jvm, "scala.Predef").genericWrapArray(children).mkString("\0")
        return sorted(posixpath.basename(path) for path in paths.split("\0") if path)

    def create(self) -> Folder:
        self._system.mkdirs(self._location)
        return self

    def touch(self, name: str) -> None:
        """Create an empty file in the directory; fail if it already exists."""
        self._system.create((self / name)._location, False).close()

    def read_text(self) -> str:
        """Read the file at this path into a string. Intended for small files."""
        stream = self._system.open(self._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file via a temporary file and rename, so partial writes are not seen."""
        temp_file = self / f"_{name}.{uuid.uuid4().hex}"
        stream = self._system.create(temp_file._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def move_to(self, target: Folder) -> None:
        self._system.mkdirs(target._location.getParent())
        if target.exists() or not self._system.rename(self._location, target._location):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def finish_move_to(self, target: Folder) -> None:
        """Move the directory, or resume an interrupted move by moving the remaining files."""
        if not target.exists():
            self.move_to(target)
            return
        for name in self.names():
            child = self / name
            if (
                self._system.isDirectory(child._location)
                or not (target / name).exists()
            ):
                child.finish_move_to(target / name)


class ManagedFolder(Folder):
    """A new, uniquely named directory. These are the only directories the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self.create()

    def remove(self) -> None:
        self._system.cancelDeleteOnExit(self._location)
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._location)


class FileSinkLog(Folder):
    """Spark's file sink metadata log, which lists a table's data files by batch ID.

    If a table has this log, Spark readers use it for file discovery instead of a directory listing.
    """

    _PACKAGE = "org.apache.spark.sql.execution.streaming.sinks"

    def __init__(self, spark: SparkSession, table: str):
        super().__init__(spark, posixpath.join(table, COMMIT_LOG))

    def last(self) -> int:
        """Return the latest batch ID in the log, or -1 if there is none."""
        if not self.exists():
            return -1
        latest_batch_id = self._log.getLatestBatchId()
        return latest_batch_id.get() if latest_batch_id.isDefined() else -1

    def add(self, batch_id: int, batch_dir: Folder) -> None:
        """Commit a batch's data files. Spark allows no gaps, so skipped IDs get empty batches."""
        status_cls = getattr(self._spark._jvm, f"{self._PACKAGE}.SinkFileStatus")
        new_array = functools.partial(
            self._spark.sparkContext._gateway.new_array, status_cls
        )
        for skipped_id in range(self.last() + 1, batch_id):
            self._log.add(skipped_id, new_array(0))
        files = self._system.listStatus(batch_dir._location)
        files = [file for file in files if file.getPath().getName().startswith("part-")]
        entries = new_array(len(files))
        for index, file in enumerate(files):
            entries[index] = status_cls.apply(file)
        self._log.add(batch_id, entries)

    @functools.cached_property
    def _log(self):
        jvm = self._spark._jvm
        log_cls = getattr(jvm, f"{self._PACKAGE}.FileStreamSinkLog")
        unlimited_retention = getattr(jvm, "scala.Option").empty()
        return log_cls(
            log_cls.VERSION(),
            self._spark._jsparkSession,
            self.path,
            unlimited_retention,
        )


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a write path whose contents replace ``path`` when the block succeeds.

    Existing output stays in place until the new output is complete. It is then moved to a hidden
    sibling, ``_<name>.replaced-<id>``, and never deleted. Raise ``UnsafeOutputError`` if the
    directory contains anything other than Spark output.
    """
    target = Folder(spark, path)
    if not target.exists():
        yield target.path
        return
    unexpected = [name for name in target.names() if not _is_spark_output(name)]
    if unexpected:
        raise UnsafeOutputError(
            f"{path} is not an earlier job output: it holds {unexpected[0]!r}"
        )
    parent, name = posixpath.split(target.path)
    attempt_id = uuid.uuid4().hex
    staging_dir = Folder(spark, posixpath.join(parent, f"_{name}.staged-{attempt_id}"))
    yield staging_dir.path
    target.move_to(
        Folder(spark, posixpath.join(parent, f"_{name}.replaced-{attempt_id}"))
    )
    staging_dir.move_to(target)


def _is_spark_output(name: str) -> bool:
    return name.startswith(("part-", "_")) or "=" in name
