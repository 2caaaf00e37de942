"""A ``pathlib``-like wrapper for paths in any Hadoop file system."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable
from functools import cached_property
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")

SPARK_ERRORS = (PySparkException, Py4JJavaError)

READ_BYTES = 4096

# Error conditions that indicate a bad input file rather than a cluster failure.
BAD_FILE_CONDITIONS = (
    "FAILED_READ_FILE",
    "CANNOT_READ_FILE_FOOTER",
    "UNABLE_TO_INFER_SCHEMA",
    "CAST_INVALID_INPUT",
    "CAST_OVERFLOW",
    "DATATYPE_MISMATCH.CAST",
    "ChecksumException",
)


def get_bad_file_condition(error: Exception) -> str | None:
    """Return the error condition if ``error`` indicates an unreadable input file, otherwise None."""
    message = str(error)
    return next(
        (condition for condition in BAD_FILE_CONDITIONS if condition in message), None
    )


def load_readable_files(
    files: list[Item], load_func: Callable[[list[Item]], None]
) -> list[Item]:
    """Load ``files``, skipping unreadable ones, and return those that loaded successfully.

    A file can have a valid footer but corrupt pages, which is only detected mid-job. In that case the
    file list is bisected recursively to isolate the corrupt file.
    """
    if not files:
        return []
    try:
        load_func(files)
    except SPARK_ERRORS as error:
        condition = get_bad_file_condition(error)
        if condition is None:
            raise
        if len(files) == 1:
            log.warning("Skipping unreadable trip file %s: %s", files[0], condition)
            return []
        mid = len(files) // 2
        return load_readable_files(files[:mid], load_func) + load_readable_files(
            files[mid:], load_func
        )
    return files


class StoragePath:
    """A Hadoop path for listings, marker files and small files. Use Spark's readers and writers for bulk data."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self._text = str(path).rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> StoragePath:
        return StoragePath(self.spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._text.rpartition("/")[0])

    def exists(self) -> bool:
        fs, path = self._resolved
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        fs, path = self._resolved
        return fs.getContentSummary(path).getLength()

    def require(self, description: str) -> StoragePath:
        if not self.exists():
            raise FileNotFoundError(f"{description} not found: {self}")
        return self

    def glob(self, pattern: str) -> list[StoragePath]:
        """Return the matching paths under this directory, sorted by name."""
        return [self._located(status) for status in self._matches(pattern)]

    def last(self, pattern: str) -> StoragePath | None:
        """Return the last matching path in sort order, or None if nothing matches."""
        matches = self._matches(pattern)
        return self._located(matches[len(matches) - 1]) if matches else None

    def next_numbered(self, name: str) -> StoragePath:
        """Return the ``<name>=<number>`` subdirectory path with the next sequence number."""
        previous = self.last(f"{name}=*")
        return (
            self
            / f"{name}={int(previous.name.partition('=')[2]) + 1 if previous else 1:06d}"
        )

    def read_text(self) -> str:
        return self._read(lambda stream: stream.readAllBytes()).decode()

    def first_line(self) -> str:
        def read_until_newline(stream) -> bytes:
            chunks = [stream.readNBytes(READ_BYTES)]
            while chunks[-1] and b"\n" not in chunks[-1]:
                chunks.append(stream.readNBytes(READ_BYTES))
            return b"".join(chunks)

        head = self._read(read_until_newline)
        return (
            head.decode("utf-8-sig", errors="replace").partition("\n")[0].rstrip("\r")
        )

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        fs, path = self._resolved
        stream = fs.create(path, True)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def create_atomically(self, text: str) -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_file = self._draft()
        temp_file.write_text(text)
        temp_file.move_to(self)

    def move_to(self, target: StoragePath) -> None:
        """Rename within one file system, failing if ``target`` already exists."""
        fs, path = self._resolved
        destination = target._resolved[1]
        if fs.exists(destination):
            raise FileExistsError(f"{target} already exists")
        fs.mkdirs(destination.getParent())
        if not fs.rename(path, destination):
            raise OSError(f"Could not move {self} to {target}")

    def publish(
        self,
        header: str = "",
        parts: Iterable[StoragePath] = (),
        footer: str = "",
        skip_bytes: int = 0,
    ) -> None:
        """Concatenate ``header``, ``parts`` and ``footer`` into this file.

        The first ``skip_bytes`` of the combined parts are dropped. The content is streamed to a temporary
        file in the same directory and then renamed, so an interrupted write leaves the previous version intact.
        """
        fs, path = self._resolved
        if fs.isDirectory(path):
            raise IsADirectoryError(str(self))
        temp_file = self._draft()
        sink = fs.create(temp_file._resolved[1], False)
        try:
            sink.write(bytearray(header.encode()))
            for part in parts:
                skip_bytes -= part._append_to(sink, skip_bytes)
            sink.write(bytearray(footer.encode()))
        finally:
            sink.close()
        if not fs.rename(temp_file._resolved[1], path):
            temp_file._take_place_of(self)

    def _take_place_of(self, target: StoragePath) -> None:
        """Rename over ``target`` on file systems such as HDFS, which require an explicit overwrite option."""
        fs, path = self._resolved
        options = self.spark.sparkContext._gateway.new_array(
            self._hadoop("fs.Options$Rename"), 1
        )
        options[0] = self._hadoop("fs.Options$Rename").OVERWRITE
        file_context = self._hadoop("fs.FileContext").getFileContext(
            fs.getUri(), fs.getConf()
        )
        file_context.rename(path, target._resolved[1], options)

    def _draft(self) -> StoragePath:
        return StoragePath(self.spark, f"{self}.{uuid.uuid4().hex}.draft")

    def _read(self, read_func: Callable[[object], Item]) -> Item:
        fs, path = self._resolved
        stream = fs.open(path)
        try:
            return read_func(stream)
        finally:
            stream.close()

    def _append_to(self, sink, skip_bytes: int) -> int:
        """Copy all but the first ``skip_bytes`` to ``sink``, and return the number of bytes skipped."""

        def copy(stream) -> int:
            num_skipped = len(stream.readNBytes(skip_bytes))
            stream.transferTo(sink)
            return num_skipped

        return self._read(copy)

    def _hadoop(self, class_name: str):
        return getattr(self.spark.sparkContext._jvm, f"org.apache.hadoop.{class_name}")

    @cached_property
    def _resolved(self):
        path = self._hadoop("fs.Path")(self._text)
        return (
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()),
            path,
        )

    def _matches(self, pattern: str):
        fs, path = (self / pattern)._resolved
        return fs.globStatus(path) or []

    def _located(self, status) -> StoragePath:
        return StoragePath(self.spark, status.getPath().toString())
