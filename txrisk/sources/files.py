"""Read and write small text documents on any file system that Spark is configured for."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# File systems with atomic rename. Object stores rename by copying, so two concurrent writers can both succeed.
ATOMIC_SCHEMES_SETTING = "spark.txrisk.atomicRenameSchemes"
DEFAULT_ATOMIC_SCHEMES = "file,hdfs,viewfs,webhdfs,swebhdfs"


class DocumentStore:
    """A directory of write-once text documents, such as decision policies and commit records."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._last_known = 0

    def __truediv__(self, name: str) -> DocumentStore:
        return DocumentStore(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    def renames_atomically(self) -> bool:
        """Return whether renames are atomic, which `create` needs to detect concurrent writes to the same name."""
        return self.scheme() in self.spark.conf.get(
            ATOMIC_SCHEMES_SETTING, DEFAULT_ATOMIC_SCHEMES
        ).split(",")

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path(self.path))

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path(self.path))

    def names(self) -> list[str]:
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(self.path))
        )

    def last_number(self) -> int:
        """Return the highest sequence number among documents named by `format_sequence_name`, or 0 if none exist.

        Sequence numbers are contiguous from 1, so an exponential search from the last known number avoids a
        directory listing that grows with every document.
        """
        latest, step = self._last_known, 1
        while self.has(format_sequence_name(latest + step)):
            latest, step = latest + step, 2 * step
        while step := step // 2:
            if self.has(format_sequence_name(latest + step)):
                latest += step
        self._last_known = latest
        return latest

    def has(self, name: str) -> bool:
        return self._fs.exists(self._file(name))

    def read(self, name: str) -> str:
        if not self.has(name):
            raise FileNotFoundError(f"{self.path}/{name}")
        stream = self._fs.open(self._file(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, name: str, text: str) -> None:
        """Write a document via a temporary file to avoid partial writes. Raise `FileExistsError` if it exists."""
        temp_path = self._file(f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        try:
            self.rename(temp_path.getName(), name)
        except FileExistsError:
            self._fs.delete(temp_path, False)
            raise

    def rename(self, name: str, new_name: str) -> None:
        if self.has(new_name) or not self._fs.rename(
            self._file(name), self._file(new_name)
        ):
            raise FileExistsError(f"{self.path}/{new_name}")

    def _file(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")


def format_sequence_name(sequence_number: int) -> str:
    """Return the zero-padded file name for a sequence number."""
    return f"{sequence_number:010d}.json"
