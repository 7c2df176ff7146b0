"""Directory listings, marker files and write options for any Hadoop-compatible file system."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property

from pyspark.sql import SparkSession

# Dictionary encoding takes about half of the Parquet write time. It is not worth the cost for
# files that are read only once or twice, or for high-cardinality columns in any file.
SCRATCH_PARQUET_OPTIONS = {"parquet.enable.dictionary": "false"}
TABLE_PARQUET_OPTIONS = {
    "parquet.enable.dictionary#product_id": "false",
    "parquet.enable.dictionary#received_at": "false",
}


class Location:
    """A path or URI, such as ``/data``, ``hdfs://...`` or ``s3a://...``."""

    def __init__(self, spark: SparkSession, uri: str):
        self.spark = spark
        self.uri = str(uri).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def names(self, prefix: str) -> Iterator[str]:
        """Return the entry names starting with ``prefix``; empty if the directory is missing."""
        entries = self._files.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return (name for name in names if name.startswith(prefix))

    def partitions(self, column: str) -> set[str]:
        """Return the partition values from the ``column=value`` subdirectories."""
        return {name.partition("=")[2] for name in self.names(f"{column}=")}

    def read_bytes(self) -> bytes:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, content: bytes) -> None:
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(content)

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def first_line(self) -> str | None:
        """Return the first line of a possibly compressed text file, or ``None`` if it is empty."""
        jvm = self.spark._jvm
        conf = self.spark._jsc.hadoopConfiguration()
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )(conf)
        codec = codec_factory.getCodec(self._path)
        stream = self._files.open(self._path)
        decompressed_stream = codec.createInputStream(stream) if codec else stream
        stream_reader = getattr(jvm, "java.io.InputStreamReader")(
            decompressed_stream, "UTF-8"
        )
        with closing(getattr(jvm, "java.io.BufferedReader")(stream_reader)) as reader:
            return reader.readLine()

    def delete(self) -> None:
        """Recursively delete a working directory that the caller created during this run."""
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Like ``delete``, but deferred until the application exits."""
        self._files.deleteOnExit(self._path)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _files(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())
