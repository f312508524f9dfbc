"""Utilities for paths and small control files on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession


def child(folder: str, *parts: str) -> str:
    """Join path parts, preserving any ``scheme://`` prefix."""
    return "/".join([str(folder).rstrip("/"), *parts])


@dataclass(frozen=True)
class SharedPath:
    """A path resolved through the session's Hadoop configuration."""

    spark: SparkSession
    location: str

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def first_data_file(self) -> SharedPath | None:
        """Return the first data file at or below this path, skipping names that Spark ignores."""
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            status = statuses.next()
            entry = SharedPath(self.spark, status.getPath().toString())
            if entry.location.rpartition("/")[2].startswith(("_", ".")):
                continue
            data_file = entry if status.isFile() else entry.first_data_file()
            if data_file:
                return data_file
        return None

    def parquet_columns(self) -> list[str]:
        """Read column names from the Parquet footer and partition path, without a Spark job."""
        reader = getattr(self.spark._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        footer = reader.readFooter(self.spark._jsc.hadoopConfiguration(), self._path)
        file_schema = footer.getFileMetaData().getSchema()
        partition_columns = [
            part.partition("=")[0] for part in self.location.split("/") if "=" in part
        ]
        return [
            file_schema.getFieldName(i) for i in range(file_schema.getFieldCount())
        ] + partition_columns

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically by writing a temporary file and renaming it."""
        temp_file = SharedPath(self.spark, f"{self.location}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(f"{self.location} was created by another writer")

    def change_extensions(self, old_suffix: str, new_suffix: str) -> None:
        """Replace file extensions in this folder, for extensions Spark's writers do not produce."""
        for status in self._file_system.listStatus(self._path):
            location = status.getPath().toString()
            target = SharedPath(
                self.spark, location.removesuffix(old_suffix) + new_suffix
            )
            if location.endswith(old_suffix) and not self._file_system.rename(
                status.getPath(), target._path
            ):
                raise OSError(f"{location} could not be renamed")

    @property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(str(self.location))

    @property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TemporaryFolder:
    """A uniquely named folder, created on construction and deleted by ``remove`` or on JVM exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.location = child(parent, f"{label}-{uuid.uuid4().hex}")
        folder = SharedPath(spark, self.location)
        self._file_system = folder._file_system
        self._path = folder._path
        self._file_system.mkdirs(self._path)
        self._file_system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._file_system.delete(self._path, True)
        self._file_system.cancelDeleteOnExit(self._path)
