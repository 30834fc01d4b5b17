"""File utilities for any file system Spark is configured to use."""

from __future__ import annotations

import re
import uuid
from contextlib import closing

from pyspark.sql import SparkSession


def glob_escape(text: str) -> str:
    """Escape Hadoop glob metacharacters so that ``text`` matches literally."""
    return re.sub(r"[\\*?,\[\]{}]", r"\\\g<0>", text)


class HadoopFileSystem:
    """Wrapper around the Hadoop ``FileSystem`` for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names in a folder, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self._system.listStatus(self._path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def last_name(self, pattern: str) -> str | None:
        """Return the last file name in sort order among any number of glob matches, or ``None``."""
        matches = self._system.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def parquet_columns(self, path: str) -> list[str]:
        """Return the column names from one Parquet footer at ``path``; empty if no file exists."""
        files = self.exists(path) and self._system.listStatusIterator(self._path(path))
        while files and files.hasNext():
            file = files.next()
            if file.isFile() and not file.getPath().getName().startswith(("_", ".")):
                input_file_cls = getattr(
                    self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
                )
                reader_cls = getattr(
                    self._jvm, "org.apache.parquet.hadoop.ParquetFileReader"
                )
                input_file = input_file_cls.fromStatus(file, self._system.getConf())
                with closing(reader_cls.open(input_file)) as reader:
                    fields = reader.getFileMetaData().getSchema().getFields()
                return [fields.get(index).getName() for index in range(fields.size())]
        return []

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_tree(self, folder: str) -> None:
        self._system.delete(self._path(folder), True)
