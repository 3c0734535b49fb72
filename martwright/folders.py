"""Access folders on any Spark-supported file system and materialize intermediate results to shared storage."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.session import new_run_dir


class Folder:
    """Lists a folder and reads and writes small JSON files in it, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the file system scheme, as required by catalogs."""
        return self._files.makeQualified(self._path).toString()

    def is_file(self) -> bool:
        """Return whether the path points to a single file."""
        return self._files.isFile(self._path)

    def names(self) -> list[str]:
        """The names of the files and folders inside; none if the folder does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_note(self, name: str) -> Any:
        with closing(self._files.open(self._hadoop_path(self._path, name))) as stream:
            return json.loads(stream.readAllBytes())

    def add_note(self, name: str, content: Any) -> None:
        """Write a JSON file atomically, never overwriting an existing file."""
        temp_path = self._hadoop_path(self._path, f"_draft-{uuid.uuid4().hex}")
        final_path = self._hadoop_path(self._path, name)
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(json.dumps(content).encode())
        if self._files.exists(final_path) or not self._files.rename(
            temp_path, final_path
        ):
            raise FileExistsError(
                f"another run has already written {final_path.toString()}"
            )


def materialized(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    return _write_and_read_back(df, new_run_dir(df.sparkSession))


@contextmanager
def staged(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for the duration of a `with` block, then delete its staging folder."""
    path = new_run_dir(df.sparkSession)
    try:
        yield _write_and_read_back(df, path)
    finally:
        staging_folder = Folder(df.sparkSession, path)
        staging_folder._files.delete(staging_folder._path, True)


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
