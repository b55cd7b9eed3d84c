"""Path operations that DataFrame readers and writers lack, for any Hadoop-compatible file system."""

import json
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession

# Matches the contents of a Spark output folder: part files, hidden metadata files and partition folders.
_SPARK_OUTPUT_PATTERN = re.compile(r"part-|[_.]|\w+=")


class Location:
    """A file or folder accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = path

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        statuses = self._system.listStatus(self._path) if self.exists() else []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self) -> tuple[int, int]:
        """Return the number of files at or under this path and their total size in bytes."""
        summary = self._system.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def hidden_sibling(self, suffix: str) -> "Location":
        """Return the path ``.NAME.suffix`` in the same parent folder."""
        parent = self._system.makeQualified(self._path).getParent().toString()
        return Location(
            self._spark, f"{parent.rstrip('/')}/.{self._path.getName()}.{suffix}"
        )

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete this path recursively. Use only for data that the caller wrote in the current run."""
        self._system.delete(self._path, True)

    def read_json(self) -> Any:
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, content: Any) -> None:
        """Atomically create a small JSON file by writing a temporary file and renaming it."""
        temp_file = self.hidden_sibling(uuid.uuid4().hex)
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        temp_file.move_to(self)


@contextmanager
def replacing(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a folder to write to, such that ``path`` contains only the new output on success.

    Existing output, complete or partial, stays in place until the staged write finishes. It is then archived in the
    sibling folder ``.NAME.runs`` for its owner to clean up, since jobs never delete data they did not write. Raises
    ``FileExistsError`` if ``path`` contains anything other than Spark output.
    """
    target = Location(spark, path)
    if not target.exists():
        yield path
        return
    if not all(_SPARK_OUTPUT_PATTERN.match(name) for name in target.names()):
        raise FileExistsError(
            f"{path} holds files that are not the output of an earlier run"
        )
    run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    # A glob matches a hidden folder but skips hidden entries inside it, so two hidden levels are needed.
    runs_folder = target.hidden_sibling("runs").path
    staging = Location(spark, f"{runs_folder}/_incoming-{run_id}")
    yield staging.path
    target.move_to(Location(spark, f"{runs_folder}/_replaced-{run_id}"))
    staging.move_to(target)
