"""Versioned Parquet tables with atomic, sequential commits and consistent reads during writes."""

import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from termspace.sources.filesystem import Location

# Once a table has this many data directories, the next append compacts the newer ones.
MAX_FOLDERS = 16


def _identity(rows: DataFrame) -> DataFrame:
    return rows


class VersionedTable:
    """A table made up of the Parquet directories listed in its latest commit file.

    Each write creates a new directory and then a commit file, so a job that fails midway leaves the table unchanged.
    ``append`` writes only the new rows, regardless of table size; ``combine`` defines how they are merged with
    existing rows on read, for example by keeping the latest row per key. A commit also stores metadata (``facts``),
    such as a document count, that must be updated atomically with the rows. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame] = _identity,
    ):
        self._spark = spark
        self._path = path
        self._schema = StructType.fromDDL(schema)
        self._combine = combine
        self._written: set[str] = set()
        self._known = {"version": 0, "folders": [], "deliveries": [], "facts": {}}

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = _identity
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame before the first commit.

        ``key_filter`` is applied before ``combine``, so it must keep either all or none of the rows for each key.
        """
        return self._rows(self._latest()["folders"], key_filter)

    def snapshot(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the current rows and metadata from the same version, even during a concurrent write."""
        latest = self._latest()
        return self._rows(latest["folders"], _identity), latest["facts"]

    def facts(self) -> dict[str, Any]:
        """Return the metadata of the latest commit."""
        return self._latest()["facts"]

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._latest()["version"] > 0

    def has_delivery(self, delivery: str) -> bool:
        """Return whether the ingestion batch named ``delivery`` has been committed."""
        return delivery in self._latest()["deliveries"]

    def append(
        self, rows: DataFrame, delivery: str | None = None, **facts: Any
    ) -> None:
        """Append ``rows`` and update the metadata. ``rows`` must already be merged as ``combine`` would merge them."""
        latest = self._latest()
        retained = latest["folders"]
        if len(retained) >= MAX_FOLDERS:
            # Compaction skips a directory larger than all newer ones combined, which limits write amplification.
            sizes = [
                Location(self._spark, f"{self._path}/{data_dir}").size()[1]
                for data_dir in retained
            ]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                len(retained) - 1,
            )
            retained, rows = retained[:start], self._combine(
                self._scan(retained[start:]).unionByName(rows.to(self._schema))
            )
        self._commit(latest, retained, rows, delivery, facts)

    def replace(
        self, rows: DataFrame, delivery: str | None = None, **facts: Any
    ) -> None:
        """Overwrite the table with ``rows`` and update the metadata."""
        self._commit(self._latest(), [], rows, delivery, facts)

    def _rows(
        self, folders: list[str], key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        rows = key_filter(self._scan(folders))
        return self._combine(rows) if len(folders) > 1 else rows

    def _scan(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self._spark.createDataFrame([], self._schema).limit(0)
        return self._spark.read.schema(self._schema).parquet(
            *(f"{self._path}/{data_dir}" for data_dir in folders)
        )

    def _commit_file(self, version: int) -> Location:
        return Location(self._spark, f"{self._path}/commits/{version}.json")

    def _latest(self) -> dict[str, Any]:
        """Return the latest commit. Versions are contiguous, so an exponential search finds it in a few steps."""
        version, step = self._known["version"], 1
        while step:
            if self._commit_file(version + step).exists():
                version, step = version + step, 2 * step
            else:
                step //= 2
        if version > self._known["version"]:
            self._known = self._commit_file(version).read_json()
        return self._known

    def _commit(
        self,
        latest: dict,
        retained: list[str],
        rows: DataFrame,
        delivery: str | None,
        facts: dict,
    ) -> None:
        version = latest["version"] + 1
        data_dir = f"rows-{version}-{uuid.uuid4().hex[:12]}"
        rows.to(self._schema).write.parquet(f"{self._path}/{data_dir}")
        commit = {
            "version": version,
            "folders": [*retained, data_dir],
            "deliveries": latest["deliveries"]
            + ([] if delivery is None else [delivery]),
            "facts": latest["facts"] | facts,
        }
        self._commit_file(version).create_json(commit)
        self._written.add(data_dir)
        # Delete this writer's stale directories, but retain the previous version, which readers may still be using.
        for stale_dir in self._written - {*commit["folders"], *latest["folders"]}:
            Location(self._spark, f"{self._path}/{stale_dir}").remove()
            self._written.remove(stale_dir)
