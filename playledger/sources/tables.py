"""Versioned Parquet tables with atomic commits.

Spark's `overwrite` mode deletes the old files before writing the new ones, and its `append` mode
can leave a partial batch or duplicate one. Instead, jobs write to a new directory and then commit
a small manifest that lists the directories making up the table::

    events/data/<id>/part-*.parquet
    events/versions/3.json

A run that fails before committing leaves the table unchanged, and a job can read the table it is
overwriting. Files are never deleted. Concurrent writers to one table are not supported.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from playledger.sources.day_folders import (
    DayFilter,
    layout_agnostic_reader,
    prune_day_partitions,
    write_by_day,
)
from playledger.sources.files import Folder
from playledger.sources.schemas import TableSpec

_DATA_PREFIX = "data/"


class Table:
    """A table made up of named Parquet directories, called *parts*.

    If `spec` is set, writes conform to it. If `dated_by` is set, writes are partitioned by that
    column's day.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        spec: TableSpec | None = None,
        dated_by: str | None = None,
    ):
        self.spark = spark
        self.location = location
        self._spec = spec
        self._dated_by = dated_by
        self._versions = Folder(spark, f"{location}/versions")

    def exists(self) -> bool:
        return self._current()["schema"] is not None

    def parts(self) -> dict[str, str]:
        """Return the path of each part, for tools that read plain Parquet."""
        return self._current()["parts"]

    def schema(self) -> StructType:
        """Return the committed schema, including constraint metadata."""
        return self._schema_of(self._current())

    def read(
        self, only: Collection[str] | None = None, days: DayFilter | None = None
    ) -> DataFrame:
        """Read the current snapshot, isolated from later writes. `only` selects the parts to read.

        `days` prunes day partitions, if any. It does not filter individual rows.
        """
        manifest = self._current()
        paths = [
            path
            for part, path in manifest["parts"].items()
            if only is None or part in only
        ]
        paths = prune_day_partitions(self.spark, paths, days) if days else paths
        return (
            layout_agnostic_reader(self.spark)
            .schema(self._schema_of(manifest))
            .parquet(*paths)
        )

    def create(self, schema: StructType) -> None:
        """Create an empty table with the given schema, replacing any existing one."""
        self.publish(schema, {})

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files."""
        if self.exists():
            self.publish(None, {})

    def replace(self, df: DataFrame, split_by: str | None = None) -> None:
        """Overwrite the entire table with `df`."""
        self.publish(*self.draft(df, split_by=split_by))

    def replace_parts(self, df: DataFrame, split_by: str) -> None:
        """Overwrite only the parts named by the `split_by` values in `df`."""
        schema, new_parts = self.draft(df, split_by=split_by)
        self.publish(schema, self.parts() | new_parts)

    def put(
        self,
        df: DataFrame,
        part: str,
        replaced_parts: Collection[str] = (),
        page_rows: int | None = None,
    ) -> None:
        """Write `df` as `part`, replacing any part of that name and all `replaced_parts`."""
        schema, new_parts = self.draft(df, part, page_rows=page_rows)
        retained = {
            name: path
            for name, path in self.parts().items()
            if name not in replaced_parts
        }
        self.publish(schema, retained | new_parts)

    def append(self, df: DataFrame, part: str | None = None) -> None:
        """Append `df` as a new part. The append is idempotent if `part` is given."""
        if part not in self.parts():
            self.put(df, part or uuid4().hex)

    def draft(
        self,
        df: DataFrame,
        part: str = "base",
        split_by: str | None = None,
        page_rows: int | None = None,
    ) -> tuple[StructType, dict[str, str]]:
        """Write `df` without committing it, and return the arguments for `publish`.

        With `split_by`, each value of that column names a part and the column is not stored.
        `page_rows` limits the rows per Parquet page of an unpartitioned part, for key lookups.
        """
        path = f"{self.location}/{_DATA_PREFIX}{uuid4().hex}"
        if split_by is None:
            df = self._spec.conform(df) if self._spec else df
            if self._dated_by:
                write_by_day(df, self._dated_by, path)
            else:
                options = (
                    {"parquet.page.row.count.limit": page_rows} if page_rows else {}
                )
                df.write.options(**options).parquet(path)
            return self._spec.schema if self._spec else df.schema, {part: path}
        df.write.partitionBy(split_by).parquet(path)
        prefix = f"{split_by}="
        dir_names = [
            name for name in Folder(self.spark, path).names() if name.startswith(prefix)
        ]
        parts = {name.removeprefix(prefix): f"{path}/{name}" for name in dir_names}
        return df.drop(split_by).schema, parts

    def publish(self, schema: StructType | None, parts: Mapping[str, str]) -> None:
        """Commit a new table version with the given schema and parts."""
        root = f"{self.location}/{_DATA_PREFIX}"
        # Store the table's own directories as relative paths so that it can be moved or copied.
        manifest_paths = {
            name: (
                _DATA_PREFIX + path.removeprefix(root)
                if path.startswith(root)
                else self._absolute(path)
            )
            for name, path in parts.items()
        }
        manifest = {
            "schema": schema.jsonValue() if schema else None,
            "parts": manifest_paths,
        }
        self._versions.create_text(
            f"{self._version_count()}.json", json.dumps(manifest)
        )

    def _version_count(self) -> int:
        """Count versions by exponential search, avoiding a full directory listing.

        This relies on versions being numbered from 0 without gaps.
        """

        def is_unused(version: int) -> bool:
            return not self._versions.has(f"{version}.json")

        low = high = 0
        while not is_unused(high):
            low, high = high + 1, 2 * high + 1
        return bisect_left(range(high), True, low, key=is_unused)

    def _current(self) -> dict:
        version_count = self._version_count()
        if not version_count:
            return {"schema": None, "parts": {}}
        manifest = json.loads(self._versions.read_text(f"{version_count - 1}.json"))
        manifest["parts"] = {
            name: f"{self.location}/{path}" if path.startswith(_DATA_PREFIX) else path
            for name, path in manifest["parts"].items()
        }
        return manifest

    def _absolute(self, path: str) -> str:
        return Folder(self.spark, path).absolute()

    def _schema_of(self, manifest: dict) -> StructType:
        if manifest["schema"] is None:
            raise FileNotFoundError(f"there is no table at {self.location}")
        return StructType.fromJson(manifest["schema"])
