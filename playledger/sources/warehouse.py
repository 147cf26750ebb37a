"""Warehouse layout: the five tables and their quarantined records under one location."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.readers import resolve_dataset_paths
from playledger.sources.schemas import TABLES, FeedSpec, TableSpec
from playledger.sources.scratch import new_scratch_path
from playledger.sources.tables import Table


@dataclass(frozen=True)
class Warehouse:
    """The tables under `location`, a directory on storage shared by all executors.

    `by_day` partitions the event log by day. This costs a shuffle on every write, so scratch
    copies disable it.
    """

    spark: SparkSession
    location: str
    by_day: bool = True

    @classmethod
    def copy_of(
        cls, spark: SparkSession, data_dir: str, *specs: TableSpec
    ) -> Warehouse:
        """Create a scratch warehouse initialized with the given tables from `data_dir`."""
        warehouse = cls(spark, new_scratch_path(spark, "warehouse"), by_day=False)
        warehouse.adopt(data_dir, *specs)
        return warehouse

    def adopt(self, data_dir: str, *specs: TableSpec) -> None:
        """Initialize tables as shallow clones of the datasets in `data_dir`.

        Jobs never modify files, so they are shared and no data is copied.
        """
        for spec in specs:
            self.table(spec).publish(
                spec.schema, resolve_dataset_paths(self.spark, data_dir, spec)
            )

    def table(self, spec: TableSpec) -> Table:
        dated_by = spec.dated_by if self.by_day else None
        return Table(self.spark, f"{self.location}/{spec.name}", spec, dated_by)

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def parents_of(self, spec: TableSpec) -> dict[TableSpec, DataFrame]:
        """Read the current snapshot of each table referenced by the foreign keys of `spec`."""
        return {parent: self.read(parent) for parent in spec.parents}

    def quarantine(self, feed: FeedSpec) -> Table:
        """Return the table of a feed's rejected records, with one part per load."""
        return Table(self.spark, f"{self.location}/quarantine/{feed.dataset}")

    def report(self, name: str) -> Table:
        """Return the table for a report that a job writes for warehouse operators."""
        return Table(self.spark, f"{self.location}/reports/{name}")

    def run_folder(self, run_id: str) -> str:
        """Return the directory where a job with multiple writes stores its recovery state."""
        return f"{self.location}/runs/{run_id}"

    def create_tables(self) -> None:
        """Drop whichever of the five tables exist, children first, and create all five empty."""
        for spec in reversed(TABLES):
            self.table(spec).drop()
        for spec in TABLES:
            self.table(spec).create(spec.schema)
