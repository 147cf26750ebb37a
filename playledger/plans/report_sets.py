"""Groups of reports that are read together and so must be published atomically."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from playledger.session import run_concurrently
from playledger.sources.tables import Table


class ReportSet:
    """Named reports stored under `location`, each listed as a part in a single version file."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._index = Table(spark, location)

    def names(self) -> list[str]:
        return list(self._index.parts())

    def read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(self._index.parts()[name])

    def replace(self, builders: Mapping[str, Callable[[], DataFrame]]) -> None:
        """Compute and write the reports, then publish them all in one atomic commit."""

        def write_report(name: str) -> str:
            _, parts = self._index.draft(builders[name](), name)
            return parts[name]

        self._index.publish(
            None,
            dict(zip(builders, run_concurrently(self._spark, write_report, builders))),
        )
