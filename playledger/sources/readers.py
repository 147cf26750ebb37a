"""Read tables and feeds with their declared schemas.

A *data directory* stores each dataset as `<dataset>.parquet`, either a file or a directory. A
warehouse location can be passed instead, so every report runs on either.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playledger.sources.day_folders import (
    DayFilter,
    layout_agnostic_reader,
    prune_day_partitions,
)
from playledger.sources.files import Folder
from playledger.sources.schemas import FeedSpec, SchemaMismatch, TableSpec
from playledger.sources.tables import Table

Spec = TableSpec | FeedSpec


def resolve_dataset_paths(
    spark: SparkSession, data_dir: str, spec: Spec
) -> dict[str, str]:
    """Return a dataset's Parquet paths, keyed by part name."""
    if isinstance(spec, TableSpec):
        table = Table(spark, f"{data_dir}/{spec.name}")
        if table.exists():
            return table.parts()
    return {"base": f"{data_dir}/{spec.dataset}.parquet"}


def read_table(
    spark: SparkSession, data_dir: str, spec: Spec, days: DayFilter | None = None
) -> DataFrame:
    """Read a table or feed with its declared schema. `days` prunes day partitions, if any."""
    paths = resolve_dataset_paths(spark, data_dir, spec).values()
    paths = prune_day_partitions(spark, paths, days) if days else paths
    return layout_agnostic_reader(spark).schema(spec.schema).parquet(*paths)


def read_validated_table(spark: SparkSession, data_dir: str, spec: Spec) -> DataFrame:
    """Read a dataset for ingestion, validating its files against the declared schema.

    Without this check, Spark would fill missing columns with nulls and ignore unexpected ones.
    """
    if paths := resolve_dataset_paths(spark, data_dir, spec).values():
        expected = {field.name: field.dataType.simpleString() for field in spec.schema}
        actual = dict(layout_agnostic_reader(spark).parquet(*paths).dtypes)
        mismatches = [
            f"{name} should be {expected.get(name, 'absent')} but is {actual.get(name, 'absent')}"
            for name in expected | actual
            if expected.get(name) != actual.get(name)
        ]
        if mismatches:
            raise SchemaMismatch(f"{spec.dataset}: {'; '.join(mismatches)}")
    return read_table(spark, data_dir, spec)


def read_tables(spark: SparkSession, data_dir: str, *specs: Spec) -> list[DataFrame]:
    """Read multiple tables or feeds, in the order of `specs`."""
    return [read_table(spark, data_dir, spec) for spec in specs]


def read_stream(
    spark: SparkSession,
    data_dir: str,
    spec: Spec,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the files that arrive in `<dataset>.parquet`, oldest first."""
    path = f"{data_dir}/{spec.dataset}.parquet"
    reader = spark.readStream.schema(spec.schema)
    if Folder(spark, path).is_file():
        # The file source only supports directories and globs, so match the file with a glob.
        path = f"{data_dir}/{{{spec.dataset}.parquet}}"
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def inline_table(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of literals, embedded in the plan so Spark knows its exact size."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
