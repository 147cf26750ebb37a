"""Read corpus datasets from a data directory."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns from `<name>.parquet`, or all columns if none are given."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet").select(*columns or "*")
