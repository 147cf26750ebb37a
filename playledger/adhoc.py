"""Ad hoc SQL queries on the five source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from playledger.sources.readers import read_table
from playledger.sources.schemas import TABLES


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    bind: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run Spark SQL against the content, users, sessions, plan_history and events views.

    `bind` supplies values for `:name` parameter markers. They are bound as parameters, never
    interpolated into the SQL text.
    """
    for spec in TABLES:
        read_table(spark, data_dir, spec).createOrReplaceTempView(spec.name)
    return spark.sql(statement, args=dict(bind or {}))
