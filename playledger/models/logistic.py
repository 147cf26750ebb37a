"""Logistic regression shared by the churn, upgrade and completion models."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playledger.operators.rows import union_by_name

_RIDGE_PENALTY = 0.01


@dataclass(frozen=True)
class ProbabilityModel:
    """Logistic regression on numeric columns. The feature names are saved with the model."""

    fitted: PipelineModel

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        weight: str | None = None,
    ) -> ProbabilityModel:
        """Fit a model of the probability that the boolean column `label` is true."""
        examples = df.select(
            *features,
            col(label).cast("double").alias("_label"),
            (col(weight) if weight else lit(1)).cast("double").alias("_weight"),
        )
        # One low-weight synthetic row per class keeps the fit defined on empty or one-class input.
        prior = df.sparkSession.range(0, 2, 1, 1).select(
            *(lit(0.0).alias(name) for name in features),
            col("id").cast("double").alias("_label"),
            lit(0.1).alias("_weight"),
        )
        regression = LogisticRegression(
            featuresCol="_features",
            labelCol="_label",
            weightCol="_weight",
            probabilityCol="_probability",
            regParam=_RIDGE_PENALTY,
            tol=1e-4,
        )
        assembler = VectorAssembler(inputCols=list(features), outputCol="_features")
        return cls(
            Pipeline(stages=[assembler, regression]).fit(
                union_by_name([examples, prior])
            )
        )

    @classmethod
    def load(cls, location: str) -> ProbabilityModel:
        return cls(PipelineModel.load(location))

    def save(self, location: str) -> None:
        """Save the model to a new directory. An existing directory is never overwritten."""
        self.fitted.save(location)

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the predicted probability as `output_col`."""
        probability = vector_to_array(col("_probability"))[1].alias(output_col)
        return self.fitted.transform(df).select(*df.columns, probability)
