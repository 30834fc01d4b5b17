"""Linear regression with per-group offsets for high-cardinality keys, such as employees."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, zeroifnull

from taskfolio.operators.joins import skew_join
from taskfolio.operators.parallel import JobPool
from taskfolio.sources.files import HadoopFileSystem

RIDGE_PENALTY = 0.001


def fit_linear(
    df: DataFrame, featurizer: Estimator | Transformer, **options
) -> PipelineModel:
    """Fit a single-pass ridge regression of ``label`` on the ``features`` from ``featurizer``."""
    regression = LinearRegression(solver="normal", regParam=RIDGE_PENALTY, **options)
    return Pipeline(stages=[featurizer, regression]).fit(df)


def with_prediction(pipeline: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the pipeline's ``prediction`` to ``df``, defaulting to zero if there is no pipeline."""
    if pipeline is None:
        return df.withColumn("prediction", lit(0.0))
    return pipeline.transform(df).select(*df.columns, "prediction")


@dataclass(frozen=True)
class GroupedRegression:
    """An MLlib pipeline shared by all groups, plus a table of per-group offsets.

    There are too many groups to encode as features, so ``offsets(<group>, offset)`` stays a
    distributed table and is joined in. ``pipeline`` is ``None`` if there was no training data.
    """

    pipeline: PipelineModel | None
    offsets: DataFrame

    def add_offsets(self, predictions: DataFrame, output_col: str) -> DataFrame:
        """Replace ``prediction`` with ``output_col``, adding the group's offset (zero for unseen groups)."""
        joined = skew_join(predictions, self.offsets, self.offsets.columns[0], "left")
        adjusted = col("prediction") + zeroifnull("offset")
        return joined.withColumn(output_col, adjusted).drop("prediction", "offset")

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        with JobPool(self.offsets.sparkSession) as pool:
            offsets_future = pool.submit(self.offsets.write.parquet, f"{path}/offsets")
            if self.pipeline:
                self.pipeline.save(f"{path}/pipeline")
            offsets_future.result()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        is_trained = HadoopFileSystem(spark, path).exists(f"{path}/pipeline")
        pipeline = PipelineModel.load(f"{path}/pipeline") if is_trained else None
        return cls(pipeline, spark.read.parquet(f"{path}/offsets"))
