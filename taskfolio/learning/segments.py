"""Customer segmentation by demand and funding."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from taskfolio.functions.amounts import money_sum
from taskfolio.operators.parallel import run_concurrently
from taskfolio.plans.finance import requirement_funding
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize, materialize_measured


def segment_customers(
    portfolio: Portfolio, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return the totals and k-means ``segment`` of each customer with at least one requirement.

    Requirement count, project count and total fund are heavy-tailed, so they are log-transformed and
    scaled before clustering. Segments are numbered from 0 in ascending order of centroid fund.
    """
    totals = (
        requirement_funding(portfolio)
        .groupBy("customer_id")
        .agg(
            count("*").alias("requirement_count"),
            F.sum("project_count").alias("project_count"),
            money_sum(F.col("fund")).alias("total_fund"),
        )
        .join(portfolio.customers.select("customer_id"), "customer_id")
    )
    log_features = [log1p(greatest(name, lit(0))) for name in totals.columns[1:]]
    customer_features = materialize(totals.withColumn("point", array(log_features)))
    points, metrics = materialize_measured(
        customer_features.groupBy("point").count(), points=count("*")
    )
    if metrics["points"] < 2:
        return customer_features.select(*totals.columns, lit(0).alias("segment"))

    # Centering does not affect distances, so only scale the features to unit variance.
    feature_cols = [F.col("point")[i] for i in range(len(log_features))]
    stddevs = customer_features.agg(*[stddev_pop(col) for col in feature_cols]).first()
    scaled_cols = [col / (stddev or 1.0) for col, stddev in zip(feature_cols, stddevs)]
    features = array_to_vector(array(scaled_cols))
    model = _fit_best_kmeans(
        points.withColumn("features", features), num_segments, seed
    )

    centroid_funds = [centroid[-1] for centroid in model.clusterCenters()]
    clusters_by_fund = sorted(
        range(len(centroid_funds)), key=centroid_funds.__getitem__
    )
    segment = array_position(lit(clusters_by_fund), F.col("prediction")).cast("int") - 1
    clustered = model.transform(customer_features.withColumn("features", features))
    return clustered.select(*totals.columns, segment.alias("segment"))


def _fit_best_kmeans(points: DataFrame, num_segments: int, seed: int) -> KMeansModel:
    """Fit k-means with both initialization modes and return the model with the lower cost.

    k-means|| can place centroids on outliers, while random centroids can start too close together.
    """

    def fit(init_mode: str) -> KMeansModel:
        kmeans = KMeans(
            k=num_segments, initMode=init_mode, seed=seed, tol=0.01, weightCol="count"
        )
        return kmeans.fit(points)

    models = run_concurrently(points.sparkSession, fit, ("k-means||", "random"))
    return min(models, key=lambda model: model.summary.trainingCost)
