"""Project cost estimation from features available before work starts."""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, greatest, lit, log, percentile_approx

from taskfolio.functions.dates import days_between
from taskfolio.learning.regression import GroupedRegression, fit_linear, with_prediction
from taskfolio.operators.joins import skew_join
from taskfolio.sources.portfolio import Portfolio
from taskfolio.sources.scratch import materialize

PRIOR_PROJECTS = 10
_FEATURES = ["log_fund", "log_siblings", "log_days", "log_time_share"]


def get_funded_projects(portfolio: Portfolio) -> DataFrame:
    """Return the projects whose requirement has a positive fund, with the ``CostModel`` features.

    The features are the fund, the number of projects sharing it, the project's planned duration,
    and its share of those projects' total planned duration. None is derived from cost.
    """
    planned_days = (
        greatest(days_between(col("start_date"), col("end_date")), lit(0)) + 1
    )
    projects = portfolio.projects.withColumn("days", planned_days)
    requirement_totals = projects.groupBy("requirement_id").agg(
        count("*").alias("siblings"), F.sum("days").alias("all_days")
    )
    funded_requirements = portfolio.requirements.where("fund > 0").join(
        requirement_totals, "requirement_id"
    )
    return skew_join(projects, funded_requirements, "requirement_id").selectExpr(
        *portfolio.projects.columns,
        "fund",
        "ln(fund) AS log_fund",
        "ln(siblings) AS log_siblings",
        "ln(days) AS log_days",
        "ln(days / all_days) AS log_time_share",
    )


class CostModel(GroupedRegression):
    """Predicts the log ratio of a project's cost to its requirement's fund."""

    @classmethod
    def fit(cls, projects: DataFrame) -> CostModel:
        """Fit on the rows from ``get_funded_projects`` that have a positive cost.

        A single placeholder amount would distort a least-squares fit, so outliers more than 3 IQRs
        outside the quartiles are excluded from the regression, and each requirement's offset is
        based on its median residual.
        """
        labeled = projects.where("cost > 0").withColumn(
            "label", log("cost") - col("log_fund")
        )
        log_ratio_to_even_split = col("label") + col("log_siblings")
        pipeline = None
        if quartiles := labeled.agg(
            percentile_approx(log_ratio_to_even_split, [0.25, 0.75])
        ).first()[0]:
            q1, q3 = quartiles
            is_inlier = log_ratio_to_even_split.between(
                q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1)
            )
            assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
            pipeline = fit_linear(labeled.where(is_inlier), assembler)

        median_residual = percentile_approx(col("label") - col("prediction"), 0.5)
        offset = median_residual * count("*") / (count("*") + PRIOR_PROJECTS)
        by_requirement = with_prediction(pipeline, labeled).groupBy("requirement_id")
        return cls(pipeline, materialize(by_requirement.agg(offset.alias("offset"))))

    def predict(self, projects: DataFrame) -> DataFrame:
        """Add ``predicted_cost`` to rows from ``get_funded_projects``; predict the fund if untrained."""
        scored = self.add_offsets(with_prediction(self.pipeline, projects), "log_part")
        cost = col("fund") * exp("log_part")
        return scored.withColumn("predicted_cost", cost).drop("log_part")
