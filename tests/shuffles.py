"""Helpers for counting the rows a query shuffles."""

from pyspark.sql import DataFrame

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total shuffle records written by its exchanges."""
    df.collect()
    return _sum_shuffle_records_written(df._jdf.queryExecution().executedPlan())


def _sum_shuffle_records_written(node) -> int:
    if node.nodeName() == "AdaptiveSparkPlan":
        return _sum_shuffle_records_written(node.executedPlan())
    if node.nodeName().endswith("QueryStage"):
        return _sum_shuffle_records_written(node.plan())
    metric = node.metrics().get("shuffleRecordsWritten")
    children = node.children()
    child_total = sum(
        _sum_shuffle_records_written(children.apply(i)) for i in range(children.size())
    )
    return child_total + (metric.get().value() if metric.isDefined() else 0)
