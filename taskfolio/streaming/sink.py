"""An exactly-once sink that commits each micro-batch as one version of a table folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taskfolio.operators.frames import empty_frame
from taskfolio.sources.files import HadoopFileSystem
from taskfolio.sources.table_folder import PendingVersion, TableFolder


def publish_stream(
    name: str,
    stream: DataFrame,
    target: TableFolder,
    apply_batch: Callable[[DataFrame, PendingVersion], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start or resume ``stream``, passing each batch's new or updated rows to ``apply_batch``.

    Each version records its batch ID, which makes commits idempotent: a batch that Spark replays
    after stopping between the commit and its own checkpoint is not applied twice.
    For a stateful stream, ``apply_batch`` must write out the whole batch exactly once.
    """
    checkpoint = f"{target.path}/_checkpoints/{name}"
    if "batch_id" in target.notes and not HadoopFileSystem(
        target.spark, checkpoint
    ).exists(checkpoint):
        raise ValueError(
            f"{target.path} belongs to another stream, or has lost its checkpoint."
        )

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= target.notes.get("batch_id", -1):
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        # AQE is disabled in a stateful stream's session; the union rebinds to the caller's session.
        rows = empty_frame(target.spark, batch.schema).union(batch)
        with target.new_version(batch_id=batch_id) as version:
            apply_batch(rows, version)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(commit_batch)
        .outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .start()
    )
