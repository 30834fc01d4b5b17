"""Tasks that die and are tried again, as they are when an executor is lost."""

from pyspark import TaskContext
from pyspark.sql import DataFrame


def fail_first_attempt(rows: DataFrame) -> DataFrame:
    """``rows``, but the first attempt of each task that computes them dies after its last row."""

    def flaky(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("This failure is made up for the test.")

    return rows.mapInArrow(flaky, rows.schema)
