"""Column expressions for task completion, timeliness and duration."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, when

from taskfolio.functions.amounts import percentage
from taskfolio.functions.dates import whole_seconds
from taskfolio.model import PERCENT

# The only status that counts towards progress, followed by the timeliness labels used in reports.
COMPLETE = "Complete"
IN_TIME = "In Time"
OVER_TIME = "Over Time"
OVERTIME = "Overtime"


def is_complete(status_col: str = "status") -> Column:
    """Check whether the status is exactly ``Complete``. False for other spellings and null."""
    return col(status_col).eqNullSafe(COMPLETE)


def is_late() -> Column:
    """Check whether a task missed its project's ``end_date``. Unfinished tasks count as late."""
    return coalesce(col("finish_time") > col("end_date"), lit(True))


def timeliness_label(late_label: str = OVER_TIME) -> Column:
    """Map ``is_late`` to the label shown in reports."""
    return when(is_late(), late_label).otherwise(IN_TIME)


def has_duration() -> Column:
    """Check whether a task finished at or after its ``accept_time``."""
    return col("finish_time") >= col("accept_time")


def duration_seconds() -> Column:
    """Return the whole seconds from a task's ``accept_time`` to its ``finish_time``."""
    return whole_seconds(col("accept_time"), col("finish_time"))


def progress_percentage(
    complete_col: str = "complete_count", total_col: str = "task_count"
) -> Column:
    """Return the percentage of completed tasks, or 0.00 if there are no tasks."""
    return coalesce(percentage(col(complete_col), col(total_col)), lit(0).cast(PERCENT))


def is_delete() -> Column:
    """Check whether a change record is a delete. All other operations are full-row upserts."""
    return col("op") == "delete"
