"""Apply a log of partial updates to customers and employees.

An update sets a birthday, a job, both or neither. Setting a birthday, even to the same value,
recomputes the age as of the update date. Nothing else changes a stored age.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, max_by, struct, when

from taskfolio.model import Table
from taskfolio.plans.derived import age_on

PERSON_KEY = ["table_name", "person_id"]


def get_latest_updates(
    changes: DataFrame, applied: DataFrame | None = None
) -> DataFrame:
    """Return one row per updated person, with the latest ``new_birthday`` and ``new_job``.

    ``birthday_seq``, ``age_date`` and ``job_seq`` track the changes that last set each value. Pass
    these columns from earlier results as ``applied`` to keep only values from newer changes.
    """
    birthday_seq = when(isnotnull("birthday"), col("seq"))
    job_seq = when(isnotnull("job"), col("seq"))
    latest = changes.groupBy(PERSON_KEY).agg(
        max_by("birthday", birthday_seq).alias("new_birthday"),
        max_by("job", job_seq).alias("new_job"),
        F.max(birthday_seq).alias("birthday_seq"),
        max_by("changed_at", birthday_seq).cast("date").alias("age_date"),
        F.max(job_seq).alias("job_seq"),
    )
    if applied is not None:
        previous_state = applied.select(*PERSON_KEY, struct("*").alias("old"))
        latest = latest.join(previous_state, PERSON_KEY, "left").selectExpr(
            *PERSON_KEY,
            "if(birthday_seq <= old.birthday_seq, NULL, new_birthday) AS new_birthday",
            "if(job_seq <= old.job_seq, NULL, new_job) AS new_job",
            "greatest(birthday_seq, old.birthday_seq) AS birthday_seq",
            "nvl(if(birthday_seq <= old.birthday_seq, NULL, age_date), old.age_date) AS age_date",
            "greatest(job_seq, old.job_seq) AS job_seq",
        )
    return latest.dropna(how="all", subset=["new_birthday", "new_job"])


def apply_person_updates(
    people: DataFrame, table: Table, updates: DataFrame
) -> DataFrame:
    """Apply the ``get_latest_updates`` results for ``table`` and return only the updated rows.

    ``people`` must have an ``age`` column.
    """
    table_updates = updates.where(col("table_name") == table.name).withColumnRenamed(
        "person_id", table.key
    )
    values = {name: coalesce(f"new_{name}", name) for name in ("birthday", "job")}
    updated = people.join(table_updates, table.key).withColumns(values)
    age = when(isnotnull("new_birthday"), age_on(col("age_date"))).otherwise(col("age"))
    return updated.withColumn("age", age).select(people.columns)
