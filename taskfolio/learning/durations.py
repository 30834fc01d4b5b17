"""Models for task duration and the probability of missing the project deadline."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    expm1,
    expr,
    greatest,
    lit,
    log1p,
    size,
    split,
    sqrt,
    when,
)

from taskfolio.functions.dates import SECONDS_PER_DAY, days_between
from taskfolio.functions.tasks import duration_seconds, has_duration, is_late
from taskfolio.functions.text import extract_distinct_words
from taskfolio.learning.regression import GroupedRegression, fit_linear, with_prediction
from taskfolio.operators.frames import empty_frame
from taskfolio.operators.joins import skew_join
from taskfolio.sources.files import HadoopFileSystem
from taskfolio.sources.scratch import materialize, materialize_measured

MAX_JOINT_FIT_WORDS = 1_000
"""Number of most frequent words to fit jointly. The rest are fitted iteratively in a DataFrame."""

MAX_BROADCAST_NAMES = 500_000
"""Maximum number of distinct task names to broadcast, which avoids shuffling the tasks by name."""

PRIOR_TASKS = 6
PRIOR_WORD_USES = 0.25
CONVERGENCE_TOLERANCE = 0.01
MARGIN_STEP = 0.1


@dataclass(frozen=True)
class DurationModel(GroupedRegression):
    """Predicts ``log_days``, ln(1 + days), from the words in a task's name and an employee offset.

    Every word has an effect. The most frequent words co-occur too often to be fitted independently,
    so the pipeline fits them jointly. All remaining words are stored in ``word_effects(word,
    effect)``, which is ``None`` if there are none. Task names are highly repetitive, so both
    training and scoring process each distinct name once.
    """

    word_effects: DataFrame | None = None

    @classmethod
    def fit(cls, tasks: DataFrame, employees: DataFrame) -> DurationModel:
        """Fit on the ``tasks`` that have a duration."""
        label = log1p(duration_seconds() / SECONDS_PER_DAY).alias("label")
        labeled = tasks.where(has_duration()).select("task_name", "employee_id", label)
        names, metrics = materialize_measured(
            _aggregate_by_task_name(labeled, col("label")), names=count("*")
        )
        vectorizer = CountVectorizer(
            inputCol="words", outputCol="features", vocabSize=MAX_JOINT_FIT_WORDS
        )
        pipeline = (
            fit_linear(names, vectorizer, weightCol="n") if metrics["names"] else None
        )

        name_predictions = with_prediction(
            pipeline, names.select("task_name", "words")
        ).drop("words")
        predictions = _join_names(labeled, name_predictions, "inner")
        model = cls(
            pipeline, materialize(_fit_employee_effects(predictions, employees))
        )
        vocabulary = pipeline.stages[0].vocabulary if pipeline else []
        if len(vocabulary) < MAX_JOINT_FIT_WORDS:
            return model
        residuals = _aggregate_by_task_name(
            model.add_offsets(predictions, "known"), expr("label - known")
        )
        out_of_vocab_words = array_except(
            "words", split(lit(" ".join(vocabulary)), " ")
        )
        residuals = materialize(residuals.withColumn("words", out_of_vocab_words))
        return replace(model, word_effects=_fit_word_effects(residuals))

    def with_log_days(self, tasks: DataFrame) -> DataFrame:
        """Add the predicted ``log_days`` to ``tasks``, using only the task name and employee."""
        name_predictions = with_prediction(
            self.pipeline, _with_words(tasks.select("task_name").distinct())
        )
        if self.word_effects is not None:
            name_predictions = _with_total_word_effect(
                name_predictions, self.word_effects
            ).selectExpr("task_name", "prediction + effect AS prediction")
        predictions = _join_names(tasks, name_predictions.drop("words"), "left")
        intercept = self.pipeline.stages[-1].intercept if self.pipeline else 0.0
        return self.add_offsets(predictions.fillna(intercept, "prediction"), "log_days")

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` to ``tasks``; predict zero if there was no training data."""
        seconds = greatest(expm1("log_days"), lit(0.0)) * SECONDS_PER_DAY
        return (
            self.with_log_days(tasks)
            .withColumn("predicted_seconds", seconds)
            .drop("log_days")
        )

    def save(self, path: str) -> None:
        super().save(path)
        if self.word_effects is not None:
            self.word_effects.write.parquet(f"{path}/word_effects")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> DurationModel:
        model = super().load(spark, path)
        if not HadoopFileSystem(spark, path).exists(f"{path}/word_effects"):
            return model
        return replace(model, word_effects=spark.read.parquet(f"{path}/word_effects"))


def _aggregate_by_task_name(tasks: DataFrame, label: Column) -> DataFrame:
    """Return one row per ``task_name`` with its ``words``, mean ``label`` and task count ``n``."""
    names = tasks.groupBy("task_name").agg(
        avg(label).alias("label"), count("*").alias("n")
    )
    return _with_words(names)


def _join_names(tasks: DataFrame, name_predictions: DataFrame, how: str) -> DataFrame:
    """Join per-name predictions to ``tasks``, broadcasting them if they are small enough.

    The names are counted up front because Spark would only know their size after shuffling the tasks.
    """
    name_predictions, metrics = materialize_measured(name_predictions, names=count("*"))
    can_broadcast = metrics["names"] <= MAX_BROADCAST_NAMES
    return skew_join(
        tasks,
        broadcast(name_predictions) if can_broadcast else name_predictions,
        "task_name",
        how,
    )


def _with_total_word_effect(names: DataFrame, effects: DataFrame) -> DataFrame:
    """Add the summed ``effect`` of each name's ``words``. ``names`` must have one row per name."""
    name_words = names.select("task_name", explode("words").alias("word"))
    by_name = skew_join(name_words, effects, "word").groupBy("task_name")
    total_effects = by_name.agg(F.sum("effect").alias("effect"))
    return names.join(total_effects, "task_name", "left").fillna(0, "effect")


def _fit_word_effects(names: DataFrame) -> DataFrame:
    """Fit a ridge regression of ``label`` on ``words``, with no limit on vocabulary size.

    All words are updated simultaneously, each by only its share of its names' residuals, so the loss
    decreases on every iteration. Stops when the RMS step is below ``CONVERGENCE_TOLERANCE``.
    """
    effects = empty_frame(names.sparkSession, "word string, effect double")
    while True:
        name_words = _with_total_word_effect(names, effects).withColumn(
            "word", explode("words")
        )
        word_stats = name_words.groupBy("word").agg(
            expr("sum(n * (label - effect)) AS pull"),
            expr("sum(n * size(words)) AS weight"),
        )
        negative_gradient = col("pull") - PRIOR_WORD_USES * col("effect")
        updates = word_stats.join(effects, "word", "left").fillna(0, "effect")
        updates, metrics = materialize_measured(
            updates.withColumn(
                "step", negative_gradient / (col("weight") + PRIOR_WORD_USES)
            ),
            step=sqrt(avg(col("step") ** 2)),
        )
        effects = updates.selectExpr("word", "effect + step AS effect")
        if (metrics["step"] or 0) < CONVERGENCE_TOLERANCE:
            return effects


def _with_words(names: DataFrame) -> DataFrame:
    """Tokenize ``task_name`` into ``words``. Names with no words get an empty token so they can be fitted."""
    words = extract_distinct_words(col("task_name"))
    return names.withColumn("words", when(size(words) > 0, words).otherwise(lit([""])))


def _fit_employee_effects(predictions: DataFrame, employees: DataFrame) -> DataFrame:
    """Estimate each employee's offset from the residuals of the name-based predictions.

    Offsets of employees with few or no tasks are shrunk toward the offset for their job.
    """
    residuals = predictions.groupBy("employee_id").agg(
        F.sum(col("label") - col("prediction")).alias("excess"),
        count("*").alias("tasks"),
    )
    employee_stats = (
        employees.select("employee_id", "job")
        .join(residuals, "employee_id", "left")
        .fillna(0)
    )
    job_offset = F.sum("excess") / (F.sum("tasks") + PRIOR_TASKS)
    job_offsets = employee_stats.groupBy("job").agg(job_offset.alias("job_pace"))
    offset = (col("excess") + PRIOR_TASKS * col("job_pace")) / (
        col("tasks") + PRIOR_TASKS
    )
    return skew_join(employee_stats, job_offsets, "job").select(
        "employee_id", offset.alias("offset")
    )


@dataclass(frozen=True)
class LatenessModel:
    """Predicts, when a task is accepted, the probability that it misses its project's deadline.

    A task's *margin* is the log ratio of the time left until the deadline to its predicted duration.
    An isotonic regression maps the margin to the observed late rate, which includes tasks that never
    finish regardless of margin. Input tasks must include their project's ``end_date``.
    """

    durations: DurationModel
    calibration: IsotonicRegressionModel | None

    @classmethod
    def fit(cls, tasks: DataFrame, employees: DataFrame) -> LatenessModel:
        """Fit on ``tasks``, whose deadlines must have passed so that their outcome is known."""
        duration_model = DurationModel.fit(tasks, employees)
        margin_bin = (F.round(col("margin") / MARGIN_STEP) * MARGIN_STEP).alias(
            "margin"
        )
        # Additive smoothing (0.5 per class) keeps the late rate strictly between 0 and 1.
        late_rate = (count_if(is_late()) + 0.5) / (count("*") + 1)
        bins = _with_margin(duration_model, tasks).groupBy(margin_bin)
        bins, metrics = materialize_measured(
            bins.agg(late_rate.alias("label"), count("*").alias("tasks")),
            steps=count("*"),
        )
        calibrator = IsotonicRegression(
            featuresCol="margin",
            weightCol="tasks",
            predictionCol="late_probability",
            isotonic=False,
        )
        return cls(duration_model, calibrator.fit(bins) if metrics["steps"] else None)

    def predict(self, tasks: DataFrame) -> DataFrame:
        """Add ``late_probability`` to ``tasks``; predict 0.5 if there was no training data."""
        if self.calibration is None:
            return tasks.withColumn("late_probability", lit(0.5))
        margins = _with_margin(self.durations, tasks)
        return self.calibration.transform(margins).drop("margin")

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        self.durations.save(f"{path}/durations")
        if self.calibration:
            self.calibration.save(f"{path}/calibration")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LatenessModel:
        """Load a model written by ``save``."""
        is_trained = HadoopFileSystem(spark, path).exists(f"{path}/calibration")
        calibration = (
            IsotonicRegressionModel.load(f"{path}/calibration") if is_trained else None
        )
        return cls(DurationModel.load(spark, f"{path}/durations"), calibration)


def _with_margin(duration_model: DurationModel, tasks: DataFrame) -> DataFrame:
    days_left = greatest(days_between(col("accept_time"), col("end_date")), lit(0))
    margin = log1p(days_left) - col("log_days")
    return duration_model.with_log_days(tasks).select(
        *tasks.columns, margin.alias("margin")
    )
