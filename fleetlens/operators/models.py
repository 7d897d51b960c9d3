"""Predicting run failures from task attributes with Spark ML.

Runs resolve as completed, failed or exception; the label is ``failed``. The
features are the task's pool, kind, suite, platform and project, each one-hot
encoded (unseen or missing values get their own slot), and a logistic
regression is fitted with Spark ML's distributed optimiser. Training uses the
runs scheduled before a cut-off instant and scoring the runs from then on, so
the reported quality is on later, unseen runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.tasks import as_instant, distinct_runs, distinct_tasks

FEATURES = ("pool", "kind", "suite", "platform", "project")


def failure_examples(runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Resolved runs with their task attributes and a 0/1 ``label`` (state failed)."""
    t = distinct_tasks(tasks, 
        "task_id", F.col("task_queue_id").alias("pool"), F.col("tags.kind").alias("kind"),
        F.col("tags.test_suite").alias("suite"), F.col("tags.test_platform").alias("platform"),
        F.col("tags.project").alias("project"))
    r = distinct_runs(runs.where(F.col("state").isin("completed", "failed", "exception")))
    out = r.select("task_id", "run_id", "scheduled", "state").join(t, "task_id")
    return out.select("task_id", "run_id", "scheduled",
                      *[F.coalesce(F.col(c), F.lit("(none)")).alias(c) for c in FEATURES],
                      (F.col("state") == "failed").cast("double").alias("label"))


def failure_pipeline(reg_param: float = 0.01) -> Pipeline:
    idx = StringIndexer(inputCols=list(FEATURES), outputCols=[f"{c}_idx" for c in FEATURES], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in FEATURES], outputCols=[f"{c}_vec" for c in FEATURES],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_vec" for c in FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param, maxIter=50)
    return Pipeline(stages=[idx, enc, vec, lr])


def run_failure_model(runs: DataFrame, tasks: DataFrame, cutoff) -> DataFrame:
    """Fit on runs scheduled before ``cutoff``; score later runs.

    Returns ``task_id, run_id, failed, failure_probability, predicted_failure``. The
    examples are stored once, since fitting reads them many times.
    """
    examples = failure_examples(runs, tasks).checkpoint()
    at = F.lit(as_instant(cutoff))
    train = examples.where(F.col("scheduled") < at)
    test = examples.where(F.col("scheduled") >= at)
    model = failure_pipeline().fit(train)
    scored = model.transform(test)
    return scored.select("task_id", "run_id", F.col("label").cast("boolean").alias("failed"),
                         vector_to_array("probability")[1].alias("failure_probability"),
                         (F.col("prediction") == 1.0).alias("predicted_failure"))


def ranking_quality(scored: DataFrame) -> float:
    """Area under the ROC curve of runs scored by ``run_failure_model``."""
    rows = scored.select("failure_probability", F.col("failed").cast("double").alias("label"))
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="failure_probability").evaluate(rows)
