"""Business event group of a ticket, learned from its title.

A multinomial logistic regression over hashed title words (Spark ML). Each L-BFGS
iteration sums gradients across the cluster with a tree aggregation, so only a
group-by-feature coefficient table lives on the driver; prediction is a per-row
transform. Labelled tickets whose id is divisible by 5 are held out of training and
used to report accuracy.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, RegexTokenizer, StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablework.plans.tickets import current_tickets
from tablework.session import new_scratch_dir, read_table

log = logging.getLogger(__name__)

HOLDOUT_MODULUS = 5
HASHED_FEATURES = 1 << 12
GROUP_PREFIX_LEN = 38


def group_label(event_group: str = "event_group"):
    """Group name inside the printed group object; NULL when missing or ``None``."""
    col = F.col(event_group)
    inner = F.substring(col, F.lit(GROUP_PREFIX_LEN + 1),
                        F.greatest(F.length(col) - F.lit(GROUP_PREFIX_LEN + 1), F.lit(0)))
    return F.when(col.isNull() | (col == "None") | (inner == ""), F.lit(None).cast("string")).otherwise(inner)


@dataclass
class GroupModel:
    model: PipelineModel
    labels: list[str]
    holdout_accuracy: float | None
    holdout_size: int


def is_holdout(ticket_id: str = "ticket_id"):
    """True for tickets kept out of training to measure accuracy."""
    return (F.col(ticket_id) % HOLDOUT_MODULUS) == 0


def fit_group_model(labelled: DataFrame) -> tuple[PipelineModel, list[str]]:
    """Fit title -> group on labelled rows ``(title, label)``; returns the model and the
    group names in index order."""
    indexer = StringIndexer(inputCol="label", outputCol="label_idx").fit(labelled)
    tokens = RegexTokenizer(inputCol="title", outputCol="words", pattern=r"\W+", toLowercase=True)
    tf = HashingTF(inputCol="words", outputCol="features", numFeatures=HASHED_FEATURES)
    lr = LogisticRegression(featuresCol="features", labelCol="label_idx", predictionCol="prediction",
                            family="multinomial", regParam=0.01, maxIter=15)
    model = Pipeline(stages=[tokens, tf, lr]).fit(indexer.transform(labelled))
    return model, list(indexer.labels)


def predict_groups(model: PipelineModel, labels: list[str], rows: DataFrame) -> DataFrame:
    """Add ``predicted_group``, always one of the labels seen in training."""
    back = IndexToString(inputCol="prediction", outputCol="predicted_group", labels=labels)
    scored = model.transform(rows.withColumn("title", F.coalesce("title", F.lit(""))))
    return back.transform(scored)


def train_and_evaluate(current: DataFrame) -> GroupModel:
    """Train on labelled tickets outside the holdout; measure accuracy on the holdout."""
    # The labelled rows are small (one per ticket, three columns) and read by every
    # optimizer iteration, so they are cached for the fit.
    labelled = current.select("ticket_id", "title", group_label().alias("label")).where(
        F.col("label").isNotNull()).persist()
    train = labelled.where(~is_holdout())
    holdout = labelled.where(is_holdout())
    model, labels = fit_group_model(train)
    scored = predict_groups(model, labels, holdout)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.sum((F.col("predicted_group") == F.col("label")).cast("int")).alias("hit")).first()
    n = int(row["n"] or 0)
    acc = (row["hit"] / n) if n else None
    labelled.unpersist()
    log.info("ticket group model: holdout accuracy %s over %d tickets", acc, n)
    return GroupModel(model, labels, acc, n)


def ticket_group_classifier(spark: SparkSession, tables_dir: str,
                            metrics_path: str | None = None) -> DataFrame:
    """Predicted business event group for every current ticket; the holdout accuracy is
    logged and written as a one-row metrics table."""
    current = current_tickets(read_table(spark, tables_dir, "tickets")).select(
        "ticket_id", "title", "event_group")
    # Written once and read back, so training, evaluation and prediction do not each
    # recompute the current versions.
    current_path = new_scratch_dir(spark, "current_ticket_titles")
    current.write.parquet(current_path)
    current = spark.read.parquet(current_path)
    fitted = train_and_evaluate(current)
    metrics_path = metrics_path or new_scratch_dir(spark, "ticket_group_metrics")
    spark.createDataFrame([(fitted.holdout_accuracy, fitted.holdout_size)],
                          "holdout_accuracy double, holdout_tickets long").write.parquet(metrics_path)
    predicted = predict_groups(fitted.model, fitted.labels, current.select("ticket_id", "title"))
    return predicted.select("ticket_id", "predicted_group")
