"""Learn a chat's advice topic from its transcript and predict it for every chat.

A distributed Spark ML pipeline: tokenise, drop stop words, hash term counts, weight by IDF, and fit
a multinomial logistic regression (a fixed number of distributed gradient passes over the chats).  Only the transcript is used as input; the visitor's own
pre-chat answer is the label.  Chats whose engagement id ends in '0' form the holdout.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, HashingTF, RegexTokenizer, StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import strip_space
from ..sources.tables import Tables
from .chat_export import latest_copy_rows

# The advice topics a visitor can choose before a chat, in a fixed label order.
TOPICS = ["Debt", "Benefits", "Housing", "Employment", "Consumer", "Family", "Immigration", "Other"]

log = logging.getLogger(__name__)


@dataclass
class TopicReport:
    train_rows: int
    holdout_rows: int
    holdout_accuracy: float
    holdout_majority_share: float


def labelled(chats: DataFrame) -> DataFrame:
    """Chats with a transcript, with ``label`` (index into TOPICS, null when unlabelled) and ``split``."""
    topic = strip_space("survey_advice_topic")
    label = F.array_position(F.array(*[F.lit(t) for t in TOPICS]), topic)
    eid = F.col("engagement_id")
    split = (F.when(label == 0, F.lit("unlabelled")).when(eid.isNull(), F.lit("unlabelled"))
             .when(eid.endswith("0"), F.lit("holdout")).otherwise(F.lit("train")))
    return (chats.where(F.col("transcript").isNotNull())
            .select("engagement_id", "transcript", (label - 1).cast("double").alias("label"), split.alias("split")))


def topic_pipeline() -> Pipeline:
    return Pipeline(stages=[
        RegexTokenizer(inputCol="transcript", outputCol="_tokens", pattern="[^\\p{L}]+", toLowercase=True),
        StopWordsRemover(inputCol="_tokens", outputCol="_words"),
        HashingTF(inputCol="_words", outputCol="_tf", numFeatures=1 << 16),
        IDF(inputCol="_tf", outputCol="features", minDocFreq=2),
        LogisticRegression(family="multinomial", maxIter=25, regParam=0.01),
    ])


def fit_topics(rows: DataFrame) -> PipelineModel:
    """Fit on the training split only."""
    return topic_pipeline().fit(rows.where(F.col("split") == "train"))


def evaluate(model: PipelineModel, rows: DataFrame) -> TopicReport:
    hold = model.transform(rows.where(F.col("split") == "holdout"))
    stats = hold.agg(F.count(F.lit(1)).alias("n"), F.sum((F.col("prediction") == F.col("label")).cast("int")).alias("ok")).first()
    top = (rows.where(F.col("split") == "holdout").groupBy("label").count().orderBy(F.col("count").desc()).first())
    n_train = rows.where(F.col("split") == "train").count()
    n = stats["n"] or 0
    return TopicReport(n_train, n, (stats["ok"] or 0) / n if n else float("nan"), (top["count"] / n) if n and top else float("nan"))


def predict_topics(model: PipelineModel, rows: DataFrame) -> DataFrame:
    names = F.array(*[F.lit(t) for t in TOPICS])
    return model.transform(rows).select(
        "engagement_id", F.element_at(names, F.col("prediction").cast("int") + 1).alias("predicted_topic"))


def classify_chat_topics(spark: SparkSession, tables: str) -> tuple[DataFrame, TopicReport]:
    """Train on the non-holdout labelled chats, report holdout accuracy, predict for every chat."""
    chats = latest_copy_rows(Tables(spark, tables), columns=("transcript", "survey_advice_topic"))
    rows = labelled(chats).checkpoint()
    model = fit_topics(rows)
    report = evaluate(model, rows)
    log.info("topic classifier: %s", report)
    return predict_topics(model, rows), report


def chat_topic_classifier(spark: SparkSession, tables: str) -> DataFrame:
    return classify_chat_topics(spark, tables)[0]
