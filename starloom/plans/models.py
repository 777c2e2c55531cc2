"""Risk scores learned from the order lines: late delivery and suspected fraud.

Both are logistic regressions over one-hot encoded order attributes, trained with Spark ML, whose
training passes are distributed aggregations. Lines are split into training and held-out sets by
a hash of the line id, so the split is repeatable and every line is scored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Share of lines, by hash of their id, kept out of training to measure the model.
HELD_OUT_PERCENT = 20

# Attributes known when an order is placed, used to predict late delivery.
LATE_RISK_CATEGORIES = ["shipping_mode", "market", "order_region", "category_name", "department_name", "order_month"]
LATE_RISK_NUMBERS = ["days_for_shipment_scheduled"]

# Order attributes used to score suspected fraud.
FRAUD_CATEGORIES = ["type", "market", "order_region", "customer_segment", "shipping_mode", "department_name"]
FRAUD_NUMBERS = ["order_item_quantity", "sales", "order_item_discount_rate", "order_item_product_price"]

# The staged columns that the two models read.
MODEL_COLUMNS = sorted(
    {"order_item_id", "order_date_dateorders", "late_delivery_risk", "order_status",
     *LATE_RISK_CATEGORIES, *LATE_RISK_NUMBERS, *FRAUD_CATEGORIES, *FRAUD_NUMBERS} - {"order_month"}
)


@dataclass
class ScoredLines:
    model: PipelineModel
    scores: DataFrame
    held_out_auc: float | None = None


def with_split(df: DataFrame, key: str = "order_item_id") -> DataFrame:
    bucket = F.pmod(F.xxhash64(key), F.lit(100))
    return df.withColumn("split", F.when(bucket < HELD_OUT_PERCENT, F.lit("held_out")).otherwise(F.lit("train")))


def _pipeline(categories: list[str], numbers: list[str], label: str) -> Pipeline:
    # One indexer for all columns counts their values in a single pass over the lines.
    indexer = StringIndexer(inputCols=categories, outputCols=[f"{c}__ix" for c in categories], handleInvalid="keep")
    encoder = OneHotEncoder(inputCols=[f"{c}__ix" for c in categories], outputCols=[f"{c}__oh" for c in categories],
                            handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}__oh" for c in categories] + numbers, outputCol="features",
                                handleInvalid="keep")
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[indexer, encoder, assembler, model])


def _train_and_score(lines: DataFrame, categories: list[str], numbers: list[str], label: str) -> ScoredLines:
    """Fit on the training split's lines that have a valid 0/1 label; score every line."""
    prepared = with_split(lines.fillna("(none)", subset=categories).fillna(0, subset=numbers))
    training = prepared.filter((F.col("split") == "train") & F.col(label).isin(0, 1))
    model = _pipeline(categories, numbers, label).fit(training)
    scored = model.transform(prepared)
    scores = scored.select(
        "order_item_id",
        "split",
        F.col(label).cast("int").alias("actual"),
        F.element_at(vector_to_array(F.col("probability")), 2).alias("risk"),
        F.col("prediction").cast("int").alias("predicted"),
    )
    return ScoredLines(model, scores)


def held_out_auc(scored: ScoredLines) -> float:
    """Area under the ROC curve on the held-out lines."""
    held = scored.scores.filter((F.col("split") == "held_out") & F.col("actual").isin(0, 1)).select(
        F.col("actual").cast("double").alias("label"), F.col("risk").alias("rawPrediction")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label").evaluate(held)


def late_delivery_risk_model(staged: DataFrame) -> ScoredLines:
    """Predict each line's late-delivery flag from what is known at order time, and score every line."""
    lines = staged.withColumn(
        "order_month", F.coalesce(F.month("order_date_dateorders").cast("string"), F.lit("(none)"))
    )
    return _train_and_score(lines, LATE_RISK_CATEGORIES, LATE_RISK_NUMBERS, "late_delivery_risk")


def suspected_fraud_scoring(staged: DataFrame) -> ScoredLines:
    """Learn which lines end as suspected fraud from order attributes and score every line by risk."""
    lines = staged.withColumn(
        "is_fraud", (F.coalesce(F.col("order_status"), F.lit("")) == "SUSPECTED_FRAUD").cast("int")
    )
    return _train_and_score(lines, FRAUD_CATEGORIES, FRAUD_NUMBERS, "is_fraud")
