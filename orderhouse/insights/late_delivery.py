"""Predict which line items will arrive after their commit date, using order-time features."""

from __future__ import annotations

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.dates import date_literal
from orderhouse.operators.joins import join_salted, join_summary, equi_join_condition
from orderhouse.plans.fulfilment import is_late
from orderhouse.schema import LINEITEM
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse

CATEGORICAL_FEATURES = ["l_shipmode", "o_orderpriority"]
FEATURE_COLUMNS = ["promised_days", *CATEGORICAL_FEATURES]
NUM_CATEGORY_BUCKETS = 2048
# Longer or negative lead times are data entry errors and would bias the fitted coefficient.
MAX_PROMISED_DAYS = 150
REG_PARAM = 0.003
# Prior standard deviation of a supplier's effect on the log odds. It shrinks suppliers with few
# line items toward the average.
SUPPLIER_EFFECT_STDDEV = 0.7


def build_delivery_examples(wh: Warehouse) -> DataFrame:
    """Return the features, supplier, order date and `is_late` label per fully dated line item."""
    promised_days = F.datediff("l_commitdate", "o_orderdate")
    clipped_days = F.least(
        F.greatest(promised_days, F.lit(0)), F.lit(MAX_PROMISED_DAYS)
    )
    return (
        wh.lineitem.withColumn("is_late", is_late())
        .filter("is_late IS NOT NULL")
        .select(*LINEITEM.key, "l_suppkey", "l_shipmode", "l_commitdate", "is_late")
        .distinct()
        .join(
            wh.orders.filter("o_orderdate IS NOT NULL"),
            equi_join_condition(l_orderkey="o_orderkey"),
        )
        .withColumn("promised_days", clipped_days)
        .select(*LINEITEM.key, *FEATURE_COLUMNS, "l_suppkey", "o_orderdate", "is_late")
    )


def score_late_delivery(
    wh: Warehouse, train_before: date = date(1997, 1, 1)
) -> DataFrame:
    """Train on line items ordered before `train_before` and predict `p_late` for the rest.

    A logistic regression covers promised days, ship mode and priority. Supplier cardinality is too
    high for a coefficient vector, so each supplier's effect is a shrinkage estimate computed from
    its residuals and applied through a join.
    """
    examples = stage(build_delivery_examples(wh), "deliveries")
    is_training = F.col("o_orderdate") < date_literal(train_before)
    train_df = examples.filter(is_training)
    scoring_df = examples.filter(~is_training)
    log_odds = _fit_feature_log_odds(examples, is_training)
    if log_odds is None:
        return scoring_df.select(*LINEITEM.key, "is_late", F.lit(0.5).alias("p_late"))

    p_baseline = _sigmoid(F.col("log_odds"))
    residual_sum = F.sum(F.col("is_late").cast("double") - p_baseline)
    fisher_information = F.sum(p_baseline * (1 - p_baseline))
    supplier_effects = (
        join_summary(
            train_df.filter("l_suppkey IS NOT NULL"), log_odds, FEATURE_COLUMNS
        )
        .groupBy(F.col("l_suppkey").alias("supplier"))
        .agg(
            (residual_sum / (fisher_information + SUPPLIER_EFFECT_STDDEV**-2)).alias(
                "correction"
            )
        )
    )
    p_late = _sigmoid(F.col("log_odds") + F.coalesce("correction", F.lit(0.0)))
    return (
        join_summary(scoring_df, log_odds, FEATURE_COLUMNS)
        .transform(
            join_salted,
            supplier_effects,
            "l_suppkey",
            "supplier",
            "left",
            wh.hot_keys(LINEITEM),
        )
        .select(*LINEITEM.key, "is_late", F.round(p_late, 6).alias("p_late"))
    )


def _fit_feature_log_odds(examples: DataFrame, is_training: Column) -> DataFrame | None:
    """Return `log_odds` for each observed feature combination, or None without training data.

    Fitting and scoring use pre-aggregated counts of identical examples, so the input is read once.
    """
    label = F.when(is_training, F.col("is_late").cast("double")).alias("label")
    counts = stage(examples.groupBy(*FEATURE_COLUMNS, label).count(), "delivery_counts")
    labelled = counts.filter("label IS NOT NULL")
    if labelled.isEmpty():
        return None
    stages = [
        FeatureHasher(
            inputCols=CATEGORICAL_FEATURES,
            outputCol="categories",
            numFeatures=NUM_CATEGORY_BUCKETS,
        ),
        VectorAssembler(
            inputCols=["promised_days", "categories"], outputCol="features"
        ),
        LogisticRegression(
            weightCol="count", regParam=REG_PARAM, family="binomial", tol=1e-4
        ),
    ]
    predictions = (
        Pipeline(stages=stages)
        .fit(labelled)
        .transform(counts.select(*FEATURE_COLUMNS).distinct())
    )
    log_odds = vector_to_array(F.col("rawPrediction"))[1]
    return stage(
        predictions.select(*FEATURE_COLUMNS, log_odds.alias("log_odds")),
        "delivery_odds",
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
