"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.functions.arithmetic import exact_sum
from orderhouse.operators.joins import equi_join_condition
from orderhouse.storage.workspace import stage
from orderhouse.warehouse import Warehouse

# K-means has converged once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 0.01
MAX_ITERATIONS = 50


def compute_rfm_features(wh: Warehouse) -> DataFrame:
    """Compute `order_count`, `spend` and `idle_days` per customer.

    Only orders with a date and a positive price count. Customers without any are excluded.
    """
    totals = stage(
        wh.orders.filter("o_totalprice > 0 AND o_orderdate IS NOT NULL")
        .groupBy("o_custkey")
        .agg(
            F.count("*").alias("order_count"),
            exact_sum("o_totalprice", 2).alias("spend"),
            F.max("o_orderdate").alias("last_order"),
        )
        .join(
            wh.customer.select("c_custkey"), equi_join_condition(o_custkey="c_custkey")
        ),
        "habits",
    )
    idle_days = F.datediff(totals.agg(F.max("last_order")).scalar(), "last_order")
    return totals.select(
        "c_custkey", "order_count", "spend", idle_days.alias("idle_days")
    )


def cluster_customers(wh: Warehouse, num_clusters: int = 5, seed: int = 1) -> DataFrame:
    """Return RFM features with a `group_no` assigned by k-means on their standardised logs."""
    rfm = compute_rfm_features(wh)
    log_features = [F.log("order_count"), F.log("spend"), F.log1p("idle_days")]
    moments = rfm.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_features)
    ).first()
    if moments[0][0] is None:
        return rfm.withColumn("group_no", F.lit(0))
    z_scores = F.array(
        *(_z_score(col, *moment) for col, moment in zip(log_features, moments))
    )
    features = rfm.withColumn("features", array_to_vector(z_scores))
    kmeans = KMeans(
        k=num_clusters, seed=seed, tol=CONVERGENCE_TOLERANCE, maxIter=MAX_ITERATIONS
    )
    return (
        kmeans.setPredictionCol("group_no")
        .fit(features)
        .transform(features)
        .drop("features")
    )


def _z_score(value: Column, mean: float, stddev: float) -> Column:
    return (value - mean) / stddev if stddev > 0 else F.lit(0.0)
