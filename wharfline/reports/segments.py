"""Customer segmentation using k-means on recency, frequency and monetary (RFM) features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from wharfline.reports.orders import filter_dated_purchases
from wharfline.scratch import checkpoint

_FEATURES = ("recency_days", "orders", "spend")
_MAX_FIT_ATTEMPTS = 5


def rfm_features(orders: DataFrame) -> DataFrame:
    """Compute recency, order count and spend for each paying customer.

    Recency is the number of days from the customer's latest purchase to the latest one overall.
    """
    customer_totals = checkpoint(
        filter_dated_purchases(orders.filter("amount > 0"))
        .groupBy("customer_id")
        .agg(
            F.max("order_day").alias("last_day"),
            count("*").alias("orders"),
            F.sum("amount").alias("spend"),
        )
    )
    reference_date = customer_totals.agg(F.max("last_day")).first()[0]
    recency = datediff(lit(reference_date), "last_day").alias("recency_days")
    return customer_totals.select("customer_id", recency, "orders", "spend")


def customer_segments(
    orders: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return ``rfm_features`` with a zero-based ``segment`` label, fitted on all customers.

    Features are log-transformed and standardized so that an outlier, such as a reseller, does not
    dominate the scale.
    """
    rfm = rfm_features(orders)
    if rfm.isEmpty():
        return rfm.withColumn("segment", lit(0))
    features_df = rfm.withColumn("features", _standardize_log_features(rfm))
    return (
        _fit_kmeans(features_df, num_segments, seed)
        .transform(features_df)
        .drop("features")
    )


def _standardize_log_features(rfm: DataFrame) -> Column:
    log_features = [log1p(name) for name in _FEATURES]
    stats = rfm.agg(*(struct(avg(x), stddev_pop(x)) for x in log_features)).first()
    scaled = [
        (x - mean) / stddev if stddev else lit(0.0)
        for x, (mean, stddev) in zip(log_features, stats)
    ]
    return array_to_vector(array(*scaled))


def _fit_kmeans(features_df: DataFrame, k: int, seed: int) -> KMeansModel:
    """Fit k-means, retrying with a new seed in the rare case that a cluster is empty."""
    kmeans = KMeans(k=k, predictionCol="segment", initSteps=k, maxIter=100, tol=0.01)
    for attempt in range(_MAX_FIT_ATTEMPTS):
        model = kmeans.setSeed(seed + attempt).fit(features_df)
        if all(model.summary.clusterSizes[: len(model.clusterCenters())]):
            break
    return model
