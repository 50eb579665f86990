"""Sender segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    count,
    datediff,
    expm1,
    lit,
    log1p,
    stddev_pop,
)

from waybill.functions.periods import timestamp_literal
from waybill.sources.scratch import materialize

RFM_COLUMNS = ("recency_days", "orders_count", "revenue")

# K-means converges once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def sender_profiles(parcels: DataFrame, as_of: date) -> DataFrame:
    """Compute each sender's RFM metrics from the parcels created before ``as_of``."""
    return (
        parcels.filter(F.col("created_at") < timestamp_literal(as_of))
        .groupBy(F.col("sender_client_id").alias("client_id"))
        .agg(
            datediff(lit(as_of), F.max("created_at").cast("date")).alias(
                "recency_days"
            ),
            count("*").alias("orders_count"),
            F.sum("declared_value").alias("revenue"),
        )
    )


def learn_sender_groups(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Add ``group_no`` by running k-means on the log-transformed, standardised RFM features."""
    profiles = materialize(profiles)
    if profiles.isEmpty():
        return profiles.withColumn("group_no", lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(_standardised_features(profiles))
    )
    # Unlike the block solver, the row solver handles having fewer distinct points than clusters.
    kmeans = KMeans(
        k=num_clusters,
        seed=seed,
        tol=_TOLERANCE,
        solver="row",
        predictionCol="group_no",
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")


def _standardised_features(profiles: DataFrame) -> Column:
    log_features = [log1p(name) for name in RFM_COLUMNS]
    stats = profiles.agg(
        *(array(avg(col), stddev_pop(col)) for col in log_features)
    ).first()
    z_scores = [
        (col - mean) / stddev if stddev else lit(0.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    return array(*z_scores)


def describe_groups(clustered_profiles: DataFrame) -> DataFrame:
    """Return each cluster's size and its centroid in the original units (days, orders, revenue)."""
    centroid_cols = [
        expm1(avg(log1p(name))).alias(f"centre_{name}") for name in RFM_COLUMNS
    ]
    return clustered_profiles.groupBy("group_no").agg(
        count("*").alias("senders"), *centroid_cols
    )
