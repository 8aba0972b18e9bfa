"""Customer segmentation based on the lifetime value mart."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("total_transactions", "total_inflow", "total_outflow")


def segment_customers_by_value(
    lifetime_value: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster customers with k-means, numbering the segments by ascending centroid inflow.

    The features span orders of magnitude, so they are log-transformed and standardized first.
    """
    customers = lifetime_value.select("customer_id", *FEATURE_COLUMNS).fillna(
        0, list(FEATURE_COLUMNS)
    )
    log_features = [F.log1p(feature) for feature in FEATURE_COLUMNS]
    feature_stats = customers.agg(
        *[F.struct(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if all(not stddev for _, stddev in feature_stats):
        return customers.withColumn("segment", F.lit(0))

    standardized = [
        (col - mean) / stddev if stddev else F.lit(0.0)
        for col, (mean, stddev) in zip(log_features, feature_stats, strict=True)
    ]
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*standardized))
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.005).fit(features_df)
    centroid_inflows = [
        centroid[FEATURE_COLUMNS.index("total_inflow")]
        for centroid in model.clusterCenters()
    ]
    sorted_cluster_ids = sorted(
        range(len(centroid_inflows)), key=centroid_inflows.__getitem__
    )
    segment = F.array_position(F.lit(sorted_cluster_ids), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *customers.columns, segment.cast("int").alias("segment")
    )
