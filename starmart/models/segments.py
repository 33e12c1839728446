"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import to_day
from starmart.functions.money import sum_or_zero
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop

RFM_COLUMNS = ("recency_days", "order_count", "total_spent")
MAX_ITERATIONS = 50

# K-means has converged once no centre moves by more than this many standard deviations.
CENTRE_TOLERANCE = 0.01


def compute_customer_rfm(orders: DataFrame) -> DataFrame:
    """Return each buyer's recency (relative to the latest order overall), order count and spend.

    The per-buyer aggregates are materialised because clustering reads them several times.
    """
    buyers = Scratch("buyers").write(
        orders.dropna(subset=["user_id", "created_at"])
        .groupBy("user_id")
        .agg(
            F.max(to_day("created_at")).alias("last_day"),
            F.count("*").alias("order_count"),
            sum_or_zero("price_usd").alias("total_spent"),
        )
        .sortWithinPartitions("user_id")
    )
    latest_day = F.lit(buyers.agg(F.max("last_day")).first()[0]).cast("date")
    rfm_df = buyers.withColumn("recency_days", F.datediff(latest_day, "last_day"))
    return rfm_df.select("user_id", *RFM_COLUMNS)


def segment_customers(orders: DataFrame, num_segments: int) -> DataFrame:
    """Return each buyer's RFM metrics and k-means ``segment``.

    Features are log-transformed and standardised so that no single feature or outlier, such as a
    reseller, dominates the distances. Segments are numbered by ascending centroid spend.
    """
    rfm_df = compute_customer_rfm(orders)
    log_features = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_COLUMNS
    ]
    stats = rfm_df.agg(
        *[F.array(F.avg(col), F.stddev_pop(col)) for col in log_features]
    ).first()
    if not any(stddev for _, stddev in stats):
        return rfm_df.withColumn("segment", F.lit(0))
    z_scores = [
        (col - mean) / (stddev or 1.0)
        for col, (mean, stddev) in zip(log_features, stats)
    ]
    features_df = rfm_df.withColumn("features", array_to_vector(F.array(*z_scores)))

    model = KMeans(
        k=num_segments, seed=0, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE
    ).fit(features_df)
    centre_spends = [
        centre[RFM_COLUMNS.index("total_spent")] for centre in model.clusterCenters()
    ]
    clusters_by_spend = sorted(range(len(centre_spends)), key=centre_spends.__getitem__)
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return model.transform(features_df).select(
        *rfm_df.columns, segment.cast("int").alias("segment")
    )


def run_segment_customers(
    spark: SparkSession, source_dir: str, *, segments: int = 5
) -> DataFrame:
    """Segment buyers by order recency, order frequency and total spend."""
    return segment_customers(Shop(spark, source_dir).orders, segments)
