"""Propensity models for session conversion and item refunds.

Both models train only on records created before a cutoff date and score records from that date on.
"""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.analytics.journeys import with_ordered_flag
from starmart.functions.calendar import before
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop

DEFAULT_CUTOFF = date(2024, 1, 1)
HASHED_FEATURES = 2**14
MAX_ITERATIONS = 25

# Ridge penalty strength relative to the summed loss. It shrinks categories with fewer than a
# few dozen rows towards the average and has little effect on frequent ones.
PRIOR_STRENGTH = 4.0


def with_probability(
    train_df: DataFrame,
    scoring_df: DataFrame,
    features: Mapping[str, Sequence[Column]],
    label_col: str,
) -> DataFrame:
    """Add ``probability`` to ``scoring_df`` using logistic regression on categorical features.

    Each feature is a cross of one or more columns, with null treated as a distinct value. Feature
    hashing keeps the model size fixed and handles unseen categories. Training rows are
    pre-aggregated into counts per combination, so the solver iterates over only those counts.
    """
    categories = {name: _hash_category(columns) for name, columns in features.items()}
    hasher = FeatureHasher(
        numFeatures=HASHED_FEATURES,
        inputCols=list(features),
        categoricalCols=list(features),
        outputCol="features",
    )
    with Scratch("training") as scratch:
        counts_df = scratch.write(
            train_df.withColumns(categories).groupBy(*features, label_col).count()
        )
        totals = counts_df.agg(
            F.sum("count"), F.sum(F.col("count") * F.col(label_col))
        ).first()
        num_rows, num_positives = (total or 0 for total in totals)
        if num_positives in (0, num_rows):
            return scoring_df.withColumn(
                "probability", F.lit((num_positives + 1) / (num_rows + 2))
            )
        model = LogisticRegression(
            labelCol=label_col,
            weightCol="count",
            regParam=PRIOR_STRENGTH / num_rows,
            standardization=False,
            maxIter=MAX_ITERATIONS,
        ).fit(hasher.transform(counts_df))
    predictions = model.transform(hasher.transform(scoring_df.withColumns(categories)))
    return predictions.select(
        *scoring_df.columns, vector_to_array("probability")[1].alias("probability")
    )


def _hash_category(columns: Sequence[Column]) -> Column:
    return F.xxhash64(
        *[expr for column in columns for expr in (column.isNull(), column)]
    )


def predict_session_conversion(
    sessions: DataFrame, orders: DataFrame, cutoff: date
) -> DataFrame:
    """Return the conversion label and probability for each session on or after ``cutoff``.

    Only features known at the start of a session are used.
    """
    features = {
        "f_campaign": [F.col("utm_campaign")],
        "f_device": [F.col("device_type")],
        "f_campaign_device": [F.col("utm_campaign"), F.col("device_type")],
        "f_origin": [F.col("utm_source"), F.col("http_referer")],
        "f_visitor": [F.col("is_repeat_session"), F.col("user_id").isNull()],
    }
    labelled = with_ordered_flag(sessions, orders).withColumn(
        "converted", F.col("ordered").cast("int")
    )
    scored = with_probability(
        labelled.where(before("created_at", cutoff)),
        labelled.where(F.col("created_at") >= cutoff),
        features,
        "converted",
    )
    return scored.select("website_session_id", "converted", "probability")


def predict_item_refund(
    items: DataFrame, refunds: DataFrame, cutoff: date
) -> DataFrame:
    """Return the refund label and probability for each item sold on or after ``cutoff``.

    Training labels include only refunds issued before the cutoff, to avoid data leakage.
    """
    price_band = F.floor(F.log2(F.greatest(F.col("price_usd"), F.lit(0)) + 1))
    features = {"f_product": [F.col("product_id")], "f_price": [price_band]}
    refund_labels = refunds.groupBy("order_item_id").agg(
        F.lit(1).alias("refunded"),
        F.max(before("created_at", cutoff).cast("int")).alias("known_refunded"),
    )
    labelled = items.join(refund_labels, "order_item_id", "left").fillna(
        0, refund_labels.columns[1:]
    )
    scored = with_probability(
        labelled.where(before("created_at", cutoff)),
        labelled.where(F.col("created_at") >= cutoff),
        features,
        "known_refunded",
    )
    return scored.select("order_item_id", "refunded", "probability")


def run_predict_session_conversion(
    spark: SparkSession, source_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on historical sessions and predict the conversion probability of new sessions."""
    shop = Shop(spark, source_dir)
    return predict_session_conversion(shop.sessions, shop.orders, cutoff)


def run_predict_item_refund(
    spark: SparkSession, source_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train on historical refunds and predict the refund probability of newly sold items."""
    shop = Shop(spark, source_dir)
    return predict_item_refund(shop.items, shop.refunds, cutoff)
