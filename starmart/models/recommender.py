"""Product recommendations based on the purchases of similar buyers.

A buyer's signature is the least popular product they bought, which is the strongest signal of
their preferences. Two products co-occur whenever one is a buyer's signature and that buyer also
bought the other. This is linear in the number of purchases, whereas comparing all pairs of buyers,
or all pairs of products in each purchase history, would be quadratic.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.functions.calendar import before
from starmart.operators.joins import skew_join
from starmart.operators.sizes import limit_task_size
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import build_order_lines

CANDIDATES_PER_TASK = 500_000


def get_purchases_before(
    items: DataFrame, orders: DataFrame, products: DataFrame, cutoff: date
) -> DataFrame:
    """Return distinct (user, product) pairs ordered before ``cutoff``, for known products only."""
    prior_orders = orders.where(
        before("created_at", cutoff) & F.col("user_id").isNotNull()
    )
    valid_items = skew_join(
        items, products.select("product_id").distinct(), "product_id", "left_semi"
    )
    return (
        build_order_lines(valid_items, prior_orders, keys_like=items)
        .select("user_id", "product_id")
        .distinct()
    )


def recommend_products(purchases: DataFrame, count: int) -> DataFrame:
    """Return each buyer's top ``count`` products among those that only other buyers purchased.

    Products are ranked by co-occurrence with the buyer's signature, then by popularity.
    The intermediate ``product`` column holds the popularity rank, so larger values are rarer.
    """
    scratch = Scratch("recommender")
    purchases = scratch.write(purchases)
    product_ranks = scratch.write(_rank_by_popularity(purchases))
    owned_products = skew_join(purchases, product_ranks, "product_id").select(
        "user_id", "product"
    )
    buyer_aggs = (
        F.max("product").alias("signature"),
        F.count("*").alias("owned_count"),
    )
    buyers = scratch.write(owned_products.groupBy("user_id").agg(*buyer_aggs))
    purchases_with_signature = skew_join(
        owned_products, buyers, "user_id", keys_like=purchases
    )
    related_products = scratch.write(_find_related_products(purchases_with_signature))

    ranking_window = Window.partitionBy("user_id").orderBy(
        F.desc("strength"), "product"
    )
    # Union owned products into the candidates with a null strength, so a single shuffle by user
    # can merge both candidate lists, exclude owned products and rank the rest.
    top_candidates = (
        _generate_candidates(buyers, related_products, count)
        .unionByName(owned_products, allowMissingColumns=True)
        .repartition(_get_ranking_task_count(purchases, buyers, count), "user_id")
        .groupBy("user_id", "product")
        .agg(
            F.max("strength").alias("strength"),
            F.bool_or(F.isnull("strength")).alias("is_owned"),
        )
        .where("not is_owned")
        .withColumn("position", F.row_number().over(ranking_window))
        .where(F.col("position") <= count)
    )
    recommendations = skew_join(
        top_candidates, product_ranks, "product", keys_like=owned_products
    )
    return recommendations.select("user_id", "position", "product_id")


def _get_ranking_task_count(purchases: DataFrame, buyers: DataFrame, count: int) -> int:
    """Return a task count sized for owned products and both candidate lists, at least one per core."""
    estimated_rows = 3 * purchases.count() + 2 * count * buyers.count()
    return max(
        estimated_rows // CANDIDATES_PER_TASK + 1,
        buyers.sparkSession.sparkContext.defaultParallelism,
    )


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by descending buyer count. The global window has only one row per product."""
    popularity_window = Window.orderBy(F.desc("count"), "product_id")
    buyer_counts = purchases.groupBy("product_id").count()
    return buyer_counts.select(
        "product_id", F.row_number().over(popularity_window).alias("product")
    )


def _find_related_products(purchases_with_signature: DataFrame) -> DataFrame:
    """Return each signature's related products with their ``strength`` and rank (``depth``)."""
    symmetric_pairs = F.array(
        F.struct("signature", "product"),
        F.struct(
            F.col("product").alias("signature"), F.col("signature").alias("product")
        ),
    )
    strength_window = Window.partitionBy("signature").orderBy(
        F.desc("strength"), "product"
    )
    return (
        purchases_with_signature.where(F.col("signature") != F.col("product"))
        .select(F.inline(symmetric_pairs))
        .groupBy("signature", "product")
        .agg(F.count("*").alias("strength"))
        .withColumn("depth", F.row_number().over(strength_window))
    )


def _generate_candidates(
    buyers: DataFrame, related_products: DataFrame, count: int
) -> DataFrame:
    """Return the top related and most popular products for each buyer, with their ``strength``.

    Owning n products excludes at most n entries from either list, so only the top n + ``count``
    of each can be recommended. A product on both lists appears twice.
    """
    max_depth = (F.col("owned_count") + count).cast("int")
    buyer_depths = buyers.withColumn(
        "depth", F.explode(F.sequence(F.lit(1), max_depth))
    )
    similar_df = skew_join(buyer_depths, related_products, ["signature", "depth"])
    popular_df = buyer_depths.select(
        "user_id", F.col("depth").alias("product"), F.lit(0).alias("strength")
    )
    return popular_df.union(similar_df.select(*popular_df.columns))


def run_recommend_products(
    spark: SparkSession,
    source_dir: str,
    *,
    cutoff: date = date(2024, 1, 1),
    count: int = 5,
) -> DataFrame:
    """Recommend products to every user who bought before ``cutoff``, based on those purchases."""
    shop = Shop(spark, source_dir)
    with limit_task_size(shop.items, shop.orders):
        purchases = get_purchases_before(shop.items, shop.orders, shop.products, cutoff)
        return recommend_products(purchases, count)
