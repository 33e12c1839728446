"""Identity resolution: group accounts into households by shared emails and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import normalize_email
from starmart.operators.components import connected_components
from starmart.operators.joins import skew_join
from starmart.schemas import SESSION_ID
from starmart.sinks.scratch import Scratch
from starmart.sources.shop import Shop


def email_groups(users: DataFrame) -> DataFrame:
    """Map each account to its ``email_group``, the lowest user id sharing its normalized email."""
    emails = users.select("user_id", normalize_email("email").alias("email"))
    shared_emails = (
        emails.groupBy("email")
        .agg(F.min("user_id").alias("smallest"), F.max("user_id").alias("largest"))
        .where(F.col("smallest") != F.col("largest"))
    )
    group_id = F.coalesce("smallest", "user_id").alias("email_group")
    return (
        skew_join(emails, shared_emails, "email", "left")
        .select("user_id", group_id)
        .distinct()
    )


def session_links(
    accounts: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Link the ``buyer`` and ``visitor`` email groups of orders in another account's session."""
    buyers = orders.select(SESSION_ID, F.col("user_id").alias("buyer")).dropna()
    visitors = sessions.select(SESSION_ID, F.col("user_id").alias("visitor"))
    cross_account_orders = skew_join(buyers, visitors, SESSION_ID).where(
        F.col("buyer") != F.col("visitor")
    )
    edges = account_edges = Scratch("session-links").write(
        cross_account_orders.drop(SESSION_ID).distinct()
    )
    for node_col in account_edges.columns:
        joined = skew_join(
            edges,
            accounts.toDF(node_col, "email_group"),
            node_col,
            keys_like=account_edges,
        )
        edges = joined.withColumn(node_col, F.col("email_group")).select(
            "buyer", "visitor"
        )
    return edges


def link_duplicate_accounts(
    users: DataFrame, orders: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Return each account with its household id (lowest connected user id) and household size.

    All accounts sharing an email are first collapsed into a single node. Connected components
    are then computed over only the session links between those nodes, with no path length limit.
    """
    accounts = Scratch("email-groups").write(email_groups(users))
    components = connected_components(session_links(accounts, orders, sessions))
    members = skew_join(
        accounts, components.toDF("email_group", "root"), "email_group", "left"
    ).select("user_id", F.coalesce("root", "email_group").alias("household_id"))
    multi_account_households = (
        members.groupBy("household_id").count().where(F.col("count") > 1)
    )
    return skew_join(members, multi_account_households, "household_id", "left").select(
        "user_id", "household_id", F.coalesce("count", F.lit(1)).alias("account_count")
    )


def run_link_duplicate_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group linked accounts into households."""
    shop = Shop(spark, source_dir)
    return link_duplicate_accounts(shop.users, shop.orders, shop.sessions)
