"""Session foreign key repairs: delete orphan pageviews and backfill missing order session ids."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.changes import mark_as_upserts
from starmart.operators.id_sets import deduplicate_rows
from starmart.operators.joins import lookup_join, skew_join
from starmart.operators.keys import flag_orphans, require_foreign_key, find_orphan_keys
from starmart.operators.sizes import limit_task_size, is_auto_broadcast
from starmart.operators.validation import add_missing_columns
from starmart.quality.audits import orphan_session_ids
from starmart.schemas import ORDERS, PAGEVIEW_ID, PAGEVIEWS, SESSION_ID
from starmart.sinks.loads import read_or_create
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def drop_orphan_pageviews(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the pageviews whose session id is null or exists in ``sessions``.

    If there are too many session ids to broadcast, orphan ids are first found from the key
    columns alone. That set is much smaller, so full rows rarely need to be shuffled.
    """
    if is_auto_broadcast(sessions.select(SESSION_ID)):
        return (
            flag_orphans(pageviews, sessions, SESSION_ID)
            .where("not is_orphan")
            .drop("is_orphan")
        )
    orphan_ids = Scratch("orphan-ids").write(
        find_orphan_keys(pageviews, sessions, SESSION_ID)
    )
    return lookup_join(pageviews, orphan_ids, SESSION_ID, "left_anti").select(
        *pageviews.columns
    )


def link_orders(orders: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return all orders, filling null session ids with the user's minimum session id, if any.

    The minimum id is a placeholder for an unrecorded session, so its timestamp is irrelevant.
    Orders that already have a session id keep it and bypass the join.
    """
    return orders.where(F.col(SESSION_ID).isNotNull()).unionByName(
        _assign_order_sessions(orders, sessions, "left")
    )


def _assign_order_sessions(
    orders: DataFrame, sessions: DataFrame, how: str
) -> DataFrame:
    unlinked_orders = orders.where(F.col(SESSION_ID).isNull()).drop(SESSION_ID)
    min_session_ids = sessions.groupBy("user_id").agg(
        F.min(SESSION_ID).alias(SESSION_ID)
    )
    return skew_join(unlinked_orders, min_session_ids, "user_id", how).select(
        *orders.columns
    )


def delete_orphan_pageviews(store: Store, sessions: DataFrame) -> DataFrame:
    """Delete orphan pageviews from the stored table and return the remaining rows.

    The orphan ids are logged to ``orphan_session_ids`` first. The table is replaced only after
    the new data passes the foreign key check. If ``sessions`` is empty, all pageviews are deleted.
    """
    table = store.table(PAGEVIEWS)
    pageviews = table.read()
    orphan_ids = store.table("orphan_session_ids").append(
        orphan_session_ids(pageviews, sessions)
    )
    if orphan_ids.isEmpty():
        return pageviews
    valid_views = skew_join(pageviews, orphan_ids, SESSION_ID, "left_anti").where(
        sessions.exists()
    )
    return table.replace(
        valid_views.select(*pageviews.columns),
        check=lambda df: require_foreign_key(df, sessions, SESSION_ID, table.location),
    )


def backfill_order_sessions(store: Store, sessions: DataFrame) -> DataFrame:
    """Backfill null session ids in the stored orders table and return all orders.

    The session id column is added first if it is missing. ``backfill_audit`` logs the null count
    before the backfill, and ``unlinked_buyers`` lists users whose orders still have no session id.
    """
    table = store.table(ORDERS)
    orders = table.read()
    if SESSION_ID not in orders.columns:
        orders = table.replace(add_missing_columns(orders, ORDERS))
    is_unlinked = F.col(SESSION_ID).isNull()
    store.table("backfill_audit").append(
        orders.select(
            F.lit(table.version()).alias("table_version"),
            F.count_if(is_unlinked).alias("unlinked_orders"),
        )
    )
    table.merge(mark_as_upserts(_assign_order_sessions(orders, sessions, "inner")))
    updated = table.read()
    store.table("unlinked_buyers").replace(
        updated.where(is_unlinked).select("user_id").distinct()
    )
    return updated


def run_delete_orphan_pageviews(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete orphan pageviews, creating the table from the deduplicated source if needed."""
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    with limit_task_size(shop.pageviews, shop.sessions):
        read_or_create(
            store.table(PAGEVIEWS), deduplicate_rows(shop.pageviews, PAGEVIEW_ID)
        )
        return delete_orphan_pageviews(store, shop.sessions)


def run_backfill_order_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill order session ids, creating the table from the source if needed."""
    shop = Shop(spark, source_dir)
    store = Store(spark, output_dir)
    read_or_create(store.table(ORDERS), shop.orders)
    return backfill_order_sessions(store, shop.sessions)
