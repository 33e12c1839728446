"""The two page dimensions: all viewed pages, and the landing page of each session."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.id_sets import (
    deduplicate_rows,
    few_outside_set,
    build_id_bitmap,
)
from starmart.operators.keys import require_foreign_key
from starmart.operators.numbering import add_surrogate_ids
from starmart.operators.sizes import limit_task_size
from starmart.quality.repairs import drop_orphan_pageviews
from starmart.schemas import (
    DIM_LANDING_PAGE,
    DIM_SESSION_LANDING_PAGE,
    PAGEVIEW_ID,
    SESSION_ID,
)
from starmart.sinks.loads import append_with_surrogate_ids, update_by_natural_key
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop


def viewed_pages(
    pageviews: DataFrame, sessions: DataFrame, existing_pages: DataFrame | None = None
) -> DataFrame:
    """Return non-orphan pageviews with a URL as ``dim_landing_page`` rows without surrogate ids.

    Pageviews whose id is in ``existing_pages`` are filtered out before full rows are shuffled.
    """
    pages = drop_orphan_pageviews(pageviews, sessions).where(
        F.isnotnull("pageview_url")
    )
    pages = pages.select(PAGEVIEW_ID, "pageview_url", "created_at", SESSION_ID)
    if existing_pages is not None:
        pages = few_outside_set(
            pages, PAGEVIEW_ID, build_id_bitmap(existing_pages, PAGEVIEW_ID)
        )
    return deduplicate_rows(pages, PAGEVIEW_ID, keys_like=pageviews)


def page_dimension(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Build the complete ``dim_landing_page`` for a full reload."""
    pages = viewed_pages(pageviews, sessions)
    return add_surrogate_ids(
        pages, "landing_page_id", PAGEVIEW_ID, keys_within=pageviews
    )


def get_landing_pageviews(pageviews: DataFrame) -> DataFrame:
    """Return each session's first non-null pageview URL, its timestamp and a ``bounced`` flag.

    Null timestamps sort last and the smaller id breaks ties. Only plain aggregates are used, so
    duplicate rows and skewed sessions need no special handling.
    """
    sortable_view = F.struct(
        F.col("created_at").isNull(), "created_at", PAGEVIEW_ID, "pageview_url"
    )
    has_one_view = F.min(PAGEVIEW_ID) == F.max(PAGEVIEW_ID)
    return (
        pageviews.dropna(subset=[SESSION_ID, "pageview_url"])
        .groupBy(SESSION_ID)
        .agg(F.min(sortable_view).alias("view"), has_one_view.alias("bounced"))
        .select(SESSION_ID, "view.pageview_url", "view.created_at", "bounced")
    )


def session_landing_pages(pageviews: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the landing pageview of each known session, with its UTM campaign and source."""
    utm_tags = sessions.select(SESSION_ID, "utm_campaign", "utm_source")
    return (
        get_landing_pageviews(pageviews)
        .join(utm_tags, SESSION_ID)
        .select("pageview_url", "utm_campaign", "utm_source", "created_at", SESSION_ID)
    )


def run_load_dim_landing_page(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new pageviews to the page dimension, assigning each a surrogate id."""
    shop = Shop(spark, source_dir)
    table = Store(spark, output_dir).table(DIM_LANDING_PAGE)
    with limit_task_size(shop.pageviews, shop.sessions):
        pages = viewed_pages(shop.pageviews, shop.sessions)
        append_with_surrogate_ids(table, pages, PAGEVIEW_ID, keys_within=shop.pageviews)
    return table.read()


def run_load_session_landing_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each session's actual landing page, campaign and source, with a surrogate id.

    A late-arriving pageview can change an existing session's landing page, but never its id.
    """
    shop = Shop(spark, source_dir)
    table = Store(spark, output_dir).table(DIM_SESSION_LANDING_PAGE)
    pages = session_landing_pages(shop.pageviews, shop.sessions)
    with Scratch("landing-pages") as scratch:
        if table.exists():
            pages = scratch.write(pages)
            update_by_natural_key(table, pages, SESSION_ID)
        append_with_surrogate_ids(
            table,
            pages,
            SESSION_ID,
            keys_within=shop.sessions,
            check=lambda df: require_foreign_key(
                df, shop.sessions, SESSION_ID, table.location
            ),
        )
    return table.read()
