"""Schema definitions for every table: columns, primary keys, length limits and foreign keys."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ID = LongType()
COUNT = LongType()
INT = IntegerType()
FLAG = ShortType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_TOTAL = DecimalType(20, 2)
MONEY_AVERAGE = DecimalType(24, 6)

# Shorthand for the two clickstream id columns.
SESSION_ID = "website_session_id"
PAGEVIEW_ID = "website_pageview_id"


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema, constraints and partitioning.

    ``max_lengths`` limits string columns, in code points. A table with ``dated_by`` is
    partitioned by the year of that column, and clustered by day within each partition.
    """

    name: str
    columns: Mapping[str, DataType]
    key: tuple[str, ...] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    dated_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The columns as a Spark schema."""
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key: ``child_columns`` in the child reference ``parent_columns`` in the parent."""

    name: str
    child: TableSpec
    child_columns: tuple[str, ...]
    parent: TableSpec
    parent_columns: tuple[str, ...]


# Source tables

PAGEVIEWS = TableSpec(
    "website_pageviews",
    {
        "website_pageview_id": ID,
        "created_at": TIMESTAMP,
        "website_session_id": ID,
        "pageview_url": STRING,
    },
    key=("website_pageview_id",),
    max_lengths={"pageview_url": 500},
)

SESSIONS = TableSpec(
    "website_sessions",
    {
        "website_session_id": ID,
        "created_at": TIMESTAMP,
        "user_id": ID,
        "is_repeat_session": FLAG,
        "utm_source": STRING,
        "utm_campaign": STRING,
        "utm_content": STRING,
        "device_type": STRING,
        "http_referer": STRING,
    },
    key=("website_session_id",),
    max_lengths={
        "utm_source": 12,
        "utm_campaign": 20,
        "utm_content": 15,
        "device_type": 20,
        "http_referer": 30,
    },
)

ORDERS = TableSpec(
    "shop_orders",
    {
        "order_id": ID,
        "created_at": TIMESTAMP,
        "user_id": ID,
        "website_session_id": ID,
        "primary_product_id": ID,
        "price_usd": MONEY,
        "items_purchased": INT,
        "cogs_usd": MONEY,
    },
    key=("order_id",),
)

ITEMS = TableSpec(
    "order_items",
    {
        "order_item_id": ID,
        "order_id": ID,
        "product_id": ID,
        "price_usd": MONEY,
        "cogs_usd": MONEY,
        "created_at": TIMESTAMP,
    },
    key=("order_item_id",),
)

REFUNDS = TableSpec(
    "order_item_refunds",
    {
        "order_item_refund_id": ID,
        "created_at": TIMESTAMP,
        "order_id": ID,
        "product_id": ID,
        "items_returned": INT,
        "order_item_id": ID,
        "return_reason": STRING,
    },
    key=("order_item_refund_id",),
    max_lengths={"return_reason": 255},
)

USERS = TableSpec(
    "shop_users",
    {
        "user_id": ID,
        "first_name": STRING,
        "last_name": STRING,
        "email": STRING,
        "billing_city": STRING,
        "billing_state": STRING,
        "billing_country": STRING,
    },
    key=("user_id",),
    max_lengths={
        "first_name": 50,
        "last_name": 50,
        "email": 100,
        "billing_city": 100,
        "billing_state": 100,
        "billing_country": 100,
    },
)

BILLING_COLUMNS = ("billing_city", "billing_state", "billing_country")
USER_ATTRIBUTES = ("first_name", "last_name", "email", *BILLING_COLUMNS)

PRODUCTS = TableSpec(
    "products",
    {"product_id": ID, "product_name": STRING, "created_at": TIMESTAMP},
    key=("product_id",),
    max_lengths={"product_name": 255},
)

SOURCE_TABLES = (PAGEVIEWS, SESSIONS, ORDERS, ITEMS, REFUNDS, USERS, PRODUCTS)

PURCHASE_KEY = ("order_id", "product_id")

SOURCE_FOREIGN_KEYS = (
    ForeignKey(
        "pageview_session", PAGEVIEWS, ("website_session_id",), SESSIONS, SESSIONS.key
    ),
    ForeignKey(
        "order_session", ORDERS, ("website_session_id",), SESSIONS, SESSIONS.key
    ),
    ForeignKey("session_user", SESSIONS, ("user_id",), USERS, USERS.key),
    ForeignKey("order_user", ORDERS, ("user_id",), USERS, USERS.key),
    ForeignKey("item_order", ITEMS, ("order_id",), ORDERS, ORDERS.key),
    ForeignKey("refund_order", REFUNDS, ("order_id",), ORDERS, ORDERS.key),
    ForeignKey("item_product", ITEMS, ("product_id",), PRODUCTS, PRODUCTS.key),
    ForeignKey(
        "order_product", ORDERS, ("primary_product_id",), PRODUCTS, PRODUCTS.key
    ),
    ForeignKey("refund_purchase", REFUNDS, PURCHASE_KEY, ITEMS, PURCHASE_KEY),
)

# Staging tables

PAGEVIEW_LINES = TableSpec(
    "pageview_csv_lines",
    {"line_id": ID, "file_name": STRING, "line_text": STRING},
    key=("line_id",),
)

SESSION_IMPORTS = TableSpec(
    "session_imports",
    {
        "import_row_id": ID,
        "sheet_name": STRING,
        **dict.fromkeys(SESSIONS.columns, STRING),
    },
    key=("import_row_id",),
)

USER_EXTRACTS = TableSpec("user_extracts", {**USERS.columns, "extracted_at": TIMESTAMP})

# Dimensions

DIM_DATE = TableSpec(
    "dim_date",
    {
        "date": DATE,
        "day": INT,
        "month": INT,
        "month_name": STRING,
        "year": INT,
        "quarter": INT,
        "week": INT,
        "weekday_name": STRING,
        "is_weekend": INT,
    },
    key=("date",),
)

DIM_CALENDAR = replace(DIM_DATE, name="dim_calendar")

DIM_PRODUCT = TableSpec(
    "dim_product",
    {
        "product_id": ID,
        "product_name": STRING,
        "product_category": STRING,
        "product_description": STRING,
    },
    key=("product_id",),
)

DIM_USER = replace(USERS, name="dim_user")

CLEAN_USERS = replace(USERS, name="clean_users")

DIM_LANDING_PAGE = TableSpec(
    "dim_landing_page",
    {
        "landing_page_id": ID,
        "website_pageview_id": ID,
        "pageview_url": STRING,
        "created_at": TIMESTAMP,
        "website_session_id": ID,
    },
    key=("landing_page_id",),
)

DIM_SESSION_LANDING_PAGE = TableSpec(
    "dim_session_landing_page",
    {
        "landing_page_id": ID,
        "pageview_url": STRING,
        "utm_campaign": STRING,
        "utm_source": STRING,
        "created_at": TIMESTAMP,
        "website_session_id": ID,
    },
    key=("landing_page_id",),
)

# Facts

FACT_SALES = TableSpec(
    "fact_sales",
    {
        "date": DATE,
        "product_id": ID,
        "user_id": ID,
        "website_session_id": ID,
        "units": COUNT,
        "revenue_usd": MONEY_TOTAL,
        "cogs_usd": MONEY_TOTAL,
    },
    key=("date", "product_id", "user_id", "website_session_id"),
    dated_by="date",
)

FACT_RETURNS = replace(FACT_SALES, name="fact_returns")

STAR_FOREIGN_KEYS = tuple(
    ForeignKey(
        f"{fact.name}_{dimension.name}", fact, dimension.key, dimension, dimension.key
    )
    for fact in (FACT_SALES, FACT_RETURNS)
    for dimension in (DIM_DATE, DIM_PRODUCT, DIM_USER)
)

FACT_PURCHASED_ITEMS = TableSpec(
    "fact_purchased_items",
    {
        "order_id": ID,
        "product_id": ID,
        "price_usd": MONEY_TOTAL,
        "items_purchased": COUNT,
        "cogs_usd": MONEY_TOTAL,
        "order_date": TIMESTAMP,
    },
    key=PURCHASE_KEY,
)

FACT_RETURNED_ITEMS = TableSpec(
    "fact_returned_items",
    {
        "order_id": ID,
        "product_id": ID,
        "price_usd": MONEY,
        "items_returned": INT,
        "cogs_usd": MONEY,
        "return_date": DATE,
    },
    dated_by="return_date",
)

FACT_REFUNDED_ITEMS = TableSpec(
    "fact_refunded_items",
    {
        "return_id": ID,
        "order_item_refund_id": ID,
        "order_id": ID,
        "product_id": ID,
        "items_returned": INT,
        "return_date": TIMESTAMP,
        "return_reason": STRING,
    },
    key=("return_id",),
)

ITEM_AND_PAGE_FOREIGN_KEYS = (
    ForeignKey("purchase_order", FACT_PURCHASED_ITEMS, ORDERS.key, ORDERS, ORDERS.key),
    ForeignKey(
        "returned_item_order", FACT_RETURNED_ITEMS, ORDERS.key, ORDERS, ORDERS.key
    ),
    ForeignKey(
        "returned_item_product",
        FACT_RETURNED_ITEMS,
        PRODUCTS.key,
        PRODUCTS,
        PRODUCTS.key,
    ),
    ForeignKey(
        "refunded_item",
        FACT_REFUNDED_ITEMS,
        PURCHASE_KEY,
        FACT_PURCHASED_ITEMS,
        PURCHASE_KEY,
    ),
    ForeignKey("page_session", DIM_LANDING_PAGE, SESSIONS.key, SESSIONS, SESSIONS.key),
    ForeignKey(
        "landing_page_session",
        DIM_SESSION_LANDING_PAGE,
        SESSIONS.key,
        SESSIONS,
        SESSIONS.key,
    ),
)

# Tables maintained by the streaming jobs

QUARANTINED_PAGEVIEWS = replace(PAGEVIEWS, name="quarantined_pageviews")

QUARANTINED_LINES = TableSpec(
    "quarantined_lines", {"file_name": STRING, "line_text": STRING}
)

SESSION_SUMMARIES = TableSpec(
    "session_summaries",
    {
        "website_session_id": ID,
        "pageview_count": COUNT,
        "started_at": TIMESTAMP,
        "ended_at": TIMESTAMP,
        "landing_url": STRING,
        "exit_url": STRING,
    },
    key=("website_session_id",),
)

COUNTRY_REVENUE = TableSpec(
    "country_revenue",
    {
        "month_year": STRING,
        "billing_country": STRING,
        "order_count": COUNT,
        "total_sales": MONEY_TOTAL,
        "total_profit": MONEY_TOTAL,
    },
    key=("month_year", "billing_country"),
)

PRODUCT_RETURNS = TableSpec(
    "product_returns",
    {"product_id": ID, "returned_units": COUNT, "returned_revenue": MONEY_TOTAL},
    key=("product_id",),
)


def get_source_table_spec(name: str) -> TableSpec:
    """Look up a source table's spec by name."""
    for spec in SOURCE_TABLES:
        if spec.name == name:
            return spec
    raise ValueError(f"{name} is not one of {[spec.name for spec in SOURCE_TABLES]}")
