"""Slicing, dicing and subtotals of a daily fact table by time, product and customer attributes."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.calendar import calendar_attributes
from starmart.operators.validation import clean_string_columns
from starmart.schemas import (
    BILLING_COLUMNS,
    CLEAN_USERS,
    DIM_PRODUCT,
    DIM_USER,
    FACT_SALES,
    INT,
    TableSpec,
)
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop
from starmart.warehouse.daily_facts import sum_measures, roll_up, get_sold_lines
from starmart.warehouse.dimensions import build_product_dimension

WEEKEND_FILTER = {"is_weekend": [1]}


@dataclass(frozen=True)
class Star:
    """A star schema: a sales or returns fact table with its product and customer dimensions."""

    facts: DataFrame
    dim_product: DataFrame
    dim_user: DataFrame

    @classmethod
    def from_sources(cls, shop: Shop) -> "Star":
        """Build the sales star schema from the source tables."""
        sales = get_sold_lines(shop.items, shop.refunds, shop.orders)
        # Unlike distinct(), deduplicating by key lets Spark prune columns a slice does not use.
        users = clean_string_columns(shop.users.dropDuplicates(["user_id"]))
        return cls(sales, build_product_dimension(shop.products), users)

    @classmethod
    def from_warehouse(
        cls, warehouse: Store, fact_spec: TableSpec = FACT_SALES
    ) -> "Star":
        """Load a fact table and its dimensions from the warehouse.

        Customers loaded without billing attributes fall back to those in ``clean_users``.
        """
        facts, products, users = [
            warehouse.table(spec).read() for spec in (fact_spec, DIM_PRODUCT, DIM_USER)
        ]
        if (clean_users_table := warehouse.table(CLEAN_USERS)).exists():
            users = _add_billing_columns(users, clean_users_table.read())
        return cls(facts, products, users)

    def slice(
        self, by: Sequence[str], where: Mapping[str, Sequence] | None = None
    ) -> DataFrame:
        """Aggregate units, revenue and cost by the given attributes.

        ``where`` maps attributes to their allowed values; include ``None`` to allow null. Only
        the referenced dimensions are joined. Facts are pre-aggregated by the join keys and
        grouping attributes, which limits skew from a single user or product.
        Unmatched products and users get null attributes.
        """
        filters = dict(where or {})
        df = self.facts.withColumns(calendar_attributes("date"))
        lookup_cols = {*by, *filters} - set(df.columns)
        dimensions = {"user_id": self.dim_user, "product_id": self.dim_product}
        if unknown := lookup_cols.difference(
            *[dimension.columns for dimension in dimensions.values()]
        ):
            raise ValueError(f"no dimension has the attributes {sorted(unknown)}")
        join_keys = [
            key
            for key, dimension in dimensions.items()
            if lookup_cols & set(dimension.columns)
        ]

        df = _apply_filters(df, filters)
        for index, key in enumerate(join_keys):
            grain = [name for name in df.columns if name in (*by, *join_keys[index:])]
            attributes = [
                name for name in dimensions[key].columns if name in lookup_cols
            ]
            lookup = dimensions[key].select(key, *attributes)
            df = _apply_filters(roll_up(df, grain).join(lookup, key, "left"), filters)
        return roll_up(df, by)

    def subtotals(self, by: Sequence[str]) -> DataFrame:
        """Compute a cube with subtotals for every subset of the given attributes.

        ``level`` is the grouping id: one bit per attribute, most significant first, set where
        that attribute is rolled up. Subtotals are derived from the finest-grained slice rather
        than recomputed from the facts.
        """
        cube = self.slice(by).cube(*by)
        totals = cube.agg(F.grouping_id().cast(INT).alias("level"), *sum_measures())
        return totals.select(
            "level", *[name for name in totals.columns if name != "level"]
        )


def _apply_filters(df: DataFrame, filters: Mapping[str, Sequence]) -> DataFrame:
    """Apply the filters whose columns are present in ``df``."""
    for name, values in filters.items():
        if name in df.columns:
            is_allowed = F.col(name).isin(
                [value for value in values if value is not None]
            )
            df = df.where(is_allowed | (F.isnull(name) & (None in values)))
    return df


def _add_billing_columns(users: DataFrame, clean_users: DataFrame) -> DataFrame:
    fallback_billing = clean_users.select(
        "user_id", F.struct(*BILLING_COLUMNS).alias("aside")
    )
    has_billing = F.coalesce(*BILLING_COLUMNS).isNotNull()
    billing = F.when(has_billing, F.struct(*BILLING_COLUMNS)).otherwise(F.col("aside"))
    joined = users.join(fallback_billing, "user_id", "left")
    return joined.withColumns({name: billing[name] for name in BILLING_COLUMNS}).drop(
        "aside"
    )


def _load_star_schema(spark: SparkSession, source_dir: str) -> Star:
    warehouse = Store(spark, source_dir)
    if warehouse.table(FACT_SALES).exists():
        return Star.from_warehouse(warehouse)
    return Star.from_sources(Shop(spark, source_dir))


def run_slice_sales(
    spark: SparkSession,
    source_dir: str,
    *,
    by: Sequence[str] = ("year", "quarter", "product_name", "billing_country"),
    where: Mapping[str, Sequence] = WEEKEND_FILTER,
) -> DataFrame:
    """Aggregate filtered sales by the given attributes, from warehouse or source tables."""
    return _load_star_schema(spark, source_dir).slice(by, where)


def run_sales_subtotals(
    spark: SparkSession,
    source_dir: str,
    *,
    by: Sequence[str] = ("year", "product_id", "billing_country"),
) -> DataFrame:
    """Aggregate sales by every subset of the given attributes, from warehouse or source tables."""
    return _load_star_schema(spark, source_dir).subtotals(by)
