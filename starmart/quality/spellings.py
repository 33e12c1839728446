"""Detect and standardize spelling variants that differ only in case, accents or padding.

Reports compare strings exactly, so 'mobile' and 'Mobile' are two devices, whereas a database with
a case-insensitive collation merges them. These jobs report such variants and standardize them
upstream, so downstream jobs can keep using fast binary comparisons.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmart.operators.frames import union_all
from starmart.operators.joins import skew_join
from starmart.schemas import BILLING_COLUMNS, PRODUCTS, SESSIONS, USERS, TableSpec
from starmart.sinks.scratch import Scratch
from starmart.sinks.tables import Store
from starmart.sources.shop import Shop

STANDARDIZED_USERS = "standardized_users"
LENIENT_COLLATION = "UNICODE_CI_AI"
# Space, tab and no-break space.
PADDING_CHARS = " \t\u00a0"

# The string columns that reports group by.
GROUPING_COLUMNS = {
    USERS: BILLING_COLUMNS,
    SESSIONS: ("utm_source", "utm_campaign", "device_type"),
    PRODUCTS: ("product_name",),
}


def find_spelling_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each variant ``spelling``, its canonical ``usual_spelling`` and both row counts.

    The canonical spelling is the most frequent one after trimming, with ties broken by ascending
    sort order. The collation is applied after aggregation, so only to distinct spellings.
    """
    spellings = (
        df.unpivot([], list(columns), "column_name", "spelling")
        .dropna()
        .groupBy("column_name", "spelling")
        .agg(F.count("*").alias("row_count"))
        .withColumn("trimmed", F.btrim("spelling", F.lit(PADDING_CHARS)))
        .withColumn(
            "votes",
            F.sum("row_count").over(Window.partitionBy("column_name", "trimmed")),
        )
    )
    collated = F.collate("trimmed", LENIENT_COLLATION)
    window = Window.partitionBy("column_name", collated).orderBy(
        F.desc("votes"), "trimmed"
    )
    canonical_columns = {
        "usual_spelling": F.first("trimmed").over(window),
        "usual_row_count": F.first("votes").over(window),
    }
    variants = spellings.withColumns(canonical_columns).drop("trimmed", "votes")
    return variants.where(F.col("spelling") != F.col("usual_spelling"))


def standardize_spellings(
    df: DataFrame, variants: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Replace each variant in the given columns with its canonical spelling."""
    result = df
    for name in columns:
        lookup = variants.where(F.col("column_name") == name).select(
            F.col("spelling").alias(name), "usual_spelling"
        )
        joined = skew_join(result, lookup, name, "left", keys_like=df)
        result = joined.withColumn(name, F.coalesce("usual_spelling", name)).select(
            *df.columns
        )
    return result


def standardized_users(users: DataFrame) -> DataFrame:
    """Return distinct users with trimmed, canonical city, state and country spellings."""
    variants = Scratch("spellings").write(_find_table_variants(users, USERS))
    return standardize_spellings(users, variants, BILLING_COLUMNS).distinct()


def _find_table_variants(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Find spelling variants in a table's grouping columns, counting duplicate rows once."""
    columns = GROUPING_COLUMNS[spec]
    return find_spelling_variants(df.select(*spec.key, *columns).distinct(), columns)


def run_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """List padded or non-canonical locations, UTM tags, device types and product names."""
    shop = Shop(spark, source_dir)
    return union_all(
        _find_table_variants(shop.table(spec), spec).select(
            F.lit(spec.name).alias("table_name"), "*"
        )
        for spec in GROUPING_COLUMNS
    )


def run_standardize_user_places(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write distinct users with canonical city, state and country spellings."""
    users = standardized_users(Shop(spark, source_dir).users)
    return Store(spark, output_dir).table(STANDARDIZED_USERS).replace(users)
