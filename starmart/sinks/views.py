"""Temporary views and manifests for querying a store from Spark SQL and external tools."""

from pyspark.sql import DataFrame

from starmart.session import map_concurrently
from starmart.sinks.tables import Store, Table


def publish_manifests(store: Store) -> None:
    """Write a manifest of each table's current Parquet files. Later writes keep it up to date."""
    map_concurrently(store.spark, Table.expose, store.tables())


def register_views(store: Store) -> list[str]:
    """Register each table as a temporary view and return the view names.

    A view is pinned to the snapshot it was created from, so call this again after a write.
    """
    tables = store.tables()
    for table, df in zip(tables, map_concurrently(store.spark, Table.read, tables)):
        df.createOrReplaceTempView(table.name)
    return [table.name for table in tables]


def query_store(store: Store, sql: str) -> DataFrame:
    """Run a Spark SQL query against the current snapshots of the store's tables."""
    register_views(store)
    return store.spark.sql(sql)
