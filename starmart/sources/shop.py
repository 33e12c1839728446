"""Reader for the shop's source tables and delivered datasets, stored in one directory."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from starmart import schemas
from starmart.operators.validation import require_schema
from starmart.schemas import TableSpec
from starmart.session import map_concurrently
from starmart.sinks import files
from starmart.sinks.tables import Store


class Shop:
    """Source tables, each either a ``<name>.parquet`` export or a table written by consolidation.

    A table's files are listed once, on first access, so all queries on one ``Shop`` see the same
    snapshot. Rows are read as stored: pageviews, refunds, users and products may have duplicates.
    """

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self._store = Store(spark, str(source_dir))
        self._tables: dict[str, DataFrame] = {}
        self._replaced: dict[str, list[str]] = {}

    def with_tables(self, overrides: Mapping[TableSpec, DataFrame]) -> "Shop":
        """Return a copy of this ``Shop`` with the given tables overridden."""
        shop = Shop(self.spark, self._store.location)
        shop._tables, shop._replaced = dict(self._tables), dict(self._replaced)
        for spec, df in overrides.items():
            shop._tables[spec.name] = df.select(*spec.columns)
            shop._replaced[spec.name] = sorted(df.inputFiles())
        return shop

    def table(self, spec: TableSpec) -> DataFrame:
        """Read a table with its declared schema."""
        if spec.name not in self._tables:
            landing_table = self._store.table(spec)
            if landing_table.exists():
                df = landing_table.read().select(*spec.columns)
            else:
                df = self.spark.read.schema(spec.schema).parquet(self._export(spec))
            self._tables.setdefault(spec.name, df)
        return self._tables[spec.name]

    def verify_schemas(
        self, specs: Sequence[TableSpec] = schemas.SOURCE_TABLES
    ) -> None:
        """Raise if a table's stored schema does not match its declared schema."""

        def verify_schema(spec: TableSpec) -> None:
            landing_table = self._store.table(spec)
            df = (
                landing_table.read()
                if landing_table.exists()
                else self.spark.read.parquet(self._export(spec))
            )
            require_schema(df, spec.schema, spec.name)

        map_concurrently(self.spark, verify_schema, specs)

    def pin(self, specs: Sequence[TableSpec] = schemas.SOURCE_TABLES) -> list[tuple]:
        """Pin the tables' file listings and return a fingerprint for detecting source changes."""
        fingerprint = []
        for spec in specs:
            self.table(spec)
            landing_table = self._store.table(spec)
            version = landing_table.version() or files.get_path_stats(
                self.spark, self._export(spec)
            )
            fingerprint.append(
                (landing_table.location, version, self._replaced.get(spec.name))
            )
        return fingerprint

    def _export(self, spec: TableSpec) -> str:
        return f"{self._store.location}/{spec.name}.parquet"

    @property
    def pageviews(self) -> DataFrame:
        """One row per page request."""
        return self.table(schemas.PAGEVIEWS)

    @property
    def sessions(self) -> DataFrame:
        """One row per website session."""
        return self.table(schemas.SESSIONS)

    @property
    def orders(self) -> DataFrame:
        """One row per order."""
        return self.table(schemas.ORDERS)

    @property
    def items(self) -> DataFrame:
        """One row per unit sold."""
        return self.table(schemas.ITEMS)

    @property
    def refunds(self) -> DataFrame:
        """One row per refund."""
        return self.table(schemas.REFUNDS)

    @property
    def users(self) -> DataFrame:
        """One row per customer account."""
        return self.table(schemas.USERS)

    @property
    def products(self) -> DataFrame:
        """One row per catalogue entry."""
        return self.table(schemas.PRODUCTS)
