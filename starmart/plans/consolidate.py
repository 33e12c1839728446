"""Ingestion of the seven source tables from files and databases into one typed store."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.ingest.database_tables import extract_table
from starmart.ingest.pageview_files import load_csv_files
from starmart.operators.frames import count_table_rows
from starmart.operators.id_sets import deduplicate_rows
from starmart.operators.sizes import limit_task_size
from starmart.operators.validation import require_schema
from starmart.plans.runs import JobRun
from starmart.schemas import ID, SOURCE_TABLES, TableSpec, get_source_table_spec
from starmart.session import map_concurrently
from starmart.sinks import files
from starmart.sinks.tables import Store
from starmart.sources.csv_files import CsvExport
from starmart.sources.database import DatabaseTable

DataSource = str | CsvExport | DatabaseTable


def consolidate_sources(
    store: Store, sources: Mapping[TableSpec, DataSource]
) -> DataFrame:
    """Load each table without exact duplicates; return counts of rows read, landed and dropped.

    A source is a Parquet path, a CSV export or a database table. The last two are first staged
    under ``extracts`` in the store, where malformed CSV lines are quarantined. Nothing is landed
    unless every table matches its declared schema.
    """
    spark = store.spark
    source_state = [(source, _state(spark, source)) for source in sources.values()]
    run = JobRun(store, "consolidation_summary", source_state)
    extracted_dfs = map_concurrently(
        spark, lambda spec: _extract(run, spec, sources[spec]), sources
    )
    extracts = dict(zip(sources, extracted_dfs))
    builders = {spec: partial(_deduplicate, spec, df) for spec, df in extracts.items()}
    with limit_task_size(*extracted_dfs):
        landed_tables = run.write_all(builders)

    read_counts = count_table_rows({spec.name: df for spec, df in extracts.items()})
    summary = read_counts.toDF("table_name", "rows_read").join(
        count_table_rows(landed_tables).toDF("table_name", "rows_landed"), "table_name"
    )
    return run.finish(
        summary.withColumn("repeats_dropped", F.col("rows_read") - F.col("rows_landed"))
    )


def _deduplicate(spec: TableSpec, rows: DataFrame) -> DataFrame:
    has_id_key = [spec.columns[name] for name in spec.key] == [ID]
    return deduplicate_rows(rows, *spec.key) if has_id_key else rows.distinct()


def _state(spark: SparkSession, source: DataSource) -> object:
    """Return the source fingerprint that must be unchanged for an interrupted run to resume."""
    if isinstance(source, DatabaseTable):
        return source.url
    return files.get_path_stats(
        spark, source.folder if isinstance(source, CsvExport) else source
    )


def _extract(run: JobRun, spec: TableSpec, source: DataSource) -> DataFrame:
    """Return the source's rows, backed by files that stay stable during loading and counting."""
    staging = run.store.folder(f"extracts/{spec.name}")
    if isinstance(source, CsvExport):
        load_csv_files(staging, source.folder, spec)
    elif isinstance(source, DatabaseTable):
        if not staging.table(spec).has_label(run.label):
            extract_table(staging, source, spec, run.label)
    else:
        df = staging.spark.read.parquet(source)
        require_schema(df, spec.schema, spec.name)
        return df.select(*spec.columns)
    return staging.read_or_empty(spec)


def run_consolidate_sources(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    *,
    csv_exports: Mapping[str, str] | None = None,
    databases: Mapping[str, Mapping] | None = None,
) -> DataFrame:
    """Load the seven source tables into one typed store that other jobs can use as their source.

    Each table is read from ``<source_dir>/<name>.parquet``, unless ``csv_exports`` maps its name
    to a folder or ``databases`` maps it to a ``url`` and other optional ``DatabaseTable`` fields.
    """
    sources: dict[TableSpec, DataSource] = {
        spec: f"{source_dir}/{spec.name}.parquet" for spec in SOURCE_TABLES
    }
    for name, folder in (csv_exports or {}).items():
        sources[get_source_table_spec(name)] = CsvExport(folder)
    for name, connection in (databases or {}).items():
        spec = get_source_table_spec(name)
        sources[spec] = DatabaseTable(
            **{"table": name, "split_column": spec.key[0], **connection}
        )
    return consolidate_sources(Store(spark, output_dir), sources)
