"""Helpers to build small tables, and to compare results with SQL run by DuckDB."""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StructField,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

import starmart
from starmart import schemas
from starmart.schemas import TableSpec
from starmart.sinks import files

INPUT_TABLES = (
    *schemas.SOURCE_TABLES,
    schemas.PAGEVIEW_LINES,
    schemas.SESSION_IMPORTS,
    schemas.USER_EXTRACTS,
)
SQL_FILES = {
    path.stem: path
    for path in sorted(Path(starmart.__file__).parent.glob("*/sql/*.sql"))
}

# With these, nothing is broadcast and three rows make a key hot, so tiny tables take the plans
# that large and skewed ones would.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.starmart.hotKeyRows": "3",
    "spark.starmart.broadcastRows": "0",
}

_STRING_PARSERS = {
    TimestampNTZType: datetime.fromisoformat,
    DateType: date.fromisoformat,
    DecimalType: Decimal,
}


def create_arrow_table(schema: StructType, rows: Iterable[Sequence]) -> pa.Table:
    """Rows as a table. Short rows are padded with nulls; times and money may be given as text."""

    def typed(column: StructField, value: object) -> object:
        convert = _STRING_PARSERS.get(type(column.dataType))
        return convert(str(value)) if convert and value is not None else value

    records = [
        {c.name: typed(c, value) for c, value in zip(schema, row)} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def create_dataframe(
    spark: SparkSession, shape: TableSpec | str, rows: Iterable[Sequence]
) -> DataFrame:
    """Rows as a DataFrame of a declared table, or of a schema written in DDL."""
    schema = StructType.fromDDL(shape) if isinstance(shape, str) else shape.schema
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_input_tables(
    folder: Path, tables: Mapping[TableSpec, Sequence[Sequence]]
) -> str:
    """Write all input tables, empty unless given, each dealt out over two files."""
    for spec in INPUT_TABLES:
        rows = list(tables.get(spec, []))
        location = folder / f"{spec.name}.parquet"
        location.mkdir(parents=True, exist_ok=True)
        for part in range(2):
            pq.write_table(
                create_arrow_table(spec.schema, rows[part::2]),
                location / f"{part}.parquet",
            )
    return str(folder)


def collect_rows(result: DataFrame) -> list[tuple]:
    """A result's rows as plain tuples, in its order."""
    table = result.toArrow()
    return list(zip(*[column.to_pylist() for column in table.columns]))


def bag(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Rows without their order, but with their repeats."""
    return Counter(
        collect_rows(rows) if isinstance(rows, DataFrame) else map(tuple, rows)
    )


def query_duckdb(source_dir: str | Path, sql: str) -> tuple[list[str], list[tuple]]:
    """The column names and rows that SQL gives over the input tables of a folder."""
    with duckdb.connect() as database:
        for spec in INPUT_TABLES:
            location = Path(source_dir) / f"{spec.name}.parquet"
            pattern = location / "*.parquet" if location.is_dir() else location
            database.read_parquet(str(pattern)).create_view(spec.name)
        result = database.sql(sql)
        return result.columns, result.fetchall()


def has_outer_order_by(sql: str) -> bool:
    """Whether the outermost query, whose clauses are not indented, has a sort order."""
    return "\norder by " in sql


def assert_matches_sql(result: DataFrame, source_dir: str | Path, sql: str) -> None:
    """Assert equal columns and rows, and equal order too if the SQL ends by sorting."""
    columns, expected = query_duckdb(source_dir, sql)
    actual = collect_rows(result)
    assert result.columns == columns
    if not has_outer_order_by(sql):
        actual, expected = (
            sorted(rows, key=_nulls_first) for rows in (actual, expected)
        )
    for actual_row, expected_row in zip(actual, expected):
        assert all(map(_same_value, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )
    assert len(actual) == len(expected)


def read_library_sql(name: str) -> str:
    """The text of one of the library's SQL files."""
    return SQL_FILES[name].read_text("utf-8")


def physical_plan(result: DataFrame) -> str:
    """The plan that Spark would run, as text."""
    return result._jdf.queryExecution().executedPlan().toString()


def shuffled_columns(result: DataFrame) -> list[str]:
    """For each shuffle of the plan, the columns that it moves, as text."""
    plan = result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )
    return re.findall(r"\) Exchange\nInput (.*)", plan)


def count_rows_per_partition(result: DataFrame) -> list[int]:
    """The number of rows that each task of a result gives, if any."""
    return [
        size for _, size in collect_rows(result.groupBy(F.spark_partition_id()).count())
    ]


@contextmanager
def written_plans(
    describe: Callable[[DataFrame], object] = physical_plan,
) -> Iterator[list]:
    """Describe the plan of every frame that a block writes as Parquet."""
    plans, write = [], DataFrameWriter.parquet

    def recording(writer: DataFrameWriter, *arguments, **options) -> None:
        plans.append(describe(writer._df))
        write(writer, *arguments, **options)

    with patch.object(DataFrameWriter, "parquet", recording):
        yield plans


class Stopped(Exception):
    """Stands for a job that was killed."""


def run_with_restarts(
    job: Callable[[], DataFrame],
    *,
    after_commit: bool = False,
    tables: Sequence[str] = ("",),
) -> DataFrame:
    """Run a job, stopping it at each table's first two commits and starting it again each time.

    ``tables`` limits the stops to the tables whose names end in one of these.
    """
    commit, seen = files.create_text, set()

    def commit_or_stop(spark: SparkSession, location: str, text: str) -> None:
        stops = location not in seen and int(Path(location).stem) <= 2
        stops &= Path(location).parts[-3].endswith(tuple(tables))
        seen.add(location)
        if after_commit or not stops:
            commit(spark, location, text)
        if stops:
            raise Stopped

    with patch.object(files, "create_text", commit_or_stop):
        while True:
            try:
                return job()
            except Stopped:
                continue
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise


def _nulls_first(row: tuple) -> list:
    return [(value is not None, value) for value in row]


def _same_value(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-12)
    return actual == expected
