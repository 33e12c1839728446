"""Utilities for applying vectorized functions to DataFrame text in size-bounded blocks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import wraps
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import starmart
from starmart.llm.corpus import sanitize_text
from starmart.session import temporary_settings
from starmart.sinks import files
from starmart.sinks.scratch import create_scratch_dir

Columns = Sequence[pa.Array | np.ndarray | list]

BLOCK_BYTES = 2**20
BLOCK_ROWS = 2048

_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(2**22)}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ARCHIVE_NAME = "starmart-library.zip"


def ship_library(spark: SparkSession) -> None:
    """Zip this package and distribute it to the executors through the shared scratch directory."""
    sc = spark.sparkContext
    if any(name.endswith(_ARCHIVE_NAME) for name in sc.listFiles):
        return
    package_dir = Path(starmart.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    archive_path = f"{create_scratch_dir(spark, 'library').location}/{_ARCHIVE_NAME}"
    files.create_file(spark, archive_path, buffer.getvalue())
    sc.addPyFile(archive_path)


def in_small_batches(operator: Callable) -> Callable:
    """Decorate an operator to limit Arrow batches to a few megabytes while its jobs run.

    The default batch size is 10,000 rows, and the executor and its Python worker each hold
    several copies of a batch. The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        with temporary_settings(df.sparkSession, _SMALL_BATCH_CONF):
            return operator(df, *args, **kwargs)

    return wrapper


def releasing_shuffles(operator: Callable) -> Callable:
    """Decorate an operator so Spark deletes each job's shuffle files as soon as the job ends.

    By default, shuffle files remain until the next garbage collection, so disk usage accumulates
    across all steps. The operator's first argument must be a DataFrame.
    """

    @wraps(operator)
    def wrapper(df: DataFrame, *args, **kwargs):
        with temporary_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
            return operator(df, *args, **kwargs)

    return wrapper


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields column arrays in ``schema`` order."""
    ship_library(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_arrays(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_batches, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.StringArray], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns returned by ``func``. Null text is treated as empty."""
    passthrough_schema = df.drop("text").schema

    def transform_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for passthrough, texts in iter_text_blocks(batches, block_bytes):
            yield [*passthrough.columns, *func(texts)]

    output_schema = StructType(
        [*passthrough_schema, *StructType.fromDDL(schema)]
    ).toNullable()
    return map_batches(
        df.withColumn("text", sanitize_text()), transform_batches, output_schema
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.StringArray]]:
    """Yield (non-text columns, texts) for consecutive rows, in blocks of about ``block_bytes``.

    Texts are never split, so a long text can push a block over the target size.
    """
    for batch in batches:
        texts = batch["text"].cast(pa.string())
        offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(texts), dtype=np.int64)]
        )
        start = 0
        while start < len(texts):
            end = min(
                np.searchsorted(offsets, offsets[start] + block_bytes),
                start + BLOCK_ROWS,
            )
            yield batch.drop_columns("text")[start:end], texts[start:end]
            start = end
