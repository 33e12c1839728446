"""Corpus table access, and the ID and text handling shared by all operators."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.frames import get_first_per_key
from starmart.operators.joins import lookup_join
from starmart.sinks.scratch import Scratch


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``source_dir``."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` refers to it."""
    return F.transform(F.array(value), body)[0]


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, equals ``fold``.

    Returns false for a null ID.
    """
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Drop null IDs and keep the row with the greatest ``content_column`` value for each ID.

    Duplicate detection shuffles only the IDs, so full rows are not shuffled if all IDs are unique.
    """
    df = df.where(F.isnotnull(key))
    duplicate_ids = df.groupBy(key).count().where("count > 1").select(key)
    if duplicate_ids.isEmpty():
        return df
    duplicate_ids = Scratch("repeated-ids").write(duplicate_ids)
    keyed_rows = df.select(key, F.struct("*").alias("row"))
    duplicate_rows = lookup_join(keyed_rows, duplicate_ids, key, "left_semi")
    deduplicated = get_first_per_key(
        duplicate_rows, [key], [F.col("row")[content_column].desc(), F.to_json("row")]
    )
    return (
        lookup_join(keyed_rows, duplicate_ids, key, "left_anti")
        .union(deduplicated)
        .select("row.*")
    )


def filter_documents_by_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Keep documents whose integer ``doc_id`` is in ``doc_ids``, preserving all columns."""
    return _flag_listed_documents(documents, doc_ids).where("is_listed").select("row.*")


def exclude_documents_by_id(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return the complement of ``filter_documents_by_id``. Rows with a null ID are always kept."""
    return (
        _flag_listed_documents(documents, doc_ids)
        .where("not is_listed")
        .select("row.*")
    )


def _flag_listed_documents(documents: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Return each document as a ``row`` struct, with ``is_listed`` set if it is in ``doc_ids``.

    IDs are packed into a bitmap of 64-bit words. With consecutive IDs, the list can be up to 64
    times longer before it exceeds the broadcast threshold and the texts have to be shuffled.
    """
    doc_id = F.col("doc_id").cast("long")
    word_index = F.shiftright(doc_id, 6).alias("word")
    bit_index = doc_id.bitwiseAND(63).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_index)
    bitmap = Scratch("listed-ids").write(
        doc_ids.groupBy(word_index).agg(F.bit_or(bit_mask).alias("bits"))
    )
    keyed_rows = documents.select("doc_id", F.struct("*").alias("row"), word_index)
    is_listed = F.bit_get("bits", bit_index).eqNullSafe(1).alias("is_listed")
    return lookup_join(keyed_rows, bitmap, "word", "left").select("row", is_listed)
