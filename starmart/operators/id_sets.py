"""Integer id sets as bitmaps: 64 consecutive ids share one ``id_word`` and its ``id_bits`` mask.

Consecutive ids compress to 1/64 of their row count before the shuffle, and sparse ids never take
more rows than the input. Null is treated as an additional id with a dedicated word.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import find_hot_keys, lookup_join
from starmart.operators.sizes import has_small_inputs
from starmart.sinks.scratch import Scratch

WORD, BITS = "id_word", "id_bits"

_NULL_WORD = 2**57


def get_word_index(key: str) -> Column:
    """Return the index of the bitmap word that contains an id."""
    return F.coalesce(F.shiftright(F.col(key).cast("bigint"), 6), F.lit(_NULL_WORD))


def deduplicate_rows(
    rows: DataFrame, key: str, *, keys_like: DataFrame | None = None
) -> DataFrame:
    """Deduplicate like ``distinct``, but co-locate rows with adjacent ids.

    Duplicates are rare, so this skips map-side deduplication, which would hold a whole input
    split in memory. Adjacent ids also compress better, both in the shuffle and in storage.
    ``keys_like`` is a cheaper DataFrame to sample for hot ids.
    """
    return _deduplicate_by_word(rows, key, rows.columns, keys_like or rows).drop(WORD)


def _deduplicate_by_word(
    rows: DataFrame, key: str, dedup_columns: Sequence[str], keys_like: DataFrame
) -> DataFrame:
    """Add the word index and deduplicate. Hot words are reduced map-side and shuffled separately."""
    hot_words = (
        {}
        if has_small_inputs(keys_like)
        else find_hot_keys(keys_like, get_word_index(key))
    )
    rows = rows.withColumn(WORD, get_word_index(key))
    dedup_columns = [WORD, *dedup_columns]
    if not hot_words:
        return rows.repartition(WORD).dropDuplicates(dedup_columns)
    is_hot = F.col(WORD).isin(list(hot_words))
    non_skewed_df = rows.where(~is_hot).repartition(WORD).dropDuplicates(dedup_columns)
    return non_skewed_df.union(rows.where(is_hot).dropDuplicates(dedup_columns))


def get_bit_position(key: str) -> Column:
    """Return the bit position of an id within its word, from 0 to 63."""
    return F.coalesce(F.col(key).bitwiseAND(63), F.lit(0)).cast("int")


def get_bit_mask(key: str) -> Column:
    """Return the bit mask of an id within its word."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), get_bit_position(key))


def build_id_bitmap(rows: DataFrame, key: str) -> DataFrame:
    """Build a bitmap of the ids in a column. Bitmaps can be combined with a DataFrame union."""
    return rows.groupBy(get_word_index(key).alias(WORD)).agg(
        F.bit_or(get_bit_mask(key)).alias(BITS)
    )


def outside_set(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose id is not in the ``ids`` bitmap. Assumes few rows per id."""
    return _exclude_ids(rows.withColumn(WORD, get_word_index(key)), key, ids)


def few_outside_set(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """Like ``outside_set``, for rows that are cheap to scan twice and mostly already in ``ids``.

    New ids are found from the id column alone, so full rows rarely need to be shuffled.
    """
    input_bitmap = build_id_bitmap(rows, key).withColumnRenamed(BITS, "offered")
    new_bits = F.expr(f"bit_or(offered) & ~coalesce(bit_or({BITS}), 0)").alias(BITS)
    new_bitmap = (
        input_bitmap.unionByName(ids, allowMissingColumns=True)
        .groupBy(WORD)
        .agg(new_bits)
    )
    new_bitmap = Scratch("new-ids").write(new_bitmap.where(F.col(BITS) != 0))
    candidates = lookup_join(
        rows.withColumn(WORD, get_word_index(key)), new_bitmap, WORD
    )
    return candidates.where(_is_bit_set(key)).select(*rows.columns)


def _exclude_ids(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    merged_bitmap = ids.groupBy(WORD).agg(F.bit_or(BITS).alias(BITS))
    return (
        rows.join(merged_bitmap, WORD, "left").where(~_is_bit_set(key)).drop(WORD, BITS)
    )


def _is_bit_set(key: str) -> Column:
    return F.bit_get(BITS, get_bit_position(key)).eqNullSafe(1)


def deduplicate_new_ids(
    rows: DataFrame, key: str, seen_ids: DataFrame | None
) -> DataFrame:
    """Deduplicate by id and exclude ids in the optional ``seen_ids`` bitmap, in a single shuffle."""
    deduplicated_df = _deduplicate_by_word(rows, key, [key], rows)
    return (
        deduplicated_df.drop(WORD)
        if seen_ids is None
        else _exclude_ids(deduplicated_df, key, seen_ids)
    )


def flag_known_ids(rows: DataFrame, key: str, reference_df: DataFrame) -> DataFrame:
    """Add ``is_known`` to materialised rows: whether their id exists in a large reference table.

    The reference table's bitmap is first filtered to the words that occur in ``rows``.
    """
    indexed_df = rows.withColumn(WORD, get_word_index(key))
    distinct_words = indexed_df.select(WORD).distinct()
    known_bitmap = lookup_join(
        build_id_bitmap(reference_df, key), distinct_words, WORD, "left_semi"
    )
    joined_df = lookup_join(
        indexed_df, known_bitmap, WORD, "left", count_like=distinct_words
    )
    return joined_df.select(*rows.columns, _is_bit_set(key).alias("is_known"))
