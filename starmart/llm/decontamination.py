"""Find benchmark passages in a corpus with a prefix-filtered set join, in pure Spark SQL.

Each window of a benchmark item is a set of shingles at fixed offsets. A document can contain the
window only if it contains all of them, so with shingles ordered by ascending corpus frequency,
the prefix filter only needs to join on the rarest one. That shingle's offset determines the
candidate start position. Candidates that fit within the document are then verified by comparing
the words at that position with the window.

Corpus matches are never broadcast. They repeat the same passages and compress well, so their
files can stay under Spark's broadcast threshold even when the rows exceed one process's memory.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.corpus import (
    ascii_lower,
    deduplicate_by_id,
    filter_documents_by_id,
    sanitize_text,
    exclude_documents_by_id,
)
from starmart.operators.frames import get_first_per_key
from starmart.operators.joins import lookup_join, skew_join
from starmart.sinks.scratch import Scratch

WINDOW_WORDS = 13
SHINGLE_WORDS = 5
CONTAMINATION_THRESHOLD_PERCENT = 5

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_passages(
    documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``length`` and ``item_id`` for each benchmark window match.

    A window is ``window_words`` consecutive words of an item, or all words of a shorter item.
    ``start`` and ``length`` are measured in words. Matching ignores ASCII case, punctuation and
    whitespace. See ``measure_contamination`` for null and duplicate handling.
    """
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = _find_occurrences(
        deduplicate_by_id(documents.select("doc_id", "text")), windows
    )
    return _with_item_ids(matches, windows).select(
        "doc_id", "start", "length", "item_id"
    )


def measure_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Measure each document's overlap with the benchmark.

    Returns ``doc_id``, ``n_words``, ``n_hit``, sorted ``item_ids`` and ``contaminated``. ``n_hit``
    counts the words covered by any matching window. A document is contaminated if ``n_hit`` is
    positive and at least ``threshold_percent`` percent of ``n_words``.

    Texts are not truncated; null and empty texts have no words. Rows with a null ``doc_id`` are
    dropped, and duplicate IDs keep the lexicographically greatest text. Duplicate benchmark items
    count once. Items with a null ID count towards ``n_hit`` but are omitted from ``item_ids``.
    An empty benchmark produces no matches. Other columns are ignored.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"))
    windows = _build_benchmark_windows(benchmark, window_words)
    matches = _find_occurrences(texts, windows)
    matched_items = (
        _with_item_ids(
            matches.select("doc_id", "passage").distinct(), windows, keys_like=matches
        )
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    n_words = F.regexp_count(sanitize_text(), F.lit(_WORD_PATTERN)).cast("long")
    return (
        texts.select("doc_id", n_words.alias("n_words"))
        .join(_count_hit_words(matches).drop("n_words").hint("merge"), "doc_id", "left")
        .join(matched_items.hint("merge"), "doc_id", "left")
        .fillna({"n_hit": 0})
        .withColumn("item_ids", F.coalesce("item_ids", F.array()))
        .withColumn("contaminated", _is_contaminated(threshold_percent))
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    threshold_percent: int = CONTAMINATION_THRESHOLD_PERCENT,
) -> DataFrame:
    """Return the documents that ``measure_contamination`` reports as clean, with all columns."""
    documents = deduplicate_by_id(documents)
    matches = _find_occurrences(
        documents.select("doc_id", "text"),
        _build_benchmark_windows(benchmark, window_words),
    )
    return exclude_documents_by_id(
        documents, _count_hit_words(matches).where(_is_contaminated(threshold_percent))
    )


def _is_contaminated(threshold_percent: int) -> Column:
    return (F.col("n_hit") > 0) & (
        100 * F.col("n_hit") >= threshold_percent * F.col("n_words")
    )


def _words() -> Column:
    return F.regexp_extract_all(ascii_lower(sanitize_text()), F.lit(_WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return distinct pairs of ``item_id`` and ``passage`` (a window's words joined by spaces)."""
    last_start = F.greatest(F.size("words") - window_words + 1, F.lit(1))
    passages = F.transform(
        F.sequence(F.lit(1), last_start),
        lambda start: F.array_join(F.slice("words", start, window_words), " "),
    )
    return Scratch("windows").write(
        benchmark.select("item_id", _words().alias("words"))
        .select("item_id", F.explode(passages).alias("passage"))
        .where(F.col("passage") != "")
        .distinct()
    )


def _with_item_ids(
    matches: DataFrame, windows: DataFrame, keys_like: DataFrame | None = None
) -> DataFrame:
    """Add ``item_id``. Every passage has one; the left join prevents broadcasting ``matches``."""
    return skew_join(matches, windows, "passage", "left", keys_like=keys_like)


def _shingle_hashes(width: Column) -> Column:
    """Hash the ``width``-word shingle at each position, or return null if too few words remain."""
    return F.transform(
        "words",
        lambda _, i: F.when(
            i + width <= F.size("words"), F.xxhash64(F.slice("words", i + 1, width))
        ),
    )


def _find_occurrences(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``start``, ``length`` and ``passage`` per verified match."""
    with Scratch("decontamination") as scratch:
        shingles = scratch.write(
            windows.select("passage")
            .distinct()
            .withColumn("words", F.split("passage", " "))
            .withColumn("length", F.size("words"))
            .withColumn("width", F.least("length", F.lit(SHINGLE_WORDS)))
            .select(
                "passage",
                "length",
                "width",
                F.posexplode(_shingle_hashes(F.col("width"))),
            )
            .withColumnsRenamed({"pos": "offset", "col": "shingle"})
            .dropna()
        )
        (widths,) = shingles.agg(F.collect_set("width")).first()
        distinct_shingles = scratch.write(shingles.select("shingle").distinct())
        positions = scratch.write(
            lookup_join(
                _index_shingle_positions(texts, widths),
                distinct_shingles,
                "shingle",
                "left_semi",
            )
        )
        candidates = scratch.write(
            _find_candidates(
                positions, scratch.write(_select_rarest_shingles(shingles, positions))
            )
        )
        return Scratch("occurrences").write(_verify_candidates(texts, candidates))


def _index_shingle_positions(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Return every corpus ``shingle`` of the given widths with its word position (``place``)."""
    hashes_by_width = F.transform(F.lit(widths).cast("array<int>"), _shingle_hashes)
    return (
        texts.select("doc_id", _words().alias("words"))
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            F.flatten(hashes_by_width).alias("hashes"),
        )
        .select(
            "doc_id", "n_words", F.posexplode_outer("hashes").alias("at", "shingle")
        )
        .select(
            "doc_id",
            "n_words",
            (F.col("at") % F.col("n_words")).alias("place"),
            "shingle",
        )
    )


def _select_rarest_shingles(shingles: DataFrame, positions: DataFrame) -> DataFrame:
    """Select each window's rarest shingle, dropping windows with any shingle not in the corpus."""
    shingle_counts = skew_join(
        shingles, positions.groupBy("shingle").count(), "shingle", "left"
    )
    rarest = get_first_per_key(
        shingle_counts, ["passage"], [F.asc_nulls_first("count"), "offset"]
    )
    return rarest.where(F.isnotnull("count")).select(
        "shingle", "passage", "length", "offset"
    )


def _find_candidates(positions: DataFrame, prefixes: DataFrame) -> DataFrame:
    """For each document, collect the windows that match on prefix and fit within its bounds."""
    return (
        skew_join(positions, prefixes, "shingle")
        .withColumn("start", F.col("place") - F.col("offset"))
        .where(F.col("start").between(0, F.col("n_words") - F.col("length")))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "length", "passage")).alias("candidates"))
    )


def _verify_candidates(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    def is_exact_match(window: Column) -> Column:
        document_words = F.slice("words", window["start"] + 1, window["length"])
        return F.array_join(document_words, " ") == window["passage"]

    candidate_texts = filter_documents_by_id(texts, candidates)
    return (
        candidate_texts.join(candidates.hint("merge"), "doc_id")
        .select("doc_id", "candidates", _words().alias("words"))
        .select(
            "doc_id",
            F.size("words").cast("long").alias("n_words"),
            F.filter("candidates", is_exact_match).alias("contained"),
        )
        .select("doc_id", "n_words", F.inline_outer("contained"))
        .where(F.isnotnull("start"))
    )


def _count_hit_words(matches: DataFrame) -> DataFrame:
    """Count the matched words per document (``n_hit``) without double-counting overlaps."""
    end = F.col("start") + F.col("length")
    doc_window = Window.partitionBy("doc_id").orderBy("start")
    preceding_rows = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    newly_covered = F.greatest(
        end - F.greatest("start", F.max(end).over(preceding_rows)), F.lit(0)
    )
    return (
        matches.withColumn("added", newly_covered)
        .groupBy("doc_id")
        .agg(F.max("n_words").alias("n_words"), F.sum("added").alias("n_hit"))
    )
