"""A class-based bigram language model: P(class | previous class) times P(word | class).

Exchange clustering assigns a class to every word that meets a minimum count, with no cap on
vocabulary size. Rarer words have too few contexts to cluster individually, so they are clustered
by suffix bucket. Counts and classes are stored in a distributed table, which is joined to look up
words outside the in-memory lexicon.

Texts are split on ASCII whitespace, with A-Z lowercased and one end token appended per text.
"""

from collections.abc import Iterator, Sized
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import arrays
from starmart.llm.corpus import sanitize_text
from starmart.llm.exchange import (
    SWEEPS,
    cluster_by_exchange,
    count_bigrams,
    get_shard_count,
)
from starmart.llm.tasks import (
    Columns,
    in_small_batches,
    map_batches,
    releasing_shuffles,
    iter_text_blocks,
)
from starmart.llm.word_lookup import (
    partition_words,
    unpack_entries,
    look_up_words,
    unpack_words,
)
from starmart.operators.numbering import add_consecutive_ids
from starmart.operators.sizes import limit_task_size
from starmart.sinks.scratch import Scratch

NUM_CLASSES = 64
MIN_COUNT = 5
SUFFIX_BUCKETS = 1024
WORDS_IN_MEMORY = 2**17

# Words never contain whitespace, so this token cannot collide with one.
END_TOKEN = "\n"

_SUFFIX_BYTES = 3
_MAX_LEXICON_WORD_LENGTH = 64
_BLOCK_BYTES = 2**21
_TOKENS_PER_FLUSH = 2**22


@dataclass(frozen=True)
class Lexicon:
    """The end token and the most frequent words with their counts, in descending count order.

    The first ``frequent`` entries are the clustering items whose classes are held in memory.
    Higher item IDs refer to suffix buckets.
    """

    words: pa.StringArray
    counts: np.ndarray
    frequent: int

    def look_up(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's item ID and its lexicon index (-1 if absent)."""
        indices = pc.index_in(words, value_set=self.words).fill_null(-1).to_numpy()
        is_frequent = (indices >= 0) & (indices < self.frequent)
        return (
            np.where(is_frequent, indices, self.frequent + _hash_suffixes(words)),
            indices,
        )


@dataclass(frozen=True)
class ClassModel:
    """A fitted model. The hyperparameters bound the size of every field except ``words``.

    ``words`` has the columns ``word``, ``count`` and ``class``. ``class`` is null for words that
    use the class of their suffix bucket.
    """

    words: DataFrame
    lexicon: Lexicon
    class_of_item: np.ndarray
    log_transitions: np.ndarray
    log_class_sizes: np.ndarray
    tokens: int
    types: int

    @property
    def vocabulary(self) -> DataFrame:
        """Every ``word`` in the training texts with its ``count``."""
        return self.words.select("word", "count")


@in_small_batches
@releasing_shuffles
def fit_class_model(
    documents: DataFrame,
    classes: int = NUM_CLASSES,
    min_count: int = MIN_COUNT,
    words_in_memory: int = WORDS_IN_MEMORY,
    sweeps: int = SWEEPS,
) -> ClassModel:
    """Count words and bigrams in the full texts and cluster words with at least ``min_count`` uses.

    Transitions use Witten-Bell smoothing towards the class frequencies. Emissions use add-one
    smoothing and reserve one extra count per suffix bucket for unseen words. Duplicate rows are
    counted, and null text is treated as empty. ``words_in_memory`` affects performance, not scores.
    """
    texts = documents.select(sanitize_text().alias("text"))
    vocabulary = _build_vocabulary(texts)
    is_end_token = F.col("word") == END_TOKEN
    has_own_item = is_end_token | (F.col("count") >= min_count)
    num_tokens, vocab_size, num_word_items = vocabulary.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(has_own_item)
    ).first()
    # Sort long words last so that the in-memory words get the lowest item IDs.
    is_long = F.octet_length("word") > _MAX_LEXICON_WORD_LENGTH
    sort_order = [~is_end_token, is_long, F.desc("count"), "word"]
    lexicon = _build_lexicon(
        vocabulary.where(~is_long).orderBy(*sort_order), min_count, words_in_memory
    )
    first_suffix_id = max(num_word_items, 1)
    shards = get_shard_count(num_tokens)
    in_memory_ids = np.int32(
        np.r_[: lexicon.frequent, first_suffix_id : first_suffix_id + SUFFIX_BUCKETS]
    )
    with Scratch("items", "zstd") as item_scratch, Scratch(
        "bigrams", "zstd"
    ) as bigram_scratch:
        ranked = vocabulary.where(has_own_item).orderBy(*sort_order)
        ranked = item_scratch.write(
            ranked.select("word", F.monotonically_increasing_id().alias("rank"))
        )
        items = add_consecutive_ids(ranked, "item", "rank", after=-1)
        items = item_scratch.write(items.select("word", F.col("item").cast("int")))
        entries = items.where(F.col("item") >= lexicon.frequent)
        encoded = _encode_texts(
            texts, lexicon, in_memory_ids, entries, bigram_scratch
        ).drop("totals")
        count_fn = partial(_count_batch_bigrams, shards=shards)
        bigrams = bigram_scratch.advance(
            map_batches(encoded, count_fn, "shard long, rows binary")
        )
        assignments, class_bigrams = cluster_by_exchange(
            bigrams, shards, classes, sweeps
        )
        words = vocabulary.join(
            items.join(assignments, "item").drop("item"), "word", "left"
        )
        words = Scratch("word-classes").write(words)

    # Suffix buckets that never occur in the training data keep their initial class.
    class_of_item = np.where(
        in_memory_ids > 0, 1 + (in_memory_ids - 1) % (classes - 1), 0
    )
    local_assignments = assignments.where(
        ~F.col("item").between(lexicon.frequent, first_suffix_id - 1)
    ).toArrow()
    class_of_item[np.searchsorted(in_memory_ids, local_assignments["item"])] = (
        local_assignments["class"].to_numpy()
    )
    class_of_suffix = class_of_item[-SUFFIX_BUCKETS:]
    class_sizes = class_bigrams.sum(axis=0) + np.bincount(
        class_of_suffix, minlength=classes
    )
    words_per_class = words.groupBy(
        "class", F.when(F.isnull("class"), F.col("ending"))
    ).count()
    for word_class, suffix_bucket, num_words in words_per_class.collect():
        class_sizes[
            class_of_suffix[suffix_bucket] if word_class is None else word_class
        ] += num_words
    num_successors = np.maximum((class_bigrams > 0).sum(axis=1, keepdims=True), 1)
    transitions = (class_bigrams + num_successors * class_sizes / class_sizes.sum()) / (
        class_bigrams.sum(1)[:, None] + num_successors
    )
    return ClassModel(
        words=words.drop("ending"),
        lexicon=lexicon,
        class_of_item=class_of_item,
        log_transitions=np.log10(np.where(class_sizes > 0, transitions, 1)),
        log_class_sizes=np.log10(np.maximum(class_sizes, 1)),
        tokens=int(class_bigrams.sum()),
        types=vocab_size,
    )


@in_small_batches
def score_texts(documents: DataFrame, model: ClassModel) -> DataFrame:
    """Score each document with the fitted model.

    Returns ``doc_id``, ``n_tokens``, ``n_known``, ``unigram_score``, ``score`` and ``perplexity``.
    ``score`` is the log10 probability of the full text, and ``unigram_score`` is the same under an
    add-one smoothed unigram model. ``n_known`` counts tokens seen in training. Every input row
    produces one output row, including duplicates and rows with a null ID. Null or empty text is
    scored as a single end token. Other columns are ignored.
    """
    log_steps = model.log_transitions - model.log_class_sizes
    item_codes = model.class_of_item.astype(np.min_scalar_type(len(log_steps)))
    texts = documents.select("doc_id", "text")
    scratch = Scratch("partial-scores", "zstd")
    encoded = _encode_texts(texts, model.lexicon, item_codes, model.words, scratch)
    doc_id_ddl = texts.drop("text").schema.toNullable().toDDL()
    schema = (
        f"{doc_id_ddl}, n_tokens long, n_known long, by_count double, by_class double"
    )
    log_normalizer = F.col("n_tokens") * float(np.log10(model.tokens + model.types + 1))
    return (
        map_batches(encoded, partial(_score_batches, log_steps=log_steps), schema)
        .select(
            "doc_id",
            "n_tokens",
            "n_known",
            (F.col("by_count") - log_normalizer).alias("unigram_score"),
            (F.col("by_count") + F.col("by_class")).alias("score"),
        )
        .withColumn("perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens")))
    )


def _words(texts: pa.StringArray) -> tuple[pa.StringArray, np.ndarray]:
    return arrays.split_words(pc.ascii_lower(texts))


def _tokenize_block(
    texts: pa.StringArray, lexicon: Lexicon
) -> tuple[pa.StringArray, np.ndarray, np.ndarray]:
    """Dictionary-encode a block, returning the dictionary, token IDs and token count per text.

    The dictionary starts with the full lexicon, so the end token has ID 0.
    """
    words, counts = _words(texts)
    encoded = pa.concat_arrays([lexicon.words, words]).dictionary_encode()
    token_ids = np.insert(
        encoded.indices.to_numpy()[len(lexicon.words) :], np.cumsum(counts), 0
    )
    return encoded.dictionary, token_ids, counts + 1


def _hash_suffixes(words: pa.StringArray) -> np.ndarray:
    data, offsets = arrays.get_utf8_buffers(words)
    lengths = np.minimum(np.diff(offsets), _SUFFIX_BYTES)
    return (
        arrays.hash_spans(data, offsets[1:] - lengths, lengths) % SUFFIX_BUCKETS
    ).astype(np.int32)


def _build_vocabulary(texts: DataFrame) -> DataFrame:
    """Return each ``word`` with its suffix bucket (``ending``) and ``count``.

    The number of aggregation shards scales with the input size.
    """
    with limit_task_size(texts):
        shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        count_fn = partial(_count_words, shards=shards)
        return Scratch("vocabulary").write(
            map_batches(texts, count_fn, "shard long, words string, counts array<int>")
            .groupBy("shard")
            .applyInArrow(_merge_word_counts, "word string, ending int, count long")
        )


def _count_words(batches: Iterator[pa.RecordBatch], shards: int) -> Iterator[Columns]:
    blocks = (
        pa.concat_arrays([_words(texts)[0], pa.repeat(END_TOKEN, len(texts))])
        for _, texts in iter_text_blocks(batches, _BLOCK_BYTES)
    )
    for tokens in _buffer_token_blocks(blocks):
        words, counts = pa.chunked_array(tokens).value_counts().flatten()
        yield partition_words(words, counts.cast(pa.int32()).to_numpy(), shards)


def _merge_word_counts(counts: pa.Table) -> pa.Table:
    encoded = unpack_words(counts["words"]).flatten().dictionary_encode()
    totals = np.bincount(encoded.indices, pc.list_flatten(counts["counts"])).astype(
        np.int64
    )
    return pa.table(
        {
            "word": encoded.dictionary,
            "ending": _hash_suffixes(encoded.dictionary),
            "count": totals,
        }
    )


def _buffer_token_blocks(blocks: Iterator[Sized]) -> Iterator[list]:
    """Buffer blocks for counting, flushing at ``_TOKENS_PER_FLUSH`` tokens and at end of input."""
    pending = []
    for tokens in blocks:
        pending.append(tokens)
        if sum(map(len, pending)) >= _TOKENS_PER_FLUSH:
            yield pending
            pending.clear()
    if pending:
        yield pending


def _build_lexicon(ranked: DataFrame, min_count: int, words_in_memory: int) -> Lexicon:
    top_words = ranked.limit(1 + words_in_memory).toArrow()
    if not len(top_words):
        return Lexicon(pa.array([END_TOKEN]), np.zeros(1, np.int64), 1)
    words = top_words["word"].combine_chunks().cast(pa.string())
    counts = top_words["count"].to_numpy()
    return Lexicon(words, counts, 1 + int(np.sum(counts[1:] >= min_count)))


def _encode_texts(
    texts: DataFrame,
    lexicon: Lexicon,
    item_codes: np.ndarray,
    entries: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Encode each block of texts as one row, in the format ``_unpack_token_sequence`` reads.

    ``codes`` holds one code per token and ``totals`` holds partial sums per text, both computed
    from in-memory data only. ``found`` holds the ``entries`` for the block's distinct
    out-of-lexicon words, and ``rest`` holds their positions. Columns other than ``text`` are
    passed through as arrays.
    """
    broadcast_lookup = texts.sparkSession.sparkContext.broadcast((lexicon, item_codes))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for passthrough, block in iter_text_blocks(batches, _BLOCK_BYTES):
            passthrough_arrays = [
                arrays.to_list_array(column, [len(block)])
                for column in passthrough.columns
            ]
            yield *passthrough_arrays, *_encode_in_memory(
                block, *broadcast_lookup.value
            )

    passthrough_ddl = "".join(
        f"{name} array<{dtype}>, " for name, dtype in texts.drop("text").dtypes
    )
    schema = f"{passthrough_ddl}totals binary, codes binary, rest binary, words string"
    blocks = map_batches(
        texts.withColumn("text", sanitize_text()), encode_batches, schema
    )
    # Materialize the block IDs with the blocks so they stay stable across task retries.
    blocks = scratch.write(blocks.withColumn("block", F.monotonically_increasing_id()))
    return look_up_words(blocks, entries)


def _encode_in_memory(
    texts: pa.StringArray, lexicon: Lexicon, item_codes: np.ndarray
) -> Columns:
    """Encode a block as one row using only the lexicon, listing each out-of-lexicon word once."""
    dictionary, token_ids, token_counts = _tokenize_block(texts, lexicon)
    num_frequent = lexicon.frequent
    lexicon_size = len(lexicon.words)
    starts = arrays.counts_to_offsets(token_counts)[:-1]
    item_ids = np.r_[
        :num_frequent, num_frequent + _hash_suffixes(dictionary[num_frequent:])
    ]
    counts = np.pad(lexicon.counts, (0, len(dictionary) - lexicon_size))
    miss_positions = np.flatnonzero(token_ids >= lexicon_size)
    totals = {
        "n_tokens": token_counts,
        "n_known": np.add.reduceat((counts > 0)[token_ids], starts, dtype=np.int64),
        "by_count": np.add.reduceat(np.log10(counts + 1)[token_ids], starts),
    }
    misses = {
        "gap": np.diff(miss_positions, prepend=0),
        "word": token_ids[miss_positions] - lexicon_size,
    }
    misses = {name: arrays.narrowed(values) for name, values in misses.items()}
    parts = totals, {"code": item_codes[item_ids][token_ids]}, misses
    words = arrays.to_list_array(
        dictionary[lexicon_size:], [len(dictionary) - lexicon_size]
    )
    return *([arrays.pack_table(pa.table(part))] for part in parts), pc.binary_join(
        words, " "
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def _unpack_token_sequence(
    block: pa.RecordBatch, code_column: str
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Return a block's token codes, plus the positions and entries of out-of-lexicon tokens.

    A non-null value in an entry's ``code_column`` overrides the in-memory code. The sequence ends
    with an end token, so rolling it by one gives each text's first token an end token as context.
    """
    sequence = arrays.unpack_columns(block["codes"])[0].copy()
    deltas, word_indices = arrays.unpack_columns(block["rest"])
    positions = np.cumsum(deltas, dtype=np.int64)
    entries = unpack_entries(block["found"]).take(word_indices)
    sequence[positions] = pc.coalesce(
        entries[code_column], pa.array(sequence[positions])
    ).to_numpy()
    return sequence, positions, entries


def _count_batch_bigrams(
    batches: Iterator[pa.RecordBatch], shards: int
) -> Iterator[Columns]:
    for tokens in _buffer_token_blocks(
        _unpack_token_sequence(block, "item")[0] for block in _iter_blocks(batches)
    ):
        sequence = np.concatenate(tokens)
        yield count_bigrams(np.roll(sequence, 1), sequence, shards)


def _score_batches(
    batches: Iterator[pa.RecordBatch], log_steps: np.ndarray
) -> Iterator[Columns]:
    for block in _iter_blocks(batches):
        classes, positions, entries = _unpack_token_sequence(block, "class")
        token_counts, known_counts, log_count_sums = arrays.unpack_columns(
            block["totals"]
        )
        starts = arrays.counts_to_offsets(token_counts)[:-1]
        counts = entries["count"].fill_null(0).to_numpy()
        doc_indices = np.searchsorted(starts, positions, "right") - 1
        yield (
            block["doc_id"].flatten(),
            token_counts,
            known_counts
            + np.bincount(doc_indices[counts > 0], minlength=len(token_counts)),
            log_count_sums
            + np.bincount(doc_indices, np.log10(counts + 1), len(token_counts)),
            np.add.reduceat(log_steps[np.roll(classes, 1), classes], starts),
        )
