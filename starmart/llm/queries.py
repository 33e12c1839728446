"""Corpus jobs that each apply one operator to a directory's tables and return per-row results.

The source directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id,
quality, toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
(vec_id, embedding). Large outputs such as token ids and lists are reported as checksums, which
makes two runs cheap to compare.
"""

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.class_model import fit_class_model, score_texts
from starmart.llm.corpus import in_fold, read_table
from starmart.llm.decontamination import measure_contamination
from starmart.llm.language import (
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from starmart.llm.language_profiles import fit_language_profiles
from starmart.llm.near_duplicates import find_near_duplicates
from starmart.llm.neighbours import nearest_neighbours
from starmart.llm.packing import CAPACITY, pack_documents
from starmart.llm.personal_data import BASE_KINDS, find_personal_data
from starmart.llm.quality import fit_quality_model, score_quality
from starmart.llm.tasks import Columns, map_batches
from starmart.llm.token_files import read_token_files, write_token_files
from starmart.llm.tokenizing import get_default_tokenizer_file
from starmart.llm.toxicity import fit_toxicity_model, score_toxicity
from starmart.operators.frames import union_all
from starmart.sinks.scratch import create_scratch_dir


def run_toxicity_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score all documents for toxicity, holding out a third of the labels from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(3, 1)
    model = fit_toxicity_model(
        documents, read_table(spark, source_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_toxicity(documents, model), held_out, threshold)


def run_quality_scores(
    spark: SparkSession, source_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score all documents for quality, holding out a fifth of the labels from training."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_quality_model(
        documents, read_table(spark, source_dir, "labels").where(~held_out)
    )
    return _select_predictions(score_quality(documents, model), held_out, threshold)


def run_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identify the language of every web page and every document.

    Language profiles are fitted on the documents. Each row has either ``doc_id`` or ``page_id``.
    """
    documents = extract_document_evidence(read_table(spark, source_dir, "documents"))
    corpus = union_all(
        [documents, extract_page_evidence(read_table(spark, source_dir, "pages"))]
    )
    return identify_languages(
        corpus, fit_language_profiles(documents), ["doc_id", "page_id"]
    )


def run_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    return find_near_duplicates(read_table(spark, source_dir, "documents"))


def run_text_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score all documents with a class-based language model trained on six of seven folds."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(7, 2)
    model = fit_class_model(documents.where(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def run_nearest_neighbours(
    spark: SparkSession, source_dir: str, k: int = 5, query_stride: int = 50
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_stride``."""
    vectors = read_table(spark, source_dir, "embeddings")
    neighbours = nearest_neighbours(
        vectors, vectors.where(F.col("vec_id") % query_stride == 0), k
    )
    return neighbours.orderBy("query_id", "rank")


def run_packed_pieces(
    spark: SparkSession,
    source_dir: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    capacity: int = CAPACITY,
) -> DataFrame:
    """Pack all documents into sequences with little padding, and report each piece's position."""
    documents = read_table(spark, source_dir, "documents")
    pieces = pack_documents(
        documents, tokenizer_file or get_default_tokenizer_file(), end_id, capacity
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def run_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words that overlap the benchmark and the matched benchmark items per document."""
    report = measure_contamination(
        read_table(spark, source_dir, "documents"),
        read_table(spark, source_dir, "benchmark"),
    )
    item_ids_csv = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def run_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count and locate email and IP addresses, card and phone numbers, and other personal data."""
    detections = find_personal_data(read_table(spark, source_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    return detections.select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        F.sha2(serialize_spans(filter_spans(*BASE_KINDS)), 256).alias("base_sha256"),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def run_token_files(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write the token ids of all documents to ORC files, then read them back and checksum them."""
    location = output_dir or create_scratch_dir(spark, "tokens").location
    documents = read_table(spark, source_dir, "documents")
    write_token_files(
        documents, location, tokenizer_file or get_default_tokenizer_file(), end_id
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long"
    return map_batches(read_token_files(spark, location), _with_checksums, schema)


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def _with_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        id_arrays = batch["ids"].to_numpy(zero_copy_only=False)
        yield *batch.drop_columns("ids").columns, [
            zlib.crc32(ids.astype("<u4")) for ids in id_arrays
        ]
