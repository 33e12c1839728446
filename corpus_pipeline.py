"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input
columns, including extra ones. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve
to the maximum text value. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.corpus import deduplicate_by_id, read_table
from starmart.llm.decontamination import drop_contaminated
from starmart.llm.language import extract_document_evidence, filter_by_language
from starmart.llm.language_profiles import UNDETERMINED, fit_language_profiles
from starmart.llm.near_duplicates import drop_near_duplicates
from starmart.llm.packing import pack_documents
from starmart.llm.personal_data import mask_personal_data
from starmart.llm.tokenizing import get_default_tokenizer_file
from starmart.sinks.scratch import Scratch

END_TOKEN_ID = 0


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labeled languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` or ``source`` is
    treated as missing evidence. If no document has a language label, filtering is skipped.
    """
    profiles = fit_language_profiles(extract_document_evidence(docs))
    if profiles.languages == (UNDETERMINED,):
        return deduplicate_by_id(docs)
    return filter_by_language(docs, profiles)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster. All null and blank texts are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Null and blank texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its type name and recompute ``n_chars``. Null texts remain null."""
    masked = mask_personal_data(deduplicate_by_id(docs))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per packed segment, with its token ids and their checksum.

    A null text produces only the end token.
    """
    segments = pack_documents(docs, get_default_tokenizer_file(), END_TOKEN_ID)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("pii", mask_private_spans),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch("corpus")
    for _, stage in STAGES:
        docs = scratch.advance(stage(spark, docs, sf_dir))
    return docs
