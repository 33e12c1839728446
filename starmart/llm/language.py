"""Bayesian language identification that combines text with its metadata.

A row's posterior is the product of four factors: the likelihoods of its text, declared language
and domain suffix, and the prior of its host. That prior is the language distribution of the
host's other rows, smoothed hierarchically towards the rest of its domain, the rest of its suffix
and the rest of the corpus. The text likelihood dominates for long texts, while short texts are
classified mainly by their metadata and host prior.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.arrays import to_list_array
from starmart.llm.corpus import let, deduplicate_by_id, exclude_documents_by_id
from starmart.llm.language_profiles import UNDETERMINED, LanguageProfiles
from starmart.llm.tasks import in_small_batches, map_texts
from starmart.operators.joins import skew_join
from starmart.sinks.scratch import Scratch

MIN_CONFIDENCE = 0.99
# Likelihood ratios in favour of the declared language and the country suffix's language.
DECLARED_ODDS = 20.0
SUFFIX_ODDS = 5.0
# Pseudo-count, in rows, that weights each level's prior against the counts of the level below.
PRIOR_ROWS = 5.0

# Selected country-code suffixes, grouped by primary language.
COUNTRY_SUFFIXES = {
    "de": ("at", "de"),
    "en": ("au", "ie", "nz", "uk", "us"),
    "es": ("ar", "cl", "es", "mx", "pe"),
    "fr": ("fr",),
    "it": ("it",),
    "ja": ("jp",),
    "ko": ("kr",),
    "nl": ("nl",),
    "pl": ("pl",),
    "pt": ("br", "pt"),
    "ru": ("ru",),
    "sv": ("se",),
    "tr": ("tr",),
    "zh": ("cn", "tw"),
}

_MIN_PRIOR = 1e-4
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*+://|//)?(?:[^/?#@]*+@)?([^/?#:]*+)"
# Second-level public suffixes under country codes, such as "co.uk".
_SECOND_LEVEL_SUFFIX_PATTERN = r"\.(ac|co|com|edu|gov|net|org)\.[a-z]{2}$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([\w-]+)"""
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
)
_MARKUP_PATTERN = r"<[^<>]*+>|&#?\w++;"


def extract_page_evidence(pages: DataFrame) -> DataFrame:
    """Extract ``page_id``, visible ``text``, ``declared`` language and ``host`` from web pages."""
    text = F.regexp_replace(
        F.regexp_replace("html", _BOILERPLATE_PATTERN, " "), _MARKUP_PATTERN, " "
    )
    return pages.select(
        "page_id",
        text.alias("text"),
        _extract_primary_subtag(F.regexp_extract("html", _HTML_LANG_PATTERN, 1)).alias(
            "declared"
        ),
        F.regexp_extract(F.lower(F.trim("url")), _HOST_PATTERN, 1).alias("host"),
    )


def extract_document_evidence(documents: DataFrame) -> DataFrame:
    """Extract evidence from documents, using ``lang`` as ``declared`` and ``source`` as ``host``."""
    declared = _extract_primary_subtag(F.col("lang")).alias("declared")
    return documents.select("doc_id", "text", declared, F.lower("source").alias("host"))


@in_small_batches
def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    keys: Sequence[str],
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Return each row's ``keys``, most likely ``language``, ``confidence`` and ``accepted`` flag.

    ``evidence`` has ``text``, ``declared`` and ``host``; the output's ``text_language`` is the
    text-only prediction. A row is accepted if a known language reaches ``min_confidence``. Texts
    are not truncated, and those without letters, including null or empty ones, are ``und``. Null
    or unknown declared languages are ignored, and rows without a host are treated as one host.
    Ties resolve to ``und``, then alphabetically. Each input row produces one output row, and
    other columns are ignored.
    """
    languages = profiles.languages
    broadcast_profiles = evidence.sparkSession.sparkContext.broadcast(profiles)

    def score_texts(texts: pa.StringArray) -> tuple:
        scores, letter_bytes = broadcast_profiles.value.log_likelihoods(texts)
        return (
            to_list_array(scores.ravel(), np.full(len(texts), len(languages))),
            letter_bytes > 0,
        )

    df = evidence.select(F.struct(*keys).alias("keys"), "declared", "host", "text")
    df = map_texts(
        df.fillna({"host": ""}), score_texts, "text array<double>, readable boolean"
    )
    df = (
        Scratch("likelihoods")
        .write(df)
        .withColumn(
            "own",
            _boost_hinted_language(
                F.col("text"), languages, F.col("declared"), DECLARED_ODDS
            ),
        )
    )
    host_priors = Scratch("host-priors").write(_compute_host_priors(df, languages))
    prior = _dirichlet_smooth(F.col("around"), F.col("in_host"), _softmax(F.col("own")))
    logits = F.zip_with(
        "own", prior, lambda score, prob: score + F.log(prob + _MIN_PRIOR)
    )
    posterior = _softmax(
        _boost_hinted_language(logits, languages, F.col("suffix_language"), SUFFIX_ODDS)
    )
    language = F.col("language")
    confidence = F.col("confidence")
    return (
        skew_join(df, host_priors, "host")
        .withColumn(
            "posterior", F.when(F.col("readable"), posterior).otherwise(F.lit([1.0]))
        )
        .select(
            "keys.*",
            _argmax_language(F.col("posterior"), languages).alias("language"),
            F.array_max("posterior").alias("confidence"),
            _argmax_language(F.col("text"), languages).alias("text_language"),
        )
        .withColumn(
            "accepted", (language != UNDETERMINED) & (confidence >= min_confidence)
        )
    )


def filter_by_language(
    documents: DataFrame,
    profiles: LanguageProfiles,
    languages: Sequence[str] | None = None,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Keep documents accepted in one of ``languages`` (any by default), preserving all columns.

    Rows with a null ``doc_id`` are dropped. For duplicate ids, the greatest text is classified.
    """
    documents = deduplicate_by_id(documents)
    predictions = identify_languages(
        extract_document_evidence(documents), profiles, ["doc_id"], min_confidence
    )
    is_target_language = F.col("language").isin(list(languages or profiles.languages))
    return exclude_documents_by_id(
        documents, predictions.where(~(F.col("accepted") & is_target_language))
    )


def _compute_host_priors(df: DataFrame, languages: Sequence[str]) -> DataFrame:
    """Compute each host's soft counts (``in_host``), prior (``around``) and suffix language.

    Each row contributes its posterior given its text and declared language. Each level excludes
    the counts of the level below it to avoid double counting.
    """
    sums = [
        F.coalesce(F.sum(F.col("votes")[i]), F.lit(0.0)) for i in range(len(languages))
    ]
    soft_counts = df.select(
        "host", F.when(F.col("readable"), _softmax(F.col("own"))).alias("votes")
    )
    hosts = (
        Scratch("host-votes")
        .write(soft_counts.groupBy("host").agg(F.array(*sums).alias("votes")))
        .withColumn("domain", _extract_registered_domain(F.col("host")))
        .withColumn("suffix", F.regexp_extract("host", r"\.([^.]+)$", 1))
    )
    corpus_counts = hosts.select(F.array(*sums)).scalar()
    level_counts = hosts.withColumnRenamed("votes", "in_host").withColumn(
        "in_corpus", corpus_counts
    )
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(F.array(*sums).alias(f"in_{level}"))
        level_counts = skew_join(level_counts, totals, level, keys_like=hosts)
    prior = F.lit([1 / len(languages)] * len(languages))
    for parent_col, child_col in pairwise(
        ["in_corpus", "in_suffix", "in_domain", "in_host"]
    ):
        prior = _dirichlet_smooth(prior, F.col(parent_col), F.col(child_col))
    suffix_language = _infer_suffix_language(F.col("suffix")).alias("suffix_language")
    return level_counts.select(
        "host", "in_host", prior.alias("around"), suffix_language
    )


def _extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain from a hostname."""
    last_three, last_two = (
        F.substring_index(host, ".", -num_labels) for num_labels in (3, 2)
    )
    return F.when(host.rlike(_SECOND_LEVEL_SUFFIX_PATTERN), last_three).otherwise(
        last_two
    )


def _dirichlet_smooth(prior: Column, counts: Column, excluded: Column) -> Column:
    """Return the Dirichlet posterior mean given ``prior`` and ``counts`` minus ``excluded``."""
    remaining = F.zip_with(
        counts, excluded, lambda total, part: F.greatest(total - part, F.lit(0.0))
    )
    return _normalize(
        F.zip_with(remaining, prior, lambda count, prob: count + PRIOR_ROWS * prob)
    )


def _boost_hinted_language(
    logits: Column, languages: Sequence[str], hint: Column, odds: float
) -> Column:
    def add_log_odds(logit: Column, language: Column) -> Column:
        return logit + F.when(language == hint, math.log(odds)).otherwise(0.0)

    return F.zip_with(logits, F.lit(list(languages)), add_log_odds)


def _infer_suffix_language(suffix: Column) -> Column:
    return F.coalesce(
        *[F.when(suffix.isin(*tlds), tag) for tag, tlds in COUNTRY_SUFFIXES.items()]
    )


def _softmax(logits: Column) -> Column:
    def shifted_exp(logits: Column) -> Column:
        return let(
            F.array_max(logits),
            lambda max_logit: F.transform(logits, lambda x: F.exp(x - max_logit)),
        )

    return _normalize(let(logits, shifted_exp))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(weights: Column) -> Column:
        return F.aggregate(
            weights,
            F.lit(0.0),
            lambda acc, weight: acc + weight,
            lambda total: F.transform(weights, lambda weight: weight / total),
        )

    return let(weights, divide_by_sum)


def _argmax_language(scores: Column, languages: Sequence[str]) -> Column:
    position = F.array_position(scores, F.array_max(scores)).cast("int")
    return F.element_at(F.lit(list(languages)), position)


def _extract_primary_subtag(tag: Column) -> Column:
    """Extract the primary language subtag from a tag such as ``en-GB``, or null if it has none."""
    return F.nullif(
        F.regexp_extract(F.lower(F.trim(tag)), "^([a-z]{2,3})(?:$|[-_])", 1), F.lit("")
    )
