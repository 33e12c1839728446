"""Detect and mask personal data (PII) using only Spark built-in functions.

Regular expressions find candidate spans, checksums and range checks validate them, and context
words raise or lower their score. All processing is row-local, so there is no shuffle. The patterns
do not backtrack and no step rescans the text per span, so runtime is linear in text length.
"""

import codecs
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.corpus import let, sanitize_text

CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35
MIN_SCORE = 0.5
SPAN_FIELDS = ("kind", "start", "end", "score")

_SCAN_BLOCK_SIZE = 256
_UTF32_WIDTH = 4
_CARD_WORDS = "card|credit|debit|visa|mastercard|amex|cvv|karte|carte|tarjeta"
_OTHER_NUMBER_WORDS = "isbn|imei|order|tracking|serial"

# Countries whose IBAN ends with a full group of four, keyed by IBAN length. The length is the
# only way to separate such an IBAN from a following uppercase word, such as "BIC".
_FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}


def _build_iban_pattern() -> str:
    group = "(?: ?[A-Z0-9]{4})"
    account_patterns = [
        f"(?<=(?:{countries})..){group}{{{length // 4 - 1}}}"
        for length, countries in _FULL_GROUP_IBANS.items()
    ]
    account_patterns.append(f"{group}{{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"[A-Z](?<!\w.)[A-Z][0-9]{{2}}(?:{'|'.join(account_patterns)})(?!\w)"


def _extract_digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _sum_digits(digits: Column, term_fn: Callable[[Column, Column], Column]) -> Column:
    terms = F.transform(
        F.split(digits, ""), lambda digit, i: term_fn(digit.cast("int"), i)
    )
    return _sum_array(terms)


def _sum_array(values: Column) -> Column:
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value)


def _passes_luhn(match: Column) -> Column:
    def luhn_term(digit: Column, index_from_right: Column) -> Column:
        return F.when(index_from_right % 2 == 0, digit).otherwise(
            2 * digit - 9 * (digit > 4).cast("int")
        )

    checksum = _sum_digits(F.reverse(_extract_digits(match)), luhn_term)
    return F.length(_extract_digits(match)).between(12, 19) & (checksum % 10 == 0)


def _passes_mod_97(match: Column) -> Column:
    compact = F.replace(match, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    digits = F.array_join(
        F.transform(F.split(rotated, ""), lambda char: F.conv(char, 36, 10)), ""
    )
    remainder = F.aggregate(
        F.split(digits, ""),
        F.lit(0),
        lambda acc, digit: (10 * acc + digit.cast("int")) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def _passes_routing_checksum(match: Column) -> Column:
    return (
        _sum_digits(match, lambda digit, i: digit * F.lit([3, 7, 1])[i % 3]) % 10 == 0
    )


def _has_valid_octets(match: Column) -> Column:
    octet_pattern = "^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9]?)$"
    return F.forall(F.split(match, r"\."), lambda octet: octet.rlike(octet_pattern))


def _has_phone_length(match: Column) -> Column:
    return F.length(_extract_digits(match)).between(9, 15)


def _is_valid_ssn(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000")


def _mixes_letters_and_digits(match: Column) -> Column:
    return match.rlike("[0-9]") & match.rlike("[A-Za-z]")


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of personal data.

    ``pattern`` finds leftmost, non-overlapping candidates in texts containing the substring
    ``needs``, and candidates that fail ``confirm`` are dropped. A ``supporting`` context word
    raises ``score`` and an ``opposing`` one lowers it. ``base`` kinds bypass the score threshold.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    supporting: str
    opposing: str
    needs: str = ""
    base: bool = False


RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        F.isnotnull,
        score=0.8,
        supporting="e-?mail|mailto|contact|write|reply",
        opposing="ssh|scp|git|npm",
        needs="@",
        base=True,
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _has_valid_octets,
        score=0.6,
        supporting="ip|ipv4|address|host|server|client|login",
        opposing="version|release|build|section",
        base=True,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        _passes_luhn,
        score=0.65,
        supporting=_CARD_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
        base=True,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        _has_phone_length,
        score=0.65,
        supporting="phone|tel|call|mobile|fax|telefon|téléphone|teléfono",
        opposing="total|sum|balance|latitude|longitude",
        needs="+",
        base=True,
    ),
    # A card number directly followed by its expiry date or security code fails the checksum as a
    # whole, so validate only the first sixteen digits.
    Recognizer(
        "card_details",
        r"[2-6](?<!\w.)[0-9]{3}(?:[ -]?[0-9]{4}){3}(?: [0-9]{2,4}(?:/[0-9]{2,4})?){1,2}(?!\w)",
        lambda match: _passes_luhn(F.left(_extract_digits(match), F.lit(16))),
        score=0.3,
        supporting=_CARD_WORDS,
        opposing=_OTHER_NUMBER_WORDS,
    ),
    Recognizer(
        "iban",
        _build_iban_pattern(),
        _passes_mod_97,
        score=0.8,
        supporting="iban|account|bank|transfer|konto|compte|cuenta",
        opposing="tracking|serial|sku",
    ),
    Recognizer(
        "routing_number",
        r"[0-9](?<![\w.+-].)[0-9]{8}(?![\w-])",
        _passes_routing_checksum,
        score=0.3,
        supporting="routing|aba|bank|wire",
        opposing="order|invoice|serial",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        _is_valid_ssn,
        score=0.5,
        supporting="ssn|social|security|taxpayer",
        opposing="order|invoice|part|serial",
        needs="-",
    ),
    Recognizer(
        "local_phone",
        r"(?<![\w+-])(?<![0-9][ .])(?:\([0-9]{3}\) ?|[0-9]{3}[ -])[0-9]{3}-[0-9]{4}(?![\w-])",
        _has_phone_length,
        score=0.3,
        supporting="phone|tel|call|mobile|fax",
        opposing="order|invoice|part|serial",
        needs="-",
    ),
    Recognizer(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        _mixes_letters_and_digits,
        score=0.3,
        supporting="token|secret|password|passwd|key|apikey|bearer|credentials?",
        opposing="commit|checksum|sha|md5|public",
    ),
)
BASE_KINDS = tuple(recognizer.kind for recognizer in RECOGNIZERS if recognizer.base)


def find_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, each with ``kind``, ``start``, ``end`` and ``score`` (0-1).

    Positions are zero-based code point offsets, and the end is exclusive. Spans are sorted by
    start, with ties broken by the order of ``recognizers``; spans of different kinds may overlap.
    Each input row produces one output row, including duplicates and rows with a null id. Null or
    empty texts have no spans, long texts are not truncated, and other columns are ignored.
    """
    spans = let(sanitize_text(), lambda text: _find_spans(text, recognizers, min_score))
    return documents.select("doc_id", spans.alias("spans"))


def mask_personal_data(
    documents: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each detected span with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one mask, named after the first. A null text stays null. All
    rows and other columns are preserved.
    """

    def mask_text(text: Column) -> Column:
        return let(
            _find_spans(text, recognizers, min_score),
            lambda spans: _mask_spans(text, spans),
        )

    return documents.withColumn("text", let(F.make_valid_utf8("text"), mask_text))


def _find_spans(
    text: Column, recognizers: Sequence[Recognizer], min_score: float
) -> Column:
    span_arrays = [
        _find_recognizer_spans(
            text, recognizer, order, 0 if recognizer.base else min_score
        )
        for order, recognizer in enumerate(recognizers)
    ]
    return F.transform(
        F.sort_array(F.concat(*span_arrays)),
        lambda span: F.struct(*[span[name].alias(name) for name in SPAN_FIELDS]),
    )


def _find_recognizer_spans(
    text: Column, recognizer: Recognizer, order: int, min_score: float
) -> Column:
    """Find one recognizer's spans, deriving offsets from the lengths of matches and gaps."""

    def locate_spans(matches: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )

        def build_span(end: Column, i: Column) -> Column:
            candidate = F.struct(
                (end - F.length(matches[i])).alias("start"),
                F.lit(order).alias("order"),
                end.alias("end"),
                F.lit(recognizer.kind).alias("kind"),
                _score_match(recognizer, gaps[i], gaps[i + 1]).alias("score"),
            )
            return F.when(recognizer.confirm(matches[i]), candidate)

        spans = F.transform(_prefix_scan(end_deltas, operator.add), build_span)
        return F.filter(spans, lambda span: span["score"] >= min_score)

    def matches_to_spans(matches: Column) -> Column:
        gaps = F.split(text, recognizer.pattern)
        return F.when(
            F.size(matches) > 0, let(gaps, lambda gaps: locate_spans(matches, gaps))
        )

    matches = F.regexp_extract_all(text, F.lit(recognizer.pattern), 0)
    spans = F.when(text.contains(recognizer.needs), let(matches, matches_to_spans))
    return F.coalesce(spans, F.array())


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context_size = F.lit(CONTEXT_CHARACTERS)
    context = F.concat_ws(
        " ", F.substr(before, -context_size), F.substr(after, F.lit(1), context_size)
    )

    def context_contains(words: str) -> Column:
        return context.rlike(rf"(?iu)(?<!\p{{L}})({words})(?!\p{{L}})").cast("int")

    evidence = context_contains(recognizer.supporting) - context_contains(
        recognizer.opposing
    )
    score = F.round(recognizer.score + CONTEXT_WEIGHT * evidence, 4)
    return F.greatest(F.lit(0.0), F.least(F.lit(1.0), score))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sum or maximum of a non-empty array of counts.

    Appending to an array copies it, so the values are scanned in blocks, each seeded with the
    result of the preceding blocks.
    """

    def scan(elements: Column, initial: Column) -> Column:
        return F.aggregate(
            elements,
            F.array(initial).cast("array<int>"),
            lambda acc, x: F.concat(acc, F.array(combine(F.element_at(acc, -1), x))),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.element_at(scan(block, F.lit(0)), -1)
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.zip_with(
            blocks,
            seeds,
            lambda block, seed: F.slice(scan(block, seed), 2, _SCAN_BLOCK_SIZE),
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def _mask_spans(text: Column, spans: Column) -> Column:
    """Mask the spans, slicing fixed-width UTF-32 by byte offset to avoid rescanning the text."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substr(
                utf32, _UTF32_WIDTH * start + 1, _UTF32_WIDTH * (end - start)
            )
            # The decoder strips one leading BOM, so prepend one to preserve any in the text.
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_gap_and_mask(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            mask = F.concat(F.lit("<"), F.upper(span["kind"]), F.lit(">"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), mask),
            )

        tail = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_gap_and_mask), ""), tail)

    max_ends = _prefix_scan(F.transform(spans, lambda span: span["end"]), F.greatest)
    masked_text = let(
        F.encode(text, "UTF-32"),
        lambda utf32: let(max_ends, lambda ends: rebuild_text(utf32, ends)),
    )
    return F.when(F.size(spans) > 0, masked_text).otherwise(text)
