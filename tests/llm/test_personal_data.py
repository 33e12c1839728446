"""Tests for PII detection and masking, using plain regexes as a reference. All PII is synthetic."""

import re

from starmart.llm.personal_data import (
    BASE_KINDS,
    find_personal_data,
    mask_personal_data,
)
from tests.llm.corpora import collect_by_doc_id, documents
from tests.support import bag, physical_plan, collect_rows

CARD = "4111 1111 1111 1111"
IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(text):
    return [int(char) for char in text if char.isdigit()]


def is_card(text):
    luhn_terms = [
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(reversed(extract_digits(text)))
    ]
    return 12 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_spark_spans(spark, texts):
    rows_by_id = collect_by_doc_id(
        find_personal_data(documents(spark, enumerate(texts)))
    )
    return [rows_by_id[doc_id].spans for doc_id in range(len(texts))]


def test_base_spans_match_reference_patterns(spark, pick):
    fragments = [
        CARD,
        "a@b.c",
        "+1 (555) 010-0199",
        "10.0.0.1",
        "0255.",
        "256",
        "😀é",
        *"@.-+_ \n07x",
    ]
    texts = [
        "".join(pick.choices(fragments, k=pick.randrange(25))) for _ in range(1_500)
    ]
    for text, spans in zip(texts, find_spark_spans(spark, texts)):
        assert [
            span[:3] for span in spans if span.kind in BASE_KINDS
        ] == find_reference_spans(text), text


def test_extended_pii_kinds_are_validated_by_checksum_and_context(spark):
    expected = {
        f"pay {IBAN} today": ["iban"],
        f"pay {IBAN[:-1]}3 today": [],
        "routing 011000015": ["routing_number"],
        "routing 011000016": [],
        "item 011000015": [],
        "SSN 219-09-9999": ["ssn"],
        "invoice 219-09-9999": [],
        "call (555) 010-0199": ["local_phone"],
        'token = "made0up0for0the0test0only"': ["secret"],
        "page made0up0for0the0test0only": [],
    }
    kinds = [
        [span.kind for span in spans]
        for spans in find_spark_spans(spark, list(expected))
    ]
    assert dict(zip(expected, kinds)) == expected


def test_masks_iban_and_card_numbers_with_trailing_text(spark):
    expected = {
        "BE68 5390 0754 7034 BIC MADEUPXX": "<IBAN> BIC MADEUPXX",
        "AT611904300234573201 EUR 20": "<IBAN> EUR 20",
        "BE68 5390 0754 7035 BIC": "BE68 5390 0754 7035 BIC",
        f"card {CARD} 12/29 123, thanks": "card <CARD_DETAILS>, thanks",
        f"card {CARD[:-1]}2 12/29": f"card {CARD[:-1]}2 12/29",
        f"row {CARD} 12": f"row {CARD} 12",
    }
    masked_df = mask_personal_data(documents(spark, enumerate(expected)))
    assert collect_rows(masked_df.select("text")) == [
        (text,) for text in expected.values()
    ]


def test_context_adjusts_score_without_dropping_base_spans(spark):
    spans_per_text = find_spark_spans(
        spark, [f"Visa: {CARD}", CARD, f"{CARD} is the order"]
    )
    assert [span.score for (span,) in spans_per_text] == [1.0, 0.65, 0.3]


def test_handles_long_repetitive_text_and_many_spans(spark):
    texts = ["a" * 300_000 + " @", "1" * 300_000, "1-" * 100_000, "é a@b.c" * 20_000]
    *empty_results, email_spans = find_spark_spans(spark, texts)
    assert empty_results == [[], [], []]
    assert [span.start for span in email_spans] == list(range(2, 140_000, 7))


def test_masks_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        f"😀 a@b.org\N{BOM}é {CARD}.": "😀 <EMAIL>\N{BOM}é <CARD>.",
        "x@10.0.0.1 or +4111 1111 1117": "<EMAIL> or <PHONE>",
        "a@b.c, " * 600: "<EMAIL>, " * 600,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    input_df = documents(spark, [(None, text, "en") for text in expected])
    masked_df = mask_personal_data(input_df)
    assert masked_df.columns == input_df.columns
    assert collect_rows(masked_df.select("text", "lang")) == [
        (text, "en") for text in expected.values()
    ]


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(None, None), (1, ""), (1, "")]
    span_counts_df = find_personal_data(documents(spark, rows)).selectExpr(
        "doc_id", "size(spans)"
    )
    assert bag(span_counts_df) == bag([(None, 0), (1, 0), (1, 0)])
    assert find_personal_data(documents(spark, [])).isEmpty()


def test_detection_uses_no_python_udfs_or_shuffles(spark):
    plan = physical_plan(
        find_personal_data(spark.range(9).selectExpr("id doc_id", "hex(id) text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
