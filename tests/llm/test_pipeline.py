"""End-to-end tests that each corpus pipeline stage processes the previous stage's output."""

from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpora import documents, generate_text
from tests.support import create_dataframe


def write_corpus(spark, directory, document_rows, benchmark_rows):
    pq.write_table(
        documents(spark, document_rows).toArrow(), directory / "documents.parquet"
    )
    benchmark_df = create_dataframe(spark, "item_id long, text string", benchmark_rows)
    pq.write_table(benchmark_df.toArrow(), directory / "benchmark.parquet")
    return str(directory)


def test_only_clean_masked_documents_are_packed(spark, tmp_path, pick, plain_ids):
    clean_texts = {n: generate_text(pick, 80) for n in range(40)} | {
        40: generate_text(pick, 30_000)
    }
    benchmark_text = generate_text(pick, 20)
    message_body = generate_text(pick, 30)
    rejected_texts = {
        50: None,
        51: "",
        52: "12 34 !!",
        53: clean_texts[0],
        54: f"{clean_texts[1]} {generate_text(pick, 2)}",
        55: f"{generate_text(pick, 50)} {benchmark_text}",
    }
    # The email address is synthetic.
    texts = [
        *(clean_texts | rejected_texts).items(),
        (60, f"{message_body} ann@shop.test"),
        (2, clean_texts[2]),
    ]
    rows = [(*row, "en", None) for row in [*texts, (None, generate_text(pick, 9))]]
    pieces_df = corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, rows, [(1, benchmark_text)])
    )

    tokens_by_doc = defaultdict(list)
    for piece in pieces_df.orderBy("start").collect():
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    expected = clean_texts | {60: f"{message_body} <EMAIL>"}
    assert tokens_by_doc == {
        doc_id: [*plain_ids(text), 0] for doc_id, text in expected.items()
    }


def test_keeps_all_documents_when_no_language_is_declared(spark):
    input_df = documents(spark, [(1, "some words"), (2, None)])
    assert corpus_pipeline.keep_known_languages(spark, input_df, "").count() == 2


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run_pipeline(
        spark, write_corpus(spark, tmp_path, [], [])
    ).isEmpty()
