"""Tests for row coverage and checksums of the corpus jobs on the sample tables."""

import hashlib
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

from starmart.cli import build_parser
from starmart.jobs import get_module_jobs
from starmart.llm import queries
from tests.llm.corpora import collect_by_doc_id
from tests.llm.test_personal_data import find_reference_spans
from tests.support import bag


def column(source_dir, table_name, column_name):
    """Read a column into a dict keyed by the table's first column."""
    table = pq.read_table(f"{source_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column_name].to_pylist()))


def sha256(parts):
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


@pytest.fixture(scope="module")
def small_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.mark.parametrize(
    ("job", "label", "folds", "fold"),
    [
        (queries.run_toxicity_scores, "toxic", 3, 1),
        (queries.run_quality_scores, "quality", 5, 0),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, full_dir, job, label, folds, fold
):
    predictions = collect_by_doc_id(job(spark, full_dir))
    assert predictions.keys() == column(full_dir, "documents", "lang").keys()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % folds == fold)
        for n, row in predictions.items()
    )
    labels = column(full_dir, "labels", label)
    is_correct = [
        predictions[n].predicted == y
        for n, y in labels.items()
        if predictions[n].held_out
    ]
    assert np.mean(is_correct) > 0.97


def test_identifies_page_and_document_languages(spark, small_dir):
    predictions = queries.run_languages(spark, small_dir).collect()
    doc_languages = {
        row.doc_id: row.language for row in predictions if row.page_id is None
    }
    assert doc_languages == column(small_dir, "documents", "lang")
    pages = column(small_dir, "pages", "html")
    matches_declared = [
        f'lang="{row.language}"' in pages[row.page_id]
        for row in predictions
        if row.doc_id is None
    ]
    assert len(matches_declared) == len(pages) and np.mean(matches_declared) > 0.9


def test_token_checksums_match_reference_tokenizer(spark, small_dir, plain_ids):
    token_ids = {
        n: plain_ids(text) for n, text in column(small_dir, "documents", "text").items()
    }
    stored_docs = collect_by_doc_id(queries.run_token_files(spark, small_dir))
    assert {n: row.ids_crc32 for n, row in stored_docs.items()} == {
        n: crc32([*token_ids[n], 2]) for n in token_ids
    }
    pieces = queries.run_packed_pieces(spark, small_dir).collect()
    assert sum(piece.length for piece in pieces) == sum(
        row.n_tokens for row in stored_docs.values()
    )
    for piece in pieces:
        assert piece.ids_crc32 == crc32(
            [*token_ids[piece.doc_id], 0][piece.start :][: piece.length]
        )


def test_span_checksums_match_reference_patterns(spark, small_dir):
    pii_by_doc = collect_by_doc_id(queries.run_personal_data(spark, small_dir))
    for doc_id, text in column(small_dir, "documents", "text").items():
        spans = find_reference_spans(text)
        assert pii_by_doc[doc_id].base_sha256 == sha256(
            ":".join(map(str, span)) for span in spans
        )
        assert sum(pii_by_doc[doc_id][1:5]) == len(spans)


@pytest.mark.parametrize(
    ("job", "sql_file"),
    [
        (queries.run_contamination, "contamination.sql"),
        (queries.run_near_duplicates, "near_duplicate_groups.sql"),
    ],
)
def test_job_matches_reference_sql(spark, sample_dir, job, sql_file):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(
            Path(queries.__file__).with_name(sql_file).read_text("utf-8")
        )
        result_df = job(spark, sample_dir)
        assert (result_df.columns, bag(result_df)) == (
            expected.columns,
            bag(expected.fetchall()),
        )


def test_every_job_has_a_cli_command():
    jobs = get_module_jobs(queries)
    assert len(jobs) == 10
    for name, job in jobs.items():
        assert build_parser(jobs).parse_args([name, "folder"]).job is job
