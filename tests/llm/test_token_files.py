"""Tests for token files: exact round trips, ordering and selective reads."""

import os
from itertools import accumulate

import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from starmart.llm.token_files import (
    read_shard_index,
    read_token_files,
    write_token_files,
)
from tests.llm.corpora import documents, generate_text
from tests.support import physical_plan, collect_rows


def test_round_trip_preserves_token_ids_and_order(
    spark, large_table_plans, tmp_path, pick, tokenizer_file, plain_ids
):
    fragments = [
        "<|endoftext|>",
        "'s",
        "word",
        "é",
        "😀",
        "\r\n",
        *"   \n\n\t7.<\x1c\x85\xa0　\0",
    ]
    texts = [
        "".join(pick.choices(fragments, k=pick.randrange(30))) for _ in range(2_000)
    ]
    texts += [None, "", generate_text(pick, 50_000), "x" * 20_000]
    rows = sorted(zip(pick.sample(range(-(2**40), 2**40), len(texts)), texts))
    edge_case_rows = [rows[0], (None, "no id"), (rows[1][0], None)]
    write_token_files(
        documents(spark, rows[::-1] + edge_case_rows), str(tmp_path), tokenizer_file, 2
    )

    token_ids = [[*plain_ids(text), 2] for _, text in rows]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = [
        (row[0], offset, len(doc_tokens), doc_tokens)
        for row, offset, doc_tokens in zip(rows, offsets, token_ids)
    ]
    assert sorted(collect_rows(read_token_files(spark, str(tmp_path)))) == expected

    shard_files = sorted(tmp_path.glob("shards/*.orc"))
    assert len(shard_files) == read_shard_index(spark, str(tmp_path)).count() > 1
    stored_doc_ids = [
        doc_id
        for file in shard_files
        for doc_id in orc.read_table(file)["doc_id"].to_pylist()
    ]
    assert stored_doc_ids == [row[0] for row in rows]


def test_files_have_stripes_row_indexes_and_bloom_filters(
    spark, tmp_path, pick, tokenizer_file
):
    rows = [(2 * i, generate_text(pick, 40)) for i in range(6_000)]
    write_token_files(
        documents(spark, rows), str(tmp_path), tokenizer_file, 2, stripe_bytes=2**16
    )
    orc_file = orc.ORCFile(min(tmp_path.glob("shards/*.orc")))
    assert orc_file.nstripes > 1
    assert (orc_file.row_index_stride, orc_file.file_version) == (1_000, "0.12")

    def count_scanned_rows(doc_id):
        filtered_df = spark.read.orc(f"{tmp_path}/shards").where(f"doc_id = {doc_id}")
        filtered_df.collect()
        scan = filtered_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3_000) <= 1_024
    assert count_scanned_rows(3_001) == 0
    subset_df = read_token_files(spark, str(tmp_path), [10, 11, 12])
    assert "In(doc_id, [10,11,12])" in physical_plan(subset_df)
    assert [row[0] for row in collect_rows(subset_df)] == [10, 12]


def test_other_tokenizer_types_receive_unsplit_text(spark, tmp_path):
    word_bpe_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(
        documents(spark, [(1, "Two  Words\n")]), str(tmp_path), word_bpe_file, 9
    )
    expected = Tokenizer.from_file(word_bpe_file).encode(
        "Two  Words\n", add_special_tokens=False
    )
    assert read_token_files(spark, str(tmp_path)).first().ids == [*expected.ids, 9]


def test_empty_input_writes_empty_store_and_overwrite_fails(
    spark, tmp_path, tokenizer_file
):
    write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)
    assert read_token_files(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_files(documents(spark, []), str(tmp_path), tokenizer_file, 2)
