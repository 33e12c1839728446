"""Tests for sequence packing: token coverage, padding overhead and the LP relaxation."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from starmart.llm.cutting_stock import plan_patterns, solve_relaxation
from starmart.llm.packing import assemble_sequences, pack_documents
from tests.llm.corpora import documents, generate_text


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, "<u4").tolist()


def validate_sequences(pieces, expected_ids, capacity):
    """Assert that documents and sequences have no gaps, and return token IDs by sequence."""
    tokens_by_doc = defaultdict(list)
    tokens_by_sequence = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        assert piece.doc_tokens == len(expected_ids[piece.doc_id])
        tokens_by_doc[piece.doc_id] += unpack_token_ids(piece.ids)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == len(tokens_by_sequence[piece.sequence_id])
        assert piece.length == len(unpack_token_ids(piece.ids)) > 0
        tokens_by_sequence[piece.sequence_id] += unpack_token_ids(piece.ids)
    assert tokens_by_doc == expected_ids
    assert max(map(len, tokens_by_sequence.values())) <= capacity
    assert sorted(tokens_by_sequence) == list(range(len(tokens_by_sequence)))
    return tokens_by_sequence


def test_column_generation_improves_on_greedy_solution():
    # Greedy longest-first packing needs 1,100 sequences, but the pieces fit exactly into 900.
    demand = {51: 600, 27: 600, 26: 600, 23: 1_200}
    assert plan_patterns(demand, 100) == {(51, 26, 23): 600, (27, 27, 23, 23): 300}


def test_relaxation_reaches_known_fractional_optimum():
    pattern_counts = solve_relaxation({45: 97, 36: 610, 31: 395, 14: 211}, 100, gap=0)
    assert sum(pattern_counts.values()) == pytest.approx(452.25, abs=1e-3)


@pytest.mark.parametrize("pieces", [1, 300, 10**11])
def test_plan_meets_demand_exactly_and_stays_near_lp_bound(pieces):
    counts = np.random.default_rng(1).multinomial(pieces, np.full(199, 1 / 199))
    demand = +Counter(dict(enumerate(counts.tolist(), 1)))
    plan = plan_patterns(demand, 200)
    allocated = Counter()
    for pattern, num_sequences in plan.items():
        assert sum(pattern) <= 200
        allocated.update(
            {length: num_sequences * pattern.count(length) for length in pattern}
        )
    assert allocated == demand
    assert plan.total() <= sum(solve_relaxation(demand, 200).values()) + 5


def test_packs_every_token_exactly_once(
    spark, large_table_plans, pick, tokenizer_file, plain_ids
):
    texts = [generate_text(pick, pick.randrange(60)) for _ in range(300)]
    texts += [
        None,
        "",
        "a" + " a" * 62,
        generate_text(pick, 20_000),
        *[generate_text(pick, 8)] * 150,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, "no id")]
    pieces_df = pack_documents(documents(spark, rows), tokenizer_file, 0, capacity=64)
    expected = {doc_id: [*plain_ids(text), 0] for doc_id, text in enumerate(texts)}
    sequences = validate_sequences(pieces_df.collect(), expected, 64)
    assert sum(map(len, expected.values())) > 0.99 * 64 * len(sequences)

    assembled = assemble_sequences(pieces_df, pad_id=7, capacity=64).collect()
    assert {row.sequence_id: unpack_token_ids(row.ids) for row in assembled} == {
        sequence_id: ids if len(ids).bit_count() == 1 else ids + [7] * (64 - len(ids))
        for sequence_id, ids in sequences.items()
    }


@pytest.mark.parametrize(("max_padding", "needed"), [(1.0, 32), (0.1, 20)])
def test_splits_pieces_when_padding_exceeds_limit(
    spark, tokenizer_file, plain_ids, max_padding, needed
):
    text = "a" + " a" * 38
    input_df = documents(spark, enumerate([text] * 32))
    pieces = pack_documents(input_df, tokenizer_file, 0, 64, max_padding).collect()
    expected = dict.fromkeys(range(32), [*plain_ids(text), 0])
    assert len(validate_sequences(pieces, expected, 64)) == needed


def test_empty_input_returns_no_pieces(spark, tokenizer_file):
    assert pack_documents(documents(spark, []), tokenizer_file, 0).isEmpty()
