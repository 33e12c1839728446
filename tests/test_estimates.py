"""Tests that sketches and Markov chain estimates match brute-force results within tolerance."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.analytics import journeys, sketches
from starmart.operators.absorption import compute_success_probability
from tests.support import create_dataframe, query_duckdb, collect_rows, written_plans

TRANSITION_SCHEMA = "state string, next_state string, succeeds boolean, count bigint"
PAGE_VIEWS_SQL = """
    select distinct *, split_part(pageview_url, '?', 1) as page
    from website_pageviews where columns(*) is not null
"""


def test_page_reach_approximates_exact_distinct_count(spark, any_dir):
    _, exact = query_duckdb(
        any_dir,
        f"""select page, period, count(distinct website_session_id)
            from ({PAGE_VIEWS_SQL}), unnest([strftime(created_at, '%Y-%m'), 'all']) periods (period)
            group by all""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_rows(sketches.run_approx_page_reach(spark, any_dir))
    }
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.04, abs=1
    )


def test_stored_sketches_merge_into_yearly_estimates(spark, store, sample_dir):
    sketches.run_approx_page_reach(spark, sample_dir, store.location)
    yearly_df = sketches.estimate_page_reach(
        store.table("page_reach_sketches").read(), F.year("month")
    )
    _, exact = query_duckdb(
        sample_dir,
        f"select page, year(created_at), count(distinct website_session_id) from ({PAGE_VIEWS_SQL})"
        " group by all",
    )
    estimates = {row[:2]: row[2] for row in collect_rows(yearly_df)}
    assert estimates == pytest.approx(
        {row[:2]: row[2] for row in exact}, rel=0.04, abs=1
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, any_dir):
    _, groups = query_duckdb(
        any_dir,
        """select year(created_at), primary_product_id, list(price_usd order by price_usd)
           from shop_orders where price_usd is not null group by all""",
    )
    result = collect_rows(sketches.run_approx_order_value_quantiles(spark, any_dir))
    estimates = {row[:2]: row[2:] for row in result}
    assert len(result) == len(groups)
    for year, product, prices in groups:
        count, *quantiles = estimates[year, product]
        assert count == len(prices)
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.001 * count + 1
            )


def compute_absorption_probabilities(transitions):
    """Compute each state's success probability by repeatedly squaring the transition matrix."""
    states = sorted({transition[0] for transition in transitions})
    index = {state: position for position, state in enumerate([False, True, *states])}
    matrix = np.diag([1.0, 1.0] + [0.0] * len(states))
    for state, next_state, succeeds, count in transitions:
        matrix[
            index[state], index[succeeds if next_state is None else next_state]
        ] += count
    for _ in range(60):
        matrix /= matrix.sum(axis=1, keepdims=True)
        matrix = matrix @ matrix
    return {state: matrix[index[state], index[True]] for state in states}


def test_page_order_probabilities_match_brute_force(spark, any_dir):
    _, views = query_duckdb(
        any_dir,
        f"select website_session_id, page from ({PAGE_VIEWS_SQL})"
        " order by created_at, website_pageview_id",
    )
    converted_sessions = set(
        query_duckdb(any_dir, "select website_session_id from shop_orders")[1]
    )
    pages_by_session = defaultdict(list)
    view_counts = defaultdict(int)
    for session, page in views:
        pages_by_session[session].append(page)
        view_counts[page] += 1
    transitions = [
        (page, next_page, (session,) in converted_sessions, 1)
        for session, pages in pages_by_session.items()
        for page, next_page in zip(pages, [*pages[1:], None])
    ]
    result = collect_rows(journeys.run_page_order_probability(spark, any_dir))
    assert {page: count for page, count, _ in result} == view_counts
    probabilities = {page: probability for page, _, probability in result}
    assert probabilities == pytest.approx(
        compute_absorption_probabilities(transitions), rel=1e-6, abs=0
    )


EDGE_CASE_TRANSITIONS = [
    ("kiosk a", "kiosk b", None, 10**9),
    ("kiosk b", "kiosk a", None, 10**9),
    ("kiosk b", "shop", None, 1),
    ("shop", "shop", None, 10**12),
    ("shop", None, True, 30),
    ("shop", None, False, 60),
    ("shop", "rare", None, 1),
    ("rare", "shop", None, 1),
    ("rare", "dead end", None, 80),
    ("dead end", "", None, 1),
    ("", "dead end", None, 1),
    ("", None, False, 50),
    ("entry", "rare", None, 1),
]


@pytest.mark.parametrize("block_size", [1, 2, 100])
def test_absorption_handles_high_weight_cycles_and_dead_ends(
    spark, large_table_plans, block_size
):
    result_df = compute_success_probability(
        create_dataframe(spark, TRANSITION_SCHEMA, EDGE_CASE_TRANSITIONS),
        block_size=block_size,
    )
    assert dict(collect_rows(result_df)) == pytest.approx(
        compute_absorption_probabilities(EDGE_CASE_TRANSITIONS), rel=2e-6, abs=0
    )


def test_absorption_solves_long_chains_in_few_iterations(spark):
    def build_chain(name, last_target, succeeds):
        states = [f"{name} {position}" for position in range(100)]
        return [(a, b, succeeds, 1) for a, b in zip(states, [*states[1:], last_target])]

    transitions = [
        *build_chain("back", "hub", None),
        *build_chain("won", None, True),
        *build_chain("lost", None, False),
    ]
    transitions += [
        ("hub", "back 0", None, 5),
        ("hub", "won 0", None, 1),
        ("hub", "lost 9", None, 3),
    ]
    with written_plans() as writes:
        result_df = compute_success_probability(
            create_dataframe(spark, TRANSITION_SCHEMA, transitions), block_size=20
        )
    assert len(writes) < 30
    assert dict(collect_rows(result_df)) == pytest.approx(
        compute_absorption_probabilities(transitions), rel=1e-9, abs=0
    )


def test_absorption_handles_large_graph_with_slowly_converging_cycles(spark):
    rng = np.random.default_rng(5)
    popular_pages = [f"busy {i}" for i in range(1_100)]
    transitions = [
        (page, str(target), None, 400)
        for page in popular_pages
        for target in rng.choice(popular_pages, 5)
    ]
    transitions += [
        (page, None, i % 9 == 0, 2_000) for i, page in enumerate(popular_pages)
    ]
    for name, succeeds in (("won", True), ("lost", False)):
        cycle = [f"{name} {i}" for i in range(6)]
        transitions += [(page, target, None, 60) for page in cycle for target in cycle]
        transitions += [
            (cycle[0], None, succeeds, 1),
            (popular_pages[0], cycle[1], None, 1),
        ]
    transitions += [("won 3", popular_pages[7], None, 1)]
    probabilities = dict(
        collect_rows(
            compute_success_probability(
                create_dataframe(spark, TRANSITION_SCHEMA, transitions)
            )
        )
    )
    assert probabilities == pytest.approx(
        compute_absorption_probabilities(transitions), rel=1e-6, abs=0
    )
    assert probabilities["lost 2"] == 0
