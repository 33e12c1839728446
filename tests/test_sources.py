"""Tests that CSV and JDBC sources load completely, with the correct types and exactly once."""

import uuid
from datetime import datetime
from decimal import Decimal

import pytest
from starmart.ingest.pageview_files import run_load_pageview_csv
from starmart.plans.consolidate import run_consolidate_sources
from starmart.schemas import ITEMS, PAGEVIEWS, QUARANTINED_LINES
from starmart.sources.csv_files import parse_lines
from tests.messy_shop import CSV_HEADER, LARGEST_ID, SMALLEST_ID
from tests.support import bag, create_dataframe, collect_rows, run_with_restarts

DST_GAP_TIMESTAMP = datetime(2021, 3, 14, 2, 30, 0, 123456)

# Raw CSV lines mapped to their parsed values, or None if malformed. The errors are synthetic.
CSV_LINE_CASES = {
    "1,2024-02-29 23:59:59,2,/a": (1, datetime(2024, 2, 29, 23, 59, 59), 2, "/a"),
    '"-01","","",""': (-1, None, None, None),
    '1,,,"/a,""b"""': (1, None, None, '/a,"b"'),
    "1,,, $1\\ ": (1, None, None, " $1\\ "),
    '1,,,"' + '""x' * 50_000 + '"': (1, None, None, '"x' * 50_000),
    ",,,/a": None,
    "1,,": None,
    "1,,,/a,": None,
    '1,,,"/a': None,
    '1,,,/a"b': None,
    '"1,,,/a"': None,
    "1,,,/a\n2,,,/b": None,
    "1 ,,,/a": None,
    f"1,,{LARGEST_ID + 1},/a": None,
    "1,2023-02-29 00:00:00,,/a": None,
}


def test_csv_lines_are_validated_independently(spark):
    lines_df = create_dataframe(
        spark,
        "line_text string",
        [(line,) for line in [*CSV_LINE_CASES, "", CSV_HEADER]],
    )
    parsed_df = parse_lines(lines_df, PAGEVIEWS).select(
        "line_text", "is_valid", *PAGEVIEWS.columns
    )
    assert collect_rows(parsed_df) == [
        (line, values is not None, *(values or [None] * 4))
        for line, values in CSV_LINE_CASES.items()
    ]


@pytest.mark.parametrize("after_commit", [False, True])
def test_no_file_is_loaded_twice(spark, tmp_path, store, after_commit):
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    csv_contents = {
        "a.csv": f"\ufeff{CSV_HEADER}\r\n1,,,/a\r\nbroken\r\n",
        "b.csv": "1,,,/a\n2,,,/b",
    }
    for name, text in csv_contents.items():
        (csv_dir / name).write_bytes(text.encode())
        lines_df = run_with_restarts(
            lambda: run_load_pageview_csv(spark, csv_dir, store.location),
            after_commit=after_commit,
        )
    assert bag(lines_df.select("status", "pageview_url", "bad_line")) == bag(
        [
            *[("loaded", url, None) for url in ("/a", "/a", "/b")],
            ("rejected", None, "broken"),
        ]
    )
    ((file_name, _),) = collect_rows(store.table(QUARANTINED_LINES).read())
    assert file_name.endswith("/a.csv")


def test_bare_carriage_return_is_not_a_line_separator(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'2,,,/a\rb\n3,,,"/a\rb"\r\n')
    lines_df = run_load_pageview_csv(spark, tmp_path).select(
        "status", "pageview_url", "bad_line"
    )
    assert bag(lines_df) == bag(
        [("rejected", None, "2,,,/a\rb"), ("loaded", "/a\rb", None)]
    )


@pytest.fixture(scope="module")
def database(spark):
    """Return the JDBC URL and order items of an embedded Derby database. No port is opened."""
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    statement = java.sql.DriverManager.getConnection(
        f"{url};create=true"
    ).createStatement()
    statement.execute(
        "CREATE TABLE order_items (order_item_id BIGINT, order_id INT, product_id BIGINT,"
        " price_usd DECIMAL(10, 2), cogs_usd DECIMAL(10, 2), created_at TIMESTAMP, note CHAR(1))"
    )
    item_ids = [SMALLEST_ID, *range(120), *range(10**12, 10**12 + 38), LARGEST_ID]
    items = [
        (n, n % 3 or None, n, Decimal("-99999999.99"), None, DST_GAP_TIMESTAMP)
        for n in item_ids
    ]
    for n, order_id, *_ in items:
        statement.execute(
            f"INSERT INTO order_items VALUES ({n}, {order_id or 'NULL'}, {n}, -99999999.99, NULL,"
            f" '{DST_GAP_TIMESTAMP}', 'x')"
        )
    statement.execute(
        "CREATE TABLE catalogue (product_id DOUBLE, product_name VARCHAR(9), created_at TIMESTAMP)"
    )
    return url, items


def test_csv_and_jdbc_sources_are_consolidated_together(
    spark, database, empty_dir, tmp_path, store
):
    url, items = database
    csv_dir = tmp_path / "csv"
    csv_dir.mkdir()
    (csv_dir / "export.csv").write_text(f"{CSV_HEADER}\n1,,,/a\n1,,,/a\n2,,,/b\n")
    summary_df = run_consolidate_sources(
        spark,
        empty_dir,
        store.location,
        csv_exports={PAGEVIEWS.name: str(csv_dir)},
        databases={ITEMS.name: {"url": url, "ranges": 2}},
    )
    assert bag(summary_df.where("rows_read > 0")) == bag(
        [(PAGEVIEWS.name, 3, 2, 1), (ITEMS.name, len(items), len(items), 0)]
    )
    assert bag(store.table(ITEMS).read()) == bag(items)
