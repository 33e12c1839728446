"""Generate a small random e-commerce dataset with many data quality edge cases.

All people, addresses and malformed values are synthetic test data. Values are drawn from small
pools so that ties, duplicates, nulls, orphaned foreign keys and hot keys are all common.
"""

import random
from datetime import datetime, timedelta

from starmart import schemas
from starmart.schemas import TableSpec

LARGEST_ID, SMALLEST_ID = 2**63 - 1, -(2**63)
CSV_HEADER = ",".join(schemas.PAGEVIEWS.columns)

# Timestamps at the boundaries of the default reporting periods, years and daylight saving time.
BOUNDARY_TIMESTAMPS = [
    "2021-01-01",
    "2021-03-01",
    "2021-03-14 02:30:00",
    "2021-04-01",
    "2022-06-01",
    "2022-07-01",
    "2024-01-01",
    "2024-03-01",
    "2024-03-31",
    "2024-06-01",
    "2024-07-01",
    "2024-12-30",
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, -1, 1, 3_600, -86_400, -30 * 86_400)
]
URLS = ["/", "/bag", "/checkout/address", "/checkout/payment"] * 3
URLS += ["/Bag", "/bag ", "/bag?x=1", "", "?", "/thé", "/" + "long" * 130]
PRICES = ["0.00", "0.01", "-5.50", "9.99", "10.00", "10.00", "33.33", "99999999.99"]
TEXTS = [
    "ash",
    "Ash",
    " ash ",
    "ash\t",
    "\xa0ash",
    "åsh",
    "Ａ",
    "😀" * 16,
    "",
    "  ",
    "x" * 300,
]
EMAILS = [
    "a@example.com",
    " A@Example.com ",
    "é@example.com",
    "É@example.com",
    "none",
    "",
]
DEVICES = ["mobile", "desktop"] * 3 + ["tablet", "Mobile", "desktop "]
BAD_NUMBERS = ["12.0", "4.00E+09", "#N/A", "+7", "-", "\t7", "٧", str(LARGEST_ID + 1)]
BAD_TIMES = [
    "2023-02-29 10:00:00",
    "2023-01-01",
    "2023-01-01T10:00:00",
    "2023-1-1 1:00:00",
]
BAD_TIMES += [
    "2023-01-01 24:00:00",
    "2023-01-01 10:00:60",
    "0000-01-01 00:00:00",
    "45012.5833",
]
CSV_URLS = ["/", "", '""', '"/a,b"', '"/say ""hi"""', '""""', " /pad ", "/" + "ü" * 600]
BAD_CSV_URLS = ['"/open', '/in"side', '"/a"b', "/a,b", ' "/a"']


class _RandomValueGenerator(random.Random):
    def one_of(self, pool, nulls: float = 0.1):
        return None if self.random() < nulls else self.choice(pool)

    def parent(self, ids):
        """Return a foreign key: the first ID a third of the time, occasionally null or orphaned."""
        return ids[0] if self.random() < 1 / 3 else self.one_of([*ids, 404, 405])

    def time(self):
        boundary = self.one_of(BOUNDARY_TIMESTAMPS)
        return boundary and datetime.fromisoformat(boundary) + self.choice(TIME_OFFSETS)

    def with_copies(self, rows):
        rows = [*rows, *self.choices(rows, k=len(rows) // 5), *[rows[0]] * 6]
        return self.sample(rows, len(rows))

    def account(self, user_id):
        name_fields, address_fields = (
            tuple(self.one_of(TEXTS) for _ in range(n)) for n in (2, 3)
        )
        return (
            user_id,
            *name_fields,
            self.one_of([*EMAILS, *[f"{user_id}@example.com"] * 9]),
            *address_fields,
        )


def _ids(count: int) -> list[int]:
    return [*range(1, count - 2), 0, SMALLEST_ID, LARGEST_ID]


def generate_messy_shop(seed: int) -> dict[TableSpec, list[tuple]]:
    """Generate rows for every input table."""
    rng = _RandomValueGenerator(seed)
    user_ids = _ids(30)
    product_ids = _ids(9)
    session_ids = _ids(70)
    order_ids = _ids(140)
    items = [
        (
            item_id,
            rng.parent(order_ids),
            rng.parent(product_ids),
            rng.one_of(PRICES),
            rng.one_of(PRICES),
            rng.time(),
        )
        for item_id in _ids(300)
    ]
    accounts = [rng.account(user_id) for user_id in user_ids]
    products = [
        (product_id, rng.one_of(TEXTS), rng.time()) for product_id in product_ids
    ]
    return {
        schemas.USERS: rng.with_copies(accounts),
        schemas.PRODUCTS: rng.with_copies(products),
        schemas.SESSIONS: [
            _generate_session(rng, n, user_ids[:-6]) for n in session_ids
        ],
        schemas.PAGEVIEWS: rng.with_copies(
            [
                (n, rng.time(), rng.parent(session_ids), rng.one_of(URLS))
                for n in _ids(800)
            ]
        ),
        schemas.ORDERS: [
            _generate_order(rng, n, user_ids, session_ids, product_ids)
            for n in order_ids
        ],
        schemas.ITEMS: items,
        schemas.REFUNDS: rng.with_copies(
            [_generate_refund(rng, n, items) for n in _ids(150)]
        ),
        schemas.USER_EXTRACTS: rng.with_copies(
            [(*rng.account(rng.parent(user_ids[:15])), rng.time()) for _ in range(50)]
            + [(*account, rng.time()) for account in accounts[15:20]]
        ),
        schemas.SESSION_IMPORTS: [_generate_import_row(rng, n) for n in range(120)],
        schemas.PAGEVIEW_LINES: [
            (n, f"part{n % 3}.csv", _generate_csv_line(rng)) for n in range(300)
        ],
    }


def _generate_session(
    rng: _RandomValueGenerator, session_id: int, user_ids: list[int]
) -> tuple:
    tags = [rng.one_of(TEXTS) for _ in range(3)]
    base_fields = (session_id, rng.time(), rng.parent(user_ids), rng.one_of([0, 1]))
    return (*base_fields, *tags, rng.one_of(DEVICES), rng.one_of(TEXTS))


def _generate_order(
    rng: _RandomValueGenerator, order_id: int, user_ids, session_ids, product_ids
) -> tuple:
    session_id = rng.one_of([rng.parent(session_ids)], nulls=0.3)
    amounts = (rng.one_of(PRICES), rng.one_of([0, 1, 1, 2, 39]), rng.one_of(PRICES))
    return (
        order_id,
        rng.time(),
        rng.parent(user_ids),
        session_id,
        rng.parent(product_ids),
        *amounts,
    )


def _generate_refund(
    rng: _RandomValueGenerator, refund_id: int, items: list[tuple]
) -> tuple:
    item_id, order_id, product_id = (
        rng.one_of([value] * 6 + [404])
        for value in rng.choice([*items, *items[:1] * 99])[:3]
    )
    units = rng.one_of([0, 1, 3])
    reason = rng.one_of([*TEXTS, "two\nlines"])
    return (refund_id, rng.time(), order_id, product_id, units, item_id, reason)


def _generate_import_row(rng: _RandomValueGenerator, row_id: int) -> tuple:
    """Generate a spreadsheet row. Sheets 0 to 2 are valid; the others each have one defect type."""
    sheet = row_id % 8
    session_id = rng.choice(["{}", " {} ", "00{}"]).format(1_000 + row_id)
    cells = [
        session_id,
        " 2024-02-29 23:59:59",
        rng.one_of(["-3", ""]),
        rng.one_of(["0", "01"]),
    ]
    cells += [rng.one_of(["", " ok ", "😀" * 12]) for _ in range(5)]
    defects = {
        3: (0, [*BAD_NUMBERS, None, " "]),
        4: (0, ["5", "0404", "404"]),
        5: (1, BAD_TIMES),
        6: (3, ["32768", "TRUE"]),
        7: (4, ["😀" * 13]),
    }
    if sheet in defects and rng.random() < 0.7:
        position, invalid_values = defects[sheet]
        cells[position] = rng.choice(invalid_values)
    return (row_id, ["", " a", "a"][sheet] if sheet < 3 else f"sheet {sheet}", *cells)


def _generate_csv_line(rng: _RandomValueGenerator) -> str:
    pageview_id = rng.choice([rng.randrange(780, 900), 5_000, -17])
    fields = [
        rng.choice(["{}", '"{}"']).format(pageview_id),
        rng.choice(["2021-03-14 02:30:00", '"2024-02-29 00:00:00"', "", '""']),
        rng.choice(["7", '"007"', "", '""', str(SMALLEST_ID)]),
        rng.choice(CSV_URLS),
    ]
    if rng.random() < 0.4:
        position = rng.randrange(4)
        invalid_values = [
            [*BAD_NUMBERS, "", '""', " 7"],
            BAD_TIMES,
            [*BAD_NUMBERS, '"7'],
            BAD_CSV_URLS,
        ]
        fields[position] = rng.choice(invalid_values[position])
    return rng.choice(
        [",".join(fields)] * 20 + [",".join(fields[:3]), CSV_HEADER, "", " "]
    )
