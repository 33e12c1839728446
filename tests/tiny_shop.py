"""A shop dataset small enough to calculate every report by hand. All users are fictional.

Covers duplicate rows, an order without a session (21), an undated order without items (23), a guest
order with an unknown session (24), an item with an unknown order (34), an item refunded twice (31),
two products with the same name, and a session with out-of-order checkout steps (102).
"""

from starmart import schemas

ANN = (1, "Ann", "Lee", "ann@shop.test")

TINY_SHOP = {
    schemas.USERS: [
        *[(*ANN, "Lyon", "North", "FR")] * 2,
        (2, "Bo", "Kim", " ANN@shop.test ", "Bonn", "West", " DE "),
        (3, "Cy"),
    ],
    schemas.PRODUCTS: [(10, "lamp"), (10, "lamp"), (11, "mug"), (12, "lamp")],
    schemas.SESSIONS: [
        (100, "2023-12-01 09:00", 1, 0, "search", "winter", None, "mobile"),
        (101, "2023-12-30 09:00", 1, 1, "mail", "sale", None, "desktop"),
        (102, "2024-01-02 09:00", 2, 0, "search", "winter", None, "mobile"),
        (103,),
    ],
    schemas.PAGEVIEWS: [
        (1, "2023-12-01 09:00", 100, "/"),
        (2, "2023-12-30 09:00", 101, "/"),
        *[(3, "2023-12-30 09:01", 101, "/bag")] * 2,
        (4, "2023-12-30 09:02", 101, "/checkout/address"),
        (5, "2023-12-30 09:03", 101, "/checkout/payment"),
        (6, "2024-01-02 09:00", 102, "/checkout/address"),
        (7, "2024-01-02 09:01", 102, "/bag"),
        (8, None, 999, "/lost"),
        (9,),
    ],
    schemas.ORDERS: [
        (20, "2023-12-30 10:00", 1, 101, 10, 30, 2, 12),
        (21, "2024-01-01 10:00", 1, None, 12, 60, 1, None),
        (22, "2024-01-02 10:00", 2, 102, 10, 5, 1, 2),
        (23, None, 3, None, 11, 7, None, 3),
        (24, "2024-01-02 11:00", None, 999, 99, None, 1, None),
    ],
    schemas.ITEMS: [
        (30, 20, 10, 20, 8, "2023-12-30"),
        (31, 20, 11, 10, 4, "2023-12-30"),
        (32, 21, 12, 60, None, "2024-01-01"),
        (33, 22, 10, 4, 2, "2024-01-02"),
        (34, 77, 11, 9, 1, "2024-02-01"),
    ],
    schemas.REFUNDS: [
        *[(40, "2024-01-05 08:00", 20, 11, 1, 31)] * 2,
        (41, "2023-12-31 08:00", 20, 11, 1, 31),
        (42, None, 88, None, 1),
    ],
    schemas.PAGEVIEW_LINES: [
        (1, "a.csv", "3,,,/again"),
        (2, "a.csv", "50,,7,/new"),
        (3, "a.csv", "50,,,/later"),
        (4, "a.csv", "broken"),
    ],
    schemas.SESSION_IMPORTS: [
        (1, "q1", " 999 "),
        (2, "q1", "5", None, "1"),
        (3, "q2", "", "2023-02-30 00:00:00", "12.0", None, "x" * 13),
    ],
    schemas.USER_EXTRACTS: [
        (*ANN, " Nice ", "South", "FR", "2024-01-01 23:00"),
        (*ANN, "Metz", "East", "FR", "2024-01-01 01:00"),
        (None, "Nobody"),
    ],
}
