"""A small hand-checkable set of the four feeds, as landed tables.

Made up for the tests: ids, names and e-mail addresses are invented. Padded
values (' GOLD ', ' TOYS ') and faulty ones ('31/02/2024', 'abc', 'two') are
intended.
"""

from __future__ import annotations

import datetime as dt

from ledgerline.contracts import CUSTOMERS, ORDER_LINES, ORDERS, RETURNS

CUSTOMER_ROWS = [
    ("C1", "2023-01-01", "Ghana", " GOLD ", "c1@example.com"),
    ("C1", "2023-01-01", "Ghana", " GOLD ", "c1@example.com"),
    ("C2", "15/03/2023", "Ghana", "Silver", "c2@example.com"),
    ("C3", "2023-05-01", "Kenya", "gold", "c3@example.com"),
    ("", "2023-06-01", "Kenya", "gold", "c4@example.com"),
]

ORDER_ROWS = [
    ("O1", "C1", "2024-01-01", "shipped", "100.00", "15"),
    ("O1", "C1", "2024-01-01", "shipped", "100.0", "15"),
    ("O2", "C1", "08/01/2024", "shipped", "50.00", None),
    ("O3", "C1", "2024-01-09", "shipped", "20.00", "0"),
    ("O4", "C2", "2024-01-20", "cancelled", "155.00", "0"),
    ("O5", "C3", "2024-02-01", "shipped", "40.00", "50"),
    ("O6", "C3", "2024-02-02", "shipped", "-10.00", "0"),
    ("O7", "C3", "2024-02-03", "shipped", "30.00", "0"),
    ("O8", "", "31/02/2024", "shipped", "abc", "0"),
    ("O9", "C2", "2024-02-05", "shipped", "", "0"),
]

LINE_ROWS = [
    ("I1", "O1", "P1", "2", "30.00", "Books"),
    ("I2", "O1", "P2", "1", "40.00", " TOYS "),
    ("I3", "O2", "P1", "1", "50.00", "books"),
    ("I4", "O3", "P3", "4", "5.00", None),
    ("I5", "O4", "P2", "1", "30.00", "toys"),
    ("I6", "O5", "P1", "1", "40.00", "books"),
    ("I7", "O6", "P1", "1", "10.00", "books"),
    ("I8", "O9", "P1", "1", "10.00", "books"),
    ("I9", "O404", "P1", "1", "10.00", "books"),
    ("I10", "O1", "P1", "two", "10.00", "books"),
]

RETURN_ROWS = [
    ("RT1", "O1", "2024-01-10", "defective", "90.00"),
    ("RT1", "O1", "2024-01-10", "defective", "90.00"),
    ("RT2", "O1", "12/01/2024", "wrong_item", "-5.00"),
    ("RT3", "O4", "2024-01-25", "changed_mind", "155.00"),
    ("RT4", "O5", "2024-02-10", "defective", None),
    ("RT5", "O404", "2024-02-11", "defective", "10.00"),
    ("RT6", "O7", "2024-02-12", "defective", "99.00"),
]

LOADED = dt.datetime(2024, 3, 1, 8, 0, 0)


def landed(spark, contract, rows, loaded_at=LOADED):
    """A feed table of ``rows`` delivered in one file, lines numbered from 2."""
    path = f"landing/{contract.feed}/2024/03/01/{contract.feed}-20240301-s000.csv"
    data = [tuple(r) + (path, i + 2, loaded_at) for i, r in enumerate(rows)]
    schema = ", ".join(f"{n} string" for n in contract.names) + ", source_file string, source_line bigint, loaded_at timestamp"
    return spark.createDataFrame(data, schema)


def golden_feeds(spark, customers=CUSTOMER_ROWS, orders=ORDER_ROWS, lines=LINE_ROWS, returns=RETURN_ROWS):
    """The four golden feeds keyed by table name."""
    return {
        CUSTOMERS.table: landed(spark, CUSTOMERS, customers),
        ORDERS.table: landed(spark, ORDERS, orders),
        ORDER_LINES.table: landed(spark, ORDER_LINES, lines),
        RETURNS.table: landed(spark, RETURNS, returns),
    }
