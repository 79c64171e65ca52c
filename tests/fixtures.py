"""Small hand-built tables with hand-derived answers.

All names, ids and amounts are made up for the tests.  The rows include the
awkward cases: null keys and values, exact repeats, ties, an unknown member,
an unknown offer and a dirty address.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from storelens.sources.schemas import (
    FURNITURE_ORDERS,
    KITCHEN_ORDERS,
    REWARD_CUSTOMERS,
    REWARD_EVENTS,
    REWARD_OFFERS,
)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


KITCHEN_ROWS = [
    ("1", d("2025-01-01"), "Ana", "Pot", "Cook", "Depok", "complete", 1, D("100"), D("100"), D("50")),
    ("2", d("2025-01-01"), "Ana", "Pot", "Cook", "Depok", "complete", 2, D("100"), D("200"), D("50")),
    ("3", d("2025-01-11"), "Ana", "Pan", "Cook", "Bogor", "complete", 1, D("100"), D("100"), D("60")),
    ("4", d("2025-10-01"), "Ben", "Pot", "Cook", "Bogor", "complete", 3, D("100"), D("300"), D("60")),
    ("5", d("2025-12-31"), "Ben", "Cup", "Table", None, "complete", 10, D("20"), D("200"), D("90")),
    ("6", d("2025-09-30"), "Cy", "Jar", "Table", "Depok", "complete", 2, D("50"), D("100"), D("50")),
    ("7", d("2025-11-01"), "Cy", "Pot", "Cook", "Depok", "refund", 2, D("100"), D("200"), D("50")),
    ("8", d("2025-11-02"), "Cy", "Pan", "Cook", "Bogor", "cancel", 1, D("100"), D("100"), None),
    (None, None, None, None, None, None, None, None, None, None, None),
]

OFFER_ROWS = [
    ("b", "bogo", 5, 5, 7, "web"),
    ("d", "discount", 10, 2, 10, "email"),
    ("i", "informational", 0, 0, 3, "mobile"),
]

CUSTOMER_ROWS = [
    ("c1", 20170212, "F", 28, 29999),
    ("c2", 20180101, "M", 57, 94000),
    ("c3", 20160229, None, 118, None),
    ("c4", 20150615, "O", 40, None),
]

EVENT_ROWS = [
    ("c1", "offer received", "{'offer id': 'b'}", 0),
    ("c2", "offer received", "{'offer id': 'b'}", 0),
    ("c2", "offer received", "{'offer id': 'd'}", 0),
    ("c1", "offer received", "{'offer id': 'i'}", 0),
    ("c1", "offer viewed", "{'offer id': 'i'}", 6),
    ("c1", "offer viewed", "{'offer id': 'i'}", 7),
    ("c1", "transaction", "{'amount': 5.5}", 7),
    ("c1", "transaction", "{'amount': 2.25}", 7),
    ("c1", "transaction", "{'amount': 1}", 9),
    ("c2", "offer completed", "{'offer_id': 'b', 'reward': 5}", 12),
    ("c2", "offer completed", "{'offer_id': 'b', 'reward': 5}", 12),
    ("c3", "transaction", "{'amount': 3}", 12),
    ("c4", "transaction", "{'amount': 4}", 12),
    ("c4", "offer completed", "{'offer_id': 'zz'}", 12),
    ("c9", "transaction", "{'amount': 9}", 12),
]

FURNITURE_ROWS = [
    ("FO1", "2025-01-01 10:00:00", "Sofa", "Living", "completed", "Jl. A, Beji, Depok", D("500000000"), 3, D("0.10"), D("1350000000")),
    ("FO2", "2025-01-02 10:00:00", "Desk", "Office", "completed", "Jl. B, Bogor", D("1250000"), 1, D("0.10"), D("1125000")),
    ("FO3", "2025-01-03 10:00:00", "Lamp", "Living", "completed", None, D("1000"), 1, D("0.10"), D("900")),
    ("FO3", "2025-01-03 10:00:00", "Lamp", "Living", "completed", None, D("1000"), 1, D("0.10"), D("900")),
    ("FO4", "2025-01-04 10:00:00", "Lamp", "Living", "completed", "Unknown", D("1000"), 4, D("0.50"), D("2000")),
    ("FO5", "2025-01-05 10:00:00", "Desk", "Office", "cancelled", "Jl. B, Bogor", D("1250000"), 1, D("0.10"), D("1125000")),
    ("FO6", "2025-01-06 10:00:00", "Rug", "Living", "completed", "Bekasi \t\n", D("500"), 1, D("0"), D("500")),
]


def kitchen(spark):
    return spark.createDataFrame(KITCHEN_ROWS, KITCHEN_ORDERS)


def offers(spark):
    return spark.createDataFrame(OFFER_ROWS, REWARD_OFFERS)


def customers(spark):
    return spark.createDataFrame(CUSTOMER_ROWS, REWARD_CUSTOMERS)


def events(spark, rows=None):
    return spark.createDataFrame(rows or EVENT_ROWS, REWARD_EVENTS)


def furniture(spark, rows=None):
    return spark.createDataFrame(rows or FURNITURE_ROWS, FURNITURE_ORDERS)
