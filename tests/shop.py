"""A minimal star schema for tests, built from orders, order lines and customers."""

from datetime import date, datetime

from starforge import ColumnMatrix, Dimension, Fact, Join, JoinTree, Link, StarModel

SOURCES = {
    "orders": {"order_id": "bigint", "buyer": "string", "day": "date"},
    "lines": {"order_id": "bigint", "amount": "bigint"},
    "customers": {"code": "string", "phone": "string", "note": "string"},
}
CUSTOMERS = Dimension(
    "customer", ("code",), "customer_key", ("phone", "note"), tracked=("phone",)
)
SALES = Fact(
    "sale",
    links=(Link(CUSTOMERS, through=("buyer",)),),
    measures=("amount",),
    carried=("order_id", "day"),
    slice_column="day",
    calendar="shop_days",
    export_by=("customer_key",),
)
SHOP = StarModel(
    sources=SOURCES,
    joins=JoinTree(
        "orders",
        (
            Join("lines", on=("order_id",), to_many=True),
            Join("customers", ("buyer",), ("code",)),
        ),
    ),
    matrix=ColumnMatrix.of(
        ("order_id", None, "sale"),
        ("day", None, "sale"),
        ("buyer", None, "sale"),
        ("amount", None, "sale"),
        ("buyer", "code", "customer"),
        ("phone", None, "customer"),
        ("note", None, "customer"),
    ),
    dimensions=(CUSTOMERS,),
    facts=(SALES,),
    watched=("orders", "lines"),
)
SALE_SCHEMA = SHOP.silver_schema("sale")
CUSTOMER_SCHEMA = SHOP.silver_schema("customer")

JAN_1, JAN_2, JAN_3, JAN_4 = (date(2024, 1, day) for day in (1, 2, 3, 4))
FEB_1, MAR_1 = date(2024, 2, 1), date(2024, 3, 1)
MONDAY, TUESDAY, WEDNESDAY = (datetime(2024, 4, day, 23, 10) for day in (1, 2, 3))

ROWS = {
    "orders": [
        (1, "ann", JAN_1),
        (2, "bob", FEB_1),
        (3, None, None),
        (4, "eve", JAN_1),
    ],
    "lines": [(1, 10), (1, 10), (2, 5), (3, None), (9, 99)],
    "customers": [("ann", "1", "first"), ("bob", "2", None), ("idle", "3", None)],
}
SALE_ROWS = [
    (1, JAN_1, "ann", 10),
    (1, JAN_1, "ann", 10),
    (2, FEB_1, "bob", 5),
    (3, None, None, None),
    (4, JAN_1, "eve", None),
]
CUSTOMER_ROWS = [
    ("ann", "1", "first"),
    ("bob", "2", None),
    ("eve", None, None),
    (None, None, None),
]


def source_tables(frame, **overrides):
    return {name: frame(SOURCES[name], *(ROWS | overrides)[name]) for name in SOURCES}
