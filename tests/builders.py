"""Small hand-built sources for edge-case tests.

All names, emails and amounts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopstar import schemas
from shopstar.sources.tables import Source

D = Decimal
T0 = dt.datetime(2024, 1, 1)


def source(spark, categories=None, products=None, customers=None, headers=None, items=None) -> Source:
    cats = categories if categories is not None else [(1, "Home", None, None, T0), (2, "Toys", None, None, T0)]
    prods = products if products is not None else [
        (10, "Lamp", 1, D("10.00"), 5, T0),
        (11, "Kite", 2, D("20.00"), 5, T0),
        (12, "Ball", 2, D("20.00"), 5, T0),
    ]
    custs = customers if customers is not None else [
        (1, "Ann", "Lee", "ann@example.com", None, None, "Norway", dt.date(2023, 1, 1), T0),
        (2, "Bo", "Kim", "bo@example.com", "Oslo", "East", None, dt.date(2023, 1, 1), T0),
        (3, "Cy", "Ng", "cy@example.com", None, None, "Norway", dt.date(2023, 1, 1), T0),
    ]
    heads = headers if headers is not None else []
    lines = items if items is not None else []
    make = spark.createDataFrame
    return Source(
        categories=make(cats, schemas.CATEGORIES),
        products=make(prods, schemas.PRODUCTS),
        customers=make(custs, schemas.CUSTOMERS),
        order_headers=make(heads, schemas.ORDER_HEADERS),
        order_items=make(lines, schemas.ORDER_ITEMS),
    )


def header(order_id, customer_id, day, total, status="completed", modified=T0):
    return (order_id, customer_id, day, D(total), status, modified)


def line(item_id, order_id, product_id, qty, price, total=None):
    total = D(total) if total is not None else D(price) * qty
    return (item_id, order_id, product_id, qty, D(price), total)
