"""Small change feeds built by the tests.

The names, addresses and books below are sample values made up for the
tests; they do not describe real orders.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from starload import model

ADDRESS_A = ("1100 Congress Ave", "Austin", "78701", "TX")
ADDRESS_B = ("1600 Pennsylvania Ave", "Washington", "20500", "DC")


def change(batch_id, order_number, *, customer_id=None, name=None, address=None,
           time=None, amount=None, product_id=None, description=None, price=None):
    """One change row; ``address`` is (line 1, city, postal code, state)."""
    line1, city, postal, state = address or (None, None, None, None)
    return (
        batch_id, customer_id, name, line1, city, postal, state, order_number,
        dt.datetime.strptime(time, "%m-%d-%Y %H:%M:%S") if isinstance(time, str) else time,
        None if amount is None else Decimal(str(amount)),
        product_id, description, None if price is None else Decimal(str(price)),
    )


def feed(spark, rows):
    return spark.createDataFrame(rows, model.ORDER_CHANGES)


def golden_rows():
    """Seven staged rows in five batches: first load, a re-sent order, new
    versions, a name change with an order that lacks its customer, and the
    late repair of that order."""
    return [
        change(1, 1, customer_id=100001, name="Aldous Huxley", address=ADDRESS_A,
               time="01-01-2013 01:02:03", amount="10.77", product_id=300001,
               description="Brave New World", price="9.95"),
        change(1, 2, customer_id=100002, name="Ernest Hemingway", address=ADDRESS_A,
               time="01-01-2013 02:04:05", amount="12.94", product_id=300002,
               description="Old Man and the Sea", price="11.95"),
        change(2, 1, customer_id=100001, name="Aldous Huxley", address=ADDRESS_A,
               time="01-02-2013 01:02:03", amount="16.18", product_id=300010,
               description="Brave New World - Revisited", price="14.95"),
        change(3, 3, customer_id=100002, name="Ernest Hemingway", address=ADDRESS_B,
               time="01-01-2014 01:02:03", amount="21.60", product_id=300002,
               description="Old Man and the Sea", price="19.95"),
        change(4, 4, customer_id=100002, name="Gertrud Stein", address=ADDRESS_B,
               time="02-01-2014 01:02:03", amount="16.18", product_id=300010,
               description="Brave New World - Revisited", price="14.95"),
        change(4, 10, time="02-01-2014 12:02:03", amount="16.18", product_id=400010, price="14.95"),
        change(5, 10, customer_id=200001, name="Thomas S Eliot", address=ADDRESS_A,
               time="02-01-2014 12:02:03", amount="16.18", product_id=400010,
               description="The Second-Order Mind", price="14.95"),
    ]
