"""Tables loaded with tokens in place of chosen columns."""

from __future__ import annotations

import hashlib
import hmac

import pytest

from tablecourier import session
from tablecourier.plans.deidentify import load_deidentified, orders_with_customers

# made-up names with everything that CSV files have to quote
NAMES = ["Ann", "ann", " Ann ", "", None, 'a "b", c', "two\nlines", "two\r\nlines", "back\\slash", '"', '\\"', "é\U0001F600", ",", "#x", "\\N", "null", "\t"]


def token(value, secret):
    return None if value is None else hmac.new(secret.encode(), str(value).encode(), hashlib.sha256).hexdigest()


@pytest.mark.parametrize("secret", ["s", "longer than one block " * 5])
def test_tokens_join_and_other_values_arrive_unchanged(spark, secret):
    root = session.scratch_path(spark, "tokens")
    customers = spark.createDataFrame([(i, n, n) for i, n in enumerate(NAMES)], "c_custkey long, c_name string, c_mktsegment string")
    orders = spark.createDataFrame([(i, i % 20 if i % 7 else None, i / 3, None if i % 5 else "") for i in range(60)],
                                   "o_orderkey long, o_custkey long, o_totalprice double, o_orderpriority string")
    tables = {"customer": customers, "orders": orders}
    for name, rows in tables.items():  # files hold the columns in another order than the tables
        rows.select(*reversed(rows.columns)).write.csv(f"{root}/{name}", header=True, escape='"', ignoreLeadingWhiteSpace=False,
                                                       ignoreTrailingWhiteSpace=False)
    loaded = load_deidentified(spark, {n: f"{root}/{n}" for n in tables}, {n: rows.schema for n, rows in tables.items()},
                               {"customer": ["c_custkey", "c_name"], "orders": ["o_custkey"]}, secret, f"{root}/out")
    assert {tuple(r) for r in loaded["customer"].collect()} == {(token(i, secret), token(n, secret), n) for i, n in enumerate(NAMES)}
    got = orders_with_customers(loaded["orders"], loaded["customer"]).collect()
    want = []
    for key, customer, price, priority in orders.collect():
        name = NAMES[customer] if customer is not None and customer < len(NAMES) else None
        want.append((key, token(customer, secret), price, priority, token(name, secret), name))
    assert sorted(map(tuple, got)) == sorted(want)


def test_unknown_columns_fail(spark):
    with pytest.raises(ValueError):
        load_deidentified(spark, {}, {}, {"customer": ["c_name"]}, "s", "unused")
