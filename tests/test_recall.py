"""Recalled goods are followed through every chain of resales, checked chain by chain."""

import datetime as dt
import random
from collections import defaultdict

from shelfgraph.operators.recall import trace_recall
from tests.support import assert_same_rows

FIRST, LAST = dt.date(2024, 1, 1), dt.date(2024, 1, 7)
SCHEMA = "customer_id string, product_name string, purchase_date date, buying_customer_id string, selling_date date"


def _day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(days=n)


def _chains(lines):
    """Walk all arrivals (customer, day) of each product, fewest resales first."""
    sales, level = defaultdict(set), set()
    for customer, product, bought, buyer, sold in lines:
        if None in (customer, product):
            continue
        if bought is not None and FIRST <= bought <= LAST:
            level.add((product, customer, bought))
        if None not in (buyer, sold):
            sales[product, customer].add((buyer, sold))
    seen, result, resales = set(level), {}, 0
    while level:
        for product, customer, day in level:
            first, fewest = result.get((product, customer), (day, resales))
            result[product, customer] = (min(first, day), fewest)
        level = {(p, buyer, sold) for p, c, day in level for buyer, sold in sales[p, c] if sold >= day} - seen
        seen |= level
        resales += 1
    return [(*holder, *found) for holder, found in result.items()]


def test_recall_equals_walking_every_chain(spark):
    rng = random.Random(3)
    people = [*"abcdefghijkl", None]
    lines = [
        (rng.choice(people), rng.choice(["milk", "tea", None]), _day(rng.randrange(-3, 40)), rng.choice(people),
         rng.choice([None, *map(_day, range(-2, 30))]))
        for _ in range(90)
    ]
    # The direct sale arrives last but takes the fewest resales; the chain of one day arrives first.
    lines += [("m", "egg", _day(0), "n", _day(2)), ("n", "egg", _day(20), "o", _day(2)), ("m", "egg", _day(0), "o", _day(9)),
              ("o", "egg", None, "q", _day(1)), ("m", "egg", _day(0), "m", _day(1))]
    lines += lines[:5]
    rows = trace_recall(spark.createDataFrame(lines, SCHEMA), FIRST, LAST).collect()
    assert_same_rows(rows, _chains(lines))
    assert ("egg", "o", _day(2), 1) in [tuple(r) for r in rows]
    assert not any(r.customer_id == "q" for r in rows)
    assert max(r.resales for r in rows) >= 2


def test_nothing_is_recalled_from_an_empty_table(spark):
    assert trace_recall(spark.createDataFrame([], SCHEMA), FIRST, LAST).count() == 0
