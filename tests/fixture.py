"""A small made-up retail data set whose answers were worked out by hand.

Days are in January 2024. Customer ``n`` is named ``name n``. Bread and milk are
``fresh``, apple is ``fruit``, tea and salt have no category. Locations as
(latitude, longitude): A (0, 0), B (0, 1), C (0, 179.5), D (0, -179.5),
E (1, 0). Customer 9 only ever buys resold goods; link 6-Z points at an unknown
place and link 8-A at an unknown customer.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shelfgraph.plans.graph import RetailGraph
from shelfgraph.sources import schemas

CATEGORY = {"bread": "fresh", "milk": "fresh", "apple": "fruit", "tea": None, "salt": None}

# customer, product, purchase day, quantity, buyer, selling day
LINES = [
    ("1", "apple", 1, 1, "2", 3),
    ("1", "apple", 1, 4, "2", 3),
    ("1", "bread", 1, 1, "3", 3),
    ("1", "milk", 1, 1, None, None),
    ("2", "apple", 1, 1, "3", 4),
    ("2", "bread", 1, 1, "4", None),
    ("2", "apple", 2, 1, None, None),
    ("3", "bread", 2, 1, "4", 5),
    ("3", "milk", 2, 1, None, None),
    ("4", "milk", 3, 1, "5", 6),
    ("4", "tea", 3, 1, "9", 6),
    ("5", "tea", 3, 1, "9", 7),
    ("6", "salt", 4, 1, None, None),
]

PLACES = {"A": (0.0, 0.0), "B": (0.0, 1.0), "C": (0.0, 179.5), "D": (0.0, -179.5), "E": (1.0, 0.0)}
LINKS = [("1", "A"), ("2", "A"), ("3", "B"), ("4", "C"), ("5", "D"), ("9", "B"), ("9", "E"), ("6", "Z"), ("8", "A")]


def _day(n: int | None) -> dt.date | None:
    return None if n is None else dt.date(2024, 1, n)


def purchases(spark: SparkSession) -> DataFrame:
    rows = []
    for cust, prod, day, qty, buyer, sold in LINES:
        rows.append(
            (
                cust, f"name {cust}", f"c{cust}@example.com", prod, 2.0, CATEGORY[prod], 7,
                _day(day), _day(day + 7), _day(day + 8), 1.5, qty, 50.0, buyer, _day(sold),
            )
        )
    return spark.createDataFrame(rows, schemas.PURCHASES)


def locations(spark: SparkSession) -> DataFrame:
    rows = [
        (pid, "XX", f"0{i}", f"place {pid}", "r", "1", "d", "2", None, None, lat, lon, 4)
        for i, (pid, (lat, lon)) in enumerate(PLACES.items())
    ]
    return spark.createDataFrame(rows, schemas.LOCATIONS)


def links(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(LINKS, schemas.CUSTOMER_LOCATIONS)


def graph(spark: SparkSession) -> RetailGraph:
    return RetailGraph(purchases=purchases(spark), links=links(spark), locations=locations(spark))
