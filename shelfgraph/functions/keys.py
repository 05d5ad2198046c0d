"""Key expressions shared by the graph builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def transaction_key(customer: str = "customer_id", product: str = "product_name", day: str = "purchase_date") -> Column:
    """Transaction id ``<customer>_<product>_<yyyy-MM-dd>``.

    Null when any part is null (``concat``, not ``concat_ws``). The parts are not
    escaped, so customer ``a_b`` buying ``c`` and customer ``a`` buying ``b_c`` on
    one day share a transaction id; the format is kept for compatibility.
    """
    return F.concat(F.col(customer), F.lit("_"), F.col(product), F.lit("_"), F.date_format(F.col(day), "yyyy-MM-dd"))
