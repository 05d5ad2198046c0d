"""Declared schemas of the three retail inputs.

The job reads Parquet written by other systems, so it checks the footer schema
against these declarations before anything runs, and casts only where the cast
cannot lose information.
"""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("product_in_avg_expiry_file", T.StringType()),
        T.StructField("avg_expiry_days", T.IntegerType()),
        T.StructField("purchase_date", T.DateType()),
        T.StructField("expected_expiry_date", T.DateType()),
        T.StructField("expiry_date", T.DateType()),
        T.StructField("expected_price", T.DoubleType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("percentage_consumed", T.DoubleType()),
        T.StructField("buying_customer_id", T.StringType()),
        T.StructField("selling_date", T.DateType()),
    ]
)

CUSTOMER_LOCATIONS = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("location_id", T.StringType()),
    ]
)

LOCATIONS = T.StructType(
    [
        T.StructField("location_id", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("admin_name1", T.StringType()),
        T.StructField("admin_code1", T.StringType()),
        T.StructField("admin_name2", T.StringType()),
        T.StructField("admin_code2", T.StringType()),
        T.StructField("admin_name3", T.StringType()),
        T.StructField("admin_code3", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("accuracy", T.IntegerType()),
    ]
)

# Input table name -> declared schema. Corrections share the purchases layout.
INPUTS = {
    "purchases": PURCHASES,
    "purchase_corrections": PURCHASES,
    "customer_locations": CUSTOMER_LOCATIONS,
    "locations": LOCATIONS,
}

# Widening casts that keep every value: stored type -> declared types it may feed.
_LOSSLESS = {
    T.ByteType: (T.ShortType, T.IntegerType, T.LongType, T.DoubleType),
    T.ShortType: (T.IntegerType, T.LongType, T.DoubleType),
    T.IntegerType: (T.LongType, T.DoubleType),
    T.LongType: (),
    T.FloatType: (T.DoubleType,),
    T.StringType: (),
    T.DateType: (),
}


def compatible(stored: T.DataType, declared: T.DataType) -> bool:
    """True when a stored column can be read as the declared type without loss."""
    if stored == declared:
        return True
    if isinstance(stored, T.StringType) and isinstance(declared, T.StringType):
        return True
    return any(isinstance(declared, t) for t in _LOSSLESS.get(type(stored), ()))
