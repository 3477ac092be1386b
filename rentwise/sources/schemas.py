"""Declared schemas of the raw sources and the column types each one accepts.

Sources arrive as the business exports them, so a reader accepts a few stored types per
column (an integer bathroom count, a bedroom count stored as text, ...) and casts them
to the declared type. A source that lacks a required column, or stores it under a type
outside the accepted list, is refused before any job runs.
"""

from __future__ import annotations

from pyspark.sql import types as T

RENT_ROLL = T.StructType(
    [
        T.StructField("Unit", T.StringType()),
        T.StructField("Property", T.StringType()),
        T.StructField("Bedroom", T.LongType()),
        T.StructField("Bathrooms", T.DoubleType()),
        T.StructField("Sqft", T.LongType()),
        T.StructField("Advertised_Rent", T.DoubleType()),
        T.StructField("Market_Rent", T.DoubleType()),
        T.StructField("Status", T.StringType()),
        T.StructField("Move_out", T.DateType()),
        T.StructField("Lease_To", T.DateType()),
    ]
)

COMPETITION = T.StructType(
    [
        T.StructField("Property", T.StringType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("Bed", T.StringType()),
        T.StructField("Bath", T.DoubleType()),
        T.StructField("Sq_Ft", T.DoubleType()),
        T.StructField("Base_Price", T.DoubleType()),
        T.StructField("Availability", T.StringType()),
        T.StructField("Scraped_At", T.TimestampType()),
    ]
)

PRICING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("strategy", T.StringType()),
        T.StructField("weight", T.DoubleType()),
        T.StructField("custom_elasticity", T.DoubleType()),
        T.StructField("max_units", T.LongType()),
        T.StructField("property", T.StringType()),
        T.StructField("unit_ids", T.ArrayType(T.StringType())),
    ]
)

LISTING_CAPTURES = T.StructType([T.StructField("listing_id", T.LongType()), *COMPETITION.fields])

SIGNED_LEASES = T.StructType(
    [
        T.StructField("lease_id", T.LongType()),
        T.StructField("Property", T.StringType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("Signed_Rent", T.DoubleType()),
        T.StructField("Signed_On", T.DateType()),
        T.StructField("Lease_From", T.DateType()),
        T.StructField("Lease_To", T.DateType()),
    ]
)

DECLARED = {
    "signed_leases": SIGNED_LEASES,
    "listing_captures": LISTING_CAPTURES,
    "rent_roll": RENT_ROLL,
    "competition": COMPETITION,
    "pricing_requests": PRICING_REQUESTS,
}

_INTEGER = ("int", "bigint")
_NUMBER = ("int", "bigint", "double")

# Columns the jobs need, in stored order, with the stored types a reader accepts.
REQUIRED = {
    "rent_roll": [
        ("Unit", ("string",)),
        ("Property", ("string",)),
        ("Bedroom", _INTEGER),
        ("Bathrooms", _NUMBER),
        ("Sqft", _INTEGER),
        ("Advertised_Rent", ("double",)),
        ("Market_Rent", ("double",)),
        ("Status", ("string",)),
        ("Move_out", ("date",)),
        ("Lease_To", ("date",)),
    ],
    "competition": [
        ("Property", ("string",)),
        ("Unit", ("string",)),
        ("Bed", _INTEGER + ("string",)),
        ("Bath", _NUMBER + ("string",)),
        ("Sq_Ft", _NUMBER),
        ("Base_Price", ("double",)),
        ("Availability", ("string",)),
    ],
    "pricing_requests": [
        ("request_id", _INTEGER),
        ("requested_at", ("timestamp",)),
        ("strategy", ("string",)),
        ("weight", _NUMBER),
        ("custom_elasticity", _NUMBER),
        ("max_units", _INTEGER),
        ("property", ("string",)),
        ("unit_ids", ("array<string>",)),
    ],
}

REQUIRED["listing_captures"] = [
    ("listing_id", _INTEGER), *REQUIRED["competition"], ("Scraped_At", ("timestamp", "timestamp_ntz")),
]

REQUIRED["signed_leases"] = [
    ("lease_id", _INTEGER), ("Property", ("string",)), ("Unit", ("string",)), ("Signed_Rent", _NUMBER),
]

# Columns read when present but not required by the checks: capture time of a listing, terms of a lease.
OPTIONAL = {
    "competition": [("Scraped_At", ("timestamp", "timestamp_ntz"))],
    "signed_leases": [(name, ("date",)) for name in ("Signed_On", "Lease_From", "Lease_To")],
}

SOURCE_TABLES = ("rent_roll", "competition")
