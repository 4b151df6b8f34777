"""The taxi-trip preset: layer schemas, column names and the payment code labels.

The operators take column names and mappings as arguments; this module holds the
values that describe the trip landing extract and its bronze, silver and gold
tables.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 22 landing columns, in source order.  ``_c0`` is the exporter's row id
# (Spark's name for a blank first header cell).
RAW_COLUMNS = [
    "_c0",
    "vendorID",
    "tpepPickupDateTime",
    "tpepDropoffDateTime",
    "passengerCount",
    "tripDistance",
    "puLocationId",
    "doLocationId",
    "startLon",
    "startLat",
    "endLon",
    "endLat",
    "rateCodeId",
    "storeAndFwdFlag",
    "paymentType",
    "fareAmount",
    "extra",
    "mtaTax",
    "improvementSurcharge",
    "tipAmount",
    "tollsAmount",
    "totalAmount",
]

# Itemised charges that should add up to totalAmount.
CHARGE_COLUMNS = ["fareAmount", "extra", "mtaTax", "improvementSurcharge", "tipAmount", "tollsAmount"]

# Payment codes of the landing data and their labels; any other text is "Undefined".
PAYMENT_LABELS = {
    "1": "Credit",
    "2": "Cash",
    "3": "No charge",
    "4": "Dispute",
    "5": "Unknown",
    "6": "Voided trip",
}
UNDEFINED_LABEL = "Undefined"
CARD_LABEL = "Credit"

# Delivery metadata appended to landing rows that arrive in later files.
DELIVERY_COLUMNS = ["landedAt", "fileName"]

BRONZE_SCHEMA = T.StructType([T.StructField(name, T.StringType(), True) for name in RAW_COLUMNS])

DELIVERY_SCHEMA = T.StructType(
    BRONZE_SCHEMA.fields
    + [
        T.StructField("landedAt", T.TimestampType(), True),
        T.StructField("fileName", T.StringType(), True),
    ]
)

SILVER_SCHEMA = T.StructType(
    [
        T.StructField("vendorID", T.StringType(), True),
        T.StructField("tpepPickupDateTime", T.TimestampType(), True),
        T.StructField("tpepDropoffDateTime", T.TimestampType(), True),
        T.StructField("passengerCount", T.IntegerType(), True),
        T.StructField("tripDistance", T.DoubleType(), True),
        T.StructField("paymentType", T.StringType(), True),
        T.StructField("tipAmount", T.DoubleType(), True),
        T.StructField("totalAmount", T.DoubleType(), True),
    ]
)

SILVER_WITH_ID_SCHEMA = T.StructType([T.StructField("Id", T.StringType(), True)] + SILVER_SCHEMA.fields)


def gold_schema(time_column: str | None, time_type: T.DataType | None, precision: int = 10) -> T.StructType:
    """Gold layout: vendor, an optional time bucket, then the four totals."""
    decimal = T.DecimalType(precision, 1)
    fields = [T.StructField("VendorID", T.StringType(), True)]
    if time_column:
        fields.append(T.StructField(time_column, time_type, True))
    fields += [
        T.StructField("TotalPassengers", T.IntegerType(), True),
        T.StructField("TotalTripDistance", decimal, True),
        T.StructField("TotalTipAmount", decimal, True),
        T.StructField("TotalPaidAmount", decimal, True),
    ]
    return T.StructType(fields)


DAILY_GOLD_SCHEMA = gold_schema("PickupDate", T.DateType())
HOURLY_GOLD_SCHEMA = gold_schema("PickupHour", T.TimestampType())

FEATURE_SCHEMA = T.StructType(
    [
        T.StructField("Id", T.StringType(), True),
        T.StructField("VendorId", T.StringType(), True),
        T.StructField("TripDistance", T.DoubleType(), True),
        T.StructField("PassengerCount", T.IntegerType(), True),
        T.StructField("PickupHour", T.IntegerType(), True),
        T.StructField("TotalAmount", T.DoubleType(), True),
    ]
)
FEATURE_COLUMNS = [f.name for f in FEATURE_SCHEMA.fields]
MODEL_INPUTS = ["VendorId", "TripDistance", "PassengerCount", "PickupHour"]
LABEL = "TotalAmount"

# Table comments of the layer tables.
TABLE_COMMENTS = {
    "bronze": "Trip landing rows as delivered: 22 text columns, nothing checked",
    "silver": "Typed trip rows with the payment code decoded",
    "gold": "Card-paid trips totalled per vendor and pick-up time bucket",
}
