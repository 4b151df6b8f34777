"""Golden rows of the layer transforms and the edge cases of parsing, decoding and totals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from strata import trips
from strata.functions.amounts import exact_sum_parts, exact_total
from strata.functions.decode import decode
from strata.functions.parsing import parse_double, parse_timestamp_any, parse_truncated_int
from strata.operators.conform import to_silver
from strata.operators.totals import daily_totals, hourly_totals, vendor_totals

SILVER_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in trips.SILVER_SCHEMA.fields)


def bronze(spark, rows: list[dict]):
    """Bronze rows from dicts; columns a row leaves out are NULL."""
    return spark.createDataFrame([tuple(r.get(c) for c in trips.RAW_COLUMNS) for r in rows], trips.BRONZE_SCHEMA)


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_bronze_to_silver_golden_rows(spark):
    raw = bronze(
        spark,
        [
            {"vendorID": "1", "tpepPickupDateTime": "2018-05-01 00:00:35", "tpepDropoffDateTime": "2018-05-01 00:30:45",
             "passengerCount": "1", "tripDistance": "10.1", "puLocationId": "10", "rateCodeId": "10", "paymentType": "1",
             "tipAmount": "10.1", "tollsAmount": "0.0", "totalAmount": "100.1"},
            {"vendorID": "2", "tpepPickupDateTime": "2018-05-01 00:00:35", "tpepDropoffDateTime": "2018-05-01 00:30:45",
             "passengerCount": "2", "tripDistance": "20.2", "puLocationId": "20", "rateCodeId": "20", "paymentType": "2",
             "tipAmount": "0.0", "tollsAmount": "20.2", "totalAmount": "200.2"},
        ],
    )
    got = sorted(to_silver(raw).collect())
    assert got == [
        ("1", ts("2018-05-01 00:00:35"), ts("2018-05-01 00:30:45"), 1, 10.1, "Credit", 10.1, 100.1),
        ("2", ts("2018-05-01 00:00:35"), ts("2018-05-01 00:30:45"), 2, 20.2, "Cash", 0.0, 200.2),
    ]
    assert to_silver(raw).schema.simpleString() == trips.SILVER_SCHEMA.simpleString()


def test_silver_to_daily_gold_golden_rows(spark):
    silver = spark.createDataFrame(
        [
            ("1", ts("2018-05-01 00:00:35"), ts("2018-05-01 00:30:45"), 1, 10.1, "Credit", 10.1, 100.1),
            ("1", ts("2018-05-01 00:00:35"), ts("2018-05-01 00:30:45"), 2, 20.2, "Credit", 0.0, 200.2),
            ("1", ts("2018-05-02 00:00:35"), ts("2018-05-02 00:30:45"), 1, 10.1, "Credit", 10.1, 100.1),
            ("2", ts("2018-05-01 00:00:35"), ts("2018-05-01 00:30:45"), 3, 30.3, "Cash", 30.0, 300.3),
        ],
        SILVER_DDL,
    )
    got = sorted(daily_totals(silver).collect())
    assert got == [
        ("1", dt.date(2018, 5, 1), 3, Decimal("30.3"), Decimal("10.1"), Decimal("300.3")),
        ("1", dt.date(2018, 5, 2), 1, Decimal("10.1"), Decimal("10.1"), Decimal("100.1")),
    ]
    assert daily_totals(silver).schema.simpleString() == trips.DAILY_GOLD_SCHEMA.simpleString()


@pytest.mark.parametrize(
    "text,expected",
    [("1.0", 1), ("1.9", 1), ("-1.9", -1), (".5", 0), (" 2 ", 2), ("abc", None), ("", None), ("1e2", None), ("3000000000", None), (None, None)],
)
def test_truncating_integer_rule(spark, text, expected):
    assert spark.createDataFrame([(text,)], "v string").select(parse_truncated_int("v")).first()[0] == expected


def test_double_rule(spark):
    # made-up amount texts for the test, including malformed ones
    rows = spark.createDataFrame([(v,) for v in ["1e2", "NaN", "$12.50", "1,25", " 15432.7 ", "-0.5", ""]], "v string")
    got = [r[0] for r in rows.select(parse_double("v")).collect()]
    assert got[0] == 100.0 and got[1] != got[1] and got[2] is None and got[3] is None
    assert got[4] == 15432.7 and got[5] == -0.5 and got[6] is None


@pytest.mark.parametrize(
    "code,label",
    [("3", "No charge"), ("4", "Dispute"), ("5", "Unknown"), ("6", "Voided trip"), (None, "Undefined"), ("", "Undefined"),
     ("7", "Undefined"), ("1.0", "Undefined"), (" 1", "Undefined"), ("CRD", "Undefined")],
)
def test_payment_decoding(spark, code, label):
    df = spark.createDataFrame([(code,)], "paymentType string")
    assert df.select(decode("paymentType", trips.PAYMENT_LABELS, trips.UNDEFINED_LABEL)).first()[0] == label


def test_us_format_times(spark):
    df = spark.createDataFrame([("1/24/2088 12:25:39 AM",), ("03/02/2024 05:43:04 pm",), ("2/30/2024 1:00:00 AM",), ("2024-01-05 10:00:00",)], "v string")
    got = [r[0] for r in df.select(parse_timestamp_any("v")).collect()]
    assert got == [ts("2088-01-24 00:25:39"), ts("2024-03-02 17:43:04"), None, ts("2024-01-05 10:00:00")]


def test_rounding_ties_away_from_zero_and_overflow(spark):
    df = spark.createDataFrame([("a", 0.25), ("b", -0.25), ("c", 1e9), ("d", 0.15), ("d", 0.1)], "k string, x double")
    out = dict(df.groupBy("k").agg(*exact_sum_parts("x", "t")).select("k", exact_total("t")).collect())
    assert out == {"a": Decimal("0.3"), "b": Decimal("-0.3"), "c": None, "d": Decimal("0.3")}


def test_totals_null_groups_nan_and_no_card_trips(spark):
    silver = spark.createDataFrame(
        [
            (None, ts("2024-01-01 10:00:00"), None, 1, 2.0, "Credit", None, 10.0),
            (None, ts("2024-01-01 11:00:00"), None, 2, 3.0, "Credit", None, float("nan")),
            ("3", ts("2024-01-01 10:00:00"), None, 1, 2.0, "Cash", 1.0, 10.0),
            ("4", None, None, None, None, "Credit", None, None),
        ],
        SILVER_DDL,
    )
    got = {(r.VendorID, r.PickupDate): r for r in daily_totals(silver).collect()}
    assert set(got) == {(None, dt.date(2024, 1, 1)), ("4", None)}
    null_vendor = got[(None, dt.date(2024, 1, 1))]
    assert null_vendor.TotalPassengers == 3 and null_vendor.TotalTripDistance == Decimal("5.0")
    assert null_vendor.TotalTipAmount is None and null_vendor.TotalPaidAmount is None
    assert got[("4", None)].TotalPassengers is None


def test_hour_boundary_gives_two_groups(spark):
    silver = spark.createDataFrame(
        [("1", ts("2024-01-01 00:59:59"), None, 1, 1.0, "Credit", 0.0, 5.0), ("1", ts("2024-01-01 01:00:00"), None, 1, 1.0, "Credit", 0.0, 5.0)],
        SILVER_DDL,
    )
    assert hourly_totals(silver).count() == 2
    assert daily_totals(silver).count() == 1


def test_repartitioning_changes_no_total(spark):
    from tests.conftest import tables_dir
    from strata.sources.files import read_table

    silver = to_silver(read_table(spark, tables_dir("odd"), "trip_records"))
    a = sorted(vendor_totals(silver).collect(), key=repr)
    b = sorted(vendor_totals(silver.repartition(7, F.rand(3))).collect(), key=repr)
    assert a == b
