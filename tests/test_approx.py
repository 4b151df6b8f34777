"""Approximate reports stay inside their stated error bounds (checked against exact answers)."""

from __future__ import annotations

import bisect
from collections import defaultdict

from pyspark.sql import functions as F

from strata.plans import reports
from strata.operators.conform import card_trips, to_silver
from strata.operators.totals import pickup_date
from strata.sources.files import read_table
from tests.conftest import tables_dir


def test_distinct_ids_within_five_percent_and_exact_below_one_hundred(spark):
    folder = tables_dir("sf0.01")
    approx = {(r.VendorID, r.PickupDate): r for r in reports.approx_distinct_trips_daily(spark, folder).collect()}
    silver = to_silver(read_table(spark, folder, "trip_records"), with_id=True)
    exact = silver.groupBy(F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("Id").alias("ids")
    )
    for r in exact.collect():
        got = approx[(r.VendorID, r.PickupDate)]
        assert got.rows == r.rows
        if r.ids < 100:
            assert got.distinct_ids == r.ids
        else:
            assert abs(got.distinct_ids - r.ids) <= 0.05 * r.ids


def test_quantiles_have_bounded_rank_error(spark):
    folder = tables_dir("sf0.01")
    approx = {(r.VendorID, r.PickupDate): r for r in reports.approx_fare_quantiles(spark, folder).collect()}
    card = card_trips(to_silver(read_table(spark, folder, "trip_records")))
    values = defaultdict(list)
    rows = card.where(F.col("totalAmount").isNotNull() & ~F.isnan("totalAmount")).select(
        "vendorID", pickup_date().alias("d"), "totalAmount"
    )
    for r in rows.collect():
        values[(r.vendorID, r.d)].append(r.totalAmount)
    assert set(values) == set(approx)
    for key, vals in values.items():
        vals.sort()
        n = len(vals)
        got = approx[key]
        assert got.trips == n
        for p, v in [(0.5, got.p50), (0.9, got.p90)]:
            assert v in vals
            below = bisect.bisect_left(vals, v) / n
            at_or_below = bisect.bisect_right(vals, v) / n
            assert below <= p + 0.01 and at_or_below >= p - 0.01


def test_sampled_totals_repeat_with_the_seed_and_scale_by_ten(spark):
    folder = tables_dir("sf0.01")
    a = sorted(reports.sampled_vendor_totals(spark, folder).collect(), key=repr)
    b = sorted(reports.sampled_vendor_totals(spark, folder).collect(), key=repr)
    assert a == b
    assert all(r.est_trips % 10 == 0 for r in a)
    card = card_trips(to_silver(read_table(spark, folder, "trip_records")))
    exact = dict(card.groupBy("vendorID").count().collect())
    big = [r for r in a if exact.get(r.VendorID, 0) >= 1000]
    assert big and all(abs(r.est_trips - exact[r.VendorID]) <= 0.15 * exact[r.VendorID] for r in big)
