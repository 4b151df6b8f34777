"""Physical plans: filters reach the Parquet scan, only needed columns are read,
and gold totals shuffle once (partial aggregation before the exchange)."""

from __future__ import annotations

import os

import pytest

from strata.operators.conform import to_silver
from strata.operators.totals import daily_totals, hourly_totals
from strata.sources.files import read_table
from tests.conftest import tables_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module", autouse=True)
def full_plan_strings(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture(scope="module")
def stored_silver(spark, scratch):
    path = os.path.join(scratch, "plan-silver")
    to_silver(read_table(spark, tables_dir("odd"), "trip_records")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def test_card_filter_is_pushed_to_the_scan(stored_silver):
    plan = plan_text(daily_totals(stored_silver))
    assert "PushedFilters: [IsNotNull(paymentType), EqualTo(paymentType,Credit)]" in plan


def test_gold_reads_only_the_columns_it_needs(stored_silver):
    plan = plan_text(daily_totals(stored_silver))
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "tpepDropoffDateTime" not in read_schema
    for column in ["vendorID", "tpepPickupDateTime", "passengerCount", "tripDistance", "paymentType", "tipAmount", "totalAmount"]:
        assert column in read_schema


@pytest.mark.parametrize("totals", [daily_totals, hourly_totals])
def test_gold_shuffles_once_after_partial_aggregation(stored_silver, totals):
    plan = plan_text(totals(stored_silver))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("HashAggregate") == 2


def test_silver_is_a_narrow_projection(spark):
    raw = read_table(spark, tables_dir("odd"), "trip_records")
    plan = plan_text(to_silver(raw))
    assert "Exchange" not in plan
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "puLocationId" not in read_schema and "fareAmount" not in read_schema


def _partial_below_every_hash_exchange(plan: str) -> bool:
    """Each hash exchange sits directly on a partial aggregation (map-side combine)."""
    lines = plan.splitlines()
    for i, line in enumerate(lines):
        if "Exchange hashpartitioning" in line:
            below = next((lines[j] for j in range(i + 1, len(lines)) if lines[j].strip()), "")
            if "HashAggregate" not in below or "partial_" not in below:
                return False
    return True


def test_hot_zone_totals_and_id_conflicts_combine_before_shuffling(spark):
    from strata.plans import reports

    folder = tables_dir("odd")
    for df in [reports.pickup_zone_daily_totals(spark, folder), reports.id_conflicts(spark, folder), reports.column_null_profile(spark, folder)]:
        plan = plan_text(df)
        assert "Exchange hashpartitioning" in plan
        assert _partial_below_every_hash_exchange(plan)
