"""The demand forecast beats a flat one and never looks ahead."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators.conform import to_silver
from strata.operators.demand import forecast_pickups
from strata.plans import reports
from tests.conftest import tables_dir

HISTORY_HOURS = 84 * 24


def test_forecast_covers_every_hour_and_beats_the_mean(spark):
    found = reports.zone_demand_forecast(spark, tables_dir("sf0.1"))
    trips = to_silver(spark.read.parquet(f"{tables_dir('sf0.1')}/trip_records.parquet").distinct(), keep=["puLocationId"])
    history = trips.where(f"tpepPickupDateTime >= '{reports.HISTORY_START}' and tpepPickupDateTime < '{reports.FORECAST_WEEK}'")
    means = history.where("puLocationId is not null").groupBy("puLocationId").agg((F.count("*") / HISTORY_HOURS).alias("mean"))
    error = lambda guess: F.sum(F.pow(F.col("trips") - F.col(guess), 2))
    rows, least, own, flat = found.join(means, "puLocationId").agg(F.count("predictions"), F.min("predictions"), error("predictions"), error("mean")).first()
    assert rows == found.count() == 168 * means.count() and least >= 0
    assert own <= 0.8 * flat


def test_trips_of_the_forecast_week_change_no_prediction(spark):
    past = [("7", f"2024-01-{d:02} 08:10:00") for d in range(1, 15)] + [("8", "2024-01-03 09:00:00"), (None, "2024-01-04 09:00:00")]
    ahead = [("7", "2024-01-15 08:00:00"), ("7", "2024-01-21 23:59:59"), ("9", "2024-01-16 08:00:00"), ("7", "2024-01-22 00:00:00"), ("7", None)]
    made = lambda rows: forecast_pickups(
        spark.createDataFrame(rows, "puLocationId string, at string").withColumn("tpepPickupDateTime", F.to_timestamp("at")), "2024-01-01", "2024-01-15"
    )
    before, after = ({(r["puLocationId"], r["PickupHour"].isoformat()): r for r in made(rows).collect()} for rows in (past, past + ahead))
    assert {k: r["predictions"] for k, r in before.items()} == {k: r["predictions"] for k, r in after.items()}
    assert {k for k, r in after.items() if r["trips"]} == {("7", "2024-01-15T08:00:00"), ("7", "2024-01-21T23:00:00")}
    assert {zone for zone, _ in after} == {"7", "8"}
