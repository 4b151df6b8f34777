"""Trip reports and source-quality checks over a folder of tables.

Each function takes a session and the folder that holds the tables and returns a
lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions import try_cast
from strata.functions.amounts import EXACT_SUM_TYPE, finite_decimal_sum
from strata.functions.parsing import parse_double, parse_timestamp
from strata.operators import approx, demand, quality, totals, zones
from strata.operators.conform import card_trips as select_card_trips
from strata.operators.conform import distinct_landing, silver_columns, split_quarantine, to_silver, to_silver_us_times
from strata.plans.workspace import open_workspace
from strata.session import use_utc
from strata.sources.files import read_table
from strata.sources.tables import refresh_managed_table


def _landing(spark: SparkSession, tables: str) -> DataFrame:
    """The landing rows of the original extract."""
    use_utc(spark)
    return read_table(spark, tables, "trip_records")


def _silver(spark: SparkSession, tables: str, with_id: bool = False) -> DataFrame:
    return to_silver(_landing(spark, tables), with_id=with_id)


def card_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Silver rows paid by card."""
    return select_card_trips(_silver(spark, tables))


def payment_label_decode(spark: SparkSession, tables: str) -> DataFrame:
    """Every landing row's raw payment code and its label."""
    return quality.payment_labels(_landing(spark, tables))


def daily_totals_by_payment(spark: SparkSession, tables: str) -> DataFrame:
    """Daily totals per vendor and payment label."""
    return totals.totals_by_payment(_silver(spark, tables))


def vendor_totals(spark: SparkSession, tables: str) -> DataFrame:
    """All-time card totals per vendor."""
    return totals.vendor_totals(_silver(spark, tables))


def monthly_vendor_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card totals per vendor and calendar month."""
    return totals.monthly_totals(_silver(spark, tables))


def card_totals_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Card totals per vendor and day, per vendor and overall."""
    return totals.card_rollup(_silver(spark, tables))


def pickup_zone_daily_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card totals per raw pick-up zone and UTC day.

    The zone is carried along in the same projection as the silver columns, so no
    join back to the landing rows is needed.
    """
    raw = _landing(spark, tables)
    rows = raw.select("puLocationId", *silver_columns())
    keys = [("puLocationId", F.col("puLocationId")), ("PickupDate", totals.pickup_date())]
    return totals.totals_by(select_card_trips(rows), keys, count_trips=True)


def zone_pair_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips and amount paid per pick-up and drop-off zone pair."""
    raw = _landing(spark, tables)
    paid = parse_double("totalAmount")
    return raw.groupBy("puLocationId", "doLocationId").agg(
        F.count(F.lit(1)).alias("trips"),
        try_cast(F.round(finite_decimal_sum(paid, EXACT_SUM_TYPE), 1), "decimal(12,1)").alias("paid"),
    )


def tip_rate_by_hour(spark: SparkSession, tables: str) -> DataFrame:
    """Tips as a share of amount paid for card trips, per hour of day."""
    return approx.tip_rate_by_hour(card_trips(spark, tables))


def top_pickup_zones(spark: SparkSession, tables: str) -> DataFrame:
    """The ten busiest pick-up zones."""
    return quality.top_zones(_landing(spark, tables))


def hourly_daily_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Hourly paid sums added up per day against the daily paid sums."""
    return totals.hourly_daily_reconciliation(card_trips(spark, tables))


def approx_distinct_trips_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Rows and estimated distinct trip ids per vendor and day."""
    return approx.approx_distinct_per_day(_silver(spark, tables, with_id=True))


def approx_fare_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate median and 90th percentile of amount paid per vendor and day."""
    return approx.approx_quantiles_per_day(card_trips(spark, tables))


def sampled_vendor_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card trips and amount paid per vendor estimated from a 10% sample."""
    return approx.sampled_totals(card_trips(spark, tables))


def us_format_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Silver that also reads month/day/year times with a 12-hour clock."""
    return to_silver_us_times(_landing(spark, tables))


def time_order_violations(spark: SparkSession, tables: str) -> DataFrame:
    """Trips per vendor whose drop-off precedes the pick-up."""
    return quality.time_order_violations(_silver(spark, tables))


def cast_failure_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Present and unparsable values per typed column."""
    return quality.cast_failure_counts(_landing(spark, tables))


def column_null_profile(spark: SparkSession, tables: str) -> DataFrame:
    """NULLs, blanks, distinct values and longest text per landing column."""
    return quality.column_null_profile(_landing(spark, tables))


def duplicate_landing_rows(spark: SparkSession, tables: str) -> DataFrame:
    """Landing ids that occur more than once, and whether the copies agree."""
    return quality.duplicate_ids(_landing(spark, tables))


def deduplicated_silver(spark: SparkSession, tables: str) -> DataFrame:
    """Silver with row id from the distinct landing rows."""
    return to_silver(distinct_landing(_landing(spark, tables)), with_id=True)


def payment_code_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Distribution of raw payment codes with their labels."""
    return quality.payment_code_profile(_landing(spark, tables))


def amount_consistency(spark: SparkSession, tables: str) -> DataFrame:
    """Trips whose total differs from the sum of their charges, per payment label."""
    return quality.amount_consistency(_landing(spark, tables))


def trip_quarantine(spark: SparkSession, tables: str) -> DataFrame:
    """Loadable rows to silver, unparsable rows to a quarantine table with a reason.

    A load report table records how many rows went each way; together they are
    all landing rows.
    """
    ws = open_workspace(spark, "trip_quarantine")
    good, bad = split_quarantine(_landing(spark, tables))
    refresh_managed_table(good, ws.table("trips_silver"))
    refresh_managed_table(bad, ws.table("trips_quarantine"))
    report = spark.table(ws.table("trips_silver")).agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit("loaded").alias("outcome"), "rows"
    ).unionByName(
        spark.table(ws.table("trips_quarantine")).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit("quarantined").alias("outcome"), "rows"
        )
    )
    refresh_managed_table(report, ws.table("trips_load_report"))
    return spark.table(ws.table("trips_quarantine"))


def late_delivery_report(spark: SparkSession, tables: str) -> DataFrame:
    """Late delivered rows per UTC landing day."""
    use_utc(spark)
    return quality.late_delivery_report(read_table(spark, tables, "trip_deliveries"))


def delivery_file_validation(spark: SparkSession, tables: str) -> DataFrame:
    """Row counts, restated and new ids and bad rows per delivered file."""
    use_utc(spark)
    return quality.delivery_file_validation(read_table(spark, tables, "trip_deliveries"), _landing(spark, tables))


def id_conflicts(spark: SparkSession, tables: str) -> DataFrame:
    """Trip ids with more than one content across the extract and deliveries."""
    return quality.id_conflicts(_landing(spark, tables), read_table(spark, tables, "trip_deliveries"))


def daily_card_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card trips per vendor and UTC day straight from the landing rows, without storing layers."""
    return totals.daily_totals(_silver(spark, tables))


def hourly_card_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card trips per vendor and pick-up hour straight from the landing rows."""
    return totals.hourly_totals(_silver(spark, tables))


def rolling_vendor_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Card totals per vendor over the 7 days ending at each day with card trips."""
    return totals.rolling_card_totals(_silver(spark, tables))


def peak_trips_in_progress(spark: SparkSession, tables: str) -> DataFrame:
    """The most trips each vendor had in progress at once on each day: the fleet it needed."""
    return demand.peak_in_progress(to_silver(_landing(spark, tables).distinct()))


# The forecast week, and the first pick-ups that count as its history.
HISTORY_START, FORECAST_WEEK = "2024-01-01 00:00:00", "2024-03-25 00:00:00"


def zone_demand_forecast(spark: SparkSession, tables: str, history_start: str = HISTORY_START, week_start: str = FORECAST_WEEK) -> DataFrame:
    """Hourly pick-ups of every zone in the forecast week, beside what the weeks before let expect."""
    trips = distinct_landing(_landing(spark, tables), [parse_timestamp(totals.PICKUP).alias(totals.PICKUP), "puLocationId"])
    return demand.forecast_pickups(trips, history_start, week_start)


def double_charged_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of card trips that look like one ride charged twice under different ids."""
    return quality.double_charges(to_silver(_landing(spark, tables).distinct(), with_id=True, keep=["puLocationId"]))


def overcharged_trips(spark: SparkSession, tables: str) -> DataFrame:
    """Trips that cost far more than others between the same two zones, to check them for overcharging."""
    return zones.overcharged(to_silver(_landing(spark, tables).distinct(), with_id=True, keep=["puLocationId", "doLocationId"]))


def public_zone_flows(spark: SparkSession, tables: str) -> DataFrame:
    """Trip counts between zones as finely as can be published with no count below ten."""
    return zones.publishable_flows(to_silver(_landing(spark, tables).distinct(), keep=["puLocationId", "doLocationId"]))
