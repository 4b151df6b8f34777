"""When and where trips take place: trips in progress at once, and hourly pick-ups ahead."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.totals import PICKUP

DROPOFF = "tpepDropoffDateTime"
WEEK_HOURS = 168


def peak_in_progress(silver: DataFrame) -> DataFrame:
    """The most trips each vendor had in progress at once on every day with pick-ups, and when first.

    A trip counts from its pick-up to just before its drop-off.  Trips are first reduced
    to one change of the count per vendor and second.  Each day is then counted on its
    own, starting at midnight with the trips carried over from earlier days, so a
    vendor's days are independent and none has more rows than seconds.
    """
    begin = F.struct(F.col(PICKUP).alias("moment"), F.lit(1).alias("change"), F.lit(True).alias("begun"))
    end = F.struct(F.col(DROPOFF).alias("moment"), F.lit(-1).alias("change"), F.lit(False).alias("begun"))
    events = silver.where(F.col(DROPOFF) > F.col(PICKUP)).select(F.col("vendorID").alias("VendorID"), F.inline(F.array(begin, end)))
    moments = events.groupBy("VendorID", "moment").agg(F.sum("change").alias("change"), F.max("begun").alias("begun"))
    moments = moments.withColumn("PickupDate", F.to_date("moment"))

    days = moments.groupBy("VendorID", "PickupDate").agg(F.sum("change").alias("change"))
    earlier = Window.partitionBy("VendorID").orderBy("PickupDate").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(
        "VendorID",
        F.col("PickupDate").cast("timestamp").alias("moment"),
        F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("change"),
        F.lit(False).alias("begun"),
        "PickupDate",
    )
    so_far = Window.partitionBy("VendorID", "PickupDate").orderBy("moment").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    counted = moments.unionByName(carried).withColumn("trips", F.sum("change").over(so_far))
    peak = F.max(F.struct("trips", (-F.unix_micros("moment")).alias("before"))).alias("peak")
    peaks = counted.groupBy("VendorID", "PickupDate").agg(peak, F.max("begun").alias("begun")).where("begun")
    return peaks.select("VendorID", "PickupDate", F.col("peak.trips").alias("peak_trips"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at"))


def forecast_pickups(trips: DataFrame, history_start: str, week_start: str, zone: str = "puLocationId", prior: float = 20.0) -> DataFrame:
    """Pick-ups of every known zone in each hour of the week from ``week_start``, with a forecast from the weeks before.

    A zone's usual week follows the shape of the whole city's; where the zone itself has
    enough trips at an hour, its own record takes over.  ``prior`` is the weight of the
    city's shape, in trips.  The trips are aggregated once, to one row per zone and hour
    of the week, and all else works on that table.
    """
    start = F.lit(week_start).cast("timestamp")
    hours = F.floor((F.unix_timestamp(PICKUP) - F.unix_timestamp(start)) / 3600)
    past = F.col(PICKUP) < start
    in_range = (F.col(PICKUP) >= F.lit(history_start).cast("timestamp")) & (hours < WEEK_HOURS) & F.col(zone).isNotNull()
    weeks = (F.unix_timestamp(start) - F.unix_timestamp(F.lit(history_start).cast("timestamp"))) / (3600 * WEEK_HOURS)
    counts = trips.where(in_range).groupBy(zone, F.pmod(hours, F.lit(WEEK_HOURS)).cast("int").alias("hour"))
    counts = counts.agg(F.count_if(past).alias("past"), F.count_if(~past).alias("trips"))

    zones = counts.groupBy(zone).agg(F.sum("past").alias("zone_trips")).where("zone_trips > 0")
    grid = zones.select(zone, "zone_trips", F.explode(F.sequence(F.lit(0), F.lit(WEEK_HOURS - 1))).alias("hour"))
    city = counts.groupBy("hour").agg(F.sum("past").alias("city_trips"))  # one row per hour of the week
    city = city.withColumn("share", F.col("city_trips") / F.sum("city_trips").over(Window.partitionBy()))
    usual = F.col("zone_trips") / weeks * F.coalesce("share", F.lit(0.0))
    seen = F.coalesce("past", F.lit(0))
    joined = grid.join(counts, [zone, "hour"], "left").join(F.broadcast(city), "hour", "left")
    return joined.select(
        zone,
        F.timestamp_seconds(F.unix_timestamp(start) + F.col("hour") * 3600).alias("PickupHour"),
        F.coalesce("trips", F.lit(0)).alias("trips"),
        (usual * (seen + prior) / (usual * weeks + prior)).alias("predictions"),
    )
