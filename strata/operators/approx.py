"""Cheap estimates: distinct counts, quantiles and sampled totals.

All three are mergeable sketches or per-row draws, so they aggregate map-side and
never gather a group's rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.amounts import exact_value
from strata.functions.parsing import is_finite
from strata.operators.totals import pickup_date

# Sketch size for distinct counts: 2^14 buckets give about 0.8% standard error,
# and small groups are counted exactly from the sketch's coupon list.
HLL_LG_K = 14
# percentile_approx accuracy: rank error at most 1/accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_distinct_per_day(silver_with_id: DataFrame, key: str = "Id") -> DataFrame:
    """Per vendor and pick-up day: exact rows and an HLL estimate of distinct ids."""
    return silver_with_id.groupBy(F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg(F.col(key), HLL_LG_K)).alias("distinct_ids"),
    )


def approx_quantiles_per_day(card: DataFrame, value: str = "totalAmount", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per vendor and pick-up day: value count, approximate median and 90th percentile."""
    v = F.col(value)
    rows = card.where(v.isNotNull() & ~F.isnan(v))
    q = F.percentile_approx(v, [0.5, 0.9], accuracy)
    return (
        rows.groupBy(F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate"))
        .agg(F.count(F.lit(1)).alias("trips"), q.alias("q"))
        .select("VendorID", "PickupDate", "trips", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def sampled_totals(card: DataFrame, fraction: float = 0.1, seed: int = 7) -> DataFrame:
    """Per vendor: trips and amount paid estimated from a Bernoulli sample of rows.

    Each row is kept independently with probability ``fraction``; counts and sums
    are scaled by ``1 / fraction``.  The same seed and partitioning give the same
    sample.
    """
    scale = 1.0 / fraction
    paid = F.col("totalAmount")
    sample = card.sample(withReplacement=False, fraction=fraction, seed=seed)
    return sample.groupBy(F.col("vendorID").alias("VendorID")).agg(
        F.round(F.count(F.lit(1)) * F.lit(scale)).cast("bigint").alias("est_trips"),
        (F.coalesce(F.sum(F.when(paid.isNotNull() & ~F.isnan(paid), paid)), F.lit(0.0)) * F.lit(scale)).alias("est_paid"),
    )


def tip_rate_by_hour(card: DataFrame) -> DataFrame:
    """Per pick-up hour of day: counted card trips and tips as a share of amount paid."""
    tip, paid = F.col("tipAmount"), F.col("totalAmount")
    counted = card.where(F.col("tpepPickupDateTime").isNotNull() & is_finite(tip) & is_finite(paid))
    grouped = counted.groupBy(F.hour("tpepPickupDateTime").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"),
        F.sum(exact_value(tip)).alias("tips"),
        F.sum(exact_value(paid)).alias("paid"),
    )
    rate = F.when(F.col("paid") != 0, F.col("tips").cast("double") / F.col("paid").cast("double"))
    return grouped.select(F.col("hour").cast("int"), "trips", rate.alias("tip_rate"))
