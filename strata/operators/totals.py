"""Silver to gold: card trips totalled per vendor and time bucket.

All totals use one ``groupBy().agg()``: Spark computes partial sums before the
shuffle (map-side combine), so only one small row per key and task crosses the
network, and a hot vendor or zone costs no more than a cold one.  Amounts are
summed as exact decimals and rounded once (see :mod:`strata.functions.amounts`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strata.functions import try_cast
from strata.functions.amounts import EXACT_SUM_TYPE, exact_sum_parts, exact_total, exact_value, finite_decimal_sum, int_total, unusable
from strata.operators.conform import card_trips

PICKUP = "tpepPickupDateTime"

# silver measure -> gold total
MEASURES = [
    ("tripDistance", "TotalTripDistance"),
    ("tipAmount", "TotalTipAmount"),
    ("totalAmount", "TotalPaidAmount"),
]


def pickup_date(col: str = PICKUP) -> Column:
    """Calendar day of the pick-up (session time zone, UTC in the jobs)."""
    return F.to_date(F.col(col))


def pickup_hour(col: str = PICKUP) -> Column:
    """Pick-up truncated to the hour."""
    return F.date_trunc("hour", F.col(col))


def pickup_month(col: str = PICKUP) -> Column:
    """First day of the pick-up month."""
    return F.trunc(F.col(col), "month")


GRAINS = {
    "day": ("PickupDate", pickup_date),
    "hour": ("PickupHour", pickup_hour),
    "month": ("PickupMonth", pickup_month),
}


def total_aggregates(total_type: str) -> tuple[list[Column], list[Column]]:
    """(aggregate expressions, final projections) for the four gold totals."""
    aggs = [int_total("passengerCount").alias("TotalPassengers")]
    finals = [F.col("TotalPassengers")]
    for source, name in MEASURES:
        aggs += exact_sum_parts(source, name)
        finals.append(exact_total(name, total_type))
    return aggs, finals


def totals_by(
    rows: DataFrame,
    keys: Sequence[tuple[str, Column]],
    total_type: str = "decimal(10,1)",
    count_trips: bool = False,
) -> DataFrame:
    """The four totals of ``rows`` per key; ``keys`` are (output name, expression).

    A NULL key is its own group.  With ``count_trips`` a ``trips`` row count
    follows the keys.
    """
    aggs, finals = total_aggregates(total_type)
    if count_trips:
        aggs = [F.count(F.lit(1)).alias("trips")] + aggs
        finals = [F.col("trips")] + finals
    grouped = rows.groupBy(*[expr.alias(name) for name, expr in keys]).agg(*aggs)
    return grouped.select(*[F.col(name) for name, _ in keys], *finals)


def card_totals(
    silver: DataFrame,
    grain: str | None = "day",
    total_type: str = "decimal(10,1)",
    count_trips: bool = False,
) -> DataFrame:
    """Gold: card trips totalled per vendor and ``grain`` ('day', 'hour', 'month' or None)."""
    keys = [("VendorID", F.col("vendorID"))]
    if grain is not None:
        name, bucket = GRAINS[grain]
        keys.append((name, bucket()))
    return totals_by(card_trips(silver), keys, total_type, count_trips)


def daily_totals(silver: DataFrame) -> DataFrame:
    """Card trips per vendor and UTC pick-up day."""
    return card_totals(silver, "day")


def hourly_totals(silver: DataFrame) -> DataFrame:
    """Card trips per vendor and pick-up hour."""
    return card_totals(silver, "hour")


def vendor_totals(silver: DataFrame) -> DataFrame:
    """Card trips per vendor over all time; all-time sums need 18 digits."""
    return card_totals(silver, None, "decimal(18,1)")


def monthly_totals(silver: DataFrame) -> DataFrame:
    """Card trips per vendor and calendar month, with a trip count."""
    return card_totals(silver, "month", "decimal(18,1)", count_trips=True)


def totals_by_payment(silver: DataFrame) -> DataFrame:
    """Daily totals per vendor for every payment label, with a trip count."""
    keys = [
        ("VendorID", F.col("vendorID")),
        ("PickupDate", pickup_date()),
        ("paymentType", F.col("paymentType")),
    ]
    return totals_by(silver, keys, count_trips=True)


def card_rollup(silver: DataFrame, total_type: str = "decimal(18,1)") -> DataFrame:
    """Card totals per vendor and day, per vendor, and overall, in one aggregation.

    ``rollup`` computes the three levels from one shuffle; ``grouping_id`` tells a
    subtotal row apart from a group whose vendor or date is NULL.
    """
    aggs, finals = total_aggregates(total_type)
    aggs = [F.count(F.lit(1)).alias("trips")] + aggs
    rolled = (
        card_trips(silver)
        .rollup(F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate"))
        .agg(F.grouping_id().alias("level_id"), *aggs)
    )
    level = F.when(F.col("level_id") == 0, "day").when(F.col("level_id") == 1, "vendor").otherwise("all")
    return rolled.select(level.alias("level"), "VendorID", "PickupDate", "trips", *finals)


def hourly_daily_reconciliation(card: DataFrame) -> DataFrame:
    """Per vendor and day: the unrounded daily paid sum and the sum of its hourly sums.

    The difference is always zero because the sums are exact decimals.
    """
    paid = finite_decimal_sum("totalAmount", EXACT_SUM_TYPE)
    hourly = card.groupBy(
        F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate"), pickup_hour().alias("PickupHour")
    ).agg(paid.alias("paid"))
    per_day = hourly.groupBy("VendorID", "PickupDate").agg(F.sum("paid").alias("hourly_paid"))
    daily = card.groupBy(F.col("vendorID").alias("VendorID"), pickup_date().alias("PickupDate")).agg(
        paid.alias("daily_paid")
    )
    # both sides hold one row per vendor and day, so this join is small
    joined = daily.join(
        per_day,
        (daily.VendorID.eqNullSafe(per_day.VendorID)) & (daily.PickupDate.eqNullSafe(per_day.PickupDate)),
        "inner",
    ).select(daily.VendorID, daily.PickupDate, "daily_paid", "hourly_paid")
    dec = "decimal(20,2)"
    return joined.select(
        "VendorID",
        "PickupDate",
        try_cast(F.col("daily_paid"), dec).alias("daily_paid"),
        try_cast(F.col("hourly_paid"), dec).alias("hourly_paid"),
        try_cast(F.col("hourly_paid") - F.col("daily_paid"), dec).alias("difference"),
    )


# ---------------------------------------------------------------------------
# Aggregate state for incremental gold.
#
# Gold can be kept up to date without rereading silver: per key it stores trip
# and value counts and exact decimal sums, which add and subtract exactly.  A
# changed trip contributes its old row with sign -1 and its new row with +1; the
# rounded gold columns are derived from the state.  A key whose trip count drops
# to zero stays as a zero row and is hidden by :func:`gold_from_state`.

STATE_SUM_TYPE = EXACT_SUM_TYPE


def state_columns() -> list[str]:
    cols = ["trips", "passengers__sum", "passengers__n"]
    for _, name in MEASURES:
        cols += [f"{name}__sum", f"{name}__n", f"{name}__bad"]
    return cols


def state_of(rows: DataFrame, keys: Sequence[tuple[str, Column]], sign: int = 1) -> DataFrame:
    """Per key, the signed contribution of ``rows`` (card trips only) to the gold state."""
    s = F.lit(sign).cast("bigint")
    pc = F.col("passengerCount")
    aggs = [
        F.sum(s).alias("trips"),
        F.sum(pc.cast("bigint") * s).alias("passengers__sum"),
        F.sum(F.when(pc.isNotNull(), s).otherwise(0)).alias("passengers__n"),
    ]
    for source, name in MEASURES:
        value = exact_value(source)
        signed = value if sign > 0 else -value
        aggs += [
            F.sum(signed).cast(STATE_SUM_TYPE).alias(f"{name}__sum"),
            F.sum(F.when(F.col(source).isNotNull(), s).otherwise(0)).alias(f"{name}__n"),
            F.sum(F.when(unusable(source).isNotNull(), s).otherwise(0)).alias(f"{name}__bad"),
        ]
    return card_trips(rows).groupBy(*[expr.alias(name) for name, expr in keys]).agg(*aggs)


def combine_states(states: DataFrame, key_names: Sequence[str]) -> DataFrame:
    """Add state rows with the same key."""
    aggs = [F.sum(c).cast(_state_type(c)).alias(c) for c in state_columns()]
    return states.groupBy(*key_names).agg(*aggs)


def state_totals(total_type: str = "decimal(10,1)") -> list[Column]:
    """The four gold totals as expressions over a state row."""
    finals = [F.when(F.col("passengers__n") > 0, try_cast(F.col("passengers__sum"), "int")).alias("TotalPassengers")]
    for _, name in MEASURES:
        ok = (F.col(f"{name}__n") > 0) & (F.col(f"{name}__bad") == 0)
        total = F.round(F.coalesce(F.col(f"{name}__sum"), F.lit(0).cast(STATE_SUM_TYPE)), 1)
        finals.append(F.when(ok, try_cast(total, total_type)).alias(name))
    return finals


def gold_from_state(
    state: DataFrame, key_names: Sequence[str], total_type: str = "decimal(10,1)", with_trips: bool = False
) -> DataFrame:
    """Gold columns of the keys that still have trips (and their trip count if asked)."""
    trips = [F.col("trips")] if with_trips else []
    return state.where(F.col("trips") > 0).select(*key_names, *trips, *state_totals(total_type))


def running_state(window: WindowSpec) -> list[Column]:
    """The state columns added up over ``window``."""
    return [F.sum(c).over(window).cast(_state_type(c)).alias(c) for c in state_columns()]


def _state_type(column: str) -> str:
    return STATE_SUM_TYPE if column.endswith("__sum") and column != "passengers__sum" else "bigint"


def rolling_card_totals(silver: DataFrame, days: int = 7, total_type: str = "decimal(18,1)") -> DataFrame:
    """Card totals per vendor over the ``days`` calendar days ending at each day with card trips.

    The per-day exact state is aggregated first (one small row per vendor and
    day, so a busy vendor costs no more than a quiet one); a range window over
    the day number then adds the states of the trailing days and the totals are
    rounded once.  Trips without a readable pick-up day are left out.
    """
    keys = [("VendorID", F.col("vendorID")), ("PickupDate", pickup_date())]
    daily = state_of(silver, keys).where(F.col("PickupDate").isNotNull())
    day_number = F.datediff(F.col("PickupDate"), F.lit("1970-01-01").cast("date"))
    trailing = Window.partitionBy("VendorID").orderBy(day_number).rangeBetween(-(days - 1), 0)
    summed = daily.select(
        "VendorID",
        "PickupDate",
        *running_state(trailing),
    )
    return gold_from_state(summed, ["VendorID", "PickupDate"], total_type, with_trips=True)
