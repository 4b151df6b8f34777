"""Reference SQL (DuckDB dialect) for the trip queries whose result can be stated exactly.

Each constant computes, over views named after the project tables
(``trip_records``, ``trip_deliveries``, ``model_runs``, ``model_versions``),
the rows a query must return.  The tests run the Spark query and this SQL over
the same tables and compare the results as multisets.  Output columns are cast to
the Spark types.
"""

_TIME = r"try_strptime(regexp_extract({c}, '^\s*(\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:\d{{2}}:\d{{2}})\s*$', 1), '%Y-%m-%d %H:%M:%S')"
_INT = (
    r"CASE WHEN regexp_matches({c}, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$') "
    r"THEN TRY_CAST(regexp_extract({c}, '^\s*([+-]?)', 1) || '0' || regexp_extract({c}, '^\s*[+-]?(\d*)', 1) AS INTEGER) END"
)
_DOUBLE = (
    r"TRY_CAST(NULLIF(regexp_extract({c}, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\s*$', 1), '') AS DOUBLE)"
)
_LABEL = (
    "CASE {c} WHEN '1' THEN 'Credit' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge' "
    "WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip' ELSE 'Undefined' END"
)


def silver_select(extra: str = "", source: str = "trip_records", time_rule: str = _TIME) -> str:
    """Typed silver rows with the row id; ``extra`` raw columns of the same row follow."""
    cols = [
        "_c0 AS Id",
        "vendorID",
        time_rule.format(c="tpepPickupDateTime") + " AS tpepPickupDateTime",
        time_rule.format(c="tpepDropoffDateTime") + " AS tpepDropoffDateTime",
        _INT.format(c="passengerCount") + " AS passengerCount",
        _DOUBLE.format(c="tripDistance") + " AS tripDistance",
        _LABEL.format(c="paymentType") + " AS paymentType",
        _DOUBLE.format(c="tipAmount") + " AS tipAmount",
        _DOUBLE.format(c="totalAmount") + " AS totalAmount",
    ]
    if extra:
        cols.append(extra)
    return "SELECT " + ",\n  ".join(cols) + f"\nFROM {source}"


# Typed silver rows with the row id, by the parsing rules of the silver layer.
SILVER_WITH_ID_ROWS = silver_select()

SILVER_ROWS = f"""
SELECT vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance, paymentType,
       tipAmount, totalAmount
FROM ({SILVER_WITH_ID_ROWS})
"""

CARD_TRIP_ROWS = f"SELECT * FROM ({SILVER_ROWS}) WHERE paymentType = 'Credit'"

PAYMENT_LABELS = f"SELECT _c0, paymentType, {_LABEL.format(c='paymentType')} AS paymentLabel FROM trip_records"


def _exact_total(col: str, name: str, out_type: str) -> str:
    """Exact decimal sum rounded once; NULL on NaN, infinity or overflow."""
    return (
        f"CASE WHEN COUNT(*) FILTER (WHERE {col} IS NOT NULL AND TRY_CAST({col} AS DECIMAL(28,10)) IS NULL) = 0 "
        f"THEN TRY_CAST(ROUND(SUM(TRY_CAST({col} AS DECIMAL(28,10))), 1) AS {out_type}) END AS {name}"
    )


def _totals(out_type: str) -> str:
    return ",\n  ".join(
        [
            "TRY_CAST(SUM(passengerCount) AS INTEGER) AS TotalPassengers",
            _exact_total("tripDistance", "TotalTripDistance", out_type),
            _exact_total("tipAmount", "TotalTipAmount", out_type),
            _exact_total("totalAmount", "TotalPaidAmount", out_type),
        ]
    )


TOTALS_10 = _totals("DECIMAL(10,1)")
TOTALS_18 = _totals("DECIMAL(18,1)")

def card_totals_sql(silver_with_id: str, bucket: str, name: str) -> str:
    """Gold totals of card trips per vendor and time bucket over a silver-with-id query."""
    return f"""
SELECT vendorID AS VendorID, {bucket} AS {name},
  {TOTALS_10}
FROM ({silver_with_id}) WHERE paymentType = 'Credit' GROUP BY 1, 2
"""


DAY = "CAST(tpepPickupDateTime AS DATE)"
HOUR = "date_trunc('hour', tpepPickupDateTime)"

DAILY_CARD_TOTALS = card_totals_sql(SILVER_WITH_ID_ROWS, DAY, "PickupDate")

HOURLY_CARD_TOTALS = card_totals_sql(SILVER_WITH_ID_ROWS, HOUR, "PickupHour")

VENDOR_CARD_TOTALS = f"""
SELECT vendorID AS VendorID,
  {TOTALS_18}
FROM ({CARD_TRIP_ROWS}) GROUP BY 1
"""

MONTHLY_CARD_TOTALS = f"""
SELECT vendorID AS VendorID, CAST(date_trunc('month', tpepPickupDateTime) AS DATE) AS PickupMonth,
  COUNT(*) AS trips,
  {TOTALS_18}
FROM ({CARD_TRIP_ROWS}) GROUP BY 1, 2
"""

DAILY_TOTALS_BY_PAYMENT = f"""
SELECT vendorID AS VendorID, CAST(tpepPickupDateTime AS DATE) AS PickupDate, paymentType,
  COUNT(*) AS trips,
  {TOTALS_10}
FROM ({SILVER_ROWS}) GROUP BY 1, 2, 3
"""

CARD_TOTALS_ROLLUP = f"""
SELECT CASE GROUPING(vendorID, CAST(tpepPickupDateTime AS DATE)) WHEN 0 THEN 'day' WHEN 1 THEN 'vendor'
       ELSE 'all' END AS level,
  vendorID AS VendorID, CAST(tpepPickupDateTime AS DATE) AS PickupDate,
  COUNT(*) AS trips,
  {TOTALS_18}
FROM ({CARD_TRIP_ROWS})
GROUP BY ROLLUP (vendorID, CAST(tpepPickupDateTime AS DATE))
"""

PICKUP_ZONE_DAILY_TOTALS = f"""
SELECT puLocationId, CAST(s.tpepPickupDateTime AS DATE) AS PickupDate,
  COUNT(*) AS trips,
  {TOTALS_10}
FROM ({silver_select("puLocationId")}) s
WHERE paymentType = 'Credit'
GROUP BY 1, 2
"""

ZONE_PAIR_TRIPS = f"""
SELECT puLocationId, doLocationId, COUNT(*) AS trips,
  CAST(ROUND(SUM(TRY_CAST(totalAmount AS DECIMAL(28,10))), 1) AS DECIMAL(12,1)) AS paid
FROM ({silver_select("puLocationId, doLocationId")})
GROUP BY 1, 2
"""

TIP_RATE_BY_HOUR = f"""
SELECT CAST(hour(tpepPickupDateTime) AS INTEGER) AS hour, COUNT(*) AS trips,
  CASE WHEN SUM(CAST(totalAmount AS DECIMAL(28,10))) <> 0
       THEN CAST(SUM(CAST(tipAmount AS DECIMAL(28,10))) AS DOUBLE)
            / CAST(SUM(CAST(totalAmount AS DECIMAL(28,10))) AS DOUBLE) END AS tip_rate
FROM ({CARD_TRIP_ROWS})
WHERE tpepPickupDateTime IS NOT NULL AND isfinite(tipAmount) AND isfinite(totalAmount)
GROUP BY 1
"""

TOP_PICKUP_ZONES = """
WITH z AS (SELECT puLocationId, COUNT(*) AS trips FROM trip_records GROUP BY 1),
     t AS (SELECT SUM(trips) AS all_rows FROM z)
SELECT CAST(row_number() OVER (ORDER BY trips DESC, puLocationId ASC) AS INTEGER) AS rank,
  puLocationId, trips, CAST(trips AS DOUBLE) / CAST(all_rows AS DOUBLE) AS share
FROM z, t WHERE puLocationId IS NOT NULL
QUALIFY rank <= 10
"""

HOURLY_DAILY_RECONCILIATION = f"""
WITH c AS (SELECT vendorID AS VendorID, CAST(tpepPickupDateTime AS DATE) AS PickupDate,
                  date_trunc('hour', tpepPickupDateTime) AS PickupHour,
                  CASE WHEN NOT isnan(totalAmount) THEN TRY_CAST(totalAmount AS DECIMAL(28,10)) END AS paid
           FROM ({CARD_TRIP_ROWS})),
     h AS (SELECT VendorID, PickupDate, PickupHour, SUM(paid) AS paid FROM c GROUP BY 1, 2, 3),
     hd AS (SELECT VendorID, PickupDate, SUM(paid) AS hourly_paid FROM h GROUP BY 1, 2),
     d AS (SELECT VendorID, PickupDate, SUM(paid) AS daily_paid FROM c GROUP BY 1, 2)
SELECT d.VendorID, d.PickupDate, CAST(daily_paid AS DECIMAL(20,2)) AS daily_paid,
  CAST(hourly_paid AS DECIMAL(20,2)) AS hourly_paid,
  CAST(hourly_paid - daily_paid AS DECIMAL(20,2)) AS difference
FROM d JOIN hd ON d.VendorID IS NOT DISTINCT FROM hd.VendorID AND d.PickupDate IS NOT DISTINCT FROM hd.PickupDate
"""

TIME_ORDER_VIOLATIONS = f"""
SELECT vendorID,
  COUNT(*) FILTER (WHERE tpepPickupDateTime IS NOT NULL AND tpepDropoffDateTime IS NOT NULL) AS timed,
  COUNT(*) FILTER (WHERE tpepDropoffDateTime < tpepPickupDateTime) AS reversed,
  COUNT(*) FILTER (WHERE tpepDropoffDateTime = tpepPickupDateTime) AS zero_length
FROM ({SILVER_ROWS}) GROUP BY 1
"""

PAYMENT_CODE_PROFILE = """
WITH c AS (SELECT paymentType, COUNT(*) AS trips FROM trip_records GROUP BY 1)
SELECT paymentType,
  CASE paymentType WHEN '1' THEN 'Credit' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge'
       WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip'
       ELSE 'Undefined' END AS paymentLabel,
  trips, CAST(trips AS DOUBLE) / CAST(SUM(trips) OVER () AS DOUBLE) AS share
FROM c
"""

DUPLICATE_LANDING_ROWS = """
SELECT _c0, COUNT(*) AS copies, COUNT(DISTINCT t) = 1 AS identical
FROM (SELECT _c0, t FROM trip_records t) GROUP BY 1 HAVING COUNT(*) > 1
"""

DEDUPLICATED_SILVER = SILVER_WITH_ID_ROWS.replace("FROM trip_records", "FROM (SELECT DISTINCT * FROM trip_records)")

LAYER_ROW_COUNTS = f"""
SELECT 'bronze' AS layer, COUNT(*) AS rows FROM trip_records
UNION ALL SELECT 'silver', COUNT(*) FROM trip_records
UNION ALL SELECT 'gold', COUNT(*) FROM ({DAILY_CARD_TOTALS})
"""

LANDING_ROWS = "SELECT * FROM trip_records"

_RAW_AND_PARSED = silver_select(
    "tpepPickupDateTime AS r1, tpepDropoffDateTime AS r2, passengerCount AS r3, tripDistance AS r4, "
    "tipAmount AS r5, totalAmount AS r6, paymentType AS r7"
)

CAST_FAILURE_COUNTS = f"""
WITH p AS ({_RAW_AND_PARSED})
SELECT 'tpepPickupDateTime' AS column_name, COUNT(r1) AS present,
       COUNT(*) FILTER (WHERE r1 IS NOT NULL AND tpepPickupDateTime IS NULL) AS failed FROM p
UNION ALL SELECT 'tpepDropoffDateTime', COUNT(r2), COUNT(*) FILTER (WHERE r2 IS NOT NULL AND tpepDropoffDateTime IS NULL) FROM p
UNION ALL SELECT 'passengerCount', COUNT(r3), COUNT(*) FILTER (WHERE r3 IS NOT NULL AND passengerCount IS NULL) FROM p
UNION ALL SELECT 'tripDistance', COUNT(r4), COUNT(*) FILTER (WHERE r4 IS NOT NULL AND tripDistance IS NULL) FROM p
UNION ALL SELECT 'tipAmount', COUNT(r5), COUNT(*) FILTER (WHERE r5 IS NOT NULL AND tipAmount IS NULL) FROM p
UNION ALL SELECT 'totalAmount', COUNT(r6), COUNT(*) FILTER (WHERE r6 IS NOT NULL AND totalAmount IS NULL) FROM p
UNION ALL SELECT 'paymentType', COUNT(r7), COUNT(*) FILTER (WHERE r7 IS NOT NULL AND paymentType = 'Undefined') FROM p
"""

_LANDING_COLUMNS = (
    "_c0, vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance, puLocationId, "
    "doLocationId, startLon, startLat, endLon, endLat, rateCodeId, storeAndFwdFlag, paymentType, fareAmount, "
    "extra, mtaTax, improvementSurcharge, tipAmount, tollsAmount, totalAmount"
)

COLUMN_NULL_PROFILE = f"""
WITH cells AS (SELECT column_name, value FROM trip_records
               UNPIVOT INCLUDE NULLS (value FOR column_name IN ({_LANDING_COLUMNS})))
SELECT column_name,
  COUNT(*) FILTER (WHERE value IS NULL) AS nulls,
  COUNT(*) FILTER (WHERE value IS NOT NULL AND regexp_matches(value, '^\\s*$')) AS blanks,
  COUNT(DISTINCT value) AS distinct_values,
  CAST(MAX(length(value)) AS INTEGER) AS max_length
FROM cells GROUP BY 1
"""

AMOUNT_CONSISTENCY = """
WITH n AS (
  SELECT CASE paymentType WHEN '1' THEN 'Credit' WHEN '2' THEN 'Cash' WHEN '3' THEN 'No charge'
              WHEN '4' THEN 'Dispute' WHEN '5' THEN 'Unknown' WHEN '6' THEN 'Voided trip'
              ELSE 'Undefined' END AS paymentLabel,
    [fareAmount, extra, mtaTax, improvementSurcharge, tipAmount, tollsAmount, totalAmount] AS raw
  FROM trip_records),
p AS (SELECT paymentLabel, list_transform(raw, lambda x: TRY_CAST(NULLIF(regexp_extract(x,
          '^\\s*([+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?|NaN)\\s*$', 1), '') AS DOUBLE)) AS v FROM n),
q AS (SELECT paymentLabel, v, list_bool_and(list_transform(v, lambda x: x IS NOT NULL AND isfinite(x))) AS ok FROM p)
SELECT paymentLabel, COUNT(*) AS rows, COUNT(*) FILTER (WHERE ok) AS checked,
  COUNT(*) FILTER (WHERE ok AND abs(CAST(v[7] AS DECIMAL(20,4)) - (CAST(v[1] AS DECIMAL(20,4))
      + CAST(v[2] AS DECIMAL(20,4)) + CAST(v[3] AS DECIMAL(20,4)) + CAST(v[4] AS DECIMAL(20,4))
      + CAST(v[5] AS DECIMAL(20,4)) + CAST(v[6] AS DECIMAL(20,4)))) > 0.005) AS mismatched
FROM q GROUP BY 1
"""

_QUARANTINE_TAGGED = f"""
SELECT Id AS _c0, r1 AS rp, r3 AS rc, r4 AS rd, r5 AS rt, r6 AS ra,
  CASE WHEN tpepPickupDateTime IS NULL THEN 'tpepPickupDateTime'
       WHEN r3 IS NOT NULL AND passengerCount IS NULL THEN 'passengerCount'
       WHEN r4 IS NOT NULL AND tripDistance IS NULL THEN 'tripDistance'
       WHEN r5 IS NOT NULL AND tipAmount IS NULL THEN 'tipAmount'
       WHEN r6 IS NOT NULL AND totalAmount IS NULL THEN 'totalAmount' END AS reason
FROM ({_RAW_AND_PARSED})
"""

TRIP_QUARANTINE = f"""
SELECT _c0, reason,
  CASE reason WHEN 'tpepPickupDateTime' THEN rp WHEN 'passengerCount' THEN rc WHEN 'tripDistance' THEN rd
              WHEN 'tipAmount' THEN rt ELSE ra END AS raw_value
FROM ({_QUARANTINE_TAGGED}) WHERE reason IS NOT NULL
"""

LATE_DELIVERY_REPORT = r"""
WITH d AS (
  SELECT CAST(timezone('UTC', landedAt) AS DATE) AS landed_date,
    (epoch_us(landedAt) - epoch_us(try_strptime(regexp_extract(tpepPickupDateTime,
        '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$', 1), '%Y-%m-%d %H:%M:%S'))) / 3.6e9 AS delay
  FROM trip_deliveries)
SELECT landed_date, COUNT(*) AS rows, COUNT(delay) AS timed,
  COUNT(*) FILTER (WHERE delay > 24) AS late, MAX(delay) AS max_delay_hours
FROM d GROUP BY 1
"""

DELIVERY_FILE_VALIDATION = r"""
WITH q AS (
  SELECT fileName, _c0, landedAt,
    try_strptime(regexp_extract(tpepPickupDateTime, '^\s*(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\s*$', 1),
                 '%Y-%m-%d %H:%M:%S') IS NULL
    OR (passengerCount IS NOT NULL AND NOT regexp_matches(passengerCount, '^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$'))
    OR (passengerCount IS NOT NULL AND TRY_CAST(regexp_extract(passengerCount, '^\s*([+-]?)', 1) || '0'
                     || regexp_extract(passengerCount, '^\s*[+-]?(\d*)', 1) AS INTEGER) IS NULL)
    OR (tripDistance IS NOT NULL AND NOT regexp_matches(tripDistance, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\s*$'))
    OR (tipAmount IS NOT NULL AND NOT regexp_matches(tipAmount, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\s*$'))
    OR (totalAmount IS NOT NULL AND NOT regexp_matches(totalAmount, '^\s*([+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?|NaN)\s*$'))
    AS bad
  FROM trip_deliveries),
known AS (SELECT DISTINCT _c0 FROM trip_records)
SELECT fileName, COUNT(*) AS rows, COUNT(DISTINCT q._c0) AS ids,
  COUNT(DISTINCT CASE WHEN k._c0 IS NOT NULL THEN q._c0 END) AS restated,
  COUNT(*) FILTER (WHERE bad) AS bad, MIN(landedAt) AS first_landed, MAX(landedAt) AS last_landed
FROM q LEFT JOIN known k ON q._c0 = k._c0
GROUP BY 1
"""

ID_CONFLICTS = """
WITH b AS (SELECT t AS content, _c0, 0 AS d FROM trip_records t
           UNION ALL
           SELECT {'_c0': _c0, 'vendorID': vendorID, 'tpepPickupDateTime': tpepPickupDateTime,
                   'tpepDropoffDateTime': tpepDropoffDateTime, 'passengerCount': passengerCount,
                   'tripDistance': tripDistance, 'puLocationId': puLocationId, 'doLocationId': doLocationId,
                   'startLon': startLon, 'startLat': startLat, 'endLon': endLon, 'endLat': endLat,
                   'rateCodeId': rateCodeId, 'storeAndFwdFlag': storeAndFwdFlag, 'paymentType': paymentType,
                   'fareAmount': fareAmount, 'extra': extra, 'mtaTax': mtaTax,
                   'improvementSurcharge': improvementSurcharge, 'tipAmount': tipAmount,
                   'tollsAmount': tollsAmount, 'totalAmount': totalAmount}, _c0, 1 FROM trip_deliveries)
SELECT _c0, COUNT(DISTINCT content) AS contents, COUNT(*) AS rows, SUM(d) AS deliveries
FROM b GROUP BY 1 HAVING COUNT(DISTINCT content) >= 2
"""

BEST_RUN_OF_NEWEST = """
WITH newest AS (SELECT experimentId FROM model_runs ORDER BY experimentCreatedAt DESC, experimentId DESC LIMIT 1)
SELECT experimentId, runId, candidate, testR2 FROM model_runs
WHERE experimentId = (SELECT experimentId FROM newest) AND status = 'FINISHED'
  AND testR2 IS NOT NULL AND NOT isnan(testR2)
ORDER BY testR2 DESC, runId ASC LIMIT 1
"""

CHAMPION_GATE = f"""
WITH c AS (SELECT version, r2 FROM model_versions WHERE promoted
           ORDER BY registeredAt DESC, version DESC LIMIT 1)
SELECT b.runId, b.testR2 AS challengerR2, c.version AS championVersion, c.r2 AS championR2,
  (c.r2 IS NULL OR isnan(c.r2) OR b.testR2 >= c.r2) AS promoted
FROM ({BEST_RUN_OF_NEWEST}) b LEFT JOIN c ON TRUE
"""

CHAMPION_HISTORY = """
SELECT version, registeredAt, promoted,
  last(CASE WHEN promoted THEN version END IGNORE NULLS) OVER (ORDER BY registeredAt, version
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS championVersion
FROM model_versions
"""

EXPERIMENT_LEADERBOARD = """
SELECT experimentId, runId, candidate, testR2,
  CAST(row_number() OVER (PARTITION BY experimentId ORDER BY testR2 DESC, runId ASC) AS INTEGER) AS rank,
  COUNT(*) OVER (PARTITION BY experimentId) AS finishedTrials
FROM model_runs WHERE status = 'FINISHED' AND testR2 IS NOT NULL AND NOT isnan(testR2)
"""

FEATURE_ROWS = f"""
SELECT Id, vendorID AS VendorId, tripDistance AS TripDistance, passengerCount AS PassengerCount,
  CAST(hour(tpepPickupDateTime) AS INTEGER) AS PickupHour, totalAmount AS TotalAmount
FROM ({SILVER_WITH_ID_ROWS})
"""

SPLIT_LABELLED_FEATURES = f"""
SELECT Id, VendorId, TripDistance, PassengerCount, PickupHour, TotalAmount,
  CASE WHEN b < 70 THEN 'train' WHEN b < 90 THEN 'validate' ELSE 'test' END AS Split
FROM (SELECT *, CAST(('0x' || substr(md5('42:' || Id), 1, 8))::UBIGINT % 100 AS INTEGER) AS b
      FROM ({FEATURE_ROWS}))
"""

US_TIME_SILVER_ROWS = """
SELECT vendorID, tpepPickupDateTime, tpepDropoffDateTime, passengerCount, tripDistance, paymentType,
       tipAmount, totalAmount
FROM ({rows})
""".format(
    rows=silver_select(
        time_rule="COALESCE(" + _TIME + ", try_strptime(upper(regexp_extract({c}, "
        r"'^\s*(\d{{1,2}}/\d{{1,2}}/\d{{4}} \d{{1,2}}:\d{{2}}:\d{{2}} [AaPp][Mm])\s*$', 1)), '%m/%d/%Y %I:%M:%S %p'))"
    )
)


def _winning_versions(deliveries: str) -> str:
    """Per trip id, the last version: extract rows first, then deliveries ordered by
    landedAt, fileName and the 22 texts, NULL first."""
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["src", "landedAt", "fileName"] + _LANDING_COLUMNS.split(", "))
    return f"""
SELECT * FROM (
  SELECT 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS landedAt, CAST(NULL AS VARCHAR) AS fileName, {_LANDING_COLUMNS}
  FROM trip_records
  UNION ALL
  SELECT 1, landedAt, fileName, {_LANDING_COLUMNS} FROM ({deliveries}))
QUALIFY row_number() OVER (PARTITION BY _c0 ORDER BY {order}) = 1
"""


UPSERTED_SILVER_WITH_ID_ROWS = silver_select(source=f"({_winning_versions('SELECT * FROM trip_deliveries')})")

_DELIVERED_BY_CUTOFF = "SELECT * FROM trip_deliveries WHERE landedAt <= TIMESTAMPTZ '2024-02-15 00:00:00+00'"

SILVER_AS_OF_ROWS = silver_select(source=f"({_winning_versions(_DELIVERED_BY_CUTOFF)})")

DAILY_TOTALS_AFTER_UPSERT = card_totals_sql(UPSERTED_SILVER_WITH_ID_ROWS, DAY, "PickupDate")

HOURLY_TOTALS_AFTER_UPSERT = card_totals_sql(UPSERTED_SILVER_WITH_ID_ROWS, HOUR, "PickupHour")

MONTHLY_TOTALS_AFTER_UPSERT = f"""
SELECT vendorID AS VendorID, CAST(date_trunc('month', tpepPickupDateTime) AS DATE) AS PickupMonth, COUNT(*) AS trips,
  {TOTALS_18}
FROM ({UPSERTED_SILVER_WITH_ID_ROWS}) WHERE paymentType = 'Credit' GROUP BY 1, 2
"""

BRONZE_WITH_DELIVERIES = f"""
SELECT {_LANDING_COLUMNS}, CAST(NULL AS TIMESTAMPTZ) AS landedAt, CAST(NULL AS VARCHAR) AS fileName FROM trip_records
UNION ALL
SELECT {_LANDING_COLUMNS}, landedAt, fileName FROM trip_deliveries
"""

DELIVERY_ROWS = f"SELECT {_LANDING_COLUMNS}, landedAt, fileName FROM trip_deliveries"

DISTINCT_DELIVERY_ROWS = f"SELECT DISTINCT {_LANDING_COLUMNS}, landedAt, fileName FROM trip_deliveries"

_ON_TIME_DELIVERIES = f"""
SELECT * FROM ({silver_select("landedAt", source=f"({DISTINCT_DELIVERY_ROWS})")})
WHERE tpepPickupDateTime IS NOT NULL
  AND epoch_us(landedAt) <= epoch_us(tpepPickupDateTime) + CAST(172800000000 AS BIGINT)
"""

STREAMED_HOURLY_TOTALS = card_totals_sql(_ON_TIME_DELIVERIES, HOUR, "PickupHour")


def _state_sums(col: str, name: str) -> str:
    return (
        f"SUM(TRY_CAST({col} AS DECIMAL(28,10))) AS {name}__sum, COUNT({col}) AS {name}__n, "
        f"COUNT(*) FILTER (WHERE {col} IS NOT NULL AND TRY_CAST({col} AS DECIMAL(28,10)) IS NULL) AS {name}__bad"
    )


def _rolled(name: str) -> str:
    w = "OVER (PARTITION BY VendorID ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)"
    return (
        f"CASE WHEN SUM({name}__n) {w} > 0 AND SUM({name}__bad) {w} = 0 "
        f"THEN TRY_CAST(ROUND(COALESCE(SUM({name}__sum) {w}, 0), 1) AS DECIMAL(18,1)) END AS {name}"
    )


ROLLING_VENDOR_TOTALS = f"""
WITH daily AS (
  SELECT vendorID AS VendorID, CAST(tpepPickupDateTime AS DATE) AS PickupDate,
    date_diff('day', DATE '1970-01-01', CAST(tpepPickupDateTime AS DATE)) AS d,
    COUNT(*) AS trips, SUM(passengerCount) AS p_sum, COUNT(passengerCount) AS p_n,
    {_state_sums("tripDistance", "TotalTripDistance")},
    {_state_sums("tipAmount", "TotalTipAmount")},
    {_state_sums("totalAmount", "TotalPaidAmount")}
  FROM ({CARD_TRIP_ROWS}) WHERE tpepPickupDateTime IS NOT NULL GROUP BY 1, 2, 3)
SELECT VendorID, PickupDate,
  CAST(SUM(trips) OVER (PARTITION BY VendorID ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) AS BIGINT) AS trips,
  CASE WHEN SUM(p_n) OVER (PARTITION BY VendorID ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW) > 0
       THEN TRY_CAST(SUM(p_sum) OVER (PARTITION BY VendorID ORDER BY d RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)
                     AS INTEGER) END AS TotalPassengers,
  {_rolled("TotalTripDistance")},
  {_rolled("TotalTipAmount")},
  {_rolled("TotalPaidAmount")}
FROM daily
"""


_ALL_VERSIONS = f"""
SELECT 0 AS src, CAST(NULL AS TIMESTAMPTZ) AS landedAt, CAST(NULL AS VARCHAR) AS fileName, {_LANDING_COLUMNS} FROM trip_records
UNION ALL
SELECT 1, landedAt, fileName, {_LANDING_COLUMNS} FROM trip_deliveries
"""
_VERSION_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ["src", "landedAt", "fileName"] + _LANDING_COLUMNS.split(", "))

# Versions that differ from the one before, each current until the next one lands.
_DIFFERING_VERSIONS = f"""
SELECT *, row_number() OVER w AS number, lead(landedAt) OVER w AS validTo, lead(1) OVER w IS NULL AS isCurrent
FROM (
  SELECT *, ROW({_LANDING_COLUMNS})::VARCHAR AS content, lag(ROW({_LANDING_COLUMNS})::VARCHAR) OVER w AS content_before
  FROM ({_ALL_VERSIONS}) WINDOW w AS (PARTITION BY _c0 ORDER BY {_VERSION_ORDER}))
WHERE content IS DISTINCT FROM content_before
WINDOW w AS (PARTITION BY _c0 ORDER BY {_VERSION_ORDER})
"""
TRIP_VERSION_SPANS = silver_select(
    "CAST(number AS INTEGER) AS version, landedAt AS validFrom, validTo, isCurrent", source=f"({_DIFFERING_VERSIONS})"
)

# Daily gold after every landing date, each built anew from all versions landed by then.
_GOLD_BY_LANDING_DATE = f"""
SELECT n, L, vendorID AS VendorID, {DAY} AS PickupDate, {TOTALS_10}
FROM ({silver_select("n, L", source=f'''(
  SELECT * FROM ({_ALL_VERSIONS}) v
  JOIN (SELECT L, row_number() OVER (ORDER BY L NULLS FIRST) AS n
        FROM (SELECT DISTINCT CAST(landedAt AT TIME ZONE 'UTC' AS DATE) AS L FROM trip_deliveries UNION ALL SELECT NULL)) d
    ON src = 0 OR CAST(landedAt AT TIME ZONE 'UTC' AS DATE) <= L
  QUALIFY row_number() OVER (PARTITION BY n, _c0 ORDER BY {_VERSION_ORDER.replace("NULLS FIRST", "DESC NULLS LAST")}) = 1)''')})
WHERE paymentType = 'Credit' GROUP BY 1, 2, 3, 4
"""
_TOTAL_NAMES = ["TotalPassengers", "TotalTripDistance", "TotalTipAmount", "TotalPaidAmount"]
GOLD_RESTATEMENTS = f"""
WITH gold AS ({_GOLD_BY_LANDING_DATE}), dates AS (SELECT DISTINCT n, L FROM gold)
SELECT dates.L AS LandedDate, k.VendorID, k.PickupDate,
  CASE WHEN o.n IS NULL THEN 'added' WHEN g.n IS NULL THEN 'removed' ELSE 'changed' END AS change,
  {", ".join(f"o.{t} AS Old{t}, g.{t} AS New{t}" for t in _TOTAL_NAMES)}
FROM dates JOIN (SELECT DISTINCT n, VendorID, PickupDate FROM gold UNION SELECT n + 1, VendorID, PickupDate FROM gold) k ON k.n = dates.n
LEFT JOIN gold g ON g.n = k.n AND g.VendorID IS NOT DISTINCT FROM k.VendorID AND g.PickupDate IS NOT DISTINCT FROM k.PickupDate
LEFT JOIN gold o ON o.n = k.n - 1 AND o.VendorID IS NOT DISTINCT FROM k.VendorID AND o.PickupDate IS NOT DISTINCT FROM k.PickupDate
WHERE dates.L IS NOT NULL AND (o.n IS NULL OR g.n IS NULL OR {" OR ".join(f"o.{t} IS DISTINCT FROM g.{t}" for t in _TOTAL_NAMES)})
"""

# At every pick-up and midnight, all trips of the vendor that are under way are counted.
PEAK_TRIPS_IN_PROGRESS = f"""
WITH t AS (SELECT COALESCE(vendorID, 'none at all') AS v, tpepPickupDateTime AS p, tpepDropoffDateTime AS d
           FROM ({DEDUPLICATED_SILVER}) WHERE tpepDropoffDateTime > tpepPickupDateTime),
moments AS (SELECT v, p AS m FROM t UNION SELECT v, date_trunc('day', p) FROM t)
SELECT NULLIF(v, 'none at all') AS VendorID, CAST(m AS DATE) AS PickupDate, trips AS peak_trips, m AS peak_at
FROM (SELECT moments.v, m, COUNT(*) AS trips FROM moments JOIN t ON t.v = moments.v AND p <= m AND m < d GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY v, CAST(m AS DATE) ORDER BY trips DESC, m) = 1
"""

DOUBLE_CHARGES = f"""
WITH t AS (SELECT *, TRY_CAST(totalAmount AS DECIMAL(28,10)) AS exact
           FROM ({silver_select("puLocationId", source="(SELECT DISTINCT * FROM trip_records)")})
           WHERE paymentType = 'Credit' AND tpepPickupDateTime IS NOT NULL AND tpepDropoffDateTime IS NOT NULL AND exact > 0)
SELECT a.Id, b.Id AS otherId, a.vendorID, a.puLocationId,
  CAST(epoch(b.tpepPickupDateTime) - epoch(a.tpepPickupDateTime) AS BIGINT) AS secondsApart, a.totalAmount, b.totalAmount AS otherAmount
FROM t a JOIN t b ON a.vendorID = b.vendorID AND a.puLocationId = b.puLocationId AND a.Id <> b.Id
  AND (a.tpepPickupDateTime, a.Id) < (b.tpepPickupDateTime, b.Id)
  AND b.tpepPickupDateTime <= a.tpepPickupDateTime + INTERVAL 5 MINUTE
  AND abs(epoch(a.tpepDropoffDateTime) - epoch(b.tpepDropoffDateTime)) <= 300 AND abs(a.exact - b.exact) <= 0.50
"""

CHAMPIONS_AT_LANDING = """
SELECT _c0, landedAt, fileName, c.version AS championVersion, c.candidate AS championCandidate, c.r2 AS championR2
FROM (SELECT *, row_number() OVER () AS n FROM trip_deliveries) d
LEFT JOIN model_versions c ON c.promoted AND c.registeredAt <= d.landedAt
QUALIFY row_number() OVER (PARTITION BY n ORDER BY c.registeredAt DESC NULLS LAST, c.version DESC) = 1
"""

_TRIPS_WITH_ZONES = silver_select("puLocationId, doLocationId", source="(SELECT DISTINCT * FROM trip_records)")

OVERCHARGED_TRIPS = f"""
WITH t AS (SELECT *, TRY_CAST(totalAmount AS DECIMAL(38,12)) AS exact FROM ({_TRIPS_WITH_ZONES})
           WHERE exact > 0 AND puLocationId IS NOT NULL AND doLocationId IS NOT NULL),
u AS (SELECT puLocationId, doLocationId, count(*) AS trips, median(exact) AS usual FROM t GROUP BY ALL HAVING count(*) >= 20),
s AS (SELECT u.*, (SELECT median(abs(t.exact - u.usual)) FROM t
                   WHERE t.puLocationId = u.puLocationId AND t.doLocationId = u.doLocationId) AS spread FROM u)
SELECT Id, puLocationId, doLocationId, totalAmount, trips, CAST(usual AS DOUBLE), CAST(spread AS DOUBLE)
FROM t JOIN s USING (puLocationId, doLocationId) WHERE exact > usual + 6 * greatest(spread, 1.00)
"""

PUBLIC_ZONE_FLOWS = f"""
WITH t AS (SELECT CAST(tpepPickupDateTime AS DATE) AS day, CAST(date_trunc('month', tpepPickupDateTime) AS DATE) AS month,
             puLocationId AS pu, doLocationId AS dof FROM ({_TRIPS_WITH_ZONES})),
a AS (SELECT *, count(*) OVER (PARTITION BY day, pu, dof) AS n1 FROM t),
b AS (SELECT *, count(*) FILTER (n1 < 10) OVER (PARTITION BY month, pu, dof) AS n2 FROM a),
c AS (SELECT *, count(*) FILTER (n1 < 10 AND n2 < 10) OVER (PARTITION BY month, pu) AS n3 FROM b)
SELECT DISTINCT 1, day, pu, dof, n1 FROM c WHERE n1 >= 10
UNION ALL SELECT DISTINCT 2, month, pu, dof, n2 FROM c WHERE n1 < 10 AND n2 >= 10
UNION ALL SELECT DISTINCT 3, month, pu, NULL, n3 FROM c WHERE n1 < 10 AND n2 < 10 AND n3 >= 10
"""

# Every trip is compared with all trips of its pick-up zone.
ZONE_HISTORY_FEATURES = f"""
WITH t AS (SELECT *, row_number() OVER () AS n FROM ({_TRIPS_WITH_ZONES})),
k AS (SELECT *, TRY_CAST(tripDistance AS DECIMAL(28,10)) AS d, TRY_CAST(totalAmount AS DECIMAL(28,10)) AS a
      FROM t WHERE tpepDropoffDateTime >= tpepPickupDateTime)
SELECT t.Id, any_value(t.vendorID), any_value(t.tripDistance), any_value(t.passengerCount),
  CAST(hour(any_value(t.tpepPickupDateTime)) AS INTEGER), any_value(t.totalAmount),
  count(k.n), CAST(sum(k.d) AS DOUBLE) / count(k.d), CAST(sum(k.a) AS DOUBLE) / count(k.a)
FROM t LEFT JOIN k ON k.puLocationId = t.puLocationId AND k.tpepDropoffDateTime < t.tpepPickupDateTime
  AND k.tpepDropoffDateTime >= t.tpepPickupDateTime - INTERVAL 7 DAY
GROUP BY t.n, t.Id
"""
